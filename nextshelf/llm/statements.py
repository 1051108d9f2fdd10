"""DuckDB queries that compute the text jobs' results from a view named ``documents``."""

from importlib.resources import files

_SQL_FOLDER = files(__package__) / "sql"

BASE_QUALITY_COUNTS = (_SQL_FOLDER / "base_quality_counts.sql").read_text(
    encoding="utf-8"
)
NEAR_DUPLICATE_GROUPS = (_SQL_FOLDER / "near_duplicate_groups.sql").read_text(
    encoding="utf-8"
)
