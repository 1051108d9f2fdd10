"""DuckDB reference queries for jobs with exact results, run on views named after the tables."""

from importlib.resources import files


def sql_statements() -> dict[str, str]:
    """Load the available reference queries, keyed by job name."""
    sql_dirs = (
        files("nextshelf") / package / "sql" for package in ("plans", "streaming")
    )
    return {
        file.name.removesuffix(".sql"): file.read_text(encoding="utf-8")
        for sql_dir in sql_dirs
        for file in sorted(sql_dir.iterdir(), key=lambda file: file.name)
        if file.name.endswith(".sql")
    }
