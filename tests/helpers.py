"""Test helpers that build input tables, read output and compare results independently of Spark."""

import json
import math
import time
import uuid
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import datetime, timezone
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from nextshelf.sources.storage import Location

# Limits low enough that a few thousand rows exercise the code paths meant for billions: salted
# joins, range-partitioned ranking, many tiles, and IDs that span Arrow batch boundaries.
TIGHT_LIMITS = {
    "spark.nextshelf.hot_key_rows": 60,
    "spark.nextshelf.task_rows": 400,
    "spark.nextshelf.shard_vectors": 30,
    "spark.nextshelf.block_vectors": 16,
    "spark.sql.autoBroadcastJoinThreshold": -1,
    "spark.sql.execution.arrow.maxRecordsPerBatch": 37,
    "spark.sql.session.timeZone": "America/Los_Angeles",
}

_ID = pa.int64()
_INT = pa.int32()
_TIME = pa.timestamp("us", "UTC")
_VECTOR = pa.list_(pa.float32())
_RATINGS = {"user_id": _ID, "book_id": _ID, "rating": _INT}
_SHELVES = {
    "user_id": _ID,
    "book_id": _ID,
    "is_read": _INT,
    "rating": _INT,
    "is_reviewed": _INT,
}
COLUMNS = {
    "interactions": _SHELVES,
    "interaction_lines": {"file_id": _ID, "line_no": _ID, "line_text": pa.string()},
    "train_ratings": _RATINGS,
    "val_ratings": _RATINGS,
    "test_ratings": _RATINGS,
    "user_factors": {"user_id": _ID, "features": _VECTOR},
    "book_factors": {"book_id": _ID, "features": _VECTOR},
    "factor_files": {"file_id": _ID, "body": pa.string()},
    "genre_files": {"file_id": _ID, "body": pa.string()},
    "book_genres": {"book_id": _ID, "genre": pa.string()},
    "shelf_events": {
        "event_id": _ID,
        "event_time": _TIME,
        "received_at": _TIME,
        **_SHELVES,
        "is_removed": _INT,
    },
}


def write_table(path, name, rows):
    records = [dict(zip(COLUMNS[name], row)) for row in rows]
    pq.write_table(pa.Table.from_pylist(records, pa.schema(COLUMNS[name])), path)


def write_tables(data_dir, **tables):
    """Write all input tables to ``data_dir`` and return its path. Omitted tables are empty."""
    Path(data_dir).mkdir(exist_ok=True)
    for name in COLUMNS:
        write_table(Path(data_dir) / f"{name}.parquet", name, tables.get(name, []))
    return str(data_dir)


def sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for name in COLUMNS:
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        return pa.table(connection.sql(statement))


def stored(path, *columns):
    """Read a Parquet file or directory as sorted rows."""
    return sorted_rows(pq.read_table(path, columns=list(columns) or None))


def read_ratings(data_dir, split):
    """Read a split's ``(user_id, book_id, rating)`` rows, excluding null book IDs."""
    return sorted_rows(sql(data_dir, f"FROM {split}_ratings WHERE book_id IS NOT NULL"))


def sorted_rows(table):
    """Return the rows of a DataFrame or Arrow table as tuples in a deterministic order."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    columns = [
        [_normalize_value(value) for value in column.to_pylist()]
        for column in table.columns
    ]
    return sorted(zip(*columns), key=_row_sort_key)


def assert_same_rows(actual, expected):
    """Assert that the rows are equal as multisets, within floating-point tolerance."""
    actual, expected = (
        sorted(rows, key=_row_sort_key) if isinstance(rows, list) else sorted_rows(rows)
        for rows in (actual, expected)
    )
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert _is_close(actual_row, expected_row), f"{actual_row} != {expected_row}"


def index_by(column, df):
    """Collect a small DataFrame into a dict of rows keyed by ``column``."""
    return {row[column]: row for row in df.collect()}


def file_mtimes(directory):
    """Map file paths to modification times, for detecting rewrites."""
    return {
        file: file.stat().st_mtime_ns
        for file in Path(directory).rglob("*")
        if file.is_file()
    }


@contextmanager
def settings(spark, values):
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, str(value))
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


@contextmanager
def stopped_at(ending):
    """Inject and expect a failure just before a path with the suffix ``ending`` is committed."""
    original_adopt = Location.adopt

    def adopt_or_fail(location, staging):
        if location.path.endswith(ending):
            raise InterruptedError("stopped by the test")
        original_adopt(location, staging)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(Location, "adopt", adopt_or_fail)
        with pytest.raises(Exception, match="stopped by the test"):
            yield


def run_cases_concurrently(request, test_name, run_case):
    """Call ``run_case(name)`` concurrently for each selected case of a test parametrized by ``name``.

    Return the completed futures keyed by name. Small jobs spend most of their time waiting, so
    running several at once saves minutes.
    """
    module_items = (
        item for item in request.session.items if item.module is request.module
    )
    cases = (item for item in module_items if item.originalname == test_name)
    names = dict.fromkeys(case.callspec.params["name"] for case in cases)
    with ThreadPoolExecutor(4) as pool:
        return {name: pool.submit(run_case, name) for name in names}


def shuffle_files(spark):
    """Return the names of the local session's shuffle files on disk."""
    local_dirs = (
        spark.sparkContext._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    )
    return {
        file.name
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).glob("*/shuffle_*.data")
    }


def leaked_shuffle_files(spark, baseline):
    """Return shuffle files not in ``baseline``, waiting briefly for Spark to clean them up."""
    deadline = time.monotonic() + 3
    while (leaked := shuffle_files(spark) - baseline) and time.monotonic() < deadline:
        time.sleep(0.1)
    return leaked


def shuffled_bytes(spark, action):
    """Run ``action`` and return the total shuffle write bytes of its stages."""
    return sum(
        stage.shuffleWriteBytes() for stage in _collect_stage_metrics(spark, action)
    )


def written_bytes(spark, action):
    """Run ``action`` and return the total shuffle write, disk spill and output bytes."""
    stages = _collect_stage_metrics(spark, action)
    return sum(
        s.shuffleWriteBytes() + s.diskBytesSpilled() + s.outputBytes() for s in stages
    )


def _collect_stage_metrics(spark, action):
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    tracker = sc.statusTracker()
    status_store = sc._jsc.sc().statusStore()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group_id))
    stage_ids = filter(
        tracker.getStageInfo, {stage_id for job in jobs for stage_id in job.stageIds}
    )
    return [status_store.lastStageAttempt(stage_id) for stage_id in stage_ids]


def read_report(run_dir):
    return json.loads((Path(run_dir) / "report.json").read_text())


def within_binomial_tolerance(count, trials, probability):
    """Check that a binomial count is within four standard deviations plus one of its mean."""
    return (
        abs(count - trials * probability)
        <= 4 * math.sqrt(trials * probability * (1 - probability)) + 1
    )


def _normalize_value(value):
    if isinstance(value, datetime):
        return value.astimezone(timezone.utc)
    return tuple(value) if isinstance(value, list) else value


def _row_sort_key(row):
    non_float_values = [
        (value is not None, value) for value in row if not isinstance(value, float)
    ]
    return repr(non_float_values), [value for value in row if isinstance(value, float)]


def _is_close(found, wanted):
    if isinstance(found, tuple) and isinstance(wanted, tuple):
        return len(found) == len(wanted) and all(map(_is_close, found, wanted))
    if isinstance(found, float) and isinstance(wanted, float):
        return math.isclose(found, wanted, rel_tol=1e-9, abs_tol=1e-10)
    return found == wanted
