"""Output directories on any Hadoop-compatible file system.

Existing output is never overwritten. Data is written to a hidden staging path and renamed on
success, so any published path is complete and an interrupted job never exposes partial output.
"""

from __future__ import annotations

import json
import logging
import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache, cached_property, partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from nextshelf.session import run_concurrently, freeing_shuffles

log = logging.getLogger(__name__)

_scratch_scope: ContextVar[Location | None] = ContextVar("scratch_scope", default=None)


class Location:
    """A file or directory accessible from every node in the cluster.

    Writing to an existing table raises an error unless ``resumable`` is set, in which case the
    existing table is reused. Child locations inherit ``resumable``.
    """

    def __init__(self, spark: SparkSession, path: str, resumable: bool = False) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.resumable = resumable

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}", self.resumable)

    def __str__(self) -> str:
        return self.path

    @cached_property
    def _hadoop_path(self) -> Any:
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def _file_system(self) -> Any:
        return self._hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def exists(self) -> bool:
        """Return whether the path exists. For published output, this implies it is complete."""
        return self._file_system.exists(self._hadoop_path)

    def names(self) -> list[str]:
        """Return the sorted names of non-hidden entries, or ``[]`` if the directory is missing."""
        if not self.exists():
            return []
        statuses = self._file_system.listStatus(self._hadoop_path)
        names = (status.getPath().getName() for status in statuses)
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def file_count(self) -> int:
        """Count the files in this directory recursively."""
        return self._file_system.getContentSummary(self._hadoop_path).getFileCount()

    def set_modified(self, epoch_seconds: float) -> None:
        """Set the file's modification time."""
        self._file_system.setTimes(self._hadoop_path, int(epoch_seconds * 1000), -1)

    @contextmanager
    def draft(self) -> Iterator[Location]:
        """Yield a unique hidden staging path in this directory and clean it up on exit."""
        self._file_system.mkdirs(self._hadoop_path)
        staging = self / f"_draft-{uuid.uuid4().hex}"
        try:
            yield staging
        finally:
            staging._remove()

    def _remove(self) -> None:
        """Delete recursively. Use only on staging and scratch paths this module created in this run."""
        self._file_system.delete(self._hadoop_path, True)

    def adopt(self, staging: Location) -> None:
        """Commit completed staging output to this path with a single rename."""
        self._refuse_overwrite()
        if not self._file_system.rename(staging._hadoop_path, self._hadoop_path):
            raise OSError(f"could not rename {staging} to {self}")
        log.info("published %s", self)

    @contextmanager
    def publishing(self) -> Iterator[Location]:
        """Yield a staging path that is renamed to this path if the block succeeds."""
        self._refuse_overwrite()
        parent = (
            self._file_system.makeQualified(self._hadoop_path).getParent().toString()
        )
        with Location(self.spark, parent).draft() as staging:
            yield staging
            self.adopt(staging)

    def _refuse_overwrite(self) -> None:
        if self.exists():
            raise FileExistsError(f"refusing to overwrite {self}")

    def read(self) -> DataFrame:
        """Read the Parquet table at this path."""
        return self.spark.read.parquet(self.path)

    def write(self, rows: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
        """Publish ``rows`` as Parquet and return a DataFrame backed by the stored files."""
        if not (self.resumable and self.exists()):
            with self.publishing() as staging, freeing_shuffles(rows.sparkSession):
                rows.write.parquet(staging.path, partitionBy=list(partition_by))
        reloaded = self.spark.read.schema(rows.schema).parquet(self.path)
        return reloaded.select(rows.columns) if partition_by else reloaded

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Publish independent tables to this directory concurrently and return them reloaded."""
        write_tasks = [partial((self / name).write, df) for name, df in tables.items()]
        return dict(zip(tables, run_concurrently(self.spark, write_tasks)))

    def read_or_write(self, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Read the table if it exists, otherwise build and write it, making the stage resumable."""
        if not self.exists():
            return self.write(build_fn())
        log.info("reusing %s", self)
        return self.read()

    def read_json(self) -> Any:
        """Read a small JSON document written by ``write_json``."""
        stream = self._file_system.open(self._hadoop_path)
        try:
            return json.loads(bytes(stream.readAllBytes()))
        finally:
            stream.close()

    def write_json(self, value: Any) -> None:
        """Publish a small JSON document, such as a report."""
        with self.publishing() as staging:
            stream = self._file_system.create(staging._hadoop_path, False)
            try:
                stream.write(json.dumps(value, indent=2).encode() + b"\n")
            finally:
                stream.close()


def shared_folder(spark: SparkSession) -> Location:
    """Return the shared directory, ``spark.checkpoint.dir``. It is optional only in local mode."""
    sc = spark.sparkContext
    path = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not path:
        if sc.master.split("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        path = tempfile.mkdtemp(prefix="nextshelf-")
    if not sc.getCheckpointDir():
        sc.setCheckpointDir(path)
    return Location(spark, path)


def output_folder(spark: SparkSession, out: str | None, job: str) -> Location:
    """Return ``out`` if given, otherwise a unique path for the job under the shared directory."""
    return (
        Location(spark, out)
        if out
        else shared_folder(spark) / f"{job}-{uuid.uuid4().hex}"
    )


def run_folder(
    spark: SparkSession,
    out: str | None,
    job: str,
    inputs: Iterable[str],
    **parameters: Any,
) -> Location:
    """Return the output directory for a resumable run, which reuses completed output on restart.

    The job, inputs and parameters are recorded and must match on restart, so output from different
    runs is never mixed.
    """
    settings = {"job": job, "inputs": _describe_inputs(spark, inputs), **parameters}
    run_dir = Location(spark, output_folder(spark, out, job).path, resumable=True)
    settings_file = run_dir / "settings.json"
    if not settings_file.exists():
        settings_file.write_json(settings)
    elif (saved_settings := settings_file.read_json()) != json.loads(
        json.dumps(settings)
    ):
        raise ValueError(
            f"{run_dir} was started with {saved_settings}, not with {settings}"
        )
    return run_dir


def _describe_inputs(spark: SparkSession, inputs: Iterable[str]) -> dict[str, Any]:
    """Fingerprint the input files by path, size and modification time without reading their content."""
    locations = [Location(spark, path) for path in inputs]
    for location in locations:
        if not location._file_system.globStatus(location._hadoop_path):
            raise FileNotFoundError(location.path)
    if not (paths := [location.path for location in locations]):
        return {}
    files = spark.read.load(sorted(set(paths)), "binaryFile", recursiveFileLookup=True)
    fingerprint_expr = "bit_xor(xxhash64(path, length, modificationTime)) AS stamp"
    stats = files.selectExpr(
        "count(*) AS files", "sum(length) AS bytes", fingerprint_expr
    ).first()
    return {"paths": paths, **stats.asDict()}


def scratch_folder(spark: SparkSession) -> Location:
    """Return a unique path in the shared directory, deleted when its scope or the application ends."""
    root = _scratch_scope.get() or _application_scratch(
        spark, shared_folder(spark).path
    )
    return root / uuid.uuid4().hex


@cache
def _application_scratch(spark: SparkSession, shared_path: str) -> Location:
    root = Location(spark, shared_path) / f"scratch-{uuid.uuid4().hex}"
    root._file_system.mkdirs(root._hadoop_path)
    root._file_system.deleteOnExit(root._hadoop_path)
    return root


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete scratch tables created inside the block on exit. Intended for long-running jobs."""
    root = scratch_folder(spark)
    token = _scratch_scope.set(root)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        root._remove()


def materialize(rows: DataFrame, reader: SparkSession | None = None) -> DataFrame:
    """Write ``rows`` to a scratch table and reload it, using the ``reader`` session if given.

    The result has no lineage, survives executor loss, and has size statistics for join planning.
    Upstream shuffle files are cleaned up.
    """
    return _write_and_reload(scratch_folder(reader or rows.sparkSession), rows)


class IterationState:
    """Checkpoint storage for iterative algorithms where each state depends on the previous one."""

    def __init__(self) -> None:
        self._current: Location | None = None

    def advance(self, rows: DataFrame) -> DataFrame:
        """Materialize ``rows``, then delete the previous checkpoint to limit storage use."""
        previous, self._current = self._current, scratch_folder(rows.sparkSession)
        reloaded = _write_and_reload(self._current, rows)
        if previous:
            previous._remove()
        return reloaded

    def close(self) -> None:
        """Delete the final checkpoint. Call only once it is no longer being read."""
        if self._current:
            self._current._remove()
        self._current = None


def _write_and_reload(location: Location, rows: DataFrame) -> DataFrame:
    with freeing_shuffles(rows.sparkSession):
        rows.write.parquet(location.path)
    return location.spark.read.schema(rows.schema).parquet(location.path)
