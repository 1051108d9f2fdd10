"""Spark session utilities."""

from __future__ import annotations

import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import copy_context
from threading import Lock, RLock
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

T = TypeVar("T")

MAX_CONCURRENT_JOBS = 6
TASKS_PER_CORE = 4
LOCAL_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    # Local runtime is dominated by many short queries. These settings let them share the codegen
    # cache, and stop PySpark from recording a call site for every column expression.
    "spark.sql.codegen.cache.maxEntries": 2_000,
    "spark.sql.codegen.useIdInClassName": "false",
    "spark.sql.artifact.isolation.enabled": "false",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.driver.extraJavaOptions": (
        "-XX:+UseParallelGC -XX:+UseTransparentHugePages -XX:MetaspaceSize=512m"
    ),
}
SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_conf_lock = RLock()
_cleanup_lock = Lock()
# Per session: the reference count of active ``freeing_shuffles`` blocks and the setting to restore.
_cleanups: dict[SparkSession, tuple[int, str | None]] = {}


def local_session(cpus: int = 8, memory: str = "8g") -> SparkSession:
    """Get or create a local session. On a cluster, let ``spark-submit`` configure the session."""
    spark = (
        SparkSession.builder.master(f"local[{cpus}]")
        .appName("nextshelf")
        .config("spark.driver.memory", memory)
        .config("spark.sql.shuffle.partitions", cpus)
        .config(map=LOCAL_CONF)
        .getOrCreate()
    )
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def task_count(spark: SparkSession, num_chunks: int) -> int:
    """Return the task count: one per chunk, capped at a parallelism that suits the cluster."""
    target_parallelism = TASKS_PER_CORE * spark.sparkContext.defaultParallelism
    return min(num_chunks, max(shuffle_partitions(spark), target_parallelism))


@contextmanager
def session_conf(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Override session settings inside a short ``with`` block and restore them on exit.

    A lock is held throughout, so a thread never saves another's overrides as the values to restore.
    """
    with _conf_lock:
        previous_values = {key: spark.conf.get(key, None) for key in values}
        try:
            for key, value in values.items():
                spark.conf.set(key, str(value))
            yield
        finally:
            for key, value in previous_values.items():
                if value is None:
                    spark.conf.unset(key)
                else:
                    spark.conf.set(key, value)


@contextmanager
def freeing_shuffles(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete the shuffle files of each query in the block as soon as the query ends.

    They would otherwise remain until garbage collection runs on the driver. Multiple threads can
    be inside this context concurrently.
    """
    with _cleanup_lock:
        ref_count, previous_value = _cleanups.get(spark) or (
            0,
            spark.conf.get(SHUFFLE_CLEANUP, None),
        )
        spark.conf.set(SHUFFLE_CLEANUP, "true")
        _cleanups[spark] = ref_count + 1, previous_value
    try:
        yield
    finally:
        with _cleanup_lock:
            ref_count, previous_value = _cleanups.pop(spark)
            if ref_count > 1:
                _cleanups[spark] = ref_count - 1, previous_value
            elif previous_value is None:
                spark.conf.unset(SHUFFLE_CLEANUP)
            else:
                spark.conf.set(SHUFFLE_CLEANUP, previous_value)


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], T]]
) -> list[T]:
    """Run independent Spark actions in a thread pool to make use of otherwise idle cores."""
    with ThreadPoolExecutor(MAX_CONCURRENT_JOBS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]


class Stopwatch:
    """Record wall-clock seconds per named step. Spark is lazy, so each block must run an action."""

    def __init__(self) -> None:
        self.seconds: dict[str, float] = {}

    @contextmanager
    def time(self, step: str) -> Iterator[None]:
        start_time = time.perf_counter()
        yield
        self.seconds[f"{step}_seconds"] = time.perf_counter() - start_time
