"""Per-task size limits. They affect partitioning but never the results of an exact job."""

from __future__ import annotations

from dataclasses import dataclass, fields

from pyspark.sql import SparkSession

CONF_PREFIX = "spark.nextshelf."
MIN_TRAINING_BLOCKS = 8


@dataclass(frozen=True)
class Limits:
    """Task size limits, each configurable on the session as ``spark.nextshelf.<field>``.

    Attributes:
        hot_key_rows: row count above which a user or book is a hot key and is split across tasks.
        task_rows: ratings, edges or lines that one task holds in memory at a time.
        shard_vectors: catalogue vectors per scoring task.
        block_vectors: query vectors per scoring task; a task may hold a fixed multiple of this.
    """

    hot_key_rows: int = 100_000
    task_rows: int = 500_000
    shard_vectors: int = 250_000
    block_vectors: int = 8_192

    @classmethod
    def of(cls, spark: SparkSession) -> Limits:
        settings = {
            field.name: int(
                spark.conf.get(CONF_PREFIX + field.name, str(field.default))
            )
            for field in fields(cls)
        }
        if min(settings.values()) < 1:
            raise ValueError(
                f"{CONF_PREFIX}* settings must be positive, got {settings}"
            )
        return cls(**settings)


def count_chunks(total: int, chunk_size: int) -> int:
    """Return the number of chunks of up to ``chunk_size`` needed for ``total``, at least one."""
    return max(1, -(-total // chunk_size))


def count_training_blocks(
    spark: SparkSession, num_rows: int, tasks_per_block: int
) -> int:
    """Return the number of training blocks, each of up to ``tasks_per_block * task_rows`` rows.

    Smaller blocks are used if cores would otherwise be idle. Every block needs its own copies of
    the vectors, so this extra splitting stops at a fifth of ``task_rows``.
    """
    task_rows = Limits.of(spark).task_rows
    parallel_blocks = min(
        spark.sparkContext.defaultParallelism, count_chunks(5 * num_rows, task_rows)
    )
    return max(
        MIN_TRAINING_BLOCKS,
        count_chunks(num_rows, tasks_per_block * task_rows),
        parallel_blocks,
    )
