"""Skew-aware joins and group counts for data in which one key holds a large fraction of the rows."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.draws import bucket
from nextshelf.functions.rules import has_user_and_book
from nextshelf.limits import Limits, count_chunks
from nextshelf.sources.tables import PAIR_KEYS, create_small_df

log = logging.getLogger(__name__)

# Salt buckets grow in size once the hot keys would need more than this many in total. This also
# caps the number of hot keys, since any further key would fit in a single bucket.
MAX_SALT_BUCKETS = 200_000
# Maximum number of hot keys inlined as literals in the query plan. Larger sets are joined instead.
MAX_LITERAL_KEYS = 100
# Approximate number of rows sampled for a key at the hot key threshold.
SAMPLES_PER_HOT_KEY = 200


class HotKeys:
    """The values of an integer column, including null, that have too many rows for one task.

    Hot keys only affect partitioning, so they are estimated from a sample. Detection is lazy and
    cached, so an unused instance costs nothing and one instance can be reused across iterations.
    """

    def __init__(self, rows: DataFrame, key: str) -> None:
        self.key = key
        self._rows = rows

    @cached_property
    def _threshold(self) -> int:
        return Limits.of(self._rows.sparkSession).hot_key_rows

    @cached_property
    def counts(self) -> dict[int | None, int]:
        """Estimated row count per hot key, in descending order."""
        stride = count_chunks(self._threshold, SAMPLES_PER_HOT_KEY)
        sample = self._rows.select(self.key).sample(fraction=1 / stride, seed=0)
        key_counts = sample.groupBy(self.key).agg((F.count("*") * stride).alias("rows"))
        hot_key_counts = key_counts.filter(F.col("rows") > self._threshold)
        counts = dict(
            hot_key_counts.orderBy(F.desc("rows"), self.key)
            .limit(MAX_SALT_BUCKETS)
            .collect()
        )
        if counts:
            log.info(
                "%d hot %s hold about %d rows",
                len(counts),
                self.key,
                sum(counts.values()),
            )
        return counts

    @cached_property
    def slice_rows(self) -> int:
        """Target number of rows per salt bucket, each of which goes to one task."""
        return max(
            self._threshold, count_chunks(sum(self.counts.values()), MAX_SALT_BUCKETS)
        )

    def with_slices(self, rows: DataFrame, output_col: str) -> DataFrame:
        """Add ``output_col`` with the number of salt buckets for hot keys, or null otherwise."""
        buckets_by_key = {
            key: count_chunks(count, self.slice_rows)
            for key, count in self.counts.items()
        }
        if len(buckets_by_key) <= MAX_LITERAL_KEYS:
            cases = [
                F.when(F.col(self.key).eqNullSafe(key), n)
                for key, n in buckets_by_key.items()
            ]
            return rows.withColumn(
                output_col, F.coalesce(*cases, F.lit(None)).cast("int")
            )
        hot_key_col = unique_column_name(rows, "hot")
        records = (
            {hot_key_col: key, output_col: n} for key, n in buckets_by_key.items()
        )
        lookup_df = F.broadcast(
            create_small_df(
                rows.sparkSession, records, f"{hot_key_col} bigint, {output_col} int"
            )
        )
        return rows.join(
            lookup_df, F.col(self.key).eqNullSafe(F.col(hot_key_col)), "left"
        ).drop(hot_key_col)

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``rows`` by key into a ``(non-hot, hot)`` pair of DataFrames."""
        num_buckets_col = unique_column_name(rows, "slices")
        annotated = self.with_slices(rows, num_buckets_col)
        is_hot = F.col(num_buckets_col).isNotNull()
        return annotated.filter(~is_hot).drop(num_buckets_col), annotated.filter(
            is_hot
        ).drop(num_buckets_col)

    def in_one_slice(
        self, rows: DataFrame, salt_col: str, by: str | None = None
    ) -> DataFrame:
        """Add each row's salt as ``salt_col``. Within a key, equal ``by`` values share a salt."""
        num_buckets = F.coalesce(salt_col, F.lit(1))
        salt_expr = salt(rows, num_buckets) if by is None else bucket(num_buckets, by)
        return self.with_slices(rows, salt_col).withColumn(salt_col, salt_expr)

    def in_every_slice(self, rows: DataFrame, salt_col: str) -> DataFrame:
        """Replicate each row to every salt bucket of its key, with the salt in ``salt_col``."""
        all_salts = F.sequence(F.lit(0), F.coalesce(salt_col, F.lit(1)) - 1)
        return self.with_slices(rows, salt_col).withColumn(
            salt_col, F.explode(all_salts)
        )


def salt(rows: DataFrame, num_buckets: int | Column) -> Column:
    """Return a per-row salt that is deterministic across task retries.

    The hash includes the input partition id, so that even duplicate rows are spread across buckets.
    """
    scalar_cols = [
        name for name, dtype in rows.dtypes if dtype in ("int", "bigint", "string")
    ]
    quoted_cols = ["`" + name.replace("`", "``") + "`" for name in scalar_cols]
    return bucket(num_buckets, *quoted_cols, F.spark_partition_id())


def unique_column_name(rows: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    name = f"_{base_name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def fits_broadcast(table: DataFrame) -> bool:
    """Whether Spark's size estimate is within ``spark.sql.autoBroadcastJoinThreshold``."""
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes() <= threshold
    )


def lookup(
    rows: DataFrame,
    table: DataFrame,
    key: str | HotKeys,
    how: str = "inner",
    more_keys: Sequence[str] = (),
    sized_like: DataFrame | None = None,
) -> DataFrame:
    """Join skewed ``rows`` to a lookup ``table`` that has few rows per join key.

    A small table is broadcast. Otherwise hot keys are salted, and only their rows in the lookup
    table are replicated. ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``.
    Pass ``HotKeys`` instead of a column name to reuse them or to detect them on a cheaper plan.
    Spark overestimates the size of aggregates, so a materialized DataFrame of the same size can
    be passed as ``sized_like`` for the broadcast check.
    """
    hot = key if isinstance(key, HotKeys) else HotKeys(rows, key)
    join_keys = [hot.key, *more_keys]
    if fits_broadcast(table if sized_like is None else sized_like):
        return rows.join(F.broadcast(table), join_keys, how)
    return _salted_join(rows, table, hot, join_keys, how)


def lookup_unsorted(
    rows: DataFrame, vectors: DataFrame, hot: HotKeys, how: str
) -> DataFrame:
    """Like ``lookup``, but hash join against shards of ``vectors``, as sorting wide rows spills."""
    if fits_broadcast(vectors):
        return lookup(rows, vectors, hot, how)
    spark = rows.sparkSession
    num_shards = count_chunks(vectors.count(), Limits.of(spark).shard_vectors)
    num_partitions = max(num_shards, spark.sparkContext.defaultParallelism)
    return _salted_join(rows, vectors, hot, [hot.key], how, num_partitions)


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    hot: HotKeys,
    join_keys: list[str],
    how: str,
    num_partitions: int = 0,
) -> DataFrame:
    """Join with hot keys salted. If ``num_partitions`` is set, use a shuffle hash join."""
    salt_col = unique_column_name(rows, "salt")
    if hot.counts:
        table = hot.in_every_slice(table.filter(F.col(hot.key).isNotNull()), salt_col)
        rows = hot.in_one_slice(rows, salt_col)
        join_keys = [*join_keys, salt_col]
    if num_partitions:
        rows = rows.repartition(num_partitions, *join_keys)
        table = table.repartition(num_partitions, *join_keys).hint("shuffle_hash")
    joined = rows.join(table, join_keys, how)
    return joined.drop(salt_col) if hot.counts else joined


def lookup_pairs(rows: DataFrame, table: DataFrame, how: str = "inner") -> DataFrame:
    """Like ``lookup``, but join on the composite user-book key, salting heavily duplicated pairs."""
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), PAIR_KEYS, how)
    # The hash only identifies hot pairs. It does not compress, so keep it out of the shuffle.
    pair_hash = F.when(
        has_user_and_book(),
        F.xxhash64(*[F.col(name).cast("bigint") for name in PAIR_KEYS]),
    )
    left, right = (df.withColumn("_pair", pair_hash) for df in (rows, table))
    return _salted_join(left, right, HotKeys(left, "_pair"), PAIR_KEYS, how).drop(
        "_pair"
    )


def with_group_count(rows: DataFrame, key: str, count_col: str) -> DataFrame:
    """Add ``count_col`` with the row count per ``key``. Rows with a null key are dropped."""
    counts = rows.groupBy(key).agg(F.count("*").alias(count_col))
    return lookup(rows, counts, key)
