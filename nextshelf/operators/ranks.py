"""Exact ranking within groups of any size.

A window function sorts each group in a single task, so it is applied directly only to non-skewed
groups. Hot groups are range-partitioned and each range is ranked separately. The local ranks are
then offset by the number of rows in the preceding ranges.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from nextshelf.limits import count_chunks
from nextshelf.operators.skew import HotKeys, salt
from nextshelf.session import task_count
from nextshelf.sources.storage import materialize

SAMPLES_PER_RANGE = 20


def with_rank(df: DataFrame, order_col: str, by: str | None = None) -> DataFrame:
    """Add ``rows_before`` (zero-based rank by ``order_col``) and ``group_rows`` (group size).

    Nulls sort first and share a rank. ``by`` is a non-null integer grouping column; if omitted,
    all rows form one group. ``df`` is scanned more than once, so it should be materialized.
    """
    if by is None:
        return with_rank(df.withColumn("_all", F.lit(0)), order_col, "_all").drop(
            "_all"
        )
    hot_keys = HotKeys(df, by)
    rank_window = Window.partitionBy(by).orderBy(order_col)
    group_window = rank_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    non_hot_df, hot_df = hot_keys.split(df)
    ranked = non_hot_df.withColumns(
        {
            "rows_before": (F.rank().over(rank_window) - 1).cast("bigint"),
            "group_rows": F.count("*").over(group_window),
        }
    )
    if not hot_keys.counts:
        return ranked
    return ranked.unionByName(_rank_by_ranges(hot_df, order_col, hot_keys))


def _rank_by_ranges(df: DataFrame, order_col: str, hot_keys: HotKeys) -> DataFrame:
    bucketed = _with_range(df, order_col, hot_keys)
    group_window = Window.partitionBy(hot_keys.key)
    # Small enough to broadcast: a few rows per salt bucket, and the bucket count is bounded.
    offsets = (
        bucketed.groupBy(hot_keys.key, "_range")
        .count()
        .withColumn(
            "_offset",
            F.sum("count").over(group_window.orderBy("_range")) - F.col("count"),
        )
        .withColumn("group_rows", F.sum("count").over(group_window))
        .drop("count")
    )
    # All rows in an odd-numbered range tie, so they can be salted across any number of tasks.
    num_salt_buckets = F.when(F.col("_range") % 2 != 0, F.col("_slices")).otherwise(1)
    partition_cols = [hot_keys.key, "_range", "_salt"]
    # Partition by a hash of the keys: Spark drops constant keys from a window spec, which would
    # trigger a second shuffle if the data were partitioned by the keys themselves.
    range_window = Window.partitionBy("_piece", *partition_cols).orderBy(order_col)
    # Set the partition count explicitly. Duplicate rows compress to almost nothing, so adaptive
    # query execution would otherwise coalesce the salted partitions.
    num_tasks = task_count(
        df.sparkSession,
        2 * count_chunks(sum(hot_keys.counts.values()), hot_keys.slice_rows),
    )
    return (
        hot_keys.with_slices(bucketed, "_slices")
        .withColumn("_salt", salt(df, num_salt_buckets))
        .withColumn("_piece", F.xxhash64(*partition_cols))
        .repartition(num_tasks, "_piece")
        .withColumn("_within", F.rank().over(range_window) - 1)
        .join(F.broadcast(offsets), [hot_keys.key, "_range"])
        .withColumn("rows_before", F.col("_offset") + F.col("_within"))
        .select(*df.columns, "rows_before", "group_rows")
    )


def _with_range(df: DataFrame, order_col: str, hot_keys: HotKeys) -> DataFrame:
    """Add ``_range``, increasing with ``order_col``: odd for boundary values and nulls, else even.

    Boundaries are sampled, so a value frequent enough to fill a salt bucket becomes a boundary.
    They only affect partitioning, and are materialized so that all tasks use the same ones.
    """
    search_steps = (
        2 * count_chunks(max(hot_keys.counts.values()), hot_keys.slice_rows)
    ).bit_length()
    stride = min(SAMPLES_PER_RANGE, hot_keys.slice_rows)
    quantiles = F.filter(
        F.sort_array(F.collect_list(order_col)), lambda _, i: i % stride == stride - 1
    )
    boundaries = materialize(
        df.sample(fraction=stride / hot_keys.slice_rows, seed=0)
        .groupBy(hot_keys.key)
        .agg(
            F.slice(F.array_distinct(quantiles), 1, 2**search_steps - 1).alias("_cuts")
        )
    )
    value = F.col(order_col)
    num_below = F.col("_cuts_below")
    bucketed = df.join(F.broadcast(boundaries), hot_keys.key, "left").withColumn(
        "_cuts_below", F.lit(0)
    )
    for step in (2**power for power in reversed(range(search_steps))):
        above_boundary = F.get("_cuts", num_below + (step - 1)) < value
        bucketed = bucketed.withColumn(
            "_cuts_below", F.when(above_boundary, num_below + step).otherwise(num_below)
        )
    on_boundary = F.get("_cuts", num_below).eqNullSafe(value).cast("int")
    range_id = F.when(value.isNull(), -1).otherwise(2 * num_below + on_boundary)
    return bucketed.select(*df.columns, range_id.alias("_range"))
