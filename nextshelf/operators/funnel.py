"""Funnel metrics for a sequence of cumulative filters."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from nextshelf.sources.tables import PAIR_KEYS


def summarise_funnel(
    df: DataFrame, num_stages: int, count_pairs: bool = False
) -> DataFrame:
    """Return funnel metrics per ``stage_no``, given each row's ``depth`` (number of stages passed).

    The metrics are ``row_count, row_share, mean_rating, user_count, book_count``, plus
    ``pair_count`` if ``count_pairs`` is set. An id is counted in every stage up to its maximum
    depth, so one shuffle computes the distinct counts for all stages.
    """
    unit_keys = {
        "user": ["user_id"],
        "book": ["book_id"],
        **({"pair": PAIR_KEYS} if count_pairs else {}),
    }
    unit_sql = """CASE
        WHEN grouping(level) = 0 THEN 'rows'
        WHEN user_id IS NOT NULL AND book_id IS NOT NULL THEN 'pair'
        WHEN user_id IS NOT NULL AND grouping(book_id) = 1 THEN 'user'
        WHEN book_id IS NOT NULL AND grouping(user_id) = 1 THEN 'book'
    END"""
    totals = (
        df.withColumn("level", F.col("depth"))
        .groupingSets([["level"], *unit_keys.values()], *PAIR_KEYS, "level")
        .agg(
            F.expr(unit_sql).alias("unit"),
            F.max("depth").alias("depth"),
            F.count("*").alias("rows"),
            F.sum("rating").alias("stars"),
        )
    )

    def build_stage_sql(stage: int) -> str:
        stage_filter = f"FILTER (WHERE unit = 'rows' AND depth >= {stage})"
        count_exprs = (
            f"count_if(unit = '{unit}' AND depth >= {stage}) AS {unit}_count"
            for unit in unit_keys
        )
        return f"""struct(
            {stage} AS stage_no,
            nvl(sum(rows) {stage_filter}, 0) AS row_count,
            nvl(sum(rows) {stage_filter}, 0) / sum(rows) FILTER (WHERE unit = 'rows') AS row_share,
            sum(stars) {stage_filter} / sum(rows) {stage_filter} AS mean_rating,
            {", ".join(count_exprs)}
        )"""

    stage_metrics = F.array(
        *[F.expr(build_stage_sql(stage)) for stage in range(1, num_stages + 1)]
    )
    return totals.agg(stage_metrics.alias("stages")).select(F.inline("stages"))
