"""Running aggregates over events. Later updates to a user-book pair do not retract earlier events."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from nextshelf.functions.rules import (
    has_user_and_book,
    is_removal,
    is_qualifying_interaction,
)
from nextshelf.operators import metrics
from nextshelf.operators.factor_model import ENTITY_KEYS, FactorModel, explode_entities
from nextshelf.session import run_concurrently
from nextshelf.sources.storage import materialize, run_folder
from nextshelf.sources.tables import PAIR_KEYS
from nextshelf.sources.versioned import VersionedTable
from nextshelf.streaming.feed import Feed, replay_events

DAY_MICROS = 24 * 60 * 60 * 1_000_000


def new_ratings(events: DataFrame) -> DataFrame:
    """Return events that mark a book read, reviewed and rated, deduplicated across micro-batches.

    Unlike ``dropDuplicates``, an aggregation combines duplicates before the shuffle, so a producer
    that keeps resending an event cannot overload a task. In a streaming query, the current
    timestamp identifies the micro-batch and is stable across retries.
    """
    first_values = [
        F.first(name).alias(name)
        for name in ("event_time", "received_at", *PAIR_KEYS, "rating")
    ]
    return (
        events.filter(is_qualifying_interaction() & ~is_removal())
        .withColumn("batch", F.current_timestamp())
        .groupBy("event_id")
        .agg(*first_values, (F.min("batch") == F.max("batch")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


def _utc_day(column: str) -> Column:
    """Return the UTC date of a timestamp column, regardless of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(column) / 86_400).cast("int"))


def stream_daily_model_error(
    spark: SparkSession, data_dir: str, out: str | None = None, feed: Feed | None = None
) -> DataFrame:
    """Track the stored model's daily RMSE and prediction coverage on new ratings.

    Events delayed by more than a day are counted as late but still aggregated by event date.
    """
    run_dir = run_folder(spark, out, "daily-error", [])
    feed = feed or replay_events(data_dir, run_dir)
    model = FactorModel.stored(spark, data_dir)
    daily_metrics = VersionedTable(
        run_dir / "days",
        "event_date date, event_count bigint, late_count bigint, scored_count bigint, "
        "squared_errors double, rmse double",
    )
    delay_micros = F.unix_micros("received_at") - F.unix_micros("event_time")
    metric_exprs = {
        "event_count": F.lit(1),
        "late_count": (delay_micros > DAY_MICROS).cast("int"),
        "scored_count": F.col("prediction").isNotNull().cast("int"),
        "squared_errors": metrics.error() ** 2,
    }

    def process_batch(ratings: DataFrame, version: int) -> None:
        totals = (
            model.predict(ratings, keep_unscored=True)
            .withColumns({"event_date": _utc_day("event_time"), **metric_exprs})
            .select("event_date", *metric_exprs)
            .unionByName(daily_metrics.read(version - 1).drop("rmse"))
            .groupBy("event_date")
            .agg(*[F.sum(name).alias(name) for name in metric_exprs])
            .withColumn(
                "rmse", F.expr("sqrt(try_divide(squared_errors, scored_count))")
            )
        )
        daily_metrics.replace(totals, version)

    timestamped_events = feed.events(spark).filter("event_time IS NOT NULL")
    feed.for_each_change(new_ratings(timestamped_events), run_dir, process_batch)
    return daily_metrics.read().drop("squared_errors")


def stream_cold_start_queue(
    spark: SparkSession, data_dir: str, out: str | None = None, feed: Feed | None = None
) -> DataFrame:
    """Maintain a ``queue`` table of users and books that have ratings but no factor vector."""
    run_dir = run_folder(spark, out, "cold-start-queue", [])
    feed = feed or replay_events(data_dir, run_dir)
    factors = FactorModel.stored(spark, data_dir).factors()
    queue = feed.table(
        run_dir / "queue",
        "side string, entity_id bigint, event_count bigint, "
        "first_seen timestamp, last_seen timestamp",
        ["entity_id", "side"],
    )
    agg_exprs = [
        F.sum("event_count").alias("event_count"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
    ]

    def process_batch(ratings: DataFrame, version: int) -> None:
        entity_events = explode_entities(ratings, "event_time").selectExpr(
            *ENTITY_KEYS,
            "1 AS event_count",
            "event_time AS first_seen",
            "event_time AS last_seen",
        )
        cold_start = (
            entity_events.groupBy(ENTITY_KEYS)
            .agg(*agg_exprs)
            .join(factors, ENTITY_KEYS, "left_anti")
        )
        existing = queue.read(version - 1, matching=cold_start.select(ENTITY_KEYS))
        queue.upsert(
            cold_start.unionByName(existing).groupBy(ENTITY_KEYS).agg(*agg_exprs),
            version,
        )

    feed.for_each_change(
        new_ratings(feed.events(spark).filter(has_user_and_book())),
        run_dir,
        process_batch,
    )
    return queue.read()


def stream_trending_books(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: Feed | None = None,
    days: int = 7,
    k: int = 10,
) -> DataFrame:
    """Maintain a ``charts`` table of the top ``k`` books by distinct readers per sliding window.

    Windows are ``days`` days long and start at each UTC midnight. Each batch is pre-aggregated by
    user and book before the shuffle. ``readers`` tracks the windows already counted for each pair,
    so only new windows increment ``counts``.

    Reader counts never decrease, so only the previous top ``k`` and books with updated counts need
    to be ranked. This avoids re-ranking the full catalogue.
    """
    run_dir = run_folder(spark, out, "trending", [], days=days, k=k)
    feed = feed or replay_events(data_dir, run_dir)
    charts = VersionedTable(
        run_dir / "charts",
        "window_start date, place int, book_id bigint, reader_count bigint",
    )
    readers = feed.table(
        run_dir / "readers",
        "user_id bigint, book_id bigint, counted array<date>",
        PAIR_KEYS,
    )
    group_keys = ["book_id", "window_start"]
    counts = feed.table(
        run_dir / "counts",
        "book_id bigint, window_start date, reader_count bigint",
        group_keys,
    )
    rank_window = Window.partitionBy("window_start").orderBy(
        F.desc("reader_count"), "book_id"
    )

    def process_batch(events: DataFrame, version: int) -> None:
        pairs = reading_windows(events, days)
        existing = readers.read(version - 1, matching=pairs.select(PAIR_KEYS))
        new_windows = materialize(
            pairs.join(existing, PAIR_KEYS, "left")
            .withColumn("counted", F.coalesce("counted", F.array()))
            .withColumn("windows", F.array_except("windows", "counted"))
            .filter("size(windows) > 0")
        )
        increments = new_windows.select(
            "book_id", F.explode("windows").alias("window_start")
        )
        increments = increments.groupBy(group_keys).agg(
            F.count("*").alias("reader_count")
        )
        updated_counts = materialize(
            increments.unionByName(
                counts.read(version - 1, matching=increments.select(group_keys))
            )
            .groupBy(group_keys)
            .agg(F.sum("reader_count").alias("reader_count"))
        )
        ranked = (
            updated_counts.unionByName(charts.read(version - 1).drop("place"))
            .groupBy(group_keys)
            .agg(F.max("reader_count").alias("reader_count"))
            .withColumn("place", F.row_number().over(rank_window))
        )
        updated_readers = new_windows.withColumn(
            "counted", F.concat("counted", "windows")
        )
        run_concurrently(
            spark,
            [
                lambda: readers.upsert(updated_readers, version),
                lambda: counts.upsert(updated_counts, version),
                lambda: charts.replace(ranked.filter(F.col("place") <= k), version),
            ],
        )

    is_read_event = (
        has_user_and_book()
        & ~is_removal()
        & F.expr("is_read = 1 AND event_time IS NOT NULL")
    )
    read_events = (
        feed.events(spark).filter(is_read_event).select(*PAIR_KEYS, "event_time")
    )
    feed.for_each_change(read_events, run_dir, process_batch)
    return charts.read()


def reading_windows(events: DataFrame, days: int) -> DataFrame:
    """Assign events to sliding windows and return ``user_id, book_id, windows``.

    ``windows`` holds the distinct start dates of the windows that contain the pair's events.
    """
    pairs = events.groupBy(PAIR_KEYS).agg(
        F.collect_set(_utc_day("event_time")).alias("days")
    )
    window_starts = F.transform(
        "days", lambda day: F.sequence(F.date_sub(day, days - 1), day)
    )
    return pairs.select(
        *PAIR_KEYS, F.array_distinct(F.flatten(window_starts)).alias("windows")
    )
