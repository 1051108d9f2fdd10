"""Streaming jobs that incrementally maintain tables from shelf events.

Spark's state store keeps the latest event for each user-book pair, including removals, so a late
or duplicate event can never overwrite a newer one. Each micro-batch upserts only the changed rows.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from nextshelf.functions.rules import (
    ACTIVITY_THRESHOLD,
    has_book,
    has_user_and_book,
    is_removal,
    is_qualifying_interaction,
)
from nextshelf.operators.changes import get_latest_events, latest_event
from nextshelf.operators.factor_model import FactorModel
from nextshelf.operators.skew import lookup
from nextshelf.operators.splitting import qualifying_ratings, with_split
from nextshelf.operators.top_k import ItemIndex, top_k_excluding
from nextshelf.session import run_concurrently
from nextshelf.sources.storage import materialize, run_folder
from nextshelf.sources.tables import (
    INTERACTIONS_SCHEMA,
    PAIR_KEYS,
    RATINGS_SCHEMA,
    read_table,
)
from nextshelf.streaming.feed import Feed, replay_events

SHELF_STATE_SCHEMA = f"{INTERACTIONS_SCHEMA}, event_id bigint, event_time timestamp"


def _is_rating() -> Column:
    return F.coalesce(is_qualifying_interaction() & ~is_removal(), F.lit(False))


def stream_shelf_state(
    spark: SparkSession, data_dir: str, out: str | None = None, feed: Feed | None = None
) -> DataFrame:
    """Upsert the latest state of each changed user-book pair into the ``shelves`` table.

    Events missing a user or book ID are deduplicated and written to the ``quarantine`` table.
    """
    run_dir = run_folder(spark, out, "shelf-state", [])
    feed = feed or replay_events(data_dir, run_dir)
    shelves_table = feed.table(run_dir / "shelves", SHELF_STATE_SCHEMA, PAIR_KEYS)
    quarantine_table = feed.table(
        run_dir / "quarantine", f"{SHELF_STATE_SCHEMA}, is_removed int", ["event_id"]
    )

    def process_batch(changes_df: DataFrame, version: int) -> None:
        valid_df = changes_df.filter(has_user_and_book()).withColumn(
            "is_deleted", is_removal()
        )
        run_concurrently(
            spark,
            [
                lambda: shelves_table.upsert(valid_df, version),
                lambda: quarantine_table.upsert(
                    changes_df.filter(~has_user_and_book()), version
                ),
            ],
        )

    quarantine_key = F.when(~has_user_and_book(), F.col("event_id")).alias(
        "incomplete_event"
    )
    latest_df = (
        feed.events(spark).groupBy(*PAIR_KEYS, quarantine_key).agg(latest_event())
    )
    feed.for_each_change(
        latest_df.select(*PAIR_KEYS, "latest.*"), run_dir, process_batch
    )
    return shelves_table.read()


def stream_active_users(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: Feed | None = None,
    threshold: int = ACTIVITY_THRESHOLD,
) -> DataFrame:
    """Track which users ``stayed`` in, ``joined`` or ``left`` the active set since the snapshot.

    The ``pairs`` table stores the qualifying row count per user-book pair. Each micro-batch computes
    deltas against it and applies them to the ``users`` table, avoiding a full recount.
    """
    run_dir = run_folder(spark, out, "live-active-users", [])
    feed = feed or replay_events(data_dir, run_dir)
    pairs_table = feed.table(
        run_dir / "pairs", "user_id bigint, book_id bigint, rows bigint", PAIR_KEYS
    )
    users_table = feed.table(
        run_dir / "users",
        "user_id bigint, snapshot_rows bigint, current_rows bigint",
        ["user_id"],
    )
    snapshot_df = qualifying_ratings(read_table(spark, data_dir, "interactions"))
    pair_counts_df = (
        snapshot_df.filter(has_book())
        .groupBy(PAIR_KEYS)
        .agg(F.count("*").alias("rows"))
    )
    user_counts_df = snapshot_df.groupBy("user_id").agg(
        F.count("*").alias("snapshot_rows"), F.count("*").alias("current_rows")
    )
    run_concurrently(
        spark,
        [
            lambda: pairs_table.replace(pair_counts_df, 0),
            lambda: users_table.replace(user_counts_df, 0),
        ],
    )

    def process_batch(changes_df: DataFrame, version: int) -> None:
        new_counts_df = changes_df.select(
            *PAIR_KEYS, _is_rating().cast("bigint").alias("rows")
        )
        old_counts_df = pairs_table.read(
            version - 1, matching=new_counts_df.select(PAIR_KEYS)
        )
        totals_df = (
            users_table.read(version - 1, matching=new_counts_df.select("user_id"))
            .union(new_counts_df.selectExpr("user_id", "0", "rows"))
            .union(old_counts_df.selectExpr("user_id", "0", "-rows"))
            .groupBy("user_id")
            .agg(
                *[F.sum(name).alias(name) for name in ("snapshot_rows", "current_rows")]
            )
        )
        run_concurrently(
            spark,
            [
                lambda: users_table.upsert(totals_df, version),
                lambda: pairs_table.upsert(new_counts_df, version),
            ],
        )

    feed.for_each_change(get_latest_events(feed.events(spark)), run_dir, process_batch)
    was_active = F.col("snapshot_rows") > threshold
    is_active = F.col("current_rows") > threshold
    status = (
        F.when(was_active & is_active, "stayed")
        .when(is_active, "joined")
        .otherwise("left")
    )
    return (
        users_table.read().filter(was_active | is_active).withColumn("status", status)
    )


def stream_maintain_splits(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: Feed | None = None,
    seed: int = 1,
) -> DataFrame:
    """Incrementally maintain the train, validation and test sets using the batch split rules.

    The ``ratings`` table also stores rows for users who are not active yet, with a null ``split``.
    Each micro-batch recomputes the split for affected users and upserts the rows that changed.
    """
    run_dir = run_folder(spark, out, "live-splits", [], seed=seed)
    feed = feed or replay_events(data_dir, run_dir)
    ratings_table = feed.table(
        run_dir / "ratings", f"{RATINGS_SCHEMA}, split string", PAIR_KEYS
    )

    def process_batch(changes_df: DataFrame, version: int) -> None:
        existing_df = ratings_table.read(
            version - 1, matching=changes_df.select("user_id")
        )
        unchanged_df = existing_df.join(
            changes_df, PAIR_KEYS, "left_anti"
        ).withColumnRenamed("split", "was")
        incoming_df = changes_df.filter(_is_rating()).select(
            *PAIR_KEYS, "rating", F.lit("changed").alias("was")
        )
        current_df = with_split(
            materialize(unchanged_df.unionByName(incoming_df)), seed
        )
        updates_df = current_df.filter("split IS DISTINCT FROM was").withColumn(
            "is_deleted", F.lit(False)
        )
        deletes_df = changes_df.filter(~_is_rating()).select(
            *PAIR_KEYS, F.lit(True).alias("is_deleted")
        )
        ratings_table.upsert(
            updates_df.unionByName(deletes_df, allowMissingColumns=True), version
        )

    feed.for_each_change(get_latest_events(feed.events(spark)), run_dir, process_batch)
    return ratings_table.read().dropna(subset="split")


def stream_refresh_recommendations(
    spark: SparkSession,
    data_dir: str,
    out: str | None = None,
    feed: Feed | None = None,
    k: int = 10,
) -> DataFrame:
    """Refresh a user's top-k unshelved books in the ``lists`` table when their shelf changes.

    Shelving a book that was not recommended does not affect the top k, so the catalogue is
    rescored only for new users, for removals, and when a recommended book is shelved.
    """
    run_dir = run_folder(spark, out, "live-recommendations", [], k=k)
    feed = feed or replay_events(data_dir, run_dir)
    model = FactorModel.stored(spark, data_dir)
    shelves_table = feed.table(
        run_dir / "shelves", "user_id bigint, book_id bigint", PAIR_KEYS
    )
    recs_table = feed.table(
        run_dir / "lists",
        "user_id bigint, books array<struct<place: int, book_id: bigint, score: double>>",
        ["user_id"],
    )
    snapshot_df = read_table(spark, data_dir, "interactions").select(PAIR_KEYS)
    shelves_table.replace(model.known(snapshot_df).distinct(), 0)
    item_index = ItemIndex.of(model.books)

    def process_batch(changes_df: DataFrame, version: int) -> None:
        known_changes_df = model.known(changes_df).withColumn(
            "is_deleted", is_removal()
        )
        previous_recs_df = recs_table.read(
            version - 1, matching=changes_df.select("user_id")
        )
        stale_df = lookup(changes_df, previous_recs_df, "user_id", "left").filter(
            is_removal()
            | F.expr("books IS NULL OR array_contains(books.book_id, book_id)")
        )
        model_subset, _ = run_concurrently(
            spark,
            [
                lambda: model.for_users(stale_df),
                lambda: shelves_table.upsert(known_changes_df, version),
            ],
        )
        top_k_df = top_k_excluding(
            model_subset.users, item_index, k, partial(shelves_table.read, version)
        )
        entries_df = top_k_df.select(
            "user_id", F.struct("place", "book_id", "score").alias("entry")
        )
        # Include users who have shelved every book, so an empty list overwrites their stale one.
        padded_entries_df = entries_df.unionByName(
            model_subset.users.select("user_id"), allowMissingColumns=True
        )
        ranked_books = F.sort_array(F.collect_list("entry")).alias("books")
        recs_table.upsert(
            padded_entries_df.groupBy("user_id").agg(ranked_books), version
        )

    feed.for_each_change(get_latest_events(feed.events(spark)), run_dir, process_batch)
    return recs_table.read().select("user_id", F.inline("books"))
