"""Apply a change feed of shelf events to a snapshot, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from nextshelf.functions.rules import has_user_and_book, is_removal
from nextshelf.operators.skew import lookup_pairs
from nextshelf.sources.tables import PAIR_KEYS


def latest_event() -> Column:
    """Aggregate to the latest event by time, then highest id. Null times sort earliest."""
    event = F.struct(
        "event_time", "event_id", "is_read", "rating", "is_reviewed", "is_removed"
    )
    return F.max(event).alias("latest")


def get_latest_events(events: DataFrame) -> DataFrame:
    """Return the latest event for each user-book pair, including removals.

    Events missing either key are dropped. Also supports streaming DataFrames.
    """
    return (
        events.filter(has_user_and_book())
        .groupBy(PAIR_KEYS)
        .agg(latest_event())
        .select(*PAIR_KEYS, "latest.*")
    )


def apply_events(snapshot: DataFrame, latest_events: DataFrame) -> DataFrame:
    """Apply the materialised ``get_latest_events`` output to the snapshot as upserts and deletes.

    Adds an ``origin`` column: ``snapshot``, ``updated`` or ``inserted``.
    """
    changed_keys = latest_events.select(PAIR_KEYS)
    unchanged = lookup_pairs(snapshot, changed_keys, "left_anti").withColumn(
        "origin", F.lit("snapshot")
    )
    existing_keys = lookup_pairs(
        snapshot.select(PAIR_KEYS), changed_keys, "left_semi"
    ).distinct()
    upserts = (
        latest_events.filter(~is_removal())
        .join(existing_keys.withColumn("origin", F.lit("updated")), PAIR_KEYS, "left")
        .fillna({"origin": "inserted"})
        .select(*snapshot.columns, "origin")
    )
    return upserts.unionByName(unchanged)
