"""Test streaming jobs with mid-batch failures, out-of-order events and duplicate events."""

import random
import time
from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor

import numpy as np
import pytest

from nextshelf.cli import JOBS
from nextshelf.operators.shells import ShellIndex
from nextshelf.plans.preparation import make_splits
from nextshelf.statements import sql_statements
from nextshelf.streaming.feed import Feed
from nextshelf.streaming.monitoring import reading_windows
from tests.brute_force import Model, row_counts, swap_user_and_book, user_groups
from tests.helpers import (
    assert_same_rows,
    sorted_rows,
    settings,
    sql,
    stopped_at,
    stored,
    write_table,
    write_tables,
)
from tests.odd_tables import BULK_USER, FIRST_DAY, HEADER, edge_case_tables

# The table that each job writes last in its second batch.
SECOND_BATCH_PATHS = {
    "stream_shelf_state": "shelves/0000000002-changes",
    "stream_active_users": "users/0000000002-changes",
    "stream_refresh_recommendations": "lists/0000000002-changes",
    "stream_daily_model_error": "days/0000000002-full",
    "stream_cold_start_queue": "queue/0000000002-changes",
    "stream_trending_books": "charts/0000000002-full",
}


def delete_last_commit(out):
    """Simulate a failure after the job writes its tables but before Spark commits the batch."""
    commits_dir = out / "checkpoint" / "commits"
    last_commit = max(file.name for file in commits_dir.glob("[0-9]*"))
    for name in (last_commit, f".{last_commit}.crc"):
        (commits_dir / name).unlink(missing_ok=True)


def run_with_restarts(spark, name, failure_path, odd_dir, tmp_path):
    """Yield the job's result and matching input directory after the first run and after recovery."""
    tables = edge_case_tables()
    out = tmp_path / "out"
    feed_dir = tmp_path / "feed"
    events = tables.pop("shelf_events")
    random.Random(1).shuffle(events)
    feed_dir.mkdir()

    def run_job():
        return JOBS[name](spark, odd_dir, out, Feed(feed_dir))

    write_table(feed_dir / "first.parquet", "shelf_events", events[:1_000])
    yield run_job(), write_tables(
        tmp_path / "so_far", shelf_events=events[:1_000], **tables
    )
    delete_last_commit(out)
    write_table(feed_dir / "second.parquet", "shelf_events", events[900:])
    with stopped_at(failure_path):
        run_job()
    yield run_job(), odd_dir


@pytest.mark.parametrize("name", SECOND_BATCH_PATHS)
def test_output_matches_sql_after_each_batch_across_restarts(
    spark, odd_dir, tmp_path, name
):
    for result_df, data_dir in run_with_restarts(
        spark, name, SECOND_BATCH_PATHS[name], odd_dir, tmp_path
    ):
        assert_same_rows(result_df, sql(data_dir, sql_statements()[name]))


def batch_splits(spark, data_dir, state_dir, seed=1):
    state = [
        row[:5]
        for row in sorted_rows(sql(data_dir, sql_statements()["stream_shelf_state"]))
    ]
    path = write_tables(state_dir, interactions=state) + "/interactions.parquet"
    return make_splits(spark, path, sample_size=1, seed=seed, input_format="parquet")


def test_streaming_splits_match_batch_splits_across_restarts(spark, odd_dir, tmp_path):
    failure_path = "ratings/0000000002-changes"
    runs = run_with_restarts(
        spark, "stream_maintain_splits", failure_path, odd_dir, tmp_path
    )
    for i, (result_df, data_dir) in enumerate(runs):
        assert_same_rows(
            result_df, batch_splits(spark, data_dir, tmp_path / f"state-{i}")
        )


def test_streaming_splits_hold_out_half_of_hot_user_ratings(
    spark, tight_limits, odd_dir, tmp_path
):
    rows = sorted_rows(JOBS["stream_maintain_splits"](spark, odd_dir, seed=5))
    assert user_groups(rows)[BULK_USER] != "train"
    assert_same_rows(rows, batch_splits(spark, odd_dir, tmp_path, seed=5))


def test_csv_ingest_is_exactly_once_across_restarts(spark, tmp_path, out):
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    for user in range(3):
        (feed_dir / f"{user}.csv").write_text(
            f"{HEADER}\n{user},1,1,5,1\n{user},2,0,5,1\n"
        )
        result_df = JOBS["stream_csv_ingest"](
            spark, tmp_path, out, Feed(feed_dir, files_per_batch=1)
        )
        assert_same_rows(
            result_df, [(ingested_user, 1, 5) for ingested_user in range(user + 1)]
        )
        delete_last_commit(out)


def test_recommendations_reflect_shelf_events_and_skip_unneeded_writes(
    spark, tmp_path, out
):
    data_dir = write_tables(
        tmp_path,
        user_factors=[(1, [1.0] * 20)],
        book_factors=[(book, [float(book)] * 20) for book in (1, 2, 3)],
    )
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    # (book_id, is_removed, expected recommendations after the event)
    steps = [(1, 0, [3]), (2, 0, [3]), (3, 0, []), (2, 1, [2])]
    for event_id, (book, is_removed, expected) in enumerate(steps):
        event = (event_id, FIRST_DAY, FIRST_DAY, 1, book, 1, 5, 1, is_removed)
        write_table(feed_dir / f"{event_id}.parquet", "shelf_events", [event])
        recs_df = JOBS["stream_refresh_recommendations"](
            spark, data_dir, out, Feed(feed_dir), k=1
        )
        assert [row.book_id for row in recs_df.collect()] == expected
    assert stored(out / "lists" / "0000000002-changes") == []


def test_large_catalogue_index_is_reused_across_batches(
    spark, tmp_path, out, monkeypatch
):
    build_index, indexes = ShellIndex.of, []

    def build_index_spy(*args):
        indexes.append(build_index(*args))
        return indexes[-1]

    monkeypatch.setattr(ShellIndex, "of", build_index_spy)
    data_dir = write_tables(
        tmp_path,
        user_factors=[(user, [1.0] * 20) for user in (1, 2)],
        book_factors=[(book, [float(book)] * 20) for book in range(40)],
        interactions=[(2, book, 1, 5, 1) for book in range(20, 40)],
    )
    feed_dir = tmp_path / "feed"
    feed_dir.mkdir()
    # (user_id, book_id, is_removed)
    for event_id, (user, book, is_removed) in enumerate([(1, 39, 0), (2, 25, 1)]):
        event = (event_id, FIRST_DAY, FIRST_DAY, user, book, 1, 5, 1, is_removed)
        write_table(feed_dir / f"{event_id}.parquet", "shelf_events", [event])
    feed = Feed(feed_dir, files_per_batch=1)
    with settings(spark, {"spark.nextshelf.shard_vectors": 15}):
        recs_df = JOBS["stream_refresh_recommendations"](
            spark, data_dir, out, feed, k=2
        )
    assert_same_rows(
        recs_df.drop("score"), [(1, 1, 38), (1, 2, 37), (2, 1, 25), (2, 2, 19)]
    )
    assert len(indexes) == 1


def test_events_are_deduplicated_before_shuffle(spark, small_dir):
    events_df = spark.read.parquet(f"{small_dir}/shelf_events.parquet")
    plan = reading_windows(events_df, 7)._jdf.queryExecution().executedPlan().toString()
    post_shuffle, pre_shuffle = plan.split("Exchange")
    assert "partial_collect_set" in pre_shuffle and "sequence(" not in pre_shuffle
    assert "collect_set" in post_shuffle


def test_running_stream_ingests_new_files_until_stopped(spark, odd_dir, tmp_path, out):
    feed_dir = tmp_path / "feed"
    events = edge_case_tables()["shelf_events"]
    feed_dir.mkdir()
    feed = Feed(feed_dir, interval="1 second")
    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(JOBS["stream_shelf_state"], spark, odd_dir, out, feed)
        for batch_id, batch_events in enumerate((events[:900], events[900:])):
            write_table(tmp_path / "arriving", "shelf_events", batch_events)
            (tmp_path / "arriving").rename(feed_dir / f"{batch_id}.parquet")
            commit_path, deadline = (
                out / f"checkpoint/commits/{batch_id}",
                time.monotonic() + 120,
            )
            while not commit_path.exists() and time.monotonic() < deadline:
                time.sleep(0.2)
        for query in spark.streams.active:
            query.stop()
    assert_same_rows(
        future.result(), sql(odd_dir, sql_statements()["stream_shelf_state"])
    )
    null_key_event_ids = {(event[0],) for event in events if None in event[3:5]}
    assert set(stored(out / "quarantine", "event_id")) == null_key_event_ids


def reference_factor_update(factors, fixed_factors, ratings, reg_param):
    groups = defaultdict(list)
    for entity_id, other_id, rating in ratings:
        groups[entity_id].append(
            [
                *fixed_factors[other_id],
                rating - np.dot(factors[entity_id], fixed_factors[other_id]),
            ]
        )
    updated_factors = dict(factors)
    for entity_id, group in groups.items():
        inputs = np.array(group)[:, :-1]
        residuals = np.array(group)[:, -1]
        step = np.linalg.solve(
            inputs.T @ inputs + reg_param * np.eye(20), inputs.T @ residuals
        )
        updated_factors[entity_id] = factors[entity_id] + step
    return updated_factors


def test_online_factor_updates_match_reference_across_restarts(
    spark, odd_dir, tmp_path
):
    users, books = (
        dict(stored(f"{odd_dir}/{side}_factors.parquet")) for side in ("user", "book")
    )
    mean_user, mean_book = (
        np.mean(list(factors.values()), axis=0) for factors in (users, books)
    )
    ratings_query = """SELECT DISTINCT event_id, user_id, book_id, rating FROM shelf_events
        WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0 AND is_removed IS DISTINCT FROM 1
        AND user_id IS NOT NULL AND book_id IS NOT NULL"""
    name, failure_path, seen = (
        "stream_online_factor_updates",
        "factors/0000000002-changes",
        set(),
    )
    for result_df, data_dir in run_with_restarts(
        spark, name, failure_path, odd_dir, tmp_path
    ):
        events = set(sorted_rows(sql(data_dir, ratings_query)))
        batch, seen = [event[1:] for event in events - seen], events
        users = {user: mean_user for user, _, _ in batch} | users
        books = {book: mean_book for _, book, _ in batch} | books
        users = reference_factor_update(users, books, batch, 10)
        books = reference_factor_update(books, users, swap_user_and_book(batch), 10)

        actual_rows = result_df.collect()
        expected_counts = row_counts(event[1:] for event in events)
        assert len(actual_rows) == len(users) + len(books)
        for row in actual_rows:
            expected_features = (users if row.side == "user" else books)[row.entity_id]
            assert row.features == pytest.approx(expected_features, abs=1e-5)
            assert row.rating_count == expected_counts[row.side, row.entity_id]


def test_online_updates_do_not_increase_rmse_on_later_ratings(
    spark, medium_dir, tmp_path, out
):
    events = sorted(
        stored(f"{medium_dir}/shelf_events.parquet"), key=lambda event: event[2]
    )
    cutoff = len(events) * 3 // 4
    factor_tables = {
        f"{s}_factors": stored(f"{medium_dir}/{s}_factors.parquet")
        for s in ("user", "book")
    }
    data_dir = write_tables(tmp_path, shelf_events=events[:cutoff], **factor_tables)
    JOBS["stream_online_factor_updates"](spark, data_dir, out).write.parquet(
        str(out / "final")
    )

    initial_model = Model(*map(dict, factor_tables.values()))
    updated_model = Model.read(out / "final")
    holdout = [
        (e[3], e[4], e[6])
        for e in events[cutoff:]
        if e[5] == e[7] == 1 and (e[6] or 0) > 0
    ]
    assert len(stored(out / "errors")) == 3
    assert len(updated_model.known(holdout)) > len(initial_model.known(holdout))
    assert updated_model.rmse(initial_model.known(holdout)) <= initial_model.rmse(
        holdout
    )
