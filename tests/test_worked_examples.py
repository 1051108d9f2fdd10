"""Test jobs on a small dataset against hand-calculated results."""

from datetime import timedelta
from math import sqrt

import pytest

from nextshelf.cli import JOBS
from tests.helpers import assert_same_rows, run_cases_concurrently, write_tables
from tests.odd_tables import FIRST_DAY


def vector(x, y=0.0):
    return [float(x), float(y)] + [0.0] * 18


def timestamp_for_day(day):
    return FIRST_DAY + timedelta(days=day)


def date(day):
    return timestamp_for_day(day).date()


TABLES = {
    # User 1 is the only active user, with eleven ratings (ten of them identical).
    "interactions": [
        *[(1, 10, 1, 4, 1)] * 10,
        (1, 20, 1, 2, 1),
        (2, 10, 1, 5, 1),
        (2, 10, 0, 3, 0),
        (2, 30, 1, 0, 1),
        (3, 20, 1, 6, 0),
        (None, 30, 2, None, None),
    ],
    # Predicted scores for books 10, 20 and 30 are 4, 3 and 1 for user 1, and 0, 2 and 4 for user 2.
    "user_factors": [(1, vector(1)), (2, vector(0, 1))],
    "book_factors": [(10, vector(4)), (20, vector(3, 2)), (30, vector(1, 4))],
    "book_genres": [
        (10, "crime"),
        (10, "crime"),
        (30, "crime"),
        (20, "poetry"),
        (40, "poetry"),
    ],
    "train_ratings": [
        (1, 10, 5),
        (2, 10, 3),
        (2, 20, 4),
        (4, 10, 1),
        (4, 20, 2),
        (4, 30, 3),
    ],
    "val_ratings": [(1, 20, 5), (1, 40, 2), (3, 10, 4), (1, None, 1)],
    "test_ratings": [(2, 30, 3), (2, 20, 4)],
    "shelf_events": [
        (1, timestamp_for_day(0), timestamp_for_day(0), 1, 10, None, None, None, 1),
        (2, timestamp_for_day(1), timestamp_for_day(1), 2, 20, 1, 5, 1, 0),
        (2, timestamp_for_day(1), timestamp_for_day(1), 2, 20, 1, 5, 1, 0),
        (3, timestamp_for_day(0), timestamp_for_day(3), 2, 20, 1, 1, 1, 0),
        (4, timestamp_for_day(1), timestamp_for_day(2), 5, 20, 1, 3, 1, 0),
        (5, timestamp_for_day(1), timestamp_for_day(1), 5, 40, 1, 2, 1, 0),
    ],
}

QUALITY_COUNTS = {
    "all_rows": 16,
    "null_user": 1,
    "null_book": 0,
    "null_rating": 1,
    "null_flag": 1,
    "bad_flag": 1,
    "bad_rating": 1,
    "rated_unread": 1,
    "reviewed_unread": 0,
    "extra_copies": 9,
    "conflicting_pair": 2,
}


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("worked"), **TABLES)


@pytest.fixture(scope="module")
def results(request, spark, data_dir):
    return run_cases_concurrently(
        request, "test_job", lambda name: JOBS[name](spark, data_dir).toArrow()
    )


def test_heldout_book_lists_are_split_into_parts(spark, data_dir):
    parts_df = JOBS["heldout_book_lists"](spark, data_dir, part_books=1).filter(
        "user_id = 1"
    )
    assert_same_rows(parts_df, [("val", 1, 1, (20,), 1, 1), ("val", 1, 2, (40,), 1, 1)])
