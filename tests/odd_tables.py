"""Small test tables of edge-case rows. All data, including the corrupted text, is synthetic."""

import json
import random
from datetime import datetime, timedelta, timezone

HEADER = "user_id,book_id,is_read,rating,is_reviewed"
BULK_USER, BESTSELLER = 2**40, 7
# User and book ids overlap, and both include the minimum and maximum 64-bit values.
USERS = [BULK_USER, -(2**63), 2**63 - 1, -5, *range(36)]
BOOKS = [-(2**63), 2**63 - 1, 2**53 + 1, 2**53 + 2, -3, *range(110)]
GENRES = [
    "poetry",
    "Poetry",
    "poetry ",
    "crime, mystery",
    "café",
    "café",
    "旅",
    "",
    None,
]
FIRST_DAY = datetime(2024, 3, 7, tzinfo=timezone.utc)

EDGE_CASE_LINES = [
    "",
    "   ",
    "\t",
    HEADER,
    HEADER.upper(),
    '"user_id","book_id","is_read","rating","is_reviewed"',
    "1;2;1;5;1",
    "1,2",
    "1,2,1,5,1,",
    "1,2,1,5,1," + "spilled, text " * 3000,
    '"1","2","1","5","1"',
    '1,"2,3",1,5,1',
    '"",2,1,5,1',
    ",,,,",
    "#1,2,1,5,1",
    "1,\\N,1,5,1",
    "1,2,1, 5,1",
    "1,2,1,5,1 ",
    "+1,-2,1,+05,1",
    "1,2,1,4.0,1",
    "1,2,1,٤,1",
    "1,2,2,6,-1",
    "1,2,1,2147483648,1",
    "9223372036854775808,-9223372036854775808,1,5,1",
    "0000000000000000000000001,2,1,5,1",
]


def edge_case_tables():
    """Return rows per table with nulls, duplicates, ties, leakage and skew (one user has a third of the rows)."""
    rng = random.Random(7)

    def sample_user_book():
        user_id = BULK_USER if rng.random() < 1 / 3 else rng.choice(USERS)
        return user_id, BESTSELLER if rng.random() < 0.1 else rng.choice(BOOKS)

    def make_interaction():
        flags = [rng.choice([1] * 8 + [0, 2, -1]) for _ in range(2)]
        row = (
            *sample_user_book(),
            flags[0],
            rng.choice([1, 2, 3, 4, 5, 5, 0, 6, -1]),
            flags[1],
        )
        return tuple(None if rng.random() < 0.04 else value for value in row)

    def make_ratings(count, *extra_rows):
        rows = [(*sample_user_book(), rng.randint(1, 5)) for _ in range(count)]
        return rows + rows[:9] + [(1, None, 3), (900, None, 4), *extra_rows]

    def make_vector():
        return [rng.randint(-8, 16) / 16 for _ in range(20)]

    def make_factors(ids):
        shared_vector = make_vector()
        return [
            (
                i,
                rng.choice(
                    [shared_vector, [0.0] * 20] + [make_vector() for _ in range(6)]
                ),
            )
            for i in ids
        ]

    def make_line_rows(file_id, first_line, other_lines):
        return [
            (file_id, line_no, text)
            for line_no, text in enumerate([first_line, *other_lines], 1)
        ]

    def make_csv_lines(count):
        return [
            ",".join("" if v is None else str(v) for v in make_interaction())
            for _ in range(count)
        ]

    def make_event(event_id):
        event_time = FIRST_DAY + timedelta(hours=6 * rng.randrange(24))
        received_time = event_time + timedelta(hours=rng.choice([0, 0, 0, 24, 25, 200]))
        nullable_event_time = None if rng.random() < 0.05 else event_time
        return (
            event_id,
            nullable_event_time,
            received_time,
            *make_interaction(),
            rng.choice([0] * 6 + [1, 2, None]),
        )

    events = [make_event(event_id) for event_id in range(1500)]
    isolated_ratings = [(800, 801, 5), (801, 801, 4), (801, 802, 2), (802, 803, 1)]
    return {
        "interactions": [make_interaction() for _ in range(2000)]
        + [(3, BESTSELLER, 1, 5, 1)] * 300
        + [
            (user_id, book_id, 1, 3, 1) for user_id in range(4) for book_id in range(11)
        ],
        "interaction_lines": make_line_rows(
            1, HEADER, EDGE_CASE_LINES + make_csv_lines(1100)
        )
        + make_line_rows(-2, "", make_csv_lines(200))
        + make_line_rows(2**40, "4,4,1,4,1", make_csv_lines(200))
        + make_line_rows(4, HEADER, []),
        "train_ratings": make_ratings(
            900, *isolated_ratings, *[(3, BESTSELLER, 4)] * 100
        ),
        "val_ratings": make_ratings(
            240, (901, 1, 5), (1, 901, 2), (902, 902, 3), (2, 2, 9)
        ),
        "test_ratings": make_ratings(120, (901, 2, 1), (800, 1, 4)),
        "user_factors": make_factors(USERS[:30] + [903]),
        "book_factors": make_factors(BOOKS[:80] + [904]),
        "factor_files": list(enumerate(_factor_bodies(make_vector), -1)),
        "genre_files": list(enumerate(_genre_bodies(), -1)),
        "book_genres": [
            (rng.choice(BOOKS + [None]), rng.choice(GENRES)) for _ in range(200)
        ]
        + [(904, "twin b"), (904, "twin a"), (904, "twin c")],
        "shelf_events": events + events[::7],
    }


def _factor_bodies(make_vector):
    def make_entries(count):
        return [[book_id, make_vector()] for book_id in BOOKS[:count]]

    edge_case_entries = [
        [None, make_vector()],
        [1.0, make_vector()],
        ["1", make_vector()],
        [2**63, make_vector()],
        [True, make_vector()],
        [1],
        [1, None],
        [1, make_vector(), 0],
        [1, make_vector()[1:]],
        [1, [*make_vector(), 0]],
        [1, [None, *make_vector()[1:]]],
        [1, ["0.5", *make_vector()[1:]]],
        [1, [True, *make_vector()[1:]]],
        [1, [[0], *make_vector()[1:]]],
        [1, json.dumps(make_vector())],
        {"id": 1},
        None,
        5,
        [5, [1, -2, 1e-30, *make_vector()[3:]]],
    ]
    valid_json = json.dumps(make_entries(3))
    return [
        json.dumps(make_entries(40)),
        json.dumps(make_entries(9), indent=2),
        json.dumps(edge_case_entries),
        json.dumps([[1, [123456, *make_vector()[1:]]]]).replace("123456", "1e999"),
        valid_json[:-9],
        valid_json + " x",
        valid_json + valid_json,
        "",
        "[]",
        "null",
        '{"1": [1]}',
    ]


def _genre_bodies():
    books_by_genre = {
        "poetry": BOOKS[:12] + [1, 1],
        "café": [1, 2],
        "旅": [3],
        "a, b": [4],
        "": [5],
    }
    return [
        json.dumps(books_by_genre),
        json.dumps(books_by_genre, ensure_ascii=False, indent=1),
        json.dumps(
            {
                "Poetry": [None, 1.0, "2", [3], True, 2**63, 6],
                "x": None,
                "y": 7,
                "z": [],
            }
        ),
        json.dumps(books_by_genre)[:-3],
        json.dumps(books_by_genre) + "}",
        "",
        "{}",
        "[[1]]",
    ]
