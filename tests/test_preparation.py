from collections import Counter

import pytest

from nextshelf.plans import preparation
from nextshelf.statements import sql_statements
from tests.brute_force import user_groups
from tests.helpers import (
    assert_same_rows,
    file_mtimes,
    sorted_rows,
    sql,
    stopped_at,
    stored,
    within_binomial_tolerance,
    write_tables,
)
from tests.odd_tables import HEADER

SPLIT_SHARES = {"train": 0.6, "val": 0.2, "test": 0.2}


def active_ratings(data_dir, source="interactions"):
    return sorted_rows(
        sql(
            data_dir,
            f"""SELECT user_id, book_id, rating FROM {source}
            WHERE is_read = 1 AND is_reviewed = 1 AND rating > 0 AND user_id IS NOT NULL
            QUALIFY count(*) OVER (PARTITION BY user_id) > 10""",
        )
    )


def make_interactions(counts):
    return [
        (user, book, 1, 4, 1) for user, count in counts.items() for book in range(count)
    ]


def test_splits_cover_all_active_users(spark, any_limits, odd_dir, out):
    rows = sorted_rows(preparation.prepare_splits_all_users(spark, odd_dir, out))
    assert_same_rows([row[:3] for row in rows], active_ratings(odd_dir))
    assert set(user_groups(rows).values()) == set(SPLIT_SHARES)
    for split in SPLIT_SHARES:
        expected = [row[:3] for row in rows if row[3] == split]
        assert_same_rows(stored(out / f"{split}_ratings.parquet"), expected)


def test_samples_ten_percent_of_users_with_all_their_ratings(spark, large_dir):
    rows = sorted_rows(preparation.prepare_splits(spark, large_dir))
    active = active_ratings(large_dir, f"({sql_statements()['load_interaction_csv']})")
    groups = user_groups(rows)
    assert_same_rows(
        [row[:3] for row in rows], [row for row in active if row[0] in groups]
    )
    assert within_binomial_tolerance(len(groups), len({row[0] for row in active}), 0.1)
    sizes = Counter(groups.values())
    assert all(
        within_binomial_tolerance(sizes[s], len(groups), ratio)
        for s, ratio in SPLIT_SHARES.items()
    )


def test_split_requires_over_ten_ratings_and_rounds_holdout_up(spark, tmp_path):
    rows = make_interactions({user: 10 + user % 3 for user in range(60)})
    csv_path = tmp_path / "export.csv"
    csv_path.write_text("\n".join([HEADER, *(",".join(map(str, row)) for row in rows)]))
    actual = sorted_rows(preparation.make_splits(spark, csv_path, sample_size=1))
    assert {user % 3 for user, *_ in actual} == {1, 2}
    holdout_counts = Counter(user for user, _, _, split in actual if split != "train")
    assert {(user % 3, count) for user, count in holdout_counts.items()} == {
        (1, 6),
        (2, 6),
    }


def test_split_assignment_depends_only_on_user_and_seed(spark, tmp_path):
    def assign_splits(name, rows, seed):
        path = (
            write_tables(tmp_path / name, interactions=rows) + "/interactions.parquet"
        )
        return user_groups(
            sorted_rows(preparation.make_splits(spark, path, None, 1, seed, "parquet"))
        )

    rows = make_interactions(dict.fromkeys(range(0, 2**42, 2**32), 11))
    all_assignments = assign_splits("all", rows, 1)
    sizes = Counter(all_assignments.values())
    assert all(
        within_binomial_tolerance(sizes[split], 1_024, ratio)
        for split, ratio in SPLIT_SHARES.items()
    )
    assert (
        assign_splits("some", rows[2_200:][::-1], 1).items() < all_assignments.items()
    )
    assert assign_splits("reseeded", rows, 2) != all_assignments


def test_restart_resumes_same_split_and_rejects_rerun_once_complete(
    spark, odd_dir, out
):
    with stopped_at("val_ratings.parquet"):
        preparation.prepare_splits_all_users(spark, odd_dir, out)
    train_mtimes = file_mtimes(out / "train_ratings.parquet")
    with pytest.raises(ValueError, match="was started with"):
        preparation.make_splits(
            spark, f"{odd_dir}/interactions.parquet", out, 1, 2, "parquet"
        )

    resumed = preparation.prepare_splits_all_users(spark, odd_dir, out)
    assert_same_rows(resumed, preparation.prepare_splits_all_users(spark, odd_dir))
    assert file_mtimes(out / "train_ratings.parquet") == train_mtimes != {}
    with pytest.raises(FileExistsError):
        preparation.prepare_splits_all_users(spark, odd_dir, out)


@pytest.mark.parametrize(
    "option", [{"sample_size": 0}, {"sample_size": 2}, {"input_format": "x"}]
)
def test_invalid_options_fail_before_writing_output(spark, out, option):
    with pytest.raises(ValueError):
        preparation.make_splits(spark, "unread", out, **option)
    assert not out.exists()


def test_nested_samples_have_expected_sizes_and_are_readable_by_partition(
    spark, large_dir, out
):
    users = sorted_rows(preparation.nested_user_samples(spark, large_dir, out))
    active = active_ratings(large_dir)
    assert_same_rows(
        [row[:2] for row in users], list(Counter(row[0] for row in active).items())
    )
    for percent in (1, 5, 10, 25, 100):
        assert within_binomial_tolerance(
            sum(row[2] <= percent for row in users), len(users), percent / 100
        )
    smallest_sample = {user for user, _, percent in users if percent == 1}
    assert_same_rows(
        stored(out / "ratings" / "sample_percent=1", "user_id", "book_id", "rating"),
        [row for row in active if row[0] in smallest_sample],
    )
