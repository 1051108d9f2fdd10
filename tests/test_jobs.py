"""Cross-job tests covering the CLI, job chaining, empty input and query plans."""

import re
from pathlib import Path

import pytest

from nextshelf import cli
from nextshelf.cli import JOBS
from nextshelf.streaming.feed import Feed
from tests.brute_force import Model, books_by_user
from tests.helpers import (
    assert_same_rows,
    file_mtimes,
    sorted_rows,
    run_cases_concurrently,
    stored,
)

TABLE_JOBS = [name for name, job in JOBS.items() if "data_dir" in job.__annotations__]


@pytest.fixture(scope="module")
def results_without_input(request, spark, empty_dir):
    return run_cases_concurrently(
        request,
        "test_empty_tables",
        lambda name: JOBS[name](spark, empty_dir).collect(),
    )


@pytest.fixture(scope="module")
def repeated_runs(request, spark, odd_dir, tmp_path_factory):
    root = tmp_path_factory.mktemp("reruns")

    def run_job(name):
        return sorted_rows(JOBS[name](spark, odd_dir, root / name)), file_mtimes(
            root / name
        )

    return run_cases_concurrently(
        request,
        "test_rerun_keeps_the_output",
        lambda name: (run_job(name), run_job(name)),
    )


@pytest.mark.parametrize(
    "name",
    [
        "load_interaction_csv",
        "quarantine_interaction_lines",
        "active_user_interactions",
        "nested_user_samples",
        "dense_core_ratings",
        "build_rating_matrices",
        "bias_baseline",
        "book_map",
        "book_map_by_genre",
        "cluster_books",
        "predict_book_genre",
    ],
)
def test_rerun_keeps_the_output(repeated_runs, name):
    (rows, mtimes), second_run = repeated_runs[name].result()
    assert rows and mtimes
    assert second_run == (rows, mtimes)


def test_readme_lists_every_job():
    readme = (Path(__file__).parent.parent / "README.md").read_text(encoding="utf-8")
    assert [name for name in JOBS if f"`{name}`" not in readme] == []


def test_option_types_are_inferred_from_defaults():
    args = cli.parse_arguments("als_tune data --regs 1 0.5 --iterations 3".split())
    assert (args["data_dir"], args["regs"], args["iterations"]) == (
        "data",
        [1.0, 0.5],
        3,
    )
    assert (
        cli.parse_arguments("build_rating_matrices data --strict".split())["strict"]
        is True
    )


def test_stream_options_are_parsed_into_file_feed():
    command = ["stream_shelf_state", "data", "--interval", "1 hour"]
    feed = cli.parse_arguments([*command, "--feed", "inbox"])["feed"]
    assert feed == Feed("inbox", interval="1 hour")
    with pytest.raises(SystemExit):
        cli.parse_arguments(command)


@pytest.mark.parametrize(
    "fit", ["als_fit_factors --rank 5 --iterations 3", "ranker_fit_factors --epochs 2"]
)
def test_cli_pipeline_from_interactions_to_recommendations(
    spark, small_dir, tmp_path, fit
):
    data_dir = tmp_path / "data"
    for command in (
        f"make_splits {small_dir}/interactions.parquet --input-format parquet"
        f" --sample-size 1 --out {data_dir}",
        f"{fit} {data_dir} --out {data_dir}/model",
        f"recommend_top_500 {data_dir} --k 3 --save {tmp_path}/lists",
        f"export_book_factors {data_dir} --save {tmp_path}/export",
    ):
        cli.main(command.split())
    model = Model.read(data_dir / "model" / "factors")
    users = books_by_user(stored(data_dir / "val_ratings.parquet"))
    assert_same_rows(
        stored(tmp_path / "lists"), [row for row in model.lists(3) if row[0] in users]
    )
    exported = dict(stored(tmp_path / "export", "book_id", "features"))
    assert exported == {book: tuple(vector) for book, vector in model.books.items()}


def capture_query_plan(df, capsys):
    df.explain("formatted")
    return capsys.readouterr().out


def test_holdout_uses_single_shuffle_and_predicate_pushdown(spark, small_dir, capsys):
    plan = capture_query_plan(JOBS["half_holdout"](spark, small_dir), capsys)
    assert len(re.findall(r"\(\d+\) Exchange", plan)) == 1
    assert re.search(
        r"PushedFilters: .*EqualTo\(is_read,1\).*GreaterThan\(rating,0\)", plan
    )
