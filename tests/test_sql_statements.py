"""Compare each job that can be expressed in SQL with its reference statement run in DuckDB."""

import pytest

from nextshelf.cli import JOBS
from nextshelf.statements import sql_statements
from tests.helpers import (
    TIGHT_LIMITS,
    assert_same_rows,
    run_cases_concurrently,
    settings,
    sql,
)

STATEMENTS = sql_statements()


@pytest.fixture(
    scope="module", params=["typical", "odd and cut into many tasks", "empty"]
)
def tables(request, medium_dir, odd_dir, empty_dir):
    """Return the data directory and Spark session config to run the jobs with."""
    default_conf_cases = {"typical": (medium_dir, {}), "empty": (empty_dir, {})}
    return default_conf_cases.get(request.param, (odd_dir, TIGHT_LIMITS))


@pytest.fixture(scope="module")
def results(request, spark, tables):
    data_dir, conf = tables
    with settings(spark, conf):
        return run_cases_concurrently(
            request,
            "test_job_equals_statement",
            lambda name: JOBS[name](spark, data_dir).toArrow(),
        )


@pytest.mark.parametrize("name", STATEMENTS)
def test_job_equals_statement(tables, results, empty_dir, name):
    data_dir, _ = tables
    result = results[name].result()
    expected = sql(data_dir, STATEMENTS[name])
    assert result.column_names == expected.column_names
    assert_same_rows(result, expected)
    assert len(expected) > 0 or data_dir == empty_dir
