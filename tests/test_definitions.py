"""Tests that every job with a SQL definition returns the same rows as that definition."""

from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor

import pytest

from starwright.definitions import list_statement_names
from starwright.jobs import find_jobs
from starwright.plans.tables import fact_inventory, fact_sales
from tests.support import assert_same_rows, get_physical_plan, query, rows

JOBS = {
    name: job for name, job in find_jobs().items() if name in list_statement_names()
}

_DUCKDB_TYPES = {"varchar": "string", "integer": "int"}


def check_job(spark, folder: str, name: str) -> None:
    result_df = JOBS[name](spark, folder)
    expected = query(folder, f"SELECT * FROM {name}")
    expected_types = [
        _DUCKDB_TYPES.get(str(dtype).lower(), str(dtype).lower())
        for dtype in expected.types
    ]
    assert result_df.dtypes == list(zip(expected.columns, expected_types, strict=True))
    assert_same_rows(result_df, expected.fetchall())
    assert "CartesianProduct" not in get_physical_plan(result_df)
    assert "NestedLoopJoin" not in get_physical_plan(result_df)


@pytest.fixture(scope="class", params=["odd_dir", "empty_dir"])
def checks(spark, request) -> Iterator[dict[str, Future]]:
    """Run the selected jobs' checks concurrently, since a single job leaves most cores idle."""
    input_dir = request.getfixturevalue(request.param)
    selected_tests = [
        item for item in request.session.items if "checks" in item.fixturenames
    ]
    job_names = dict.fromkeys(item.callspec.params["name"] for item in selected_tests)
    pool = ThreadPoolExecutor(4)
    yield {name: pool.submit(check_job, spark, input_dir, name) for name in job_names}
    pool.shutdown(cancel_futures=True)


class TestEveryJob:
    @pytest.mark.parametrize("name", JOBS)
    def test_matches_sql_definition(self, checks, name):
        checks[name].result()


@pytest.mark.parametrize(
    "job, definition",
    [(fact_sales, "sales_fact_rows"), (fact_inventory, "inventory_fact_rows")],
)
def test_fact_table_matches_sql_and_has_contiguous_surrogate_keys(
    spark, odd_dir, job, definition
):
    fact_rows = rows(job(spark, odd_dir))
    assert [row[0] for row in fact_rows] == list(range(1, len(fact_rows) + 1))
    expected = query(odd_dir, f"SELECT * FROM {definition}").fetchall()
    assert_same_rows([row[1:] for row in fact_rows], expected)
