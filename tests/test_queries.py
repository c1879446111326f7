"""End-to-end checks of every query: parity with its SQL, empty inputs and physical plans."""

import re
from collections import defaultdict
from collections.abc import Iterator
from concurrent.futures import Future, ThreadPoolExecutor
from dataclasses import dataclass

import pytest

from tallyward.cli import catalog
from tallyward.plans.statements import render_statement, find_statement_files
from tests.support import (
    assert_rows_equal,
    get_physical_plan,
    run_sql,
    watching_stored_steps,
)

QUERIES = catalog()
QUERIES_WITH_SQL = [name for name in QUERIES if name in find_statement_files()]
# Identifies the run that a plan belongs to. Threads started by a job inherit this property.
RUN_PROPERTY = "tests.run"


@dataclass(frozen=True)
class QueryResult:
    dtypes: list[tuple[str, str]]
    rows: list
    # Physical plans of the result and of every materialized intermediate step.
    plan: str


@pytest.fixture(scope="module")
def outcomes(
    request, spark, rough_dir, empty_dir
) -> Iterator[dict[tuple[str, str], Future]]:
    """Run the selected tests' queries concurrently, since a single query leaves cores idle."""
    sc, plans = spark.sparkContext, defaultdict(list)

    def record_plan(plan: str) -> None:
        plans[sc.getLocalProperty(RUN_PROPERTY)].append(plan)

    def run_query(name: str, input_dir: str) -> QueryResult:
        sc.setLocalProperty(RUN_PROPERTY, name + input_dir)
        result = QUERIES[name](spark, input_dir)
        record_plan(get_physical_plan(result))
        return QueryResult(
            result.dtypes, result.collect(), "\n".join(plans[name + input_dir])
        )

    selected_tests = [
        item for item in request.session.items if "outcomes" in item.fixturenames
    ]
    required_runs = dict.fromkeys(
        (
            item.callspec.params["name"],
            empty_dir if "no_rows" in item.originalname else rough_dir,
        )
        for item in selected_tests
    )
    with watching_stored_steps(spark, record_plan), ThreadPoolExecutor(
        max_workers=5
    ) as pool:
        yield {key: pool.submit(run_query, *key) for key in required_runs}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", QUERIES_WITH_SQL)
def test_result_matches_sql_statement(outcomes, rough_dir, name):
    result = outcomes[name, rough_dir].result()
    columns, expected = run_sql(render_statement(name), rough_dir)
    assert expected
    assert [column for column, _ in result.dtypes] == columns
    assert_rows_equal(result.rows, expected, tolerance=1e-7)


@pytest.mark.parametrize("name", QUERIES)
def test_plan_uses_only_equi_joins_and_vectorized_udfs(outcomes, rough_dir, name):
    plan = outcomes[name, rough_dir].result().plan
    assert re.search(rf"{re.escape(rough_dir)}/\w+\.parquet", plan)
    assert not re.search(
        "CartesianProduct|BroadcastNestedLoopJoin|BatchEvalPython", plan
    )
