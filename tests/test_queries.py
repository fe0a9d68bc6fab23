"""Test each registered query against its reference SQL on sample, edge-case and empty tables."""

from concurrent.futures import ThreadPoolExecutor, wait

import pytest

from tests.support import (
    LARGE_DATA_CONF,
    assert_same_rows,
    get_query_plan,
    run_sql,
    settings,
    written_plans,
)
from tillstar.registry import discover_queries, load_sql_statements

QUERIES = discover_queries()
STATEMENTS = load_sql_statements()
ORDERED_QUERIES = {"top_products_loose_names"}

# The edge-case tables also exercise the large-data code paths, in a time zone far from UTC.
SETTINGS = {
    "sample_dir": {},
    "awkward_dir": {
        **LARGE_DATA_CONF,
        "spark.sql.session.timeZone": "America/Sao_Paulo",
    },
    "empty_dir": {},
}


@pytest.fixture(scope="module")
def staged_plans():
    with written_plans() as plans:
        yield plans


@pytest.fixture(scope="module")
def outcomes(request, spark, staged_plans):
    """Yield a (rows, plan) future per selected case. Cases run concurrently because planning dominates runtime."""

    def run_query(name: str, tables: str, data_dir: str):
        session = spark.newSession()
        with settings(session, SETTINGS[tables]):
            result_df = QUERIES[name](session, data_dir)
            return result_df.toArrow(), get_query_plan(result_df)

    items = [item for item in request.session.items if item.module is request.module]
    cases = [item.callspec.params for item in items if hasattr(item, "callspec")]
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["tables"]): pool.submit(
            run_query, **case, data_dir=request.getfixturevalue(case["tables"])
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", SETTINGS)
@pytest.mark.parametrize("name", STATEMENTS)
def test_query_matches_reference_sql(request, outcomes, name, tables):
    rows, plan = outcomes[name, tables].result()
    assert_same_rows(
        rows,
        run_sql(request.getfixturevalue(tables), STATEMENTS[name]),
        ordered=name in ORDERED_QUERIES,
    )
    _assert_no_slow_operator(plan)


@pytest.mark.parametrize("tables", ["empty_dir"])
@pytest.mark.parametrize("name", [name for name in QUERIES if name not in STATEMENTS])
def test_queries_without_reference_sql_handle_empty_tables(outcomes, name, tables):
    rows, plan = outcomes[name, tables].result()
    assert len(rows) == (20 if name == "approx_column_cardinality" else 0)
    _assert_no_slow_operator(plan)


def test_intermediate_write_plans_have_no_slow_operators(outcomes, staged_plans):
    wait(outcomes.values())
    for plan in staged_plans:
        _assert_no_slow_operator(plan)


def _assert_no_slow_operator(plan: str) -> None:
    for operator in ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython"):
        assert operator not in plan
