"""Check queries against independent reference SQL on sample, edge-case and empty datasets."""

from concurrent.futures import ThreadPoolExecutor

import pytest
from pyspark.sql import DataFrameWriter

from tests.support import assert_matches_sql, get_query_plan
from tierforge.cross_checks import get_reference_sql
from tierforge.queries import discover_queries

QUERIES = {
    name: query
    for name, query in discover_queries().items()
    if get_reference_sql(query)
}

# Physical operators that compare every pair of rows, or send every row from the JVM to Python.
UNSCALABLE_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def assert_scalable(df):
    plan = get_query_plan(df, "simple")
    assert not [operator for operator in UNSCALABLE_OPERATORS if operator in plan]


def check(spark, query, data_dir):
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df, query, data_dir)
    return result_df


@pytest.fixture(scope="module")
def outcomes(request, spark):
    """Run the selected test cases concurrently, since one small query leaves most cores idle.

    Also check the plan of every DataFrame a job writes for unscalable operators.
    """
    cases = [
        (item.callspec.params["name"], item.callspec.params["data"])
        for item in request.session.items
        if item.function is test_query_agrees_with_its_statement
    ]
    original_init = DataFrameWriter.__init__

    def init_with_plan_check(writer, df):
        assert_scalable(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as monkeypatch, ThreadPoolExecutor(6) as pool:
        monkeypatch.setattr(DataFrameWriter, "__init__", init_with_plan_check)
        yield {
            (name, data): pool.submit(
                check, spark, QUERIES[name], request.getfixturevalue(data)
            )
            for name, data in cases
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("name", QUERIES)
def test_query_agrees_with_its_statement(outcomes, name, data):
    result_df = outcomes.pop((name, data)).result()
    assert_scalable(result_df)
    assert "ExistingRDD" not in get_query_plan(result_df, "simple")


def test_only_exempt_queries_lack_reference_sql():
    assert set(discover_queries()) - set(QUERIES) == {
        "audited_daily_loads",
        "capture_metrics",
        "cluster_silver_orders",
        "sample_orders",
        "storage_footprint",
        "stream_latency_sla",
    }
