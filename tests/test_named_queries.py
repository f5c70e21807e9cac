"""Tests for every named query against its reference SQL and on empty tables."""

from concurrent.futures import ThreadPoolExecutor
from contextlib import nullcontext

import pytest
from pyspark.errors import PySparkException

from footfall.errors import NoValidRecordsError
from footfall.plans.catalog import discover_queries, get_reference_sql
from tests.settings import large_data_routes
from tests.tables import assert_same_table, run_sql, sample_dir

QUERIES = discover_queries()
WITH_SQL = [name for name, query in QUERIES.items() if get_reference_sql(query)]
QUERIES_REQUIRING_RECORDS = [
    "explore_log_job",
    "log_summary",
    "sink_summary_json",
    "summarise_records",
    "summary_json_job",
]
FORBIDDEN_PLAN_OPERATORS = ("CartesianProduct", "BroadcastNestedLoopJoin", "EvalPython")


def run_queries_concurrently(spark, data_dir, query_names):
    """Return a (DataFrame, Arrow table) future per query. Small queries finish much faster in parallel."""

    def run_query(name):
        result_df = QUERIES[name](spark, data_dir)
        return result_df, result_df.toArrow()

    with ThreadPoolExecutor(max_workers=6) as pool:
        return {name: pool.submit(run_query, name) for name in reversed(query_names)}


@pytest.fixture(scope="module", params=["sample", "awkward"])
def finished(request, spark, awkward_dir):
    use_edge_cases = request.param == "awkward"
    data_dir = awkward_dir if use_edge_cases else sample_dir("sf0.01")
    with large_data_routes(spark) if use_edge_cases else nullcontext():
        return data_dir, run_queries_concurrently(spark, data_dir, WITH_SQL)


@pytest.fixture(scope="module")
def finished_empty(spark, empty_dir):
    return run_queries_concurrently(spark, empty_dir, list(QUERIES))


@pytest.mark.parametrize("name", WITH_SQL)
def test_query_matches_reference_sql(finished, name, capsys):
    data_dir, futures = finished
    result_df, actual = futures[name].result()

    assert_same_table(actual, run_sql(data_dir, get_reference_sql(QUERIES[name])))
    result_df.explain()
    plan = capsys.readouterr().out
    assert not [operator for operator in FORBIDDEN_PLAN_OPERATORS if operator in plan]


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_REQUIRING_RECORDS]
)
def test_query_handles_empty_tables(finished_empty, empty_dir, name):
    _, actual = finished_empty[name].result()

    if name in WITH_SQL:
        assert_same_table(actual, run_sql(empty_dir, get_reference_sql(QUERIES[name])))
    else:
        assert len(actual) == (5 if name == "run_log_job" else 0)


@pytest.mark.parametrize("name", QUERIES_REQUIRING_RECORDS)
def test_summary_raises_on_empty_tables(finished_empty, name):
    with pytest.raises(
        (NoValidRecordsError, PySparkException), match="no valid log records"
    ):
        finished_empty[name].result()
