"""Tests that every named query with an exact result matches its SQL definition."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from ledgertape.plans.catalog import get_named_queries, load_sql_definitions
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, run_sql, settings

QUERIES = get_named_queries()
SQL = load_sql_definitions()
SCENARIOS = {
    "sample": ("sample_dir", {}),
    "odd": ("odd_dir", {"spark.sql.session.timeZone": "Pacific/Auckland"}),
    "odd-as-if-huge": ("odd_dir", LARGE_SCALE_SETTINGS),
    "empty": ("empty_dir", {}),
}


@pytest.fixture(scope="module", params=SCENARIOS)
def scenario(request, spark):
    """Run the selected queries concurrently, because one small query leaves most cores idle."""
    data_dir_fixture, spark_conf = SCENARIOS[request.param]
    data_dir = request.getfixturevalue(data_dir_fixture)
    cases = [
        item.callspec.params
        for item in request.session.items
        if "scenario" in item.fixturenames
    ]
    query_names = [case["name"] for case in cases if case["scenario"] == request.param]

    def run_query(name):
        result = QUERIES[name](spark, data_dir)
        return result.columns, [tuple(row) for row in result.collect()]

    with settings(spark, spark_conf), ThreadPoolExecutor(6) as pool:
        yield data_dir, {name: pool.submit(run_query, name) for name in query_names}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", SQL)
def test_query_matches_its_sql(scenario, name):
    data_dir, futures = scenario
    expected_columns, expected = run_sql(data_dir, SQL[name])
    columns, actual = futures[name].result()
    assert columns == expected_columns
    assert_same_rows(actual, expected)


@pytest.mark.parametrize("folder", ["sample_dir", "odd_dir"])
def test_every_sql_definition_returns_rows(request, folder):
    data_dir = request.getfixturevalue(folder)
    assert [
        name
        for name, sql in SQL.items()
        if not run_sql(data_dir, f"FROM ({sql}) LIMIT 1")[1]
    ] == []
