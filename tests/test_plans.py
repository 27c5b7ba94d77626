"""Tests for physical plan properties whose performance impact is not visible on small datasets."""

import re

import pytest
from pyspark.sql.functions import col

from ledgertape.plans.catalog import get_named_queries
from tests.support import settings

QUERIES = get_named_queries()
# These queries return a table they have written, so the result's plan omits the work that produced it; see test_costs.
WRITE_QUERIES = {
    name
    for name, query in QUERIES.items()
    if query.__module__.endswith((".loads", ".streams"))
}
WRITE_QUERIES -= {
    "refresh_marks",
    "price_refresh_status",
    "financial_refresh_status",
    "backfill_status",
}
WRITE_QUERIES |= {"publish_dashboard", "default_dashboard"}
WRITE_QUERIES |= {
    "event_response_clusters",
    "revenue_tag_suggestions",
    "revenue_tag_suggestion_error",
}
NO_BROADCAST_FULL_PLAN_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.maxMetadataStringLength": "999",
}


@pytest.fixture
def plan_of(spark, odd_dir, capsys):
    def explain(name, transform=lambda df: df):
        with settings(spark, NO_BROADCAST_FULL_PLAN_SETTINGS):
            transform(QUERIES[name](spark, odd_dir)).explain()
        return capsys.readouterr().out

    return explain


@pytest.mark.parametrize("name", sorted(set(QUERIES) - WRITE_QUERIES))
def test_no_cross_joins_python_udfs_or_repeated_json_parsing(plan_of, name):
    plan = plan_of(name)
    assert not re.search("CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert plan.count("from_json(StructField(items") <= 1


@pytest.mark.parametrize(
    "name",
    [
        "event_window_returns",
        "event_window_sweep",
        "event_price_paths",
        "trading_day_index",
    ],
)
def test_prices_are_column_pruned_and_shuffled_once(plan_of, name):
    plan = plan_of(name)
    assert (
        plan.count("stock_prices.parquet")
        == plan.count("Exchange hashpartitioning(ticker")
        == 1
    )
    assert (
        "ReadSchema: struct<ticker:string,trade_date:date,close_price:double>" in plan
    )


@pytest.mark.parametrize(
    "name",
    ["event_window_returns", "revenue_growth", "net_margin", "company_comparison"],
)
def test_ticker_filter_is_pushed_down_to_every_ticker_scan(plan_of, name):
    plan = plan_of(name, lambda df: df.filter(col("ticker") == "AAA"))
    scans = [line for line in plan.splitlines() if "FileScan parquet [ticker" in line]
    assert scans and all("EqualTo(ticker,AAA)" in scan for scan in scans)


def test_backfill_date_filter_is_pushed_down_to_feed_and_store(plan_of):
    assert plan_of("backfill_status").count("LessThan(trade_date,2020-01-01)") == 2


@pytest.mark.parametrize(
    "name", ["event_top_movers", "top_net_margin", "summary_cards"]
)
def test_rankings_apply_window_group_limit_before_shuffle(plan_of, name):
    assert re.search("WindowGroupLimit .* Partial", plan_of(name))


@pytest.mark.parametrize("name", ["filing_window_returns", "discover_revenue_tags"])
def test_unused_amounts_are_pruned_from_json_schema(plan_of, name):
    plan = plan_of(name)
    assert "StructField(val," not in plan and plan.count("stock_prices.parquet") <= 1


def test_selections_join_prices_on_ticker_and_date_bin(plan_of):
    assert re.search(r"Join \[ticker#\d+, _bin#", plan_of("price_history"))
