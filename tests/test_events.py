"""Tests for event anchors and windows against hand-computed expected values."""

import pytest

from ledgertape.operators import events
from tests.support import (
    make_bar,
    make_body,
    parse_date,
    make_document,
    make_entry,
    collect_rows,
    table,
)

CLOSES = dict(zip((2, 3, 4, 5, 8, 9, 10), range(10, 17)))
EVENT_DATES = [
    "2023-12-01",
    "2024-01-03",
    "2024-01-04",
    "2024-01-06",
    "2024-01-06",
    "2024-01-09",
    "2024-01-11",
    None,
]


@pytest.fixture(scope="module")
def prices(spark):
    return table(
        spark,
        "stock_prices",
        [make_bar("AAA", f"2024-01-{day:02d}", close) for day, close in CLOSES.items()],
    )


@pytest.fixture(scope="module")
def policy(spark):
    return table(
        spark,
        "policy_events",
        [(parse_date(event_date), "levy") for event_date in EVENT_DATES],
    )


def test_anchor_is_the_first_row_on_or_after_the_event(prices, policy):
    anchors = collect_rows(events.event_anchor(prices, policy), "event_date", "day_num")
    assert [day_num for _, day_num in anchors] == [1, 2, 3, 5, 6]


def test_returns_require_full_window_and_preserve_event_date(prices, policy):
    assert collect_rows(events.event_window_returns(prices, policy, window=2)) == [
        ("AAA", parse_date("2024-01-04"), 10.0, 14.0, 40.0),
        ("AAA", parse_date("2024-01-06"), 12.0, 16.0, 33.33),
    ]


def test_zero_window_yields_zero_returns(prices, policy):
    assert (
        collect_rows(
            events.event_window_returns(prices, policy, window=0), "pct_return"
        )
        == [(0.0,)] * 5
    )


def test_rejects_negative_window(prices, policy):
    with pytest.raises(ValueError, match="negative"):
        events.event_window_returns(prices, policy, window=-1)


def test_same_day_rows_count_separately_ordered_by_close(spark):
    closes = [
        ("2024-01-03", 8),
        ("2024-01-03", 4),
        ("2024-01-04", None),
        ("2024-01-04", 10),
        ("2024-01-04", 1),
    ]
    prices = table(
        spark,
        "stock_prices",
        [make_bar("AAA", trade_date, close) for trade_date, close in closes],
    )
    returns = events.event_window_returns(
        prices,
        table(spark, "policy_events", [(parse_date("2024-01-04"), None)]),
        window=1,
    )
    assert collect_rows(returns, "price_before", "price_after", "pct_return") == [
        (8.0, 10.0, 25.0)
    ]


def test_price_paths_are_relative_to_window_start(prices, policy):
    price_path = events.event_price_paths(prices, policy, window=2).filter(
        "event_date = '2024-01-04'"
    )
    assert collect_rows(price_path, "row_offset", "pct_from_start") == [
        (-2, 0.0),
        (-1, 10.0),
        (0, 20.0),
        (1, 30.0),
        (2, 40.0),
    ]


def test_filings_are_events_only_for_their_own_company(spark, prices):
    ticker_directory = table(
        spark, "ticker_directory", [(0, 1, "AAA", None), (1, 2, "BBB", None)]
    )
    own_body = make_body(
        Assets=[
            make_entry(2023, 1, filed="2024-01-06"),
            make_entry(2023, 1, filed="2024-01-04", form="10-Q"),
        ]
    )
    other_body = make_body(Assets=[make_entry(2023, 1, filed="2024-01-05")])
    fact_documents = table(
        spark,
        "fact_documents",
        [make_document(1, own_body), make_document(2, other_body)],
    )
    returns = events.filing_window_returns(
        prices, ticker_directory, fact_documents, window=2
    )
    assert collect_rows(returns) == [
        ("AAA", parse_date("2024-01-06"), 12.0, 16.0, 33.33)
    ]
