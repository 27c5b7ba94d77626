"""Tests for growth, margins, company comparison and dashboard views against hand-computed expected values."""

import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import desc_nulls_last

from ledgertape.operators import dashboard, fiscal_years, fundamentals
from tests.support import make_bar, parse_date, make_fact, collect_rows, table

# Revenue and net income by year; None is a missing row.
HISTORY = {
    "AAA": {2019: (100, 10), 2020: (150, -15), 2022: (120, 30)},
    "BBB": {2020: (0, 5), 2021: (50, 20), 2022: (60, None)},
    "CCC": {2022: (800, 1)},
}


@pytest.fixture(scope="module")
def financials(spark):
    facts = [
        make_fact(ticker, metric, year, amount)
        for ticker, amounts_by_year in HISTORY.items()
        for year, amounts in amounts_by_year.items()
        for metric, amount in zip(("Revenue", "NetIncomeLoss"), amounts)
        if amount is not None
    ]
    return table(spark, "financials", facts)


@pytest.fixture(scope="module")
def companies(spark):
    return table(spark, "companies", [(ticker, None, "Solar") for ticker in HISTORY])


def by_year(df, value_col):
    return collect_rows(df.select("ticker", F.year("period_end"), value_col))


def test_growth_handles_missing_years_and_zero_prior_revenue(financials):
    expected = [
        ("AAA", 2020, 50.0),
        ("AAA", 2022, -20.0),
        ("BBB", 2021, None),
        ("BBB", 2022, 20.0),
    ]
    assert by_year(fundamentals.revenue_growth(financials), "growth_pct") == expected


def test_margins(financials):
    margins = [
        margin
        for *_, margin in by_year(fundamentals.net_margin(financials), "margin_pct")
    ]
    assert margins == [10.0, -10.0, 25.0, None, 40.0, 0.13]


def test_rankings_span_all_periods(financials):
    assert by_year(fundamentals.top_revenue_growth(financials, 1), "place") == [
        ("AAA", 2020, 1)
    ]
    assert by_year(fundamentals.top_net_margin(financials, 1), "place") == [
        ("BBB", 2021, 1)
    ]


@pytest.mark.parametrize(
    ("start", "end", "expected"),
    [
        (None, None, [("AAA", 120, 25.0, -20.0), ("CCC", 800, 0.13, None)]),
        (
            "2020-12-31",
            "2021-12-31",
            [("AAA", 150, -10.0, 50.0), ("BBB", 50, 40.0, None)],
        ),
    ],
)
def test_comparison_requires_latest_period_income_and_is_sorted(
    financials, companies, start, end, expected
):
    comparison = fundamentals.company_comparison(
        financials, companies, parse_date(start), parse_date(end)
    )
    assert [tuple(row) for row in comparison.drop("sector").collect()] == expected


@pytest.mark.parametrize("k", [1, 3])
def test_margin_candidates_include_top_k_per_period(spark, k):
    rng = random.Random(k)
    facts = [
        make_fact("AAA", metric, year, rng.choice([None, 0, *amounts]))
        for year in range(1950, 2020)
        for metric in ("Revenue", "NetIncomeLoss")
        for amounts in [rng.choice([range(1, 20), range(-20, 0), range(-20, 20)])]
        for _ in range(rng.randrange(1, 14))
    ]
    financials_df = table(spark, "financials", facts)

    def get_top_k_by_period(margins):
        margins_by_period = defaultdict(list)
        for row in margins.orderBy(desc_nulls_last("margin_pct")).collect():
            margins_by_period[row.period_end].append(row.margin_pct)
        return {end: values[:k] for end, values in margins_by_period.items()}, max(
            map(len, margins_by_period.values())
        )

    top_margins, max_pairs_per_period = get_top_k_by_period(
        fundamentals.top_margin_candidates(financials_df, k)
    )
    assert top_margins == get_top_k_by_period(fundamentals.net_margin(financials_df))[0]
    assert max_pairs_per_period <= 4 * k * k


def test_date_filter_does_not_change_growth_values(spark, financials):
    selection = dashboard.single_selection(
        spark, ["AAA", "AAA", "BBB"], parse_date("2022-12-31"), parse_date("2022-12-31")
    )
    growth = dashboard.revenue_growth_by_year(selection, financials)
    assert collect_rows(growth, "ticker", "growth_pct") == [
        ("AAA", -20.0),
        ("BBB", 20.0),
    ]


def test_summary_cards_ignore_date_range_and_handle_empty_selections(spark, financials):
    ticker_lists = [["AAA", "BBB", "AAA", None, "ZZZ"], ["CCC"], [], None]
    selections = table(
        spark,
        "selections",
        [
            (selection_id, tickers, None, None)
            for selection_id, tickers in enumerate(ticker_lists)
        ],
    )
    assert collect_rows(
        dashboard.summary_cards(selections, financials, parse_date("2024-03-05"))
    ) == [
        (0, 3, "AAA", "BBB", "Mar 05"),
        (1, 1, "N/A", "CCC", "Mar 05"),
        (2, 0, "N/A", "N/A", "Mar 05"),
        (3, 0, "N/A", "N/A", "Mar 05"),
    ]


def test_unmatched_events_appear_only_on_nonempty_chart_within_stored_date_range(
    spark, companies
):
    prices = table(
        spark,
        "stock_prices",
        [make_bar("AAA", "2024-01-05", 1), make_bar("UNLISTED", "2024-01-08", 2)],
    )
    events = [
        ("2024-01-05", "b"),
        ("2024-01-05", "a"),
        ("2024-01-08", None),
        ("2024-01-09", "late"),
    ]
    events = table(
        spark,
        "policy_events",
        [(parse_date(event_date), text) for event_date, text in events],
    )
    assert collect_rows(dashboard.prices_with_events(prices, events, companies)) == [
        (parse_date("2024-01-05"), "AAA", 1.0, 2, "a; b"),
        (parse_date("2024-01-08"), None, None, 1, None),
    ]
    assert dashboard.prices_with_events(
        prices, events, companies.filter("ticker = 'BBB'")
    ).isEmpty()


def test_missing_year_ends_loss_streak(spark):
    years = [2015, 2016, 2017, 2019, 2020]
    facts = [make_fact("AAA", "Revenue", year, year) for year in years]
    facts += [make_fact("AAA", "NetIncomeLoss", year, -1.5) for year in years]
    streaks = fiscal_years.loss_despite_growth(table(spark, "financials", facts * 2))
    assert collect_rows(streaks) == [
        ("AAA", 2016, 2017, 2, -3, 2017),
        ("AAA", 2020, 2020, 1, -1.5, 2020),
    ]
