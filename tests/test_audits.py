"""Tests that each data quality check detects its injected defect with no false positives."""

from datetime import date, timedelta

from ledgertape.operators import overlaps, store_audits
from tests.support import make_bar, parse_date, make_fact, collect_rows, table


def make_daily_bars(ticker, n_days):
    return [
        make_bar(ticker, str(date(2020, 1, 1) + timedelta(days=offset)), 1)
        for offset in range(n_days)
    ]


def test_audit_report_numbers_issues_in_check_order(spark):
    facts = [make_fact("BBB", "Revenue", 2020, amount) for amount in (100, 100, 101)]
    facts += [
        make_fact("AAA", metric, year, 1)
        for metric in ("NetIncomeLoss", "Revenue")
        for year in (2016, 2019)
    ]
    facts += [
        make_fact("AAA", "Other", year, amount)
        for year, amount in ((2010, 0), (2014, None), (2015, -1))
    ]
    bars = (
        make_daily_bars("AAA", 54)
        + make_daily_bars("BBB", 199)
        + make_daily_bars("CCC", 200)
    )
    report = store_audits.build_audit_report(
        table(spark, "financials", facts), table(spark, "stock_prices", bars)
    )
    assert collect_rows(report) == [
        (1, "duplicate_periods", "BBB", "Revenue", 3),
        (2, "missing_years", "AAA", "Revenue", 2),
        (3, "missing_years", "AAA", "NetIncomeLoss", 2),
        (4, "null_or_zero", None, None, 2),
        (5, "exact_duplicates", None, None, 2),
        (6, "sparse_years", None, None, 2),
    ]


def test_audit_report_is_empty_for_valid_data(spark):
    financials = table(
        spark,
        "financials",
        [make_fact("AAA", "Revenue", year, 5) for year in (2019, 2020)],
    )
    assert store_audits.build_audit_report(
        financials, table(spark, "stock_prices", make_daily_bars("AAA", 250))
    ).isEmpty()


def test_exact_duplicates_treat_nulls_as_equal_but_distinct_from_zero(spark):
    financials = table(
        spark,
        "financials",
        [make_fact("AAA", "Revenue", 2020, amount) for amount in (None, None, None, 0)],
    )
    assert (
        collect_rows(store_audits.exact_duplicates(financials), "amount")
        == [(None,)] * 3
    )


def test_price_gaps_exclude_dates_before_listing(spark):
    days_by_ticker = {"AAA": (2, 3, 4, 5, 8), "HOLE": (2, 2, 5, 8), "LATE": (5, 8)}
    bars = [
        make_bar(ticker, f"2024-01-0{day}", None)
        for ticker in days_by_ticker
        for day in days_by_ticker[ticker]
    ]
    prices = table(spark, "stock_prices", bars)
    assert collect_rows(store_audits.find_price_gaps(prices)) == [
        ("HOLE", parse_date("2024-01-02"), parse_date("2024-01-05"), 2)
    ]


def test_overlap_groups_are_transitive_but_pairs_are_not(spark):
    end_dates = ["2017-12-01", "2017-12-08", "2017-12-15", "2017-12-23"]
    financials = table(
        spark,
        "financials",
        [make_fact("AAA", "Revenue", 2017, 1, end=end) for end in end_dates * 2],
    )
    pairs = collect_rows(
        overlaps.find_overlapping_periods(financials), "end_a", "end_b"
    )
    assert pairs == [
        (parse_date(end_dates[0]), parse_date(end_dates[1])),
        (parse_date(end_dates[1]), parse_date(end_dates[2])),
    ]
    groups = collect_rows(
        overlaps.merge_overlapping_periods(financials), "group_end", "group_size"
    )
    assert groups == [(parse_date(end_dates[2]), 3)] * 3 + [
        (parse_date(end_dates[3]), 1)
    ]
