"""Tests for the output, idempotency and crash recovery of jobs that write tables."""

import math
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from ledgertape.jobs import onboarding, publish, refresh, repair
from ledgertape.jobs.inputs import Sources
from ledgertape.plans.catalog import render_sql
from ledgertape.sources.store import Store
from tests.support import (
    assert_same_rows,
    make_bar,
    make_body,
    parse_date,
    make_delivery,
    make_document,
    make_entry,
    make_fact,
    collect_rows,
    run_sql,
    write_tables,
)

AS_OF = parse_date("2024-01-08")
STORED_BARS = [
    make_bar("AAA", "2024-01-02", 10),
    make_bar("AAA", "2024-01-04", 12),
    make_bar("AAA", "2024-01-04", 12),
]
STORED_FACTS = [make_fact("AAA", "NetIncomeLoss", 2022, 1)]
NEW_BARS = [make_bar("AAA", "2024-01-05", None), make_bar("BBB", "1999-01-04", 5)]
NEW_FACTS = [
    make_fact("AAA", "Revenue", 2023, 30),
    make_fact("BBB", "NetIncomeLoss", 2020, -4),
]
EXPECTED_LOG = [
    ("financials", "AAA", "loaded", 2, None, 0),
    ("financials", "BAD", "failed", 0, "unreadable_document", 2),
    ("financials", "BBB", "loaded", 1, None, 1),
    ("financials", "ZZZ", "failed", 0, "no_cik", None),
    ("prices", "AAA", "loaded", 2, None, None),
    ("prices", "BAD", "failed", 0, "download_failed", None),
    ("prices", "BBB", "loaded", 1, None, None),
    ("prices", "ZZZ", "empty_first_load", 0, "empty_first_load", None),
]


@pytest.fixture
def sources(spark, tmp_path):
    feed = [
        ("AAA", "2024-01-03", 11),
        ("AAA", "2024-01-04", 6),
        ("AAA", "2024-01-05", math.nan),
        ("AAA", "2024-01-05", 13),
        ("AAA", "2024-01-08", 14),
        ("BBB", "1999-01-04", 5),
        ("BBB", "1989-12-29", 4),
        ("BBB", None, None),
        ("BAD", None, None),
        ("UNTRACKED", "2024-01-05", 1),
    ]
    bodies = [
        make_body(
            Revenues=[make_entry(2022, 20), make_entry(2023, 30)],
            SalesRevenueNet=[make_entry(2023, 31)],
        ),
        make_body(
            NetIncomeLoss=[make_entry(2020, -4)],
            LeaseRevenue=[make_entry(2020, 9)],
            DeferredRevenue=[],
        ),
        "<html>A made-up error page</html>",
    ]
    landing_dir = write_tables(
        tmp_path / "landed",
        watchlist=[("AAA",), ("AAA",), ("BBB",), ("BAD",), ("ZZZ",)],
        price_feed=[make_delivery(bar_id, *row) for bar_id, row in enumerate(feed)],
        ticker_directory=[
            (cik, cik, ticker, None) for cik, ticker in enumerate(["AAA", "BBB", "BAD"])
        ],
        fact_documents=[make_document(*pair) for pair in enumerate(bodies)],
    )
    return Sources(Store(spark, landing_dir))


@pytest.fixture
def store(spark, tmp_path):
    return Store(
        spark,
        write_tables(
            tmp_path / "store", stock_prices=STORED_BARS, financials=STORED_FACTS
        ),
    )


def assert_refreshed(store):
    assert_same_rows(collect_rows(store.read("stock_prices")), STORED_BARS + NEW_BARS)
    assert_same_rows(collect_rows(store.read("financials")), STORED_FACTS + NEW_FACTS)
    assert (
        collect_rows(store.read("load_log").drop("logged_at", "as_of")) == EXPECTED_LOG
    )


def test_refresh_appends_new_rows_logs_every_ticker_and_is_idempotent(sources, store):
    assert collect_rows(refresh.run_refresh(sources, store, AS_OF)) == [(2, 2)]
    assert_refreshed(store)
    assert collect_rows(refresh.run_refresh(sources, store, AS_OF)) == [(0, 0)]
    assert_refreshed(store)
    assert collect_rows(refresh.read_logged_failures(store, AS_OF)) == [
        (*row[:2], *row[4:]) for row in EXPECTED_LOG if row[4]
    ]


@pytest.mark.parametrize(
    "dying_batch",
    [
        "stock_prices/",
        "feed_tickers/",
        "load_log/00000001",
        "financials/",
        "load_log/00000002",
    ],
)
def test_refresh_recovers_with_complete_log_after_any_commit_failure(
    sources, store, monkeypatch, dying_batch
):
    original_commit = Store._commit

    def commit_with_injected_failure(self, batch):
        if dying_batch in batch.path:
            raise ConnectionError("lost the cluster")
        original_commit(self, batch)

    with monkeypatch.context() as patched, pytest.raises(ConnectionError):
        patched.setattr(Store, "_commit", commit_with_injected_failure)
        refresh.run_refresh(sources, store, AS_OF)
    refresh.run_refresh(sources, Store(store.spark, store.root), AS_OF)
    assert_refreshed(store)


def test_prices_load_even_if_the_filings_cannot_be_found(sources, store, tmp_path):
    with pytest.raises(AnalysisException, match="nowhere"):
        refresh.run_refresh(
            Sources(sources.landed, fact_files=str(tmp_path / "nowhere")), store, AS_OF
        )
    assert collect_rows(store.read("stock_prices")) == STORED_BARS + NEW_BARS


def test_incremental_loads_match_full_load(spark, sources, tmp_path):
    incremental_store = Store(spark, str(tmp_path / "stepwise"))
    full_store = Store(spark, str(tmp_path / "at_once"))
    for as_of in ("2024-01-04", "2024-01-05", "2024-01-09"):
        refresh.refresh_prices(sources, incremental_store, parse_date(as_of))
    refresh.refresh_prices(sources, full_store, parse_date("2024-01-09"))
    assert collect_rows(incremental_store.read("stock_prices")) == collect_rows(
        full_store.read("stock_prices")
    )


def test_price_backfill_fills_gap_before_watermark(sources, store):
    refresh.refresh_prices(sources, store, AS_OF)
    assert collect_rows(
        repair.backfill_prices(sources, store, parse_date("2024-01-01"), AS_OF)
    ) == [make_bar("AAA", "2024-01-03", 11)]
    assert repair.backfill_prices(
        sources, store, parse_date("2024-01-01"), AS_OF
    ).isEmpty()


def test_financial_backfill_loads_missing_revenue_for_period_with_stored_income(
    sources, store
):
    assert collect_rows(refresh.refresh_financials(sources, store)) == NEW_FACTS
    assert collect_rows(repair.backfill_financials(sources, store)) == [
        make_fact("AAA", "Revenue", 2022, 20)
    ]
    assert repair.backfill_financials(sources, store).isEmpty()


def test_price_corrections_are_upserted_idempotently(sources, store):
    closes = {"2024-01-02": 10, "2024-01-03": 11, "2024-01-04": 6, "2024-01-05": 13}
    expected = [
        make_bar("AAA", trade_date, close) for trade_date, close in closes.items()
    ] + [make_bar("BBB", "1999-01-04", 5)]
    for _ in range(2):
        repair.upsert_price_corrections(sources, store, AS_OF)
        assert collect_rows(store.read("stock_prices")) == expected
    assert len(list(Path(store.root).glob("stock_prices/*"))) == 1


def test_repair_deduplicates_chained_periods_and_quarantines_duplicates_once(
    spark, tmp_path
):
    def make_revenue(amount, start, end):
        return make_fact("AAA", "Revenue", 2020, amount, start, end)

    retained = make_revenue(5, "2020-01-07", "2021-01-06")
    earliest = make_revenue(9, "2020-01-01", "2020-12-31")
    duplicates = [
        earliest,
        make_revenue(4, "2020-01-07", "2021-01-06"),
        retained,
        make_revenue(None, "2020-01-14", "2021-01-13"),
    ]
    unique_rows = [
        make_fact("AAA", "NetIncomeLoss", 2020, None),
        make_revenue(1, "2020-01-22", "2021-01-13"),
    ]
    store = Store(
        spark, write_tables(tmp_path, financials=[retained, *duplicates, *unique_rows])
    )
    for n_removed in (4, 0):
        assert collect_rows(repair.repair_financials(store)) == [
            (*unique_rows[0], 0),
            (*retained, n_removed),
            (*unique_rows[1], 0),
        ]
        assert collect_rows(store.read("financials")) == [
            unique_rows[0],
            retained,
            unique_rows[1],
        ]
        assert collect_rows(store.read("quarantined_financials")) == [
            (*row, *retained[2:4]) for row in duplicates
        ]


def test_onboarding_loads_only_new_tickers_and_reports_candidate_tags(sources, store):
    assert collect_rows(onboarding.onboard_companies(sources, store, AS_OF)) == [
        ("BAD", 0, 0, 0, None),
        ("BBB", 1, 0, 1, "DeferredRevenue,LeaseRevenue"),
        ("ZZZ", 0, 0, 0, None),
    ]
    assert collect_rows(store.read("stock_prices")) == STORED_BARS + NEW_BARS[1:]
    assert collect_rows(store.read("financials")) == STORED_FACTS + NEW_FACTS[1:]


def test_published_views_match_sql_definitions(spark, odd_dir, tmp_path):
    store = Store(spark, odd_dir)
    manifest = publish.publish_dashboard(
        store, store.read("selections"), str(tmp_path), parse_date("2024-07-01")
    )
    views = (
        "summary_cards",
        "price_history",
        "selection_comparison",
        "revenue_growth_by_year",
        "revenue_vs_income",
    )
    for view in views:
        assert_same_rows(
            collect_rows(spark.read.parquet(str(tmp_path / view))),
            run_sql(odd_dir, render_sql(view))[1],
        )
    markers = spark.read.parquet(str(tmp_path / "event_markers"))
    assert markers.count() == sum(row.event_rows for row in manifest.collect()) > 0


def test_default_dashboard_covers_all_listed_companies_and_stored_dates(
    spark, tmp_path
):
    facts = [
        make_fact("AAA", "Revenue", year, year) for year in (2019, 2020, 2021, 2022)
    ]
    data_dir = write_tables(
        tmp_path / "store",
        companies=[
            ("AAA", None, "Solar"),
            ("AAA", None, "Wind"),
            ("BBB", None, None),
            (None, None, None),
        ],
        stock_prices=[
            make_bar("UNLISTED", "2020-01-02", 1),
            make_bar("AAA", "2021-12-31", 2),
            make_bar("AAA", "2021-12-31", 2),
        ],
        financials=[
            *facts,
            make_fact("AAA", "NetIncomeLoss", 2021, 1),
            make_fact("UNLISTED", "Revenue", 2020, 1),
        ],
        policy_events=[
            (parse_date("2020-01-02"), "first day"),
            (parse_date("2020-01-01"), "too early"),
        ],
    )
    manifest = publish.publish_default_dashboard(
        Store(spark, data_dir), str(tmp_path / "views"), AS_OF
    )
    expected_counts = dict(
        amounts=(3, 1),
        cards=(1, 2),
        comparison=(2, 1),
        events=(1, 0),
        growth=(2, 1),
        prices=(2, 1),
    )
    assert collect_rows(manifest) == [
        (name, parse_date("2020-01-02"), parse_date("2021-12-31"), *counts)
        for name, counts in expected_counts.items()
    ]
    live_view = publish.build_live_view(
        Store(spark, data_dir), "revenue_growth_by_year", None, None, None, AS_OF
    )
    assert collect_rows(live_view, "ticker", "period_year") == [
        ("AAA", 2020),
        ("AAA", 2021),
    ]


@pytest.mark.parametrize("view", publish.VIEW_SORT_KEYS)
def test_live_view_matches_saved_selection_view(spark, sample_dir, view):
    store = Store(spark, sample_dir)
    manifest_sql = render_sql("publish_dashboard")
    largest_selection = run_sql(
        sample_dir, f"FROM ({manifest_sql}) ORDER BY event_rows * comparison_rows"
    )[1][-1]
    _, tickers, start, end = (
        store.read("selections")
        .filter(f"selection_id = {largest_selection[0]}")
        .first()
    )
    sql = render_sql("events_in_range" if view == "event_markers" else view)
    expected = [
        row[1:] for row in run_sql(sample_dir, sql)[1] if row[0] == largest_selection[0]
    ]
    assert expected
    assert_same_rows(
        collect_rows(
            publish.build_live_view(
                store, view, tickers, start, end, parse_date("2024-07-01")
            )
        ),
        expected,
    )


def test_live_view_is_sorted_and_pushes_down_ticker_filter(spark, odd_dir, capsys):
    def build_price_history(*tickers):
        return publish.build_live_view(
            Store(spark, odd_dir),
            "price_history",
            tickers,
            parse_date("2021-01-01"),
            AS_OF,
            AS_OF,
        )

    view = build_price_history("AAA", "BBB")
    view.explain("formatted")
    assert "In(ticker, [AAA,BBB])" in capsys.readouterr().out
    dates = [row.trade_date for row in view.collect()]
    assert dates and dates == sorted(dates)
    assert build_price_history().isEmpty()
