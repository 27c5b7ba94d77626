"""Tests for streaming queries with late data, restarts and replayed batches."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta
from pathlib import Path

import pytest

from ledgertape.jobs.inputs import Sources
from ledgertape.sources.store import Store
from ledgertape.streaming import event_returns, loads, monitors
from ledgertape.streaming.landing import LandingZone
from tests.support import (
    make_bar,
    make_body,
    parse_date,
    make_delivery,
    make_document,
    make_entry,
    make_fact,
    sort_rows,
    collect_rows,
    table,
    write_table,
    write_tables,
)


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landed").mkdir()
    return LandingZone(
        str(tmp_path / "landed"), str(tmp_path / "checkpoint"), files_per_batch=1
    )


@pytest.fixture
def store(spark, tmp_path):
    folder = write_tables(
        tmp_path / "store",
        watchlist=[("AAA",), ("NEW",)],
        ticker_directory=[(0, 1, "AAA", None), (1, 2, "NEW", None)],
        stock_prices=[make_bar("AAA", "2024-01-04", 12)],
        financials=[make_fact("AAA", "Revenue", 2022, None)],
    )
    return Store(spark, folder)


def write_landing_file(landing, rows, table_name="price_feed"):
    folder = Path(landing.folder)
    write_table(folder / f"{len(list(folder.iterdir()))}.parquet", table_name, rows)


def delete_last_commit(landing):
    """Simulate a crash between a batch's writes and its commit, so the batch is replayed on restart."""
    commits_dir = Path(landing.checkpoint, "commits")
    last_batch_id = max(int(path.name) for path in commits_dir.glob("[0-9]*"))
    (commits_dir / str(last_batch_id)).unlink()
    (commits_dir / f".{last_batch_id}.crc").unlink(missing_ok=True)


def rows_read(query):
    query.awaitTermination()
    return sum(progress.numInputRows for progress in query.recentProgress)


def test_price_stream_ingests_late_bars_without_duplicates(landing, store):
    def run_stream():
        return rows_read(
            loads.stream_prices(
                landing, store, Sources(store), parse_date("2024-01-08")
            )
        )

    write_landing_file(
        landing,
        [
            make_delivery(5, "AAA", "2024-01-05", 13),
            make_delivery(6, "AAA", "2024-01-04", 99),
        ],
    )
    write_landing_file(
        landing,
        [
            make_delivery(7, "AAA", None, None),
            make_delivery(8, "AAA", "2024-01-08", 14),
        ],
    )
    run_stream()
    write_landing_file(
        landing,
        [
            make_delivery(1, "AAA", "2024-01-05", 98),
            make_delivery(2, "NEW", "1995-06-01", 1),
        ],
    )
    run_stream()
    assert run_stream() == 0
    delete_last_commit(landing)
    assert run_stream() > 0
    expected = [
        make_bar("AAA", "2024-01-04", 12),
        make_bar("AAA", "2024-01-05", 13),
        make_bar("NEW", "1995-06-01", 1),
    ]
    assert collect_rows(store.read("stock_prices")) == expected


def test_financials_stream_skips_malformed_document_and_ingests_redelivery(
    landing, store
):
    def run_stream():
        return rows_read(loads.stream_financials(landing, store, Sources(store)))

    valid_body = make_body(Revenues=[make_entry(2021, 5), make_entry(2022, 6)])
    # The second document body is intentionally truncated.
    write_landing_file(
        landing,
        [make_document(1, valid_body), make_document(2, valid_body[:50])],
        "fact_documents",
    )
    run_stream()
    write_landing_file(
        landing,
        [make_document(2, make_body(NetIncomeLoss=[make_entry(2010, -1)]))],
        "fact_documents",
    )
    delete_last_commit(landing)
    run_stream()
    assert collect_rows(store.read("financials")) == [
        make_fact("AAA", "Revenue", 2021, 5),
        make_fact("AAA", "Revenue", 2022, None),
        make_fact("NEW", "NetIncomeLoss", 2010, -1),
    ]


def test_high_water_marks_are_monotonic_and_break_ties_by_lowest_bar_id(landing, store):
    def refresh_marks():
        monitors.stream_price_marks(landing, store).awaitTermination()
        return collect_rows(store.read("price_marks"))

    unchanged_mark = ("BBB", parse_date("2024-01-02"), parse_date("2024-01-02"), None)
    write_landing_file(
        landing,
        [
            make_delivery(5, "AAA", "2024-01-05", 13),
            make_delivery(6, "BBB", "2024-01-02", math.nan),
        ],
    )
    assert refresh_marks() == [
        ("AAA", parse_date("2024-01-05"), parse_date("2024-01-05"), 13.0),
        unchanged_mark,
    ]
    write_landing_file(
        landing,
        [
            make_delivery(9, "AAA", "1999-01-04", 1),
            make_delivery(2, "AAA", "2024-01-05", 7),
            make_delivery(3, "C", None, 1),
        ],
    )
    delete_last_commit(landing)
    assert refresh_marks() == [
        ("AAA", parse_date("1999-01-04"), parse_date("2024-01-05"), 7.0),
        unchanged_mark,
    ]


def test_delivery_log_deduplicates_bars_regardless_of_lateness(landing, store):
    def refresh_log():
        monitors.stream_delivery_log(landing, store).awaitTermination()
        return collect_rows(
            store.read("delivery_log"), "run_date", "n_bars", "n_late", "n_failed"
        )

    on_time = make_delivery(1, "AAA", "2023-03-01", 1, fetched="2023-03-02T23:59")
    write_landing_file(
        landing,
        [on_time, on_time, make_delivery(3, "AAA", None, None, fetched="2024-06-01")],
    )
    assert refresh_log() == [
        (parse_date("2023-03-02"), 1, 0, 0),
        (parse_date("2024-06-01"), 0, 0, 1),
    ]
    write_landing_file(
        landing,
        [on_time, make_delivery(2, "AAA", "2023-02-28", 1, fetched="2023-03-02")],
    )
    delete_last_commit(landing)
    assert refresh_log() == [
        (parse_date("2023-03-02"), 2, 1, 0),
        (parse_date("2024-06-01"), 0, 0, 1),
    ]


def test_late_bars_update_then_retract_event_return(spark, landing, store):
    events = table(spark, "policy_events", [(parse_date("2024-01-10"), "levy")])

    def process_bars(*bars):
        write_landing_file(
            landing,
            [
                make_delivery(bar_id, "AAA", f"2024-01-{day:02d}", close)
                for bar_id, day, close in bars
            ],
        )
        event_returns.stream_event_returns(
            landing, store, events, window=1
        ).awaitTermination()
        return collect_rows(store.read("event_returns"), "price_before", "price_after")

    assert process_bars((10, 2, 10), (11, 10, 11), (12, 20, 12)) == [(10.0, 12.0)]
    assert process_bars((13, 5, 8)) == [(8.0, 12.0)]
    delete_last_commit(landing)
    assert process_bars((1, 20, None), (14, 25, 1)) == []
    assert store.read("event_window_bars").count() == 5


def test_changed_event_list_triggers_full_backfill_on_restart(spark, landing, store):
    def refresh_returns(*event_dates):
        events = table(
            spark,
            "policy_events",
            [(parse_date(event_date), None) for event_date in event_dates],
        )
        event_returns.stream_event_returns(
            landing, store, events, window=1
        ).awaitTermination()
        return collect_rows(store.read("event_returns"), "price_before", "price_after")

    write_landing_file(
        landing,
        [make_delivery(day, "AAA", f"2024-01-{day:02d}", day) for day in range(1, 30)],
    )
    assert refresh_returns("2024-01-05") == [(4.0, 6.0)]
    assert refresh_returns("2024-01-05", "2024-01-20") == [(4.0, 6.0), (19.0, 21.0)]
    assert refresh_returns() == []


def test_incremental_event_returns_match_full_recompute_and_prune_state(spark, store):
    rng = random.Random(3)
    window = 2
    start = date(2024, 1, 1)
    event_dates = [
        start + timedelta(days=offset) for offset in (-5, 4, 100, 101, 296, 400)
    ]
    events = table(
        spark, "policy_events", [(event_date, None) for event_date in event_dates]
    )
    days = [str(start + timedelta(days=offset)) for offset in range(300)]
    feed = [
        make_delivery(
            bar_id, rng.choice("ABC"), rng.choice(days), rng.choice([None, *range(30)])
        )
        for bar_id in rng.sample(range(900), 900)
    ]

    def compute_expected(bars):
        closes = defaultdict(dict)
        for _, ticker, day, *_, close, _, _ in sorted(bars):
            closes[ticker].setdefault(day, close)
        for ticker, close_by_day in closes.items():
            for event_date in event_dates:
                before = [
                    close_by_day[day]
                    for day in sorted(close_by_day)
                    if day < event_date
                ]
                after = [
                    close_by_day[day]
                    for day in sorted(close_by_day)
                    if day >= event_date
                ]
                if len(before) >= window < len(after) and None not in (
                    before[-window],
                    after[window],
                ):
                    yield ticker, event_date, before[-window], after[window]

    for batch_start, batch_end in ((0, 20), (20, 200), (150, 600), (600, 900)):
        event_returns.update_event_returns(
            table(spark, "price_feed", feed[batch_start:batch_end]),
            store,
            events,
            window,
        )
        assert collect_rows(
            store.read("event_returns").drop("pct_return")
        ) == sort_rows(compute_expected(feed[:batch_end]))
    assert store.read("event_window_bars").count() < len(feed) / 4


def test_streams_ingest_raw_provider_files(store, tmp_path):
    files = {
        "prices/monday.csv": "Date,Open,High,Low,Close,Volume,Ticker\n2024-01-05,2,2,2,2,100,NEW\n",
        "facts/monday/CIK0000000002.json": make_body(Revenues=[make_entry(2020, 5)]),
        "facts/monday/CIK0000000001.json": "",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    for name, start_stream in (
        ("prices", loads.stream_prices),
        ("facts", loads.stream_financials),
    ):
        landing_zone = LandingZone(
            str(tmp_path / name),
            str(tmp_path / f"{name}-progress"),
            provider_files=True,
        )
        start_stream(landing_zone, store, Sources(store)).awaitTermination()
    assert collect_rows(store.read("stock_prices"))[1:] == [
        make_bar("NEW", "2024-01-05", 2)
    ]
    assert collect_rows(store.read("financials"))[1:] == [
        make_fact("NEW", "Revenue", 2020, 5)
    ]
