"""Tests for the I/O and execution costs of batch and streaming jobs, using the Spark event log."""

import json
import re
from contextlib import contextmanager
from pathlib import Path
from types import SimpleNamespace

import pytest

from ledgertape.jobs import publish, refresh, repair
from ledgertape.jobs.inputs import Sources
from ledgertape.sources.folders import create_scratch_folder
from ledgertape.sources.layout import BUCKETS_SETTING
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
    collect_rows,
    settings,
    table,
    write_table,
    write_tables,
)

TICKERS = [f"T{i}" for i in range(40)]
DAYS = [
    f"{year}-{month:02d}-{day:02d}"
    for year in (2021, 2022, 2023)
    for month in range(1, 13)
    for day in range(1, 15)
]
AS_OF = parse_date("2024-01-08")
CSV_HEADER = "Date,Open,High,Low,Close,Volume,Ticker\n"


@pytest.fixture
def store(spark, tmp_path):
    """Yield a store with 40 tickers in 8 buckets."""
    directory_rows = [(cik, cik, ticker, None) for cik, ticker in enumerate(TICKERS)]
    with settings(spark, {BUCKETS_SETTING: "8"}):
        yield Store(
            spark,
            write_tables(
                tmp_path / "store",
                watchlist=zip(TICKERS),
                ticker_directory=directory_rows,
            ),
        )


@pytest.fixture
def history(spark, store):
    bars = [make_bar(ticker, day, 1) for ticker in TICKERS for day in DAYS]
    store.append("stock_prices", table(spark, "stock_prices", bars))
    return bars


@pytest.fixture
def landing(tmp_path):
    (tmp_path / "landed").mkdir()
    return LandingZone(
        str(tmp_path / "landed"), str(tmp_path / "checkpoint"), files_per_batch=1
    )


@pytest.fixture
def watched(spark, tmp_path_factory):
    """Return a context manager that populates ``rows_read`` and ``plans`` from the event log on exit.

    It also asserts that no physical plan contains a Cartesian product, nested loop join or Python UDF.
    """
    jvm = spark._jvm
    spark_context = spark.sparkContext._jsc.sc()
    log_conf = (
        spark_context.getConf()
        .set("spark.eventLog.compress", "false")
        .set("spark.eventLog.rolling.enabled", "false")
    )

    @contextmanager
    def capture_metrics():
        log_dir = tmp_path_factory.mktemp("events")
        metrics = SimpleNamespace()
        log_uri = jvm.java.net.URI(log_dir.as_uri())
        listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
            "log", jvm.scala.Option.empty(), log_uri, log_conf
        )
        listener.start()
        spark_context.listenerBus().waitUntilEmpty()
        spark_context.addSparkListener(listener)
        try:
            yield metrics
        finally:
            spark_context.listenerBus().waitUntilEmpty()
            spark_context.removeSparkListener(listener)
            listener.stop()
        events = list(map(json.loads, (log_dir / "log").read_bytes().splitlines()))
        tasks = [event["Task Metrics"] for event in events if "Task Metrics" in event]
        metrics.rows_read = sum(task["Input Metrics"]["Records Read"] for task in tasks)
        metrics.plans = [
            event["physicalPlanDescription"]
            for event in events
            if event["Event"].endswith("ExecutionStart")
        ]
        assert metrics.plans and not re.search(
            "CartesianProduct|NestedLoopJoin|EvalPython", "".join(metrics.plans)
        )

    return capture_metrics


def write_landing_file(landing, *rows):
    landing_dir = Path(landing.folder)
    write_table(
        landing_dir / f"{len(list(landing_dir.iterdir()))}.parquet", "price_feed", rows
    )


def count_partitions_by_batch(store, table_name) -> list[int]:
    return [
        len(list(batch.glob("*/part=*")))
        for batch in sorted(Path(store.root, table_name).iterdir())
    ]


def test_single_bar_batch_reads_only_matching_partition(spark, store, history, watched):
    with watched() as metrics:
        loads.load_bars(
            table(spark, "price_feed", [make_delivery(1, "T1", "2022-01-20", 2)]),
            store,
            Sources(store),
            AS_OF,
        )
    assert 0 < metrics.rows_read < len(history) / 10
    assert count_partitions_by_batch(store, "stock_prices") == [24, 1]


def test_single_document_batch_reads_only_matching_partition(spark, store, watched):
    facts = [
        make_fact(ticker, "Revenue", year, 1)
        for ticker in TICKERS
        for year in range(1900, 2020)
    ]
    store.append("financials", table(spark, "financials", facts))
    batch = table(
        spark,
        "fact_documents",
        [
            make_document(
                1, make_body(Revenues=[make_entry(2019, 1), make_entry(2020, 2)])
            )
        ],
    )
    with watched() as metrics:
        loads.load_documents(batch, store, Sources(store))
    assert 0 < metrics.rows_read < len(facts) / 3
    assert store.read("financials").count() == len(facts) + 1


@pytest.mark.parametrize("provider_files", [True, False], ids=["csv", "parquet"])
def test_refresh_skips_history_and_processed_files_until_ticker_is_added(
    store, watched, provider_files
):
    feed_dir = Path(store.root, "price_feed.parquet")
    feed_dir.mkdir()
    sources = Sources(store, price_files=str(feed_dir) if provider_files else None)

    def write_and_refresh(as_of, *bar_keys):
        if provider_files:
            (feed_dir / as_of).write_text(
                CSV_HEADER
                + "".join(f"{day},1,1,1,1,100,{ticker}\n" for ticker, day in bar_keys)
            )
        else:
            write_table(
                feed_dir / as_of,
                "price_feed",
                [make_delivery(bar_id, *key, 1) for bar_id, key in enumerate(bar_keys)],
            )
        return collect_rows(
            refresh.refresh_prices(sources, store, parse_date(as_of), logged=True)
        )

    historical_keys = [(ticker, day) for ticker in [*TICKERS, "NEW"] for day in DAYS]
    write_and_refresh("2024-01-02", *historical_keys, ("T2", None))
    with watched() as metrics:
        incoming_keys = ("T1", "2024-01-02"), ("T1", "2024-01-03"), ("T1", "2023-01-20")
        assert write_and_refresh("2024-01-03", *incoming_keys) == [
            make_bar("T1", "2024-01-02", 1)
        ]
    assert metrics.rows_read < len(historical_keys) / 20
    assert collect_rows(
        refresh.read_logged_failures(store, parse_date("2024-01-03"))
    ) == [("prices", "T2", "download_failed", None)]

    write_tables(Path(store.root), watchlist=zip([*TICKERS, "NEW"]))
    assert write_and_refresh("2024-01-04") == [
        *(make_bar("NEW", day, 1) for day in DAYS),
        make_bar("T1", "2024-01-03", 1),
    ]


def test_correction_upsert_rewrites_one_partition_and_is_idempotent(
    store, history, watched
):
    feed = [make_delivery(1, "T1", DAYS[0], 9), make_delivery(2, "T2", DAYS[-1], 1)]
    write_tables(Path(store.root), price_feed=feed)
    with watched():
        counts = [
            repair.upsert_price_corrections(Sources(store), store, AS_OF).count()
            for _ in range(2)
        ]
    assert counts == [1, 0] and count_partitions_by_batch(store, "stock_prices") == [
        24,
        1,
    ]
    assert store.read("stock_prices").count() == len(history)


@pytest.mark.parametrize("result", ["price_marks", "event_returns"])
def test_stream_rewrites_only_changed_partitions(
    spark, store, landing, watched, result
):
    events = table(spark, "policy_events", [(parse_date("2024-01-02"), None)])
    all_ticker_bars = [
        make_delivery(9, ticker, f"2024-01-0{day}", day)
        for ticker in TICKERS
        for day in (1, 2, 3)
    ]
    for bars in (
        all_ticker_bars,
        [make_delivery(1, "T1", "2024-01-03", 7)],
        all_ticker_bars,
    ):
        write_landing_file(landing, *bars)
        with watched():
            if result == "price_marks":
                monitors.stream_price_marks(landing, store).awaitTermination()
            else:
                event_returns.stream_event_returns(
                    landing, store, events, window=1
                ).awaitTermination()
    assert count_partitions_by_batch(store, result) == [8, 1]


def test_delivery_log_reads_only_matching_date_partitions(spark, store, watched):
    feed = [
        make_delivery(bar_id, "T1", DAYS[0], 1, fetched=DAYS[bar_id % 20])
        for bar_id in range(2_000)
    ]
    monitors.log_deliveries(
        monitors.select_deliveries(table(spark, "price_feed", feed)), store
    )
    with watched() as metrics:
        monitors.log_deliveries(
            monitors.select_deliveries(table(spark, "price_feed", feed[:1])), store
        )
    assert 0 < metrics.rows_read < len(feed) / 5
    assert count_partitions_by_batch(store, "seen_deliveries") == [
        20
    ] and count_partitions_by_batch(store, "delivery_log") == [1]


def test_scratch_folders_do_not_leak_across_micro_batches(spark, store, landing):
    scratch_root = Path(
        create_scratch_folder(spark, "probe").removeprefix("file:")
    ).parent
    initial_dirs = set(scratch_root.iterdir())
    for day in DAYS[:20]:
        write_landing_file(
            landing, make_delivery(1, "T1" if day == DAYS[0] else "UNTRACKED", day, 1)
        )
    query = loads.stream_prices(landing, store, Sources(store), AS_OF)
    query.awaitTermination()
    assert (
        query.lastProgress.batchId == 19 and set(scratch_root.iterdir()) == initial_dirs
    )


def test_publish_computes_growth_once_and_probes_each_table_once(
    spark, sample_dir, tmp_path, watched
):
    sample_store = Store(spark, sample_dir)
    with watched() as metrics:
        publish.publish_dashboard(
            sample_store, sample_store.read("selections"), str(tmp_path), AS_OF
        )
    assert [
        sum(marker in plan for plan in metrics.plans)
        for marker in ("lead(revenue", "n_of_ticker", "Sample")
    ] == [1, 1, 1]
