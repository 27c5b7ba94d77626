"""End-to-end CLI tests, from raw provider files to the company comparison table."""

import json

import pytest

from ledgertape.cli import main
from ledgertape.plans.catalog import get_named_queries
from ledgertape.sources.store import Store
from tests.support import (
    make_bar,
    make_body,
    make_delivery,
    make_entry,
    collect_rows,
    write_tables,
)

PRICE_CSV = """Date,Open,High,Low,Close,Volume,Ticker
2020-01-02,1,1,1,1,5,AAA
2024-01-02,2,2,2,2,5,AAA
"""


def test_refresh_from_provider_files_then_query(spark, tmp_path):
    store_dir = write_tables(tmp_path / "store", companies=[("AAA", "A Corp", "Solar")])
    files = {
        "store/watchlist.csv": "ticker\nAAA\n",
        "prices/all.csv": PRICE_CSV,
        "facts/CIK0000000042.json": make_body(
            Revenues=[make_entry(2021, 80), make_entry(2022, 100)],
            NetIncomeLoss=[make_entry(2022, 7)],
        ),
        "directory/tickers.json": json.dumps(
            {"0": {"cik_str": 42, "ticker": "AAA", "title": "A Corp"}}, indent=2
        ),
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(text)

    source_args = [f"--price-files={tmp_path}/prices", f"--fact-files={tmp_path}/facts"]
    main(
        [
            "refresh",
            f"--store={store_dir}",
            *source_args,
            f"--directory-files={tmp_path}/directory",
            "--as-of=2024-07-01",
        ]
    )
    main(
        [
            "query",
            "company_comparison",
            f"--store={store_dir}",
            f"--out={tmp_path}/result",
        ]
    )
    assert collect_rows(spark.read.parquet(f"{tmp_path}/result")) == [
        ("AAA", "Solar", 100, 7.0, 25.0)
    ]


def test_stream_then_backfill_then_compact(spark, tmp_path, capsys):
    store_dir = write_tables(
        tmp_path / "store",
        watchlist=[("AAA",)],
        price_feed=[make_delivery(1, "AAA", "1995-01-03", 1)],
    )
    landing_dir = write_tables(
        tmp_path / "landing", price_feed=[make_delivery(2, "AAA", "2024-01-02", 2)]
    )
    main(
        [
            "stream",
            "prices",
            f"--store={store_dir}",
            f"--landing={landing_dir}",
            f"--checkpoint={tmp_path}/progress",
        ]
    )
    main(["backfill-prices", f"--store={store_dir}"])
    main(["compact", "stock_prices", f"--store={store_dir}"])
    stored_prices = Store(spark, store_dir).read("stock_prices")
    assert collect_rows(stored_prices) == [
        make_bar("AAA", "1995-01-03", 1),
        make_bar("AAA", "2024-01-02", 2),
    ]
    assert capsys.readouterr().out.splitlines() == [
        "1 rows appended",
        f"{store_dir}/stock_prices/00000001-append",
        f"{store_dir}/stock_prices/00000002-append",
    ]


def test_event_return_for_arbitrary_date_and_unfiltered_view(spark, tmp_path):
    bars = [
        make_bar(ticker, f"2024-01-{day:02d}", day)
        for ticker in ("AAA", "BBB")
        for day in range(2, 30, 2)
    ]
    store_dir = write_tables(
        tmp_path / "store", stock_prices=bars, companies=[("BBB", None, None)]
    )

    def run_cli(output_name, *args):
        main([*args, f"--store={store_dir}", f"--out={tmp_path}/{output_name}"])
        return collect_rows(spark.read.parquet(f"{tmp_path}/{output_name}"))

    event_args = "event-return", "--date=2024-01-13", "--tickers=AAA"
    assert [row[2:] for row in run_cli("usual", *event_args)] == [(5, 4.0, 24.0, 500.0)]
    assert [row[2:] for row in run_cli("short", *event_args, "--window=1")] == [
        (1, 12.0, 16.0, 33.33)
    ]
    assert run_cli("long", *event_args, "--window=7") == []
    assert run_cli("view", "view", "price_history") == [
        (*row[:2], row[5]) for row in bars if row[0] == "BBB"
    ]


def test_missing_table_error_includes_table_name(spark, tmp_path):
    with pytest.raises(SystemExit, match="no table watchlist"):
        main(["query", "resolve_cik", f"--store={tmp_path}"])


def test_list_describes_every_query(capsys):
    main(["list"])
    descriptions = dict(
        line.split(": ", 1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        descriptions.keys() == get_named_queries().keys()
        and "None" not in descriptions.values()
    )
