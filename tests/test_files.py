"""Round-trip tests for the providers' file formats."""

import json
import math
import os

import pytest

from ledgertape.operators.prices import (
    get_first_deliveries,
    get_latest_priced_deliveries,
)
from ledgertape.sources.directory_files import (
    read_directory_files,
    write_directory_files,
)
from ledgertape.sources.fact_files import read_fact_files, write_fact_files
from ledgertape.sources.price_files import read_price_files, write_price_files
from ledgertape.sources.schemas import BAR_KEY, BAR_VALUES
from tests.support import (
    make_bar,
    parse_date,
    make_document,
    sort_rows,
    collect_rows,
    table,
)

CSV_HEADER = "Date,Open,High,Low,Close,Volume,Ticker\n"
EDGE_CASE_STRINGS = [
    "AAA ",
    " a",
    "",
    "null",
    "NaN",
    "A,B",
    '"',
    '""',
    'A"B',
    "\\",
    "#A",
    "A\nB",
    "A\r\nB",
    "\tÉ株",
]


def test_price_files_preserve_tickers_and_numbers_exactly(spark, tmp_path):
    bars = [
        (
            ticker,
            parse_date("2024-01-02"),
            0.1 + 0.2,
            1e-300,
            None,
            6.300000190734863,
            2**62 + 1,
        )
        for ticker in EDGE_CASE_STRINGS
    ]
    output_dir = str(tmp_path / "prices")
    write_price_files(
        table(spark, "stock_prices", [*bars, make_bar("X", None, math.nan)]), output_dir
    )
    assert collect_rows(
        read_price_files(spark, output_dir), *BAR_KEY, *BAR_VALUES
    ) == sort_rows([*bars, make_bar("X", None, None)])


def test_malformed_csv_field_becomes_null_without_affecting_other_fields(
    spark, tmp_path
):
    text = f"{CSV_HEADER}2024-01-02,n/a,1,1,1,100,A\nsoon,1,1,1,1,100,B\n"
    (tmp_path / "day.csv").write_bytes(text.replace("\n", "\r\n").encode())
    actual = collect_rows(
        read_price_files(spark, str(tmp_path)), *BAR_KEY, "open_price", "close_price"
    )
    assert actual == [("A", parse_date("2024-01-02"), None, 1.0), ("B", None, 1.0, 1.0)]


def test_first_delivery_comes_from_file_with_earliest_mtime(spark, tmp_path):
    for name, mtime, close in (
        ("a.csv", 1_700_000_060, 2),
        ("b.csv", 1_700_000_000, 1),
    ):
        (tmp_path / name).write_text(f"{CSV_HEADER}2024-01-02,1,1,1,{close},100,AAA\n")
        os.utime(tmp_path / name, (mtime, mtime))
    assert collect_rows(
        get_first_deliveries(read_price_files(spark, str(tmp_path)))
    ) == [make_bar("AAA", "2024-01-02", 1)]


@pytest.mark.parametrize(
    ("first", "second", "seconds_apart"),
    [("b.csv", "a.csv", 0.8), ("a.csv", "b.csv", 0)],
)
def test_files_are_ordered_by_subsecond_mtime_then_path(
    spark, tmp_path, first, second, seconds_apart
):
    for name, mtime, volume in (
        (first, 1_700_000_000.1, 1),
        (second, 1_700_000_000.1 + seconds_apart, 2),
    ):
        bars = (
            f"2024-01-02,1,1,1,{n * volume % 7},{volume},T{n}\n" for n in range(200)
        )
        (tmp_path / name).write_text(CSV_HEADER + "".join(bars))
        os.utime(tmp_path / name, (mtime, mtime))
    feed = read_price_files(spark, str(tmp_path))
    assert collect_rows(get_first_deliveries(feed), "volume") == [(1,)] * 200
    assert collect_rows(get_latest_priced_deliveries(feed), "volume") == [(2,)] * 200


def test_first_delivery_breaks_ties_within_a_file_by_lowest_close(spark, tmp_path):
    (tmp_path / "day.csv").write_text(
        f"{CSV_HEADER}2024-01-02,1,1,1,9,100,A\n2024-01-02,2,2,2,2,100,A\n"
    )
    assert collect_rows(
        get_first_deliveries(read_price_files(spark, str(tmp_path)))
    ) == [make_bar("A", "2024-01-02", 2)]


def test_rejects_reordered_price_columns(spark, tmp_path):
    (tmp_path / "day.csv").write_text(
        "Date,Close,High,Low,Open,Volume,Ticker\n2024-01-02,1,2,3,4,100,A\n"
    )
    with pytest.raises(Exception, match="day.csv"):
        read_price_files(spark, str(tmp_path)).collect()


@pytest.mark.parametrize("entries_per_file", [3, 1_000])
def test_directory_files_round_trip(spark, tmp_path, entries_per_file):
    entries = [
        (7 * index, 2**40 + index, text, text or None)
        for index, text in enumerate(EDGE_CASE_STRINGS)
    ]
    output_dir = tmp_path / "directory"
    write_directory_files(
        table(spark, "ticker_directory", reversed(entries)),
        str(output_dir),
        entries_per_file,
    )
    assert collect_rows(read_directory_files(spark, str(output_dir))) == entries
    keys_per_file = [
        [int(key) for key in json.loads(path.read_bytes())]
        for path in output_dir.glob("part-*")
    ]
    assert all(keys == sorted(keys) for keys in keys_per_file)
    assert (len(keys_per_file) > 1) == (entries_per_file < len(entries))


def test_rejects_malformed_directory_file(spark, tmp_path):
    # Synthetic test data, intentionally truncated.
    (tmp_path / "tickers.json").write_text(
        '{"0": {"cik_str": 1, "ticker": "AAA"}, "1": {"cik'
    )
    with pytest.raises(Exception, match="MALFORMED"):
        read_directory_files(spark, str(tmp_path)).collect()


def test_fact_files_are_written_verbatim_and_named_by_cik(spark, tmp_path):
    bodies = {42: '{"cik": 7,\r\n "name": "É"}\n', 0: None, 12345678901: "<html>"}
    output_dir = tmp_path / "all filers"
    write_fact_files(
        table(
            spark, "fact_documents", [make_document(*pair) for pair in bodies.items()]
        ),
        str(output_dir),
    )
    assert {
        str(path.relative_to(output_dir)): path.read_bytes().decode()
        for path in output_dir.glob("*/*")
    } == {
        "42/CIK0000000042.json": bodies[42],
        "0/CIK0000000000.json": "",
        "1/CIK12345678901.json": "<html>",
    }
    assert collect_rows(read_fact_files(spark, str(output_dir))) == sort_rows(
        (cik, text or "") for cik, text in bodies.items()
    )


def test_fact_reader_searches_recursively_and_ignores_unrelated_files(spark, tmp_path):
    files = {
        "a/b/CIK0000000001.json": "",
        "a/CIK0000000002.json": "{}",
        "notes.txt": "",
        "CIKx.json": "{}",
    }
    for name, text in files.items():
        (tmp_path / name).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / name).write_text(text)
    assert collect_rows(read_fact_files(spark, str(tmp_path))) == [(1, ""), (2, "{}")]
