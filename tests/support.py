"""Helpers for building small test inputs and comparing results."""

import json
import math
from contextlib import contextmanager
from datetime import date, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from ledgertape.scaling.skew import BROADCAST_SETTING, HOT_KEY_SETTING
from ledgertape.sources.schemas import TABLES

# Force small tables through the large-scale code paths: hot keys, shuffle joins and no partition coalescing.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_SETTING: "7",
    BROADCAST_SETTING: "0",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.shuffle.partitions": "4",
}


def parse_date(text: str | None) -> date | None:
    return date.fromisoformat(text) if text else None


def table(spark: SparkSession, name: str, rows) -> DataFrame:
    return make_df(spark, TABLES[name].schema, rows)


def make_df(spark: SparkSession, schema: str, rows) -> DataFrame:
    """Create a DataFrame via Arrow to avoid starting a Python worker."""
    return spark.createDataFrame(
        _to_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_tables(output_dir: Path, **tables) -> str:
    """Write each keyword argument's rows as a Parquet table of that name and return the directory path."""
    output_dir.mkdir(parents=True, exist_ok=True)
    for name, rows in tables.items():
        write_table(output_dir / f"{name}.parquet", name, rows)
    return str(output_dir)


def write_table(path: Path, name: str, rows) -> None:
    pq.write_table(_to_arrow_table(TABLES[name].schema, rows), path)


def make_fact(
    ticker: str,
    metric: str,
    year: int,
    amount,
    start: str | None = None,
    end: str | None = None,
) -> tuple:
    """Build a ``financials`` row. The period defaults to the calendar year."""
    amount = None if amount is None else Decimal(str(amount))
    return (
        ticker,
        metric,
        parse_date(start or f"{year}-01-01"),
        parse_date(end or f"{year}-12-31"),
        amount,
        year,
        "10-K",
    )


def make_bar(ticker: str, trade_date: str | None, close: float | None) -> tuple:
    """Build a ``stock_prices`` row with all four OHLC prices set to ``close``."""
    return (
        ticker,
        parse_date(trade_date),
        *[None if close is None else float(close)] * 4,
        100,
    )


def make_delivery(
    bar_id: int,
    ticker: str,
    trade_date: str | None,
    close: float | None,
    fetched: str = "2024-01-10",
) -> tuple:
    """Build a ``price_feed`` row."""
    return bar_id, *make_bar(ticker, trade_date, close), datetime.fromisoformat(fetched)


def make_document(cik: int, body: str | None) -> tuple:
    """Build a ``fact_documents`` row."""
    return cik, datetime(2024, 1, 10), body


def make_entry(year: int, val, **overrides) -> dict:
    """Build a fact document entry for a calendar year, as reported in that year's 10-K."""
    period = {"start": f"{year}-01-01", "end": f"{year}-12-31"}
    return {
        **period,
        "val": val,
        "fy": year,
        "form": "10-K",
        "filed": f"{year + 1}-03-01",
        **overrides,
    }


def make_body(taxonomy: str = "us-gaap", unit: str = "USD", **entries_by_tag) -> str:
    tags = {tag: {"units": {unit: entries}} for tag, entries in entries_by_tag.items()}
    return json.dumps({"facts": {taxonomy: tags}})


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples in a deterministic order."""
    return sort_rows(
        tuple(row) for row in (df.select(*columns) if columns else df).collect()
    )


def sort_rows(rows) -> list[tuple]:
    def sort_key(row: tuple) -> list:
        return [
            (value is None, round(value, 6) if isinstance(value, float) else value)
            for value in row
        ]

    return sorted(rows, key=sort_key)


def assert_same_rows(actual, expected) -> None:
    """Assert that the rows are equal as multisets, within floating-point tolerance."""

    def values_match(a, b) -> bool:
        if isinstance(a, float) and isinstance(b, float):
            return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9)
        return a == b

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row) and all(
            map(values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"
    assert len(actual) == len(expected)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query over the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in TABLES:
            if (path := Path(data_dir) / f"{name}.parquet").exists():
                connection.read_parquet(str(path)).create_view(name)
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


@contextmanager
def settings(spark: SparkSession, values: dict[str, str]):
    """Temporarily override the Spark session config, restoring it on exit."""
    previous = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in reversed(previous.items()):
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _to_arrow_table(schema: str, rows) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row)) for row in rows], arrow_schema
    )
