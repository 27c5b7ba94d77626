"""Explicit schemas for all tables. Schema inference is never used."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, struct
from pyspark.sql.types import StructType

from ledgertape.defaults import DEFAULT_TAGS, IFRS_TAGS

PRICE_COLUMNS = ("open_price", "high_price", "low_price", "close_price")
BAR_KEY = ("ticker", "trade_date")
BAR_VALUES = (*PRICE_COLUMNS, "volume")
PERIOD_KEY = ("ticker", "metric", "period_start", "period_end")
FINANCIAL_COLUMNS = (*PERIOD_KEY, "amount", "fiscal_year_filed", "form")
# Input tables for building financials, in the operators' argument order.
FILING_INPUTS = ("watchlist", "ticker_directory", "fact_documents", "tag_map")

_BAR_SCHEMA = (
    "ticker STRING, trade_date DATE, "
    "open_price DOUBLE, high_price DOUBLE, low_price DOUBLE, close_price DOUBLE, volume BIGINT"
)
_FINANCIAL_SCHEMA = (
    "ticker STRING, metric STRING, period_start DATE, period_end DATE, "
    "amount DECIMAL(38,4), fiscal_year_filed INT, form STRING"
)


@dataclass(frozen=True)
class TableSpec:
    """A table's schema, sort order, partitioning and processing options."""

    schema: str
    sorted_by: tuple[str, ...] = ()
    # Partitioning: by the year or day of a date column, and by ticker bucket.
    by_year: str | None = None
    by_day: str | None = None
    by_ticker: bool = False
    # The date column used for high-water marks.
    marked_by: str | None = None
    # Whether each write is a full snapshot, and whether rows are expensive to process.
    is_snapshot: bool = False
    costly_rows: bool = False


_DOCUMENTS_SPEC = TableSpec(
    "cik BIGINT, fetched_at TIMESTAMP_NTZ, body STRING", costly_rows=True
)

# Externally supplied tables. Reading a missing table is an error unless it has an entry in DEFAULT_ROWS.
INPUT_TABLES = {
    "price_feed": TableSpec(f"bar_id BIGINT, {_BAR_SCHEMA}, fetched_at TIMESTAMP_NTZ"),
    "price_frames": TableSpec(
        "frame_id BIGINT, ticker STRING, headings ARRAY<STRUCT<field_name: STRING, symbol: STRING>>, "
        "bars ARRAY<STRUCT<bar_date: STRING, cells: ARRAY<DOUBLE>>>"
    ),
    "fact_documents": _DOCUMENTS_SPEC,
    "foreign_documents": _DOCUMENTS_SPEC,
    "exchange_rates": TableSpec(
        "rate_id BIGINT, currency STRING, rate_year INT, usd_per_unit DECIMAL(18,8)"
    ),
    "ticker_directory": TableSpec(
        "entry_no BIGINT, cik_str BIGINT, ticker STRING, title STRING"
    ),
    "companies": TableSpec("ticker STRING, company_name STRING, sector STRING"),
    "policy_events": TableSpec("event_date DATE, description STRING"),
    "policy_targets": TableSpec("event_date DATE, sector STRING"),
    "watchlist": TableSpec("ticker STRING"),
    # Configuration tables with one row per tag. They do not grow with the data, so they are broadcast.
    "tag_map": TableSpec("tag STRING, metric STRING, priority INT"),
    "foreign_tag_map": TableSpec(
        "priority INT, taxonomy STRING, tag STRING, metric STRING"
    ),
    "selections": TableSpec(
        "selection_id BIGINT, tickers ARRAY<STRING>, range_start DATE, range_end DATE"
    ),
    "tag_reviews": TableSpec(
        "review_id BIGINT, cik BIGINT, tag STRING, is_revenue BOOLEAN"
    ),
}

_FOREIGN_TAGS = [
    *(("us-gaap", *tag) for tag in DEFAULT_TAGS),
    *(("ifrs-full", *tag) for tag in IFRS_TAGS),
]
DEFAULT_ROWS = {
    "tag_map": [(*tag, priority) for priority, tag in enumerate(DEFAULT_TAGS)],
    "foreign_tag_map": [(priority, *tag) for priority, tag in enumerate(_FOREIGN_TAGS)],
    "foreign_documents": [],
    "exchange_rates": [],
    "policy_targets": [],
}

# Tables written by the jobs. Reading one that has not been written yet returns an empty DataFrame.
MANAGED_TABLES = {
    "stock_prices": TableSpec(
        _BAR_SCHEMA,
        BAR_KEY,
        by_year="trade_date",
        by_ticker=True,
        marked_by="trade_date",
    ),
    "financials": TableSpec(
        _FINANCIAL_SCHEMA, PERIOD_KEY, by_ticker=True, marked_by="period_end"
    ),
    "foreign_financials": TableSpec(
        f"{_FINANCIAL_SCHEMA}, currency STRING, taxonomy STRING, source_tag STRING, amount_usd DECIMAL(38,4)",
        PERIOD_KEY,
        by_ticker=True,
    ),
    "quarantined_financials": TableSpec(
        f"{_FINANCIAL_SCHEMA}, kept_start DATE, kept_end DATE",
        PERIOD_KEY,
        by_ticker=True,
    ),
    "load_log": TableSpec(
        "logged_at TIMESTAMP, as_of DATE, dataset STRING, ticker STRING, status STRING, n_rows BIGINT, "
        "cause STRING, cik BIGINT",
        by_day="as_of",
    ),
    # Incremental load state: the fully processed price files, and the tickers they were processed for.
    "feed_files": TableSpec("landing BIGINT"),
    "feed_tickers": TableSpec("ticker STRING, has_failed BOOLEAN", is_snapshot=True),
    "price_marks": TableSpec(
        "ticker STRING, first_date DATE, last_date DATE, last_close DOUBLE",
        ("ticker",),
        by_ticker=True,
    ),
    "seen_deliveries": TableSpec(
        "bar_id BIGINT, run_date DATE, trade_date DATE", by_day="run_date"
    ),
    "delivery_log": TableSpec(
        "run_date DATE, n_bars BIGINT, n_late BIGINT, n_failed BIGINT, oldest_date DATE, newest_date DATE",
        ("run_date",),
        by_year="run_date",
    ),
    "event_window_dates": TableSpec("event_date DATE, window_rows INT"),
    "event_window_bars": TableSpec(
        "ticker STRING, trade_date DATE, bar_id BIGINT, file STRING, close_price DOUBLE",
        BAR_KEY,
        by_ticker=True,
    ),
    "event_returns": TableSpec(
        "ticker STRING, event_date DATE, price_before DOUBLE, price_after DOUBLE, pct_return DOUBLE",
        ("ticker", "event_date"),
        by_ticker=True,
    ),
}

TABLES = INPUT_TABLES | MANAGED_TABLES


def default_tag_map(spark: SparkSession) -> DataFrame:
    return create_literal_table(spark, "tag_map", DEFAULT_ROWS["tag_map"])


def create_literal_table(
    spark: SparkSession, table_name: str, rows: Sequence[tuple]
) -> DataFrame:
    """Build a small configuration table from literals in the query plan.

    Spark can estimate its size, unlike that of a DataFrame created from a Python list.
    """
    schema = StructType.fromDDL(TABLES[table_name].schema)
    row_structs = (struct(*map(lit, row)).cast(schema) for row in rows)
    return spark.range(1, numPartitions=1).select(inline(array(*row_structs)))
