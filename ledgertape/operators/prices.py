"""Normalize the provider's daily bars and summarize price histories."""

from collections.abc import Callable
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    col,
    collect_set,
    count,
    get,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    sort_array,
    struct,
    transform,
    xxhash64,
    year,
)

from ledgertape.defaults import BACKFILL_END, HISTORY_START
from ledgertape.functions.dates import in_load_range, strict_date
from ledgertape.functions.numbers import nan_to_null, truncate_to_long
from ledgertape.scaling.calendar import build_calendar
from ledgertape.scaling.ordering import with_row_numbers
from ledgertape.scaling.skew import detect_hot_keys
from ledgertape.sources.schemas import BAR_KEY, BAR_VALUES, PRICE_COLUMNS

# Maps provider column names to our schema, in the provider's column order.
PROVIDER_COLUMNS = {
    "Date": "trade_date",
    "Open": "open_price",
    "High": "high_price",
    "Low": "low_price",
    "Close": "close_price",
    "Volume": "volume",
    "Ticker": "ticker",
}
# Sort order within a ticker. The close is only a tiebreaker for rows with the same date.
TRADING_ORDER = ("trade_date", "close_price")
# 2**15 HyperLogLog registers give a standard error of about 0.6 percent.
_SKETCH_BITS = 15


def clean_prices(bars: DataFrame) -> DataFrame:
    """Rename provider columns to our schema (case-insensitive) and replace NaN prices with null. Keeps all rows."""
    column_mapping = {
        provider_name.lower(): name for provider_name, name in PROVIDER_COLUMNS.items()
    }
    renamed = bars.toDF(
        *(column_mapping.get(name.lower(), name.lower()) for name in bars.columns)
    )
    return renamed.withColumns(
        {
            name: nan_to_null(col(name))
            for name in PRICE_COLUMNS
            if name in renamed.columns
        }
    )


def flatten_price_frames(frames: DataFrame) -> DataFrame:
    """Flatten wide downloads to one typed bar per day. Each field uses its first matching header, in any order or case."""
    headers = {
        name: provider_name.lower() for provider_name, name in PROVIDER_COLUMNS.items()
    }
    fields = transform("headings.field_name", lower)
    field_indices = struct(
        *(
            (array_position(fields, headers[name]) - 1).cast("int").alias(name)
            for name in BAR_VALUES
        )
    )

    def get_value(name: str) -> Column:
        return get("bar.cells", col("places")[name])

    return (
        frames.withColumn("places", field_indices)
        .select("frame_id", "ticker", "places", posexplode("bars").alias("pos", "bar"))
        .select(
            "frame_id",
            "pos",
            "ticker",
            strict_date(col("bar.bar_date")).alias("trade_date"),
            *(nan_to_null(get_value(name)).alias(name) for name in PRICE_COLUMNS),
            truncate_to_long(get_value("volume")).alias("volume"),
        )
    )


def union_batches(**batches: DataFrame) -> DataFrame:
    """Union batches by column name, filling missing columns with null. ``origin`` holds each batch's keyword name."""
    labelled = (
        batch.select(lit(origin).alias("origin"), "*")
        for origin, batch in batches.items()
    )
    return reduce(
        lambda acc, batch: acc.unionByName(batch, allowMissingColumns=True), labelled
    )


def with_file_column(feed: DataFrame) -> DataFrame:
    """Add a null ``file`` column if it is missing. It is only populated for bars read from the provider's own files."""
    return (
        feed
        if "file" in feed.columns
        else feed.withColumn("file", lit(None).cast("string"))
    )


def get_first_deliveries(feed: DataFrame, *extra_aggs: Column) -> DataFrame:
    """Return the first delivered bar per ticker and date, cleaned, with any ``extra_aggs`` over all its deliveries."""
    return _deduplicate_deliveries(feed, min_by, *extra_aggs)


def get_latest_priced_deliveries(feed: DataFrame) -> DataFrame:
    """Return the latest delivered bar that has a close for each ticker and date, cleaned."""
    return _deduplicate_deliveries(
        feed.filter(nan_to_null(col("close_price")).isNotNull()), max_by
    )


def get_daily_closes(prices: DataFrame) -> DataFrame:
    """Return the maximum close per ticker and date, dropping dates with no close.

    Each ticker then has at most one row per calendar day, so windows and joins on the result cannot be skewed.
    """
    priced = prices.filter(col("close_price").isNotNull())
    return priced.groupBy(*BAR_KEY).agg(F.max("close_price").alias("close_price"))


def collect_days_by_ticker(bars: DataFrame) -> DataFrame:
    """Collect each ticker's distinct dates into the sorted array ``days``.

    The array size is bounded by calendar days, not row count, and it is far cheaper to shuffle than one row per day.
    """
    return bars.groupBy("ticker").agg(
        sort_array(collect_set("trade_date")).alias("days")
    )


def build_market_calendar(prices: DataFrame) -> DataFrame:
    """Return the distinct trade dates across all tickers, numbered by ``market_day``. Small enough to broadcast."""
    return build_calendar(prices, "trade_date").withColumnRenamed(
        "day_no", "market_day"
    )


def trading_day_index(prices: DataFrame) -> DataFrame:
    """Number each ticker's stored rows from 1. Event windows are measured as offsets on this index."""
    closes = prices.select("ticker", *TRADING_ORDER)
    numbered = with_row_numbers(
        closes, ["ticker"], TRADING_ORDER, detect_hot_keys(closes, "ticker")
    )
    return numbered.select(*closes.columns, col("row_no").alias("day_num"))


def get_price_date_bounds(prices: DataFrame) -> DataFrame:
    """Return one row with the earliest and latest stored dates, used as the dashboard's default range."""
    return prices.agg(
        F.min("trade_date").alias("min_date"), F.max("trade_date").alias("max_date")
    )


def price_date_bounds_column(prices: DataFrame) -> Column:
    """Return ``get_price_date_bounds`` as a struct-valued scalar subquery for use in any other DataFrame."""
    return get_price_date_bounds(prices).select(struct("min_date", "max_date")).scalar()


def count_trading_days_per_year(prices: DataFrame) -> DataFrame:
    """Count rows per ticker and calendar year, including duplicate dates."""
    return prices.groupBy("ticker", year("trade_date").alias("trade_year")).agg(
        count("*").alias("n_days")
    )


def get_earliest_price_dates(
    feed: DataFrame, start: date = HISTORY_START, end: date = BACKFILL_END
) -> DataFrame:
    """Return each ticker's earliest trade date within ``[start, end)``."""
    in_range = feed.filter(in_load_range(col("trade_date"), start, end))
    return in_range.groupBy("ticker").agg(F.min("trade_date").alias("first_date"))


def estimate_feed_coverage(feed: DataFrame) -> DataFrame:
    """Count rows and estimate distinct tickers and bars per year. Only fixed-size HyperLogLog sketches are shuffled."""

    def estimate_distinct_count(*columns: str) -> Column:
        return hll_sketch_estimate(hll_sketch_agg(xxhash64(*columns), _SKETCH_BITS))

    return (
        feed.filter(col("trade_date").isNotNull())
        .groupBy(year("trade_date").alias("trade_year"))
        .agg(
            count("*").alias("n_rows"),
            estimate_distinct_count("ticker").alias("approx_tickers"),
            estimate_distinct_count(*BAR_KEY).alias("approx_bars"),
        )
    )


def _deduplicate_deliveries(
    feed: DataFrame, agg_func: Callable[..., Column], *extra_aggs: Column
) -> DataFrame:
    """Keep one bar per ticker and date. Rows tied on delivery order are identical, so per-column aggregation is safe.

    Unlike aggregating a struct, this needs no sort when ordering by ``bar_id`` alone. Duplicates are combined map-side.
    """
    sort_key = (
        struct("bar_id", "file", "close_price", struct(*BAR_VALUES))
        if "file" in feed.columns
        else "bar_id"
    )
    value_aggs = (agg_func(name, sort_key).alias(name) for name in BAR_VALUES)
    return clean_prices(feed.groupBy(*BAR_KEY).agg(*value_aggs, *extra_aggs))
