"""Queries that read, reshape and profile price data."""

import posixpath
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgertape.defaults import HISTORY_START, SNAPSHOT_DATE
from ledgertape.operators import price_loads, prices
from ledgertape.scaling.skew import ensure_min_parallelism
from ledgertape.sources import price_files
from ledgertape.sources.folders import create_scratch_folder
from ledgertape.sources.schemas import BAR_KEY, BAR_VALUES
from ledgertape.sources.store import Store


def read_price_files(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Stage the feed in the provider's CSV format and read back tracked tickers' bars within the load date range."""
    feed, watchlist = Store(spark, data_dir).tables("price_feed", "watchlist")
    landing_dir = posixpath.join(create_scratch_folder(spark, "landing"), "prices")
    price_files.write_price_files(ensure_min_parallelism(feed), landing_dir)
    bars = price_files.read_price_files(spark, landing_dir).select(
        *BAR_KEY, *BAR_VALUES
    )
    return price_loads.filter_tracked_bars(bars, watchlist, HISTORY_START, as_of)


def flatten_price_frames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the provider's wide-format downloads into typed price bars."""
    return prices.flatten_price_frames(Store(spark, data_dir).read("price_frames"))


def union_price_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union stored and feed bars by column name, labelling each row with its source."""
    stored_prices, feed = Store(spark, data_dir).tables("stock_prices", "price_feed")
    return prices.clean_prices(prices.union_batches(store=stored_prices, feed=feed))


def earliest_price_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the provider's earliest price date for each ticker within the backfill range."""
    return prices.get_earliest_price_dates(Store(spark, data_dir).read("price_feed"))


def approx_feed_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feed's yearly row counts and approximate distinct ticker and bar counts to measure redelivery."""
    return prices.estimate_feed_coverage(Store(spark, data_dir).read("price_feed"))


def trading_day_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each ticker's stored closing prices in trade date order."""
    return prices.trading_day_index(Store(spark, data_dir).read("stock_prices"))


def trading_days_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count stored bars per ticker and year."""
    return prices.count_trading_days_per_year(
        Store(spark, data_dir).read("stock_prices")
    )


def price_date_bounds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the earliest and latest stored trade dates. The latest date indicates data freshness."""
    return prices.get_price_date_bounds(Store(spark, data_dir).read("stock_prices"))
