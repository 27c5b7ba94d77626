"""Event study queries that measure how prices and fundamentals respond to policy events and filings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod

from ledgertape.models import market_model, policy_effects, response_clusters
from ledgertape.operators import events, sectors
from ledgertape.operators.dashboard import Filters
from ledgertape.sources.store import Store


def event_window_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's return from five trading days before each policy event to five after."""
    return events.event_window_returns(*_read_prices_and_events(spark, data_dir))


def requested_event_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each selected stock's return around its selection's start date, over windows of 0 to 20 days."""
    prices, selections = Store(spark, data_dir).tables("stock_prices", "selections")
    window_rows = pmod("selection_id", lit(21)).cast("int").alias("window_rows")
    members = Filters.of(selections).members
    requests = members.select(
        "selection_id", "ticker", col("range_start").alias("event_date"), window_rows
    )
    return events.requested_returns(prices, requests)


def event_anchor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each ticker's first trading day on or after each policy event."""
    return events.event_anchor(*_read_prices_and_events(spark, data_dir))


def event_price_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stock's daily price path within each event window."""
    return events.event_price_paths(*_read_prices_and_events(spark, data_dir))


def event_window_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the market-wide mean return around each event over windows of 1, 5, 10 and 20 days."""
    return events.event_window_sweep(*_read_prices_and_events(spark, data_dir))


def event_top_movers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten gainers and top ten losers for each event."""
    return events.event_top_movers(*_read_prices_and_events(spark, data_dir))


def event_abnormal_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's abnormal return around each event using the market model."""
    return market_model.event_abnormal_returns(
        *_read_prices_and_events(spark, data_dir)
    )


def event_response_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into four groups by their stock price response to policy events."""
    return response_clusters.event_response_clusters(
        *_read_prices_and_events(spark, data_dir)
    )


def sector_event_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each sector's mean and median return around each event."""
    return sectors.compute_sector_event_impact(
        *Store(spark, data_dir).tables("stock_prices", "policy_events", "companies")
    )


def approx_window_return_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quantiles of all ten-day returns per year."""
    return events.window_return_quantiles(Store(spark, data_dir).read("stock_prices"))


def filing_window_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each stock's return around each of its annual report filing dates."""
    tables = Store(spark, data_dir).tables(
        "stock_prices", "ticker_directory", "fact_documents"
    )
    return events.filing_window_returns(*tables)


def event_fundamental_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each company's revenue and margin in the fiscal years before and after each event."""
    return events.event_fundamental_shift(
        *Store(spark, data_dir).tables("financials", "policy_events")
    )


def policy_effect_estimate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each sector's growth and margin deviation from trend after each event, with confidence intervals."""
    tables = Store(spark, data_dir).tables(
        "financials", "policy_events", "companies", "policy_targets"
    )
    return policy_effects.policy_effect_estimate(*tables)


def _read_prices_and_events(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Store(spark, data_dir).tables("stock_prices", "policy_events")
