"""Streaming queries that replay the recorded feed or documents to completion, restarting after each delivery."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgertape.defaults import SNAPSHOT_DATE
from ledgertape.jobs.inputs import Sources
from ledgertape.sources.store import Store
from ledgertape.streaming import event_returns, loads, monitors
from ledgertape.streaming.replay import replay


def stream_refresh_prices(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Stream the feed into a copy of the price table and return the appended bars."""
    source_store = Store(spark, data_dir)
    store = source_store.scratch_copy()
    sources = Sources(source_store)
    replay(
        sources.price_feed(),
        "bar_id",
        lambda landing: loads.stream_prices(landing, store, sources, as_of),
    )
    return store.without_base().read("stock_prices")


def stream_refresh_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the documents into a copy of the financials table and return the appended periods."""
    source_store = Store(spark, data_dir)
    store = source_store.scratch_copy()
    sources = Sources(source_store)
    replay(
        sources.documents(),
        "cik",
        lambda landing: loads.stream_financials(landing, store, sources),
    )
    return store.without_base().read("financials")


def stream_price_marks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to track each ticker's first and last trade dates and latest closing price."""
    feed = Store(spark, data_dir).read("price_feed")
    result_store = Store.scratch(spark)
    replay(
        feed,
        "bar_id",
        lambda landing: monitors.stream_price_marks(landing, result_store),
    )
    return result_store.read("price_marks")


def stream_delivery_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to count bars, late bars and failed downloads per delivery date."""
    feed = Store(spark, data_dir).read("price_feed")
    result_store = Store.scratch(spark)
    replay(
        feed,
        "bar_id",
        lambda landing: monitors.stream_delivery_log(landing, result_store),
    )
    return result_store.read("delivery_log")


def stream_event_window_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the feed to compute returns around policy events, updating them as late bars arrive."""
    feed, events = Store(spark, data_dir).tables("price_feed", "policy_events")
    result_store = Store.scratch(spark)
    replay(
        feed,
        "bar_id",
        lambda landing: event_returns.stream_event_returns(
            landing, result_store, events
        ),
    )
    return result_store.read("event_returns")
