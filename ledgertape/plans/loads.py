"""Queries that run batch loads on a scratch copy of the store or preview their results."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgertape.defaults import BACKFILL_END, HISTORY_START, SNAPSHOT_DATE
from ledgertape.jobs import onboarding, refresh, repair
from ledgertape.jobs.inputs import Sources
from ledgertape.operators import filing_loads, inventory, price_loads, reconcile
from ledgertape.sources.schemas import FILING_INPUTS
from ledgertape.sources.store import Store


def daily_refresh(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Load new prices, then new financials, and return the number of rows appended to each table."""
    return refresh.run_refresh(
        *_create_scratch_sources_and_store(spark, data_dir), as_of
    )


def refresh_log(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Run a daily refresh and return the new log entries, with each ticker's status for both loads."""
    sources, store = _create_scratch_sources_and_store(spark, data_dir)
    refresh.run_refresh(sources, store, as_of)
    return store.without_base().read("load_log").drop("logged_at", "cause", "cik")


def refresh_failures(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Run a daily refresh and return the logged cause for each failed ticker."""
    sources, store = _create_scratch_sources_and_store(spark, data_dir)
    refresh.run_refresh(sources, store, as_of)
    return refresh.read_logged_failures(store, as_of)


def refresh_prices(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Append and return the bars after each tracked ticker's latest stored date."""
    return refresh.refresh_prices(
        *_create_scratch_sources_and_store(spark, data_dir), as_of
    )


def refresh_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return the annual periods after each tracked ticker's latest stored period."""
    return refresh.refresh_financials(
        *_create_scratch_sources_and_store(spark, data_dir)
    )


def first_build(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Run the initial load into an empty store and return each tracked ticker's data coverage."""
    sources = Sources(Store(spark, data_dir))
    store = Store.scratch(spark)
    refresh.run_refresh(sources, store, as_of)
    return inventory.get_watchlist_coverage(
        sources.watchlist(), *store.tables("stock_prices", "financials")
    )


def resume_refresh(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Interrupt a refresh after the price load, restart it from persisted files only, and summarize the final store."""
    sources, interrupted_store = _create_scratch_sources_and_store(spark, data_dir)
    refresh.refresh_prices(sources, interrupted_store, as_of)
    reopened_store = Store(spark, interrupted_store.root, base=Store(spark, data_dir))
    refresh.run_refresh(sources, reopened_store, as_of)
    return inventory.summarize_stored_history(
        *reopened_store.tables("stock_prices", "financials")
    )


def build_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a new financials table with each tracked ticker's full reconciled history."""
    financials = reconcile.build_financials(
        *Store(spark, data_dir).tables(*FILING_INPUTS)
    )
    return Store.scratch(spark).append("financials", financials)


def backfill_prices(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Append and return historical bars missing from the store."""
    return repair.backfill_prices(
        *_create_scratch_sources_and_store(spark, data_dir), start, end
    )


def backfill_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Append and return annual periods missing from the store, regardless of age."""
    return repair.backfill_financials(
        *_create_scratch_sources_and_store(spark, data_dir)
    )


def load_foreign_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load and return foreign issuers' annual figures, in their reporting currency and in USD."""
    return repair.load_foreign_financials(
        *_create_scratch_sources_and_store(spark, data_dir)
    )


def onboard_companies(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Load newly tracked companies and suggest tags for those with no revenue data."""
    return onboarding.onboard_companies(
        *_create_scratch_sources_and_store(spark, data_dir), as_of
    )


def upsert_price_corrections(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Upsert the provider's latest bars into the price table and return the full table."""
    sources, store = _create_scratch_sources_and_store(spark, data_dir)
    repair.upsert_price_corrections(sources, store, as_of)
    return store.read("stock_prices")


def repair_financials(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate repeated or overlapping periods, quarantine the duplicates, and return the retained rows."""
    return repair.repair_financials(Store(spark, data_dir).scratch_copy())


def refresh_marks(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each tracked ticker's high watermarks and the price date range for the next refresh."""
    return inventory.refresh_marks(
        *Store(spark, data_dir).tables("watchlist", "stock_prices", "financials"), as_of
    )


def price_refresh_status(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Preview the status that a price refresh would log for each tracked ticker."""
    feed, watchlist, stored_prices = Store(spark, data_dir).tables(
        "price_feed", "watchlist", "stock_prices"
    )
    ranges = price_loads.get_price_refresh_ranges(watchlist, stored_prices, as_of)
    return price_loads.price_refresh_status(
        ranges, price_loads.get_pending_bars(feed, ranges)
    )


def financial_refresh_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview the status that a filings refresh would log for each tracked ticker."""
    store = Store(spark, data_dir)
    pending_periods = filing_loads.pending_periods(
        *store.tables(*FILING_INPUTS, "financials")
    )
    return filing_loads.financial_refresh_status(
        store.read("watchlist"), pending_periods
    )


def backfill_status(
    spark: SparkSession,
    data_dir: str,
    start: date = HISTORY_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Report whether each tracked ticker has older history and how many rows a backfill would add."""
    tables = Store(spark, data_dir).tables("price_feed", "stock_prices", "watchlist")
    return price_loads.backfill_status(*tables, start, end)


def _create_scratch_sources_and_store(
    spark: SparkSession, data_dir: str
) -> tuple[Sources, Store]:
    source_store = Store(spark, data_dir)
    return Sources(source_store), source_store.scratch_copy()
