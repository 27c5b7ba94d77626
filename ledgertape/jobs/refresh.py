"""Daily incremental refresh: append rows newer than each ticker's watermark, so cost scales with the new data.

Watermarks are saved with each load to avoid scanning history. The store also tracks which price files are fully
processed and for which tickers, so those files are reread only when a ticker is added to the watchlist. A load and
its log commit atomically: to resume an interrupted run, rerun it. The same job bootstraps a new store, since a
missing table reads as empty.
"""

import logging
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, current_timestamp, lit

from ledgertape.jobs.inputs import Sources
from ledgertape.operators import filing_loads, price_loads
from ledgertape.scaling.threads import run_concurrently
from ledgertape.sources.folders import materialize
from ledgertape.sources.store import Store

logger = logging.getLogger(__name__)


def run_refresh(sources: Sources, store: Store, as_of: date) -> DataFrame:
    """Load prices, then financials, and return one row with the number of rows appended to each table.

    Each ticker's outcome and any failure cause are written to ``load_log``; a failed ticker does not block the others.
    A rerun for the same date logs only newly loaded data and new failure causes.
    """
    new_price_rows, (watermarks, periods) = run_concurrently(
        store.spark,
        lambda: refresh_prices(sources, store, as_of, logged=True).count(),
        lambda: _materialize_pending_periods(sources, store),
    )
    outcomes = filing_loads.financial_refresh_outcomes(
        sources.watchlist(),
        sources.directory(),
        sources.filers_with_documents(),
        periods,
    )
    log_entries = _build_log_entries(store, "financials", "financials", outcomes, as_of)
    new_financial_rows = _append_periods(
        store, watermarks, periods, log_entries
    ).count()
    logger.info(
        "Appended %d bars and %d annual figures as of %s",
        new_price_rows,
        new_financial_rows,
        as_of,
    )
    return store.spark.range(1, numPartitions=1).select(
        lit(new_price_rows).cast("bigint").alias("new_price_rows"),
        lit(new_financial_rows).cast("bigint").alias("new_financial_rows"),
    )


def refresh_prices(
    sources: Sources, store: Store, as_of: date, logged: bool = False
) -> DataFrame:
    """Incrementally load prices and return the appended bars."""
    store.recover("stock_prices")
    watchlist = price_loads.get_tracked_tickers(sources.watchlist())
    feed_tickers = store.read("feed_tickers")
    completed_hashes = [
        file_hash for (file_hash,) in store.read("feed_files").collect()
    ]
    needs_full_scan = (
        not completed_hashes
        or not watchlist.join(feed_tickers, "ticker", "left_anti").isEmpty()
    )
    feed = sources.price_landings(skip=[] if needs_full_scan else completed_hashes)

    def materialize_pending_bars() -> tuple[DataFrame, ...]:
        watermarks = materialize(store.marks("stock_prices"))
        ranges = price_loads.get_price_refresh_ranges(watchlist, watermarks, as_of)
        return (
            watermarks,
            ranges,
            materialize(price_loads.get_pending_bars(feed, ranges)),
        )

    def find_newly_completed_files() -> DataFrame:
        return materialize(
            price_loads.find_completed_landings(feed, as_of).subtract(
                store.read("feed_files")
            )
        )

    (watermarks, ranges, bars), files = run_concurrently(
        store.spark, materialize_pending_bars, find_newly_completed_files
    )
    failed_in_skipped_files = (
        None if needs_full_scan else feed_tickers.filter("has_failed")
    )
    outcomes = price_loads.get_price_refresh_outcomes(
        ranges, bars, failed_in_skipped_files
    )
    # Record tickers before files: a completed file is treated as processed for all recorded tickers.
    companion_writes = {"feed_tickers": outcomes, "feed_files": files}
    companion_writes |= (
        _build_log_entries(store, "stock_prices", "prices", outcomes, as_of)
        if logged
        else {}
    )
    new_bars = price_loads.get_bars_after_watermark(bars)
    return store.append(
        "stock_prices",
        new_bars,
        companion_writes,
        _advance_watermarks(watermarks, new_bars),
    )


def refresh_financials(sources: Sources, store: Store) -> DataFrame:
    """Incrementally load financials without writing to the load log, and return the appended periods."""
    return _append_periods(store, *_materialize_pending_periods(sources, store), {})


def read_logged_failures(store: Store, as_of: date) -> DataFrame:
    """Read the failed tickers and their causes from the load log for ``as_of``."""
    failures = store.read("load_log", [as_of.isoformat()]).filter(
        col("cause").isNotNull()
    )
    return failures.select("dataset", "ticker", "cause", "cik")


def _materialize_pending_periods(
    sources: Sources, store: Store
) -> tuple[DataFrame, DataFrame]:
    """Return the watermarks and pending periods, materialized so that each document is parsed only once."""
    watermarks = materialize(store.marks("financials"))
    return watermarks, materialize(
        filing_loads.pending_periods(*sources.filings(), watermarks)
    )


def _append_periods(
    store: Store,
    watermarks: DataFrame,
    pending_periods: DataFrame,
    log_entries: dict[str, DataFrame],
) -> DataFrame:
    new_periods = filing_loads.periods_after_watermark(pending_periods)
    return store.append(
        "financials",
        new_periods,
        log_entries,
        _advance_watermarks(watermarks, new_periods),
    )


def _advance_watermarks(watermarks: DataFrame, new_rows: DataFrame) -> DataFrame:
    _, date_col = watermarks.columns
    return (
        watermarks.union(new_rows.select("ticker", date_col))
        .groupBy("ticker")
        .agg(F.max(date_col).alias(date_col))
    )


def _build_log_entries(
    store: Store, table: str, dataset: str, outcomes: DataFrame, as_of: date
) -> dict[str, DataFrame]:
    """Build log entries for outcomes not yet logged for ``as_of``, to be committed with the write to ``table``."""
    store.recover(table)
    existing_log = store.read("load_log", [as_of.isoformat()]).filter(
        col("dataset") == dataset
    )
    logged_outcomes = existing_log.select("ticker", "status", "cause").toDF(
        "told_ticker", "told_status", "told_cause"
    )
    is_loaded_or_same_cause = (col("told_status") == "loaded") | col(
        "cause"
    ).eqNullSafe(col("told_cause"))
    is_already_logged = (
        (col("ticker") == col("told_ticker"))
        & (col("n_rows") == 0)
        & is_loaded_or_same_cause
    )
    new_outcomes = outcomes.join(logged_outcomes, is_already_logged, "left_anti")
    run_metadata = {
        "logged_at": current_timestamp(),
        "as_of": lit(as_of),
        "dataset": lit(dataset),
    }
    return {"load_log": new_outcomes.withColumns(run_metadata)}
