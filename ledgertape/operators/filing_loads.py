"""Compute the new rows and per-ticker status of a filings load. Nothing is written here; see ``ledgertape.jobs``.

A document always holds a filer's full history, so new periods are identified after parsing. An incremental refresh
loads the periods that end after the ticker's *watermark*, its latest stored period end across all metrics. This
misses historical periods of a newly mapped tag, which the backfill handles.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, when, zeroifnull

from ledgertape.operators.directory import join_to_tickers
from ledgertape.operators.documents import explode_entries, is_annual, mapped_tags
from ledgertape.operators.price_loads import get_tracked_tickers
from ledgertape.operators.reconcile import dedup_periods
from ledgertape.sources.schemas import FINANCIAL_COLUMNS, PERIOD_KEY


def last_financial_periods(watchlist: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each tracked ticker's watermark, or null if it has no stored rows."""
    return get_tracked_tickers(watchlist).join(_marks(stored), "ticker", "left")


def pending_periods(
    watchlist: DataFrame,
    directory: DataFrame,
    documents: DataFrame,
    tag_map: DataFrame,
    stored: DataFrame,
) -> DataFrame:
    """Flag the periods after each ticker's watermark. Both the rows to append and the statuses derive from the result.

    A ticker with a readable document always has a row; rows with ``is_new`` false only indicate that it was readable.
    """
    entries = explode_entries(mapped_tags(documents, tag_map), keep_empty=True)
    # Null out the period key of non-annual entries so they deduplicate to one placeholder row per filer.
    masked_key_cols = {
        name: when(is_annual(), col(name))
        for name in ("metric", "period_start", "period_end")
    }
    periods = join_to_tickers(
        dedup_periods(entries.withColumns(masked_key_cols)), watchlist, directory
    )
    is_after_watermark = col("last_period_end").isNull() | (
        col("period_end") > col("last_period_end")
    )
    return periods.join(_marks(stored), "ticker", "left").select(
        *FINANCIAL_COLUMNS,
        "n_entries",
        (col("metric").isNotNull() & is_after_watermark).alias("is_new")
    )


def periods_after_watermark(pending: DataFrame) -> DataFrame:
    """Return the rows that a refresh appends."""
    return pending.filter("is_new").select(*FINANCIAL_COLUMNS)


def financial_refresh_status(watchlist: DataFrame, pending: DataFrame) -> DataFrame:
    """Return each ticker's refresh status and its count of new entries before deduplication.

    The status is ``failed`` if the ticker is not in the directory or its document is missing or unreadable.
    """
    counts = pending.groupBy("ticker").agg(
        F.sum(when(col("is_new"), col("n_entries")).otherwise(0)).alias("n")
    )
    status = (
        when(col("n").isNull(), "failed")
        .when(col("n") > 0, "loaded")
        .otherwise("up_to_date")
    )
    outcomes = get_tracked_tickers(watchlist).join(counts, "ticker", "left")
    return outcomes.select(
        "ticker", status.alias("status"), zeroifnull("n").alias("n_rows")
    )


def financial_refresh_outcomes(
    watchlist: DataFrame,
    directory: DataFrame,
    filers_with_documents: DataFrame,
    pending: DataFrame,
) -> DataFrame:
    """Return each ticker's refresh status with its ``cik`` and the ``cause`` of any failure."""
    document_flags = filers_with_documents.distinct().withColumn(
        "has_document", lit(True)
    )
    cause = (
        when(col("cik").isNull(), "no_cik")
        .when(col("has_document").isNull(), "missing_document")
        .when(col("status") == "failed", "unreadable_document")
    )
    filers = join_to_tickers(document_flags, watchlist, directory, "left")
    return (
        financial_refresh_status(watchlist, pending)
        .join(filers, "ticker")
        .withColumn("cause", cause)
    )


def missing_periods(financials: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the rows of ``financials`` whose period is not yet stored, regardless of the watermark."""
    return financials.join(
        stored.select(*PERIOD_KEY).distinct(), list(PERIOD_KEY), "left_anti"
    )


def _marks(stored: DataFrame) -> DataFrame:
    return stored.groupBy("ticker").agg(F.max("period_end").alias("last_period_end"))
