"""Compute the new rows and per-ticker status of a price load. Writes are handled in ``ledgertape.jobs``.

A refresh loads the bars after each ticker's *watermark*, its latest stored date. A backfill loads every bar in a
range whose date is not yet stored. Both keep the first delivery of a bar and never update a stored one.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    date_add,
    lit,
    size,
    struct,
    when,
    zeroifnull,
)

from ledgertape.defaults import HISTORY_START
from ledgertape.functions.dates import in_load_range
from ledgertape.operators.prices import (
    collect_days_by_ticker,
    get_first_deliveries,
    get_latest_priced_deliveries,
)
from ledgertape.scaling.skew import detect_hot_keys, join_by_ticker, salted_join
from ledgertape.sources.schemas import BAR_KEY, BAR_VALUES


def get_tracked_tickers(watchlist: DataFrame) -> DataFrame:
    return watchlist.select("ticker").distinct()


def filter_tracked_bars(
    bars: DataFrame, watchlist: DataFrame, start: date, end: date
) -> DataFrame:
    """Filter bars to tracked tickers and dates within ``[start, end)``, keeping duplicates."""
    return join_by_ticker(
        _filter_date_range(bars, start, end),
        get_tracked_tickers(watchlist),
        "left_semi",
    )


def get_last_price_dates(watchlist: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each tracked ticker's watermark, or null if it has no stored prices."""
    watermarks = stored.groupBy("ticker").agg(
        F.max("trade_date").alias("last_price_date")
    )
    return get_tracked_tickers(watchlist).join(watermarks, "ticker", "left")


def get_price_refresh_ranges(
    watchlist: DataFrame, stored: DataFrame, as_of: date
) -> DataFrame:
    """Return the ``[start_date, end_date)`` range to request from the provider for each tracked ticker."""
    return get_last_price_dates(watchlist, stored).withColumns(
        {
            "first_load": col("last_price_date").isNull(),
            "start_date": coalesce(date_add("last_price_date", 1), lit(HISTORY_START)),
            "end_date": lit(as_of),
        }
    )


def get_pending_bars(feed: DataFrame, ranges: DataFrame) -> DataFrame:
    """Return the deduplicated bars in each ticker's range, used to derive both the rows to append and the outcomes.

    Late-arriving bars dated before the watermark are ignored, even if they would fill a gap. A ticker with a failed
    download has one extra row with a null date.
    """
    trade_date = col("trade_date")
    pending = join_by_ticker(feed, ranges).filter(
        trade_date.isNull()
        | in_load_range(trade_date, col("start_date"), col("end_date"))
    )
    return get_first_deliveries(pending, count("trade_date").alias("n_deliveries"))


def get_bars_after_watermark(pending: DataFrame) -> DataFrame:
    """Return the rows that a refresh appends."""
    return pending.filter(col("trade_date").isNotNull()).drop("n_deliveries")


def find_completed_landings(feed: DataFrame, as_of: date) -> DataFrame:
    """Return the landings with no bars dated on or after ``as_of``, which later refreshes can skip."""
    pending_count = count_if(col("trade_date") >= lit(as_of)).alias("n_waiting")
    return (
        feed.groupBy("landing")
        .agg(pending_count)
        .filter(col("n_waiting") == 0)
        .select("landing")
    )


def price_refresh_status(ranges: DataFrame, pending: DataFrame) -> DataFrame:
    """Return each ticker's status and row count before cleaning. ``empty_first_load`` suggests an invalid ticker."""
    return get_price_refresh_outcomes(ranges, pending).select(
        "ticker", "status", "n_rows"
    )


def get_price_refresh_outcomes(
    ranges: DataFrame, pending: DataFrame, prior_failures: DataFrame | None = None
) -> DataFrame:
    """Return each ticker's status and failure ``cause``. ``prior_failures`` lists tickers that failed in skipped files."""
    deliveries = pending.select(
        "ticker", "n_deliveries", col("trade_date").isNull().alias("has_failed")
    )
    if prior_failures is not None:
        deliveries = deliveries.union(
            prior_failures.select("ticker", lit(0), lit(True))
        )
    counts = deliveries.groupBy("ticker").agg(
        F.sum("n_deliveries").alias("n_rows"), bool_or("has_failed").alias("has_failed")
    )
    status = (
        when(col("n_rows") > 0, "loaded")
        .when(col("has_failed"), "failed")
        .when(col("first_load"), "empty_first_load")
        .otherwise("up_to_date")
    )
    cause = when(status == "failed", "download_failed").when(
        status == "empty_first_load", status
    )
    null_cik = lit(None).cast("bigint").alias("cik")
    return _build_outcomes(
        ranges, counts, status, cause.alias("cause"), null_cik, "has_failed"
    )


def get_backfill_candidates(
    feed: DataFrame, watchlist: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the first delivery of each bar in ``[start, end)`` for tracked tickers."""
    return _filter_by_watchlist(
        get_first_deliveries(_filter_date_range(feed, start, end)), watchlist
    )


def find_missing_price_rows(
    feed: DataFrame, stored: DataFrame, watchlist: DataFrame, start: date, end: date
) -> DataFrame:
    """Return tracked tickers' bars in ``[start, end)`` whose date is not yet stored, regardless of the watermark."""
    stored_keys = _filter_date_range(stored, start, end).select(*BAR_KEY).distinct()
    return get_backfill_candidates(feed, watchlist, start, end).join(
        stored_keys, list(BAR_KEY), "left_anti"
    )


def backfill_status(
    feed: DataFrame, stored: DataFrame, watchlist: DataFrame, start: date, end: date
) -> DataFrame:
    """Report whether the provider has history in ``[start, end)`` for each ticker, and how many dates are new."""
    feed_dates = collect_days_by_ticker(_filter_date_range(feed, start, end)).toDF(
        "ticker", "offered"
    )
    new_dates = coalesce(array_except("offered", "days"), "offered")
    counts = feed_dates.join(
        collect_days_by_ticker(_filter_date_range(stored, start, end)), "ticker", "left"
    ).select("ticker", size(new_dates).cast("bigint").alias("n_rows"))
    status = (
        when(col("n_rows").isNull(), "no_history")
        .when(col("n_rows") > 0, "loaded")
        .otherwise("up_to_date")
    )
    return _build_outcomes(get_tracked_tickers(watchlist), counts, status)


def find_price_corrections(
    feed: DataFrame, stored: DataFrame, watchlist: DataFrame, start: date, end: date
) -> DataFrame:
    """Return the provider's latest bars for dates where the stored bar is missing, different or duplicated."""
    latest_bars = _filter_by_watchlist(
        get_latest_priced_deliveries(_filter_date_range(feed, start, end)), watchlist
    )
    unique_bar = when(
        count("*") == 1, struct(*(F.min(name).alias(name) for name in BAR_VALUES))
    )
    stored_bars = (
        _filter_date_range(stored, start, end)
        .groupBy(*BAR_KEY)
        .agg(unique_bar.alias("held"))
    )
    return (
        latest_bars.join(stored_bars, list(BAR_KEY), "left")
        .filter(~struct(*BAR_VALUES).eqNullSafe(col("held")))
        .drop("held")
    )


def compute_price_drift(stored: DataFrame, feed: DataFrame) -> DataFrame:
    """Compare each ticker's stored closes with the provider's latest closes to detect stock splits and corrections."""
    stored_closes = stored.select(*BAR_KEY, "close_price").filter(
        col("close_price").isNotNull()
    )
    latest_closes = get_latest_priced_deliveries(feed).select(
        *BAR_KEY, col("close_price").alias("newest_close")
    )
    mismatch_date = when(col("close_price") != col("newest_close"), col("trade_date"))
    return (
        salted_join(
            stored_closes,
            latest_closes,
            BAR_KEY,
            left_hot=detect_hot_keys(stored, "ticker"),
        )
        .groupBy("ticker")
        .agg(
            count("*").alias("n_compared"),
            count(mismatch_date).alias("n_differing"),
            F.min(mismatch_date).alias("first_differing"),
            F.max(mismatch_date).alias("last_differing"),
            F.max(F.abs(col("close_price") - col("newest_close"))).alias(
                "max_abs_diff"
            ),
        )
    )


def _filter_by_watchlist(daily_bars: DataFrame, watchlist: DataFrame) -> DataFrame:
    """Filter to tracked tickers. With one bar per ticker and day there are no hot keys, so no salting is needed."""
    return daily_bars.join(get_tracked_tickers(watchlist), "ticker", "left_semi")


def _filter_date_range(bars: DataFrame, start: date, end: date) -> DataFrame:
    return bars.filter(in_load_range(col("trade_date"), start, end))


def _build_outcomes(
    tickers: DataFrame, counts: DataFrame, status: Column, *extra_cols: Column | str
) -> DataFrame:
    return tickers.join(counts, "ticker", "left").select(
        "ticker",
        status.alias("status"),
        zeroifnull("n_rows").alias("n_rows"),
        *extra_cols
    )
