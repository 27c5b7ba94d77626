"""Per-ticker coverage and watermarks of the stored datasets."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit

from ledgertape.operators.filing_loads import last_financial_periods
from ledgertape.operators.price_loads import (
    get_price_refresh_ranges,
    get_tracked_tickers,
)


def summarize_stored_history(prices: DataFrame, financials: DataFrame) -> DataFrame:
    """Return the row count and latest date per dataset and ticker, including untracked tickers."""
    combined = prices.select(
        lit("prices").alias("dataset"), "ticker", col("trade_date").alias("day")
    ).union(financials.select(lit("financials"), "ticker", "period_end"))
    return combined.groupBy("dataset", "ticker").agg(
        count("*").alias("n_rows"), F.max("day").alias("last_date")
    )


def get_watchlist_coverage(
    watchlist: DataFrame, prices: DataFrame, financials: DataFrame
) -> DataFrame:
    """Return row counts and date bounds per tracked ticker. Tickers with no history get zero counts and null dates."""
    price_stats = prices.groupBy("ticker").agg(
        count("*").alias("price_rows"),
        F.min("trade_date").alias("first_date"),
        F.max("trade_date").alias("last_date"),
    )
    financial_stats = financials.groupBy("ticker").agg(
        count("*").alias("financial_rows"), F.max("period_end").alias("last_period_end")
    )
    return (
        get_tracked_tickers(watchlist)
        .join(price_stats, "ticker", "left")
        .join(financial_stats, "ticker", "left")
        .fillna(0)
    )


def refresh_marks(
    watchlist: DataFrame, prices: DataFrame, financials: DataFrame, as_of: date
) -> DataFrame:
    """Return each tracked ticker's price and financials watermarks, and the price date range for the next refresh."""
    return (
        get_price_refresh_ranges(watchlist, prices, as_of)
        .join(last_financial_periods(watchlist, financials), "ticker")
        .select(
            "ticker",
            "last_price_date",
            "last_period_end",
            "first_load",
            "start_date",
            "end_date",
        )
    )
