"""Skew-aware sector aggregates. A sector may hold a third of all companies, so its rows never go to a single task."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_if,
    lit,
    percentile_approx,
    try_sum,
    year,
)

from ledgertape.defaults import EVENT_WINDOW
from ledgertape.functions.numbers import amount_share_pct, percent
from ledgertape.operators.events import event_window_returns, unrounded_return
from ledgertape.operators.fiscal_years import company_years
from ledgertape.operators.fundamentals import margin_pairs
from ledgertape.scaling.ordering import median_by_row_numbers, with_row_numbers
from ledgertape.scaling.skew import detect_hot_keys, join_by_ticker

MARGIN_QUANTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}


def ticker_sectors(companies: DataFrame) -> DataFrame:
    """Return one non-null sector per ticker, taking the minimum if the manually maintained list has several."""
    return (
        companies.dropna(subset=["ticker", "sector"])
        .groupBy("ticker")
        .agg(F.min("sector").alias("sector"))
    )


def summarize_sectors_by_year(financials: DataFrame, companies: DataFrame) -> DataFrame:
    """Aggregate revenue, income, margin and loss-making companies by sector and year, with totals as sector ``All``."""
    totals = (
        company_years(financials)
        .filter(col("income").isNotNull())
        .join(ticker_sectors(companies), "ticker")
        .groupingSets(
            [["period_year", "sector"], ["period_year"]], "period_year", "sector"
        )
        .agg(
            count("*").alias("n_companies"),
            count_if(col("income") < 0).alias("n_losses"),
            try_sum("revenue").alias("revenue"),
            try_sum("income").alias("income"),
        )
    )
    return totals.select(
        "period_year",
        col("sector").isNull().alias("is_total"),
        coalesce("sector", lit("All")).alias("sector"),
        "n_companies",
        "n_losses",
        "revenue",
        "income",
        amount_share_pct(col("income"), col("revenue")).alias("margin_pct"),
    )


def compute_sector_margin_quantiles(
    financials: DataFrame, companies: DataFrame
) -> DataFrame:
    """Compute the count and approximate quartiles (relative rank error 1/10,000) of net margins per sector and year.

    Every revenue/income pair in a period yields a margin. The pairs are aggregated into sketches map-side, right
    after the join, so they are never shuffled.
    """
    financials_with_sector = join_by_ticker(financials, ticker_sectors(companies))
    margin = percent(col("income"), col("revenue"))
    quartiles = percentile_approx(margin, list(MARGIN_QUANTILES.values()))
    return (
        margin_pairs(financials_with_sector, carry=["sector"])
        .filter(margin.isNotNull())
        .groupBy("sector", year("period_end").alias("period_year"))
        .agg(
            count("*").alias("n_margins"),
            *(quartiles[i].alias(name) for i, name in enumerate(MARGIN_QUANTILES))
        )
    )


def compute_sector_event_impact(
    prices: DataFrame,
    events: DataFrame,
    companies: DataFrame,
    window: int = EVENT_WINDOW,
) -> DataFrame:
    """Compute the mean and exact median of each sector's returns around each event."""
    group_keys = ["sector", "event_date"]
    returns = (
        event_window_returns(prices, events, window)
        .join(ticker_sectors(companies), "ticker")
        .select(*group_keys, unrounded_return().alias("change"))
        .filter(col("change").isNotNull())
    )
    # A sector has at most one return per company and event, so hot keys can be detected from the company list.
    ranked = with_row_numbers(
        returns, group_keys, ["change"], detect_hot_keys(companies, "sector")
    )
    return ranked.groupBy(*group_keys).agg(
        count("*").alias("n_tickers"),
        count_if(col("change") > 0).alias("n_up"),
        avg("change").alias("mean_return"),
        median_by_row_numbers("change").alias("median_return"),
    )
