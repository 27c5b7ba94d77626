"""Analyses of financials at the company-year grain.

The data is first aggregated to one row per year, map-side before the shuffle. Each ticker then has at most one row
per calendar year, so downstream windows and joins cannot be skewed.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    lag,
    max_by,
    min_by,
    row_number,
    struct,
    try_sum,
    when,
    year,
)

from ledgertape.defaults import CORE_METRICS, NET_INCOME, REVENUE
from ledgertape.functions.numbers import (
    amount_change_pct,
    amount_share_pct,
    price_change_pct,
)
from ledgertape.operators.prices import get_daily_closes
from ledgertape.scaling.ranges import YEAR_BIN_DAYS, range_join


def company_years(financials: DataFrame) -> DataFrame:
    """Return one row per ticker and calendar year in which a revenue period with a non-null amount ends.

    For each metric and year, keep the row with the latest period end, breaking ties by latest start, then largest amount.
    ``year_income`` is that year's net income; ``income`` is the same, but null unless its period end matches the
    revenue's, as a margin requires. ``previous_revenue`` is the prior calendar year's revenue, if any.
    """

    def get_latest_period(metric: str) -> Column:
        return F.max(
            when(
                col("metric") == metric, struct("period_end", "period_start", "amount")
            )
        )

    ticker_window = Window.partitionBy("ticker").orderBy("period_year")
    is_consecutive = lag("period_year").over(ticker_window) == col("period_year") - 1
    return (
        financials.filter(col("metric").isin(*CORE_METRICS) & col("amount").isNotNull())
        .groupBy("ticker", year("period_end").alias("period_year"))
        .agg(
            get_latest_period(REVENUE).alias("sales"),
            get_latest_period(NET_INCOME).alias("result"),
        )
        .filter(col("sales").isNotNull())
        .select(
            "ticker",
            "period_year",
            "sales.period_start",
            "sales.period_end",
            col("sales.amount").alias("revenue"),
            col("result.amount").alias("year_income"),
            when(
                col("result.period_end") == col("sales.period_end"),
                col("result.amount"),
            ).alias("income"),
        )
        .withColumn(
            "previous_revenue", when(is_consecutive, lag("revenue").over(ticker_window))
        )
    )


def loss_despite_growth(financials: DataFrame) -> DataFrame:
    """Find streaks of consecutive years with both revenue growth and a net loss."""
    # Gaps and islands: the year minus its row number is constant within a streak of consecutive years.
    streak_id = col("period_year") - row_number().over(
        Window.partitionBy("ticker").orderBy("period_year")
    )
    return (
        company_years(financials)
        .filter((col("revenue") > col("previous_revenue")) & (col("year_income") < 0))
        .withColumn("run", streak_id)
        .groupBy("ticker", "run")
        .agg(
            F.min("period_year").alias("first_year"),
            F.max("period_year").alias("last_year"),
            count("*").alias("n_years"),
            try_sum("year_income").alias("total_income"),
            max_by("revenue", "period_year").alias("last_revenue"),
        )
        .drop("run")
    )


def fiscal_year_stock_returns(financials: DataFrame, prices: DataFrame) -> DataFrame:
    """Compute each fiscal year's revenue growth, margin and stock return from its first close to its last."""
    annual_metrics = company_years(financials).select(
        "ticker",
        "period_start",
        "period_end",
        amount_change_pct(col("revenue"), col("previous_revenue")).alias("growth_pct"),
        amount_share_pct(col("income"), col("revenue")).alias("margin_pct"),
    )
    daily_closes = range_join(
        annual_metrics,
        get_daily_closes(prices),
        "trade_date",
        col("period_start"),
        col("period_end"),
        YEAR_BIN_DAYS,
        ["ticker"],
    )
    first_close = min_by("close_price", "trade_date")
    last_close = max_by("close_price", "trade_date")
    return (
        daily_closes.groupBy("ticker", "period_end", "growth_pct", "margin_pct")
        .agg(
            count("*").alias("n_days"),
            price_change_pct(last_close, first_close).alias("stock_return_pct"),
        )
        .filter(col("n_days") >= 2)
        .select(
            "ticker",
            "period_end",
            "n_days",
            "stock_return_pct",
            "growth_pct",
            "margin_pct",
        )
    )
