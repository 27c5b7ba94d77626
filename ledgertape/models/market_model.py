"""Abnormal returns: a stock's reaction to an event, adjusted for market movement.

Implements the market-model event study of MacKinlay, "Event Studies in Economics and Finance" (1997). Windows are
inclusive ranges of trading-day offsets from day 0, the first trading day on or after the event.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    count,
    count_if,
    explode,
    lag,
    lit,
    regr_intercept,
    regr_slope,
    sequence,
    when,
)

from ledgertape.operators.events import join_events_in_interval
from ledgertape.operators.prices import get_daily_closes, build_market_calendar

ESTIMATION_DAYS = (-124, -5)
EVENT_DAYS = (-4, 5)
MIN_OBSERVATIONS = 60


def daily_returns(prices: DataFrame) -> DataFrame:
    """Compute daily returns per ticker, requiring a positive close on both the current and previous trading day."""
    ticker_window = Window.partitionBy("ticker").orderBy("market_day")
    is_consecutive = lag("market_day").over(ticker_window) == col("market_day") - 1
    stock_return = when(
        is_consecutive, col("close_price") / lag("close_price").over(ticker_window) - 1
    )
    return (
        get_daily_closes(prices.filter(col("close_price") > 0))
        .join(broadcast(build_market_calendar(prices)), "trade_date")
        .select("ticker", "market_day", stock_return.alias("stock_return"))
        .filter(col("stock_return").isNotNull())
    )


def event_abnormal_returns(
    prices: DataFrame,
    events: DataFrame,
    estimation_days: tuple[int, int] = ESTIMATION_DAYS,
    event_days: tuple[int, int] = EVENT_DAYS,
    min_observations: int = MIN_OBSERVATIONS,
) -> DataFrame:
    """Fit ``return = alpha + beta * market`` before each event and sum the residuals over the event window.

    The market return is the mean over all tickers. A ticker must have a return on every day of the event window.
    All models are fitted in one aggregation, after a broadcast join to the event dates and their trading days.
    """
    returns = daily_returns(prices)
    market_returns = returns.groupBy("market_day").agg(
        avg("stock_return").alias("market_return")
    )
    offsets = sequence(
        lit(min(*estimation_days, *event_days)), lit(max(*estimation_days, *event_days))
    )
    study_days = (
        join_events_in_interval(
            build_market_calendar(prices),
            events,
            col("previous_date"),
            col("trade_date"),
        )
        .withColumn("offset", explode(offsets))
        .select(
            "event_date",
            "offset",
            (col("market_day") + col("offset")).alias("market_day"),
        )
        .join(market_returns, "market_day")
    )

    stock_return = col("stock_return")
    in_event_window = col("offset").between(*event_days)
    estimation_market_return = when(
        col("offset").between(*estimation_days), col("market_return")
    )
    fits = (
        returns.join(broadcast(study_days), "market_day")
        .groupBy("ticker", "event_date")
        .agg(
            count(estimation_market_return).alias("n_obs"),
            regr_intercept(stock_return, estimation_market_return).alias("alpha"),
            regr_slope(stock_return, estimation_market_return).alias("beta"),
            (F.min(estimation_market_return) < F.max(estimation_market_return)).alias(
                "market_moved"
            ),
            count_if(in_event_window).alias("n_event_days"),
            F.sum(when(in_event_window, stock_return)).alias("stock_total"),
            F.sum(when(in_event_window, col("market_return"))).alias("market_total"),
        )
    )
    has_full_window = col("n_event_days") == event_days[1] - event_days[0] + 1
    expected_return = col("n_event_days") * col("alpha") + col("beta") * col(
        "market_total"
    )
    return (
        fits.filter(
            (col("n_obs") >= min_observations) & col("market_moved") & has_full_window
        )
        .withColumn("abnormal_pct", 100 * (col("stock_total") - expected_return))
        .select("ticker", "event_date", "n_obs", "alpha", "beta", "abnormal_pct")
    )
