"""Estimate the effect of policy events on each sector's revenue growth and net margin, relative to trend.

This is an interrupted time series with a comparison group. A linear trend fitted to a company's last fiscal years
before the event predicts its first full year after the event; the company's *surprise* is the reported value minus
that prediction. A sector's ``effect`` is its mean surprise, in percentage points. Outliers are not clipped, so a
company with a tiny base can dominate the mean; ``median_effect`` is the robust alternative.

A recession or a nearby event affects all sectors. ``relative_effect`` controls for this by subtracting the mean
surprise of the other untargeted sectors, so it better estimates the policy's sector-specific impact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    create_map,
    explode,
    get,
    lit,
    min_by,
    regr_avgy,
    regr_slope,
    sqrt,
    stddev_samp,
    try_divide,
    when,
)

from ledgertape.functions.numbers import percent, percent_change
from ledgertape.operators.events import join_events_in_interval
from ledgertape.operators.fiscal_years import company_years
from ledgertape.operators.sectors import ticker_sectors
from ledgertape.scaling.ordering import median_by_row_numbers, with_row_numbers
from ledgertape.scaling.ranges import DECADE_BIN_DAYS
from ledgertape.scaling.skew import detect_hot_keys

TREND_YEARS = 6
MIN_TREND_YEARS = 3
# The 97.5% quantiles of Student's t for 1 to 10 degrees of freedom, and the coefficients of the series expansion in
# 1 / dof (Abramowitz and Stegun, 26.7.5), which is accurate to five decimal places for dof > 10.
_T_QUANTILES = (
    12.706205,
    4.302653,
    3.182446,
    2.776445,
    2.570582,
    2.446912,
    2.364624,
    2.306004,
    2.262157,
    2.228139,
)
_T_SERIES = (1.959964, 2.372271, 2.822499, 2.555850, 1.589534)


def policy_effect_estimate(
    financials: DataFrame,
    events: DataFrame,
    companies: DataFrame,
    targets: DataFrame | None = None,
    trend_years: int = TREND_YEARS,
) -> DataFrame:
    """Estimate the policy effect for each event date, sector and outcome.

    Standard errors and 95% confidence intervals are null for groups with a single company.
    ``targets`` lists the ``sector`` values targeted on each ``event_date``. If omitted, no sector is targeted.
    """
    group_keys = ["sector", "event_date", "outcome"]
    surprises = _company_trend_outcomes(financials, events, trend_years).join(
        ticker_sectors(companies), "ticker"
    )
    surprises = surprises.withColumn("surprise", col("observed") - col("expected"))
    effects = (
        with_row_numbers(
            surprises, group_keys, ["surprise"], detect_hot_keys(companies, "sector")
        )
        .groupBy("event_date", "sector", "outcome")
        .agg(
            count("*").alias("n_companies"),
            avg("expected").alias("expected_pct"),
            avg("observed").alias("observed_pct"),
            avg("surprise").alias("effect"),
            median_by_row_numbers("surprise").alias("median_effect"),
            (stddev_samp("surprise") / sqrt(count("*"))).alias("std_error"),
        )
    )
    targeted = (
        (effects.limit(0) if targets is None else targets)
        .select("event_date", "sector")
        .distinct()
    )
    effects = effects.join(
        targeted.withColumn("is_targeted", lit(True)), ["event_date", "sector"], "left"
    )

    effect = col("effect")
    margin_of_error = t_quantile(col("n_companies") - 1) * col("std_error")
    n_controls = when(col("is_targeted"), 0).otherwise(col("n_companies"))

    def sum_others(value: Column) -> Column:
        return F.sum(value).over(Window.partitionBy("event_date", "outcome")) - value

    return effects.fillna({"is_targeted": False}).withColumns(
        {
            "ci_low": effect - margin_of_error,
            "ci_high": effect + margin_of_error,
            "relative_effect": effect
            - try_divide(sum_others(n_controls * effect), sum_others(n_controls)),
        }
    )


def t_quantile(dof: Column) -> Column:
    """Return the two-sided 95% critical value of Student's t, or null for zero degrees of freedom."""
    series = sum(
        try_divide(lit(coef), F.pow(dof, power)) for power, coef in enumerate(_T_SERIES)
    )
    return coalesce(get(lit(list(_T_QUANTILES)), (dof - 1).try_cast("int")), series)


def _company_trend_outcomes(
    financials: DataFrame, events: DataFrame, trend_years: int
) -> DataFrame:
    """Return ``observed`` and ``expected`` outcomes for the fiscal year starting within a year after each event."""
    event_date = col("event_date")
    start = col("period_start")
    end = col("period_end")
    outcomes = create_map(
        lit("revenue_growth"),
        percent_change(
            col("revenue"), when(col("previous_revenue") > 0, col("previous_revenue"))
        ),
        lit("net_margin"),
        percent(col("income"), col("revenue")),
    )
    years = (
        company_years(financials)
        .filter((col("revenue") > 0) & (start < end))
        .withColumn("outcomes", outcomes)
    )
    event_outcomes = (
        join_events_in_interval(
            years,
            events,
            add_months(start, -12),
            add_months(end, 12 * trend_years),
            DECADE_BIN_DAYS,
        )
        .select(
            "ticker",
            event_date,
            start,
            end,
            "period_year",
            explode("outcomes").alias("outcome", "value"),
        )
        .filter(col("value").isNotNull())
    )
    value, year = col("value"), col("period_year")
    pre_event_year = when(end < event_date, year)
    post_event_year = when(start >= event_date, year)
    expected = regr_avgy(value, pre_event_year) + regr_slope(value, pre_event_year) * (
        F.min(post_event_year) - avg(pre_event_year)
    )
    return (
        event_outcomes.groupBy("ticker", "event_date", "outcome")
        .agg(
            count(pre_event_year).alias("n_before"),
            expected.alias("expected"),
            min_by(value, post_event_year).alias("observed"),
        )
        .filter((col("n_before") >= MIN_TREND_YEARS) & col("observed").isNotNull())
    )
