"""Estimate each company's multi-year revenue trend."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, exp, log, regr_slope

from ledgertape.operators.fiscal_years import company_years


def revenue_trend_forecast(financials: DataFrame, min_years: int = 3) -> DataFrame:
    """Fit a log-linear least-squares trend to each company's positive revenues and forecast one year ahead.

    A ``growth_factor`` of 1 means no growth. The forecast is centred on the means because extrapolating from an
    intercept at year 0 would lose precision.
    """
    log_revenue = log(col("revenue").cast("double"))
    year = col("period_year")
    slope = regr_slope(log_revenue, year)
    next_year = F.max(year) + 1
    return (
        company_years(financials)
        .filter(col("revenue") > 0)
        .groupBy("ticker")
        .agg(
            count("*").alias("n_years"),
            exp(slope).alias("growth_factor"),
            next_year.alias("forecast_year"),
            exp(avg(log_revenue) + slope * (next_year - avg(year))).alias(
                "forecast_revenue"
            ),
        )
        .filter(col("n_years") >= min_years)
    )
