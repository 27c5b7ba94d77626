"""Data quality checks on stored tables. Issues are returned as rows; checks never fail a run or modify the store."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_max,
    array_min,
    array_position,
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    explode,
    lit,
    max_by,
    sequence,
    when,
    year,
)

from ledgertape.defaults import CORE_METRICS, NET_INCOME, REVENUE
from ledgertape.operators.prices import (
    collect_days_by_ticker,
    build_market_calendar,
    count_trading_days_per_year,
)
from ledgertape.scaling.calendar import explode_days
from ledgertape.scaling.ordering import with_distributed_row_numbers
from ledgertape.scaling.skew import repeat_rows
from ledgertape.sources.schemas import PERIOD_KEY

# A full year has about 250 trading days.
MIN_TRADING_DAYS = 200


def duplicate_periods(
    financials: DataFrame, metrics: Sequence[str] = CORE_METRICS
) -> DataFrame:
    """Find (ticker, metric) series with duplicate periods, a sign of a tag change. ``n_rows`` includes all copies."""
    return (
        financials.filter(col("metric").isin(*metrics))
        .groupBy(*PERIOD_KEY)
        .count()
        .filter(col("count") > 1)
        .groupBy("ticker", "metric")
        .agg(F.sum("count").alias("n_rows"))
    )


def get_reported_years(
    financials: DataFrame, metrics: Sequence[str] = CORE_METRICS
) -> DataFrame:
    """Return the distinct calendar years of ``period_end`` for each ticker and metric."""
    return _collect_years_by_series(financials, metrics).select(
        "ticker", "metric", explode("years").alias("period_year")
    )


def missing_years(
    financials: DataFrame, metrics: Sequence[str] = CORE_METRICS
) -> DataFrame:
    """Find years missing between the first and last reported year for each ticker and metric."""
    missing_years = array_except(
        sequence(array_min("years"), array_max("years")), "years"
    )
    return _collect_years_by_series(financials, metrics).select(
        "ticker", "metric", explode(missing_years).alias("missing_year")
    )


def null_or_zero(financials: DataFrame) -> DataFrame:
    """Find null or zero amounts, which would break growth or margin calculations. Negative amounts are valid."""
    return financials.filter(col("amount").isNull() | (col("amount") == 0)).select(
        "ticker", "metric", "period_end"
    )


def exact_duplicates(financials: DataFrame) -> DataFrame:
    """Return every copy of rows that are duplicated across all columns."""
    return repeat_rows(_count_duplicate_rows(financials), "count")


def sparse_years(prices: DataFrame, min_days: int = MIN_TRADING_DAYS) -> DataFrame:
    """Find ticker-years with fewer than ``min_days`` rows, including partial listing years. See ``find_price_gaps``."""
    return count_trading_days_per_year(prices).filter(col("n_days") < min_days)


def find_price_gaps(prices: DataFrame) -> DataFrame:
    """Find gaps in each ticker's price history, measured in days on which other tickers have prices."""
    calendar = broadcast(
        build_market_calendar(prices).select("trade_date", "market_day")
    )
    missing_days = (col("day_after") - col("day_before") - 1).cast("bigint")
    return (
        explode_days(collect_days_by_ticker(prices), "date_after")
        .withColumnRenamed("previous_date", "date_before")
        .join(calendar.toDF("date_before", "day_before"), "date_before")
        .join(calendar.toDF("date_after", "day_after"), "date_after")
        .select(
            "ticker", "date_before", "date_after", missing_days.alias("missing_days")
        )
        .filter(col("missing_days") > 0)
    )


def find_comparison_exclusions(
    watchlist: DataFrame, companies: DataFrame, financials: DataFrame
) -> DataFrame:
    """Find tracked or listed companies that are excluded from the comparison.

    The ``reason`` is ``no_company``, ``no_revenue`` or ``no_income``.
    """
    known_tickers = (
        watchlist.select("ticker", lit(False).alias("is_listed"))
        .union(companies.select("ticker", lit(True)))
        .filter(col("ticker").isNotNull())
        .groupBy("ticker")
        .agg(bool_or("is_listed").alias("is_listed"))
    )
    latest_periods = (
        financials.filter(col("metric").isin(*CORE_METRICS))
        .groupBy("ticker", "period_end")
        .agg(
            bool_or(col("metric") == REVENUE).alias("has_revenue"),
            bool_or(col("metric") == NET_INCOME).alias("has_income"),
        )
        .filter("has_revenue")
        .groupBy("ticker")
        .agg(
            F.max("period_end").alias("latest_end"),
            max_by("has_income", "period_end").alias("has_income"),
        )
    )
    reason = (
        when(~col("is_listed"), "no_company")
        .when(col("latest_end").isNull(), "no_revenue")
        .when(~col("has_income"), "no_income")
    )
    with_reasons = known_tickers.join(latest_periods, "ticker", "left").select(
        "ticker", reason.alias("reason"), "latest_end"
    )
    return with_reasons.filter(col("reason").isNotNull())


def build_audit_report(financials: DataFrame, prices: DataFrame) -> DataFrame:
    """Combine the five standard data quality checks into one numbered list of issues.

    The first two checks report one issue per affected ticker and metric. The others each report at most one
    table-level issue.
    """

    def count_by_series(findings: DataFrame, count_expr: Column) -> DataFrame:
        return findings.groupBy("ticker", "metric").agg(count_expr.alias("n_found"))

    checks = {
        "duplicate_periods": count_by_series(
            duplicate_periods(financials), F.sum("n_rows")
        ),
        "missing_years": count_by_series(missing_years(financials), count("*")),
        "null_or_zero": null_or_zero(financials).agg(count("*").alias("n_found")),
        "exact_duplicates": _count_duplicate_rows(financials).agg(
            F.sum("count").alias("n_found")
        ),
        "sparse_years": sparse_years(prices).agg(count("*").alias("n_found")),
    }
    labelled_findings = (
        findings.withColumns({"check_no": lit(check_no), "check_name": lit(name)})
        for check_no, (name, findings) in enumerate(checks.items())
    )
    issues = (
        reduce(
            lambda acc, df: acc.unionByName(df, allowMissingColumns=True),
            labelled_findings,
        )
        .filter(col("n_found") > 0)
        .withColumn("metric_no", array_position(lit(list(CORE_METRICS)), col("metric")))
    )
    numbered_issues = with_distributed_row_numbers(
        issues, [], ["check_no", "ticker", "metric_no"]
    )
    return numbered_issues.select(
        col("row_no").alias("issue_no"), "check_name", "ticker", "metric", "n_found"
    )


def _collect_years_by_series(
    financials: DataFrame, metrics: Sequence[str]
) -> DataFrame:
    """Collect distinct years per ticker and metric. Array size is bounded by the date range, not the row count."""
    series = financials.filter(col("metric").isin(*metrics)).groupBy("ticker", "metric")
    return series.agg(collect_set(year("period_end")).alias("years"))


def _count_duplicate_rows(df: DataFrame) -> DataFrame:
    return df.groupBy(*df.columns).count().filter(col("count") > 1)
