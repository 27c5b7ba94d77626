"""Growth, margin and trend queries for all companies and sectors."""

from pyspark.sql import DataFrame, SparkSession

from ledgertape.models import revenue_trend
from ledgertape.operators import fiscal_years, fundamentals, prices, reconcile, sectors
from ledgertape.sources.folders import materialize
from ledgertape.sources.store import Store


def company_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare companies' latest revenue, net margin and growth within the stored price dates, highest growth first."""
    financials, companies, stored_prices = Store(spark, data_dir).tables(
        "financials", "companies", "stock_prices"
    )
    bounds = prices.price_date_bounds_column(stored_prices)
    return fundamentals.company_comparison(
        financials, companies, bounds["min_date"], bounds["max_date"]
    )


def comparison_from_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the comparison table for listed companies directly from their filings, bypassing stored financials."""
    companies, *filings = Store(spark, data_dir).tables(
        "companies", "ticker_directory", "fact_documents", "tag_map"
    )
    # The comparison reads the financials several times, so materialize them to parse the documents only once.
    return fundamentals.company_comparison(
        materialize(reconcile.build_financials(companies, *filings)), companies
    )


def latest_revenue_period(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the end date of each company's latest revenue period to help identify stale data."""
    latest_periods = fundamentals.latest_revenue_period(
        Store(spark, data_dir).read("financials")
    )
    return latest_periods.withColumnRenamed("period_end", "latest_end")


def revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute period-over-period revenue growth for each company."""
    return fundamentals.revenue_growth(Store(spark, data_dir).read("financials"))


def net_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute net margin for each company and period."""
    return fundamentals.net_margin(Store(spark, data_dir).read("financials"))


def top_revenue_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest revenue growth rates across all periods."""
    return fundamentals.top_revenue_growth(Store(spark, data_dir).read("financials"))


def top_net_margin(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten highest net margins across all periods."""
    return fundamentals.top_net_margin(Store(spark, data_dir).read("financials"))


def loss_despite_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find streaks of years in which a company had both revenue growth and a net loss."""
    return fiscal_years.loss_despite_growth(Store(spark, data_dir).read("financials"))


def fiscal_year_stock_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the stock return, growth and margin for each fiscal year."""
    return fiscal_years.fiscal_year_stock_returns(
        *Store(spark, data_dir).tables("financials", "stock_prices")
    )


def revenue_trend_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each company's annual growth factor and forecast next year's revenue."""
    return revenue_trend.revenue_trend_forecast(
        Store(spark, data_dir).read("financials")
    )


def sector_year_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue, income, margin and loss-making companies per year, by sector and in total."""
    return sectors.summarize_sectors_by_year(
        *Store(spark, data_dir).tables("financials", "companies")
    )


def approx_sector_margin_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate net margin quartiles per sector and year."""
    return sectors.compute_sector_margin_quantiles(
        *Store(spark, data_dir).tables("financials", "companies")
    )
