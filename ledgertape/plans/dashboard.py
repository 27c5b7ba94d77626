"""Dashboard view queries for all saved selections."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from ledgertape.defaults import SNAPSHOT_DATE
from ledgertape.jobs import publish
from ledgertape.operators import dashboard
from ledgertape.sources.folders import create_scratch_folder
from ledgertape.sources.store import Store


def publish_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Write all views for each selection and return a manifest of their sizes."""
    store = Store(spark, data_dir)
    return publish.publish_dashboard(
        store,
        store.read("selections"),
        create_scratch_folder(spark, "dashboard"),
        as_of,
    )


def default_dashboard(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Write all views with the default filters (all companies and stored dates) and return their sizes."""
    return publish.publish_default_dashboard(
        Store(spark, data_dir), create_scratch_folder(spark, "dashboard"), as_of
    )


def filter_options(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the company options and default date range for the dashboard filters."""
    return dashboard.filter_options(
        *Store(spark, data_dir).tables("companies", "stock_prices")
    )


def list_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listed companies on the watchlist, whose views are kept up to date by the loads."""
    return dashboard.list_companies(
        *Store(spark, data_dir).tables("companies", "watchlist")
    )


def summary_cards(
    spark: SparkSession, data_dir: str, as_of: date = SNAPSHOT_DATE
) -> DataFrame:
    """Return each selection's size, growth leader, margin leader and refresh date."""
    return dashboard.summary_cards(
        *Store(spark, data_dir).tables("selections", "financials"), as_of
    )


def price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the closing prices for each selection's price chart."""
    return dashboard.price_history(
        *Store(spark, data_dir).tables("selections", "stock_prices")
    )


def events_in_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the policy events within each selection's date range."""
    return dashboard.events_in_range(
        *Store(spark, data_dir).tables("selections", "policy_events")
    )


def prices_with_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all listed companies' closing prices with policy event overlays for the unfiltered price chart."""
    return dashboard.prices_with_events(
        *Store(spark, data_dir).tables("stock_prices", "policy_events", "companies")
    )


def selection_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the comparison table for each selection."""
    return dashboard.selection_comparison(
        *Store(spark, data_dir).tables("selections", "financials", "companies")
    )


def revenue_growth_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return annual revenue growth for each selection's growth chart."""
    return dashboard.revenue_growth_by_year(
        *Store(spark, data_dir).tables("selections", "financials")
    )


def revenue_vs_income(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data points for each selection's revenue and income charts."""
    return dashboard.revenue_vs_income(
        *Store(spark, data_dir).tables("selections", "financials")
    )
