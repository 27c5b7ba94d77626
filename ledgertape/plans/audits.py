"""Data quality queries for the stored tables and their source filings."""

from pyspark.sql import DataFrame, SparkSession

from ledgertape.operators import (
    filing_audits,
    overlaps,
    price_loads,
    revenue_tags,
    store_audits,
)
from ledgertape.sources.schemas import FILING_INPUTS
from ledgertape.sources.store import Store


def audit_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the five standard data quality checks on the store and return a numbered list of issues."""
    return store_audits.build_audit_report(
        *Store(spark, data_dir).tables("financials", "stock_prices")
    )


def audit_duplicate_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find (ticker, metric) series with duplicate periods."""
    return store_audits.duplicate_periods(Store(spark, data_dir).read("financials"))


def audit_missing_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find missing years within each company's revenue or income history."""
    return store_audits.missing_years(Store(spark, data_dir).read("financials"))


def reported_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the years covered by each company's revenue and income history."""
    return store_audits.get_reported_years(Store(spark, data_dir).read("financials"))


def audit_null_or_zero(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored facts with a null or zero amount."""
    return store_audits.null_or_zero(Store(spark, data_dir).read("financials"))


def audit_exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every copy of stored facts that are duplicated across all columns."""
    return store_audits.exact_duplicates(Store(spark, data_dir).read("financials"))


def audit_overlapping_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of stored periods whose dates are within a week of each other."""
    return overlaps.find_overlapping_periods(Store(spark, data_dir).read("financials"))


def merge_overlapping_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each stored period to the canonical period among its transitively linked near-duplicates."""
    return overlaps.merge_overlapping_periods(Store(spark, data_dir).read("financials"))


def audit_sparse_years(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ticker-years with fewer than 200 stored bars."""
    return store_audits.sparse_years(Store(spark, data_dir).read("stock_prices"))


def audit_price_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find ranges of missing trading days within each ticker's price history."""
    return store_audits.find_price_gaps(Store(spark, data_dir).read("stock_prices"))


def audit_price_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report differences between stored closing prices and the provider's latest values."""
    return price_loads.compute_price_drift(
        *Store(spark, data_dir).tables("stock_prices", "price_feed")
    )


def audit_comparison_dropouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """List companies excluded from the comparison table, with the reason for each."""
    return store_audits.find_comparison_exclusions(
        *Store(spark, data_dir).tables("watchlist", "companies", "financials")
    )


def audit_tag_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which configured tags are missing for each tracked ticker, and why."""
    return filing_audits.tag_coverage(*Store(spark, data_dir).tables(*FILING_INPUTS))


def audit_unrecognized_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize revenue-like tags that are missing from the tag map."""
    return revenue_tags.summarize_unmapped_tags(
        *_read_documents_and_tags(spark, data_dir)
    )


def audit_dedup_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find periods with conflicting amounts before deduplication."""
    return filing_audits.dedup_conflicts(*_read_documents_and_tags(spark, data_dir))


def audit_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find annual figures that were restated in a later filing."""
    return filing_audits.restatements(*_read_documents_and_tags(spark, data_dir))


def audit_foreign_filers(spark: SparkSession, data_dir: str) -> DataFrame:
    """List filers with no 10-K and the forms they use instead."""
    return filing_audits.foreign_filers(Store(spark, data_dir).read("fact_documents"))


def fact_filter_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each configured tag's entries that pass the annual filter and those rejected, by reason."""
    return filing_audits.fact_filter_funnel(*_read_documents_and_tags(spark, data_dir))


def _read_documents_and_tags(spark: SparkSession, data_dir: str) -> list[DataFrame]:
    return Store(spark, data_dir).tables("fact_documents", "tag_map")


def audit_all_tags_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find years still missing from each tracked company's revenue history after combining all revenue-like tags."""
    return revenue_tags.find_revenue_gaps_across_tags(
        *Store(spark, data_dir).tables(*FILING_INPUTS)
    )
