"""Queries that read the ticker directory and filing documents and analyze revenue tags."""

import posixpath

from pyspark.sql import DataFrame, SparkSession

from ledgertape.models import tag_suggestions
from ledgertape.operators import directory, documents, reconcile, revenue_tags
from ledgertape.sources import directory_files, fact_files
from ledgertape.sources.folders import create_scratch_folder
from ledgertape.sources.schemas import FILING_INPUTS
from ledgertape.sources.store import Store


def read_company_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage one JSON file per filer, read the files back, and summarize each one or flag it as corrupt."""
    landing_dir = create_scratch_folder(spark, "landing")
    fact_files.write_fact_files(
        Store(spark, data_dir).read("fact_documents"), landing_dir
    )
    return documents.document_inventory(fact_files.read_fact_files(spark, landing_dir))


def read_ticker_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stage the ticker directory in the SEC's JSON format and read it back, flagging each ticker's first entry."""
    landing_dir = posixpath.join(create_scratch_folder(spark, "landing"), "directory")
    directory_files.write_directory_files(
        Store(spark, data_dir).read("ticker_directory"), landing_dir
    )
    return directory.directory_entries(
        directory_files.read_directory_files(spark, landing_dir)
    )


def resolve_cik(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the zero-padded CIK for each tracked ticker, or null if it is unknown."""
    return directory.resolve_cik(
        *Store(spark, data_dir).tables("watchlist", "ticker_directory")
    )


def issuer_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group tickers linked by shared CIKs or reused symbols, where a lookup can duplicate or misassign financials."""
    return directory.issuer_groups(Store(spark, data_dir).read("ticker_directory"))


def explode_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Explode each filer's us-gaap USD entries into typed rows."""
    return documents.explode_facts(Store(spark, data_dir).read("fact_documents"))


def annual_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the annual history of every line item, excluding quarters, amendments and comparatives."""
    return documents.annual_facts(explode_facts(spark, data_dir)).drop("form")


def financials_for_tickers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract annual revenue and income entries for tracked tickers, before deduplication."""
    return reconcile.extract_ticker_financials(
        *Store(spark, data_dir).tables(*FILING_INPUTS)
    )


def reconcile_all_revenue_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build financials with gaps filled from unmapped revenue tags, including each amount's source tag."""
    return reconcile.reconcile_all_revenue_tags(
        *Store(spark, data_dir).tables(*FILING_INPUTS)
    )


def discover_revenue_tags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the revenue-like tags in each filer's document."""
    return revenue_tags.discover_revenue_tags(
        Store(spark, data_dir).read("fact_documents")
    )


def tag_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each tracked company's annual revenue by source tag."""
    return revenue_tags.build_tag_timeline(
        *Store(spark, data_dir).tables(*FILING_INPUTS)
    )


def tag_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find source tag changes in each filer's reconciled revenue history."""
    return revenue_tags.find_tag_transitions(
        *Store(spark, data_dir).tables("fact_documents", "tag_map")
    )


def tag_adoption_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the filers using each revenue-like tag per year, and those for which it is the only revenue tag."""
    return revenue_tags.count_tag_adoption_by_year(
        *Store(spark, data_dir).tables("fact_documents", "tag_map")
    )


def revenue_tag_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train on analyst labels and predict the probability that each unmapped tag is its filer's total revenue."""
    tables = Store(spark, data_dir).tables("fact_documents", "tag_map", "tag_reviews")
    return tag_suggestions.revenue_tag_suggestions(*tables)


def revenue_tag_suggestion_error(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the tag suggestions on held-out labels against a constant baseline."""
    reviews = Store(spark, data_dir).read("tag_reviews")
    return tag_suggestions.suggestion_error(
        revenue_tag_suggestions(spark, data_dir), reviews
    )
