"""Reconcile filing documents into one deduplicated annual series per ticker and metric.

Companies report revenue under different tags and change tags over time, so a year often appears under two of them.
One entry is kept per period, chosen by lowest priority number, then tag name, then earliest position in the
document, even if its value is null. Amounts from different tags are never summed.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, coalesce, col, count, lit, struct, when

from ledgertape.defaults import REVENUE
from ledgertape.operators.directory import join_to_tickers
from ledgertape.operators.documents import (
    annual_facts,
    document_tags,
    explode_entries,
    mapped_entries,
)
from ledgertape.sources.schemas import FINANCIAL_COLUMNS

FILER_PERIOD_KEY = ("cik", "metric", "period_start", "period_end")

# Greater than any priority that the tag map's 32-bit column can hold.
_UNMAPPED_TAG_PRIORITY = 2**31


def is_revenue_like(substring: str = "Revenue") -> Column:
    """Check whether ``tag`` contains ``substring`` (case-sensitive). Cost tags such as CostOfRevenue also match."""
    return col("tag").contains(substring)


def dedup_periods(
    entries: DataFrame, *extra_aggs: Column, prefer: Sequence[str] = ()
) -> DataFrame:
    """Keep the top-ranked entry per filer, metric and period, with ``n_entries`` and any ``extra_aggs`` over the group.

    The ``prefer`` columns take precedence over tag priority, and the selected entry's values for them are returned.
    """
    ranking_struct = struct(
        *prefer,
        "priority",
        col("tag").alias("source_tag"),
        "pos",
        col("val").alias("amount"),
        col("fy_filed_in").alias("fiscal_year_filed"),
        "form",
    )
    periods = entries.groupBy(*FILER_PERIOD_KEY).agg(
        F.min(ranking_struct).alias("winner"),
        count("*").alias("n_entries"),
        *extra_aggs,
    )
    return periods.select("*", "winner.*").drop("winner", "priority", "pos")


def build_filer_financials(documents: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Return each filer's reconciled annual periods."""
    return dedup_periods(annual_facts(mapped_entries(documents, tag_map)))


def build_financials(
    tickers: DataFrame, directory: DataFrame, documents: DataFrame, tag_map: DataFrame
) -> DataFrame:
    """Build each ticker's full annual history using the ``financials`` table schema."""
    return join_to_tickers(
        build_filer_financials(documents, tag_map), tickers, directory
    ).select(*FINANCIAL_COLUMNS)


def extract_ticker_financials(
    tickers: DataFrame, directory: DataFrame, documents: DataFrame, tag_map: DataFrame
) -> DataFrame:
    """Return each ticker's annual entries before deduplication, with the source tag and its mapped metric."""
    return join_to_tickers(
        annual_facts(mapped_entries(documents, tag_map)), tickers, directory
    ).select(
        "ticker",
        "tag",
        "metric",
        "priority",
        "pos",
        "period_start",
        "period_end",
        "val",
        "fy_filed_in",
        "form",
    )


def reconcile_all_revenue_tags(
    tickers: DataFrame,
    directory: DataFrame,
    documents: DataFrame,
    tag_map: DataFrame,
    exclude: Sequence[str] = ("Cost",),
) -> DataFrame:
    """Like ``build_financials``, but fall back to unmapped revenue-like tags for periods that no mapped tag covers.

    Tags containing a substring in ``exclude`` are not used as fallbacks. ``source_tag`` records each amount's origin.
    """
    is_fallback_tag = is_revenue_like()
    for substring in exclude:
        is_fallback_tag &= ~col("tag").contains(substring)
    tags = (
        document_tags(documents)
        .join(broadcast(tag_map), "tag", "left")
        .withColumn("metric", coalesce("metric", when(is_fallback_tag, REVENUE)))
        .withColumn("priority", coalesce("priority", lit(_UNMAPPED_TAG_PRIORITY)))
        .filter(col("metric").isNotNull())
    )
    periods = dedup_periods(annual_facts(explode_entries(tags)))
    return join_to_tickers(periods, tickers, directory).select(
        *FINANCIAL_COLUMNS, "source_tag"
    )
