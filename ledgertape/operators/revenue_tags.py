"""Profile the tags that filers use for revenue, to help keep the tag map complete.

Windows are partitioned by filer. Each filer has one document, so no partition exceeds what one task already parsed.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    count,
    count_if,
    explode,
    inline,
    lag,
    lead,
    sequence,
    struct,
    year,
)

from ledgertape.defaults import REVENUE
from ledgertape.operators.documents import (
    annual_facts,
    document_tags,
    explode_entries,
    is_annual,
    tag_names,
)
from ledgertape.operators.reconcile import (
    build_filer_financials,
    extract_ticker_financials,
    is_revenue_like,
    reconcile_all_revenue_tags,
)


def discover_revenue_tags(
    documents: DataFrame, substring: str = "Revenue"
) -> DataFrame:
    """Return each filer's us-gaap tags whose name contains ``substring``, regardless of units, forms or entries."""
    return tag_names(documents).filter(is_revenue_like(substring))


def unmapped_revenue_tags(documents: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Return ``(cik, tag, entries)`` for revenue-like tags missing from the tag map."""
    return (
        document_tags(documents)
        .filter(is_revenue_like())
        .join(broadcast(tag_map), "tag", "left_anti")
    )


def summarize_unmapped_tags(documents: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Count the annual entries skipped by the load, per filer and unmapped revenue-like tag."""
    entries = explode_entries(
        unmapped_revenue_tags(documents, tag_map), keep_empty=True
    )
    return entries.groupBy("cik", "tag").agg(
        count_if(is_annual()).alias("annual_entries")
    )


def build_tag_timeline(
    tickers: DataFrame, directory: DataFrame, documents: DataFrame, tag_map: DataFrame
) -> DataFrame:
    """Return annual revenue entries with their source tags, before deduplication, to show where tags overlap."""
    entries = extract_ticker_financials(
        tickers, directory, documents, _filter_revenue_tags(tag_map)
    )
    return entries.select("ticker", "tag", "pos", "period_start", "period_end", "val")


def find_tag_transitions(documents: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Return the periods where a filer's reconciled revenue changes tag, with the prior and current amounts."""
    filer_window = Window.partitionBy("cik").orderBy("period_end", "period_start")
    revenue_with_prior = build_filer_financials(
        documents, _filter_revenue_tags(tag_map)
    ).select(
        "cik",
        "period_start",
        "period_end",
        lag("source_tag").over(filer_window).alias("from_tag"),
        col("source_tag").alias("to_tag"),
        lag("amount").over(filer_window).alias("prior_amount"),
        "amount",
    )
    return revenue_with_prior.filter(col("from_tag") != col("to_tag"))


def count_tag_adoption_by_year(documents: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Count filers per revenue tag and year. ``n_uncovered`` counts those with no mapped revenue tag for that year."""
    tags = (
        document_tags(documents)
        .join(broadcast(_filter_revenue_tags(tag_map)), "tag", "left")
        .select("cik", "tag", col("metric").isNotNull().alias("is_mapped"), "entries")
        .filter(col("is_mapped") | is_revenue_like())
    )
    return (
        annual_facts(explode_entries(tags))
        .groupBy("cik", col("fy_filed_in").alias("fiscal_year"))
        .agg(
            collect_set(struct("tag", "is_mapped")).alias("used"),
            bool_or("is_mapped").alias("is_covered"),
        )
        .select("fiscal_year", "is_covered", inline("used"))
        .groupBy("tag", "fiscal_year", "is_mapped")
        .agg(
            count("*").alias("n_filers"),
            count_if(~col("is_covered")).alias("n_uncovered"),
        )
    )


def find_revenue_gaps_across_tags(
    tickers: DataFrame, directory: DataFrame, documents: DataFrame, tag_map: DataFrame
) -> DataFrame:
    """Return the years within a ticker's history that no revenue-like tag covers, with the nearest covered years."""
    revenue = reconcile_all_revenue_tags(tickers, directory, documents, tag_map).filter(
        col("metric") == REVENUE
    )
    year_before = col("year_before")
    year_after = col("year_after")
    return (
        revenue.select("ticker", year("period_end").alias("year_before"))
        .withColumn(
            "year_after",
            lead(year_before).over(Window.partitionBy("ticker").orderBy(year_before)),
        )
        .filter(year_after > year_before + 1)
        .select(
            "ticker",
            explode(sequence(year_before + 1, year_after - 1)).alias("missing_year"),
            year_before,
            year_after,
        )
    )


def _filter_revenue_tags(tag_map: DataFrame) -> DataFrame:
    return tag_map.filter(col("metric") == REVENUE)
