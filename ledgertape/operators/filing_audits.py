"""Data quality audits of the raw filings: what the extraction keeps, drops or misses."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    bool_or,
    col,
    collect_list,
    collect_set,
    count,
    count_distinct,
    explode,
    lit,
    struct,
    when,
)

from ledgertape.operators.directory import join_to_tickers
from ledgertape.operators.documents import (
    ANNUAL_FORM,
    MIN_ANNUAL_DAYS,
    all_entries,
    annual_facts,
    is_annual,
    mapped_entries,
)
from ledgertape.operators.reconcile import FILER_PERIOD_KEY, dedup_periods

AMENDED_FORM = "10-K/A"


def fact_filter_funnel(documents: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Count entries and filers per mapped tag and outcome: ``annual``, or the first filter the entry fails."""
    outcome = (
        when(col("duration_days").isNull(), "bad_date")
        .when(~col("form").eqNullSafe(ANNUAL_FORM), "other_form")
        .when(col("duration_days") <= MIN_ANNUAL_DAYS, "too_short")
        .when(~is_annual(), "other_year")
        .otherwise("annual")
    )
    return (
        mapped_entries(documents, tag_map)
        .groupBy("tag", outcome.alias("outcome"))
        .agg(count("*").alias("n_entries"), count_distinct("cik").alias("n_filers"))
    )


def tag_coverage(
    tickers: DataFrame, directory: DataFrame, documents: DataFrame, tag_map: DataFrame
) -> DataFrame:
    """Report gaps per ticker and mapped tag: ``no_cik``, ``no_data``, or ``malformed_entry`` if any entry is incomplete."""
    is_malformed = lit(False)
    for name in ("duration_days", "val", "fy_filed_in", "form"):
        is_malformed |= col(name).isNull()
    tags_by_filer = (
        mapped_entries(documents, tag_map)
        .groupBy("cik")
        .agg(
            collect_set("tag").alias("reported"),
            collect_set(when(is_malformed, col("tag"))).alias("malformed"),
        )
    )
    reason = (
        when(col("cik").isNull(), "no_cik")
        .when(
            col("reported").isNull() | ~array_contains("reported", col("tag")),
            "no_data",
        )
        .when(array_contains("malformed", col("tag")), "malformed_entry")
    )
    return (
        join_to_tickers(tags_by_filer, tickers, directory, "left")
        .withColumn("configured", tag_map.agg(collect_list("tag")).scalar())
        .withColumn("tag", explode("configured"))
        .select("ticker", "tag", reason.alias("reason"))
        .filter(col("reason").isNotNull())
    )


def dedup_conflicts(documents: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Find periods where deduplication chose between conflicting amounts. Null counts as a distinct amount."""
    periods = dedup_periods(
        annual_facts(mapped_entries(documents, tag_map)),
        F.min("val").alias("min_amount"),
        F.max("val").alias("max_amount"),
        count("val").alias("n_amounts"),
    )
    is_partially_null = col("n_amounts").between(1, col("n_entries") - 1)
    return periods.filter(
        (col("min_amount") < col("max_amount")) | is_partially_null
    ).select(
        *FILER_PERIOD_KEY,
        "n_entries",
        col("source_tag").alias("kept_tag"),
        col("amount").alias("kept_amount"),
        "min_amount",
        "max_amount",
    )


def restatements(documents: DataFrame, tag_map: DataFrame) -> DataFrame:
    """Find annual amounts restated in the latest subsequent annual report or amendment. Loads keep the original."""
    can_restate = col("val").isNotNull() & col("filed").isNotNull()
    period_key = ("cik", "tag", "period_start", "period_end")
    return (
        mapped_entries(documents, tag_map)
        .filter(
            col("form").isin(ANNUAL_FORM, AMENDED_FORM)
            & (col("duration_days") > MIN_ANNUAL_DAYS)
        )
        .groupBy(*period_key)
        .agg(
            F.min(when(is_annual(), struct("pos", "filed", "val"))).alias("original"),
            F.max(when(can_restate, struct("filed", "pos", "val", "form"))).alias(
                "latest"
            ),
        )
        .filter(
            (col("original.val") != col("latest.val"))
            & (col("original.filed") < col("latest.filed"))
        )
        .select(
            *period_key,
            col("original.val").alias("original_amount"),
            col("latest.val").alias("restated_amount"),
            col("latest.filed").alias("restated_on"),
            col("latest.form").alias("restated_form"),
        )
    )


def foreign_filers(documents: DataFrame) -> DataFrame:
    """List filers excluded from the load because they never file a 10-K, with the forms they file instead."""
    return (
        all_entries(documents)
        .filter(col("form").isNotNull())
        .groupBy("cik", "taxonomy", "form")
        .agg(
            count("*").alias("n_entries"),
            F.min("fy_filed_in").alias("first_fy"),
            F.max("fy_filed_in").alias("last_fy"),
        )
        .withColumn(
            "is_domestic",
            bool_or(col("form") == ANNUAL_FORM).over(Window.partitionBy("cik")),
        )
        .filter(~col("is_domestic"))
        .drop("is_domestic")
    )
