"""Annual revenue and income of foreign issuers, which use different forms, taxonomies and currencies.

A fiscal year is foreign if the filer reported it on a foreign annual form and not on a 10-K, so these figures never
overlap with those of the regular load. Entries are joined to the tag map on both taxonomy and tag.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    col,
    collect_set,
    lit,
    max_by,
    size,
    struct,
    try_multiply,
    when,
    year,
)

from ledgertape.operators.directory import join_to_tickers
from ledgertape.operators.documents import ANNUAL_FORM, UNIT, all_entries, annual_facts
from ledgertape.operators.reconcile import dedup_periods
from ledgertape.sources.schemas import FINANCIAL_COLUMNS

# Annual report forms for foreign private issuers (20-F) and Canadian issuers (40-F).
FOREIGN_FORMS = ("20-F", "40-F")


def foreign_financials(
    tickers: DataFrame,
    directory: DataFrame,
    documents: DataFrame,
    preferred_documents: DataFrame,
    tag_map: DataFrame,
    fx_rates: DataFrame,
) -> DataFrame:
    """Return each ticker's foreign years in its reporting ``currency``, with ``amount_usd`` where a rate is available.

    The reporting currency is the one that covers the most metric-year pairs for the filer. Ties favour a non-USD
    currency, as the USD figures are then a translation. A year without that currency, after a currency change, falls
    back to the next-ranked one for all its metrics, so a margin never mixes currencies. If both of a filer's documents
    report a figure, ``preferred_documents`` takes precedence.
    """
    entries = _extract_annual_entries(documents, tag_map, False).union(
        _extract_annual_entries(preferred_documents, tag_map, True)
    )
    # A filer has at most two documents, which bounds the size of these window partitions.
    year_window = Window.partitionBy("cik", "fy_filed_in")
    unit_window = Window.partitionBy("cik", "unit")
    coverage = size(collect_set(struct("metric", "fy_filed_in")).over(unit_window))
    single_currency_entries = (
        entries.repartition("cik")
        .withColumn(
            "is_domestic", bool_or(col("form") == ANNUAL_FORM).over(year_window)
        )
        .filter(~col("is_domestic"))
        .withColumn(
            "standing", struct((-coverage).alias("missed"), col("unit") == UNIT, "unit")
        )
        .withColumn("best", F.min("standing").over(year_window))
        .filter(col("standing") == col("best"))
    )
    currency = F.min("unit").alias("currency")
    periods = dedup_periods(
        single_currency_entries, currency, prefer=("is_thinner", "place", "taxonomy")
    )
    fx_rate = when(col("currency") == UNIT, 1).otherwise(col("usd_per_unit"))
    converted = (
        periods.withColumn("rate_year", year("period_end"))
        .join(_get_latest_rates(fx_rates), ["currency", "rate_year"], "left")
        .withColumn(
            "amount_usd", try_multiply("amount", fx_rate).try_cast("decimal(38,4)")
        )
    )
    return join_to_tickers(converted, tickers, directory).select(
        *FINANCIAL_COLUMNS, "currency", "taxonomy", "source_tag", "amount_usd"
    )


def _extract_annual_entries(
    documents: DataFrame, tag_map: DataFrame, is_preferred: bool
) -> DataFrame:
    """Extract mapped, full-year monetary entries (not per-share) from domestic and foreign annual forms."""
    monetary_entries = all_entries(documents).filter(col("unit").rlike(r"\A[A-Z]{3}\z"))
    annual = annual_facts(monetary_entries, forms=(ANNUAL_FORM, *FOREIGN_FORMS)).join(
        broadcast(tag_map), ["taxonomy", "tag"]
    )
    return annual.withColumns(
        {"is_thinner": lit(not is_preferred), "place": col("priority")}
    )


def _get_latest_rates(fx_rates: DataFrame) -> DataFrame:
    """Return the latest positive exchange rate for each currency and year."""
    valid_rates = fx_rates.filter(col("usd_per_unit") > 0)
    return valid_rates.groupBy("currency", "rate_year").agg(
        max_by("usd_per_unit", "rate_id").alias("usd_per_unit")
    )
