"""Load companies that were just added to the watchlist."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array_join,
    broadcast,
    col,
    collect_list,
    count,
    count_if,
    sort_array,
    when,
)

from ledgertape.defaults import HISTORY_START, NET_INCOME, REVENUE
from ledgertape.jobs.inputs import Sources
from ledgertape.operators.directory import join_to_tickers, resolve_filers
from ledgertape.operators.price_loads import filter_tracked_bars, get_tracked_tickers
from ledgertape.operators.prices import get_first_deliveries
from ledgertape.operators.reconcile import build_financials
from ledgertape.operators.revenue_tags import unmapped_revenue_tags
from ledgertape.scaling.skew import fits_broadcast
from ledgertape.sources.folders import materialize
from ledgertape.sources.store import Store


def onboard_companies(sources: Sources, store: Store, as_of: date) -> DataFrame:
    """Append the full history of tracked tickers with no stored data, and report the rows added per ticker.

    Where no revenue was found, ``candidate_tags`` lists the unmapped revenue-like tags in the company's document:
    add the right one to the tag map and backfill. If this job is interrupted, the daily refresh completes the load.
    """
    new_tickers = get_tracked_tickers(sources.watchlist())
    for existing_df in store.tables("stock_prices", "financials"):
        new_tickers = new_tickers.join(
            existing_df.select("ticker").distinct(), "ticker", "left_anti"
        )
    new_tickers = materialize(new_tickers)

    directory = sources.directory()
    documents = sources.documents()
    tag_map = sources.tag_map()
    if fits_broadcast(new_tickers):
        # Parse only the new tickers' documents. Above the broadcast limit, parsing all is cheaper than shuffling them.
        documents = documents.join(
            broadcast(resolve_filers(new_tickers, directory)), "cik", "left_semi"
        )

    bars = get_first_deliveries(
        filter_tracked_bars(sources.price_feed(), new_tickers, HISTORY_START, as_of)
    )
    prices = store.append("stock_prices", bars)
    financials = store.append(
        "financials", build_financials(new_tickers, directory, documents, tag_map)
    )

    candidate_tags = (
        unmapped_revenue_tags(documents, tag_map)
        .groupBy("cik")
        .agg(array_join(sort_array(collect_list("tag")), ",").alias("candidate_tags"))
    )
    return _build_onboarding_report(
        new_tickers,
        prices,
        financials,
        join_to_tickers(candidate_tags, new_tickers, directory),
    )


def _build_onboarding_report(
    new_tickers: DataFrame,
    prices: DataFrame,
    financials: DataFrame,
    candidate_tags: DataFrame,
) -> DataFrame:
    price_counts = prices.groupBy("ticker").agg(count("*").alias("price_rows"))
    period_counts = financials.groupBy("ticker").agg(
        count_if(col("metric") == REVENUE).alias("revenue_rows"),
        count_if(col("metric") == NET_INCOME).alias("income_rows"),
    )
    count_cols = ["price_rows", "revenue_rows", "income_rows"]
    return (
        new_tickers.join(price_counts, "ticker", "left")
        .join(period_counts, "ticker", "left")
        .join(candidate_tags, "ticker", "left")
        .fillna(0, count_cols)
        .select(
            "ticker",
            *count_cols,
            when(col("revenue_rows") == 0, col("candidate_tags")).alias(
                "candidate_tags"
            )
        )
    )
