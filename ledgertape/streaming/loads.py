"""Incrementally load bars and documents into the store as they land.

The stored table is the only state. Unlike the daily refresh, these loads detect new rows by key instead of by
high-water mark, because files may land out of order.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from ledgertape.defaults import HISTORY_START
from ledgertape.jobs.inputs import Sources
from ledgertape.operators.price_loads import get_backfill_candidates
from ledgertape.operators.reconcile import build_financials
from ledgertape.sources.folders import materialize
from ledgertape.sources.schemas import BAR_KEY, PERIOD_KEY
from ledgertape.sources.store import Store
from ledgertape.streaming.landing import LandingZone


def stream_prices(
    landing: LandingZone, store: Store, sources: Sources, as_of: date | None = None
) -> StreamingQuery:
    """Append new bars for tracked tickers. Without ``as_of``, each batch loads up to the day it runs."""
    bars = landing.read(store.spark, "price_feed").drop("fetched_at")
    return landing.start(
        bars,
        lambda batch_df: load_bars(batch_df, store, sources, as_of or date.today()),
    )


def stream_financials(
    landing: LandingZone, store: Store, sources: Sources
) -> StreamingQuery:
    """Append new annual periods from each landed document, skipping unreadable documents."""
    documents = landing.read(store.spark, "fact_documents").select("cik", "body")
    return landing.start(
        documents, lambda batch_df: load_documents(batch_df, store, sources)
    )


def load_bars(batch_df: DataFrame, store: Store, sources: Sources, as_of: date) -> None:
    """Append the batch's new bars, checking for existing keys only in the partitions that the bars map to.

    The bars are materialized first so that Spark can detect a small batch and avoid shuffling even those partitions.
    """
    candidate_bars = materialize(
        get_backfill_candidates(batch_df, sources.watchlist(), HISTORY_START, as_of)
    )
    _append_new_rows(store, "stock_prices", candidate_bars, BAR_KEY)


def load_documents(batch_df: DataFrame, store: Store, sources: Sources) -> None:
    """Append new annual periods from the batch's documents, using the same approach as ``load_bars``."""
    periods = materialize(
        build_financials(
            sources.watchlist(), sources.directory(), batch_df, sources.tag_map()
        )
    )
    _append_new_rows(store, "financials", periods, PERIOD_KEY)


def _append_new_rows(
    store: Store, table: str, df: DataFrame, key_cols: Sequence[str]
) -> None:
    if partitions := store.partitions_of(table, df):
        existing_keys = (
            store.read(table, partitions)
            .select(*key_cols)
            .distinct()
            .join(df, list(key_cols), "left_semi")
        )
        store.append(table, df.join(existing_keys, list(key_cols), "left_anti"))
