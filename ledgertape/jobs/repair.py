"""Backfill and repair jobs for what the daily refresh skips: older history, gaps, revised bars, duplicate periods."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from ledgertape.defaults import BACKFILL_END, HISTORY_START
from ledgertape.jobs.inputs import Sources
from ledgertape.operators import filing_loads, foreign, overlaps, price_loads, reconcile
from ledgertape.scaling.skew import detect_hot_keys
from ledgertape.sources.schemas import BAR_KEY, PERIOD_KEY
from ledgertape.sources.store import Store


def backfill_prices(
    sources: Sources,
    store: Store,
    start: date = HISTORY_START,
    end: date = BACKFILL_END,
) -> DataFrame:
    """Append and return the bars in ``[start, end)`` that are missing from the store."""
    existing_prices = store.read("stock_prices")
    missing_prices = price_loads.find_missing_price_rows(
        sources.price_feed(), existing_prices, sources.watchlist(), start, end
    )
    return store.append("stock_prices", missing_prices)


def backfill_financials(sources: Sources, store: Store) -> DataFrame:
    """Append and return all annual periods missing from the store. Run this after adding a tag to the tag map."""
    periods = reconcile.build_financials(*sources.filings())
    return store.append(
        "financials", filing_loads.missing_periods(periods, store.read("financials"))
    )


def load_foreign_financials(sources: Sources, store: Store) -> DataFrame:
    """Upsert and return foreign issuers' annual periods that are new or whose currency or exchange rate changed.

    They are stored in a separate table because their amounts are not all in USD.
    """
    foreign_inputs = sources.landed.tables(
        "foreign_documents", "foreign_tag_map", "exchange_rates"
    )
    periods = foreign.foreign_financials(
        sources.watchlist(), sources.directory(), sources.documents(), *foreign_inputs
    )
    return store.upsert(
        "foreign_financials",
        periods.subtract(store.read("foreign_financials")),
        PERIOD_KEY,
    )


def upsert_price_corrections(
    sources: Sources, store: Store, as_of: date, start: date = HISTORY_START
) -> DataFrame:
    """Upsert revised and missing bars, removing their duplicates. Returns the upserted bars.

    Only partitions with changes are rewritten, so a rerun writes nothing.
    """
    existing_prices = store.read("stock_prices")
    corrections = price_loads.find_price_corrections(
        sources.price_feed(), existing_prices, sources.watchlist(), start, as_of
    )
    return store.upsert(
        "stock_prices", corrections, BAR_KEY, detect_hot_keys(existing_prices, "ticker")
    )


def repair_financials(store: Store) -> DataFrame:
    """Deduplicate repeated or overlapping periods, moving the removed rows to ``quarantined_financials``.

    Returns all retained rows with ``n_removed``. Only partitions with removed rows are rewritten.
    """
    store.recover("financials")
    retained_df, removed_df = overlaps.split_duplicate_periods(store.read("financials"))
    affected_partitions = store.partitions_of(
        "financials", retained_df.filter(col("n_removed") > 0)
    )
    store.rewrite(
        "financials",
        retained_df,
        affected_partitions,
        {"quarantined_financials": removed_df},
    )
    return store.read("financials").join(
        retained_df.select(*PERIOD_KEY, "n_removed"), list(PERIOD_KEY)
    )
