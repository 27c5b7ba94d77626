"""Incrementally maintain event-window returns as bars arrive out of order.

A late bar can shift a window, and an earlier delivery of a bar can change a close. However, a new trading day only
moves other bars further from an event, so a bar outside every window never re-enters one. The ``event_window_bars``
table therefore stores only bars that have been inside a window, and most batches add none.

This holds only for a fixed window length and event list, which are recorded in ``event_window_dates``. If either
changes, the next start rebuilds both tables from the landed files, so those files must be retained.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, lag, lead, lit, struct
from pyspark.sql.streaming import StreamingQuery

from ledgertape.defaults import EVENT_WINDOW
from ledgertape.functions.numbers import nan_to_null
from ledgertape.operators.events import (
    event_dates,
    event_window_returns,
    join_events_in_interval,
)
from ledgertape.operators.prices import with_file_column
from ledgertape.scaling.ranges import upper_bound_through
from ledgertape.scaling.skew import NO_HOT_KEYS, fits_broadcast
from ledgertape.sources import folders
from ledgertape.sources.schemas import BAR_KEY
from ledgertape.sources.store import Store
from ledgertape.streaming.landing import LandingZone


def stream_event_returns(
    landing: LandingZone, store: Store, events: DataFrame, window: int = EVENT_WINDOW
) -> StreamingQuery:
    """Maintain ``event_returns`` from the first delivery of each bar, using a snapshot of the events at startup."""
    window_dates = event_dates(events).withColumn("window_rows", lit(window))
    stored_dates = set(store.read("event_window_dates").collect())
    if set(window_dates.collect()) != stored_dates:
        if stored_dates or folders.exists(store.spark, landing.checkpoint):
            _rebuild_event_returns(landing, store, window_dates, window)
        store.replace("event_window_dates", window_dates)
    events_snapshot = store.read("event_window_dates")
    bars = _select_dated_closes(landing.read(store.spark, "price_feed"))
    return landing.start(
        bars,
        lambda batch_df: update_event_returns(batch_df, store, events_snapshot, window),
    )


def update_event_returns(
    batch_df: DataFrame, store: Store, events: DataFrame, window: int = EVENT_WINDOW
) -> None:
    """Recompute returns for the tickers whose windows the batch changes, removing stale results.

    Reads only the partitions of the batch's tickers and rewrites only those of the changed tickers. Results are
    written before the bars, so if the job fails in between, the replayed bars are still treated as new.
    """
    batch_df = folders.materialize(_select_dated_closes(batch_df))
    batch_tickers = batch_df.select("ticker").distinct()
    stored_bars = store.read(
        "event_window_bars", store.partitions_of("event_window_bars", batch_tickers)
    )
    if fits_broadcast(batch_tickers):
        stored_bars = stored_bars.join(broadcast(batch_tickers), "ticker", "left_semi")
    new_window_bars = folders.materialize(
        _find_new_window_bars(batch_df, stored_bars, events, window)
    )
    if affected_partitions := store.partitions_of("event_returns", new_window_bars):
        changed_tickers = new_window_bars.select("ticker").distinct()
        bars = _merge_first_closes(
            stored_bars.join(changed_tickers, "ticker", "left_semi"), new_window_bars
        )
        unchanged_df = store.read("event_returns", affected_partitions).join(
            changed_tickers, "ticker", "left_anti"
        )
        recomputed_df = event_window_returns(bars, events, window, NO_HOT_KEYS)
        store.rewrite(
            "event_returns",
            unchanged_df.unionByName(recomputed_df),
            affected_partitions,
        )
        store.append("event_window_bars", new_window_bars)


def _rebuild_event_returns(
    landing: LandingZone, store: Store, events: DataFrame, window: int
) -> None:
    """Rebuild from all landed files. The dates are cleared first and recorded last, so a failed rebuild is retried."""
    for name in ("event_window_dates", "event_window_bars", "event_returns"):
        store.replace(name, store.read(name).limit(0))
    update_event_returns(
        landing.read_all(store.spark, "price_feed"), store, events, window
    )


def _select_dated_closes(feed: DataFrame) -> DataFrame:
    close = nan_to_null(col("close_price")).alias("close_price")
    return (
        with_file_column(feed)
        .filter(col("trade_date").isNotNull())
        .select(*BAR_KEY, "bar_id", "file", close)
    )


def _find_new_window_bars(
    batch_df: DataFrame, stored_bars: DataFrame, events: DataFrame, window: int
) -> DataFrame:
    """Return the batch's new bars that are, or may later be, within ``window`` rows of an event's anchor."""
    ticker_window = Window.partitionBy("ticker").orderBy("trade_date")
    date_bounds = {
        "after": lag("trade_date", window + 1).over(ticker_window),
        "through": upper_bound_through(lead("trade_date", window).over(ticker_window)),
    }
    new_bars = (
        _merge_first_closes(stored_bars, batch_df)
        .withColumns(date_bounds)
        .filter("is_new")
    )
    return (
        join_events_in_interval(new_bars, events, col("after"), col("through"))
        .select(*stored_bars.columns)
        .distinct()
    )


def _merge_first_closes(stored_bars: DataFrame, incoming_bars: DataFrame) -> DataFrame:
    """Deduplicate both inputs to each bar's first delivery, setting ``is_new`` unless that delivery is stored."""
    bars = stored_bars.withColumn("is_new", lit(False)).unionByName(
        incoming_bars.withColumn("is_new", lit(True))
    )
    first_delivery = F.min(struct("bar_id", "file", "close_price", "is_new"))
    return (
        bars.groupBy(*BAR_KEY)
        .agg(first_delivery.alias("first"))
        .select(*BAR_KEY, "first.*")
    )
