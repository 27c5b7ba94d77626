"""Tables for monitoring the freshness of the price feed."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    datediff,
    lit,
    struct,
    unix_date,
)
from pyspark.sql.streaming import StreamingQuery

from ledgertape.functions.numbers import nan_to_null
from ledgertape.operators.prices import with_file_column
from ledgertape.sources.folders import materialize
from ledgertape.sources.store import Store
from ledgertape.streaming.landing import LandingZone


def stream_price_marks(landing: LandingZone, store: Store) -> StreamingQuery:
    """Maintain ``price_marks``: each ticker's first and last trade date, and the first close delivered for the last.

    The state is one row per ticker, and partial aggregation reduces hot tickers before the shuffle. Each batch
    rewrites only the partitions in which a mark has changed.
    """

    def upsert_marks(marks: DataFrame) -> None:
        marks = materialize(marks)
        stored_marks = store.read(
            "price_marks", store.partitions_of("price_marks", marks)
        )
        store.upsert("price_marks", marks.subtract(stored_marks), ["ticker"])

    close = nan_to_null(col("close_price")).alias("close")
    latest_bar = F.min(struct(-unix_date("trade_date"), "bar_id", "file", close))
    marks = (
        with_file_column(landing.read(store.spark, "price_feed"))
        .filter(col("trade_date").isNotNull())
        .groupBy("ticker")
        .agg(
            F.min("trade_date").alias("first_date"),
            F.max("trade_date").alias("last_date"),
            latest_bar["close"].alias("last_close"),
        )
    )
    return landing.start(marks, upsert_marks, mode="update")


def stream_delivery_log(landing: LandingZone, store: Store) -> StreamingQuery:
    """Maintain ``delivery_log``: counts of received bars, late bars and failed downloads per delivery date."""
    if landing.provider_files:
        raise ValueError(
            "The delivery log counts delivery numbers, which the provider's CSV files do not have."
        )
    deliveries = select_deliveries(landing.read(store.spark, "price_feed"))
    return landing.start(deliveries, lambda batch_df: log_deliveries(batch_df, store))


def select_deliveries(feed: DataFrame) -> DataFrame:
    return feed.select(
        "bar_id", col("fetched_at").cast("date").alias("run_date"), "trade_date"
    )


def log_deliveries(batch_df: DataFrame, store: Store) -> None:
    """Update the delivery log, counting each ``bar_id`` once however far apart its duplicates arrive.

    The ids are stored in the ``seen_deliveries`` table, which can grow without bound. It is partitioned by delivery
    date, which duplicates share, so each batch reads and reaggregates only its own dates.
    """
    incoming_df = materialize(batch_df.dropDuplicates(["bar_id"]))
    seen_df = store.read(
        "seen_deliveries", store.partitions_of("seen_deliveries", incoming_df)
    )
    merged_df = materialize(
        seen_df.withColumn("is_seen", lit(True))
        .unionByName(incoming_df.withColumn("is_seen", lit(False)))
        .groupBy(*seen_df.columns)
        .agg(bool_or("is_seen").alias("is_seen"))
    )
    store.append("seen_deliveries", merged_df.filter(~col("is_seen")))
    daily_stats = merged_df.groupBy("run_date").agg(
        count("trade_date").alias("n_bars"),
        count_if(datediff("run_date", "trade_date") > 1).alias("n_late"),
        count_if(col("trade_date").isNull()).alias("n_failed"),
        F.min("trade_date").alias("oldest_date"),
        F.max("trade_date").alias("newest_date"),
    )
    store.upsert(
        "delivery_log", daily_stats.subtract(store.read("delivery_log")), ["run_date"]
    )
