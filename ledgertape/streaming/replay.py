"""Replay historical data through a stream, to rebuild the stream's tables or to test it on past deliveries."""

import posixpath
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit, percentile_approx
from pyspark.sql.streaming import StreamingQuery

from ledgertape.sources.folders import create_scratch_folder
from ledgertape.streaming.landing import LandingZone


def replay(
    df: DataFrame,
    order_col: str,
    start_query: Callable[[LandingZone], StreamingQuery],
    n_batches: int = 3,
) -> None:
    """Write all of ``df`` to a landing zone in roughly equal batches, ordered by the non-null column ``order_col``.

    After each batch, the query starts from its checkpoint and runs to completion, as it would under a scheduler.
    """
    scratch_dir = create_scratch_folder(df.sparkSession, "replay")
    landing = LandingZone(
        posixpath.join(scratch_dir, "landed"), posixpath.join(scratch_dir, "checkpoint")
    )
    quantiles = [i / n_batches for i in range(n_batches)]
    boundaries = sorted(
        set(df.agg(percentile_approx(order_col, quantiles, 100)).first()[0] or [])
    )[1:]
    # The boundaries are approximate, so the first and last ranges are open-ended.
    lower_filters = [
        lit(True),
        *(col(order_col) >= boundary for boundary in boundaries),
    ]
    upper_filters = [*(col(order_col) < boundary for boundary in boundaries), lit(True)]
    for lower, upper in zip(lower_filters, upper_filters):
        df.filter(lower & upper).write.mode("append").parquet(landing.folder)
        start_query(landing).awaitTermination()
