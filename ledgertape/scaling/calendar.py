"""Helpers for sets of distinct dates. Size is bounded by the date range, so they fit in an array or a broadcast."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_prepend,
    arrays_zip,
    col,
    collect_list,
    lit,
    posexplode,
    size,
    sort_array,
)


def build_calendar(df: DataFrame, date_col: str) -> DataFrame:
    """Return the distinct dates in ``date_col``, each with a zero-based ``day_no`` and its ``previous_date``."""
    return explode_days(
        df.select(date_col)
        .distinct()
        .agg(sort_array(collect_list(date_col)).alias("days")),
        date_col,
    )


def explode_days(df: DataFrame, date_col: str) -> DataFrame:
    """Explode the ``days`` array into one row per element, with its ``day_no`` and ``previous_date``."""
    previous_dates = F.slice(
        array_prepend("days", lit(None).cast("date")), 1, size("days")
    )
    date_pairs = arrays_zip(
        col("days").alias(date_col), previous_dates.alias("previous_date")
    )
    passthrough_cols = [name for name in df.columns if name != "days"]
    return df.select(
        *passthrough_cols, posexplode(date_pairs).alias("day_no", "step")
    ).select(*passthrough_cols, "day_no", "step.*")
