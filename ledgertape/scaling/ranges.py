"""Binned range joins that match dates to the intervals containing them without a cross join."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    coalesce,
    col,
    date_add,
    explode,
    floor,
    greatest,
    least,
    lit,
    sequence,
    unix_date,
)

from ledgertape.scaling.skew import NO_HOT_KEYS, HotKeys, salted_join

QUARTER_BIN_DAYS = 92
YEAR_BIN_DAYS = 366
DECADE_BIN_DAYS = 3660
# Dates are clamped to this range for binning, so that an open-ended interval covers few bins.
_BINNED_DATE_RANGE = (date(1980, 1, 1), date(2050, 1, 1))


def lower_bound_after(date_col: Column) -> Column:
    """Return the day after ``date_col`` as an inclusive lower bound, or ``date.min`` (unbounded) if it is null."""
    return coalesce(date_add(date_col, 1), lit(date.min.isoformat()).cast("date"))


def upper_bound_through(date_col: Column) -> Column:
    """Return ``date_col`` as an inclusive upper bound, or ``date.max`` (unbounded) if it is null."""
    return coalesce(date_col, lit(date.max.isoformat()).cast("date"))


def range_join(
    spans_df: DataFrame,
    points_df: DataFrame,
    point_col: str,
    span_start: Column,
    span_end: Column,
    bin_days: int,
    join_keys: Sequence[str] = (),
    hot_spans: HotKeys = NO_HOT_KEYS,
    hot_points: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Inner join spans to points where ``point_col`` is between ``span_start`` and ``span_end``, inclusive.

    Binning the dates turns the range condition into an equi-join. ``bin_days`` affects only performance and should
    be close to the typical span length. A span with reversed or null bounds matches nothing.
    ``hot_spans`` and ``hot_points`` hold each side's hot values of the first join key.
    """
    min_date, max_date = map(lit, _BINNED_DATE_RANGE)

    def get_bin_index(date_col: str) -> Column:
        return floor(
            unix_date(least(greatest(date_col, min_date), max_date)) / bin_days
        )

    binned_spans_df = (
        spans_df.withColumns({"_first": span_start, "_last": span_end})
        .filter(col("_first") <= col("_last"))
        .withColumn(
            "_bin", explode(sequence(get_bin_index("_first"), get_bin_index("_last")))
        )
    )
    binned_points_df = points_df.withColumn("_bin", get_bin_index(point_col))
    return (
        salted_join(
            binned_spans_df,
            binned_points_df,
            [*join_keys, "_bin"],
            left_hot=hot_spans,
            right_hot=hot_points,
        )
        .filter(col(point_col).between(col("_first"), col("_last")))
        .drop("_bin", "_first", "_last")
    )
