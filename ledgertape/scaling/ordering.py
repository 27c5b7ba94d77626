"""Skew-tolerant row numbering and lag/lead for groups of any size.

A window function sorts each group in a single task, which is the fastest plan for normal-sized groups. Groups with
hot keys are range-partitioned instead, so one ticker, date or duplicated row may make up any share of the table.

Group keys must not be null. Rows are ordered by the given columns, ascending with nulls last.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    avg,
    col,
    count,
    explode,
    floor,
    lead,
    monotonically_increasing_id,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from ledgertape.scaling.skew import HotKeys, get_hot_key_threshold
from ledgertape.sources.folders import materialize

Transform = Callable[[DataFrame], DataFrame]
NeighbourSpecs = Mapping[str, tuple[Column | str, int]]


def with_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot_keys: HotKeys
) -> DataFrame:
    """Add a 1-based ``row_no`` per group and the group size ``group_rows``. ``hot_keys`` applies to ``keys[0]``."""

    def apply_window(subset_df: DataFrame) -> DataFrame:
        group_window = Window.partitionBy(*keys)
        row_no = (
            row_number()
            .over(group_window.orderBy(*_ascending(order_by)))
            .cast("bigint")
        )
        return subset_df.withColumns(
            {"row_no": row_no, "group_rows": count("*").over(group_window)}
        )

    return _transform_by_group_size(
        df,
        keys[0],
        hot_keys,
        apply_window,
        lambda hot_df: with_distributed_row_numbers(hot_df, keys, order_by),
    )


def median_by_row_numbers(value_col: str) -> Column:
    """Return an aggregate for the exact median of groups whose rows are numbered in ``value_col`` order.

    Spark's built-in median would hold an entire group in one task.
    """
    return avg(
        when(F.abs(2 * col("row_no") - col("group_rows") - 1) <= 1, col(value_col))
    )


def with_lag_lead(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    specs: NeighbourSpecs,
    hot_keys: HotKeys,
) -> DataFrame:
    """Add a column for each ``name: (value, offset)`` in ``specs``: a lead, or a lag if the offset is negative."""

    def build_lag_lead_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            name: lead(value, offset).over(window)
            for name, (value, offset) in specs.items()
        }

    def apply_window(subset_df: DataFrame) -> DataFrame:
        return subset_df.withColumns(
            build_lag_lead_columns(
                Window.partitionBy(*keys).orderBy(*_ascending(order_by))
            )
        )

    def apply_window_in_blocks(subset_df: DataFrame) -> DataFrame:
        """Apply the window per block, replicating boundary rows to adjacent blocks that need them for lag/lead."""
        offsets = [0, *(offset for _, offset in specs.values())]
        block_size = get_hot_key_threshold(df.sparkSession)
        first_block, own_block, last_block = (
            floor((col("row_no") - offset) / block_size)
            for offset in (max(offsets), 0, min(offsets))
        )
        return (
            with_distributed_row_numbers(subset_df, keys, order_by)
            .withColumn("_block", explode(sequence(first_block, last_block)))
            .withColumns(
                build_lag_lead_columns(
                    Window.partitionBy(*keys, "_block").orderBy("row_no")
                )
            )
            .filter(col("_block") == own_block)
            .select(*df.columns, *specs)
        )

    return _transform_by_group_size(
        df, keys[0], hot_keys, apply_window, apply_window_in_blocks
    )


def with_distributed_row_numbers(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Add ``row_no`` and ``group_rows`` using a distributed sort. With no keys, the whole DataFrame is one group.

    A row's number is its position within its group in its range partition, plus the group's row count in earlier
    partitions. A unique tiebreaker ID lets duplicate rows span partitions; sorting first keeps those IDs
    deterministic across task retries. The partitioned data is materialized because it is read twice and its range
    boundaries come from sampling.
    """
    sort_cols = _ascending([*keys, *order_by])
    partitioned_df = materialize(
        df.sortWithinPartitions(*df.columns)
        .withColumn("_serial", monotonically_increasing_id())
        .repartitionByRange(*sort_cols, "_serial")
        .sortWithinPartitions(*sort_cols)
        .withColumns(
            {"_slice": spark_partition_id(), "_place": monotonically_increasing_id()}
        )
        .drop("_serial")
    )
    # These windows process only one row per group and range partition.
    group_window = Window.partitionBy(*keys)
    preceding_row_count = F.sum("_rows").over(group_window.orderBy("_slice")) - col(
        "_rows"
    )
    offsets_df = materialize(
        partitioned_df.groupBy(*keys, "_slice")
        .agg(count("*").alias("_rows"), F.min("_place").alias("_first"))
        .select(
            *keys,
            "_slice",
            (preceding_row_count + 1 - col("_first")).alias("_shift"),
            F.sum("_rows").over(group_window).alias("group_rows"),
        )
    )
    row_no = (col("_place") + col("_shift")).alias("row_no")
    return partitioned_df.join(offsets_df, [*keys, "_slice"]).select(
        *df.columns, row_no, "group_rows"
    )


def _transform_by_group_size(
    df: DataFrame,
    key: str,
    hot_keys: HotKeys,
    default_transform: Transform,
    hot_transform: Transform,
) -> DataFrame:
    if not hot_keys:
        return default_transform(df)
    marked_df = hot_keys.mark(df, [key])
    is_hot = col("_shards") > 1
    return default_transform(marked_df.filter(~is_hot).drop("_shards")).unionByName(
        hot_transform(marked_df.filter(is_hot).drop("_shards"))
    )


def _ascending(column_names: Sequence[str]) -> list[Column]:
    return [asc_nulls_last(name) for name in column_names]
