"""Resolve near-duplicate periods: the same fiscal year with dates a few days apart, missed by exact deduplication."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bitwise_not,
    coalesce,
    col,
    count,
    datediff,
    explode,
    floor,
    lit,
    sequence,
    struct,
    unix_date,
)

from ledgertape.scaling.components import connected_components
from ledgertape.scaling.skew import detect_hot_keys, repeat_rows, salted_join
from ledgertape.sources.folders import materialize
from ledgertape.sources.schemas import FINANCIAL_COLUMNS, PERIOD_KEY

TOLERANCE_DAYS = 7


def find_overlapping_periods(
    financials: DataFrame, tolerance_days: int = TOLERANCE_DAYS
) -> DataFrame:
    """Return period pairs per ticker and metric whose starts and ends both match within tolerance; ``a`` is earlier.

    Uses a range join binned by start and end date, where each period probes only the bins within the tolerance. A
    bin holds a bounded number of distinct periods, so the cost is linear in the length of the series.
    """
    bin_size_days = 4 * tolerance_days + 1

    def to_bin(date_col: str, offset_days: int = 0) -> Column:
        return floor((unix_date(date_col) + offset_days) / bin_size_days)

    def is_within_tolerance(left_col: str, right_col: str) -> Column:
        return F.abs(datediff(left_col, right_col)) <= tolerance_days

    periods = financials.select(*PERIOD_KEY).distinct()
    probe_periods = (
        periods.toDF("ticker", "metric", "start_a", "end_a")
        .withColumn(
            "row",
            explode(sequence(to_bin("start_a"), to_bin("start_a", tolerance_days))),
        )
        .withColumn(
            "column",
            explode(
                sequence(
                    to_bin("end_a", -tolerance_days), to_bin("end_a", tolerance_days)
                )
            ),
        )
    )
    binned_periods = periods.toDF("ticker", "metric", "start_b", "end_b").withColumns(
        {"row": to_bin("start_b"), "column": to_bin("end_b")}
    )
    same_start = col("start_a") == col("start_b")
    a_is_earlier = (col("start_a") < col("start_b")) | (
        same_start & (col("end_a") < col("end_b"))
    )
    return (
        probe_periods.join(binned_periods, ["ticker", "metric", "row", "column"])
        .filter(
            a_is_earlier
            & is_within_tolerance("start_a", "start_b")
            & is_within_tolerance("end_a", "end_b")
        )
        .drop("row", "column")
    )


def merge_overlapping_periods(
    financials: DataFrame, tolerance_days: int = TOLERANCE_DAYS
) -> DataFrame:
    """Group transitively overlapping periods. A group's canonical period has the latest end, then the latest start."""

    def build_node(side: str) -> Column:
        dates = col(f"start_{side}").alias("period_start"), col(f"end_{side}").alias(
            "period_end"
        )
        return struct("ticker", "metric", *dates).alias(side)

    components = connected_components(
        find_overlapping_periods(financials, tolerance_days).select(
            build_node("a"), build_node("b")
        )
    )
    roots = components.select(col("root").alias("node"), "root").distinct()
    members = components.union(roots).select("node.*", "root")
    groups = members.groupBy("ticker", "root").agg(
        F.max(struct("period_end", "period_start")).alias("last"),
        count("*").alias("size"),
    )
    hot_keys = detect_hot_keys(components.select("node.ticker"), "ticker")
    grouped = salted_join(members, groups, ["ticker", "root"], left_hot=hot_keys)
    return (
        financials.select(*PERIOD_KEY)
        .distinct()
        .join(grouped, list(PERIOD_KEY), "left")
        .select(
            *PERIOD_KEY,
            coalesce("last.period_start", "period_start").alias("group_start"),
            coalesce("last.period_end", "period_end").alias("group_end"),
            coalesce("size", lit(1)).alias("group_size"),
        )
    )


def split_duplicate_periods(
    financials: DataFrame, tolerance_days: int = TOLERANCE_DAYS
) -> tuple[DataFrame, DataFrame]:
    """Deduplicate identical or overlapping periods, returning the survivors (with ``n_removed``) and the removed rows.

    The survivor is chosen by non-null amount, then latest end and start, highest amount and fiscal year, and lowest
    form. Removed rows, including exact duplicates of the survivor, carry its dates as ``kept_start`` and ``kept_end``.
    """
    group_keys = ["ticker", "metric", "group_start", "group_end"]
    hot_keys = detect_hot_keys(financials, "ticker")
    distinct_rows = financials.groupBy(*FINANCIAL_COLUMNS).agg(
        count("*").alias("copies")
    )
    groups = merge_overlapping_periods(financials, tolerance_days)
    row_struct = struct(*FINANCIAL_COLUMNS)
    descending_keys = (
        -unix_date("period_end"),
        -unix_date("period_start"),
        col("amount") * -1,
    )
    sort_key = struct(
        col("amount").isNull(),
        *descending_keys,
        bitwise_not("fiscal_year_filed"),
        "form",
        row_struct.alias("row"),
    )
    members = materialize(
        salted_join(distinct_rows, groups, PERIOD_KEY, left_hot=hot_keys)
    )
    survivors = materialize(
        members.groupBy(*group_keys).agg(
            F.min(sort_key)["row"].alias("kept"),
            (F.sum("copies") - 1).alias("n_removed"),
        )
    )
    duplicates = salted_join(
        members, survivors.filter(col("n_removed") > 0), group_keys, left_hot=hot_keys
    ).select(
        *FINANCIAL_COLUMNS,
        col("kept.period_start").alias("kept_start"),
        col("kept.period_end").alias("kept_end"),
        (col("copies") - row_struct.eqNullSafe(col("kept")).cast("int")).alias(
            "copies"
        ),
    )
    return survivors.select("kept.*", "n_removed"), repeat_rows(duplicates, "copies")
