"""Skew-tolerant helpers for row ids, lookup joins and running totals, using only built-in Spark functions."""

import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat_ws,
    crc32,
    from_json,
    get,
    lit,
    md5,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
)
from pyspark.sql.types import ArrayType, DataType

from ledgertape.scaling.skew import detect_hot_keys, salted_join, get_shuffle_partitions
from ledgertape.sources.folders import materialize

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def text_or_empty(column: str = "text") -> Column:
    return coalesce(col(column).cast("string"), lit(""))


def content_key(*columns: str) -> Column:
    """Return a 16-byte hash that identifies the values of ``columns`` (all columns by default). Never null."""
    return unhex(md5(to_json(struct(*(columns or "*")))))


def assign_fold(n_folds: int) -> Column:
    """Assign a fold by hashing ``doc_id``. Null ids go to fold 0."""
    return coalesce(crc32(col("doc_id").cast("string")) % n_folds, lit(0))


def unique_column_name(df: DataFrame, name: str) -> str:
    """Prefix ``name`` with underscores until it does not collide with a column of ``df``."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name = f"_{name}"
    return name


def with_row_id(df: DataFrame) -> DataFrame:
    """Add a unique ``row_no`` and materialize the result so that ids are stable across retries."""
    return materialize(df.withColumn("row_no", monotonically_increasing_id()))


def salted_left_join(
    df: DataFrame, lookup: DataFrame, key: str, spread_by: str = "row_no"
) -> DataFrame:
    """Left-join ``df`` to a lookup table with one row per key, salting the join key to spread it across tasks.

    Each ``lookup`` row is replicated only to the salts its key uses, so rare keys add no overhead and hot keys need
    not be known in advance. ``df`` is read twice and should be materialized.
    """
    salted = df.withColumn(
        "_salt",
        pmod(xxhash64(spread_by), lit(4 * get_shuffle_partitions(df.sparkSession))),
    )
    salted_lookup = salted.select(key, "_salt").distinct().join(lookup, key)
    return salted.join(salted_lookup, [key, "_salt"], "left").drop("_salt")


def select_rows_by_key(docs: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return one full row of ``docs`` per row of ``keys_df``, matching its ``content_key`` to ``row_key``.

    The other columns of ``keys_df`` are added, replacing any with the same name. Texts are shuffled once.
    """
    keys_df, extra_columns = materialize(keys_df), [
        name for name in keys_df.columns if name != "row_key"
    ]
    keyed_docs = docs.select(
        content_key().alias("row_key"), struct("*").alias("row")
    ).dropDuplicates(["row_key"])
    joined = salted_join(
        keyed_docs, keys_df, ["row_key"], right_hot=detect_hot_keys(keys_df, "row_key")
    )
    doc_struct = col("row").dropFields(*extra_columns) if extra_columns else col("row")
    return joined.withColumn("row", doc_struct).select("row.*", *extra_columns)


def with_running_total(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], weight: str
) -> DataFrame:
    """Add ``through``, the inclusive cumulative sum of ``weight`` within each group, using a distributed sort.

    ``keys`` must be non-null and ``order_by`` must have no ties. Groups of any size are range-partitioned, and only
    the per-partition subtotals are combined across partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*keys, *order_by).withColumn(
            "_slice", spark_partition_id()
        )
    )
    preceding_total = F.sum("_weight").over(
        Window.partitionBy(*keys).orderBy("_slice")
    ) - col("_weight")
    subtotals = partitioned.groupBy(*keys, "_slice").agg(F.sum(weight).alias("_weight"))
    offsets = materialize(
        subtotals.select(*keys, "_slice", preceding_total.alias("_earlier"))
    )
    window = (
        Window.partitionBy(*keys, "_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    running_total = col("_earlier") + F.sum(weight).over(window)
    return partitioned.join(offsets, [*keys, "_slice"]).select(
        *df.columns, running_total.alias("through")
    )


def array_literal(values: Sequence, element_type: DataType) -> Column:
    """Build an array literal that is sent to the JVM in a single call, regardless of length."""
    return from_json(
        lit(json.dumps(list(values), default=str)), ArrayType(element_type)
    )


def search_sorted(value: Column, bounds: Column, length: int) -> Column:
    """Count how many of the ``length`` ascending ``bounds`` are <= ``value`` by binary search. Return 0 for null."""
    steps = array(
        *(lit(2**power) for power in reversed(range(max(length, 1).bit_length())))
    )
    return aggregate(
        steps,
        lit(0),
        lambda pos, step: when(
            get(bounds, pos + step - 1) <= value, pos + step
        ).otherwise(pos),
    )


def format_spans(spans: Column) -> Column:
    """Format an array of ``(kind, start, end)`` structs as comma-separated ``kind:start:end`` entries."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")
