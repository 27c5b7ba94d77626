"""Tests that the shared DataFrame helpers match reference results and spread hot keys across partitions."""

from bisect import bisect_right
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, spark_partition_id, when
from pyspark.sql.types import LongType

from ledgertape.llm import rows
from tests.support import LARGE_SCALE_SETTINGS, make_df, collect_rows, settings

MANY_PARTITIONS_SETTINGS = LARGE_SCALE_SETTINGS | {"spark.sql.shuffle.partitions": "16"}


def make_skewed_df(spark):
    key = when(col("id") % 3 == 0, 0).otherwise(col("id") % 500)
    return spark.range(6_000).select(
        col("id").alias("row_no"), key.alias("key"), (col("id") % 7).alias("weight")
    )


def test_salted_join_matches_left_join_and_distributes_hot_key(spark):
    lookup_df = spark.range(300).select(
        col("id").alias("key"), (-col("id")).alias("value")
    )
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        actual = collect_rows(
            rows.salted_left_join(make_skewed_df(spark), lookup_df, "key").withColumn(
                "task", spark_partition_id()
            )
        )
    assert [row[:-1] for row in actual] == collect_rows(
        make_skewed_df(spark).join(lookup_df, "key", "left")
    )
    assert max(Counter(row[-1] for row in actual).values()) < len(actual) / 8


def test_running_total_matches_window_sum(spark):
    expected_df = make_skewed_df(spark).withColumn(
        "through", F.sum("weight").over(Window.partitionBy("key").orderBy("row_no"))
    )
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        assert collect_rows(
            rows.with_running_total(
                make_skewed_df(spark), ["key"], ["row_no"], "weight"
            )
        ) == collect_rows(expected_df)


def test_search_sorted_matches_bisect_for_varying_array_lengths(spark):
    bound_lists = [list(range(1, 2 * length, 2)) for length in (0, 1, 4, 7, 8)]
    ranks = [
        rows.search_sorted(
            col("id"), rows.array_literal(bounds, LongType()), len(bounds)
        )
        for bounds in bound_lists
    ]
    assert collect_rows(spark.range(18), *ranks) == [
        tuple(bisect_right(bounds, n) for bounds in bound_lists) for n in range(18)
    ]


def test_content_key_distinguishes_nulls_and_column_positions(spark):
    df = make_df(
        spark,
        "a STRING, b STRING",
        [("x", None), (None, "x"), ("", "x"), (None, None), (None, None)],
    )
    assert df.select(rows.content_key()).dropna().distinct().count() == 4


def test_select_rows_by_key_distributes_hot_key_and_handles_conflicting_column_names(
    spark,
):
    values = [(7, "a", 1, 2, 3, 4)] * 2 + [(None, "b", 1, 2, 3, 4)]
    docs = make_df(
        spark,
        "doc_id INT, `a.b` STRING, row INT, row_key INT, _hot INT, ID INT",
        values,
    )
    hot_key = docs.filter("doc_id = 7").select(rows.content_key()).first()[0]
    with settings(spark, MANY_PARTITIONS_SETTINGS):
        selected_df = rows.select_rows_by_key(
            docs, spark.range(400).withColumn("row_key", lit(hot_key))
        )
        actual = collect_rows(selected_df.withColumn("task", spark_partition_id()))
    assert [row[:-1] for row in actual] == [(*values[0][:-1], n) for n in range(400)]
    assert max(Counter(row[-1] for row in actual).values()) < 100
