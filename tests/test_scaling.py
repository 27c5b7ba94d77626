"""Skew-handling utilities match their unsalted equivalents and distribute hot keys across tasks."""

import random
from collections import Counter
from datetime import date, timedelta
from itertools import groupby

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id, when

from ledgertape.operators import dashboard, fundamentals
from ledgertape.scaling import skew
from ledgertape.scaling.components import connected_components
from ledgertape.scaling.ordering import (
    with_distributed_row_numbers,
    with_lag_lead,
    with_row_numbers,
)
from ledgertape.scaling.ranges import range_join
from ledgertape.scaling.skew import (
    HOT_KEY_SETTING,
    NO_HOT_KEYS,
    HotKeys,
    detect_hot_keys,
    repeat_rows,
    salted_join,
)
from ledgertape.sources.store import Store
from tests.support import (
    LARGE_SCALE_SETTINGS,
    make_bar,
    make_fact,
    make_df,
    sort_rows,
    collect_rows,
    settings,
    table,
    write_tables,
)

SHARD_SCENARIOS = {
    "none": {},
    "some": {"hot": 3, "absent": 2},
    "all": {"hot": 3, "a": 2, "b": 2, "single": 2},
}


@pytest.fixture(autouse=True)
def as_if_huge(spark):
    with settings(spark, LARGE_SCALE_SETTINGS):
        yield


@pytest.fixture
def values():
    rng = random.Random(0)
    random_rows = [
        (rng.choice(["hot", "hot", "a", "b"]), rng.choice([None, *range(12)]))
        for _ in range(120)
    ]
    return [*random_rows, *[("hot", 5)] * 60, ("single", 1)]


@pytest.fixture
def lopsided(spark):
    """Yield a skewed DataFrame of 30,000 rows, a third of which are duplicates of one row."""
    ticker = when(col("id") % 3 == 0, "hot").otherwise((col("id") % 997).cast("string"))
    with settings(
        spark, {HOT_KEY_SETTING: "500", "spark.sql.shuffle.partitions": "16"}
    ):
        yield spark.range(30_000, numPartitions=32).select(
            ticker.alias("ticker"), lit(1).alias("value")
        )


def largest_task_share(df) -> float:
    partition_sizes = (
        df.withColumn("task", spark_partition_id()).toPandas().task.value_counts()
    )
    return partition_sizes.max() / partition_sizes.sum()


def make_hot_keys(spark, **shards) -> HotKeys:
    return HotKeys.of(
        make_df(spark, "key STRING, shards INT", shards.items()), ["key"], col("shards")
    )


def sorted_groups(rows):
    return [
        list(group) for _, group in groupby(sort_rows(rows), key=lambda row: row[0])
    ]


def test_detect_hot_keys_flags_only_the_skewed_key(lopsided):
    shards = dict(
        collect_rows(
            detect_hot_keys(lopsided, "ticker").mark(
                lopsided.select("ticker").distinct(), ["ticker"]
            )
        )
    )
    assert 15 <= shards.pop("hot") <= 25 and set(shards.values()) == {1}


def test_salted_join_splits_every_key_when_many_keys_are_hot(spark):
    df = spark.range(75_000).withColumn("key", col("id") % 1_500)
    joined = salted_join(
        df, spark.range(1_500).toDF("key"), ["key"], left_hot=detect_hot_keys(df, "key")
    )
    tasks_per_key = (
        joined.withColumn("task", spark_partition_id())
        .toPandas()
        .groupby("key")
        .task.nunique()
    )
    assert len(tasks_per_key) == 1_500 and tasks_per_key.min() > 1


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, values, how):
    left = make_df(spark, "key STRING, value INT", [*values, (None, 0)])
    right = make_df(
        spark,
        "key STRING, other INT",
        [("hot", 1), ("hot", 1), ("hot", 2), ("a", 3), (None, 4)],
    )
    right_hot = make_hot_keys(spark, hot=2, a=4) if how == "inner" else NO_HOT_KEYS
    salted = salted_join(
        left,
        right,
        ["key"],
        how,
        left_hot=make_hot_keys(spark, hot=5, b=2),
        right_hot=right_hot,
    )
    assert collect_rows(salted) == collect_rows(left.join(right, "key", how))


def test_salted_left_join_rejects_right_side_hot_keys(spark, lopsided):
    with pytest.raises(ValueError, match="left join"):
        salted_join(
            lopsided,
            lopsided,
            ["ticker"],
            "left",
            right_hot=make_hot_keys(spark, hot=2),
        )


@pytest.mark.parametrize("split", SHARD_SCENARIOS)
def test_row_numbers_match_in_memory_sort(spark, values, split):
    expected = [
        (*row, n, len(group))
        for group in sorted_groups(values)
        for n, row in enumerate(group, 1)
    ]
    hot_keys = make_hot_keys(spark, **SHARD_SCENARIOS[split])
    numbered = with_row_numbers(
        make_df(spark, "key STRING, value INT", values), ["key"], ["value"], hot_keys
    )
    assert collect_rows(numbered) == sort_rows(expected)


@pytest.mark.parametrize("split", SHARD_SCENARIOS)
def test_lag_lead_matches_in_memory_sort_across_multiple_blocks(spark, values, split):
    offsets = (-16, -1, 0, 3)
    expected = [
        (
            *row,
            *(
                group[n + offset][1] if 0 <= n + offset < len(group) else None
                for offset in offsets
            ),
        )
        for group in sorted_groups(values)
        for n, row in enumerate(group)
    ]
    offset_specs = {
        f"n{index}": ("value", offset) for index, offset in enumerate(offsets)
    }
    df = make_df(spark, "key STRING, value INT", values)
    hot_keys = make_hot_keys(spark, **SHARD_SCENARIOS[split])
    assert collect_rows(
        with_lag_lead(df, ["key"], ["value"], offset_specs, hot_keys)
    ) == sort_rows(expected)


def test_global_row_numbers_are_consecutive(spark, values):
    numbered = with_distributed_row_numbers(
        make_df(spark, "key STRING, value INT", values), [], ["key", "value"]
    )
    assert collect_rows(numbered, "row_no", "key", "value") == [
        (n, *row) for n, row in enumerate(sort_rows(values), 1)
    ]


def test_join_by_ticker_distributes_duplicate_rows_across_tasks(lopsided):
    tickers = lopsided.select("ticker").distinct()
    assert largest_task_share(lopsided.join(tickers, "ticker")) > 1 / 3
    assert largest_task_share(skew.join_by_ticker(lopsided, tickers)) < 1 / 6


def test_lag_lead_distributes_duplicate_rows_across_tasks(lopsided):
    def with_previous(hot_keys):
        return with_lag_lead(
            lopsided, ["ticker"], ["value"], {"previous": ("value", -1)}, hot_keys
        )

    assert largest_task_share(with_previous(NO_HOT_KEYS)) > 1 / 3
    assert (
        largest_task_share(with_previous(detect_hot_keys(lopsided, "ticker"))) < 1 / 6
    )


def test_repeat_rows_distributes_output_across_tasks(spark):
    repeated = repeat_rows(
        make_df(
            spark, "key STRING, n BIGINT", [("a", 2_000), ("b", 8), (None, 1), ("c", 0)]
        ),
        "n",
    )
    assert Counter(row.key for row in repeated.collect()) == {
        "a": 2_000,
        "b": 8,
        None: 1,
    }
    assert largest_task_share(repeated) < 1 / 2


@pytest.mark.parametrize("bin_days", [30, 4_000])
def test_range_join_matches_nested_loop_join(spark, bin_days):
    rng = random.Random(bin_days)
    days = [
        date(1960, 1, 1) + timedelta(days=rng.randrange(40_000)) for _ in range(25)
    ] + [date.min, date.max]
    intervals = [
        (rng.choice([None, *days]), rng.choice([None, *days])) for _ in range(80)
    ]
    expected = [
        (a, b, point)
        for a, b in intervals
        for point in days
        if a and b and a <= point <= b
    ]
    points = make_df(spark, "point DATE", [(point,) for point in [None, *days]])
    joined = range_join(
        make_df(spark, "a DATE, b DATE", intervals),
        points,
        "point",
        col("a"),
        col("b"),
        bin_days,
    )
    assert collect_rows(joined) == sort_rows(expected)


@pytest.mark.parametrize("view", ["margins", "comparison"])
def test_single_period_join_fanout_is_distributed_with_default_settings(spark, view):
    facts = [
        make_fact("AAA", metric, 2020, amount)
        for metric in ("Revenue", "NetIncomeLoss")
        for amount in range(4_000)
    ]
    financials = table(spark, "financials", facts)
    companies = table(spark, "companies", [("AAA", None, "Solar")])
    defaults = {
        HOT_KEY_SETTING: str(skew.DEFAULT_HOT_KEY_ROWS),
        skew.BROADCAST_SETTING: str(skew.DEFAULT_BROADCAST_BYTES),
        "spark.sql.autoBroadcastJoinThreshold": "10m",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.shuffle.partitions": "16",
    }
    with settings(spark, defaults):
        if view == "margins":
            pairs = fundamentals.net_margin(financials)
        else:
            latest = fundamentals.latest_revenue_period(financials)
            pairs = fundamentals.PreparedFinancials.of(financials, companies).compare(
                latest, companies
            )
        partition_sizes = [
            size for _, size in pairs.groupBy(spark_partition_id()).count().collect()
        ]
    assert (
        sum(partition_sizes) == 4_000**2
        and max(partition_sizes) < sum(partition_sizes) / 5
    )


def test_connected_components_handles_chain_star_and_cycle_graphs(spark):
    chain = random.Random(0).sample(range(1_000), 40)
    edges = [*zip(chain, chain[1:]), *((5_000, leaf) for leaf in range(2_000, 2_030))]
    edges += [
        (7_001, 7_002),
        (7_002, 7_003),
        (7_003, 7_001),
        (7_002, 7_001),
        (9_000, 9_000),
    ]
    components = [chain, [5_000, *range(2_000, 2_030)], [7_001, 7_002, 7_003]]
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert collect_rows(
        connected_components(make_df(spark, "a BIGINT, b BIGINT", edges))
    ) == sort_rows(expected)


def test_price_history_distributes_hot_ticker_even_when_selections_are_broadcastable(
    spark, tmp_path
):
    selections = [
        (selection_id, ["AAA"], date.min, date.max) for selection_id in range(800)
    ]
    bars = [make_bar("AAA", f"2024-01-{day:02d}", day) for day in range(1, 11)]
    store = Store(
        spark, write_tables(tmp_path, selections=selections, stock_prices=bars)
    )
    with settings(
        spark, {HOT_KEY_SETTING: "2500", "spark.sql.autoBroadcastJoinThreshold": "10m"}
    ):
        history = dashboard.price_history(*store.tables("selections", "stock_prices"))
        assert history.count() == 8_000 and largest_task_share(history) < 2 / 3
