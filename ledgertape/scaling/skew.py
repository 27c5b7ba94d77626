"""Hot key detection and salted joins for skewed data.

Adaptive query execution splits a skewed join only when both inputs come directly from a shuffle, and it cannot
detect a small input that fans out into a large output. Most joins here hit one of those limitations, so they are
salted. The detected keys affect only how work is distributed: every row is processed and results are unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import repeat

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    explode,
    from_json,
    greatest,
    inline,
    least,
    lit,
    octet_length,
    pmod,
    sequence,
    spark_partition_id,
    sqrt,
    struct,
    to_json,
    xxhash64,
)
from pyspark.sql.types import ArrayType

from ledgertape.sources.folders import materialize

HOT_KEY_SETTING = "spark.ledgertape.hotKeyRows"
# Several times the longest possible daily history, so that a ticker with valid data is never a hot key.
DEFAULT_HOT_KEY_ROWS = 50_000
# Expected sample size for a key at the hot key threshold. This estimates its row count to within about 10%.
_SAMPLE_ROWS_PER_HOT_KEY = 100

BROADCAST_SETTING = "spark.ledgertape.broadcastBytes"
DEFAULT_BROADCAST_BYTES = 64 * 2**20
# Estimated size of a broadcast row, excluding its ticker: a few dates or numbers plus hash table overhead.
_ROW_BYTES = 128
_HOT_KEY_BYTES = 48
_MAX_INLINE_KEYS = 1_000


@dataclass(frozen=True)
class HotKeys:
    """A lookup table, of any size, from each hot key's hash (over ``width`` columns) to its shard count."""

    table: DataFrame | None = None
    width: int = 1

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], n_shards: Column) -> HotKeys:
        """Build the lookup from the ``keys`` that need more than one shard. ``df`` should be materialized."""
        return cls.of_hashes(
            df.withColumn("_hot", xxhash64(*keys)), n_shards, len(keys)
        )

    @classmethod
    def of_hashes(cls, df: DataFrame, n_shards: Column, width: int = 1) -> HotKeys:
        lookup_df = (
            df.filter(n_shards > 1)
            .groupBy("_hot")
            .agg(F.max(n_shards).cast("int").alias("_shards"))
        )
        if not (n_keys := lookup_df.count()):
            return cls()
        can_broadcast = n_keys * _HOT_KEY_BYTES <= get_broadcast_threshold(
            df.sparkSession
        )
        return cls(broadcast(lookup_df) if can_broadcast else lookup_df, width)

    def __bool__(self) -> bool:
        return self.table is not None

    def mark(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the shard count ``_shards``, which is 1 unless the first ``width`` of ``keys`` form a hot key."""
        joined_df = df.join(
            self.table, xxhash64(*keys[: self.width]) == col("_hot"), "left"
        )
        return joined_df.select(
            *df.columns, coalesce("_shards", lit(1)).alias("_shards")
        )


NO_HOT_KEYS = HotKeys()


@dataclass(frozen=True)
class LargeKeyCounts:
    """Row counts for keys above the hot key threshold. Usually there are no such keys and ``counts`` is None."""

    counts: DataFrame | None = None

    @classmethod
    def among(cls, counts_df: DataFrame, workload_rows: Column) -> LargeKeyCounts:
        """Filter ``counts_df`` to keys whose ``workload_rows`` exceeds the hot key threshold. Triggers a Spark job.

        To avoid recomputing the counts, small results are inlined as literals and larger ones are materialized.
        """
        spark = counts_df.sparkSession
        large_keys_df = counts_df.filter(workload_rows > get_hot_key_threshold(spark))
        json_rows = [
            row
            for (row,) in large_keys_df.select(to_json(struct("*"))).take(
                _MAX_INLINE_KEYS + 1
            )
        ]
        if not json_rows:
            return cls()
        if len(json_rows) > _MAX_INLINE_KEYS:
            return cls(materialize(large_keys_df))
        literal_rows = from_json(
            lit(f"[{','.join(json_rows)}]"), ArrayType(large_keys_df.schema)
        )
        return cls(spark.range(1, numPartitions=1).select(inline(literal_rows)))

    def hot(self, keys: Sequence[str], n_rows: Column) -> HotKeys:
        if self.counts is None:
            return NO_HOT_KEYS
        return HotKeys.of(
            self.counts, keys, _shard_count(self.counts.sparkSession, n_rows)
        )

    def join(
        self,
        left: DataFrame,
        right: DataFrame,
        join_keys: Sequence[str],
        n_left: Column,
        n_right: Column,
    ) -> DataFrame:
        """Inner join ``left`` and ``right``, salting each key according to its output row count.

        Each key's cross product is split into a grid of near-square tiles to minimize row replication.
        """
        if self.counts is None:
            return left.join(right, list(join_keys))
        n_left, n_right = (
            greatest(n_rows.cast("double"), lit(1.0)) for n_rows in (n_left, n_right)
        )
        n_tiles = _shard_count(left.sparkSession, n_left * n_right)
        n_left_shards = least(ceil(sqrt(n_tiles * n_left / n_right)), n_tiles)
        left_hot, right_hot = (
            HotKeys.of(self.counts, join_keys, n_shards)
            for n_shards in (n_left_shards, ceil(n_tiles / n_left_shards))
        )
        return salted_join(
            left, right, join_keys, left_hot=left_hot, right_hot=right_hot
        )


def get_hot_key_threshold(spark: SparkSession) -> int:
    """Return the maximum number of rows per key that a single task should process."""
    return int(spark.conf.get(HOT_KEY_SETTING, str(DEFAULT_HOT_KEY_ROWS)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def detect_hot_keys(df: DataFrame, key: str) -> HotKeys:
    """Detect hot values of ``key``. This scans the column, so pass a stored table rather than an expensive query."""
    return detect_hot_keys_per_frame([df], key)[0]


def detect_hot_keys_per_frame(
    dfs: Sequence[DataFrame], key: str, fan_outs: Sequence[int] | None = None
) -> list[HotKeys]:
    """Detect hot keys for several DataFrames in one job.

    ``fan_outs`` gives each DataFrame's approximate number of output rows per input row. Row counts per key are
    estimated from a sample, as Spark does for a sort, to keep the shuffle minimal.
    """
    spark = dfs[0].sparkSession

    def sample_keys(side: int, df: DataFrame, fan_out: int) -> DataFrame:
        fraction = min(
            1.0, _SAMPLE_ROWS_PER_HOT_KEY * fan_out / get_hot_key_threshold(spark)
        )
        sample_df = (
            df.select(key)
            .sample(fraction=fraction, seed=0)
            .filter(col(key).isNotNull())
        )
        return sample_df.select(lit(side), xxhash64(key), lit(fan_out / fraction)).toDF(
            "side", "_hot", "n"
        )

    sample_dfs = map(sample_keys, range(len(dfs)), dfs, fan_outs or repeat(1))
    counts_df = (
        reduce(DataFrame.union, sample_dfs)
        .groupBy("side", "_hot")
        .agg(F.sum("n").alias("n"))
    )
    if (large_keys_df := LargeKeyCounts.among(counts_df, col("n")).counts) is None:
        return [NO_HOT_KEYS] * len(dfs)
    n_shards = _shard_count(spark, col("n"))
    return [
        HotKeys.of_hashes(large_keys_df.filter(col("side") == side), n_shards)
        for side in range(len(dfs))
    ]


def salted_join(
    left: DataFrame,
    right: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    *,
    left_hot: HotKeys = NO_HOT_KEYS,
    right_hot: HotKeys = NO_HOT_KEYS,
) -> DataFrame:
    """Join ``left`` and ``right``, salting hot values of the leading join keys to spread them across tasks.

    Rows with hot keys are salted into shards, and matching rows on the other side are replicated to every shard.
    Without hot keys this is a regular join. ``right_hot`` is supported only for inner joins.
    """
    if right_hot and how != "inner":
        raise ValueError(f"The right side of a {how} join cannot be split.")
    salt_cols = []
    if left_hot:
        left, right = _add_salt(
            left, join_keys, left_hot, "_left_shard"
        ), _replicate_for_salts(right, join_keys, left_hot, "_left_shard")
        salt_cols.append("_left_shard")
    if right_hot:
        left, right = _replicate_for_salts(
            left, join_keys, right_hot, "_right_shard"
        ), _add_salt(right, join_keys, right_hot, "_right_shard")
        salt_cols.append("_right_shard")
    if salt_cols:
        # Hot rows are small in bytes, so Spark would broadcast them or coalesce their partitions, undoing the salting.
        n_partitions = get_shuffle_partitions(left.sparkSession)
        left, right = (
            df.repartition(n_partitions, *join_keys, *salt_cols).hint("merge")
            for df in (left, right)
        )
    return left.join(right, [*join_keys, *salt_cols], how).drop(
        "_left_shard", "_right_shard"
    )


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the maximum size of a single broadcast, in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(df: DataFrame, row_bytes: Column | None = None) -> bool:
    """Return whether the estimated size of ``df`` is within the broadcast threshold. Triggers a Spark job.

    The default ``row_bytes`` assumes that each row holds a ticker and fixed-width values.
    """
    row_bytes = octet_length("ticker") + _ROW_BYTES if row_bytes is None else row_bytes
    return (df.agg(F.sum(row_bytes)).first()[0] or 0) <= get_broadcast_threshold(
        df.sparkSession
    )


def broadcast_if_fits(df: DataFrame, row_bytes: Column | None = None) -> DataFrame:
    """Add a broadcast hint to ``df`` if it is within the broadcast threshold; otherwise return it unchanged."""
    return broadcast(df) if fits_broadcast(df, row_bytes) else df


def join_by_ticker(
    df: DataFrame, lookup_df: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join a large table to a lookup with one row per ticker, using a broadcast join if it fits, else a salted join."""
    if fits_broadcast(lookup_df):
        return df.join(broadcast(lookup_df), "ticker", how)
    return salted_join(
        df, lookup_df, ["ticker"], how, left_hot=detect_hot_keys(df, "ticker")
    )


def repeat_rows(df: DataFrame, count_col: str) -> DataFrame:
    """Repeat each row the number of times given in ``count_col``, splitting large counts across tasks."""
    n_copies = col(count_col)
    chunk_size = greatest(
        lit(get_hot_key_threshold(df.sparkSession)), ceil(sqrt(n_copies))
    )
    chunks_df = df.filter(n_copies > 0).withColumn(
        "_first", explode(sequence(lit(1), n_copies, chunk_size))
    )
    return (
        chunks_df.repartition(
            get_shuffle_partitions(df.sparkSession), *chunks_df.columns
        )
        .withColumn(
            "_copy",
            explode(
                sequence("_first", least(col("_first") + chunk_size - 1, n_copies))
            ),
        )
        .drop(count_col, "_first", "_copy")
    )


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan across all cores before expensive per-row work, if it would use at most half of them."""
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    return (
        df.repartition(parallelism, df.columns[0])
        if 2 * df.rdd.getNumPartitions() <= parallelism
        else df
    )


def _shard_count(spark: SparkSession, n_rows: Column) -> Column:
    """Return the shard count for ``n_rows``, capped because a few per shuffle partition already use every task."""
    return ceil(
        least(
            n_rows / get_hot_key_threshold(spark),
            lit(4 * get_shuffle_partitions(spark)),
        )
    )


def _add_salt(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys, salt_col: str
) -> DataFrame:
    """Add a salt column. Its hash includes the input partition ID so that duplicate rows are also distributed."""
    marked_df = hot_keys.mark(
        df.withColumn(salt_col, F.hash(*df.columns, spark_partition_id())), keys
    )
    return marked_df.withColumn(salt_col, pmod(salt_col, "_shards")).drop("_shards")


def _replicate_for_salts(
    df: DataFrame, keys: Sequence[str], hot_keys: HotKeys, salt_col: str
) -> DataFrame:
    return (
        hot_keys.mark(df, keys)
        .withColumn(salt_col, explode(sequence(lit(0), col("_shards") - 1)))
        .drop("_shards")
    )
