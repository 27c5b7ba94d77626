"""Storage layout of managed tables, and the rules for which files are visible to readers.

::

    stock_prices/00000001-append/     rows appended by a job
        buckets=4/part=2024-3/        partition for one year and one of four ticker buckets
        marks/                        table-wide high-water mark per ticker, as of this batch (optional)
        _SUCCESS                      commit marker; the batch is visible only once this exists
    stock_prices/00000002-rewrite/    partition overwrite; supersedes earlier files of the partitions it contains
    stock_prices/00000003-replace/    full overwrite; supersedes all earlier batches
"""

from __future__ import annotations

import posixpath
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, concat_ws, lit, nullif, pmod, year

from ledgertape.sources import folders
from ledgertape.sources.schemas import TableSpec

APPEND = "append"
REWRITE = "rewrite"
REPLACE = "replace"
COMMITTED = "_SUCCESS"
MARKS = "marks"
PARTITION = "part"

BUCKETS_SETTING = "spark.ledgertape.tickerBuckets"

_BUCKETS_PREFIX = "buckets="
_MAX_CONCURRENT_LISTINGS = 16


@dataclass(frozen=True)
class Batch:
    """A batch's folder path and the names of its direct children."""

    path: str
    contents: tuple[str, ...] = ()

    @property
    def name(self) -> str:
        return posixpath.basename(self.path)

    @property
    def kind(self) -> str:
        return self.name.partition("-")[2]

    @property
    def buckets(self) -> int | None:
        """The number of ticker buckets, or None for unpartitioned data such as externally supplied files."""
        return next(
            (
                int(name.removeprefix(_BUCKETS_PREFIX))
                for name in self.contents
                if name.startswith(_BUCKETS_PREFIX)
            ),
            None,
        )

    @property
    def rows_folder(self) -> str:
        return (
            self.inside(f"{_BUCKETS_PREFIX}{self.buckets}")
            if self.buckets
            else self.path
        )

    def inside(self, name: str) -> str:
        return posixpath.join(self.path, name)

    def partition_folder(self, partition: str) -> str:
        return posixpath.join(self.rows_folder, f"{PARTITION}={partition}")


def choose_bucket_count(spark: SparkSession) -> int:
    """Return the configured number of ticker buckets.

    The default scales with parallelism so that writing one year of prices uses a sizeable share of the cluster.
    """
    return int(
        spark.conf.get(
            BUCKETS_SETTING, str(max(2, spark.sparkContext.defaultParallelism // 4))
        )
    )


def list_batches(spark: SparkSession, folder: str) -> list[Batch]:
    """Return all batches of the table in ``folder``, including uncommitted ones, oldest first."""
    paths = [posixpath.join(folder, name) for name in _list_batch_names(spark, folder)]
    return [
        Batch(path, tuple(contents))
        for path, contents in zip(paths, _list_concurrently(spark, paths))
    ]


def get_next_batch(
    spark: SparkSession, folder: str, kind: str, n_buckets: int
) -> Batch:
    last_batch_id = max(
        (int(name.partition("-")[0]) for name in _list_batch_names(spark, folder)),
        default=0,
    )
    return Batch(
        posixpath.join(folder, f"{last_batch_id + 1:08d}-{kind}"),
        (f"{_BUCKETS_PREFIX}{n_buckets}",),
    )


def list_partitions(spark: SparkSession, batches: list[Batch]) -> list[set[str]]:
    """Return the set of partition values in each of the partitioned ``batches``."""
    prefix = f"{PARTITION}="
    listings = _list_concurrently(spark, [batch.rows_folder for batch in batches])
    return [
        {name.removeprefix(prefix) for name in names if name.startswith(prefix)}
        for names in listings
    ]


def partition_column(table_spec: TableSpec, n_buckets: int) -> Column:
    """Build each row's partition value from its year or date and its ticker bucket, as set in ``table_spec``."""
    parts = []
    if table_spec.by_year:
        parts.append(year(table_spec.by_year))
    if table_spec.by_day:
        parts.append(col(table_spec.by_day))
    if table_spec.by_ticker:
        parts.append(pmod(F.hash("ticker"), lit(n_buckets)))
    return coalesce(nullif(concat_ws("-", *parts), lit("")), lit("all"))


def _list_batch_names(spark: SparkSession, folder: str) -> list[str]:
    return [
        name
        for name in folders.list_child_names(spark, folder)
        if name.endswith((APPEND, REWRITE, REPLACE))
    ]


def _list_concurrently(spark: SparkSession, paths: list[str]) -> list[list[str]]:
    """List ``paths`` concurrently, because object store listings have high latency."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_LISTINGS) as pool:
        return list(pool.map(lambda path: folders.list_child_names(spark, path), paths))
