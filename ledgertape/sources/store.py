"""A directory of Parquet tables with immutable files: jobs add new files and never modify or delete stored ones.

::

    root/watchlist.csv           a manually maintained table, which may be CSV instead of Parquet
    root/stock_prices.parquet    externally supplied rows (optional); ``compact`` partitions them
    root/stock_prices/           batches written by jobs; see ``layout``

A load that fails midway is invisible to readers and cannot advance a high-water mark past rows that were never
written. Each table supports one writer at a time.
"""

from __future__ import annotations

import posixpath
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledgertape.scaling.skew import (
    NO_HOT_KEYS,
    HotKeys,
    ensure_min_parallelism,
    salted_join,
)
from ledgertape.scaling.threads import run_concurrently
from ledgertape.sources import folders, layout
from ledgertape.sources.layout import (
    APPEND,
    COMMITTED,
    MARKS,
    PARTITION,
    REPLACE,
    REWRITE,
    Batch,
)
from ledgertape.sources.schemas import (
    DEFAULT_ROWS,
    MANAGED_TABLES,
    TABLES,
    create_literal_table,
)

# Rows for other tables that accompany a write, such as its log. They are committed if and only if the write is.
CompanionTables = Mapping[str, DataFrame]

_COMPANION_PREFIX = "_with."
# A malformed row in a manually maintained CSV should fail the job, not silently drop a company or an event.
_STRICT_CSV_OPTIONS = {
    "header": True,
    "enforceSchema": False,
    "mode": "FAILFAST",
    "multiLine": True,
    "escape": '"',
}


@dataclass(frozen=True)
class Store:
    """The tables under ``root``, layered over those of an optional ``base`` store."""

    spark: SparkSession
    root: str
    base: Store | None = None

    @classmethod
    def scratch(cls, spark: SparkSession, base: Store | None = None) -> Store:
        """Create a store in shared scratch space, which lasts for the lifetime of the application."""
        return cls(spark, folders.create_scratch_folder(spark, "store"), base)

    def scratch_copy(self) -> Store:
        """Create a shallow clone for dry runs. It shares this store's files and writes to scratch space."""
        return Store.scratch(self.spark, base=self)

    def without_base(self) -> Store:
        """Return a view of this store that excludes the base store's data."""
        return Store(self.spark, self.root)

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table, optionally pruned to ``partitions``. Later writes do not affect the result."""
        live_batches = self._live(name)
        if not live_batches:
            return self._without_parquet(name)
        df = self._rows(name, live_batches, partitions)
        return ensure_min_parallelism(df) if TABLES[name].costly_rows else df

    def tables(self, *names: str) -> list[DataFrame]:
        return [self.read(name) for name in names]

    def partitions_of(self, name: str, df: DataFrame) -> list[str]:
        """Return the table partitions that ``df`` maps to. The date range and bucket count bound their number."""
        return [
            partition
            for (partition,) in df.select(self._partition(name)).distinct().collect()
        ]

    def marks(self, name: str) -> DataFrame:
        """Return each ticker's last date, reading only the latest saved high-water marks and the rows added since."""
        date_col = TABLES[name].marked_by
        return (
            self._rows_with_marks(name, self._live(name))
            .groupBy("ticker")
            .agg(F.max(date_col).alias(date_col))
        )

    def append(
        self,
        name: str,
        df: DataFrame,
        companions: CompanionTables | None = None,
        marks: DataFrame | None = None,
    ) -> DataFrame:
        """Atomically append ``df`` to the table and return the written rows. Empty input creates no batch.

        Pass ``marks``, the table's high-water marks including these rows, to save them for the next job.
        """
        return self._write(name, df, APPEND, companions, marks)

    def replace(self, name: str, df: DataFrame) -> DataFrame:
        """Overwrite the table with ``df``, which may be derived from the table itself, and return the written rows."""
        return self._write(name, df, REPLACE)

    def rewrite(
        self,
        name: str,
        df: DataFrame,
        partitions: Collection[str],
        companions: CompanionTables | None = None,
    ) -> None:
        """Overwrite ``partitions`` with the rows of ``df`` that map to them, leaving other partitions unchanged."""
        if partitions:
            filtered_df = df.filter(self._partition(name).isin(*partitions))
            self._write(name, filtered_df, REWRITE, companions, partitions=partitions)

    def upsert(
        self,
        name: str,
        df: DataFrame,
        key_cols: Sequence[str],
        hot_keys: HotKeys = NO_HOT_KEYS,
    ) -> DataFrame:
        """Upsert ``df`` on ``key_cols``, rewriting only the affected partitions, and return the upserted rows."""
        df = folders.materialize(df)
        affected_partitions = self.partitions_of(name, df)
        unchanged_df = salted_join(
            self.read(name, affected_partitions),
            df,
            key_cols,
            "left_anti",
            left_hot=hot_keys,
        )
        self.rewrite(name, unchanged_df.unionByName(df), affected_partitions)
        return df

    def compact(self, name: str) -> DataFrame:
        """Compact the daily batches and any externally supplied rows into one batch with the session's bucket count."""
        for table in MANAGED_TABLES:
            self.recover(table)
        return self.replace(name, self.read(name))

    def recover(self, name: str) -> None:
        """Complete any write to the table that committed its own batch but failed before committing its companions."""
        companion_refs = {
            entry.removeprefix(_COMPANION_PREFIX)
            for batch in self._batches(name)
            for entry in batch.contents
            if entry.startswith(_COMPANION_PREFIX) and COMMITTED in batch.contents
        }
        for companion_table in {entry.partition(".")[0] for entry in companion_refs}:
            for batch in self._batches(companion_table):
                if (
                    f"{companion_table}.{batch.name}" in companion_refs
                    and COMMITTED not in batch.contents
                ):
                    self._commit(batch)

    def unused_batches(self, name: str) -> list[str]:
        """List superseded and uncommitted batch folders for the operator's retention policy to remove."""
        live_batches = self._live(name)
        partitioned = [batch for batch in live_batches if batch.buckets]
        used_paths = {batch.path for batch in live_batches}
        superseded = set()
        for batch, partitions in zip(
            partitioned, layout.list_partitions(self.spark, partitioned)
        ):
            if partitions <= superseded and batch.kind != REPLACE:
                used_paths.remove(batch.path)
            superseded |= partitions if batch.kind == REWRITE else set()
        return [
            batch.path for batch in self._batches(name) if batch.path not in used_paths
        ]

    def _write(
        self,
        name: str,
        df: DataFrame,
        kind: str,
        companions: CompanionTables | None = None,
        marks: DataFrame | None = None,
        partitions: Collection[str] = (),
    ) -> DataFrame:
        """Stage all data, then commit. The main batch records its companions so that ``recover`` can commit them."""
        companions = companions or {}
        tasks = [
            partial(
                self._stage,
                table,
                companion_df,
                REPLACE if TABLES[table].is_snapshot else APPEND,
            )
            for table, companion_df in companions.items()
        ]
        batch, *others = run_concurrently(
            self.spark, partial(self._stage, name, df, kind, marks, partitions), *tasks
        )
        staged_companions = {
            table: companion
            for table, companion in zip(companions, others)
            if companion
        }
        if batch:
            for table, companion in staged_companions.items():
                folders.touch(
                    self.spark,
                    batch.inside(f"{_COMPANION_PREFIX}{table}.{companion.name}"),
                )
            self._commit(batch)
        for companion in staged_companions.values():
            self._commit(companion)
        return self._scan(name, [batch.rows_folder] if batch else [])

    def _stage(
        self,
        name: str,
        df: DataFrame,
        kind: str,
        marks: DataFrame | None = None,
        partitions: Collection[str] = (),
    ) -> Batch | None:
        table = TABLES[name]
        n_buckets = self._buckets([] if kind == REPLACE else self._live(name))
        batch = layout.get_next_batch(
            self.spark, posixpath.join(self.root, name), kind, n_buckets
        )
        schema = StructType.fromDDL(table.schema)
        output_df = (
            df.select(*schema.names)
            .to(schema)
            .withColumn(PARTITION, layout.partition_column(table, n_buckets))
        )
        sorted_df = output_df.hint("rebalance", PARTITION).sortWithinPartitions(
            PARTITION, *table.sorted_by
        )
        delete_batch_folder = folders.create_folder(self.spark, batch.path)
        sorted_df.write.partitionBy(PARTITION).parquet(batch.rows_folder)
        (written_partitions,) = layout.list_partitions(self.spark, [batch])
        if kind == APPEND and not written_partitions:
            delete_batch_folder()
            return None
        for empty_partition in set(partitions) - written_partitions:
            folders.touch(
                self.spark,
                posixpath.join(batch.partition_folder(empty_partition), "_EMPTY"),
            )
        if marks is not None:
            marks.select("ticker", table.marked_by).write.parquet(batch.inside(MARKS))
        return batch

    def _commit(self, batch: Batch) -> None:
        folders.touch(self.spark, batch.inside(COMMITTED))

    def _rows(
        self,
        name: str,
        live_batches: list[Batch],
        selected: Collection[str] | None = None,
    ) -> DataFrame:
        """Read the current rows, pruning partitions by path so that Spark does not even list the others."""
        if selected is None and all(batch.kind != REWRITE for batch in live_batches):
            return self._scan(name, [batch.rows_folder for batch in live_batches])
        partitioned = [batch for batch in live_batches if batch.buckets]
        paths = []
        superseded = set()
        for batch, partitions in zip(
            partitioned, layout.list_partitions(self.spark, partitioned)
        ):
            current = (
                partitions if selected is None else partitions.intersection(selected)
            ) - superseded
            paths += (
                [batch.rows_folder]
                if current == partitions
                else map(batch.partition_folder, sorted(current))
            )
            superseded |= partitions if batch.kind == REWRITE else set()
        df = self._scan(name, paths)
        if unpartitioned_paths := [
            batch.path for batch in live_batches if not batch.buckets
        ]:
            partition = layout.partition_column(
                TABLES[name], self._buckets(live_batches)
            )
            is_current = (
                ~partition.isin(*superseded)
                if selected is None
                else partition.isin(*set(selected) - superseded)
            )
            df = df.union(self._scan(name, unpartitioned_paths).filter(is_current))
        return df

    def _rows_with_marks(self, name: str, live_batches: list[Batch]) -> DataFrame:
        """Read saved high-water marks in place of all earlier rows, unless a later rewrite may have removed some."""
        for n_newer, batch in enumerate(live_batches):
            if MARKS in batch.contents:
                return self._scan(
                    name,
                    [
                        batch.inside(MARKS),
                        *(newer.rows_folder for newer in live_batches[:n_newer]),
                    ],
                )
            if batch.kind != APPEND:
                break
        return self._rows(name, live_batches)

    def _scan(self, name: str, paths: list[str]) -> DataFrame:
        if not paths:
            # limit(0) tells the optimizer that the DataFrame is empty, so it can eliminate joins to it.
            return self.spark.createDataFrame([], TABLES[name].schema).limit(0)
        return self.spark.read.schema(TABLES[name].schema).parquet(
            *paths, recursiveFileLookup=name in MANAGED_TABLES
        )

    def _without_parquet(self, name: str) -> DataFrame:
        """Fall back to an empty managed table, a manually maintained CSV, or the table's default rows."""
        csv_path = posixpath.join(self.root, f"{name}.csv")
        if name in MANAGED_TABLES:
            return self._scan(name, [])
        if folders.exists(self.spark, csv_path):
            return (
                self.spark.read.schema(TABLES[name].schema)
                .options(**_STRICT_CSV_OPTIONS)
                .csv(csv_path)
            )
        if self.base:
            return self.base._without_parquet(name)
        if name not in DEFAULT_ROWS:
            raise FileNotFoundError(f"There is no table {name} in {self.root}.")
        return (
            create_literal_table(self.spark, name, DEFAULT_ROWS[name])
            if DEFAULT_ROWS[name]
            else self._scan(name, [])
        )

    def _partition(self, name: str) -> Column:
        return layout.partition_column(TABLES[name], self._buckets(self._live(name)))

    def _buckets(self, live_batches: list[Batch]) -> int:
        """Return the table's bucket count, which stays fixed until the table is replaced."""
        return next(
            (batch.buckets for batch in live_batches if batch.buckets),
            layout.choose_bucket_count(self.spark),
        )

    def _batches(self, name: str) -> list[Batch]:
        return layout.list_batches(self.spark, posixpath.join(self.root, name))

    def _live(self, name: str) -> list[Batch]:
        """List the live committed batches, newest first, followed by any supplied data not yet replaced."""
        live_batches = []
        for batch in reversed(self._batches(name)):
            if COMMITTED in batch.contents:
                live_batches.append(batch)
                if batch.kind == REPLACE:
                    return live_batches
        external_path = posixpath.join(self.root, f"{name}.parquet")
        if folders.exists(self.spark, external_path):
            live_batches.append(Batch(external_path))
        return live_batches + (self.base._live(name) if self.base else [])
