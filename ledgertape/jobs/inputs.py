"""Input sources for load jobs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from ledgertape.sources.directory_files import read_directory_files
from ledgertape.sources.fact_files import list_fact_files, load_fact_files
from ledgertape.sources.price_files import read_price_files
from ledgertape.sources.store import Store


@dataclass(frozen=True)
class Sources:
    """Job inputs, read from the tables in ``landed`` or from raw provider files when a path is configured.

    Sources are resolved lazily, so a price backfill can run without any filings.
    """

    landed: Store
    price_files: str | None = None
    fact_files: str | None = None
    directory_files: str | None = None

    def price_feed(self) -> DataFrame:
        if self.price_files:
            return read_price_files(self.landed.spark, self.price_files)
        return self.landed.read("price_feed")

    def price_landings(self, skip: Collection[int] = ()) -> DataFrame:
        """Return the price feed with ``landing``, a hash of each source file's path, size and modification time.

        Files whose hash is in ``skip`` are pruned from Spark's file listing and never opened.
        """
        file_hash_expr = "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time)"
        feed = self.price_feed()
        if skip:
            feed = feed.filter(
                f"{file_hash_expr} NOT IN ({', '.join(f'{file_hash:d}L' for file_hash in skip)})"
            )
        return feed.withColumn("landing", expr(file_hash_expr))

    def filers_with_documents(self) -> DataFrame:
        """Return the ``cik`` of every document, including unreadable ones, without reading document bodies."""
        documents = (
            list_fact_files(self.landed.spark, self.fact_files)
            if self.fact_files
            else self.documents()
        )
        return documents.select("cik")

    def documents(self) -> DataFrame:
        if self.fact_files:
            return load_fact_files(self.landed.spark.read, self.fact_files)
        return self.landed.read("fact_documents")

    def directory(self) -> DataFrame:
        if self.directory_files:
            return read_directory_files(self.landed.spark, self.directory_files)
        return self.landed.read("ticker_directory")

    def watchlist(self) -> DataFrame:
        return self.landed.read("watchlist")

    def tag_map(self) -> DataFrame:
        return self.landed.read("tag_map")

    def filings(self) -> tuple[DataFrame, ...]:
        """Return the inputs for building financials, in the argument order the operators expect."""
        return self.watchlist(), self.directory(), self.documents(), self.tag_map()
