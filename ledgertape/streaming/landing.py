"""A landing folder for incoming files and the checkpoint that tracks a stream's progress through it."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.streaming import DataStreamReader, StreamingQuery

from ledgertape.sources.fact_files import load_fact_files
from ledgertape.sources.folders import scratch_scope
from ledgertape.sources.price_files import load_price_files
from ledgertape.sources.schemas import TABLES

_PROVIDER_READERS = {"price_feed": load_price_files, "fact_documents": load_fact_files}


@dataclass(frozen=True)
class LandingZone:
    """A streaming file source. ``checkpoint`` tracks the processed files; each stream needs its own.

    Without a trigger ``interval`` such as "5 minutes", a stream processes the available files and stops, which suits
    a scheduler. ``files_per_batch`` limits the micro-batch size. Files are Parquet, or CSV bars and JSON documents if
    ``provider_files`` is set. Each file must land atomically at a unique path, because processed paths are not reread.
    """

    folder: str
    checkpoint: str
    interval: str | None = None
    files_per_batch: int | None = None
    provider_files: bool = False

    def read(self, spark: SparkSession, table: str) -> DataFrame:
        """Read the landed files, regardless of their age, as a stream with the schema of ``table``."""
        reader = spark.readStream.option("maxFileAge", "36500d")
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        return self._load(reader, table)

    def read_all(self, spark: SparkSession, table: str) -> DataFrame:
        """Read all landed files, including those already processed, as a static DataFrame."""
        return self._load(spark.read, table)

    def start(
        self,
        stream: DataFrame,
        handler: Callable[[DataFrame], object],
        mode: str = "append",
    ) -> StreamingQuery:
        """Run ``handler`` on each micro-batch of ``stream``, deleting the batch's scratch folders afterwards."""

        def handle_batch(batch_df: DataFrame, _: int) -> None:
            with scratch_scope():
                handler(batch_df)

        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return (
            stream.writeStream.outputMode(mode)
            .foreachBatch(handle_batch)
            .option("checkpointLocation", self.checkpoint)
            .trigger(**trigger)
            .start()
        )

    def _load(
        self, reader: DataFrameReader | DataStreamReader, table: str
    ) -> DataFrame:
        if self.provider_files:
            return _PROVIDER_READERS[table](reader, self.folder)
        return reader.schema(TABLES[table].schema).parquet(self.folder)
