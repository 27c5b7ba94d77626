"""Filing documents as one file per filer, named like ``CIK0000000042.json``.

The filer is taken from the file's name and never from its content, so a broken file still has an owner.

Spark can neither name the files it writes nor see empty ones, so Python tasks do these two things through Arrow's
file systems. The task functions are closures, which spares the executors from having this package installed.
"""

from collections.abc import Iterator

import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, regexp_extract
from pyspark.sql.streaming import DataStreamReader

from ledgertape.functions.identifiers import padded_cik
from ledgertape.sources.folders import qualify_uri

NUM_SUBFOLDERS = 100

_FILE_NAME_PATTERN = r"/CIK([0-9]+)\.json\z"
_BINARY_FILE_SCHEMA = (
    "path STRING, modificationTime TIMESTAMP, length BIGINT, content BINARY"
)
_FILES_PER_BATCH = 64


def write_fact_files(
    documents_df: DataFrame, folder: str, n_subfolders: int = NUM_SUBFOLDERS
) -> None:
    """Write each document body verbatim, bucketed into subfolders by CIK. A null body produces an empty file.

    Each file is written to a hidden temporary path and then renamed, so a failed or retried task never exposes a
    partial file.
    """
    uri = qualify_uri(documents_df.sparkSession, folder)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        attempt_id = TaskContext.get().taskAttemptId()
        for batch in batches:
            for subfolder in batch["subfolder"].unique():
                file_system.create_dir(f"{root}/{subfolder}")
            for subfolder, name, content in zip(*batch.columns):
                temp_path = f"{root}/{subfolder}/.{name}.{attempt_id}"
                with file_system.open_output_stream(
                    temp_path, compression=None
                ) as stream:
                    stream.write(content.as_buffer())
                file_system.move(temp_path, f"{root}/{subfolder}/{name}")
            yield batch.select(["name"])

    file_system, root = fs.FileSystem.from_uri(uri)
    file_system.create_dir(root)
    files_df = documents_df.select(
        (col("cik") % n_subfolders).alias("subfolder"),
        concat(lit("CIK"), padded_cik(col("cik")), lit(".json")).alias("name"),
        coalesce("body", lit("")).cast("binary").alias("content"),
    )
    files_df.mapInArrow(write_partition, "name STRING").write.format("noop").mode(
        "append"
    ).save()


def read_fact_files(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively read the document files in ``folder`` as ``(cik, body)``, including empty and malformed ones."""
    uri = qualify_uri(spark, folder)

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, _ = fs.FileSystem.from_uri(uri)

        def read_bytes(path: str) -> bytes:
            with file_system.open_input_stream(path, compression=None) as stream:
                return stream.read()

        for batch in batches:
            for file_batch in pa.table(batch).to_batches(_FILES_PER_BATCH):
                yield pa.record_batch(
                    {
                        "cik": file_batch["cik"],
                        "body": list(map(read_bytes, file_batch["path"].to_pylist())),
                    }
                )

    files_df = list_fact_files(spark, folder).repartition(
        spark.sparkContext.defaultParallelism, "cik"
    )
    return files_df.mapInArrow(read_partition, "cik BIGINT, body BINARY").withColumn(
        "body", col("body").cast("string")
    )


def list_fact_files(spark: SparkSession, folder: str) -> DataFrame:
    """Return ``(cik, path)`` for every document file.

    A single task lists the top level, then the subfolders are listed in parallel.
    """
    uri = qualify_uri(spark, folder)

    def list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        file_system, root = fs.FileSystem.from_uri(uri)
        for batch in batches:
            for row in batch.to_pylist():
                entries = [row]
                if row["is_folder"]:
                    selector = fs.FileSelector(
                        row["path"] or root, recursive=bool(row["path"])
                    )
                    listing = file_system.get_file_info(selector)
                    entries = [
                        {"path": info.path, "is_folder": not info.is_file}
                        for info in listing
                    ]
                yield pa.RecordBatch.from_pylist(entries, batch.schema)

    schema = "path STRING, is_folder BOOLEAN"
    root_df = spark.range(1, numPartitions=1).select(
        lit("").alias("path"), lit(True).alias("is_folder")
    )
    children_df = root_df.mapInArrow(list_folders, schema).repartition(
        spark.sparkContext.defaultParallelism, "path"
    )
    return _with_cik(
        children_df.mapInArrow(list_folders, schema).filter(~col("is_folder"))
    ).select("cik", "path")


def load_fact_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Load non-empty document files using Spark's built-in ``binaryFile`` source, as required for streaming."""
    reader = reader.format("binaryFile").schema(_BINARY_FILE_SCHEMA)
    files_df = reader.options(
        pathGlobFilter="CIK*.json", recursiveFileLookup=True
    ).load(folder)
    return _with_cik(files_df).select(
        "cik", col("content").cast("string").alias("body")
    )


def _with_cik(files_df: DataFrame) -> DataFrame:
    cik = regexp_extract("path", _FILE_NAME_PATTERN, 1).try_cast("bigint")
    return files_df.withColumn("cik", cik).filter(col("cik").isNotNull())
