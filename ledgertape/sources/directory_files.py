"""Read and write the ticker directory as JSON files.

Each file holds a single object: ``{"0": {"cik_str": 42, "ticker": ..., "title": ...}, ...}``.
"""

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    from_json,
    lit,
    map_from_entries,
    pmod,
    sort_array,
    struct,
    to_json,
    xxhash64,
)

# Each file is parsed in full by a single task, so a large directory is split across multiple files.
ENTRIES_PER_FILE = 20_000

_SCHEMA = "MAP<STRING, STRUCT<cik_str: BIGINT, ticker: STRING, title: STRING>>"


def write_directory_files(
    directory_df: DataFrame, folder: str, entries_per_file: int = ENTRIES_PER_FILE
) -> None:
    """Write the ticker directory to a new folder. Entries are keyed and sorted by entry number within each file."""
    n_files = max(1, math.ceil(directory_df.count() / entries_per_file))
    map_entry = struct("entry_no", struct("cik_str", "ticker", "title"))
    json_df = directory_df.groupBy(pmod(xxhash64("entry_no"), lit(n_files))).agg(
        to_json(
            map_from_entries(sort_array(collect_list(map_entry))),
            {"ignoreNullFields": "false"},
        ).alias("text")
    )
    json_df.select("text").write.option("maxRecordsPerFile", 1).text(folder)


def read_directory_files(spark: SparkSession, path: str) -> DataFrame:
    """Read the files at ``path`` into the ``ticker_directory`` schema, with one row per entry.

    A malformed file fails the read, because skipping it would report all of its tickers as unknown.
    """
    entry_map = from_json("value", _SCHEMA, {"mode": "FAILFAST"})
    entries_df = spark.read.text(path, wholetext=True).select(
        explode(entry_map).alias("name", "entry")
    )
    return entries_df.select(col("name").cast("bigint").alias("entry_no"), "entry.*")
