"""Daily bars as CSV files with the provider's header ``Date,Open,High,Low,Close,Volume,Ticker``."""

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, convert_timezone, lit, unix_micros
from pyspark.sql.streaming import DataStreamReader

from ledgertape.functions.dates import strict_date
from ledgertape.operators.prices import PROVIDER_COLUMNS, clean_prices
from ledgertape.sources.schemas import BAR_VALUES

_SCHEMA = "Date STRING, Open DOUBLE, High DOUBLE, Low DOUBLE, Close DOUBLE, Volume BIGINT, Ticker STRING"
# Use standard CSV quoting and disable trimming so that tickers round-trip unchanged.
_CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
# Quoted fields may contain line breaks, so files are not splittable and each is read by a single task.
_ROWS_PER_FILE = 1_000_000


def write_price_files(bars_df: DataFrame, folder: str) -> None:
    """Write bars to a new folder in the provider's CSV format."""
    columns = (
        col(internal_name).alias(provider_name)
        for provider_name, internal_name in PROVIDER_COLUMNS.items()
    )
    bars_df.select(*columns).write.options(
        maxRecordsPerFile=_ROWS_PER_FILE, **_CSV_OPTIONS
    ).csv(folder)


def read_price_files(spark: SparkSession, folder: str) -> DataFrame:
    """Read and clean the bars in ``folder`` into the ``price_feed`` schema. Unparseable values become null."""
    return load_price_files(spark.read, folder)


def load_price_files(
    reader: DataFrameReader | DataStreamReader, folder: str
) -> DataFrame:
    """Load and clean price files using a batch or streaming reader.

    A header that does not match the schema fails the read, so prices are never loaded into the wrong columns.

    The files have no delivery IDs, so deliveries are ordered by ``bar_id`` (the file's modification time, at the
    file system's precision) and ``file`` (its path). Bars for the same day within one file are ordered by close,
    then open, high, low and volume, with lower values treated as earlier.
    """
    raw_df = (
        reader.schema(_SCHEMA)
        .options(multiLine=True, enforceSchema=False, **_CSV_OPTIONS)
        .csv(folder)
    )
    metadata_cols = {
        "landed_at": col("_metadata.file_modification_time"),
        "file": col("_metadata.file_path"),
    }
    return clean_prices(raw_df.withColumns(metadata_cols)).select(
        unix_micros("landed_at").alias("bar_id"),
        coalesce("ticker", lit("")).alias("ticker"),
        strict_date(col("trade_date")).alias("trade_date"),
        *BAR_VALUES,
        convert_timezone(None, lit("UTC"), "landed_at").alias("fetched_at"),
        "file",
    )
