"""Map tickers to filers (CIKs) using the regulator's ticker directory."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, min_by, upper

from ledgertape.functions.identifiers import padded_cik
from ledgertape.scaling.components import connected_components
from ledgertape.scaling.skew import detect_hot_keys, join_by_ticker, salted_join
from ledgertape.sources.folders import materialize


def get_first_entries(directory: DataFrame) -> DataFrame:
    """Return the ``cik`` of the first directory entry for each ``symbol``."""
    return directory.groupBy(col("ticker").alias("symbol")).agg(
        min_by("cik_str", "entry_no").alias("cik")
    )


def resolve_filers(tickers: DataFrame, directory: DataFrame) -> DataFrame:
    """Return ``(ticker, cik)`` for each distinct ticker, with a null ``cik`` if it is not in the directory.

    Tickers are uppercased for the lookup but keep their original case. Duplicate entries resolve to the first one.
    """
    return (
        tickers.select("ticker")
        .distinct()
        .join(get_first_entries(directory), upper("ticker") == col("symbol"), "left")
        .select("ticker", "cik")
    )


def resolve_cik(tickers: DataFrame, directory: DataFrame) -> DataFrame:
    """Resolve each ticker to the zero-padded CIK used in document names."""
    return resolve_filers(tickers, directory).withColumn("cik", padded_cik(col("cik")))


def join_to_tickers(
    filer_rows: DataFrame, tickers: DataFrame, directory: DataFrame, how: str = "inner"
) -> DataFrame:
    """Join filer rows to tickers on CIK, one copy per share class. ``how="left"`` keeps unmatched tickers."""
    filers = resolve_filers(tickers, directory)
    return salted_join(
        filers, filer_rows, ["cik"], how, left_hot=detect_hot_keys(directory, "cik_str")
    )


def join_to_symbols(filer_rows: DataFrame, directory: DataFrame) -> DataFrame:
    """Join filer rows to each directory ``symbol`` on CIK, for a downstream join with uppercased tickers."""
    return salted_join(
        get_first_entries(directory),
        filer_rows,
        ["cik"],
        left_hot=detect_hot_keys(directory, "cik_str"),
    )


def directory_entries(directory: DataFrame) -> DataFrame:
    """Return all entries with zero-padded CIKs. ``is_first`` flags the entry that its ticker resolves to."""
    first_entries = (
        directory.groupBy("ticker")
        .agg(F.min("entry_no").alias("first_entry_no"))
        .drop("ticker")
    )
    return directory.join(
        first_entries, col("entry_no") == col("first_entry_no"), "left"
    ).select(
        "entry_no",
        "ticker",
        "title",
        padded_cik(col("cik_str")).alias("cik"),
        col("first_entry_no").isNotNull().alias("is_first"),
    )


def issuer_groups(directory: DataFrame) -> DataFrame:
    """Group tickers into connected components, linked by shared filers or reused symbols.

    Only symbols used by multiple filers link distinct nodes, so the iterative search processes few of the entries.
    """
    entries = directory.select("ticker", "cik_str")
    min_ciks = entries.groupBy("ticker").agg(F.min("cik_str").alias("node"))
    edges = join_by_ticker(entries, min_ciks).select(
        col("cik_str").alias("a"), col("node").alias("b")
    )
    components = connected_components(edges)

    filers = entries.select(col("cik_str").alias("node")).distinct()
    members = min_ciks.unionByName(filers, allowMissingColumns=True)
    members = materialize(
        salted_join(
            members,
            components,
            ["node"],
            "left",
            left_hot=detect_hot_keys(entries, "cik_str"),
        ).select(coalesce("root", "node").alias("group_cik"), "ticker")
    )
    group_sizes = members.groupBy("group_cik").agg(
        count("ticker").alias("n_tickers"),
        count_if(col("ticker").isNull()).alias("n_filers"),
    )
    tickers = members.filter(col("ticker").isNotNull())
    return salted_join(
        tickers,
        group_sizes,
        ["group_cik"],
        left_hot=detect_hot_keys(tickers, "group_cik"),
    ).select("ticker", "group_cik", "n_tickers", "n_filers")
