"""CIK formatting and ticker filtering."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lpad, when

CIK_DIGITS = 10


def padded_cik(cik: Column) -> Column:
    """Left-pad the CIK with zeros. Longer values are not truncated, and nulls are preserved."""
    digits = cik.cast("string")
    return when(length(digits) < CIK_DIGITS, lpad(digits, CIK_DIGITS, "0")).otherwise(
        digits
    )


def filter_by_tickers(df: DataFrame, tickers: Sequence[str] | None) -> DataFrame:
    """Filter to ``tickers`` with a predicate that is pushed down to the scan. ``None`` keeps all rows."""
    return df if tickers is None else df.filter(col("ticker").isin(*tickers))
