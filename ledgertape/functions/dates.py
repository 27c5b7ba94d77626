"""Date parsing and date ranges."""

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import when

_ISO_DATE_PATTERN = r"\A(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}\z"


def strict_date(text: Column) -> Column:
    """Parse ``text`` as yyyy-MM-dd, or return null if invalid. A plain cast also accepts "2020" or "2020-1-1 x"."""
    return when(text.rlike(_ISO_DATE_PATTERN), text.try_cast("date"))


def in_load_range(date_col: Column, start: Column | date, end: Column | date) -> Column:
    """Check whether ``date_col`` is in ``[start, end)``. The end is exclusive because that day's bar is incomplete."""
    return (date_col >= start) & (date_col < end)
