"""Helpers for processing text in Python workers as size-bounded Arrow batches."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from ledgertape.llm.rows import text_or_empty


def text_bytes(column: str = "text") -> Column:
    return text_or_empty(column).cast("binary")


def map_rows(
    make_row_fn: Callable[[], Callable], return_type: str, *columns: Column
) -> Column:
    """Apply a row function to ``columns`` in an Arrow UDF. Each task calls ``make_row_fn`` once to build the function.

    Rows are transferred in Arrow batches, but inputs are converted to Python objects only one row at a time.
    """
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    @arrow_udf(spark_type)
    def apply_row_fn(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        row_fn = make_row_fn()
        for batch in batches:
            yield pa.array(
                [
                    row_fn(*(value.as_py() for value in row))
                    for row in zip(*batch.flatten())
                ],
                arrow_type,
            )

    return apply_row_fn(
        struct(*(column.alias(f"_{i}") for i, column in enumerate(columns)))
    )


def slice_batches(
    batches: Iterator[pa.RecordBatch], column: str, slice_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Split batches into non-empty slices in which ``column`` exceeds ``slice_bytes`` by at most one value."""
    for batch in batches:
        sizes = pc.binary_length(batch[column]).to_numpy()
        starts = np.unique((sizes.cumsum() - sizes) // slice_bytes, return_index=True)[
            1
        ].tolist()
        for start, end in zip(starts, [*starts[1:], len(batch)]):
            yield batch.slice(start, end - start)


def segment_sums(values: np.ndarray, lengths: np.ndarray, dtype: type) -> np.ndarray:
    """Sum consecutive segments of ``values`` with the given ``lengths``. Empty segments sum to zero."""
    sums = np.zeros(len(lengths), dtype)
    is_nonempty = lengths > 0
    sums[is_nonempty] = np.add.reduceat(
        values, (lengths.cumsum() - lengths)[is_nonempty], dtype=dtype
    )
    return sums
