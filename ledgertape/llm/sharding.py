"""Shards of near-equal bytes along a Hilbert curve, so that a filter on any metadata column can skip most files.

Each dimension is quantised into cells of equal row counts. The curve runs through the cells, documents are sorted by
their place on it, and the order is cut into runs. Only built-in functions are used, and texts are shuffled only when
the shards are written.

Equal texts form a group, which goes where its first member lies. A group stays in one shard unless a cut falls
inside it and it is too large to move: over twice the largest document and over ``GROUP_SLACK`` of a shard. Null
metadata is in the first cell, and a null text has the size of an empty one. Ties go by ``doc_id``, nulls first.
Repeated rows each get a slot. With fewer groups than shards, some shards are empty.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    expr,
    floor,
    lit,
    octet_length,
    posexplode,
    struct,
    when,
    xxhash64,
)

from ledgertape.llm.rows import (
    array_literal,
    content_key,
    salted_left_join,
    with_row_id,
    select_rows_by_key,
    search_sorted,
    text_or_empty,
    unique_column_name,
    with_running_total,
)
from ledgertape.sources.folders import materialize

DIMENSIONS = ("source", "lang", "n_chars")
CELL_BITS = 10
GROUP_SLACK = 0.02


def assign_shards(
    docs: DataFrame,
    n_shards: int,
    dimensions: Sequence[str] = DIMENSIONS,
    bits: int = CELL_BITS,
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Each row's ``doc_id``, ``size`` (UTF-8 bytes plus 1), ``shard``, ``slot`` (gapless from 0) and ``curve_index``.

    ``dimensions`` are columns of strings, numbers or dates, each cut into ``2 ** bits`` cells. ``carry`` holds named
    expressions over ``docs`` to return as well; keep them narrow, as they pass through every sort.
    """
    if n_shards < 1 or not 1 <= bits <= 16 or not 0 < bits * len(dimensions) < 64:
        raise ValueError(
            "There must be a shard, and at most 16 bits to a dimension and 63 in all."
        )
    axes = [f"axis_{number}" for number in range(len(dimensions))]
    rows = with_row_id(
        docs.select(
            struct("doc_id", *carry).alias("carried"),
            (octet_length(text_or_empty()).cast("long") + 1).alias("size"),
            xxhash64(text_or_empty()).alias("group"),
            *(col(name).alias(axis) for name, axis in zip(dimensions, axes)),
        )
    )
    n_rows, total, largest = (
        value or 1
        for value in rows.agg(count("*"), F.sum("size"), F.max("size")).first()
    )
    placed = materialize(
        with_hilbert_index(_quantise_axes(rows, axes, bits, n_rows), axes, bits).drop(
            *axes
        )
    )
    movable = max(2 * largest, int(GROUP_SLACK * total / n_shards))
    sharded = materialize(
        _split_into_shards(placed, n_shards, total, movable).withColumn("one", lit(1))
    )
    slotted = with_running_total(
        sharded, ["shard"], ["curve_index", "carried", "group", "row_no"], "one"
    )
    slot = (col("through") - 1).alias("slot")
    return slotted.select("carried.*", "size", "shard", slot, "curve_index")


def shard_documents(
    docs: DataFrame, n_shards: int, dimensions: Sequence[str] = DIMENSIONS
) -> DataFrame:
    """``docs`` with their ``shard`` and ``slot``, which replace any columns of those names."""
    places = assign_shards(
        docs, n_shards, dimensions, carry=[content_key().alias("row_key")]
    )
    return select_rows_by_key(docs, places.select("row_key", "shard", "slot"))


def write_shards(sharded: DataFrame, path: str, rows_per_file: int = 100_000) -> None:
    """Write the result of ``shard_documents`` to a new folder: a subfolder per shard and a file per run of slots.

    A run covers a small box of the dimensions, so readers skip files by Parquet's own minima and maxima.
    """
    run = unique_column_name(sharded, "run")
    (
        sharded.withColumn(run, floor(col("slot") / rows_per_file))
        .repartition("shard", run)
        .sortWithinPartitions("shard", run, "slot")
        .write.partitionBy("shard", run)
        .parquet(path)
    )


def with_hilbert_index(cells: DataFrame, axes: Sequence[str], bits: int) -> DataFrame:
    """Add ``curve_index``, using up the coordinates ``axes`` (Skilling, "Programming the Hilbert Curve", 2004).

    From the coarsest level down, each axis either mirrors the first or trades its finer bits with it. The bits,
    interleaved, are then the Gray code of the index. Each step is its own projection, so expressions stay small.
    """
    first = axes[0]
    for level in reversed(range(1, bits)):
        finer = 2**level - 1
        for axis in axes:
            is_set = f"getbit({axis}, {level}) = 1"
            traded = f"({first} ^ {axis}) & {finer}"
            turned = {axis: f"{axis} ^ if({is_set}, 0, {traded})"}
            turned[first] = f"{first} ^ if({is_set}, {finer}, {traded})"
            cells = cells.withColumns(
                {name: expr(value) for name, value in turned.items()}
            )
    interleaved = " | ".join(
        f"shiftleft(bigint(getbit({axis}, {level})), {level * len(axes) + place})"
        for level in range(bits)
        for place, axis in enumerate(reversed(axes))
    )
    cells = cells.withColumn("curve_index", expr(interleaved))
    for power in range(6):
        cells = cells.withColumn(
            "curve_index", expr(f"curve_index ^ shiftright(curve_index, {2**power})")
        )
    return cells


def _quantise_axes(
    rows: DataFrame, axes: Sequence[str], bits: int, n_rows: int
) -> DataFrame:
    """Replace each axis by its cell: the exact share of rows with a lesser value, in ``2 ** bits`` steps.

    All axes are counted in one job. Only the least value of each cell is collected.
    """
    values = array(
        *(
            struct(
                *(when(lit(other == axis), col(other)).alias(other) for other in axes)
            )
            for axis in axes
        )
    )
    counts = (
        rows.select(posexplode(values).alias("axis", "value"))
        .groupBy("axis", "value")
        .count()
    )
    lesser = with_running_total(counts, ["axis"], ["value"], "count")
    cell = expr(f"int((through - count) * {2**bits} div {n_rows})").alias("cell")
    starts = sorted(
        lesser.groupBy("axis", cell).agg(F.min("value").alias("least")).collect()
    )

    def cell_of(number: int, axis: str) -> Column:
        own = [
            (start.least[axis], start.cell)
            for start in starts
            if start.axis == number and start.cell > 0
        ]
        bounds = array_literal([least for least, _ in own], rows.schema[axis].dataType)
        cells = array_literal(
            [0, *(cell for _, cell in own)], lesser.schema["axis"].dataType
        )
        return cells[search_sorted(col(axis), bounds, len(own))]

    return rows.withColumns(
        {axis: cell_of(number, axis) for number, axis in enumerate(axes)}
    )


def _split_into_shards(
    placed: DataFrame, n_shards: int, total: int, movable: int
) -> DataFrame:
    """Add ``shard``: the one in which the middle byte of the row's group falls, or of the row if that is too large."""
    groups = placed.groupBy("group").agg(
        F.min(struct("carried", "curve_index", "row_no")).alias("first"),
        F.sum("size").alias("group_size"),
    )
    groups = groups.select(
        "group",
        "group_size",
        col("first.curve_index").alias("group_index"),
        col("first.row_no").alias("first_no"),
    )
    is_whole = col("group_size") <= movable
    unit = when(is_whole, col("group_size")).otherwise(col("size"))
    # The first row of a whole group carries all its bytes, so that every member ends where the group does.
    weight = when(is_whole & (col("row_no") != col("first_no")), 0).otherwise(unit)
    weighted = salted_left_join(placed, groups, "group").select(
        *placed.columns, "group_index", unit.alias("unit"), weight.alias("weight")
    )
    ordered = with_running_total(
        weighted,
        [],
        ["group_index", "group", "carried", "curve_index", "row_no"],
        "weight",
    )
    shard = expr(
        f"int(cast(2 * through - unit as decimal(20)) * {n_shards} div {2 * total})"
    )
    return ordered.select(*placed.columns, shard.alias("shard"))
