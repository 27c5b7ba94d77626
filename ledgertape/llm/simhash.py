"""Near-duplicate clustering with SimHash (Charikar, 2002), bucketing fingerprints by anchor to find candidate pairs.

Texts are lowercased (ASCII only) and split on ASCII whitespace. A text shorter than the shingle size forms a single
shingle. A null text or one with no words has fingerprint zero and is clustered like any other. Tied bit votes resolve
to 0. Fingerprints are deduplicated before comparison, so exact duplicates add no comparisons.
"""

from collections.abc import Iterator
from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    explode,
    greatest,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from ledgertape.llm import covering
from ledgertape.llm.batches import map_rows, text_bytes
from ledgertape.llm.rows import (
    content_key,
    salted_left_join,
    with_row_id,
    select_rows_by_key,
)
from ledgertape.scaling.components import connected_components
from ledgertape.scaling.skew import ensure_min_parallelism, get_shuffle_partitions
from ledgertape.sources.folders import materialize

SHINGLE_WORDS, MAX_DISTANCE, HASH_SEED = 4, 4, 42
# Approximate maximum number of fingerprints on each side of a comparison tile.
TILE_ROWS = 1024

_SHINGLES_AT_ONCE, _PAIRS_AT_ONCE = 2**15, 2**20


def simhash(column: str = "text", shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the SimHash fingerprint of a text column as a signed 64-bit integer."""
    return map_rows(
        lambda: partial(_compute_fingerprint, shingle_words=shingle_words),
        "long",
        text_bytes(column),
    )


def near_duplicate_classes(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    The minimum ignores nulls, so ``component_id`` is null only if every id in the component is null.
    """
    df = with_row_id(
        ensure_min_parallelism(docs).select(
            "doc_id", simhash("text", shingle_words).alias("fingerprint")
        )
    )
    clustered = materialize(_with_component_roots(df, max_distance))
    component_ids = clustered.groupBy("root").agg(F.min("doc_id").alias("component_id"))
    return salted_left_join(clustered, component_ids, "root").select(
        "doc_id", "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one full row per cluster: the lowest ``doc_id``, nulls last, with ties broken by content hash."""
    fingerprint = simhash("text", shingle_words).alias("fingerprint")
    df = with_row_id(
        ensure_min_parallelism(docs).select(
            "doc_id", content_key().alias("row_key"), fingerprint
        )
    )
    first_key = F.min(struct(col("doc_id").isNull(), "doc_id", "row_key"))["row_key"]
    representatives = (
        _with_component_roots(df, max_distance)
        .groupBy("root")
        .agg(first_key.alias("row_key"))
    )
    return select_rows_by_key(docs, representatives.select("row_key"))


def link_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    n_blocks: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges ``(a, b)`` that connect distinct ``fingerprint`` values into near-duplicate clusters.

    The edges give the same connected components as all pairs within Hamming distance ``max_distance``. At each
    anchor, the fingerprints it owns (``is_home``) are compared with all those replicated to it. Hot anchors are split
    into tiles across tasks. Each task emits only a spanning forest of its matches, never the full set of pairs.
    """
    if n_blocks:
        blocks = covering.split_into_blocks(max_distance, n_blocks)
    else:
        blocks = covering.choose_optimal_blocks(max_distance, fingerprints.count())
    tile_keys = ["block", "anchor", "tile"]
    tiles = (
        _assign_tiles(covering.replicate_to_anchors(fingerprints, blocks), tile_rows)
        .repartition(get_shuffle_partitions(fingerprints.sparkSession), *tile_keys)
        .groupBy(*tile_keys)
        .agg(collect_list("host").alias("hosts"), collect_list("guest").alias("guests"))
        .filter((size("hosts") > 0) & (size("guests") > 0))
    )
    return tiles.select("hosts", "guests").mapInArrow(
        partial(_compare_tiles, max_distance=max_distance), "a long, b long"
    )


def _with_component_roots(df: DataFrame, max_distance: int) -> DataFrame:
    """Add ``root``, the minimum fingerprint in each row's connected component."""
    edges = link_fingerprints(
        materialize(df.select("fingerprint").distinct()), max_distance
    )
    roots = connected_components(edges).withColumnRenamed("node", "fingerprint")
    return salted_left_join(df, roots, "fingerprint").withColumn(
        "root", coalesce("root", "fingerprint")
    )


def _assign_tiles(replicas: DataFrame, tile_rows: int) -> DataFrame:
    """Split each anchor's comparisons into a grid of tiles.

    Every replica goes to the right side (``guest``) of the tiles in one grid column. Replicas with ``is_home`` set
    also go to the left side (``host``) of the tiles in one grid row.
    """
    hot_anchors = materialize(
        replicas.groupBy("block", "anchor")
        .agg(
            ceil(count_if("is_home") / tile_rows).alias("high"),
            ceil(count("*") / tile_rows).alias("wide"),
        )
        .filter(col("wide") > 1)
    )
    height, width = (greatest(dim, lit(1)) for dim in ("high", "wide"))
    row, column = (pmod(xxhash64("fingerprint"), dim) for dim in (height, width))
    row_tiles = sequence(row * width, (row + 1) * width - 1)
    column_tiles = sequence(column, height * width - 1, width)
    side_flags = when(col("is_home"), lit([False, True])).otherwise(lit([False]))
    return (
        replicas.join(hot_anchors, ["block", "anchor"], "left")
        .withColumn("is_host", explode(side_flags))
        .select(
            "block",
            "anchor",
            explode(when(col("is_host"), row_tiles).otherwise(column_tiles)).alias(
                "tile"
            ),
            when(col("is_host"), col("fingerprint")).alias("host"),
            when(~col("is_host"), col("fingerprint")).alias("guest"),
        )
    )


def _compare_tiles(
    batches: Iterator[pa.RecordBatch], max_distance: int
) -> Iterator[pa.RecordBatch]:
    """Compare each tile's ``hosts`` with its ``guests``, vectorised across the batch in bounded chunks of pairs."""
    for batch in batches:
        left, right = (
            batch["hosts"].flatten().to_numpy(),
            batch["guests"].values.to_numpy(),
        )
        left_tile_ids = batch["hosts"].value_parent_indices().to_numpy()
        offsets = batch["guests"].offsets.to_numpy()
        right_starts, right_counts = offsets[left_tile_ids], np.diff(offsets)[
            left_tile_ids
        ].astype(np.int64)
        splits = np.flatnonzero(np.diff(right_counts.cumsum() // _PAIRS_AT_ONCE)) + 1
        forest = np.empty((2, 0), np.int64)
        for left_chunk, starts, counts in zip(
            *(np.split(values, splits) for values in (left, right_starts, right_counts))
        ):
            right_indices = np.arange(counts.sum()) + np.repeat(
                starts - (counts.cumsum() - counts), counts
            )
            pairs = np.stack([np.repeat(left_chunk, counts), right[right_indices]])
            is_match = (
                np.bitwise_count((pairs[0] ^ pairs[1]).view(np.uint64)) <= max_distance
            )
            forest = _link_to_roots(np.hstack([forest, pairs[:, is_match]]))
        yield pa.record_batch(list(np.ascontiguousarray(forest)), ["a", "b"])


def _link_to_roots(edges: np.ndarray) -> np.ndarray:
    """Link each non-root node to the minimum node of its component, using union-find with path compression."""
    nodes, endpoints = np.unique(edges, return_inverse=True)
    endpoints = endpoints.reshape(edges.shape)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots = grandparents
        endpoints = roots[endpoints]
    return np.stack([nodes, nodes[roots]])[:, nodes != nodes[roots]]


def _compute_fingerprint(text: bytes, shingle_words: int) -> int:
    words = text.lower().split()
    shingles = zip(
        *(islice(words, start, None) for start in range(min(shingle_words, len(words))))
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(covering.FINGERPRINT_BITS, np.int64)
    n_shingles = 0
    while len(chunk := np.fromiter(islice(hashes, _SHINGLES_AT_ONCE), "<u8")):
        bit_counts += (
            np.unpackbits(chunk.view(np.uint8))
            .reshape(-1, covering.FINGERPRINT_BITS)
            .sum(axis=0, dtype=np.uint16)
        )
        n_shingles += len(chunk)
    return int.from_bytes(
        np.packbits(2 * bit_counts > n_shingles), "little", signed=True
    )
