"""Tests for Hilbert curve indexing, shard balance and file-level data skipping."""

import random
import zlib
from collections import defaultdict
from itertools import pairwise, product

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import array, lit

from ledgertape.llm import queries, sharding
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    DOCUMENTS_SCHEMA,
    EDGE_CASE_ROWS,
    make_document,
    generate_text,
    read_table_rows,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    make_df,
    sort_rows,
    collect_rows,
    settings,
)


def get_validated_shard_sizes(assignments) -> list[int]:
    """Return each shard's total size, asserting that its slots are contiguous from 0 and in Hilbert order."""
    shards = defaultdict(list)
    for row in sorted(assignments, key=lambda row: row.slot):
        shards[row.shard].append(row)
    for rows in shards.values():
        assert [row.slot for row in rows] == list(range(len(rows)))
        assert all(
            prev.curve_index <= curr.curve_index for prev, curr in pairwise(rows)
        )
    return [sum(row.size for row in shards[shard]) for shard in range(max(shards) + 1)]


@pytest.mark.parametrize(("n_axes", "bits"), [(1, 4), (2, 4), (3, 3), (4, 2)])
def test_hilbert_curve_visits_every_cell_in_unit_steps(spark, n_axes, bits):
    axes = list("abcd"[:n_axes])
    cells = make_df(
        spark,
        ", ".join(f"{axis} INT" for axis in axes),
        product(range(2**bits), repeat=n_axes),
    )
    indexed_df = sharding.with_hilbert_index(
        cells.withColumn("cell", array(*axes)), axes, bits
    )
    traversal = collect_rows(indexed_df, "curve_index", "cell")
    assert [index for index, _ in traversal] == list(range(2 ** (bits * n_axes)))
    assert all(
        sum(abs(a - b) for a, b in zip(prev, curr)) == 1
        for (_, prev), (_, curr) in pairwise(traversal)
    )


def test_query_balances_bytes_and_colocates_identical_texts(spark, sample_dir):
    assignments = queries.hilbert_shards(spark, sample_dir).collect()
    texts = {
        doc_id: text.encode()
        for doc_id, text, *_ in read_table_rows(sample_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text), "bytes")
        for doc_id, text in texts.items()
    ]
    assert sorted(row[:4] for row in assignments) == sorted(expected)
    sizes = get_validated_shard_sizes(assignments)
    assert sizes == pytest.approx(
        [sum(sizes) / 8] * 8, abs=max(row.size for row in assignments)
    )
    assert len({(texts[row.doc_id], row.shard) for row in assignments}) == len(
        set(texts.values())
    )


def test_shards_are_balanced_and_deterministic_with_many_duplicates(spark):
    rows = [
        make_document(n, generate_text(n % 3 and n, 20), source=f"s{n % 5}")
        for n in range(600)
    ]
    with settings(spark, LARGE_SCALE_SETTINGS):
        assignments = sharding.assign_shards(
            make_df(spark, DOCUMENTS_SCHEMA, rows), 8
        ).collect()
    sizes = get_validated_shard_sizes(assignments)
    assert sizes == pytest.approx([sum(sizes) / 8] * 8, rel=0.02)
    assert sorted(assignments) == collect_rows(
        sharding.assign_shards(
            make_df(spark, DOCUMENTS_SCHEMA, rows[::-1]).repartition(3), 8
        )
    )


def test_filter_on_any_dimension_skips_most_files(spark, tmp_path):
    rng = random.Random(0)
    cells = [[rng.randrange(99) for _ in range(3)] for _ in range(4_000)]
    rows = [
        (n, f"text {n}", f"l{lang:02}", f"s{source:02}", size)
        for n, (lang, source, size) in enumerate(cells)
    ]
    sharding.write_shards(
        sharding.shard_documents(make_df(spark, DOCUMENTS_SCHEMA, rows), 4),
        str(tmp_path / "out"),
        64,
    )
    files = [
        pq.ParquetFile(path).read().to_pydict() for path in tmp_path.rglob("part-*")
    ]
    assert sorted(doc_id for file in files for doc_id in file["doc_id"]) == list(
        range(4_000)
    )
    for dimension, value in (("lang", "l37"), ("source", "s60"), ("n_chars", 12)):
        assert (
            sum(min(file[dimension]) <= value <= max(file[dimension]) for file in files)
            < len(files) / 2
        )


def test_edge_case_rows_are_preserved_and_assigned_unique_slots(odd_docs):
    sharded_rows = collect_rows(
        sharding.shard_documents(odd_docs.withColumn("shard", lit("old")), 3)
    )
    assert sort_rows(row[:-2] for row in sharded_rows) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in EDGE_CASE_ROWS
    )
    shard_slots = {row[-2:] for row in sharded_rows}
    assert len(shard_slots) == len(EDGE_CASE_ROWS) and all(
        slot == 0 or (shard, slot - 1) in shard_slots for shard, slot in shard_slots
    )


def test_handles_empty_input_and_rejects_zero_shards(no_docs):
    assert sharding.assign_shards(no_docs, 8).isEmpty()
    with pytest.raises(ValueError, match="shard"):
        sharding.assign_shards(no_docs, 0)
