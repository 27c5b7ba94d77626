"""Tests for SimHash clustering against an all-pairs comparison, and for the covering code that replaces it."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count_if, xxhash64
from xxhash import xxh64_intdigest

from ledgertape.llm import covering, queries, simhash
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    read_table_rows,
    tokenize,
)
from tests.support import make_df, sort_rows, collect_rows


def reference_fingerprint(text: str | None) -> int:
    words = tokenize(text)
    shingles = [
        words[start : start + 4] for start in range(max(len(words) - 3, 1)) if words
    ]
    hashes = np.array(
        [xxh64_intdigest(" ".join(shingle).encode(), 42) for shingle in shingles],
        np.uint64,
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def to_signed_int64(fingerprint: int) -> int:
    return (fingerprint + 2**63) % 2**64 - 2**63


def find_close_pairs(fingerprints, max_distance: int):
    return [
        (a, b)
        for a, b in combinations(set(fingerprints), 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]


def reference_components(nodes, edges) -> dict:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components.update(
                dict.fromkeys(merged := components[a] | components[b], merged)
            )
    return {node: min(component) for node, component in components.items()}


def reference_clusters(rows) -> list[tuple]:
    doc_fingerprints = [
        (doc_id, reference_fingerprint(text)) for doc_id, text, *_ in rows
    ]
    distinct_fingerprints = {fingerprint for _, fingerprint in doc_fingerprints}
    roots = reference_components(
        distinct_fingerprints, find_close_pairs(distinct_fingerprints, 4)
    )
    cluster_ids = {}
    for doc_id, fingerprint in sort_rows(doc_fingerprints):
        cluster_ids.setdefault(roots[fingerprint], doc_id)
    return sort_rows(
        (doc_id, fingerprint, cluster_ids[roots[fingerprint]])
        for doc_id, fingerprint in doc_fingerprints
    )


def flip_random_bits(rng: random.Random, fingerprint: int, n_bits: int) -> int:
    return to_signed_int64(
        fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))
    )


def collect_links(spark, fingerprints, *link_args):
    return collect_rows(
        simhash.link_fingerprints(
            make_df(spark, "fingerprint BIGINT", zip(fingerprints)), *link_args
        )
    )


def test_query_matches_all_pairs_reference(spark, sample_dir):
    clusters = reference_clusters(read_table_rows(sample_dir, "documents"))
    expected = [
        (doc_id, f"{fingerprint:016x}", cluster_id)
        for doc_id, fingerprint, cluster_id in clusters
    ]
    assert collect_rows(queries.near_duplicate_classes(spark, sample_dir)) == expected
    assert any(doc_id != cluster_id for doc_id, _, cluster_id in expected)


def test_anchors_are_codewords_and_home_anchor_is_within_covering_radius(spark):
    fingerprints = spark.range(200).select(xxhash64("id").alias("fingerprint"))
    for block in covering.split_into_blocks(4, 3):
        hamming_distance = bit_count(
            col("fingerprint")
            .bitwiseAND(block.mask(range(block.width)))
            .bitwiseXOR(col("anchor"))
        )
        stats_df = covering.replicate_to_anchors(fingerprints, [block]).agg(
            F.max(block.syndrome(col("anchor"))),
            count_if(col("is_home") & (hamming_distance <= 1)),
            F.max(hamming_distance),
        )
        assert collect_rows(stats_df) == [(0, 200, 1 + block.threshold)]


@pytest.mark.parametrize(
    ("distance", "n_blocks"), [(0, 1), (1, 1), (4, 2), (4, 3), (7, None)]
)
def test_links_pairs_at_distance_threshold_but_not_beyond(spark, distance, n_blocks):
    rng = random.Random(distance)
    bases = [to_signed_int64(rng.getrandbits(64)) for _ in range(300)] + [
        0,
        -1,
        -(2**63),
    ]
    fingerprints = {
        flip_random_bits(rng, base, n_bits)
        for base in bases
        for n_bits in (0, distance, distance + 1)
    }
    actual = reference_components(
        fingerprints, collect_links(spark, fingerprints, distance, n_blocks)
    )
    assert actual == reference_components(
        fingerprints, find_close_pairs(fingerprints, distance)
    )


def test_dense_near_duplicate_cluster_is_tiled_and_yields_few_links(spark):
    rng = random.Random(0)
    fingerprints = {
        flip_random_bits(rng, 12345, rng.choice([2, 2, 5])) for _ in range(900)
    }
    links = collect_links(spark, fingerprints, 4, None, 40)
    pairs = find_close_pairs(fingerprints, 4)
    assert reference_components(fingerprints, links) == reference_components(
        fingerprints, pairs
    )
    assert len(links) < len(pairs) / 10


def test_larger_corpus_uses_wider_blocks():
    assert [len(covering.choose_optimal_blocks(4, n)) for n in (10**5, 10**11)] == [
        3,
        2,
    ]


def test_handles_edge_case_rows(odd_docs):
    expected = sort_rows(
        (doc_id, to_signed_int64(fingerprint), cluster_id)
        for doc_id, fingerprint, cluster_id in reference_clusters(EDGE_CASE_ROWS)
    )
    assert collect_rows(simhash.near_duplicate_classes(odd_docs)) == expected


def test_deduplication_keeps_one_complete_row_per_cluster(odd_docs):
    expected_rows = [EDGE_CASE_ROWS[i] for i in (0, 3, 6, 7, 8, 9, 10, 11, 12)]
    assert collect_rows(simhash.drop_near_duplicates(odd_docs)) == sort_rows(
        (*row, *CONFLICTING_COLUMNS) for row in expected_rows
    )


def test_handles_empty_input(no_docs):
    assert simhash.near_duplicate_classes(no_docs).isEmpty()
