"""Test similarity digests against a naive per-window reference implementation and on texts with known overlap."""

import base64
import math
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col
from xxhash import xxh3_64_intdigest

from ledgertape.llm import fingerprints
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text
from tests.support import make_df, sort_rows, collect_rows

TEXTS = [
    generate_text(seed, n_words)
    for seed, n_words in enumerate([3, 9, 12, 40, 400, 3_000])
] + ["", "-" * 500, "ab " * 90]


@pytest.fixture(scope="module")
def ranks(spark):
    return fingerprints.compute_rarity_ranks(documents(spark, TEXTS))


def get_entropy_classes(text: bytes) -> list[int]:
    return (
        fingerprints.compute_entropy_classes(np.frombuffer(text, np.uint8)).tolist()
        if len(text) >= 64
        else []
    )


def reference_digest(text: bytes, ranks) -> bytes:
    ranked = [
        (ranks[entropy], offset)
        for offset, entropy in enumerate(get_entropy_classes(text))
    ]
    votes = Counter(
        min(ranked[max(start, 0) : start + 64])
        for start in range(-63, len(ranked))
        if ranked
    )
    offsets = sorted(
        offset for (rank, offset), count in votes.items() if count >= 16 and rank < 1024
    )
    features = list(
        dict.fromkeys(text[offset : offset + 64] for offset in offsets)
    ) or [text] * bool(text)
    bloom_filters = bytearray(256 * math.ceil(len(features) / 160))
    for i, feature in enumerate(features):
        for shift in range(0, 55, 11):
            byte, bit = divmod(xxh3_64_intdigest(feature) >> shift & 2047, 8)
            bloom_filters[i // 160 * 256 + byte] |= 128 >> bit
    return bytes(bloom_filters)


def test_sliding_entropy_matches_per_window_entropy():
    data = f"{generate_text(0, 60)}{'a' * 80}".encode() + bytes(range(256))
    for start, actual in enumerate(get_entropy_classes(data)):
        entropy = -sum(
            n / 64 * math.log2(n / 64)
            for n in Counter(data[start : start + 64]).values()
        )
        assert actual == pytest.approx(entropy / 6 * 1023, abs=1.01)


def test_ranks_are_ordered_by_entropy_class_frequency(ranks):
    counts = Counter(
        entropy for text in TEXTS for entropy in get_entropy_classes(text.encode())
    )
    counts_by_rank = [
        counts[entropy] for entropy in np.argsort(ranks) if ranks[entropy] < 1024
    ]
    assert counts_by_rank == sorted(counts_by_rank) and counts_by_rank[-1] > 100


@pytest.mark.parametrize("block", [100, 2**16])
def test_digests_are_independent_of_adjacent_texts_and_block_size(
    ranks, monkeypatch, block
):
    monkeypatch.setattr(fingerprints, "_BLOCK", block)
    texts = [text.encode() for text in TEXTS]
    expected = [reference_digest(text, ranks) for text in texts]
    assert fingerprints.compute_digests(texts, ranks) == expected
    assert fingerprints.compute_digests(texts[::-1], ranks) == expected[::-1]
    assert max(map(len, expected)) > 256


@pytest.mark.parametrize("n_words", [400, 6_000])
def test_similarity_increases_with_overlap(spark, ranks, n_words):
    text = generate_text("one", n_words)
    other = generate_text("other", n_words)
    prefix_lengths = [len(text) * quarter // 4 for quarter in range(5)]
    df = make_df(
        spark,
        "doc_id INT, text STRING, other STRING",
        [(n, text, text[:n] + other[n:]) for n in prefix_lengths],
    )
    fingerprints_df = fingerprints.fingerprint_texts(df, ranks, ["other"])
    reverse_similarity = fingerprints.fingerprint_similarity(
        col("other_fingerprint"), col("fingerprint")
    )
    _, scores, reverse_scores = zip(
        *collect_rows(fingerprints_df, "doc_id", "near_other", reverse_similarity)
    )
    assert scores == reverse_scores == tuple(sorted(scores))
    assert scores == pytest.approx([0, 0.25, 0.5, 0.75, 1], abs=0.2)


def test_handles_edge_case_rows_and_empty_input(odd_docs, no_docs):
    ranks = fingerprints.compute_rarity_ranks(odd_docs)
    digests = [
        (row[0], reference_digest((row[1] or "").encode(), ranks))
        for row in EDGE_CASE_ROWS
    ]
    actual = fingerprints.fingerprint_texts(odd_docs, ranks)
    assert collect_rows(actual) == sort_rows(
        (doc_id, base64.b64encode(digest).decode()) for doc_id, digest in digests
    )
    assert (
        fingerprints.digest_likeness(b"", b"") == 1
        and fingerprints.digest_likeness(b"", digests[0][1]) == 0
    )
    assert fingerprints.fingerprint_texts(
        no_docs, fingerprints.compute_rarity_ranks(no_docs)
    ).isEmpty()
