"""Similarity digests built from the statistically improbable features of a text.

Based on Roussev, "Data Fingerprinting with Similarity Digests" (2010). Each 64-byte sliding window is ranked by how
rare its entropy is in the corpus. A window is selected as a feature if it is the rarest in enough overlapping
neighbourhoods. Selection depends only on nearby bytes, so a passage yields the same features at any offset. Features
are inserted into a chain of Bloom filters, and two chains are scored by their bit overlap above that expected by chance.

A text with no features (under 64 bytes or nearly constant) falls back to the whole text as its only feature. Empty or
null text produces an empty fingerprint, which scores 1 against itself and 0 against any other fingerprint. Ties between
equally rare windows are broken in favour of the leftmost.
"""

import base64
import math
from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

from ledgertape.llm.batches import slice_batches, map_rows, text_bytes

WINDOW_BYTES = 64
ENTROPY_CLASSES = 1024
# A feature must be the rarest window in at least this many of the 64 neighbourhoods that contain it.
MIN_POPULARITY = 16
FILTER_BITS = 2048
FEATURES_PER_FILTER = 160
BITS_PER_FEATURE = 5

# Windows in the lowest tenth of the entropy range are padding or separator lines, which unrelated texts share.
_WEAK_CLASSES = ENTROPY_CLASSES // 10
_EXCLUDED_RANK = ENTROPY_CLASSES
_PLACE_BITS = 17
_BLOCK = 2**16
_SLICE_BYTES = 2**21
# c * log2(c) in fixed point. Integer arithmetic keeps rounding error from accumulating in the running sum.
_FRACTION_BITS = 12
_SCALE = (
    (ENTROPY_CLASSES - 1) * 2**_FRACTION_BITS / (WINDOW_BYTES * math.log2(WINDOW_BYTES))
)
_COUNT_LOG_COUNT_TABLE = np.array(
    [
        round(count * math.log2(max(count, 1)) * _SCALE)
        for count in range(WINDOW_BYTES + 1)
    ],
    np.int32,
)


def compute_rarity_ranks(docs_df: DataFrame, column: str = "text") -> np.ndarray:
    """Rank entropy classes by ascending frequency across all windows of all documents.

    Fingerprints are comparable only if built with the same ranks, so store the ranks alongside the fingerprints.
    """

    def count_classes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(ENTROPY_CLASSES + 1, np.int64)
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            buffer = _TextBuffer(batch["text"].to_pylist())
            for start in range(0, buffer.n_windows, _BLOCK):
                counts += np.bincount(
                    buffer.classes(start, start + _BLOCK), minlength=len(counts)
                )
        yield pa.record_batch(
            {"entropy": np.arange(ENTROPY_CLASSES), "windows": counts[:ENTROPY_CLASSES]}
        )

    partition_counts_df = docs_df.select(text_bytes(column).alias("text")).mapInArrow(
        count_classes, "entropy long, windows long"
    )
    totals = dict(partition_counts_df.groupBy("entropy").sum("windows").collect())
    ranks = np.full(ENTROPY_CLASSES + 1, _EXCLUDED_RANK, np.int32)
    eligible_classes = sorted(
        range(_WEAK_CLASSES, ENTROPY_CLASSES),
        key=lambda entropy: totals.get(entropy, 0),
    )
    ranks[eligible_classes] = np.arange(len(eligible_classes))
    return ranks


def fingerprint_texts(
    rows: DataFrame,
    ranks: np.ndarray,
    compare_columns: Sequence[str] = (),
    keep_columns: Sequence[str] = ("doc_id",),
) -> DataFrame:
    """Return ``keep_columns`` and the base64-encoded ``fingerprint`` of ``text``, without a shuffle.

    Each text column NAME in ``compare_columns`` adds ``NAME_fingerprint`` and ``near_NAME``, its similarity to ``text``.
    """
    text_columns = ["text", *compare_columns]

    def fingerprint_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in slice_batches(batches, "text", _SLICE_BYTES):
            columns = [batch[name].to_pylist() for name in text_columns]
            distinct_texts = list({text for column in columns for text in column})
            digest_by_text = dict(
                zip(distinct_texts, compute_digests(distinct_texts, ranks))
            )
            text_digests, *compare_digests = (
                [digest_by_text[text] for text in column] for column in columns
            )
            result = {name: batch[name] for name in keep_columns} | {
                "fingerprint": _encode_base64(text_digests)
            }
            for name, other_digests in zip(compare_columns, compare_digests):
                result[f"{name}_fingerprint"] = _encode_base64(other_digests)
                result[f"near_{name}"] = pa.array(
                    map(digest_likeness, text_digests, other_digests), pa.float64()
                )
            yield pa.record_batch(result)

    schema = StructType(list(rows.select(*keep_columns).schema)).add(
        "fingerprint", "string"
    )
    for name in compare_columns:
        schema.add(f"{name}_fingerprint", "string").add(f"near_{name}", "double")
    return rows.select(
        *keep_columns, *(text_bytes(name).alias(name) for name in text_columns)
    ).mapInArrow(fingerprint_batches, schema)


def fingerprint_similarity(one: Column, other: Column) -> Column:
    """Return the similarity of two stored fingerprints, from 0 to 1, or null if either is null."""

    def compare(*fingerprints: str | None) -> float | None:
        return (
            None
            if None in fingerprints
            else digest_likeness(*map(base64.b64decode, fingerprints))
        )

    return map_rows(lambda: compare, "double", one, other)


def compute_digests(texts: Sequence[bytes], ranks: np.ndarray) -> list[bytes]:
    """Return the serialized Bloom filter chain for each text."""
    buffer = _TextBuffer(texts)
    offsets = np.concatenate(
        [
            _select_features(buffer, start, ranks)
            for start in range(0, buffer.n_windows, _BLOCK)
        ]
    )
    digests = []
    for text, text_offsets in zip(
        texts, np.split(offsets, offsets.searchsorted(buffer.ends[1:-2]))
    ):
        hashes = dict.fromkeys(
            xxh3_64_intdigest(buffer.data[offset : offset + WINDOW_BYTES])
            for offset in text_offsets.tolist()
        )
        digests.append(
            _build_bloom_chain(list(hashes) or [xxh3_64_intdigest(text)])
            if text
            else b""
        )
    return digests


def digest_likeness(one: bytes, other: bytes) -> float:
    """Return the fraction of the smaller digest contained in the larger, scoring each filter by its best match."""
    if one == other or not one or not other:
        return float(one == other)
    smaller, larger = sorted(
        (_parse_bloom_filters(one), _parse_bloom_filters(other)),
        key=lambda chain: (sum(n for _, n in chain), chain),
    )
    weighted_overlap = sum(
        count * max(_overlap_score(bits, count, *candidate) for candidate in larger)
        for bits, count in smaller
    )
    return weighted_overlap / sum(count for _, count in smaller)


def compute_entropy_classes(data: np.ndarray) -> np.ndarray:
    """Return the Shannon entropy of every window of ``data``, scaled to 0..1023.

    Computed incrementally: sliding the window by one byte changes only the counts of the outgoing and incoming bytes.
    """
    matches_after, matches_before = np.zeros((2, len(data)), np.uint8)
    for distance in range(1, WINDOW_BYTES):
        is_match = (data[:-distance] == data[distance:]).view(np.uint8)
        matches_after[:-distance] += is_match
        matches_before[distance:] += is_match
    increments = np.diff(_COUNT_LOG_COUNT_TABLE)
    deltas = np.empty(len(data) - WINDOW_BYTES + 1, np.int32)
    deltas[0] = _COUNT_LOG_COUNT_TABLE[np.bincount(data[:WINDOW_BYTES])].sum()
    deltas[1:] = increments.take(matches_before[WINDOW_BYTES:]) - increments.take(
        matches_after[:-WINDOW_BYTES]
    )
    return ENTROPY_CLASSES - 1 - (deltas.cumsum(dtype=np.int32) >> _FRACTION_BITS)


class _TextBuffer:
    """A buffer of concatenated texts, so texts of any length can be processed in blocks that fit the CPU cache."""

    def __init__(self, texts: Sequence[bytes]):
        segments = [bytes(WINDOW_BYTES - 1), *texts, bytes(WINDOW_BYTES - 1)]
        self.data = b"".join(segments)
        self.ends = np.cumsum([len(segment) for segment in segments])
        self.n_windows = len(self.data) - WINDOW_BYTES + 1

    def classes(self, start: int, stop: int) -> np.ndarray:
        """Return the entropy classes for a range of windows, marking those that cross a text boundary as excluded."""
        classes = compute_entropy_classes(
            np.frombuffer(self.data, np.uint8)[start : stop + WINDOW_BYTES - 1]
        )
        for end in self.ends[
            slice(*self.ends.searchsorted([start, stop + WINDOW_BYTES]))
        ].tolist():
            classes[max(end - WINDOW_BYTES + 1 - start, 0) : end - start] = (
                _EXCLUDED_RANK
            )
        return classes


def _select_features(buffer: _TextBuffer, start: int, ranks: np.ndarray) -> np.ndarray:
    """Return the buffer offsets of the features in one block. The sliding minimum is computed by doubling its span."""
    base_offset = max(start - WINDOW_BYTES + 1, 0)
    min_keys = (
        ranks.take(buffer.classes(base_offset, start + _BLOCK + WINDOW_BYTES - 1))
        << _PLACE_BITS
    )
    min_keys |= np.arange(len(min_keys), dtype=np.int32)
    for power in range(WINDOW_BYTES.bit_length() - 1):
        min_keys = np.minimum(min_keys[: -(2**power)], min_keys[2**power :])
    run_starts = np.flatnonzero(np.diff(min_keys, prepend=np.int32(-1)) != 0)
    popular_keys = min_keys[
        run_starts[np.diff(run_starts, append=len(min_keys)) >= MIN_POPULARITY]
    ]
    offsets = base_offset + (
        popular_keys[popular_keys >> _PLACE_BITS != _EXCLUDED_RANK] % 2**_PLACE_BITS
    ).astype(np.int64)
    return offsets[(offsets >= start) & (offsets < start + _BLOCK)]


def _build_bloom_chain(hashes: list[int]) -> bytes:
    shifts = np.arange(BITS_PER_FEATURE, dtype=np.uint64) * (
        FILTER_BITS.bit_length() - 1
    )
    filter_indices = np.arange(len(hashes)) // FEATURES_PER_FILTER
    chain = np.zeros((filter_indices[-1] + 1, FILTER_BITS), bool)
    chain[
        filter_indices,
        (np.array(hashes, np.uint64) >> shifts[:, None]) & (FILTER_BITS - 1),
    ] = True
    return np.packbits(chain).tobytes()


def _parse_bloom_filters(digest: bytes) -> list[tuple[int, int]]:
    """Return the bitset and set-bit count of each Bloom filter in the digest."""
    filter_bytes = FILTER_BITS // 8
    chain = (
        int.from_bytes(digest[start : start + filter_bytes])
        for start in range(0, len(digest), filter_bytes)
    )
    return [(bits, bits.bit_count()) for bits in chain]


def _overlap_score(bits: int, count: int, other_bits: int, other_count: int) -> float:
    """Score bit overlap, from 0 at about three standard deviations above chance to 1 when ``bits`` is fully contained."""
    max_overlap = min(count, other_count)
    expected_overlap = count * other_count / FILTER_BITS
    cutoff = min(
        expected_overlap + 3 * math.sqrt(expected_overlap) + 1, max_overlap - 1
    )
    return (
        max((bits & other_bits).bit_count() - cutoff, 0)
        / (max_overlap - cutoff)
        * max_overlap
        / count
    )


def _encode_base64(digests: list[bytes]) -> pa.Array:
    return pa.array(map(base64.b64encode, digests), pa.string())
