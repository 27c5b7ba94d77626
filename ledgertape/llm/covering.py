"""Anchor points for Hamming distance (Afrati et al., "Anchor-Points Algorithms for Hamming and Edit Distance", 2014).

Anchors are the codewords of a covering code: every bit string is within the covering radius of one, its *home anchor*.
If two strings differ in at most ``threshold`` bits, each is within radius plus threshold of the other's home anchor.
Replicating every string to all anchors within that search radius therefore gives every matching pair a shared join key.

A single code over all 64 bits would need 130,000 replicas of each fingerprint for a distance of 4. Instead, the bits
are split into blocks, each with its own code and threshold, such that matching fingerprints are within the threshold
of at least one block. There are no false negatives.
"""

from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from math import comb
from operator import add, xor

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_count, col, lit, posexplode
from pyspark.sql.types import ArrayType, LongType

from ledgertape.llm.rows import array_literal

FINGERPRINT_BITS = 64
COVERING_RADIUS = 1
# Approximate cost of shuffling one replica, measured in fingerprint comparisons.
_COMPARISONS_PER_COPY = 200


@dataclass(frozen=True)
class HammingBlock:
    """A contiguous bit range with a Hamming code, lengthened to ``width`` by repeating parity-check columns."""

    offset: int
    width: int
    threshold: int

    @property
    def check_bits(self) -> int:
        return (self.width + 1).bit_length() - 1

    @property
    def columns(self) -> list[int]:
        """The syndrome of each bit. Every non-zero syndrome occurs, so the covering radius is 1."""
        return [pos % (2**self.check_bits - 1) + 1 for pos in range(self.width)]

    def moves(self) -> list[list[int]]:
        """Return each syndrome's XOR masks to all anchors within the search radius, with the home anchor first."""
        columns = self.columns
        flip_masks = [[] for _ in range(2**self.check_bits)]
        for weight in range(COVERING_RADIUS + self.threshold + 1):
            for positions in combinations(range(self.width), weight):
                flip_masks[reduce(xor, (columns[pos] for pos in positions), 0)].append(
                    self.mask(positions)
                )
        return flip_masks

    def mask(self, positions) -> int:
        """Return a signed 64-bit mask with the bits at the block-relative ``positions`` set."""
        bits = sum(1 << (self.offset + pos) for pos in positions)
        return bits - (bits >> (FINGERPRINT_BITS - 1) << FINGERPRINT_BITS)

    def syndrome(self, fingerprint: Column) -> Column:
        def compute_parity(row: int) -> Column:
            parity_mask = self.mask(
                pos for pos, column in enumerate(self.columns) if column >> row & 1
            )
            return bit_count(fingerprint.bitwiseAND(parity_mask)) % 2

        return reduce(
            add, (compute_parity(row) * 2**row for row in range(self.check_bits))
        )

    def cost(self, n_fingerprints: int) -> float:
        """Estimate the cost per fingerprint, in comparisons, assuming uniformly distributed fingerprints."""
        ball_size = sum(
            comb(self.width, weight)
            for weight in range(COVERING_RADIUS + self.threshold + 1)
        )
        return (
            ball_size / 2**self.check_bits * _COMPARISONS_PER_COPY
            + ball_size / 2**self.width * n_fingerprints
        )


def split_into_blocks(max_distance: int, n_blocks: int) -> list[HammingBlock]:
    """Split the fingerprint bits into blocks such that the sum of ``threshold + 1`` exceeds ``max_distance``."""

    def split_evenly(total: int) -> list[int]:
        return [total // n_blocks + (i < total % n_blocks) for i in range(n_blocks)]

    if not 1 <= n_blocks <= max_distance + 1 <= FINGERPRINT_BITS:
        raise ValueError(
            f"A distance of {max_distance} cannot be shared among {n_blocks} blocks."
        )
    widths = split_evenly(FINGERPRINT_BITS)
    return [
        HammingBlock(sum(widths[:i]), widths[i], n - 1)
        for i, n in enumerate(split_evenly(max_distance + 1))
    ]


def choose_optimal_blocks(max_distance: int, n_fingerprints: int) -> list[HammingBlock]:
    """Return the block layout with the lowest estimated cost.

    Fewer, wider blocks mean more replication but fewer fingerprints per anchor. Every layout finds the same pairs.
    """
    layouts = (
        split_into_blocks(max_distance, n_blocks)
        for n_blocks in range(1, max(max_distance, 0) // 2 + 2)
    )
    return min(
        layouts, key=lambda blocks: sum(block.cost(n_fingerprints) for block in blocks)
    )


def replicate_to_anchors(
    fingerprints: DataFrame, blocks: list[HammingBlock]
) -> DataFrame:
    """Replicate each ``fingerprint`` to every ``(block, anchor)`` in range. ``is_home`` flags its home anchors."""
    fingerprint = col("fingerprint")

    def replicate_for_block(index: int, block: HammingBlock) -> DataFrame:
        flip_masks = array_literal(block.moves(), ArrayType(LongType()))[
            block.syndrome(fingerprint)
        ]
        anchor = fingerprint.bitwiseAND(block.mask(range(block.width))).bitwiseXOR(
            col("move")
        )
        return fingerprints.select(
            fingerprint, posexplode(flip_masks).alias("nearness", "move")
        ).select(
            lit(index).alias("block"),
            anchor.alias("anchor"),
            fingerprint,
            (col("nearness") == 0).alias("is_home"),
        )

    return reduce(
        DataFrame.union,
        (replicate_for_block(index, block) for index, block in enumerate(blocks)),
    )
