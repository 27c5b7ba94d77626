"""Find benchmark passages in training text, even with words substituted, by spaced seeds. All is built-in functions.

Tokens are runs of letters and digits, lower-cased. A document *overlaps* an item if ``window`` consecutive tokens of
each differ in at most ``substitutions`` places. A seed hashes the tokens under the ones of a mask and ignores those
under its zeros (Ma et al., "PatternHunter", 2002). The masks must be lossless: wherever the substitutions fall, one
of them fits around them. Joining the seeds of items and documents therefore finds every overlap, and each hit is
then verified token by token.

An item shorter than the window must occur whole, with as many substitutions as the masks can still guarantee. One
shorter than a mask is no evidence and never matches; nor does an empty or null text. Repeated items count once, and
a null ``item_id`` contaminates without being listed.
"""

import math
from dataclasses import dataclass
from functools import reduce
from itertools import combinations
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_set,
    count_distinct,
    explode,
    get,
    greatest,
    least,
    lit,
    lower,
    pmod,
    sequence,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from ledgertape.llm.rows import (
    content_key,
    with_row_id,
    text_or_empty,
    unique_column_name,
)
from ledgertape.scaling.skew import get_broadcast_threshold
from ledgertape.sources.folders import materialize

_SEPARATORS = r"[^\p{L}\p{M}\p{N}]+"
# What one seed, or one token with its share of the item, takes in a broadcast table.
_ENTRY_BYTES = 64


@dataclass(frozen=True)
class SeedConfig:
    """What counts as an overlap, and the masks that find it."""

    masks: tuple[str, ...] = ("11010111", "11110011")
    window: int = 13
    substitutions: int = 2

    def __post_init__(self):
        if len({len(mask) for mask in self.masks}) != 1 or not self.is_lossless(
            self.window, self.substitutions
        ):
            raise ValueError(
                "The masks must have one length and fit around any substitutions in a window."
            )

    @property
    def span(self) -> int:
        return len(self.masks[0])

    def is_lossless(self, length: int, substitutions: int) -> bool:
        placed = [
            {shift + place for place, mark in enumerate(mask) if mark == "1"}
            for mask in self.masks
            for shift in range(length - self.span + 1)
        ]
        changes = combinations(range(length), substitutions)
        return all(
            any(seed.isdisjoint(changed) for seed in placed) for changed in changes
        )

    def allowed(self, length: int) -> int:
        """The substitutions that an overlap of ``length`` tokens may have; -1 if it is too short to count."""
        lossless = (
            count
            for count in range(self.substitutions + 1)
            if self.is_lossless(length, count)
        )
        return max(lossless, default=-1) if length >= self.span else -1


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """Each row's ``doc_id``, whether it is ``contaminated``, the ``item_ids`` it overlaps and in how many windows.

    ``benchmark`` has ``item_id`` and ``text``.
    """
    found = find_overlaps(docs, benchmark, seeds).groupBy("doc_key")
    found = found.agg(
        sort_array(collect_set("item_id")).alias("item_ids"),
        F.sum("n_windows").alias("n_windows"),
    )
    return (
        docs.select("doc_id", content_key("doc_id", "text").alias("doc_key"))
        .join(found, "doc_key", "left")
        .select(
            "doc_id",
            col("n_windows").isNotNull().alias("contaminated"),
            coalesce("item_ids", array()).alias("item_ids"),
            coalesce("n_windows", lit(0)).alias("n_windows"),
        )
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """The rows of ``docs``, with all their columns, that overlap no item."""
    key = unique_column_name(docs, "doc_key")
    found = find_overlaps(docs, benchmark, seeds).select(col("doc_key").alias(key))
    return (
        docs.withColumn(key, content_key("doc_id", "text"))
        .join(found, key, "anti")
        .drop(key)
    )


def find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig = SeedConfig()
) -> DataFrame:
    """One row per distinct document and item that overlap, with the evidence.

    ``n_windows`` counts the document's matching windows, which lie from ``first_token`` to before ``end_token``, and
    ``fewest_substitutions`` is that of the best. The benchmark is measured and broadcast in blocks that fit the
    library's limit, each against all documents, so only verified hits are ever shuffled.
    """
    items = with_row_id(
        benchmark.select("item_id", _tokenize().alias("item")).distinct()
    )
    n_bytes = (
        (items.agg(F.sum(size("item"))).first()[0] or 1)
        * (len(seeds.masks) + 1)
        * _ENTRY_BYTES
    )
    n_blocks = math.ceil(
        n_bytes / max(get_broadcast_threshold(docs.sparkSession), 2**16)
    )
    block = pmod(xxhash64("row_no"), lit(n_blocks))
    blocks = (
        materialize(_match_windows(docs, items.filter(block == number), seeds))
        for number in range(n_blocks)
    )
    return reduce(DataFrame.union, blocks)


def _match_windows(docs: DataFrame, items: DataFrame, seeds: SeedConfig) -> DataFrame:
    """From seeds to verified windows in one generated loop, so that a document's tokens are never copied."""
    texts = docs.select(
        "doc_id",
        content_key("doc_id", "text").alias("doc_key"),
        _tokenize().alias("tokens"),
    )
    hits = (
        _explode_seeds(texts, "tokens", "at", seeds)
        .join(broadcast(_build_seed_index(items, seeds)), "seed")
        .join(broadcast(items), "row_no")
    )

    # Every window that holds the seed is tried: it starts so many tokens ``back``, in the document and in the item.
    length = least(size("item"), lit(seeds.window))
    start = col("at") - col("back")
    item_start = col("item_at") - col("back")
    fits = start.between(0, size("tokens") - length) & item_start.between(
        0, size("item") - length
    )
    differences = (
        when(
            (length > place)
            & (get("tokens", start + place) != get("item", item_start + place)),
            1,
        ).otherwise(0)
        for place in range(seeds.window)
    )
    allowed = lit([seeds.allowed(tokens) for tokens in range(seeds.window + 1)])[length]
    return (
        hits.withColumn("back", explode(sequence(lit(0), length - seeds.span)))
        .withColumn("substitutions", reduce(add, differences))
        .filter(fits & (col("substitutions") <= allowed))
        .groupBy("doc_id", "doc_key", "item_id", "row_no")
        .agg(
            count_distinct(start).alias("n_windows"),
            F.min(start).alias("first_token"),
            F.max(start + length).alias("end_token"),
            F.min("substitutions").alias("fewest_substitutions"),
        )
        .drop("row_no")
    )


def _build_seed_index(items: DataFrame, seeds: SeedConfig) -> DataFrame:
    """Each item's seeds and their places. Of those with the same tokens around them, one stands for all.

    They would verify alike, and a long run of one token in an item would otherwise multiply that in a document.
    """
    reach = seeds.window - seeds.span
    before = least("item_at", lit(reach))
    around = array_join(
        F.slice("item", col("item_at") - before + 1, before + seeds.span + reach), " "
    )
    return (
        _explode_seeds(
            items.filter(size("item") >= seeds.span), "item", "item_at", seeds
        )
        .groupBy("seed", "row_no", before, around)
        .agg(F.min("item_at").alias("item_at"))
        .select("seed", "row_no", "item_at")
    )


def _tokenize() -> Column:
    return array_remove(split(lower(text_or_empty()), _SEPARATORS), "")


def _explode_seeds(
    rows: DataFrame, tokens: str, at: str, seeds: SeedConfig
) -> DataFrame:
    """One row per position ``at`` and mask, with its ``seed``. Those of too short a text verify nothing."""
    positions = sequence(lit(0), greatest(size(tokens) - seeds.span, lit(0)))
    hashes = (
        xxhash64(
            lit(number),
            *(
                get(tokens, col(at) + place)
                for place, mark in enumerate(mask)
                if mark == "1"
            )
        )
        for number, mask in enumerate(seeds.masks)
    )
    return rows.withColumn(at, explode(positions)).withColumn(
        "seed", explode(array(*hashes))
    )
