"""Exact word counts for the language model's corpus, and the subword vocabulary derived from them.

The counts stay in a DataFrame because they grow with the corpus. Every tokenizer subword gets its own symbol ID;
its frequency only determines whether the model predicts it through the softmax or the tree of rare symbols.
The end-of-text token is the empty word, which cannot occur within a text.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    floor,
    length,
    lit,
    log10,
    log2,
)
from sentencepiece import SentencePieceProcessor

from ledgertape.llm.attention import ModelConfig
from ledgertape.llm.batches import slice_batches, segment_sums
from ledgertape.scaling.skew import detect_hot_keys, salted_join
from ledgertape.sources.folders import materialize

# Cap the number and length of broadcast (head) words to stay under 50 MB, including their counts and subwords.
HEAD_WORDS, _HEAD_WORD_BYTES = 2**18, 32
SMOOTHING = 0.5

_COUNT_SLICE_BYTES = 2**24
_ENCODE_SLICE_BYTES = 2**21
_WORDS_PER_CALL = 2**12
_ENCODED_SCHEMA = (
    "doc_id long, held_out boolean, n_tokens long, head_known long, head_log_counts double, tail array<binary>, "
    "n_subwords long, symbols binary"
)


@dataclass(frozen=True)
class Vocabulary:
    """Corpus word counts and subword lookup tables.

    ``counts`` has columns ``word`` and ``n``. ``n_tokens`` and ``n_distinct`` include the end-of-text token.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    shape: ModelConfig
    symbol_counts: np.ndarray
    end_symbol: int
    tables: Broadcast

    def encode(self, texts: DataFrame) -> DataFrame:
        """Encode each text as ``symbols``, with totals for its head words and the remaining words in ``tail``."""
        tables = self.tables
        return texts.mapInArrow(
            lambda batches: _encode(batches, *tables.value), _ENCODED_SCHEMA
        )

    def tail_totals(self, encoded: DataFrame) -> DataFrame:
        """Join the non-broadcast (tail) words to their counts and aggregate per text.

        Most tail words are rare, but the join is salted because a very long or unseen word can still be a hot key.
        """
        tail = encoded.select("row_no", explode("tail").alias("word"))
        return (
            salted_join(
                tail, self.counts, ["word"], left_hot=detect_hot_keys(tail, "word")
            )
            .groupBy("row_no")
            .agg(
                count("*").alias("tail_known"),
                F.sum(log10(col("n") + SMOOTHING)).alias("tail_log_counts"),
            )
        )

    def base_score(
        self, n_tokens: Column, n_known: Column, log_counts: Column
    ) -> Column:
        """Compute the unigram log10 probability from the sum of the known tokens' smoothed log counts."""
        total = self.n_tokens + SMOOTHING * (self.n_distinct + 1)
        return (
            log_counts
            + (n_tokens - n_known) * math.log10(SMOOTHING)
            - n_tokens * math.log10(total)
        )


def learn(
    texts: DataFrame, tokenizer: bytes, config: ModelConfig, max_head_words: int
) -> Vocabulary:
    """Build a vocabulary from the binary ``text`` column, resizing ``config`` so that every subword has a symbol."""
    partial_counts = texts.select("text").mapInArrow(
        _count_words, "word binary, n long"
    )
    counts = materialize(partial_counts.groupBy("word").agg(F.sum("n").alias("n")))
    n_tokens, n_distinct = counts.agg(coalesce(F.sum("n"), lit(0)), count("*")).first()

    processor = SentencePieceProcessor(model_proto=tokenizer)
    piece_counts = _count_subwords(counts, tokenizer, len(processor))
    config = replace(config, rare=max(len(processor) - config.common, 1))
    piece_to_symbol = _assign_symbols(processor, piece_counts, config)

    head = _most_frequent_words(
        counts.filter(length("word") <= _HEAD_WORD_BYTES), max_head_words
    )
    words = head["word"].combine_chunks()
    log_counts = np.log10(head["n"].to_numpy() + SMOOTHING)
    tables = (
        tokenizer,
        piece_to_symbol,
        words,
        _tokenize_words(processor, words),
        log_counts,
    )
    return Vocabulary(
        counts,
        n_tokens,
        n_distinct,
        config,
        symbol_counts=np.bincount(piece_to_symbol, piece_counts, config.symbols),
        end_symbol=int(piece_to_symbol[processor.eos_id()]),
        tables=texts.sparkSession.sparkContext.broadcast(tables),
    )


def _split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the flattened lowercase words, including end-of-text tokens, and the token count of each text."""
    trimmed = pc.ascii_trim_whitespace(pc.ascii_lower(texts.view(pa.string())))
    # A trailing space makes the split emit the empty end-of-text token. An empty text already yields one.
    terminated = pc.binary_join_element_wise(
        trimmed, "", pc.if_else(pc.equal(trimmed, ""), "", " ")
    )
    word_lists = pc.ascii_split_whitespace(terminated)
    return word_lists.flatten().view(pa.binary()), np.diff(
        word_lists.offsets.to_numpy()
    ).astype(np.int64)


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in slice_batches(batches, "text", _COUNT_SLICE_BYTES):
        words, _ = _split_words(batch["text"])
        yield pa.record_batch(words.value_counts().flatten(), ["word", "n"])


def _tokenize_words(processor: SentencePieceProcessor, words: pa.Array) -> pa.ListArray:
    list_type = pa.list_(pa.int32())
    arrays = [pa.array([], list_type)]
    eos_ids = [processor.eos_id()]
    for start in range(0, len(words), _WORDS_PER_CALL):
        chunk = (
            words[start : start + _WORDS_PER_CALL]
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        encoded = processor.encode(chunk, num_threads=1)
        arrays.append(
            pa.array(
                [ids if word else eos_ids for word, ids in zip(chunk, encoded)],
                list_type,
            )
        )
    return pa.concat_arrays(arrays)


def _count_subwords(counts: DataFrame, tokenizer: bytes, n_pieces: int) -> np.ndarray:
    """Count the occurrences of each subword in the corpus, tokenizing each distinct word only once."""

    def count_pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        processor = SentencePieceProcessor(model_proto=tokenizer)
        totals = np.zeros(n_pieces, np.int64)
        for batch in batches:
            ids = _tokenize_words(processor, batch["word"])
            np.add.at(
                totals,
                ids.flatten().to_numpy(),
                batch["n"].take(ids.value_parent_indices()).to_numpy(),
            )
        yield pa.record_batch(
            {"piece": np.flatnonzero(totals), "n": totals[totals > 0]}
        )

    totals = (
        counts.mapInArrow(count_pieces, "piece long, n long")
        .groupBy("piece")
        .sum("n")
        .toArrow()
    )
    return np.bincount(totals[0].to_numpy(), totals[1].to_numpy(), n_pieces)


def _assign_symbols(
    processor: SentencePieceProcessor, piece_counts: np.ndarray, config: ModelConfig
) -> np.ndarray:
    """Map each tokenizer piece ID to a symbol ID.

    Common symbols are sorted alphabetically so that members of a softmax class have similar prefixes. Rare symbols
    follow by descending frequency so that most targets in a batch pass through the same tree nodes.
    """
    by_count = sorted(
        range(len(processor)),
        key=lambda piece: (piece != processor.eos_id(), -piece_counts[piece]),
    )
    common = sorted(by_count[: config.common], key=processor.id_to_piece)
    return np.argsort(common + by_count[config.common :]).astype(config.symbol_type)


def _most_frequent_words(counts: DataFrame, limit: int) -> pa.Table:
    """Return up to ``limit`` of the most frequent words.

    The count threshold comes from a log-scale histogram with 16 buckets per doubling.
    """
    bucket_col = floor(log2("n") * 16)
    n_words, min_bucket = 0, math.inf
    for bucket, bucket_size in sorted(
        counts.groupBy(bucket_col).count().collect(), reverse=True
    ):
        if (n_words := n_words + bucket_size) <= limit:
            min_bucket = bucket
    return counts.filter(bucket_col >= min_bucket).toArrow()


def _encode(
    batches: Iterator[pa.RecordBatch],
    tokenizer: bytes,
    piece_to_symbol: np.ndarray,
    head_words: pa.Array,
    head_subwords: pa.ListArray,
    head_log_counts: np.ndarray,
) -> Iterator[pa.RecordBatch]:
    """Encode texts in slices that fit the CPU cache, processing each distinct word only once where possible."""
    processor = SentencePieceProcessor(model_proto=tokenizer)
    for batch in slice_batches(batches, "text", _ENCODE_SLICE_BYTES):
        words, n_tokens = _split_words(batch["text"])
        dict_encoded = words.dictionary_encode()
        head_codes = (
            pc.index_in(head_words, dict_encoded.dictionary).fill_null(-1).to_numpy()
        )
        head_indices = np.flatnonzero(head_codes >= 0)

        # Remap the dictionary codes so that head words come first.
        code_map = np.full(len(dict_encoded.dictionary), -1)
        code_map[head_codes[head_indices]] = np.arange(len(head_indices))
        tail_words = dict_encoded.dictionary.filter(code_map < 0)
        code_map[code_map < 0] = len(head_indices) + np.arange(len(tail_words))
        codes = code_map.take(dict_encoded.indices)

        subwords = pa.concat_arrays(
            [head_subwords.take(head_indices), _tokenize_words(processor, tail_words)]
        )
        ids, lengths = (
            subwords.flatten().to_numpy(),
            subwords.value_lengths().to_numpy(),
        )
        log_counts = np.append(head_log_counts[head_indices], np.zeros(len(tail_words)))
        symbols = (
            pa.ListArray.from_arrays(subwords.offsets, piece_to_symbol.take(ids))
            .take(codes)
            .flatten()
            .to_numpy()
        )

        in_tail = codes >= len(head_indices)
        n_tail, n_subwords = (
            segment_sums(values, n_tokens, np.int64)
            for values in (in_tail, lengths.take(codes))
        )
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "held_out": batch["held_out"],
                "n_tokens": n_tokens,
                "head_known": n_tokens - n_tail,
                "head_log_counts": segment_sums(
                    log_counts.take(codes), n_tokens, np.float64
                ),
                "tail": pa.ListArray.from_arrays(
                    np.append(0, n_tail.cumsum()), words.filter(in_tail)
                ),
                "n_subwords": n_subwords,
                "symbols": [
                    text.tobytes()
                    for text in np.split(symbols, n_subwords.cumsum()[:-1])
                ],
            }
        )
