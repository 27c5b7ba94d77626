"""Score documents with a causal self-attention model trained on the corpus itself.

Texts are lowercased (A to Z only), split into words on ASCII whitespace and terminated with an end-of-sequence (EOS)
symbol. Spark counts the words in the training documents and encodes every document into subword symbols once.
Training runs in phases: in each, one replica per core trains on its partition of the phase's documents, and Spark
averages the replicas (McMahan et al., "Communication-Efficient Learning of Deep Networks from Decentralized Data",
2017). Every training document is used in full. Scoring splits each text into overlapping windows that predict each
symbol exactly once.

An empty or null text is encoded as EOS alone. Duplicate rows are counted and scored once per occurrence. With no
training data, the model keeps its initial weights and the base score is 0.
"""

import math
import os
from collections.abc import Iterator
from dataclasses import dataclass
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    floor,
    greatest,
    lit,
    monotonically_increasing_id,
    pmod,
    when,
    xxhash64,
)

from ledgertape.llm import attention, vocabulary
from ledgertape.llm.attention import ModelConfig
from ledgertape.llm.batches import slice_batches, text_bytes
from ledgertape.scaling.skew import ensure_min_parallelism
from ledgertape.sources.folders import materialize

_DEFAULT_TOKENIZER = "piece_bpe_32k.model"
_HELD_OUT_PHASE = -1
_SLICE_BYTES = 2**22
# Scoring stores no gradients, so it can use larger batches than training. This value does not affect the scores.
_SCORING_SYMBOLS = 2**14
# Symbols compress poorly, and rare words repeat too seldom to benefit from dictionary encoding.
_UNCOMPRESSED_PARQUET_OPTIONS = {
    "compression": "none",
    "parquet.enable.dictionary": "false",
}


@dataclass(frozen=True)
class TrainingConfig:
    """Training hyperparameters.

    The first phase uses ``warm_up_share`` of the documents, so that the replicas align their representations early.
    The rest is split into enough phases to keep each task under ``task_symbols``, which bounds the work lost when an
    executor fails.
    """

    learning_rate: float = 0.03
    # Without weight decay, the logits grow during long runs until the model becomes unstable.
    weight_decay: float = 0.05
    batch_symbols: int = 4096
    warm_up_share: float = 0.02
    min_phases: int = 3
    task_symbols: int = 100_000_000
    # Minimum number of symbols needed to add a replica, since averaging short runs wastes their training.
    replica_symbols: int = 1_000_000
    # Train on a small corpus for several passes, until the model has seen this many symbols.
    min_symbols: int = 6_000_000
    max_passes: int = 16
    seed: int = 0


def score_documents(
    docs: DataFrame,
    held_out: Column,
    tokenizer_file: str | None = None,
    shape: ModelConfig = ModelConfig(),
    training: TrainingConfig = TrainingConfig(),
    head_words: int = vocabulary.HEAD_WORDS,
) -> DataFrame:
    """Train on the documents where ``held_out`` is false or null, then score all documents.

    Returns ``doc_id``, ``held_out``, ``n_tokens`` (words plus EOS), ``n_known`` (tokens seen in training),
    ``train_tokens``, ``base_score`` (log10 probability under a unigram model with add-0.5 smoothing), ``score`` (log10
    probability under the attention model), ``n_subwords`` and ``perplexity`` per subword.

    ``tokenizer_file`` is the path to a SentencePiece model on the driver, and defaults to one in ``TOKENIZER_DIR``.
    The ``head_words`` most frequent words are broadcast and the rest are looked up with a join, so that setting does
    not affect the results.
    """
    tokenizer = Path(
        tokenizer_file or Path(os.environ["TOKENIZER_DIR"], _DEFAULT_TOKENIZER)
    ).read_bytes()
    is_held_out = coalesce(held_out, lit(False)).alias("held_out")
    texts = ensure_min_parallelism(
        docs.select(col("doc_id").cast("long"), is_held_out, text_bytes().alias("text"))
    )
    vocab = vocabulary.learn(
        texts.filter(~col("held_out")), tokenizer, shape, head_words
    )
    shape = vocab.shape

    n_cores = docs.sparkSession.sparkContext.defaultParallelism
    n_phases = max(
        training.min_phases,
        math.ceil(vocab.symbol_counts.sum() / (n_cores * training.task_symbols)),
    )
    assignment_cols = {
        "row_no": monotonically_increasing_id(),
        "phase": _assign_phase(n_phases, training),
    }
    encoded_df = materialize(
        vocab.encode(texts).withColumns(assignment_cols),
        partition_by=["phase"],
        options=_UNCOMPRESSED_PARQUET_OPTIONS,
    )

    weight_vector = attention.init_weight_vector(
        shape, vocab.symbol_counts, training.seed
    )
    phase_shares = [
        training.warm_up_share,
        *[(1 - training.warm_up_share) / n_phases] * n_phases,
    ]
    n_passes = min(
        math.ceil(training.min_symbols / max(vocab.symbol_counts.sum(), 1)),
        training.max_passes,
    )
    for phase_index, share in enumerate(phase_shares):
        n_symbols = share * vocab.symbol_counts.sum()
        n_replicas = int(np.clip(n_symbols // training.replica_symbols, 1, n_cores))
        phase = _TrainingPhase(
            shape,
            training,
            vocab.end_symbol,
            sum(phase_shares[:phase_index]),
            share,
            n_symbols / n_replicas,
            n_passes,
        )
        weight_vector = _train_and_average_replicas(
            encoded_df.filter(col("phase") == phase_index).coalesce(n_replicas),
            weight_vector,
            phase,
        )

    scored_df = _score_encoded_documents(
        encoded_df, weight_vector, shape, vocab.end_symbol
    ).join(vocab.tail_totals(encoded_df), "row_no", "left")
    log_counts = col("head_log_counts") + coalesce("tail_log_counts", lit(0.0))
    n_known = col("head_known") + coalesce("tail_known", lit(0))
    return scored_df.select(
        "doc_id",
        "held_out",
        "n_tokens",
        n_known.alias("n_known"),
        lit(vocab.n_tokens).cast("long").alias("train_tokens"),
        vocab.base_score(col("n_tokens"), n_known, log_counts).alias("base_score"),
        "score",
        "n_subwords",
        F.pow(10.0, -col("score") / col("n_subwords")).alias("perplexity"),
    )


@dataclass(frozen=True)
class _TrainingPhase:
    """Per-replica training loop for one phase.

    ``done`` is the fraction of training completed before the phase, and ``share`` is the fraction that it covers.
    """

    shape: ModelConfig
    training: TrainingConfig
    end_symbol: int
    done: float
    share: float
    expected_symbols: float
    passes: int

    def learn(
        self, weight_vector: np.ndarray, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        optimiser = attention.Adam(weight_vector, self.shape)
        rng = np.random.default_rng(self.training.seed)
        symbols_seen = 0
        batch_size = max(self.training.batch_symbols // self.shape.stride, 1)
        for batch in slice_batches(batches, "symbols", _SLICE_BYTES):
            inputs, targets, _ = _batch_to_windows(batch, self.shape, self.end_symbol)
            shuffled_indices = np.concatenate(
                [rng.permutation(len(inputs)) for _ in range(self.passes)]
            )
            for indices in np.array_split(
                shuffled_indices, math.ceil(len(shuffled_indices) / batch_size)
            ):
                learning_rate = self._rate(symbols_seen, optimiser.steps)
                optimiser.step(
                    inputs.take(indices, 0),
                    targets.take(indices, 0),
                    learning_rate,
                    self.training.weight_decay,
                )
                symbols_seen += len(indices) * self.shape.stride
        if symbols_seen:
            updated_indices = np.flatnonzero(optimiser.vector != weight_vector)
            weighted_values = (
                optimiser.vector[updated_indices].astype(np.float64) * symbols_seen
            )
            yield pa.record_batch(
                {
                    "place": updated_indices,
                    "sum": weighted_values,
                    "seen": np.full(len(updated_indices), symbols_seen),
                }
            )

    def _rate(self, symbols_seen: int, steps: int) -> float:
        """Return the learning rate: linear decay across all phases, with a warm-up while Adam's moments stabilise."""
        progress = self.done + self.share * min(
            symbols_seen / (self.passes * self.expected_symbols), 1
        )
        return float(
            self.training.learning_rate
            * max(1 - progress, 0.02)
            * min((steps + 1) / 5, 1)
        )


def _assign_phase(n_phases: int, training: TrainingConfig) -> Column:
    hash_fraction = (
        pmod(xxhash64("doc_id", "n_tokens", lit(training.seed)), lit(2**40)) / 2**40
    )
    phase_index = 1 + floor(
        (hash_fraction - training.warm_up_share)
        / (1 - training.warm_up_share)
        * n_phases
    )
    return (
        when(col("held_out"), _HELD_OUT_PHASE)
        .otherwise(greatest(phase_index, lit(0)))
        .cast("int")
    )


def _train_and_average_replicas(
    phase_df: DataFrame, weight_vector: np.ndarray, phase: _TrainingPhase
) -> np.ndarray:
    """Train one replica per partition, collecting only each weight's mean over the replicas that updated it."""
    updates_df = phase_df.select("symbols").mapInArrow(
        lambda batches: phase.learn(weight_vector, batches),
        "place long, sum double, seen long",
    )
    mean_weights = (
        updates_df.groupBy("place")
        .agg((F.sum("sum") / F.sum("seen")).alias("weight"))
        .toArrow()
    )
    averaged = weight_vector.copy()
    averaged[mean_weights["place"].to_numpy()] = mean_weights["weight"].to_numpy()
    return averaged


def _score_encoded_documents(
    encoded_df: DataFrame,
    weight_vector: np.ndarray,
    shape: ModelConfig,
    end_symbol: int,
) -> DataFrame:
    keep_cols = [
        "row_no",
        "doc_id",
        "held_out",
        "n_tokens",
        "head_known",
        "head_log_counts",
        "n_subwords",
    ]
    batch_size = max(_SCORING_SYMBOLS // shape.stride, 1)

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = attention.unpack_weights(weight_vector, shape)
        for batch in slice_batches(batches, "symbols", _SLICE_BYTES):
            inputs, targets, doc_indices = _batch_to_windows(batch, shape, end_symbol)
            window_log_probs = [
                attention.ForwardPass(
                    weights,
                    shape,
                    inputs[i : i + batch_size],
                    targets[i : i + batch_size],
                ).log_probabilities()
                for i in range(0, len(inputs), batch_size)
            ]
            scores = np.bincount(
                doc_indices, np.concatenate(window_log_probs).sum(axis=1)
            ) / math.log(10)
            yield batch.select(keep_cols).append_column("score", pa.array(scores))

    schema = encoded_df.select(
        *keep_cols, lit(None).cast("double").alias("score")
    ).schema
    return encoded_df.select(*keep_cols, "symbols").mapInArrow(score_batches, schema)


def _batch_to_windows(batch: pa.RecordBatch, shape: ModelConfig, end_symbol: int):
    """Split a batch of encoded texts into context windows. The EOS symbol also serves as left padding."""
    encoded_texts = batch["symbols"].to_pylist()
    lengths = (
        np.array([len(text) for text in encoded_texts]) // shape.symbol_type.itemsize
    )
    return attention.build_windows(
        np.frombuffer(b"".join(encoded_texts), shape.symbol_type),
        lengths,
        shape,
        end_symbol,
    )
