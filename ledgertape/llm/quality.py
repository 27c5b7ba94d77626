"""Compression-based document quality classifier.

One Zstandard dictionary is trained on good documents and one on bad documents. The full text is compressed with each
in 1 KiB chunks, because a long text's internal repetition would otherwise outweigh the dictionary. The main feature,
``evidence``, is the bytes saved by the good dictionary per byte of text. Logistic regression calibrates it into a
probability (Platt, 1999), with shortness as a second feature because short texts give little signal. Calibration uses
labelled documents held out from dictionary training, since a dictionary overfits its training data.

An empty or null text has zero evidence and scores like the shortest texts. Null labels are ignored and documents with
conflicting labels are excluded from training. Duplicate labels are deduplicated, so each document row counts once.
With no labels, every score is 0.5.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, exp, length, lit, pmod, xxhash64
from xxhash import xxh64_intdigest

from ledgertape.llm.batches import map_rows, text_bytes
from ledgertape.scaling.skew import fits_broadcast, ensure_min_parallelism
from ledgertape.sources.folders import materialize

THRESHOLD = 0.7
# Approximate per-class limit on dictionary training data, sampled as whole documents.
SAMPLE_BYTES = 2**23
DICTIONARY_BYTES = 2**18

_COMPRESSION_LEVEL = 3
_CHUNK_BYTES = 1024
# Zstandard needs several chunks to train on. Below this size, the raw chunks are used as the dictionary.
_MIN_TRAINING_BYTES = 16 * _CHUNK_BYTES
# Smoothing constant: a text of this length gets half the evidence per byte of a long one.
_SHORT_BYTES = 128
_EVIDENCE_STEP, _SHORTNESS_STEP = 0.002, 0.05
_LABEL_ROW_BYTES = 48


@dataclass(frozen=True)
class QualityModel:
    """Two compression dictionaries and the regression weights (intercept, evidence, shortness). Under 1 MB."""

    bad: bytes
    good: bytes
    weights: tuple[float, float, float] = (0.0, 0.0, 0.0)

    def evidence(self, column: str = "text") -> Column:
        """Return the compressed size with the bad dictionary minus that with the good one, normalised to -1..1."""
        dictionaries = self.bad, self.good

        def build_scorer():
            bad, good = map(_build_compressor, dictionaries)

            def compute_savings_per_byte(text: bytes) -> float:
                savings = sum(
                    len(bad.compress(chunk)) - len(good.compress(chunk))
                    for chunk in _split_into_chunks(text)
                )
                return savings / (len(text) + _SHORT_BYTES)

            return compute_savings_per_byte

        return map_rows(build_scorer, "double", text_bytes(column))

    def score(self, column: str = "text") -> Column:
        """Return the probability that the text is high quality."""
        intercept, evidence_coef, shortness_coef = self.weights
        return 1 / (
            1
            + exp(
                -(
                    intercept
                    + evidence_coef * self.evidence(column)
                    + shortness_coef * _shortness_feature(column)
                )
            )
        )


def train(
    docs: DataFrame, labels: DataFrame, sample_bytes: int = SAMPLE_BYTES
) -> QualityModel:
    """Train a model from ``labels``, which has ``doc_id`` and a ``quality`` of 0 or 1.

    Dictionaries are trained on a sample chosen by text hash: up to half of each class, capped at about
    ``sample_bytes``. The remaining labelled documents are aggregated into a bounded histogram for calibration.

    Features are computed before the label join to avoid shuffling text. If the labels are small enough to broadcast,
    unlabelled texts are filtered out first; the model is the same either way.
    """
    doc_labels = labels.groupBy("doc_id").agg(
        avg(col("quality").cast("int")).alias("label")
    )
    doc_labels = materialize(
        doc_labels.filter(col("label").isin(0, 1)).withColumn(
            "label", col("label").cast("int")
        )
    )
    texts = docs.select("doc_id", "text")
    if fits_broadcast(doc_labels, lit(_LABEL_ROW_BYTES)):
        doc_labels = broadcast(doc_labels)
        texts = texts.join(doc_labels, "doc_id", "semi")
    sample_key = pmod(xxhash64(text_bytes()), lit(2**53)) / 2**53
    texts = texts.withColumns({"size": length(text_bytes()), "draw": sample_key})

    labelled = materialize(texts.drop("text").join(doc_labels, "doc_id"))
    class_bytes = dict(labelled.groupBy("label").sum("size").collect())
    sample_fractions = [
        min(0.5, sample_bytes / (class_bytes.get(label) or 1)) for label in (0, 1)
    ]
    in_sample = (col("draw") < lit(sample_fractions)[col("label")]) & (
        col("size") <= sample_bytes // 8
    )

    # Deduplicate the sample by text so that ``sample_bytes`` also bounds this broadcast.
    sample_ids = broadcast(
        labelled.filter(in_sample)
        .groupBy("label", "draw")
        .agg(F.min("doc_id").alias("doc_id"))
    )
    sample = (
        texts.join(sample_ids, ["doc_id", "draw"])
        .select("label", text_bytes())
        .distinct()
        .collect()
    )
    model = QualityModel(
        *(
            _build_dictionary(
                bytes(text) for text_label, text in sample if text_label == label
            )
            for label in (0, 1)
        )
    )

    def round_to_step(value: Column, step: float) -> Column:
        return F.round(value / step) * step

    histogram = (
        texts.select(
            "doc_id",
            "size",
            "draw",
            model.evidence().alias("evidence"),
            _shortness_feature().alias("shortness"),
        )
        .join(doc_labels, "doc_id")
        .filter(~in_sample)
        .groupBy(
            round_to_step(col("evidence"), _EVIDENCE_STEP),
            round_to_step(col("shortness"), _SHORTNESS_STEP),
            "label",
        )
        .count()
    )
    return QualityModel(
        model.bad,
        model.good,
        _fit_logistic_regression(np.array(sorted(histogram.collect())).reshape(-1, 4)),
    )


def classify(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return each row's ``doc_id``, ``score`` and ``predicted``: 1 if the score is at least ``threshold``, else 0."""
    scored = ensure_min_parallelism(docs).select("doc_id", model.score().alias("score"))
    return scored.withColumn("predicted", (col("score") >= threshold).cast("int"))


def filter_by_quality(
    docs: DataFrame, model: QualityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return the rows of ``docs`` that score at least ``threshold``, keeping all columns."""
    return ensure_min_parallelism(docs).filter(model.score() >= threshold)


def _shortness_feature(column: str = "text") -> Column:
    return _SHORT_BYTES / (length(text_bytes(column)) + float(_SHORT_BYTES))


def _split_into_chunks(text: bytes) -> Iterator[bytes]:
    return (
        text[start : start + _CHUNK_BYTES]
        for start in range(0, len(text), _CHUNK_BYTES)
    )


def _build_dictionary(texts: Iterable[bytes]) -> bytes:
    """Build a Zstandard dictionary from distinct chunks, sorted by hash so that input order does not matter."""
    chunks = sorted(
        {chunk for text in texts for chunk in _split_into_chunks(text)},
        key=xxh64_intdigest,
    )
    if (n_bytes := sum(map(len, chunks))) < _MIN_TRAINING_BYTES:
        return b"".join(chunks)
    size = min(DICTIONARY_BYTES, n_bytes // 4)
    return zstandard.train_dictionary(
        size, chunks, k=256, d=8, split_point=1.0, level=_COMPRESSION_LEVEL
    ).as_bytes()


def _build_compressor(dictionary: bytes) -> zstandard.ZstdCompressor:
    dict_data = zstandard.ZstdCompressionDict(dictionary) if dictionary else None
    return zstandard.ZstdCompressor(
        level=_COMPRESSION_LEVEL,
        dict_data=dict_data,
        write_dict_id=False,
        write_content_size=False,
    )


def _fit_logistic_regression(histogram: np.ndarray) -> tuple[float, float, float]:
    """Fit by Newton's method with step halving. Weak L2 regularisation keeps weights finite for separable classes."""
    evidence, shortness, label, count = histogram.T
    features = np.stack([np.ones_like(evidence), evidence, shortness], axis=1)
    l2_penalty = np.diag([1 / 5**2, 1 / 200**2, 1 / 5**2])

    def loss(weights: np.ndarray) -> float:
        return (
            count @ np.logaddexp(0, (1 - 2 * label) * (features @ weights))
            + weights @ l2_penalty @ weights / 2
        )

    weights, previous_loss = np.zeros(3), math.inf
    while previous_loss - (current_loss := loss(weights)) > 1e-9 * (1 + current_loss):
        probs = (1 + np.tanh(features @ weights / 2)) / 2
        gradient = features.T @ (count * (probs - label)) + l2_penalty @ weights
        step = np.linalg.solve(
            (features.T * (count * probs * (1 - probs))) @ features + l2_penalty,
            gradient,
        )
        while loss(weights - step) > current_loss:
            step /= 2
        weights, previous_loss = weights - step, current_loss
    return tuple(weights.tolist())
