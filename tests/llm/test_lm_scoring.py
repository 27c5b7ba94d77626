"""Tests for attention model numerics, unigram baseline scores and scores on held-out documents."""

import math
import random
import zlib
from collections import Counter
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgertape.llm import attention, lm_scoring, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, read_table_rows, tokenize
from tests.support import LARGE_SCALE_SETTINGS, assert_same_rows, collect_rows, settings

MODEL_SHAPE = attention.ModelConfig(
    context=5, stride=3, width=4, hidden=6, classes=3, members=4
)
BASE_SCORE_COLUMNS = (
    "doc_id",
    "held_out",
    "n_tokens",
    "n_known",
    "train_tokens",
    "base_score",
)


@pytest.fixture
def vector():
    size = len(
        attention.init_weight_vector(MODEL_SHAPE, np.ones(MODEL_SHAPE.symbols), seed=0)
    )
    return np.random.default_rng(0).normal(0, 0.7, size)


def log_probabilities(vector, *texts, shape=MODEL_SHAPE) -> np.ndarray:
    inputs, targets, _ = attention.build_windows(
        np.concatenate(texts), np.array(list(map(len, texts))), shape, 0
    )
    return attention.ForwardPass(
        attention.unpack_weights(vector, shape), shape, inputs, targets
    ).log_probabilities()[targets >= 0]


def reference_base_scores(rows, is_held_out):
    tokenized_docs = [
        (doc_id, is_held_out(doc_id), [*tokenize(text), None])
        for doc_id, text, *_ in rows
    ]
    counts = Counter(
        token
        for _, held_out, tokens in tokenized_docs
        if not held_out
        for token in tokens
    )
    total = counts.total()
    for doc_id, held_out, tokens in tokenized_docs:
        score = sum(
            math.log10((counts[token] + 0.5) / (total + 0.5 * (len(counts) + 1)))
            for token in tokens
        )
        yield doc_id, held_out, len(tokens), sum(
            token in counts for token in tokens
        ), total, score


def test_windows_overlap_and_target_each_symbol_once():
    inputs, targets, text_indices = attention.build_windows(
        np.arange(1, 9), np.array([7, 1]), MODEL_SHAPE, 0
    )
    assert inputs.tolist() == [
        [0, 0, 0, 1, 2],
        [1, 2, 3, 4, 5],
        [4, 5, 6, 7, 0],
        [0, 0, 0, 8, 0],
    ]
    assert targets.tolist() == [[1, 2, 3], [4, 5, 6], [7, -1, -1], [8, -1, -1]]
    assert text_indices.tolist() == [0, 0, 0, 1]


@pytest.mark.parametrize("scale", [1, 8])
def test_next_symbol_probabilities_sum_to_one(vector, scale):
    weights = (vector * scale).astype(np.float32)
    next_log_probs = [
        log_probabilities(weights, [3, 1, 4, 1, symbol])[-1]
        for symbol in range(MODEL_SHAPE.symbols)
    ]
    assert np.exp(next_log_probs).sum() == pytest.approx(1, abs=1e-4)


def test_attention_is_causal_and_respects_text_boundaries(vector):
    original = log_probabilities(vector, [3, 1, 4, 1, 5, 9])
    modified = log_probabilities(vector, [3, 1, 4, 7, 5, 9])
    assert original[:3] == pytest.approx(modified[:3]) and original[5] != pytest.approx(
        modified[5]
    )
    assert log_probabilities(vector, [2, 7], [3, 1, 4, 1, 5, 9])[2:] == pytest.approx(
        original
    )


def test_gradient_matches_finite_differences(vector):
    text = np.random.default_rng(1).integers(0, MODEL_SHAPE.symbols, 20)
    inputs, targets, _ = attention.build_windows(text, np.array([20]), MODEL_SHAPE, 0)
    gradient = np.zeros_like(vector)
    forward = attention.ForwardPass(
        attention.unpack_weights(vector, MODEL_SHAPE), MODEL_SHAPE, inputs, targets
    )
    forward.write_gradient(attention.unpack_weights(gradient, MODEL_SHAPE))
    numerical_gradient = [
        (
            log_probabilities(vector - step, text)
            - log_probabilities(vector + step, text)
        ).mean()
        / 2e-6
        for step in np.eye(len(vector)) * 1e-6
    ]
    assert gradient == pytest.approx(numerical_gradient, abs=1e-6)


@pytest.mark.parametrize("rare", [2, 8, 11, 40_000])
def test_probabilities_with_rare_symbols_start_at_unigram_frequencies_and_stay_normalized(
    rare,
):
    shape = replace(MODEL_SHAPE, rare=rare)
    rng = np.random.default_rng(0)
    counts = rng.integers(0, 50, shape.symbols)
    texts = [[shape.symbols - 1, symbol] for symbol in range(shape.symbols)]
    initial_weights = attention.init_weight_vector(shape, counts, seed=0)
    initial_probs, random_weight_probs = (
        np.exp(log_probabilities(weights, *texts, shape=shape)[1::2])
        for weights in (initial_weights, rng.normal(0, 0.7, len(initial_weights)))
    )
    assert initial_probs == pytest.approx(
        (counts + 0.5) / (counts + 0.5).sum(), rel=1e-4
    )
    assert random_weight_probs.sum() == pytest.approx(1)


def test_rare_symbol_gradient_matches_finite_differences():
    shape = replace(MODEL_SHAPE, rare=11)
    rng = np.random.default_rng(1)
    vector = rng.normal(0, 0.7, sum(map(math.prod, shape.tensors)))
    text = rng.integers(0, shape.symbols, 40)
    gradient = np.zeros_like(vector)
    inputs, targets, _ = attention.build_windows(text, np.array([40]), shape, 0)
    forward = attention.ForwardPass(
        attention.unpack_weights(vector, shape), shape, inputs, targets
    )
    forward.write_gradient(attention.unpack_weights(gradient, shape))
    log_probs_minus, log_probs_plus = (
        np.array(
            [
                log_probabilities(vector + step, text, shape=shape).mean()
                for step in np.eye(len(vector)) * epsilon
            ]
        )
        for epsilon in (-1e-6, 1e-6)
    )
    assert gradient == pytest.approx(
        (log_probs_minus - log_probs_plus) / 2e-6, abs=1e-6
    )


def test_long_training_produces_no_subnormal_floats(vector):
    """Subnormals slow down arithmetic. Strong decay simulates a large corpus; symbol 7 occurs only in the first step."""
    optimizer = attention.Adam(vector.astype(np.float32), MODEL_SHAPE)
    for text in [[7, 1, 4, 1], *[[3, 1, 4, 1]] * 1000]:
        inputs, targets, _ = attention.build_windows(
            np.array(text), np.array([4]), MODEL_SHAPE, 0
        )
        optimizer.step(inputs, targets, rate=0.03, decay=3)
        magnitudes = np.abs([optimizer.vector, optimizer.mean, optimizer.square])
        assert magnitudes[magnitudes > 0].min() >= np.finfo(np.float32).smallest_normal
    assert log_probabilities(optimizer.vector, text).mean() > -math.log(
        MODEL_SHAPE.symbols
    )


def test_query_baseline_matches_reference_and_held_out_scores_are_near_baseline(
    spark, sample_dir
):
    scores = queries.language_model_scores(spark, sample_dir).toPandas()
    rows = read_table_rows(sample_dir, "documents")
    expected = reference_base_scores(
        rows, lambda doc_id: zlib.crc32(str(doc_id).encode()) % 5 == 1
    )
    assert_same_rows(scores[list(BASE_SCORE_COLUMNS)].itertuples(index=False), expected)
    held_out_scores = scores[scores.held_out]
    assert 0.8 < held_out_scores.score.sum() / held_out_scores.base_score.sum() < 1.07


def test_averaged_replicas_learn_word_order_that_unigram_baseline_ignores(spark):
    """The word after "and" can only be predicted from the word before "and"."""
    rng = random.Random(0)
    phrases = ["black and white", "up and down", "left and right", "day and night"]
    texts = [" ".join(rng.choices(phrases, k=300)) for _ in range(200)]
    swapped_text = (
        texts[0].replace("white", "@").replace("down", "white").replace("@", "down")
    )
    docs = documents(spark, [texts[0], swapped_text, *texts[1:]]).repartition(4)
    training_config = lm_scoring.TrainingConfig(
        batch_symbols=256, replica_symbols=20_000, warm_up_share=0.2
    )
    scores = lm_scoring.score_documents(
        docs, col("doc_id") < 2, training=training_config
    )
    original, swapped = scores.orderBy("doc_id").take(2)
    assert original.base_score == pytest.approx(swapped.base_score, rel=0.01)
    assert (
        original.score > original.base_score / 2
        and swapped.score < 1.5 * original.score
    )


def test_subwords_outside_softmax_are_distinguished_as_context_and_targets(spark):
    """The softmax fits only the end-of-text token, "and" and "then". Both held-out texts contain the same words."""
    rng = random.Random(0)
    phrases = ["black and white then", "up and down then", "left and right then"]
    texts = [" ".join(rng.choices(phrases, k=200)) for _ in range(50)]
    held_out = [
        "black and white then up and down then " * 50,
        "black and down then up and white then " * 50,
    ]
    scores = lm_scoring.score_documents(
        documents(spark, held_out + texts),
        col("doc_id") < 2,
        shape=attention.ModelConfig(classes=2, members=2),
        training=lm_scoring.TrainingConfig(batch_symbols=256),
    )
    original, swapped = scores.orderBy("doc_id").take(2)
    assert original.base_score == pytest.approx(swapped.base_score)
    assert (
        original.score > original.base_score / 2
        and swapped.score < 1.5 * original.score
    )


@pytest.mark.parametrize("head_words", [0, 30])
def test_edge_case_counts_are_independent_of_broadcast_vocabulary_size(
    odd_docs, head_words
):
    scores = lm_scoring.score_documents(
        odd_docs, col("doc_id") > 7, head_words=head_words
    )
    actual = collect_rows(scores, *BASE_SCORE_COLUMNS, "score")
    assert_same_rows(
        [row[:-1] for row in actual],
        reference_base_scores(EDGE_CASE_ROWS, lambda doc_id: (doc_id or 0) > 7),
    )
    assert all(-math.inf < row[-1] < 0 for row in actual)


def test_frequent_word_too_long_to_broadcast_is_salted_and_counted_exactly(spark):
    texts = [f"{'=' * 80} word{n} " * 5 for n in range(20)]
    with settings(spark, LARGE_SCALE_SETTINGS):
        scores = lm_scoring.score_documents(documents(spark, texts), col("doc_id") < 3)
        assert "_left_shard" in scores._jdf.queryExecution().optimizedPlan().toString()
        assert_same_rows(
            collect_rows(scores, *BASE_SCORE_COLUMNS),
            reference_base_scores(enumerate(texts), lambda doc_id: doc_id < 3),
        )


def test_handles_empty_training_set_and_empty_input(spark, no_docs):
    (row,) = lm_scoring.score_documents(
        documents(spark, ["two words"]), lit(True)
    ).collect()
    assert (row.n_tokens, row.n_known, row.train_tokens, row.base_score) == (3, 0, 0, 0)
    assert lm_scoring.score_documents(no_docs, lit(False)).isEmpty()
