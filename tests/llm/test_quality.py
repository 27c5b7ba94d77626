"""Tests for the compression classifier's accuracy and calibration on held-out documents."""

import zlib
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql.functions import col, crc32, when

from ledgertape.llm import quality, queries
from tests.llm.corpus import EDGE_CASE_ROWS, documents, generate_text, read_table_rows
from tests.support import (
    LARGE_SCALE_SETTINGS,
    make_df,
    sort_rows,
    collect_rows,
    settings,
)

LABELS_SCHEMA = "doc_id BIGINT, quality INT"


def test_held_out_scores_are_accurate_and_calibrated(spark, sample_dir):
    larger_sample_dir = str(Path(sample_dir).with_name("sf0.1"))
    labels = {
        doc_id: label
        for doc_id, label, _ in read_table_rows(larger_sample_dir, "labels")
    }
    scores = queries.quality_scores(spark, larger_sample_dir).collect()
    assert all(
        row.held_out == (zlib.crc32(str(row.doc_id).encode()) % 4 == 2)
        for row in scores
    )
    assert all(row.predicted == (row.score >= 0.7) for row in scores)
    held_out_rows = [
        (labels[row.doc_id], row.score, row.predicted)
        for row in scores
        if row.held_out and row.doc_id in labels
    ]
    label, score, predicted = np.array(held_out_rows).T
    assert predicted[label == 1].mean() > 0.97 and predicted[label == 0].mean() < 0.1
    assert (
        score.mean() == pytest.approx(label.mean(), abs=0.02)
        and np.mean((score - label) ** 2) < 0.02
    )


def test_held_out_labels_do_not_affect_scores(spark, sample_dir, tmp_path):
    is_held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    flipped_label = when(is_held_out, 1 - col("quality")).otherwise(col("quality"))
    labels = queries.read_table(spark, sample_dir, "labels")
    labels.withColumn("quality", flipped_label).write.parquet(
        str(tmp_path / "labels.parquet")
    )
    (tmp_path / "documents.parquet").symlink_to(Path(sample_dir, "documents.parquet"))
    assert collect_rows(queries.quality_scores(spark, str(tmp_path))) == collect_rows(
        queries.quality_scores(spark, sample_dir)
    )


def test_labels_define_positive_class_and_sample_limit_caps_model_size(spark):
    docs = documents(
        spark,
        [
            generate_text(n, 200).upper() if n % 2 else generate_text(n, 200)
            for n in range(120)
        ],
    )
    for positive_parity in (0, 1):
        model = quality.train(
            docs,
            make_df(
                spark,
                LABELS_SCHEMA,
                [(n, int(n % 2 == positive_parity)) for n in range(80)],
            ),
            15_000,
        )
        assert collect_rows(quality.filter_by_quality(docs, model), "doc_id") == [
            (n,) for n in range(positive_parity, 120, 2)
        ]
        assert 0 < len(model.good) <= 15_000


def test_model_is_unchanged_when_labels_are_too_large_to_broadcast(spark):
    docs = documents(
        spark,
        [
            generate_text(n % 50, 100).upper() if n % 2 else generate_text(n % 50, 100)
            for n in range(120)
        ],
    )
    labels = make_df(spark, LABELS_SCHEMA, [(n, n % 2) for n in range(80)])
    model = quality.train(docs, labels)
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert quality.train(docs, labels) == model
    assert model.good and model.bad and model.weights[1] > 0


def test_handles_edge_case_rows_and_labels(spark, odd_docs):
    labels = [
        (1, 1),
        (1, 1),
        (2, 0),
        (2, 1),
        (3, 0),
        (4, None),
        (7, 1),
        (8, 0),
        (9, 1),
        (None, 1),
        (99, 0),
    ]
    scores = collect_rows(
        quality.classify(
            odd_docs, quality.train(odd_docs, make_df(spark, LABELS_SCHEMA, labels))
        )
    )
    assert [row[:1] for row in scores] == sort_rows(row[:1] for row in EDGE_CASE_ROWS)
    scores_by_id = {doc_id: score for doc_id, score, _ in scores}
    assert (
        all(0 <= score <= 1 for score in scores_by_id.values())
        and scores_by_id[1] == scores_by_id[2]
        and scores_by_id[3] == scores_by_id[4]
    )


def test_handles_empty_labels_and_empty_input(spark, odd_docs, no_docs):
    model = quality.train(no_docs, make_df(spark, LABELS_SCHEMA, []))
    assert set(collect_rows(quality.classify(odd_docs, model), "score")) == {(0.5,)}
    assert quality.classify(no_docs, model).isEmpty()
