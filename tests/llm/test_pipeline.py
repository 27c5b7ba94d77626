"""End-to-end pipeline tests with injected documents, and per-stage tests with edge-case and empty tables."""

import random
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import col, raise_error

import corpus_pipeline
from ledgertape.sources.folders import materialize
from tests.llm.corpus import DOCUMENTS_SCHEMA, make_document, read_table_rows
from tests.support import make_df


def test_drops_injected_bad_documents_and_shards_clean_documents(
    spark, sample_dir, tmp_path
):
    rows = read_table_rows(sample_dir, "documents")
    high_quality_ids = {
        doc_id
        for doc_id, quality, _ in read_table_rows(sample_dir, "labels")
        if quality
    }
    words = " ".join(
        text
        for doc_id, text, lang, *_ in rows
        if doc_id in high_quality_ids and lang == "en"
    ).split()
    clean_text, leak_prefix, junk_base = (
        " ".join(random.Random(seed).choices(words, k=3_000)) for seed in range(3)
    )
    passage = read_table_rows(sample_dir, "benchmark")[0][1]
    # Synthetic documents: a clean text, its exact and near duplicates, a benchmark leak and low-quality text.
    injected_texts = [
        clean_text,
        clean_text,
        f"{clean_text} more",
        f"{leak_prefix} {passage}",
        junk_base.upper().replace(" ", "!! "),
    ]
    rows += [
        make_document(doc_id, text, source="planted")
        for doc_id, text in enumerate(injected_texts, 10_000)
    ]
    make_df(spark, DOCUMENTS_SCHEMA, rows).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    for name in ("labels.parquet", "benchmark.parquet"):
        (tmp_path / name).symlink_to(Path(sample_dir, name))

    result = corpus_pipeline.run(spark, str(tmp_path)).collect()
    counts_by_id = Counter(row.doc_id for row in result)
    assert [counts_by_id[doc_id] for doc_id in range(10_000, 10_005)] == [2, 0, 0, 0, 0]
    assert {row[:5] for row in result} <= set(rows) and set(counts_by_id.values()) == {
        1,
        2,
    }
    assert len(high_quality_ids & set(counts_by_id)) > 0.75 * len(high_quality_ids)
    assert len({(row.shard, row.slot) for row in result}) == len(result)
    assert {row.shard for row in result} == set(range(8))


def test_stages_preserve_columns_of_edge_case_rows(spark, sample_dir, odd_docs):
    sample_docs = make_df(
        spark, DOCUMENTS_SCHEMA, read_table_rows(sample_dir, "documents")[:30]
    )
    docs = odd_docs.unionByName(sample_docs, allowMissingColumns=True)
    for _, stage in corpus_pipeline.STAGES:
        docs = materialize(stage(spark, docs, sample_dir))
    assert docs.columns == [*odd_docs.columns, "shard", "slot"] and not docs.isEmpty()


def test_every_stage_handles_empty_input(spark, sample_dir, no_docs):
    assert all(
        stage(spark, no_docs, sample_dir).isEmpty()
        for _, stage in corpus_pipeline.STAGES
    )


def test_failed_run_resumes_from_last_checkpoint(
    spark, sample_dir, tmp_path, monkeypatch
):
    calls = []

    def filter_english(spark, docs, sf_dir):
        calls.append("choose")
        return docs.filter(col("lang") == "en")

    def assign_shards_failing_once(spark, docs, sf_dir):
        calls.append("place")
        slot = (
            raise_error("lost").cast("long")
            if calls.count("place") == 1
            else col("doc_id")
        )
        return docs.withColumns({"shard": col("doc_id") % 2, "slot": slot})

    monkeypatch.setattr(
        corpus_pipeline,
        "STAGES",
        [("choose", filter_english), ("place", assign_shards_failing_once)],
    )
    with pytest.raises(Exception, match="lost"):
        corpus_pipeline.run_with_checkpoints(spark, sample_dir, str(tmp_path))
    output_path, rerun_path = (
        corpus_pipeline.run_with_checkpoints(spark, sample_dir, str(tmp_path))
        for _ in range(2)
    )
    assert output_path == rerun_path and calls == ["choose", "place", "place"]
    expected = [
        row for row in read_table_rows(sample_dir, "documents") if row[2] == "en"
    ]
    assert sorted(
        row[:5] for row in spark.read.parquet(output_path).collect()
    ) == sorted(expected)
