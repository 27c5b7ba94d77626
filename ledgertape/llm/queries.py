"""Queries that run each operator with production settings, given a SparkSession and a directory of Parquet tables."""

import posixpath
from itertools import cycle

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    get,
    length,
    lit,
    lower,
    lpad,
    sha2,
    size,
)

from ledgertape.llm import (
    decontamination,
    extraction,
    lm_scoring,
    mixing,
    personal_data,
    quality,
    secret_scan,
    sharding,
    simhash,
)
from ledgertape.llm.rows import assign_fold, format_spans, text_or_empty
from ledgertape.sources.folders import create_scratch_folder

N_SHARDS = 8
# Weights cycle through 3, 1, 2 in source order. The total budget is 1.5 times the corpus size.
MIX_CONFIG = mixing.MixConfig(
    weights=lambda sources: dict(zip(sources, cycle((3, 1, 2)))),
    scale=1.5,
    max_repeats=2,
)

# DuckDB equivalent of ``benchmark_contamination`` for items of at least 13 tokens. Spaced seeds are not needed: with
# at most two substitutions, at least one of a window's three disjoint 4-grams matches exactly.
BENCHMARK_CONTAMINATION_SQL = r"""
WITH texts AS (
    SELECT is_item, id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS tokens
    FROM (SELECT false AS is_item, doc_id AS id, text FROM documents UNION SELECT true, item_id, text FROM benchmark)
), windows AS (
    SELECT is_item, id, start, list(token) OVER (PARTITION BY is_item, id ORDER BY start ROWS 12 PRECEDING) AS tokens
    FROM (SELECT is_item, id, generate_subscripts(tokens, 1) - 13 AS start, unnest(tokens) AS token FROM texts)
    QUALIFY start >= 0
), runs AS (
    SELECT *, unnest([hash(1, tokens[1:4]), hash(2, tokens[5:8]), hash(3, tokens[9:12])]) AS run FROM windows
), matches AS (
    SELECT DISTINCT d.id AS doc_id, i.id AS item_id, d.start
    FROM runs AS d
    JOIN runs AS i USING (run)
    WHERE i.is_item AND NOT d.is_item
        AND len(list_filter(list_zip(d.tokens, i.tokens), lambda pair: pair[1] <> pair[2])) <= 2
)
SELECT doc_id, count(start) > 0 AS contaminated, count(start) AS n_windows,
    coalesce(array_to_string(list_sort(list(DISTINCT item_id)), ','), '') AS items
FROM documents
LEFT JOIN matches USING (doc_id)
GROUP BY doc_id
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(posixpath.join(data_dir, f"{name}.parquet"))


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's probability under the word-count and attention models, holding out one of five folds."""
    return lm_scoring.score_documents(
        read_table(spark, data_dir, "documents"), held_out=assign_fold(5) == 1
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hexadecimal SimHash and near-duplicate cluster."""
    clusters = simhash.near_duplicate_classes(read_table(spark, data_dir, "documents"))
    return clusters.withColumn(
        "fingerprint", lower(lpad(F.hex("fingerprint"), 16, "0"))
    )


def hilbert_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard, slot and text checksum. Shards are balanced by byte size."""
    docs = read_table(spark, data_dir, "documents")
    assignments = sharding.assign_shards(
        docs, N_SHARDS, carry=[crc32(text_or_empty()).alias("text_crc32")]
    )
    strategy = lit("bytes").alias("law")
    grown_shard = lit(None).cast("int").alias("grown_shard")
    return assignments.select(
        "doc_id",
        "size",
        "text_crc32",
        strategy,
        "shard",
        "slot",
        grown_shard,
        "curve_index",
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain a benchmark passage and list the matching items."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    flags = decontamination.flag_contaminated(docs, benchmark)
    items = array_join(col("item_ids").cast("array<string>"), ",").alias("items")
    return flags.select("doc_id", "contaminated", "n_windows", items)


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Scan all documents for secrets, using a new ledger in a scratch directory."""
    ledger = secret_scan.ScanLedger(
        spark, posixpath.join(create_scratch_folder(spark, "ledger"), "blobs")
    )
    findings = ledger.scan(read_table(spark, data_dir, "documents"))
    return _build_span_report(
        findings, col("findings"), [rule.kind for rule in secret_scan.BASE_RULES]
    )


def main_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main article text from each page."""
    texts = extraction.extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return texts.select(
        "page_id", "url", "text", n_chars, "n_template_blocks", "n_furniture_blocks"
    )


def personal_data_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the personal data (PII) spans in each document."""
    findings = personal_data.find_personal_data(
        read_table(spark, data_dir, "documents")
    )
    return _build_span_report(
        findings,
        col("spans"),
        [recognizer.kind for recognizer in personal_data.BASE_RECOGNIZERS],
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality, holding out one of four folds from training."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    held_out = assign_fold(4) == 2
    scores = quality.classify(docs, quality.train(docs, labels.filter(~held_out)))
    return scores.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, with its source's size and target."""
    plan = mixing.plan_mix(
        read_table(spark, data_dir, "documents"), MIX_CONFIG
    ).withColumn("own", get("sources", 0))
    sampled_words = (col("size") * col("copies")).alias("taken")
    return plan.select(
        "doc_id",
        "size",
        "own.source_size",
        "own.target",
        sampled_words,
        "copies",
        "own.source",
    )


def _build_span_report(
    findings: DataFrame, spans: Column, base_kinds: list[str]
) -> DataFrame:
    """Return each document's span count per base kind, a SHA-256 of the base-kind spans, and all spans as text."""

    def filter_spans(*kinds: str) -> Column:
        return F.filter(spans, lambda span: span["kind"].isin(*kinds))

    return findings.select(
        "doc_id",
        *(
            size(filter_spans(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_spans(*base_kinds)), 256).alias("base_sha256"),
        format_spans(spans).alias("spans"),
    )
