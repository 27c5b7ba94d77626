"""Build training shards from raw documents: filter by quality, deduplicate, decontaminate, mix and shard.

``sf_dir`` contains the Parquet tables ``documents``, ``labels`` and ``benchmark``. Every stage preserves its input
columns, regardless of name; the last adds ``shard`` and ``slot``. Null text is treated as empty, and empty input gives
empty output. See each stage's operator for tie-breaking and other null handling.

    python corpus_pipeline.py /corpus /corpus-built
"""

import argparse
import posixpath
from collections.abc import Callable
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from ledgertape.llm import decontamination, mixing, quality, sharding, simhash
from ledgertape.llm.queries import MIX_CONFIG, N_SHARDS, read_table
from ledgertape.session import build_session
from ledgertape.sources.folders import list_child_names, exists, scratch_scope, touch

_FINISHED = "_FINISHED"


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter with a quality classifier trained on the labelled documents. Duplicates are kept or dropped together."""
    model = quality.train(
        read_table(spark, sf_dir, "documents"), read_table(spark, sf_dir, "labels")
    )
    return quality.filter_by_quality(docs, model)


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the lowest id in each cluster of exact and near duplicates."""
    return simhash.drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark passage. Duplicates are kept or dropped together."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix config, so each row appears zero, one or two times."""
    return mixing.mix_documents(docs, MIX_CONFIG)


def shard(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign a shard and slot to every row, including duplicates. Use ``sharding.write_shards`` to write the files."""
    return sharding.shard_documents(docs, N_SHARDS)


STAGES = [
    ("quality", keep_good_quality),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("sharding", shard),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each result in shared scratch space."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        with scratch_scope() as scope:
            docs = scope.keep(stage(spark, docs, sf_dir))
    return docs


def run_with_checkpoints(spark: SparkSession, sf_dir: str, out_dir: str) -> str:
    """Like ``run``, but write stage checkpoints and the shard files to ``out_dir``. Returns the shard directory.

    Rerunning with the same ``out_dir`` resumes after the last completed step. Use a new directory for new input.
    """

    def write_stage(stage: Callable, df: DataFrame, path: str) -> None:
        stage(spark, df, sf_dir).write.parquet(path)

    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = spark.read.parquet(
            _write_checkpoint(spark, out_dir, name, partial(write_stage, stage, docs))
        )
    return _write_checkpoint(
        spark, out_dir, "shards", partial(sharding.write_shards, docs)
    )


def _write_checkpoint(
    spark: SparkSession, out_dir: str, step: str, write: Callable[[str], None]
) -> str:
    """Return the step's checkpoint path, writing it if needed. Each attempt uses a new path to avoid overwrites."""
    step_dir = posixpath.join(out_dir, step)
    attempts = [
        posixpath.join(step_dir, name) for name in list_child_names(spark, step_dir)
    ]
    if completed_attempts := [
        path for path in attempts if exists(spark, posixpath.join(path, _FINISHED))
    ]:
        return completed_attempts[0]
    path = posixpath.join(step_dir, f"attempt-{uuid4().hex}")
    with scratch_scope():
        write(path)
    touch(spark, posixpath.join(path, _FINISHED))
    return path


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Turn raw documents into training shards."
    )
    parser.add_argument(
        "tables",
        help="the folder of documents.parquet, labels.parquet and benchmark.parquet",
    )
    parser.add_argument(
        "out", help="where to build; name the same folder again to resume"
    )
    args = parser.parse_args()
    print(run_with_checkpoints(build_session("corpus-pipeline"), args.tables, args.out))


if __name__ == "__main__":
    main()
