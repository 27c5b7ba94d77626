"""Sample documents from possibly overlapping sources to match target mixture weights.

A document's *pattern* is the set of sources it belongs to. Spark sums the word counts per pattern, a min-cost flow
allocates each pattern's words to its sources, and Spark then samples the documents in a seeded order. Every document
in a pattern is sampled once before any is repeated, and each copy counts towards exactly one source.

Sizes are word counts; an empty or null text has size 0. Null is treated as a regular source and sorts last. Documents
with an empty source list, or whose sources have no weight, are not sampled. Duplicate rows are separate documents.
The order depends only on the seed, ids and texts, so results are deterministic regardless of input partitioning.
"""

import json
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass
from itertools import accumulate

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_repeat,
    array_sort,
    broadcast,
    coalesce,
    col,
    explode,
    get,
    least,
    lit,
    min_by,
    regexp_count,
    sequence,
    struct,
    to_json,
    transform,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import ArrayType, StructType

from ledgertape.llm import flow
from ledgertape.llm.flow import Source
from ledgertape.llm.rows import (
    WORD_PATTERN,
    content_key,
    with_row_id,
    select_rows_by_key,
    text_or_empty,
    unique_column_name,
    with_running_total,
)
from ledgertape.sources.folders import materialize

_PLAN_SCHEMA = (
    "pattern string, pattern_size long, passes int, rest long, "
    "sources array<struct<source: string, source_size: long, target: double, through: long>>"
)


@dataclass(frozen=True)
class MixConfig:
    """Mixture settings. ``weights`` maps sources to weights, or is a function from the sorted sources to that mapping.

    The mix targets ``scale`` times the corpus word count, subject to ``max_repeats``. The flow is solved on the driver,
    so having more than ``max_patterns`` patterns raises an error instead of collecting them all.
    """

    weights: Mapping[Source, float] | Callable[[list[Source]], Mapping[Source, float]]
    scale: float = 1.0
    max_repeats: int = 2
    seed: int = 0
    max_patterns: int = 200_000


def plan_mix(
    docs: DataFrame,
    config: MixConfig,
    source: str = "source",
    carry: Sequence[Column] = (),
) -> DataFrame:
    """Return each row's ``doc_id``, ``size``, ``copies``, ``drawn_for`` (the source of each copy) and ``sources``.

    ``source`` names a string or string array column. ``sources`` holds each source's ``source_size`` and ``target``.
    ``carry`` lists narrow named expressions over ``docs`` to pass through to the output.
    """
    is_array = isinstance(docs.schema[source].dataType, ArrayType)
    source_array = (coalesce(source, array()) if is_array else array(source)).cast(
        "array<string>"
    )
    metadata_df = with_row_id(
        docs.select(
            struct("doc_id", *carry).alias("carried"),
            regexp_count(text_or_empty(), lit(WORD_PATTERN)).cast("long").alias("size"),
            to_json(array_sort(array_distinct(source_array))).alias("pattern"),
            xxhash64(lit(config.seed), "doc_id", text_or_empty()).alias("draw"),
        )
    )
    pattern_plans_df = broadcast(
        _plan_patterns(
            docs.sparkSession,
            _collect_pattern_sizes(metadata_df, config.max_patterns),
            config,
        )
    )
    cumulative_df = materialize(
        with_running_total(
            metadata_df, ["pattern"], ["draw", "carried", "row_no"], "size"
        )
    )
    planned_df = cumulative_df.join(pattern_plans_df, "pattern")

    has_extra_copy = (col("through") <= col("rest")) & (col("rest") > 0) | col(
        "row_no"
    ).eqNullSafe(col("filler"))
    return (
        planned_df.join(
            broadcast(_select_filler_documents(planned_df)), "pattern", "left"
        )
        .withColumn("copies", col("passes") + has_extra_copy.cast("int"))
        .select(
            "carried.*",
            "size",
            "copies",
            transform(
                array_repeat(lit(0), "copies"),
                lambda _, copy_index: _assign_source(copy_index),
            ).alias("drawn_for"),
            transform("sources", lambda entry: entry.dropFields("through")).alias(
                "sources"
            ),
        )
    )


def mix_documents(
    docs: DataFrame, config: MixConfig, source: str = "source"
) -> DataFrame:
    """Return the sampled rows of ``docs`` with all their columns, one row per planned copy."""
    plan_df = plan_mix(docs, config, source, carry=[content_key().alias("row_key")])
    copies_col = unique_column_name(docs, "copies")
    sampled_df = select_rows_by_key(
        docs,
        plan_df.where(col("copies") > 0).select(
            "row_key", col("copies").alias(copies_col)
        ),
    )
    return sampled_df.withColumn(
        copies_col, explode(sequence(lit(1), copies_col))
    ).drop(copies_col)


def _collect_pattern_sizes(df: DataFrame, max_patterns: int) -> dict[str, int]:
    sizes = df.groupBy("pattern").sum("size").take(max_patterns + 1)
    if len(sizes) > max_patterns:
        raise ValueError(
            f"The documents have over {max_patterns} combinations of sources; merge some sources."
        )
    return dict(sorted(sizes))


def _plan_patterns(
    spark: SparkSession, sizes: Mapping[str, int], config: MixConfig
) -> DataFrame:
    """Return each pattern's full ``passes``, remainder in words (``rest``) and cumulative allocation per source."""
    pattern_sources = {pattern: tuple(json.loads(pattern)) for pattern in sizes}
    sources = sorted(
        {source for members in pattern_sources.values() for source in members},
        key=lambda name: (name is None, name),
    )
    source_sizes = dict.fromkeys(sources, 0)
    for pattern, size in sizes.items():
        for source in pattern_sources[pattern]:
            source_sizes[source] += size

    weights = config.weights(sources) if callable(config.weights) else config.weights
    targets = flow.compute_capped_targets(
        source_sizes, weights, config.scale * sum(sizes.values()), config.max_repeats
    )
    quotas = {source: round(target) for source, target in targets.items()}
    allocations = flow.solve_min_cost_flow(
        {pattern_sources[pattern]: size for pattern, size in sizes.items()},
        quotas,
        config.max_repeats,
    )

    def build_plan_row(pattern: str, size: int) -> tuple:
        members = pattern_sources[pattern]
        allocation = allocations[pattern_sources[pattern]]
        upper_bounds = zip(
            members, accumulate(allocation[source] for source in members)
        )
        source_entries = [
            (source, source_sizes[source], targets[source], bound)
            for source, bound in upper_bounds
        ]
        return pattern, size, *divmod(allocation.total(), size or 1), source_entries

    schema = StructType.fromDDL(_PLAN_SCHEMA)
    plan_rows = [
        dict(zip(schema.names, build_plan_row(pattern, size)))
        for pattern, size in sizes.items()
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(plan_rows, to_arrow_schema(schema)), schema
    )


def _select_filler_documents(planned_df: DataFrame) -> DataFrame:
    """Select the remaining document closest in size to the shortfall in each pattern's final pass.

    A document qualifies only if adding it brings the pattern closer to its allocation.
    """
    candidates_df = planned_df.where(col("through") > col("rest"))
    gaps_df = candidates_df.groupBy("pattern").agg(
        F.max(col("rest") - col("through") + col("size")).alias("gap")
    )
    size_error = F.abs(col("size") - col("gap"))
    return (
        candidates_df.join(broadcast(gaps_df), "pattern")
        .where(size_error < col("gap"))
        .groupBy("pattern")
        .agg(min_by("row_no", struct(size_error, "through")).alias("filler"))
    )


def _assign_source(copy_index: Column) -> Column:
    """Return the source whose word range contains the midpoint of a document copy.

    A pattern's passes are concatenated and split into consecutive ranges, one per source.
    """
    total_allocated = col("passes") * col("pattern_size") + col("rest")
    midpoint = least(
        copy_index * col("pattern_size") + col("through") - col("size") / 2,
        total_allocated - 0.5,
    )
    return get(F.filter("sources", lambda entry: entry["through"] > midpoint), 0)[
        "source"
    ]
