"""Test spaced-seed matching against brute-force alignment and on injected passages with substitutions."""

import random
from itertools import combinations

import duckdb
import pytest

from ledgertape.llm import decontamination, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    documents,
    generate_text,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    make_df,
    sort_rows,
    collect_rows,
    settings,
)

BENCHMARK_WORDS = [f"word{i}" for i in range(13)]


def make_benchmark(spark, items):
    return make_df(spark, "item_id BIGINT, text STRING", items)


def get_contamination_flags(spark, texts, items) -> list[bool]:
    flags = decontamination.flag_contaminated(
        documents(spark, texts), make_benchmark(spark, enumerate(items))
    )
    return [
        contaminated
        for _, contaminated in collect_rows(flags, "doc_id", "contaminated")
    ]


def test_query_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.read_parquet(f"{sample_dir}/{name}.parquet").create_view(name)
        expected = sorted(
            connection.execute(queries.BENCHMARK_CONTAMINATION_SQL).fetchall()
        )
    assert collect_rows(queries.benchmark_contamination(spark, sample_dir)) == expected
    assert 0 < sum(row[1] for row in expected) < len(expected) / 10


def test_tolerates_at_most_two_substitutions(spark):
    cases = [
        positions for count in range(4) for positions in combinations(range(13), count)
    ]
    texts = [
        " ".join(
            "other" if i in positions else word
            for i, word in enumerate(BENCHMARK_WORDS)
        )
        for positions in cases
    ]
    assert get_contamination_flags(spark, texts, [" ".join(BENCHMARK_WORDS)]) == [
        len(positions) <= 2 for positions in cases
    ]


def test_ignores_case_and_punctuation_and_skips_too_short_items(spark):
    short = "où est la très grande gare du nord"
    too_short = "what is the capital of that country"
    texts = [
        f"{generate_text(0, 30_000)} «{',  '.join(BENCHMARK_WORDS).upper()}»",
        f"Alors, {short.upper()}?",
        short[3:],
        too_short,
    ]
    assert get_contamination_flags(
        spark, texts, [" ".join(BENCHMARK_WORDS), short, too_short]
    ) == [True, True, False, False]


def test_overlaps_match_brute_force_with_benchmark_split_into_blocks(spark):
    rng = random.Random(0)
    texts, items = (
        [rng.choices("aab", k=rng.randrange(13, 40)) for _ in range(count)]
        for count in (20, 16)
    )
    expected = []
    for doc_id, text in enumerate(texts):
        for item_id, item in enumerate(items):
            windows = [
                (start, n_mismatches)
                for start in range(len(text) - 12)
                for offset in range(len(item) - 12)
                if (
                    n_mismatches := sum(
                        text[start + i] != item[offset + i] for i in range(13)
                    )
                )
                <= 2
            ]
            if windows:
                starts, mismatches = zip(*windows)
                expected.append(
                    (
                        doc_id,
                        item_id,
                        len(set(starts)),
                        min(starts),
                        max(starts) + 13,
                        min(mismatches),
                    )
                )
    with settings(spark, LARGE_SCALE_SETTINGS):
        overlaps = decontamination.find_overlaps(
            documents(spark, map(" ".join, texts)),
            make_benchmark(spark, enumerate(map(" ".join, items))),
        )
    assert collect_rows(overlaps.drop("doc_key")) == expected != []


def test_repeated_token_runs_do_not_cause_join_explosion(spark):
    """Pairing every position in the two runs would take billions of comparisons."""
    overlaps = decontamination.find_overlaps(
        documents(spark, ["0 " * 2_000]), make_benchmark(spark, [(1, "0, " * 50_000)])
    )
    assert collect_rows(overlaps.drop("doc_key")) == [(0, 1, 2_000 - 12, 0, 2_000, 0)]


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="masks"):
        decontamination.SeedConfig(masks=("11111111",))


def test_handles_edge_case_rows(spark, odd_docs):
    items = make_benchmark(
        spark,
        [
            (5, generate_text(1, 20)),
            (5, generate_text(1, 20)),
            (None, generate_text(11, 20)),
            (6, None),
            (7, ""),
        ],
    )
    contaminated_indices = (0, 1, 2, 12)
    flags = decontamination.flag_contaminated(odd_docs, items)
    expected = [
        (row[0], i in contaminated_indices, [5] * (i < 3))
        for i, row in enumerate(EDGE_CASE_ROWS)
    ]
    assert collect_rows(flags, "doc_id", "contaminated", "item_ids") == sort_rows(
        expected
    )
    clean_rows = [
        (*row, *CONFLICTING_COLUMNS)
        for i, row in enumerate(EDGE_CASE_ROWS)
        if i not in contaminated_indices
    ]
    assert collect_rows(
        decontamination.drop_contaminated(odd_docs, items)
    ) == sort_rows(clean_rows)


def test_handles_empty_corpus_and_empty_benchmark(spark):
    assert get_contamination_flags(spark, [], [" ".join(BENCHMARK_WORDS)]) == []
    assert get_contamination_flags(spark, [" ".join(BENCHMARK_WORDS)], []) == [False]
