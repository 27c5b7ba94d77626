"""Tests for source mixing: targets and flows against brute-force references, and document sampling."""

import random
from collections import Counter, defaultdict
from itertools import combinations, product

import pytest

from ledgertape.llm import flow, mixing, queries
from tests.llm.corpus import (
    CONFLICTING_COLUMNS,
    EDGE_CASE_ROWS,
    generate_text,
    read_table_rows,
    tokenize,
)
from tests.support import (
    LARGE_SCALE_SETTINGS,
    make_df,
    sort_rows,
    collect_rows,
    settings,
)


def reference_capped_allocation(sizes: dict, weights: dict, total: float) -> dict:
    capped = {}
    while True:
        uncapped = [source for source in sizes if source not in capped]
        shares = {
            s: (total - sum(capped.values()))
            * weights[s]
            / sum(map(weights.get, uncapped))
            for s in uncapped
        }
        if not (
            newly_capped := {
                source: 2 * sizes[source]
                for source in uncapped
                if shares[source] > 2 * sizes[source]
            }
        ):
            return capped | shares
        capped |= newly_capped


@pytest.mark.parametrize("seed", range(20))
def test_capped_targets_match_iterative_redistribution(seed):
    rng = random.Random(seed)
    sizes, weights = (
        {source: rng.choice(values) for source in "abcde"}
        for values in ([0, 5, 90, 400], [1, 2, 3])
    )
    total = sum(sizes.values()) * rng.choice([0.5, 1.5, 3])
    assert flow.compute_capped_targets(sizes, weights, total, 2) == pytest.approx(
        reference_capped_allocation(sizes, weights, total)
    )


@pytest.mark.parametrize("seed", range(20))
def test_solver_finds_min_cost_max_flow(seed):
    """With eight words per pattern, the nth word costs n. Supplies are feasible if every subset fits its sources' quotas."""
    rng = random.Random(seed)
    patterns = rng.sample(
        [pattern for size in (1, 2, 3) for pattern in combinations("abc", size)], 3
    )
    quotas = {source: rng.randrange(20) for source in "abc"}
    subsets = [subset for size in (1, 2, 3) for subset in combinations(range(3), size)]
    capacity = {
        subset: sum(map(quotas.get, {s for i in subset for s in patterns[i]}))
        for subset in subsets
    }

    def compute_objective(supplies):
        return -sum(supplies), sum(supply * (supply + 1) for supply in supplies)

    feasible = (
        supplies
        for supplies in product(range(17), repeat=3)
        if all(sum(supplies[i] for i in s) <= capacity[s] for s in capacity)
    )
    flows = flow.solve_min_cost_flow(dict.fromkeys(patterns, 8), quotas, max_repeats=2)
    assert compute_objective([flows[pattern].total() for pattern in patterns]) == min(
        map(compute_objective, feasible)
    )
    assert sum(flows.values(), Counter()) <= Counter(quotas)
    assert all(set(allocation) <= set(pattern) for pattern, allocation in flows.items())


def test_query_meets_each_source_target(spark, sample_dir):
    rows = read_table_rows(sample_dir, "documents")
    sizes = {
        doc_id: (source, len(tokenize(text))) for doc_id, text, _, source, _ in rows
    }
    source_sizes, sampled_sizes = Counter(), Counter()
    for source, size in sizes.values():
        source_sizes[source] += size
    weights = {
        source: (3, 1, 2)[i % 3] for i, source in enumerate(sorted(source_sizes))
    }
    targets = reference_capped_allocation(
        source_sizes, weights, 1.5 * source_sizes.total()
    )
    mix = queries.source_mix(spark, sample_dir).collect()
    assert {row.doc_id: (row.source, row.size) for row in mix} == sizes
    for row in mix:
        assert (row.source_size, row.target) == pytest.approx(
            (source_sizes[row.source], targets[row.source])
        )
        assert row.taken in (0, row.size, 2 * row.size)
        sampled_sizes[row.source] += row.taken
    assert sampled_sizes == pytest.approx(targets, rel=0.1)
    assert (
        sum(abs(sampled_sizes[source] - targets[source]) for source in targets)
        < 0.01 * sampled_sizes.total()
    )


def test_multi_source_documents_are_assigned_to_avoid_repeats(spark):
    """The quotas sample three quarters of every pattern, provided all multi-source documents are assigned to code."""
    memberships = [
        ["code"],
        ["web"],
        ["web"],
        ["web", "code", "web"],
        ["code", "web"],
        [],
        None,
    ]
    rows = [(n, generate_text(n, 10), memberships[n % 7]) for n in range(700)]
    docs = make_df(spark, "doc_id BIGINT, text STRING, tags ARRAY<STRING>", rows)

    def collect_plan(docs, seed):
        config = mixing.MixConfig({"code": 3, "web": 2}, scale=375 / 700, seed=seed)
        return collect_rows(
            mixing.plan_mix(docs, config, source="tags"), "doc_id", "drawn_for"
        )

    samples_by_source_count = defaultdict(Counter)
    actual = collect_plan(docs, 0)
    for doc_id, sources in actual:
        assert len(sources) <= 1
        samples_by_source_count[len(set(memberships[doc_id % 7] or ()))].update(sources)
    assert samples_by_source_count == {
        0: {},
        1: {"code": 75, "web": 150},
        2: {"code": 150},
    }
    with settings(spark, LARGE_SCALE_SETTINGS):
        assert collect_plan(docs.repartition(5), 0) == actual != collect_plan(docs, 1)


def test_handles_edge_case_rows(odd_docs):
    plan = mixing.plan_mix(odd_docs, queries.MIX_CONFIG)
    assert collect_rows(plan, "doc_id", "size") == sort_rows(
        (row[0], len(tokenize(row[1]))) for row in EDGE_CASE_ROWS
    )
    oversample_config = mixing.MixConfig({"web": 1, None: 1}, scale=9)
    expected = [
        (*row, *CONFLICTING_COLUMNS)
        for row in EDGE_CASE_ROWS * 2
        if row[3] in oversample_config.weights
    ]
    assert collect_rows(mixing.mix_documents(odd_docs, oversample_config)) == sort_rows(
        expected
    )


def test_handles_empty_input_and_rejects_too_many_patterns(no_docs, odd_docs):
    assert mixing.plan_mix(no_docs, queries.MIX_CONFIG).isEmpty()
    with pytest.raises(ValueError, match="combinations"):
        mixing.plan_mix(odd_docs, mixing.MixConfig({}, max_patterns=2))
