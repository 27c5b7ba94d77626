"""Validate approximate aggregates and fitted models against exact results, injected effects and held-out labels."""

import math
import random
from collections import defaultdict
from datetime import date, timedelta

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from ledgertape.models import (
    market_model,
    policy_effects,
    response_clusters,
    revenue_trend,
    tag_suggestions,
)
from ledgertape.operators import sectors
from ledgertape.plans.catalog import get_named_queries, render_sql
from ledgertape.sources.schemas import default_tag_map
from ledgertape.sources.store import Store
from tests.support import (
    LARGE_SCALE_SETTINGS,
    make_bar,
    make_body,
    parse_date,
    make_document,
    make_entry,
    make_fact,
    collect_rows,
    run_sql,
    settings,
    table,
)

QUERIES = get_named_queries()


@pytest.fixture(params=["sample_dir", "odd_dir", "empty_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def assert_quantiles(result, exact_rows, quantiles, tolerance):
    groups = defaultdict(list)
    for *key, value in sorted(exact_rows):
        groups[tuple(key)].append(value)
    actual = {
        row[: -len(quantiles) - 1]: row[-len(quantiles) - 1 :]
        for row in collect_rows(result)
    }
    assert actual.keys() == groups.keys()
    for key, (n, *estimates) in actual.items():
        assert n == len(groups[key]) and estimates == sorted(estimates)
        for q, estimate in zip(quantiles, estimates):
            allowed_values = groups[key][
                max(math.floor((q - tolerance) * n) - 1, 0) : math.ceil(
                    (q + tolerance) * n
                )
            ]
            assert any(math.isclose(estimate, value) for value in allowed_values)


def test_feed_coverage_is_within_five_percent(spark, data_dir):
    sql = """
        SELECT year(trade_date), count(*), count(DISTINCT ticker), count(DISTINCT (ticker, trade_date))
        FROM price_feed WHERE trade_date IS NOT NULL GROUP BY ALL ORDER BY ALL"""
    estimates = collect_rows(QUERIES["approx_feed_coverage"](spark, data_dir))
    for estimate, exact in zip(estimates, run_sql(data_dir, sql)[1], strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.05, abs=2)


def test_margin_quartiles_are_within_rank_tolerance(spark, data_dir):
    sql = f"""
        SELECT sector, year(period_end), margin
        FROM ({render_sql("margin_pairs")}) JOIN ({render_sql("ticker_sectors")}) USING (ticker) WHERE margin IS NOT NULL"""
    result = QUERIES["approx_sector_margin_quantiles"](spark, data_dir)
    assert_quantiles(result, run_sql(data_dir, sql)[1], [0.25, 0.5, 0.75], 0.01)


def test_margin_quartiles_handle_heavily_duplicated_period(spark):
    rng = np.random.default_rng(0)
    revenues = np.concatenate([rng.integers(-2_000, 9_000, 2_000), [700] * 900, [0]])
    incomes = np.concatenate([rng.integers(-5_000, 3_000, 2_500), [-1] * 400])
    facts = [make_fact("AAA", "Revenue", 2020, amount) for amount in [*revenues, None]]
    facts += [
        make_fact("AAA", "NetIncomeLoss", 2020, amount) for amount in [*incomes, None]
    ]
    with settings(spark, LARGE_SCALE_SETTINGS):
        inputs = table(spark, "financials", facts), table(
            spark, "companies", [("AAA", None, "Solar")]
        )
        ((_, _, n, *quartiles),) = collect_rows(
            sectors.compute_sector_margin_quantiles(*inputs)
        )
    margins = np.sort(incomes[:, None] * 100 / revenues[revenues != 0], axis=None)
    assert n == len(margins)
    for q, estimate in zip((0.25, 0.5, 0.75), quartiles, strict=True):
        assert estimate in margins[int((q - 0.01) * n) : int((q + 0.01) * n)]


def test_return_quantiles_are_within_rank_tolerance(spark, data_dir):
    sql = """
        SELECT year(trade_date),
            (lead(close_price, 5) OVER w - lag(close_price, 5) OVER w) * 100
                / nullif(lag(close_price, 5) OVER w, 0) AS r
        FROM stock_prices
        WINDOW w AS (PARTITION BY ticker ORDER BY trade_date, close_price NULLS LAST)
        QUALIFY r IS NOT NULL"""
    result = QUERIES["approx_window_return_quantiles"](spark, data_dir)
    assert_quantiles(
        result, run_sql(data_dir, sql)[1], [0.01, 0.05, 0.5, 0.95, 0.99], 0.002
    )


def test_tickers_are_assigned_to_nearest_centroid(spark, data_dir):
    responses = defaultdict(dict)
    for ticker, event, price_before, price_after, _ in run_sql(
        data_dir, render_sql("event_window_returns")
    )[1]:
        responses[ticker][event] = np.sign(price_after - price_before)
    assignments = collect_rows(QUERIES["event_response_clusters"](spark, data_dir))
    assert {ticker: n for ticker, n, _ in assignments} == {
        ticker: len(signs) for ticker, signs in responses.items()
    }
    if assignments:
        events = sorted(set().union(*responses.values()))
        features = np.array(
            [
                [responses[ticker].get(event, 0) for event in events]
                for ticker, _, _ in assignments
            ]
        )
        clusters = np.array([cluster for _, _, cluster in assignments])
        assert set(clusters) == {0, 1, 2, 3}
        centroids = np.array(
            [features[clusters == cluster].mean(axis=0) for cluster in range(4)]
        )
        distances = np.linalg.norm(features[:, None] - centroids, axis=2)
        assert (
            np.mean(
                distances[np.arange(len(assignments)), clusters]
                <= distances.min(axis=1) + 1e-9
            )
            >= 0.95
        )


@pytest.mark.parametrize("n_kinds", [1, 2, 4])
def test_each_response_pattern_gets_a_cluster_despite_imbalance(spark, n_kinds):
    price_patterns = [(1, 1, 2, 2), (2, 2, 1, 1), (1, 2, 2, 1), (2, 1, 1, 2)][:n_kinds]
    bars = [
        make_bar(f"{pattern_id}-{i}", f"2024-01-0{day}", close)
        for pattern_id, pattern in enumerate(price_patterns)
        for i in range(1 if pattern_id else 50)
        for day, close in enumerate(pattern, 1)
    ]
    events = table(
        spark,
        "policy_events",
        [(parse_date("2024-01-02"), None), (parse_date("2024-01-03"), None)],
    )
    assignments = response_clusters.event_response_clusters(
        table(spark, "stock_prices", bars), events, window=1
    )
    pattern_clusters = {
        (ticker[0], cluster) for ticker, _, cluster in collect_rows(assignments)
    }
    assert (
        len(pattern_clusters)
        == len({cluster for _, cluster in pattern_clusters})
        == n_kinds
    )


def test_clustering_raises_when_not_converged(spark, sample_dir):
    prices, events = Store(spark, sample_dir).tables("stock_prices", "policy_events")
    with pytest.raises(RuntimeError, match="not converged in 1 iterations"):
        response_clusters.event_response_clusters(prices, events, max_iterations=1)


def test_market_model_recovers_known_betas_and_abnormal_returns(spark):
    rng, start = random.Random(0), date(2023, 1, 1)
    market_returns = [rng.gauss(0, 0.01) for _ in range(140)]
    bars = []
    for ticker, beta, abnormal_return in (("UP", 1.5, 0.04), ("DOWN", 0.5, -0.04)):
        close = 100.0
        for offset, market_return in enumerate(market_returns):
            close *= (
                1 + beta * market_return + (abnormal_return if offset == 131 else 0)
            )
            bars.append(make_bar(ticker, str(start + timedelta(days=offset)), close))
    events = table(spark, "policy_events", [(start + timedelta(days=130), None)])
    result = market_model.event_abnormal_returns(
        table(spark, "stock_prices", bars), events
    )
    expected = [pytest.approx((120, 0.5, -4)), pytest.approx((120, 1.5, 4))]
    assert collect_rows(result, "n_obs", "beta", "abnormal_pct") == expected


def test_forecast_extrapolates_constant_growth_despite_missing_and_invalid_years(spark):
    revenue_by_year = {2015: 100, 2016: 200, 2018: 800, 2019: 0, 2020: None}
    facts = [make_fact("AAA", "Revenue", *pair) for pair in revenue_by_year.items()] + [
        make_fact("SHORT", "Revenue", 2020, 1)
    ]
    (forecast,) = collect_rows(
        revenue_trend.revenue_trend_forecast(table(spark, "financials", facts))
    )
    assert forecast == pytest.approx(("AAA", 3, 2, 2019, 1600))


def test_policy_effect_controls_for_trend_and_common_shock(spark):
    rng, facts, companies = random.Random(0), [], []
    for i in range(120):
        ticker = f"T{i}"
        sector = "Solar" if i < 40 else "Wind"
        revenue = 1e6
        companies.append((ticker, None, sector))
        for year in range(2012, 2021):
            shock = (-3 + 10 * (sector == "Solar")) * (year == 2020)
            revenue = round(
                revenue * (1 + (2 * (year - 2012) + shock + rng.gauss(0, 1)) / 100)
            )
            income = round(revenue * rng.gauss(0.05, 0.01))
            facts += [
                make_fact(ticker, "Revenue", year, revenue),
                make_fact(ticker, "NetIncomeLoss", year, income),
            ]
    events = table(spark, "policy_events", [(parse_date("2019-08-16"), None)])
    result = policy_effects.policy_effect_estimate(
        table(spark, "financials", facts), events, table(spark, "companies", companies)
    )
    assert collect_rows(
        result, "sector", "outcome", "n_companies", "effect", "relative_effect"
    ) == [
        pytest.approx(("Solar", "net_margin", 40, 0, 0), abs=0.9),
        pytest.approx(("Solar", "revenue_growth", 40, 7, 10), abs=0.9),
        pytest.approx(("Wind", "net_margin", 80, 0, 0), abs=0.9),
        pytest.approx(("Wind", "revenue_growth", 80, -3, -10), abs=0.9),
    ]


def test_large_effects_are_fully_recovered_and_small_sectors_use_t_intervals(spark):
    growth_rates = [
        ("Solar", 10, 200),
        ("Solar", 10, 220),
        ("Wind", 150, 390),
        ("Wind", 150, 390),
        ("Wind", 150, 420),
    ]
    facts = [
        make_fact(f"T{i}", "Revenue", year, round(revenue))
        for i, (_, pre_growth, post_growth) in enumerate(growth_rates)
        for year, revenue in enumerate(
            1e9 * np.cumprod([1 + pre_growth / 100] * 6 + [1 + post_growth / 100]), 2014
        )
    ]
    result = policy_effects.policy_effect_estimate(
        table(spark, "financials", facts),
        table(spark, "policy_events", [(parse_date("2020-01-01"), None)]),
        table(
            spark,
            "companies",
            [(f"T{i}", None, sector) for i, (sector, *_) in enumerate(growth_rates)],
        ),
        table(spark, "policy_targets", [(parse_date("2020-01-01"), "Wind")]),
    )
    assert collect_rows(
        result,
        "sector",
        "observed_pct",
        "effect",
        "median_effect",
        "ci_high",
        "relative_effect",
    ) == [
        pytest.approx(("Solar", 210, 200, 200, 200 + 127.06, None), abs=0.01),
        pytest.approx(("Wind", 400, 250, 240, 250 + 43.03, 50), abs=0.01),
    ]


def test_t_quantiles_match_reference_values(spark):
    expected = {0: None, 1: 12.706, 10: 2.228, 11: 2.201, 30: 2.042, 120: 1.980}
    (actual,) = collect_rows(
        spark.range(1), *(policy_effects.t_quantile(lit(dof)) for dof in expected)
    )
    assert actual == pytest.approx(tuple(expected.values()), abs=0.0005)


class TestTagSuggestions:
    """Test tag scoring on synthetic filers with a small amount of label noise.

    Each filer has two tags with uninformative names; the one with the larger amount is its total revenue.
    """

    @pytest.fixture
    def filers(self, spark):
        rng, documents, reviews = random.Random(0), [], []
        for cik in range(300):
            total_tag, segment_tag = rng.sample(
                ["GridRevenue", "WaferRevenue", "SteamRevenue"], 2
            )
            tags = {
                total_tag: [make_entry(2020, 100)],
                segment_tag: [make_entry(2020, rng.randrange(60))],
                "DeferredRevenue": [],
            }
            documents.append(make_document(cik, make_body(**tags)))
            reviews += [
                (cik, tag, (tag == total_tag) != (rng.random() < 0.05)) for tag in tags
            ]
        reviews += [
            (1, "DeferredRevenue", None),
            (1_000, "GridRevenue", True),
            reviews[3],
        ]
        return (
            table(spark, "fact_documents", [*documents, make_document(1_000, None)]),
            default_tag_map(spark),
            table(
                spark,
                "tag_reviews",
                [(review_id, *review) for review_id, review in enumerate(reviews)],
            ),
        )

    def test_model_beats_constant_baseline_on_held_out_filers(self, filers):
        scores = tag_suggestions.revenue_tag_suggestions(*filers)
        labeled_rows = scores.join(filers[2].dropna(), ["cik", "tag"]).collect()
        positive_rate = np.mean(
            [row.is_revenue for row in labeled_rows if not row.held_out]
        )
        model_error = np.mean(
            [(row.score - row.is_revenue) ** 2 for row in labeled_rows if row.held_out]
        )
        baseline_error = np.mean(
            [
                (positive_rate - row.is_revenue) ** 2
                for row in labeled_rows
                if row.held_out
            ]
        )
        assert scores.count() == 900 and model_error < baseline_error / 2
        reported_metrics = collect_rows(
            tag_suggestions.suggestion_error(scores, filers[2])
        )
        assert reported_metrics == [
            pytest.approx((721, 180, model_error, baseline_error))
        ]

    def test_held_out_labels_do_not_affect_scores(self, filers):
        *inputs, reviews = filers
        flipped_reviews = reviews.withColumn(
            "is_revenue", col("is_revenue") != (col("cik") % 5 == 0)
        )
        scores = [
            collect_rows(tag_suggestions.revenue_tag_suggestions(*inputs, labels))
            for labels in (reviews, flipped_reviews)
        ]
        assert scores[0] == scores[1]

    def test_scores_default_to_one_half_without_training_labels(self, filers):
        *inputs, reviews = filers
        scores = tag_suggestions.revenue_tag_suggestions(
            *inputs, reviews.filter(col("cik") % 5 == 0)
        )
        assert set(collect_rows(scores, "score")) == {(0.5,)}

    def test_every_unmapped_tag_gets_a_probability(self, spark, data_dir):
        scores = collect_rows(QUERIES["revenue_tag_suggestions"](spark, data_dir))
        assert [row[:2] for row in scores] == sorted(
            run_sql(data_dir, render_sql("unmapped_revenue_tags"))[1]
        )
        assert all(
            0 <= score <= 1 and held_out == (cik % 5 == 0)
            for cik, _, held_out, score in scores
        )
