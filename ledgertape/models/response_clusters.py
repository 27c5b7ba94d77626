"""Cluster companies by how their stocks move around policy events, regardless of listed sector."""

from pyspark.ml.clustering import KMeans, KMeansModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    col,
    collect_list,
    collect_set,
    lit,
    map_from_entries,
    signum,
    size,
    sort_array,
    struct,
    transform,
    zeroifnull,
)

from ledgertape.defaults import EVENT_WINDOW
from ledgertape.operators.events import event_window_returns
from ledgertape.sources.folders import materialize

MAX_ITERATIONS = 500
_MAX_STARTS = 20


def build_response_profiles(
    prices: DataFrame, events: DataFrame, window: int = EVENT_WINDOW
) -> DataFrame:
    """Build an array of price directions, one per event date, for each ticker with at least one response.

    Each element is -1 (down), 1 (up) or 0 (unchanged or missing).
    """
    direction = signum(col("price_after") - col("price_before"))
    return (
        event_window_returns(prices, events, window)
        .groupBy("ticker")
        .agg(
            map_from_entries(collect_list(struct("event_date", direction))).alias(
                "responses"
            )
        )
        .withColumn("dates", events.agg(sort_array(collect_set("event_date"))).scalar())
        .select(
            "ticker",
            size("responses").cast("bigint").alias("n_events"),
            transform(
                "dates", lambda event_date: zeroifnull(col("responses")[event_date])
            ).alias("profile"),
        )
    )


def event_response_clusters(
    prices: DataFrame,
    events: DataFrame,
    k: int = 4,
    window: int = EVENT_WINDOW,
    max_iterations: int = MAX_ITERATIONS,
) -> DataFrame:
    """Cluster response profiles with k-means, capping ``k`` at the number of distinct profiles.

    Raises ``RuntimeError`` if the fit does not converge within ``max_iterations``.
    """
    profiles = materialize(build_response_profiles(prices, events, window))
    k = profiles.select("profile").distinct().limit(k).count()
    if k < 2:
        return profiles.select("ticker", "n_events", lit(0).alias("cluster_id"))
    features = profiles.withColumn("features", array_to_vector("profile"))
    return (
        _fit_kmeans(features, k, max_iterations)
        .transform(features)
        .select("ticker", "n_events", "cluster_id")
    )


def _fit_kmeans(features: DataFrame, k: int, max_iterations: int) -> KMeansModel:
    """Fit k-means, retrying with the next seed if any cluster ends up empty."""
    for seed in range(_MAX_STARTS):
        model = KMeans(
            k=k, seed=seed, maxIter=max_iterations + 1, predictionCol="cluster_id"
        ).fit(features)
        if model.summary.numIter > max_iterations:
            raise RuntimeError(
                f"k-means has not converged in {max_iterations} iterations; allow more."
            )
        if all(model.summary.clusterSizes):
            return model
    raise RuntimeError(f"k-means left a cluster empty in each of {_MAX_STARTS} starts.")
