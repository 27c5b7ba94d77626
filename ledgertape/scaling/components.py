"""Connected components by alternating large-star and small-star steps.

See Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Each iteration roughly halves path lengths
without increasing the edge count, and no task has to hold an entire component or all the neighbours of a node.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    greatest,
    least,
    lit,
    when,
)

from ledgertape.scaling.skew import (
    NO_HOT_KEYS,
    get_hot_key_threshold,
    detect_hot_keys_per_frame,
    salted_join,
)
from ledgertape.sources.folders import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Return ``(node, root)`` rows for edges ``(a, b)``, where ``root`` is the minimum node in the component.

    Nodes can be of any sortable type. Roots and isolated nodes are omitted: a node with no row is its own root.
    """
    directed_edges = pairs.select(
        greatest("a", "b").alias("node"), least("a", "b").alias("parent")
    )
    edges = materialize(_deduplicate_edges(directed_edges))
    while not (stats := _get_graph_stats(edges)).all_stars:
        edges = materialize(
            _compress_paths(
                edges,
                has_hubs=stats.most_links > get_hot_key_threshold(edges.sparkSession),
            )
        )
    return edges.withColumnRenamed("parent", "root")


def _compress_paths(edges: DataFrame, has_hubs: bool) -> DataFrame:
    hot_nodes = hot_parents = NO_HOT_KEYS
    if has_hubs:
        hot_nodes, hot_parents = detect_hot_keys_per_frame(
            [edges, edges.select(col("parent").alias("node"))], "node"
        )

    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    large_star_edges = salted_join(
        edges, grandparents, ["parent"], "left", left_hot=hot_parents
    ).select("node", coalesce("least", "parent").alias("parent"))

    # Small-star step: keep each node's edge to its minimum parent and attach its other parents to that parent.
    child = when(col("parent") == col("least"), col("node")).otherwise(col("parent"))
    with_min_parent = salted_join(
        large_star_edges,
        _get_min_parents(large_star_edges),
        ["node"],
        "left",
        left_hot=hot_nodes,
    )
    return _deduplicate_edges(
        with_min_parent.select(child.alias("node"), col("least").alias("parent"))
    )


def _get_graph_stats(edges: DataFrame) -> Row:
    """Return the maximum node degree (``most_links``) and the convergence flag (``all_stars``).

    The graph has converged when no node with a parent has any other edge.
    """
    endpoints = edges.select("node", lit(True).alias("has_parent")).union(
        edges.select("parent", lit(False))
    )
    degrees = endpoints.groupBy("node").agg(
        bool_or("has_parent").alias("has_parent"), count("*").alias("n_links")
    )
    n_unconverged = count_if(col("has_parent") & (col("n_links") > 1))
    return degrees.agg(
        (n_unconverged == 0).alias("all_stars"), F.max("n_links").alias("most_links")
    ).first()


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("parent").alias("least"))


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    return edges.filter(col("node") != col("parent")).distinct()
