"""Connected components and PageRank using joins and aggregations, without collecting a node's neighbours in one task."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from trackpulse.operators.skew import HotKeys, lookup_join
from trackpulse.sources.scratch import materialize

# PageRank checkpoint interval. Bounds both the query plan size and the recomputation after an executor is lost.
_ITERATIONS_PER_CHECKPOINT = 5


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Expand each edge ``a``-``b`` into two (``node``, ``neighbour``) rows, one per direction."""
    directions = [
        F.struct(F.col(src).alias("node"), F.col(dst).alias("neighbour"))
        for src, dst in ("ab", "ba")
    ]
    return edges.select(F.inline(F.array(directions)))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``: the smallest node reachable through the edges ``a``-``b``.

    That smallest node has no row in the output. The graph is rewired until every component is a star, using the
    large-star and small-star steps of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014).
    A chain of n nodes converges in about log n steps.
    """
    oriented = edges.select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    )
    edges = materialize(
        oriented.filter(F.col("a") != F.col("b")).distinct(), "components"
    )
    while not _is_star_forest(edges):
        edges = materialize(
            _small_star(materialize(_large_star(edges), "components")), "components"
        )
    return edges.toDF("node", "component")


def page_rank(
    edges: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Compute the ``degree`` and PageRank ``rank`` of each ``node`` in the undirected graph with edges ``a``-``b``."""
    links = materialize(
        symmetrize_edges(edges.filter(F.col("a") != F.col("b"))).distinct(), "links"
    )
    hot_keys = HotKeys.find(["node"], [links])
    degrees = links.groupBy("node").agg(F.count("*").alias("degree"))
    node_count = max(degrees.count(), 1)
    ranks = degrees.withColumn("rank", F.lit(1 / node_count))
    for iteration in range(1, iterations + 1):
        contributions = ranks.select(
            "node", (F.col("rank") / F.col("degree")).alias("share")
        )
        # Links are symmetric, so a node's degree equals the number of contributions it receives.
        ranks = (
            hot_keys.lookup(links, contributions, "inner", ["neighbour"])
            .groupBy(F.col("neighbour").alias("node"))
            .agg(
                F.count("*").alias("degree"),
                ((1 - damping) / node_count + damping * F.sum("share")).alias("rank"),
            )
        )
        if iteration % _ITERATIONS_PER_CHECKPOINT == 0 and iteration < iterations:
            ranks = materialize(ranks, "ranks")
    return ranks


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node in its neighbourhood."""
    links = symmetrize_edges(edges)
    min_nodes = links.groupBy("node").agg(
        F.least(F.min("neighbour"), "node").alias("smallest")
    )
    joined = lookup_join(
        edges, min_nodes.withColumnRenamed("node", "b"), ["b"], "inner", ["a"]
    )
    return joined.select("a", F.col("smallest").alias("b")).distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to its smallest neighbour."""
    min_nodes = edges.groupBy("a").agg(F.min("b").alias("smallest"))
    src = F.when(F.col("b") == F.col("smallest"), F.col("a")).otherwise(F.col("b"))
    joined = lookup_join(edges, min_nodes, ["a"], "inner", ["b"])
    return joined.select(src.alias("a"), F.col("smallest").alias("b")).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    return (
        symmetrize_edges(edges)
        .groupBy("node")
        .agg(
            F.count("*").alias("degree"),
            F.bool_or(F.col("neighbour") < F.col("node")).alias("is_leaf"),
        )
        .filter(F.col("is_leaf") & (F.col("degree") > 1))
        .isEmpty()
    )
