"""Join-based graph algorithms that converge in a logarithmic number of iterations."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.workspace import checkpoint


def connected_components(undirected_df: DataFrame) -> DataFrame:
    """Map each ``node`` of a two-column undirected edge list to the ``root`` of its component.

    The root is the component's minimum node and has no row of its own. Large-star and small-star
    steps (Kiveris et al., "Connected Components in MapReduce and Beyond", 2014) alternate until
    every component is a star. They never increase the edge count and only compute minima over a
    node's neighbours, so even a very large component is distributed across tasks.
    """
    pairs_df = undirected_df.toDF("one", "other").filter(F.col("one") != F.col("other"))
    directed_df = pairs_df.select(
        F.greatest("one", "other").alias("node"), F.least("one", "other").alias("root")
    )
    edges_df = checkpoint(directed_df.distinct())
    while not _is_star_forest(edges_df):
        edges_df = checkpoint(_small_star(_large_star(edges_df)))
    return edges_df


def resolve_chain_ends(successors_df: DataFrame) -> DataFrame:
    """Map each ``node`` to its chain's ``end``, given (node, successor) rows with unique nodes.

    A chain ends at the first node without a successor, or at the minimum node of the cycle it
    enters. Each pointer-jumping iteration doubles the path length and tracks the minimum node seen.
    """
    paths_df = successors_df.toDF("node", "reached").withColumn(
        "lowest", F.col("reached")
    )
    for _ in range(max(successors_df.count() - 1, 0).bit_length()):
        paths_df = checkpoint(
            _join_next_hop(paths_df).select(
                "node",
                F.coalesce("onward", "reached").alias("reached"),
                F.least("lowest", "onward_lowest").alias("lowest"),
            )
        )
    # A path that can still be extended after as many steps as there are rows is in a cycle, and
    # the next hop covers that entire cycle.
    end_node = F.coalesce("onward_lowest", "reached")
    return _join_next_hop(paths_df).select("node", end_node.alias("end"))


def _join_next_hop(paths_df: DataFrame) -> DataFrame:
    return paths_df.join(
        paths_df.toDF("reached", "onward", "onward_lowest"), "reached", "left"
    )


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    # AQE can split a high-degree node's skewed join partition only if the aggregate on the other
    # side is materialized.
    return checkpoint(edges_df.groupBy("node").agg(F.min("root").alias("lowest")))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    joined_df = edges_df.join(min_neighbours_df, "root", "left")
    return joined_df.select("node", F.coalesce("lowest", "root").alias("root"))


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    node = F.when(F.col("root") == F.col("lowest"), F.col("node")).otherwise(
        F.col("root")
    )
    joined_df = edges_df.join(_min_neighbours(edges_df), "node")
    return joined_df.select(
        node.alias("node"), F.col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree 1."""
    endpoints_df = edges_df.unpivot([], ["node", "root"], "side", "id")
    degrees_df = endpoints_df.groupBy("id").agg(
        F.count("*").alias("degree"),
        F.bool_or(F.col("side") == "node").alias("has_lower"),
    )
    return degrees_df.filter(F.col("has_lower") & (F.col("degree") > 1)).isEmpty()
