"""Deterministic k-means, initialized from an existing cluster assignment.

MLlib's random initialization depends on how the rows are partitioned, so it guarantees neither
reproducible clusters nor an improvement over a known assignment.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.functions.columns import array_literal

Centroids = dict[int, list[float]]

# Squared distance that rounding error alone can put between identical points and their mean.
_ROUNDING_TOLERANCE = 1e-30


def refine_clusters(
    points_df: DataFrame,
    vector_col: str,
    initial_cluster: Column,
    k: int,
    tolerance: float = 0.005,
) -> Column:
    """Run k-means from ``initial_cluster`` (0 to k - 1) and return the new assignment expression.

    Points are reassigned to the nearest centroid until the fraction that would move is at most
    ``tolerance``. No iteration increases the sum of squared distances. An empty cluster is reseeded
    with the point furthest from any centroid, so all are used if there are ``k`` distinct points.

    Each iteration scans ``points_df``, which should be checkpointed, and collects only centroids.
    """
    cluster = initial_cluster
    centroids, _ = _compute_cluster_stats(points_df, vector_col, cluster, cluster)
    while centroids:
        centroids, reseeded = _reseed_empty_clusters(
            points_df, vector_col, centroids, k
        )
        nearest = _nearest_centroid(vector_col, centroids)["cluster"]
        centroids, moved_fraction = _compute_cluster_stats(
            points_df, vector_col, nearest, cluster
        )
        if moved_fraction == 0 or (moved_fraction <= tolerance and not reseeded):
            break
        cluster = nearest
    return cluster


def _nearest_centroid(vector_col: str, centroids: Centroids) -> Column:
    """Return the nearest centroid's squared ``distance`` and ``cluster`` (lowest ID on a tie)."""

    def distance_to(centroid: Column, cluster: Column) -> Column:
        squared_diffs = F.zip_with(vector_col, centroid, lambda a, b: (a - b) * (a - b))
        distance = F.aggregate(squared_diffs, F.lit(0.0), lambda acc, x: acc + x)
        return F.struct(distance.alias("distance"), cluster.alias("cluster"))

    means = array_literal(centroids.values(), "array<double>")
    cluster_ids = array_literal(centroids, "int")
    return F.array_min(F.zip_with(means, cluster_ids, distance_to))


def _compute_cluster_stats(
    points_df: DataFrame, vector_col: str, cluster: Column, previous_cluster: Column
) -> tuple[Centroids, float]:
    """Return the centroids and the fraction of points that changed cluster."""
    # Decimal sums are exact, so the means do not depend on the order in which tasks finish.
    axis_stats = (
        points_df.select(
            vector_col, cluster.alias("cluster"), previous_cluster.alias("before")
        )
        .select("cluster", "before", F.posexplode(vector_col).alias("axis", "value"))
        .groupBy("cluster", "axis")
        .agg(
            F.sum(F.col("value").cast("decimal(28,20)")).alias("total"),
            F.count("*").alias("n"),
            F.count_if(F.col("cluster") != F.col("before")).alias("moved"),
        )
        .collect()
    )
    centroids: Centroids = {}
    for row in sorted(axis_stats):
        centroids.setdefault(row.cluster, []).append(float(row.total / row.n))
    return centroids, sum(row.moved for row in axis_stats) / max(
        sum(row.n for row in axis_stats), 1
    )


def _reseed_empty_clusters(
    points_df: DataFrame, vector_col: str, centroids: Centroids, k: int
) -> tuple[Centroids, bool]:
    """Reseed each empty cluster with the furthest point, unless every point lies on a centroid.

    Return the updated centroids and whether any were added.
    """
    new_centroids = dict(centroids)
    for cluster_id in sorted(set(range(k)) - set(centroids)):
        distances_df = points_df.select(
            _nearest_centroid(vector_col, new_centroids)["distance"].alias("gap"),
            vector_col,
        )
        distance, furthest_point = distances_df.orderBy(
            F.desc("gap"), vector_col
        ).first()
        if distance <= _ROUNDING_TOLERANCE:
            break
        new_centroids[cluster_id] = furthest_point
    return new_centroids, len(new_centroids) > len(centroids)
