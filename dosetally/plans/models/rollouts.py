"""Cluster areas by the monthly distribution of their first doses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.columns import all_not_null, sum_or_zero
from dosetally.functions.dates import Period
from dosetally.operators.clustering import refine_clusters
from dosetally.operators.ordering import number_rows
from dosetally.sources.tables import read_table

_MONTHS = range(1, 13)


def build_rollout_profiles(summary: DataFrame, year: int) -> DataFrame:
    """Return each area's ``profile`` of monthly first-dose shares and weighted ``mean_month``."""
    doses = F.col("first_doses")
    month = F.col("month")
    monthly_shares = [
        sum_or_zero(F.when(month == n, doses)) / F.sum(doses) for n in _MONTHS
    ]
    return (
        summary.filter(
            Period.year(year).holds("dose_date") & all_not_null("area_id") & (doses > 0)
        )
        .withColumn("month", F.month("dose_date"))
        .groupBy("area_id")
        .agg(
            F.array(*monthly_shares).alias("profile"),
            (F.sum(month * doses) / F.sum(doses)).alias("mean_month"),
        )
    )


def cluster_rollout_profiles(
    summary: DataFrame, year: int = 2021, k: int = 4
) -> DataFrame:
    """Assign each area a ``cluster_id`` from ``k`` clusters of similar profiles.

    Clusters are initialized as equal-sized groups ordered by ``mean_month`` and then refined, so
    lower IDs tend to indicate an earlier rollout.
    """
    areas = number_rows(
        build_rollout_profiles(summary, year), ["mean_month", "area_id"]
    )
    initial_cluster = F.call_function(
        "div", (F.col("row_no") - 1) * k, F.lit(areas.count())
    ).cast("int")
    cluster = refine_clusters(areas, "profile", initial_cluster, k)
    return areas.select("area_id", "mean_month", cluster.alias("cluster_id"))


def cluster_area_rollouts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster areas into four groups by the timing of their first doses in 2021."""
    return cluster_rollout_profiles(read_table(spark, data_dir, "dose_summary"))
