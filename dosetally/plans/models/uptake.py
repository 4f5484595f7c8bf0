"""Fit logistic curves to each area's cumulative first doses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.logistic import fit_logistic
from dosetally.operators.aggregates import sum_by
from dosetally.sources.tables import read_table

# Bounds on the plateau (relative to observed doses), daily growth rate and midpoint (steepest day).
PARAMETER_BOUNDS = {
    "plateau": (0.5, 3.0),
    "growth": (0.001, 1.0),
    "midpoint": (0.0, 1000.0),
}


def fit_area_uptake_curves(summary: DataFrame, min_days: int = 28) -> DataFrame:
    """Fit a logistic curve to the cumulative first-dose share of each area with enough days.

    Days are counted from the area's first dose date. The fit receives one row per area, with at
    most one point per calendar day, regardless of the number of input rows.
    """
    cumulative_window = Window.partitionBy("area_id").orderBy("dose_date")
    area_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    point = F.struct(
        F.datediff("dose_date", F.min("dose_date").over(area_window)).alias("day"),
        (
            F.sum("first_doses").over(cumulative_window)
            / F.sum("first_doses").over(area_window)
        ).alias("share"),
    )
    return (
        sum_by(
            summary.filter(F.col("first_doses") > 0),
            ["area_id", "dose_date"],
            "first_doses",
        )
        .withColumn("point", point)
        .groupBy("area_id")
        .agg(
            F.count("*").cast("int").alias("n_days"),
            F.min("dose_date").alias("first_date"),
            F.collect_list("point").alias("points"),
        )
        .filter(F.col("n_days") >= min_days)
        .withColumn(
            "curve", fit_logistic("points.day", "points.share", **PARAMETER_BOUNDS)
        )
        .select("area_id", "n_days", "first_date", "curve.*")
    )


def fit_uptake_curves(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic curve per area to compare the timing and rate of peak first-dose uptake."""
    return fit_area_uptake_curves(read_table(spark, data_dir, "dose_summary"))
