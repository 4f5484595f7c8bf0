"""Approximate distribution statistics that trade a small, known error for a fixed-size shuffle."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.columns import all_not_null
from dosetally.functions.dates import month_start
from dosetally.operators.aggregates import count_by
from dosetally.sources.tables import read_table

_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}


def estimate_report_size_quantiles(
    summary: DataFrame, rank_error: float = 0.001
) -> DataFrame:
    """Estimate report size quantiles per region and month.

    Each estimate is an observed value with a relative rank error of at most ``rank_error``.
    """
    quantiles = F.percentile_approx(
        "total", list(_QUANTILES.values()), round(1 / rank_error)
    )
    return (
        summary.filter(all_not_null("dose_date", "region_name", "total"))
        .groupBy("region_name", month_start("dose_date"))
        .agg(
            F.count("*").alias("n_rows"),
            *(quantiles[i].alias(name) for i, name in enumerate(_QUANTILES)),
        )
    )


def estimate_active_area_counts(detail: DataFrame, sketch_bits: int = 14) -> DataFrame:
    """Estimate monthly and cumulative counts of distinct areas vaccinating women, per age group.

    A theta sketch keeps the ``2 ** sketch_bits`` lowest area hashes. It is exact up to that
    cardinality, has a standard error of 0.8% above it, and is unaffected by duplicates or row
    order. Monthly sketches are merged for the cumulative count, so the detail is scanned once.
    """
    running_window = Window.partitionBy("age_group").orderBy("month_start")
    sketches = {
        "active_areas": F.col("areas"),
        "areas_so_far": F.theta_union_agg("areas", sketch_bits).over(running_window),
    }
    return (
        detail.filter(
            all_not_null("dose_date", "area_id", "age_group") & (F.col("female") > 0)
        )
        .groupBy("age_group", month_start("dose_date"))
        .agg(
            F.count("*").alias("n_rows"),
            F.theta_sketch_agg("area_id", sketch_bits).alias("areas"),
        )
        .withColumns(
            {name: F.theta_sketch_estimate(sketch) for name, sketch in sketches.items()}
        )
        .drop("areas")
    )


def find_heavy_hitters(detail: DataFrame, min_share: float = 0.005) -> DataFrame:
    """Find the (area, age group) pairs that account for at least ``min_share`` of detail rows.

    The counts are exact: each pair has hundreds of rows, so map-side aggregation already reduces
    the shuffle, and the grand total reuses that same shuffle.
    """
    keys = ["area_id", "age_group"]
    counts = count_by(detail.filter(all_not_null(*keys)), keys, "estimated_rows")
    total_count = counts.agg(F.sum("estimated_rows")).scalar()
    return counts.filter(F.col("estimated_rows") / total_count >= min_share)


def approx_total_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 daily report sizes per region and month."""
    return estimate_report_size_quantiles(read_table(spark, data_dir, "dose_summary"))


def approx_active_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate how many areas vaccinated women in each age group, monthly and cumulatively."""
    return estimate_active_area_counts(read_table(spark, data_dir, "dose_detail"))


def frequent_area_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the (area, age group) pairs that account for at least 0.5% of all detail rows."""
    return find_heavy_hitters(read_table(spark, data_dir, "dose_detail"))
