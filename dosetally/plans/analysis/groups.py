"""Aggregations of the detail table by month, age group, region and vaccine."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.arithmetic import share_of
from dosetally.functions.columns import flag_above, sum_or_zero
from dosetally.functions.dates import month_start
from dosetally.operators.quantiles import histogram, interpolated_quantile
from dosetally.plans.reports.women_stats import GROUP_KEYS, select_complete_rows
from dosetally.sources.tables import read_table

_QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


def build_totals_cube(detail: DataFrame) -> DataFrame:
    """Build a cube of totals over month, region, age group and vaccine (16 grouping sets).

    ``grouping_mask`` adds 8, 4, 2 and 1 respectively for rolled-up dimensions, which distinguishes
    subtotal nulls from nulls in the data. Rows are pre-aggregated to the finest grain, so only
    those aggregates are expanded 16 times.
    """
    dimensions = ("month_start", "region_name", "age_group", "vaccine")
    measures = ("n_rows", "female", "first_doses", "second_doses")
    sums = [sum_or_zero(name).alias(name) for name in measures]
    df = detail.select("*", month_start("dose_date"), F.lit(1).alias("n_rows"))
    totals = df.groupBy(*dimensions).agg(*sums)
    cube = totals.cube(*dimensions).agg(
        F.grouping_id().cast("int").alias("grouping_mask"), *sums
    )
    return cube.select("grouping_mask", *dimensions, *measures)


def compute_women_shares(detail: DataFrame) -> DataFrame:
    """Compute women's share of doses by month and age group, per region and across all regions."""
    totals = (
        select_complete_rows(detail, "female", "male")
        .groupBy(*GROUP_KEYS)
        .agg(F.sum("female").alias("female"), F.sum("male").alias("male"))
    )
    doses = F.col("female") + F.col("male")
    month_age_window = Window.partitionBy("month_start", "age_group")
    overall = share_of(
        F.sum("female").over(month_age_window), F.sum(doses).over(month_age_window)
    )
    return totals.withColumns(
        {"female_share": share_of("female", doses), "overall_share": overall}
    )


def compute_women_quartiles(detail: DataFrame) -> DataFrame:
    """Compute exact quartiles of women's dose counts per group."""
    counts = histogram(select_complete_rows(detail, "female"), GROUP_KEYS, "female")
    return counts.groupBy(*GROUP_KEYS).agg(
        F.sum("copies").alias("n_rows"),
        *(
            interpolated_quantile("female", p).alias(name)
            for name, p in _QUARTILES.items()
        ),
    )


def compute_threshold_effect(detail: DataFrame, threshold: int = 1) -> DataFrame:
    """Compute each group's row count and mean of women's doses, with and without a threshold."""
    df = select_complete_rows(detail, "female").withColumn(
        "flag", flag_above("female", threshold)
    )
    return df.groupBy(*GROUP_KEYS).agg(
        F.count("*").alias("n_rows"),
        F.sum("flag").alias("n_flagged"),
        F.avg("female").alias("mean_all"),
        F.avg(F.when(F.col("flag") == 1, F.col("female"))).alias("mean_flagged"),
    )


def dose_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute dashboard totals for every combination of month, region, age group and vaccine."""
    return build_totals_cube(read_table(spark, data_dir, "dose_detail"))


def female_share_by_age(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare women's share of doses by month, age group and region with the national share."""
    return compute_women_shares(read_table(spark, data_dir, "dose_detail"))


def monthly_group_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the women's report as exact quartiles, which are robust to outliers."""
    return compute_women_quartiles(read_table(spark, data_dir, "dose_detail"))


def flag_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how the ``female > 1`` filter affects row counts and means in the women's report."""
    return compute_threshold_effect(read_table(spark, data_dir, "dose_detail"))
