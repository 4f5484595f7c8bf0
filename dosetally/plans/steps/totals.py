"""Intermediate sums, counts and ratios for the reports, over all dates in the typed tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions import arithmetic, tuples
from dosetally.functions.dates import Period
from dosetally.operators.aggregates import count_by, sum_by, sum_by_month
from dosetally.operators.joins import join_lookup
from dosetally.plans.reports import site_rate, women_stats
from dosetally.sources.lookups import AGE_BANDS, build_lookup_table
from dosetally.sources.tables import read_table


def sum_by_key_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum total doses by region and month."""
    summary = read_table(spark, data_dir, "dose_summary")
    return sum_by_month(summary, ["region_name"], "dose_date", "total")


def sort_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sort the monthly dose totals by region name (binary order), then by month."""
    return sum_by_key_month(spark, data_dir).orderBy("region_name", "month_start")


def sum_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum first doses by region."""
    return sum_by(
        read_table(spark, data_dir, "dose_summary"), ["region_name"], "first_doses"
    )


def count_by_key(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count site rows by region, including duplicates."""
    return count_by(
        read_table(spark, data_dir, "vaccination_sites"), ["region_name"], "n_sites"
    )


def floor_divide(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's monthly doses per site, rounded toward negative infinity."""
    per_site = arithmetic.floor_divide("total", "n_sites").cast("long")
    return _with_site_counts(spark, data_dir).withColumn("per_site", per_site)


def round_half_up(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round each region's monthly doses per site to 0 and 2 decimals, ties away from zero."""
    return _with_site_counts(spark, data_dir).withColumns(
        {
            "whole_per_site": arithmetic.rounded_ratio("total", "n_sites", 0).cast(
                "double"
            ),
            "per_site": arithmetic.rounded_ratio("total", "n_sites", 2).cast("double"),
        }
    )


def min_max_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the min and max female dose counts by month, age group and region."""
    df = women_stats.select_complete_rows(
        read_table(spark, data_dir, "dose_detail"), "female"
    )
    return df.groupBy(*women_stats.GROUP_KEYS).agg(*women_stats.min_max_aggregates())


def floor_mean_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the floored mean of female dose counts by month, age group and region."""
    df = women_stats.select_complete_rows(
        read_table(spark, data_dir, "dose_detail"), "female"
    )
    mean = arithmetic.floor_divide(arithmetic.overflow_safe_sum("female"), F.count("*"))
    return df.groupBy(*women_stats.GROUP_KEYS).agg(
        mean.cast("double").alias("mean_value")
    )


def having_min_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the (month, age group, region) groups with female dose counts on at least two days."""
    daily_df = women_stats.daily_totals(Period()).of(
        read_table(spark, data_dir, "dose_detail")
    )
    return women_stats.aggregate_by_month(daily_df, [], min_days=2)


def inline_lookup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum female doses by age band using an inline lookup. Unmapped age groups get a null band."""
    age_totals = sum_by(
        read_table(spark, data_dir, "dose_detail"), ["age_group"], "female"
    )
    age_bands = build_lookup_table(spark, AGE_BANDS, "age_group", "age_band")
    joined_df = join_lookup(age_totals, age_bands, "age_group")
    return joined_df.groupBy("age_band").agg(F.sum("female").alias("female"))


def join_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each region's first-dose total to every population row for that region."""
    population = read_table(spark, data_dir, "region_population")
    return sum_by_key(spark, data_dir).join(population, "region_name")


def percent_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's first doses as an unrounded percentage of each positive population."""
    percent = arithmetic.percent_of("first_doses", "population")
    return _with_positive_population(spark, data_dir).withColumn(
        "coverage_pct", percent
    )


def percent_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format each region's coverage percentage as it appears in the report."""
    label = tuples.format_percent(
        arithmetic.rounded_percent("first_doses", "population")
    )
    return _with_positive_population(spark, data_dir).withColumn("coverage", label)


def _with_site_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    counts = site_rate.site_counts().of(
        read_table(spark, data_dir, "vaccination_sites")
    )
    return sum_by_key_month(spark, data_dir).join(counts, "region_name")


def _with_positive_population(spark: SparkSession, data_dir: str) -> DataFrame:
    return join_dimension(spark, data_dir).filter(F.col("population") > 0)
