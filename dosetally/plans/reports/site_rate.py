"""Mean daily doses per vaccination site, by region and month.

The mean is taken over all calendar days of the month, including days without data, and the same
site count is used for every month. Regions without sites have no rate and are excluded.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.functions.arithmetic import (
    floor_divide,
    rounded_ratio,
    overflow_safe_sum,
)
from dosetally.functions.columns import all_not_null
from dosetally.functions.dates import Period, days_in_month, month_name, month_start
from dosetally.operators.aggregates import FilteredAggregation


def month_totals(period: Period) -> FilteredAggregation:
    """Build an aggregation that sums the summary's ``total`` per region and month."""
    return FilteredAggregation(
        keep=period.holds("dose_date") & all_not_null("region_name", "total"),
        keys=["region_name", month_start("dose_date")],
        measures=[overflow_safe_sum("total").alias("total")],
    )


def site_counts(key: str = "region_name") -> FilteredAggregation:
    """Build an aggregation that counts site rows per key as ``n_sites``, including duplicates."""
    return FilteredAggregation(
        keep=all_not_null(key), keys=[key], measures=[F.count("*").alias("n_sites")]
    )


def site_days() -> Column:
    """Return the site count multiplied by the number of days in the month."""
    return F.col("n_sites") * days_in_month("month_start")


def floored_rate(data_type: str = "double") -> Column:
    """Return ``daily_per_site`` in whole doses, rounded toward negative infinity."""
    return floor_divide("total", site_days()).cast(data_type).alias("daily_per_site")


def build_floored_report(totals: DataFrame, sites_per_region: DataFrame) -> DataFrame:
    """Build the report with floored rates and month names, sorted by region and month."""
    return _join_and_sort(totals, sites_per_region).select(
        month_name("month_start"), "region_name", floored_rate()
    )


def build_itemised_report(totals: DataFrame, sites_per_region: DataFrame) -> DataFrame:
    """Build the report with floored rates, totals and site counts, sorted by region and month."""
    return _join_and_sort(totals, sites_per_region).select(
        "month_start",
        "region_name",
        F.col("total").cast("long"),
        "n_sites",
        floored_rate(),
    )


def build_exact_report(totals: DataFrame, sites_per_region: DataFrame) -> DataFrame:
    """Build the report with rates rounded to two decimals, sorted by region and ``month_start``."""
    rate = rounded_ratio("total", site_days(), 2).cast("double").alias("daily_per_site")
    return _join_and_sort(totals, sites_per_region).select(
        "month_start", "region_name", rate
    )


def _join_and_sort(totals: DataFrame, sites_per_region: DataFrame) -> DataFrame:
    return totals.join(sites_per_region, "region_name").orderBy(
        "region_name", "month_start"
    )
