"""Minimum, maximum and mean doses given to women, by month, age group and region."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.functions.arithmetic import (
    floor_divide,
    rounded_ratio,
    overflow_safe_sum,
)
from dosetally.functions.columns import all_not_null
from dosetally.functions.dates import Period, month_name, month_start
from dosetally.operators.aggregates import FilteredAggregation

GROUP_KEYS = ("month_start", "age_group", "region_name")
_REPORT_ORDER = ("region_name", "month_start", "age_group")


def select_complete_rows(detail: DataFrame, *count_cols: str) -> DataFrame:
    """Select ``GROUP_KEYS`` and ``count_cols``, dropping detail rows where any of them is null."""
    complete_rows = detail.filter(
        all_not_null("dose_date", "age_group", "region_name", *count_cols)
    )
    return complete_rows.select(*_group_keys(), *count_cols)


def row_stats(period: Period, threshold: int = 1) -> FilteredAggregation:
    """Build an aggregation of group statistics over rows where ``female`` exceeds ``threshold``."""
    return FilteredAggregation(
        keep=period.holds("dose_date")
        & all_not_null("age_group", "region_name")
        & (F.col("female") > threshold),
        keys=_group_keys(),
        measures=[
            *min_max_aggregates(),
            overflow_safe_sum("female").alias("female"),
            F.count("*").alias("n_rows"),
        ],
    )


def build_row_report(stats: DataFrame) -> DataFrame:
    """Build the report from row-level statistics, with month names and floored means."""
    mean = floor_divide("female", "n_rows").cast("double").alias("mean_value")
    return stats.orderBy(*_REPORT_ORDER).select(
        month_name("month_start"),
        "age_group",
        "region_name",
        "min_value",
        "max_value",
        mean,
    )


def daily_totals(period: Period) -> FilteredAggregation:
    """Build an aggregation that sums ``female`` per day, age group and region."""
    return FilteredAggregation(
        keep=period.holds("dose_date")
        & all_not_null("age_group", "region_name", "female"),
        keys=["dose_date", "age_group", "region_name"],
        measures=[F.sum("female").alias("female")],
    )


def aggregate_by_month(
    days: DataFrame, measures: list[Column], min_days: int = 2
) -> DataFrame:
    """Aggregate daily totals by month, keeping groups where ``n_days`` is at least ``min_days``."""
    n_days = F.count("*").cast("int").alias("n_days")
    return (
        days.groupBy(*_group_keys())
        .agg(n_days, *measures)
        .filter(F.col("n_days") >= min_days)
    )


def day_stats(days: DataFrame, min_days: int = 2) -> DataFrame:
    """Compute the min, max and mean daily total per group, rounding the mean to one decimal."""
    mean = (
        rounded_ratio(overflow_safe_sum("female"), F.count("*"), 1)
        .cast("double")
        .alias("mean_value")
    )
    return aggregate_by_month(days, [*min_max_aggregates(), mean], min_days)


def build_daily_totals_report(days: DataFrame, min_days: int = 2) -> DataFrame:
    """Build the report from daily totals, identifying each month by its start date."""
    return day_stats(days, min_days).drop("n_days").orderBy(*_REPORT_ORDER)


def min_max_aggregates() -> list[Column]:
    """Return the ``min_value`` and ``max_value`` aggregate expressions for ``female``."""
    return [F.min("female").alias("min_value"), F.max("female").alias("max_value")]


def _group_keys() -> list[Column | str]:
    return [month_start("dose_date"), "age_group", "region_name"]
