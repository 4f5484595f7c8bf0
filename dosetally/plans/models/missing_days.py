"""Impute an area's unreported days by scaling its level by each day's volume in other areas."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.columns import array_literal
from dosetally.plans.analysis.areas import sum_by_area_day
from dosetally.sources.tables import read_table
from dosetally.workspace import checkpoint


def fill_missing_days(summary: DataFrame, iterations: int = 10) -> DataFrame:
    """Impute ``estimated_total`` for missing days between an area's first and last positive total.

    Positive daily totals are modelled as an area factor times a date factor. Each iteration fits
    the area factors given the date factors, and then the reverse. Dates on which no area has a
    positive total have no factor and get no estimate.

    Each area is collected into one row of arrays bounded by the calendar length, so an iteration
    is one scan of those rows. The area factors stay local to their task, and only one value per
    date is shuffled and collected to the driver.
    """
    if iterations < 1:
        raise ValueError("the factors need at least one pass")
    epoch_days = summary.select(F.unix_date("dose_date")).dropna().distinct()
    calendar = sorted(day for (day,) in epoch_days.collect())
    area_series = checkpoint(_collect_area_series(summary, calendar))

    def sum_per_date(df: DataFrame, value_col: str) -> list[float]:
        sums = dict(
            df.select("*", F.inline("cells")).groupBy("slot").sum(value_col).collect()
        )
        return [sums.get(date_index, 0) for date_index in range(len(calendar))]

    date_totals = sum_per_date(area_series, "total")
    date_factors = [1.0] * len(calendar)
    for _ in range(iterations):
        fitted = area_series.withColumn("factor", _area_factor(date_factors))
        exposures = sum_per_date(fitted, "factor")
        date_factors = [
            total / exposure if exposure else 0.0
            for total, exposure in zip(date_totals, exposures)
        ]

    index_range = F.sequence(F.array_min("cells.slot"), F.array_max("cells.slot"))
    missing_index = F.explode(
        F.array_except(index_range, F.concat("cells.slot", "idle_slots"))
    )
    day = F.date_from_unix_date(F.get(array_literal(calendar, "int"), "slot"))
    estimate = F.col("factor") * F.get(array_literal(date_factors, "double"), "slot")
    return (
        fitted.withColumn("slot", missing_index)
        .select("area_id", day.alias("dose_date"), estimate.alias("estimated_total"))
        .filter(F.col("estimated_total") > 0)
    )


def _collect_area_series(summary: DataFrame, calendar: list[int]) -> DataFrame:
    """Return one row per area with any positive daily total. ``slot`` indexes into ``calendar``."""
    date_lookup = summary.sparkSession.range(1, numPartitions=1).select(
        F.posexplode(array_literal(calendar, "int")).alias("slot", "day_no")
    )
    has_doses = F.col("total") > 0
    return (
        sum_by_area_day(summary)
        .join(date_lookup, F.unix_date("dose_date") == F.col("day_no"))
        .groupBy("area_id")
        .agg(
            F.collect_list(F.when(has_doses, F.struct("slot", "total"))).alias("cells"),
            F.collect_list(F.when(~has_doses, F.col("slot"))).alias("idle_slots"),
            F.sum(F.when(has_doses, F.col("total"))).alias("area_total"),
        )
        .filter(F.isnotnull("area_total"))
    )


def _area_factor(date_factors: list[float]) -> Column:
    factor_array = array_literal(date_factors, "double")
    exposure = F.aggregate(
        "cells.slot",
        F.lit(0.0),
        lambda acc, date_index: acc + F.get(factor_array, date_index),
    )
    return F.col("area_total") / exposure


def estimate_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate doses for an area's unreported days from its level and other areas' daily volume."""
    return fill_missing_days(read_table(spark, data_dir, "dose_summary"))
