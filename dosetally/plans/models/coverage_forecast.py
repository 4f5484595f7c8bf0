"""Forecast when regions, zones and the country reach a coverage target.

Zones and the country are not forecast separately. They are rolled up from their regions within
each scenario, so the prediction intervals at all levels share the same scenarios and are coherent.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace
from datetime import date, timedelta
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.arithmetic import percent_of
from dosetally.functions.columns import array_literal, all_not_null
from dosetally.functions.dates import Period, date_literal
from dosetally.operators.joins import join_null_safe, join_lookup, union_by_name
from dosetally.plans.analysis.coverage import LOCATION_COLUMNS, roll_up
from dosetally.plans.campaign import END_OF_JUNE
from dosetally.plans.models.coverage_scenarios import (
    ForecastConfig,
    estimate_region_trends,
    simulate_scenario_paths,
)
from dosetally.plans.quality.timeliness import get_last_reported_day
from dosetally.plans.reports.top_coverage import get_region_populations
from dosetally.sources.tables import read_tables
from dosetally.workspace import checkpoint, run_concurrently

_TABLES = ("dose_summary", "region_population", "region_zones")
_CUTOFF_DATES = (date(2021, 5, 15), date(2021, 6, 15), END_OF_JUNE, date(2021, 8, 15))

# Scenario percentiles for the bounds and median of the prediction interval.
_FORECAST_PERCENTILES = {"earliest": 10, "likely": 50, "latest": 90}


def build_coverage_forecast(
    summary: DataFrame,
    population: DataFrame,
    zones: DataFrame,
    outlook: ForecastConfig = ForecastConfig(),
) -> DataFrame:
    """Build the forecast, with one row per location (region, zone or country) and target.

    ``chance`` is the share of scenarios that reach the target within the horizon. ``earliest``,
    ``likely`` and ``latest`` are the dates by which 10, 50 and 90 percent of scenarios reach it, or
    null if too few do. For a target already reached, all three are the actual date.
    ``final_low_pct``, ``final_high_pct`` and ``final_mean_pct`` are the 10th percentile, 90th
    percentile and mean of coverage at the horizon.
    """
    regions = join_lookup(get_region_populations(population), zones, "region_name")
    daily_doses, as_of = _get_daily_doses_as_of(summary, regions, outlook)
    paths = checkpoint(
        simulate_scenario_paths(
            estimate_region_trends(regions, daily_doses, as_of), outlook
        )
    )

    join_keys = [*LOCATION_COLUMNS, "target_pct"]
    forecast = _summarize_current_and_horizon_coverage(paths, outlook).withColumn(
        "target_pct", _explode_targets(outlook.targets)
    )
    forecast = join_null_safe(
        forecast,
        _find_target_reached_dates(regions, daily_doses, outlook.targets),
        join_keys,
        "left",
    )
    forecast = join_null_safe(
        forecast, _compute_days_to_target(paths, outlook.targets), join_keys, "left"
    )

    def get_percentile_date(percentile: int) -> Column:
        days_to_target = F.get(
            "days_to_go", (outlook.scenarios * percentile - 1) // 100
        )
        return F.coalesce("reached_on", F.date_add(date_literal(as_of), days_to_target))

    is_reached = F.isnotnull("reached_on")
    probability = F.zeroifnull(F.array_size("days_to_go")) / outlook.scenarios
    return forecast.select(
        *join_keys,
        date_literal(as_of).alias("as_of"),
        "population",
        "coverage_pct",
        is_reached.alias("reached"),
        F.when(is_reached, 1.0).otherwise(probability).alias("chance"),
        *(
            get_percentile_date(percentile).alias(name)
            for name, percentile in _FORECAST_PERCENTILES.items()
        ),
        "final_low_pct",
        "final_mean_pct",
        "final_high_pct",
    )


def backtest(
    summary: DataFrame, population: DataFrame, zones: DataFrame, outlook: ForecastConfig
) -> DataFrame:
    """Compare forecast and actual dates for the targets not yet reached at a past cutoff.

    ``in_range`` is true if the actual date is within the prediction interval. An ``open_ended``
    interval has no upper bound and also counts as in range if the target is not reached within the
    horizon, so evaluate those rows separately.
    """
    forecast = build_coverage_forecast(summary, population, zones, outlook).filter(
        ~F.col("reached")
    )
    regions = join_lookup(get_region_populations(population), zones, "region_name")
    all_daily_doses, _ = _get_daily_doses_as_of(
        summary, regions, replace(outlook, as_of=None)
    )
    actuals = _find_target_reached_dates(regions, all_daily_doses, outlook.targets)

    join_keys = [*LOCATION_COLUMNS, "target_pct"]
    day_after_horizon = F.date_add("as_of", 7 * outlook.weeks + 1)
    actual_date, lower, upper = (
        F.least(name, day_after_horizon)
        for name in ("reached_on", "earliest", "latest")
    )
    return join_null_safe(forecast, actuals, join_keys, "left").select(
        *join_keys,
        "as_of",
        "coverage_pct",
        *_FORECAST_PERCENTILES,
        F.isnull("latest").alias("open_ended"),
        "reached_on",
        F.datediff("reached_on", "likely").alias("days_off"),
        actual_date.between(lower, upper).alias("in_range"),
    )


def _explode_targets(targets: Sequence[int]) -> Column:
    return F.explode(array_literal(sorted(set(targets)), "int"))


def _get_daily_doses_as_of(
    summary: DataFrame, regions: DataFrame, outlook: ForecastConfig
) -> tuple[DataFrame, date]:
    """Return the regions' daily first doses as known on the as-of date, along with that date.

    This is the only step that scans the summary table.
    """
    if as_of := outlook.as_of:
        summary = summary.filter(
            Period(end=as_of + timedelta(days=1)).holds("received_at")
        )
    daily_doses = checkpoint(
        summary.filter(all_not_null("region_name", "dose_date", "first_doses"))
        .groupBy("region_name", "dose_date")
        .agg(
            F.sum("first_doses").alias("first_doses"),
            F.max("received_at").alias("received_at"),
        )
        .join(regions, "region_name", "left_semi")
    )
    as_of = as_of or get_last_reported_day(
        daily_doses, "region_name", outlook.reporting_share
    )
    return (
        daily_doses.filter(F.col("dose_date") <= date_literal(as_of)).drop(
            "received_at"
        ),
        as_of,
    )


def _summarize_current_and_horizon_coverage(
    paths: DataFrame, outlook: ForecastConfig
) -> DataFrame:
    final_coverage = F.get("path", outlook.weeks)
    metrics = {
        "coverage_pct": F.max(F.get("path", 0)),
        "final_low_pct": F.percentile(
            final_coverage, _FORECAST_PERCENTILES["earliest"] / 100
        ),
        "final_mean_pct": F.avg(final_coverage),
        "final_high_pct": F.percentile(
            final_coverage, _FORECAST_PERCENTILES["latest"] / 100
        ),
    }
    rounded_metrics = (
        F.round(metric, 4).alias(name) for name, metric in metrics.items()
    )
    return paths.groupBy(*LOCATION_COLUMNS, "population").agg(*rounded_metrics)


def _compute_days_to_target(paths: DataFrame, targets: Sequence[int]) -> DataFrame:
    """Collect the sorted days to each target per location, for the scenarios that reach it."""
    target, week = F.col("target_pct"), F.col("week")
    pct_before = F.get("path", week - 1)
    pct_after = F.get("path", week)
    days_to_target = F.ceil(
        7 * (week - 1 + (target - pct_before) / (pct_after - pct_before))
    ).cast("int")
    return (
        paths.withColumn("target_pct", _explode_targets(targets))
        .withColumn("week", F.array_size(F.filter("path", lambda pct: pct < target)))
        .groupBy(*LOCATION_COLUMNS, "target_pct")
        .agg(F.sort_array(F.collect_list(days_to_target)).alias("days_to_go"))
    )


def _find_target_reached_dates(
    regions: DataFrame, daily_doses: DataFrame, targets: Sequence[int]
) -> DataFrame:
    """Return the first date each location's reported coverage reached each target, if it did."""
    location_doses = roll_up(
        regions.join(daily_doses, "region_name"), ["first_doses"], within=["dose_date"]
    )
    cumulative_doses = F.sum("first_doses").over(
        Window.partitionBy(*LOCATION_COLUMNS).orderBy("dose_date")
    )
    return (
        join_null_safe(
            location_doses, roll_up(regions, ["population"]), LOCATION_COLUMNS
        )
        .withColumn("pct", percent_of(cumulative_doses, "population"))
        .withColumn("target_pct", _explode_targets(targets))
        .filter(F.col("pct") >= F.col("target_pct"))
        .groupBy(*LOCATION_COLUMNS, "target_pct")
        .agg(F.min("dose_date").alias("reached_on"))
    )


def forecast_coverage_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast coherent date ranges for regions, zones and the country to reach 70-90% coverage."""
    return build_coverage_forecast(*read_tables(spark, data_dir, *_TABLES))


def backtest_coverage_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the coverage forecast against actuals at four cutoff dates in 2021."""
    tables = read_tables(spark, data_dir, *_TABLES)
    configs = (
        ForecastConfig(targets=(50, 60, 70), as_of=cutoff, weeks=26)
        for cutoff in _CUTOFF_DATES
    )
    return union_by_name(
        run_concurrently(
            spark, *(partial(backtest, *tables, config) for config in configs)
        )
    )
