"""First-dose coverage of the population, over time and rolled up by region and zone.

Only regions with a positive population are included. The summary is scanned once and aggregated to
region totals, so later window partitions are bounded by the number of calendar days or regions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.arithmetic import percent_of, rounded_percent, wide
from dosetally.functions.columns import sum_or_zero
from dosetally.functions.dates import Period
from dosetally.operators.aggregates import sum_by, sum_by_month
from dosetally.operators.joins import join_lookup
from dosetally.plans.campaign import UNTIL_MIDYEAR
from dosetally.plans.reports.top_coverage import ranking_order, get_region_populations
from dosetally.sources.tables import read_tables
from dosetally.workspace import checkpoint

# Key columns that identify a row in the output of ``roll_up``.
LOCATION_COLUMNS = ("level_name", "zone_name", "region_name")

_TABLES = ("dose_summary", "region_population")
_TABLES_WITH_ZONES = (*_TABLES, "region_zones")


def running_doses(totals: DataFrame, population: DataFrame, date_col: str) -> DataFrame:
    """Return ``first_doses`` and ``running_doses`` for every region and date in ``date_col``.

    ``totals`` holds first doses per region and date. Dates reported only by other regions are
    filled with 0. The date array exploded for each region is bounded by the calendar.
    """
    totals = checkpoint(totals)
    dates = totals.agg(F.collect_set(date_col)).scalar()
    date_spine = get_region_populations(population).withColumn(
        date_col, F.explode(dates)
    )
    running_window = Window.partitionBy("region_name").orderBy(date_col)
    return (
        date_spine.join(totals, ["region_name", date_col], "left")
        .withColumn("first_doses", F.zeroifnull("first_doses"))
        .withColumn("running_doses", F.sum("first_doses").over(running_window))
    )


def sum_first_doses_by_region_day(summary: DataFrame) -> DataFrame:
    """Sum first doses by region and day."""
    return sum_by(summary, ["region_name", "dose_date"], "first_doses")


def compute_daily_coverage(summary: DataFrame, population: DataFrame) -> DataFrame:
    """Compute each region's doses and unrounded coverage for every day that any region reported."""
    return running_doses(
        sum_first_doses_by_region_day(summary), population, "dose_date"
    ).select(
        "region_name",
        "dose_date",
        "first_doses",
        "running_doses",
        percent_of("running_doses", "population").alias("coverage_pct"),
    )


def find_coverage_milestones(
    summary: DataFrame,
    population: DataFrame,
    thresholds: Sequence[int] = (10, 25, 50, 70),
) -> DataFrame:
    """Find when each region first reached each threshold and its days behind the fastest region.

    Thresholds are coverage percentages. A later downward correction does not undo a milestone.
    """
    running_window = Window.partitionBy("region_name").orderBy("dose_date")
    meets_threshold = wide("running_doses") * 100 >= wide("population") * F.col(
        "level_pct"
    )
    earliest_date = F.min("reached_on").over(Window.partitionBy("level_pct"))
    return (
        get_region_populations(population)
        .join(sum_first_doses_by_region_day(summary), "region_name", "left")
        .withColumn("running_doses", F.sum("first_doses").over(running_window))
        .withColumn("level_pct", F.explode(F.lit(list(thresholds))))
        .groupBy("region_name", "level_pct")
        .agg(F.min(F.when(meets_threshold, F.col("dose_date"))).alias("reached_on"))
        .withColumn("days_behind", F.datediff("reached_on", earliest_date))
    )


def rank_regions_at_month_end(
    summary: DataFrame, population: DataFrame, zones: DataFrame
) -> DataFrame:
    """Rank regions within each zone by month-end coverage, with the monthly change in rank."""
    totals = sum_by_month(summary, ["region_name"], "dose_date", "first_doses")
    monthly = join_lookup(
        running_doses(totals, population, "month_start"), zones, "region_name"
    )
    zone_window = Window.partitionBy("zone_name", "month_start").orderBy(
        *ranking_order()
    )
    region_window = Window.partitionBy("region_name").orderBy("month_start")
    return (
        monthly.withColumn(
            "coverage_pct", rounded_percent("running_doses", "population")
        )
        .withColumn("place", F.row_number().over(zone_window))
        .select(
            "month_start",
            "zone_name",
            "region_name",
            F.col("coverage_pct").cast("double"),
            "place",
            (F.lag("place").over(region_window) - F.col("place")).alias(
                "places_gained"
            ),
        )
    )


def roll_up(
    regions: DataFrame, measures: Sequence[str], within: Sequence[str] = ()
) -> DataFrame:
    """Sum ``measures`` by region, by zone and overall, with the level given by ``level_name``."""
    hierarchy = ["zone_name", "region_name"]
    level = (
        F.when(F.grouping("zone_name") == 1, "all")
        .when(F.grouping("region_name") == 1, "zone")
        .otherwise("region")
    )
    grouping_sets = [
        [*within, *hierarchy[:depth]] for depth in range(len(hierarchy) + 1)
    ]
    return (
        regions.groupingSets(grouping_sets, *within, *hierarchy)
        .agg(
            level.alias("level_name"),
            *(sum_or_zero(name).alias(name) for name in measures),
        )
        .select(*LOCATION_COLUMNS, *within, *measures)
    )


def compute_coverage_rollup(
    summary: DataFrame,
    population: DataFrame,
    zones: DataFrame,
    period: Period = UNTIL_MIDYEAR,
) -> DataFrame:
    """Compute region, zone and national coverage from each level's total doses and population."""
    totals = sum_by(
        summary.filter(period.holds("dose_date")), ["region_name"], "first_doses"
    )
    regions = join_lookup(get_region_populations(population), zones, "region_name")
    rollup = roll_up(
        regions.join(totals, "region_name", "left"), ["population", "first_doses"]
    )
    return rollup.withColumn(
        "coverage_pct", rounded_percent("first_doses", "population").cast("double")
    )


def coverage_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each region's daily first-dose coverage, forward-filled over its unreported days."""
    return compute_daily_coverage(*read_tables(spark, data_dir, *_TABLES))


def coverage_milestones(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find when each region reached 10, 25, 50 and 70% coverage, and its lag behind the fastest."""
    return find_coverage_milestones(*read_tables(spark, data_dir, *_TABLES))


def monthly_coverage_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank each zone's regions by month-end coverage and report changes in rank."""
    return rank_regions_at_month_end(*read_tables(spark, data_dir, *_TABLES_WITH_ZONES))


def zone_coverage_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute region, zone and national coverage as of the end of June 2021."""
    return compute_coverage_rollup(*read_tables(spark, data_dir, *_TABLES_WITH_ZONES))
