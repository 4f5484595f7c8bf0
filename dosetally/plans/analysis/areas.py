"""Time series analysis of doses per reporting area.

Rows are aggregated by area and day or month before any window function is applied. This avoids
skew: even an area with a third of all rows has at most one row per calendar day in its window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.arithmetic import share_of
from dosetally.functions.columns import all_not_null
from dosetally.functions.dates import days_in_month, month_start
from dosetally.operators.aggregates import sum_by, sum_by_month
from dosetally.operators.ordering import number_rows, rank_with_ties
from dosetally.plans.reports import site_rate
from dosetally.sources.tables import read_table, read_tables


def sum_by_area_day(summary: DataFrame) -> DataFrame:
    """Sum ``total`` by area and day."""
    return sum_by(summary, ["area_id", "dose_date"], "total")


def sum_by_area_month(summary: DataFrame) -> DataFrame:
    """Sum ``total`` by area and month."""
    return sum_by_month(summary, ["area_id"], "dose_date", "total")


def compute_area_site_rates(summary: DataFrame, sites: DataFrame) -> DataFrame:
    """Compute daily doses per site, rounded down, for each area and month.

    Both sides grow with the data, so both are aggregated before the join.
    """
    joined = sum_by_area_month(summary).join(
        site_rate.site_counts("area_id").of(sites), "area_id"
    )
    return joined.select("*", site_rate.floored_rate("long"))


def rank_days_by_doses(summary: DataFrame) -> DataFrame:
    """Rank daily area totals globally, adding a rank shared by ties and a unique row number."""
    numbered = number_rows(
        sum_by_area_day(summary), [F.desc("total"), "area_id", "dose_date"]
    )
    ranked = rank_with_ties(numbered, "total", "total_rank")
    return ranked.select("area_id", "dose_date", "total", "total_rank", "row_no")


def compute_rolling_week_means(summary: DataFrame) -> DataFrame:
    """Compute the 7-day rolling mean for each reported day, counting unreported days as 0."""
    week_window = Window.partitionBy("area_id").orderBy("day_no").rangeBetween(-6, 0)
    return (
        sum_by_area_day(summary)
        .withColumn("day_no", F.unix_date("dose_date"))
        .withColumns(
            {
                "days_reported": F.count("*").over(week_window).cast("int"),
                "week_mean": F.sum("total").over(week_window) / 7,
            }
        )
        .drop("day_no")
    )


def compute_monthly_rate_changes(summary: DataFrame) -> DataFrame:
    """Compare each month's doses per calendar day with those of the previous calendar month."""
    area_window = Window.partitionBy("area_id").orderBy("month_start")
    is_consecutive = F.lag("month_start").over(area_window) == F.add_months(
        "month_start", -1
    )
    return (
        sum_by_area_month(summary)
        .withColumn("daily_mean", F.col("total") / days_in_month("month_start"))
        .withColumn(
            "previous_mean",
            F.when(is_consecutive, F.lag("daily_mean").over(area_window)),
        )
        .withColumn("pace_ratio", share_of("daily_mean", "previous_mean"))
        .drop("total")
    )


def compute_second_dose_backlog(summary: DataFrame) -> DataFrame:
    """Compute the second-dose backlog and the lag behind first doses, per area and day.

    The lag is the number of days since cumulative first doses reached the current cumulative second
    doses. To avoid a self-join on all earlier days, both running totals are sorted in one window,
    which finds the earliest date with a first-dose total at or above each second-dose total.
    """
    running_window = Window.partitionBy("area_id").orderBy("dose_date")
    cumulative = (
        summary.filter(all_not_null("area_id", "dose_date"))
        .groupBy("area_id", "dose_date")
        .agg(
            F.sum(F.greatest("first_doses", F.lit(0))).alias("first"),
            F.sum(F.greatest("second_doses", F.lit(0))).alias("second"),
        )
        .select(
            "area_id",
            "dose_date",
            F.sum("first").over(running_window).alias("running_first"),
            F.sum("second").over(running_window).alias("running_second"),
        )
    )

    is_first = F.col("is_first")
    first = F.col("running_first")
    second = F.col("running_second")
    level_window = Window.partitionBy("area_id").orderBy(F.desc("level"))
    lag_days = F.when(second.between(1, first), F.datediff("dose_date", "reached_on"))
    return (
        cumulative.withColumn("is_first", F.explode(F.lit([True, False])))
        .withColumn("level", F.when(is_first, first).otherwise(second))
        .withColumn(
            "reached_on", F.min(F.when(is_first, F.col("dose_date"))).over(level_window)
        )
        .filter(~is_first)
        .select(
            *cumulative.columns,
            (first - second).alias("backlog"),
            lag_days.alias("lag_days"),
        )
    )


def find_outlier_days(summary: DataFrame, mad_threshold: float = 6) -> DataFrame:
    """Find days more than ``mad_threshold`` MADs from their area's monthly median.

    A month with mostly equal totals has a MAD (median absolute deviation) of 0 and yields no rows.
    """
    median = F.col("month_median")
    mad = F.col("month_spread")
    totals = F.col("days.total")
    return (
        sum_by_area_day(summary)
        .groupBy("area_id", month_start("dose_date"))
        .agg(F.collect_list(F.struct("dose_date", "total")).alias("days"))
        .withColumn("month_median", _median(totals))
        .withColumn(
            "month_spread", _median(F.transform(totals, lambda t: F.abs(t - median)))
        )
        .select("area_id", F.inline("days"), median, mad)
        # A separate "mad > 0" predicate would be pushed down and recompute both medians.
        .filter(F.when(mad > 0, F.abs(F.col("total") - median) > mad_threshold * mad))
    )


def _median(values: Column) -> Column:
    """Return the median of an array of one month's values (at most 31 elements)."""
    ordered = F.sort_array(values)
    n = F.array_size(values)
    return (F.get(ordered, F.shiftright(n - 1, 1)) / 2) + (
        F.get(ordered, F.shiftright(n, 1)) / 2
    )


def join_aggregates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily doses per site for every reporting area and month."""
    return compute_area_site_rates(
        *read_tables(spark, data_dir, "dose_summary", "vaccination_sites")
    )


def sort_descending(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the daily dose totals of all areas across the whole campaign."""
    return rank_days_by_doses(read_table(spark, data_dir, "dose_summary"))


def rolling_week_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smooth each area's daily doses with a 7-day rolling mean to remove weekly seasonality."""
    return compute_rolling_week_means(read_table(spark, data_dir, "dose_summary"))


def month_over_month_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the month-over-month change in each area's daily vaccination rate."""
    return compute_monthly_rate_changes(read_table(spark, data_dir, "dose_summary"))


def second_dose_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each area's second-dose backlog and the lag in days behind first doses."""
    return compute_second_dose_backlog(read_table(spark, data_dir, "dose_summary"))


def daily_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outlier days per area and month, which are likely data entry errors or backlogs."""
    return find_outlier_days(read_table(spark, data_dir, "dose_summary"))
