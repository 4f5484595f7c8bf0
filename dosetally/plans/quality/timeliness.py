"""Timeliness checks for gaps in daily reporting and late-arriving data."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.arithmetic import share_of
from dosetally.functions.columns import clamp, all_not_null, sum_or_zero
from dosetally.functions.dates import date_literal, delay_days, month_start
from dosetally.operators.aggregates import sum_by
from dosetally.operators.quantiles import discrete_percentile, histogram
from dosetally.plans.campaign import CAMPAIGN_START_DATE
from dosetally.sources.tables import read_table

MAX_DELAY_DAYS = 1


def find_reporting_gaps(summary: DataFrame) -> DataFrame:
    """Return each range of missing dates between two reported dates of an area."""
    reported_dates = summary.filter(all_not_null("area_id", "dose_date")).select(
        "area_id", "dose_date"
    )
    previous_date = F.lag("dose_date").over(
        Window.partitionBy("area_id").orderBy("dose_date")
    )
    return (
        reported_dates.distinct()
        .withColumn("previous", previous_date)
        .select(
            "area_id",
            F.date_add("previous", 1).alias("gap_start"),
            F.date_sub("dose_date", 1).alias("gap_end"),
            (F.datediff("dose_date", "previous") - 1).alias("gap_days"),
        )
        .filter(F.col("gap_days") > 0)
    )


def get_first_arrivals(summary: DataFrame, sender_cols: Sequence[str]) -> DataFrame:
    """Return the ``delay`` in days of the first row received per sender and ``dose_date``."""
    keys = [*sender_cols, "dose_date"]
    grouped = summary.filter(all_not_null(*keys)).groupBy(keys)
    return grouped.agg(delay_days("dose_date", F.min("received_at")).alias("delay"))


def compute_delay_statistics(
    summary: DataFrame, max_delay_days: int = MAX_DELAY_DAYS
) -> DataFrame:
    """Compute the late report count and the mean, p95 and maximum delay per region and month."""
    keys = ["region_name", "month_start"]
    first_arrivals = get_first_arrivals(summary, ["region_name", "area_id"])
    delay_histogram = histogram(
        first_arrivals.select("*", month_start("dose_date")), keys, "delay"
    )
    delay, frequency = F.col("delay"), F.col("copies")
    return delay_histogram.groupBy(keys).agg(
        F.sum(frequency).alias("n_reports"),
        sum_or_zero(F.when(delay > max_delay_days, frequency)).alias("n_late"),
        (F.sum(delay * frequency) / F.sum(frequency)).alias("mean_delay"),
        discrete_percentile("delay", 95).alias("p95_delay"),
        F.max(delay).alias("max_delay"),
    )


def get_last_reported_day(
    df: DataFrame, sender_col: str, min_share: float = 0.25
) -> date:
    """Return the latest date with enough senders, so an outlier cannot set the as-of date.

    The threshold is ``min_share`` of the peak daily sender count, and at least two unless no date
    has two senders. Rows dated after their arrival are ignored. If no rows remain, the campaign
    start date is returned.
    """
    sender_counts = (
        _filter_plausible_rows(df, sender_col)
        .groupBy("dose_date")
        .agg(F.count_distinct(sender_col).alias("n"))
    )
    # This collects one row per distinct sender count, so it is bounded by the number of days.
    latest_date_by_count = dict(
        sender_counts.groupBy("n").agg(F.max("dose_date")).collect()
    )
    max_senders = max(latest_date_by_count, default=0)
    threshold = max(min_share * max_senders, min(max_senders, 2))
    return max(
        (day for n, day in latest_date_by_count.items() if n >= threshold),
        default=CAMPAIGN_START_DATE,
    )


def find_inactive_areas(
    summary: DataFrame, min_inactive_days: int = 3, as_of_date: date | None = None
) -> DataFrame:
    """Return areas that last reported at least ``min_inactive_days`` before ``as_of_date``.

    ``as_of_date`` defaults to the result of ``get_last_reported_day``. Rows dated after it or after
    their own arrival are ignored, so an incorrect date cannot mask inactivity.
    """
    as_of_date = date_literal(as_of_date or get_last_reported_day(summary, "area_id"))
    valid_rows = _filter_plausible_rows(summary, "area_id").filter(
        F.col("dose_date") <= as_of_date
    )
    latest_reports = valid_rows.groupBy("area_id").agg(
        F.max("dose_date").alias("last_reported")
    )
    inactivity = latest_reports.withColumn(
        "silent_days", F.datediff(as_of_date, "last_reported")
    )
    return inactivity.filter(F.col("silent_days") >= min_inactive_days)


def _filter_plausible_rows(df: DataFrame, sender_col: str) -> DataFrame:
    return df.filter(
        all_not_null(sender_col) & (delay_days("dose_date", "received_at") >= 0)
    )


def compute_revisions(
    summary: DataFrame, cutoff_days: Sequence[int] = (1, 7, 30)
) -> DataFrame:
    """Compare each region's monthly total at each cutoff after month end with its final total."""
    keys = ["region_name", "month_start"]
    days_after_month_end = delay_days(F.last_day("dose_date"), "received_at")
    arrival_bucket = clamp(
        days_after_month_end, min(cutoff_days), max(cutoff_days) + 1
    ).alias("arrival")
    known_total = sum_or_zero(
        F.when(F.col("arrival") <= F.col("days_waited"), F.col("total"))
    )
    return (
        sum_by(
            summary.select("*", month_start("dose_date"), arrival_bucket),
            [*keys, "arrival"],
            "total",
        )
        .withColumn("days_waited", F.explode(F.lit(sorted(set(cutoff_days)))))
        .groupBy(*keys, "days_waited")
        .agg(known_total.alias("known_total"), F.sum("total").alias("final_total"))
        .withColumn("known_share", share_of("known_total", "final_total"))
    )


def reporting_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each area's reporting gaps, which lower means taken over calendar days."""
    return find_reporting_gaps(read_table(spark, data_dir, "dose_summary"))


def reporting_delays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each region's reporting delays to show when a month is safe to publish."""
    return compute_delay_statistics(read_table(spark, data_dir, "dose_summary"))


def silent_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find areas that have stopped reporting, which the gap check cannot detect."""
    return find_inactive_areas(read_table(spark, data_dir, "dose_summary"))


def month_end_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the share of each region's monthly total known 1, 7 and 30 days after month end."""
    return compute_revisions(read_table(spark, data_dir, "dose_summary"))
