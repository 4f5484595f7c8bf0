"""Estimate final totals for recent days before all their reports have arrived."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.arithmetic import share_of
from dosetally.functions.columns import clamp, all_not_null, sum_or_zero
from dosetally.functions.dates import Period, date_literal, delay_days
from dosetally.operators.aggregates import sum_by
from dosetally.plans.campaign import END_OF_JUNE
from dosetally.sources.tables import read_table


def nowcast(
    summary: DataFrame,
    as_of: date = END_OF_JUNE,
    recent_days: int = 30,
    complete_after_days: int = 60,
) -> DataFrame:
    """Scale up each region's recent daily totals, as known through ``as_of``, for late reports.

    Days older than ``complete_after_days`` are assumed complete and used to estimate the share of
    doses reported within a given delay. That share is a recent day's ``completeness``.
    """
    end = as_of + timedelta(days=1)
    received_rows = summary.filter(
        Period(end=end).holds("received_at")
        & all_not_null("region_name")
        & (F.col("total") > 0)
    )
    complete_rows = received_rows.filter(
        Period(end=as_of - timedelta(days=complete_after_days)).holds("dose_date")
    )
    recent_rows = received_rows.filter(
        Period(end - timedelta(days=recent_days), end).holds("dose_date")
    )

    age_days = F.datediff(date_literal(as_of), "dose_date")
    return (
        sum_by(recent_rows, ["region_name", "dose_date"], "total")
        .withColumnRenamed("total", "reported_total")
        .withColumn("age", age_days)
        .join(_estimate_completeness(complete_rows, recent_days), "age", "left")
        .withColumn("estimated_total", share_of("reported_total", "completeness"))
        .drop("age")
    )


def _estimate_completeness(complete_rows: DataFrame, n_days: int) -> DataFrame:
    """Return the cumulative share of doses reported by each ``age`` from 0 to ``n_days - 1``."""
    delay = clamp(delay_days("dose_date", "received_at"), 0, n_days)
    reported_doses = sum_or_zero(F.when(F.col("delay") <= F.col("age"), F.col("total")))
    return (
        sum_by(complete_rows.withColumn("delay", delay), ["delay"], "total")
        .withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(n_days - 1))))
        .groupBy("age")
        .agg(share_of(reported_doses, F.sum("total")).alias("completeness"))
    )


def nowcast_recent_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the final daily totals for June 2021 from the reports received by month end."""
    return nowcast(read_table(spark, data_dir, "dose_summary"))
