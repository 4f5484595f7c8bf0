"""Steps that filter and project the typed tables and derive calendar columns."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions import dates
from dosetally.plans.campaign import FIRST_HALF_2021, MIDYEAR
from dosetally.sources.lookups import AGE_BANDS
from dosetally.sources.tables import read_table


def project_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Project the summary to region, date and counts of vaccinations begun and completed."""
    return read_table(spark, data_dir, "dose_summary").select(
        "region_name",
        "dose_date",
        (F.col("first_doses") + F.col("single_doses")).alias("begun"),
        (F.col("second_doses") + F.col("single_doses")).alias("completed"),
    )


def filter_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary rows dated in 2021."""
    return filter_date_range(spark, data_dir, dates.Period.year(2021))


def filter_month_before(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return summary rows from January to June of any year, as in the coverage report."""
    summary = read_table(spark, data_dir, "dose_summary")
    return summary.filter(dates.is_before_month("dose_date", MIDYEAR.month))


def filter_date_range(
    spark: SparkSession, data_dir: str, period: dates.Period = FIRST_HALF_2021
) -> DataFrame:
    """Return summary rows in ``period``, which defaults to H1 2021 as in the per-site report."""
    return read_table(spark, data_dir, "dose_summary").filter(period.holds("dose_date"))


def filter_flagged(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detail rows with more than one dose given to women, as in the women's report."""
    return read_table(spark, data_dir, "dose_detail").filter(F.col("female") > 1)


def in_list(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return detail rows whose age group exactly matches one of the 80-and-over labels."""
    detail = read_table(spark, data_dir, "dose_detail")
    return detail.filter(F.col("age_group").isin(*AGE_BANDS["80 and over"]))


def month_number(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the month number (1 to 12) for each summary row."""
    return _read_area_dates(spark, data_dir).withColumn(
        "month_no", F.month("dose_date")
    )


def month_name(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full English month name for each summary row."""
    return _read_area_dates(spark, data_dir).select("*", dates.month_name("dose_date"))


def days_in_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of days in each summary row's month, a divisor in the per-site report."""
    return _read_area_dates(spark, data_dir).withColumn(
        "month_days", dates.days_in_month("dose_date")
    )


def _read_area_dates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "dose_summary").select("area_id", "dose_date")
