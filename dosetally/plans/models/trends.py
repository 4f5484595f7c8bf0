"""Linear trends in the doses given to women."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.dates import Period, days_in_month
from dosetally.plans.campaign import SINCE_2021
from dosetally.plans.reports import women_stats
from dosetally.sources.tables import read_table


def fit_women_trends(detail: DataFrame, period: Period = SINCE_2021) -> DataFrame:
    """Fit a least-squares line to the recorded daily totals per month, age group and region.

    Days are offsets from the first of the next month, so the intercept is that day's prediction.
    """
    day_offset = F.dayofmonth("dose_date") - days_in_month("dose_date") - 1
    regression_aggs = [
        F.regr_slope("female", day_offset).alias("slope"),
        F.regr_intercept("female", day_offset).alias("predicted"),
    ]
    return women_stats.aggregate_by_month(
        women_stats.daily_totals(period).of(detail), regression_aggs, min_days=2
    )


def forecast_women_doses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit each month's trend in women's daily doses and project it to the 1st of the next month."""
    return fit_women_trends(read_table(spark, data_dir, "dose_detail"))
