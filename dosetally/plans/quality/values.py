"""Validation, profiling and reconciliation of the dose tables."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.arithmetic import wide
from dosetally.functions.columns import all_not_null
from dosetally.functions.dates import delay_days
from dosetally.operators.profiling import profile_columns
from dosetally.sources.tables import read_table, read_tables

_SEX_COLUMNS = ("male", "female")
_DOSE_TYPE_COLUMNS = ("first_doses", "second_doses", "single_doses")


def find_rule_violations(summary: DataFrame) -> DataFrame:
    """Return summary rows that fail validation, with the names of all violated rules."""
    rules = {
        "missing_value": ~all_not_null(*summary.columns) | (F.col("region_name") == ""),
        "negative_count": F.least("total", *_SEX_COLUMNS, *_DOSE_TYPE_COLUMNS) < 0,
        "sex_sum": _differs_from_total(_SEX_COLUMNS),
        "dose_sum": _differs_from_total(_DOSE_TYPE_COLUMNS),
        "future_date": delay_days("dose_date", "received_at") < 0,
    }
    violated_rules = F.concat_ws(
        ",", *(F.when(is_violated, name) for name, is_violated in rules.items())
    )
    return summary.filter(reduce(operator.or_, rules.values())).select(
        "dose_date",
        "area_id",
        "region_name",
        "total",
        "received_at",
        violated_rules.alias("broken_rules"),
    )


def _differs_from_total(columns: tuple[str, ...]) -> Column:
    # Validation must not raise on extreme values, so fall back to a wider type on overflow.
    fast_sum = reduce(F.try_add, columns)
    wide_sum = reduce(operator.add, map(wide, columns))
    return F.coalesce(fast_sum != F.col("total"), wide_sum != F.col("total"))


def find_total_mismatches(summary: DataFrame, detail: DataFrame) -> DataFrame:
    """Return the (area, date) pairs that are missing from one table or whose totals differ.

    A union followed by an aggregation does the work of a full outer join in a single shuffle.
    """
    keys = ["area_id", "dose_date"]
    summary_total = F.col("summary_total")
    detail_total = F.col("detail_total")
    combined = summary.select(
        *keys, F.zeroifnull("total").alias("summary_total")
    ).unionByName(
        detail.select(
            *keys, (F.zeroifnull("male") + F.zeroifnull("female")).alias("detail_total")
        ),
        allowMissingColumns=True,
    )
    mismatch_type = (
        F.when(detail_total.isNull(), "summary_only")
        .when(summary_total.isNull(), "detail_only")
        .otherwise("different")
    )
    return (
        combined.filter(all_not_null(*keys))
        .groupBy(keys)
        .agg(
            F.sum(summary_total).alias("summary_total"),
            F.sum(detail_total).alias("detail_total"),
        )
        .filter(~summary_total.eqNullSafe(detail_total))
        .withColumn(
            "difference", F.zeroifnull(summary_total) - F.zeroifnull(detail_total)
        )
        .withColumn("finding", mismatch_type)
    )


def check_summary_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find summary rows with missing values, negative counts, future dates or inconsistent sums."""
    return find_rule_violations(read_table(spark, data_dir, "dose_summary"))


def reconcile_summary_detail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the areas and dates where the summary and detail tables disagree."""
    return find_total_mismatches(
        *read_tables(spark, data_dir, "dose_summary", "dose_detail")
    )


def profile_detail_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, distinct values and range of each sender-provided detail column."""
    return profile_columns(
        read_table(spark, data_dir, "dose_detail").drop("received_at")
    )
