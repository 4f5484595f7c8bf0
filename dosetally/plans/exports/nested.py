"""Detail rows as nested records and arrays, for consumers that need one row per group.

Each output row holds an entire group, so it is subject to Spark's 2 GB row size limit. No other job
depends on these exports, and each has an alternative for groups that exceed the limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.operators.aggregates import collect_sorted
from dosetally.plans.reports.women_stats import GROUP_KEYS, select_complete_rows
from dosetally.sources.tables import read_table

_RECORD_KEYS = ["area_id", "dose_date"]


def nest_detail(detail: DataFrame, salt_buckets: int = 1) -> DataFrame:
    """Nest detail rows into one record per area and day, with ``entries`` in ascending order.

    Duplicate entries are counted before the shuffle and expanded at the end, so the task for a
    skewed key receives and sorts only distinct entries. With ``salt_buckets > 1``, each key is
    split by input partition into up to that many records. ``flatten_detail`` handles both forms.
    """
    entry = F.struct("age_group", "vaccine", F.struct("male", "female").alias("doses"))
    salt = F.spark_partition_id() % salt_buckets if salt_buckets > 1 else F.lit(0)
    entries = detail.select(*_RECORD_KEYS, salt.alias("part"), entry.alias("entry"))
    return collect_sorted(entries, [*_RECORD_KEYS, "part"], "entry", "entries").drop(
        "part"
    )


def flatten_detail(records: DataFrame) -> DataFrame:
    """Flatten nested records back into detail rows."""
    entries = records.select(*_RECORD_KEYS, F.inline("entries"))
    return entries.select(*_RECORD_KEYS, "age_group", "vaccine", "doses.*")


def collect_female_counts(detail: DataFrame) -> DataFrame:
    """Collect women's dose counts into an ascending array per month, age group and region.

    ``operators.quantiles.histogram`` provides the same information for groups of any size.
    """
    collected = collect_sorted(
        select_complete_rows(detail, "female"), GROUP_KEYS, "female", "female_values"
    )
    n_values = F.array_size("female_values").cast("long").alias("n_values")
    return collected.select(*GROUP_KEYS, n_values, "female_values")


def nest_and_flatten(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nest the detail table into one record per area and day, which can be flattened losslessly."""
    return nest_detail(read_table(spark, data_dir, "dose_detail"))


def collect_by_group(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a sorted array of women's dose counts for each month, age group and region."""
    return collect_female_counts(read_table(spark, data_dir, "dose_detail"))
