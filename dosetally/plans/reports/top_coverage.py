"""Top regions in each zone by first doses per resident."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.functions.arithmetic import rounded_percent, overflow_safe_sum
from dosetally.functions.columns import all_not_null
from dosetally.functions.tuples import format_percent
from dosetally.operators.aggregates import FilteredAggregation
from dosetally.operators.joins import join_lookup
from dosetally.operators.ordering import top_per_group


def region_totals(date_filter: Column) -> FilteredAggregation:
    """Build an aggregation that sums ``first_doses`` per region where ``date_filter`` is true."""
    return FilteredAggregation(
        keep=date_filter & all_not_null("region_name", "first_doses"),
        keys=["region_name"],
        measures=[overflow_safe_sum("first_doses").alias("first_doses")],
    )


def get_region_populations(population: DataFrame) -> DataFrame:
    """Return the maximum positive ``population`` for each non-null region name."""
    valid_rows = population.filter(
        all_not_null("region_name") & (F.col("population") > 0)
    )
    return valid_rows.groupBy("region_name").agg(
        F.max("population").alias("population")
    )


def ranking_order() -> list[Column]:
    """Return the sort keys for ranking: rounded percentage descending, then region name."""
    return [F.desc("coverage_pct"), F.asc("region_name")]


def leaders(
    totals: DataFrame, population: DataFrame, zones: DataFrame, k: int = 3
) -> DataFrame:
    """Return each zone's top ``k`` regions, with ``place`` and an exact decimal ``coverage_pct``.

    Population rows are not deduplicated, so a region listed twice may be ranked twice. Regions
    without a zone are ranked as one group.
    """
    candidates = totals.join(population.filter(F.col("population") > 0), "region_name")
    with_coverage = candidates.withColumn(
        "coverage_pct", rounded_percent("first_doses", "population")
    )
    return top_per_group(
        join_lookup(with_coverage, zones, "region_name"),
        ["zone_name"],
        ranking_order(),
        k,
    )


def build_labelled_report(ranked: DataFrame) -> DataFrame:
    """Build the report sorted by zone and rank, with the percentage formatted as a string."""
    return _build_report(ranked, format_percent("coverage_pct").alias("coverage"))


def build_numeric_report(ranked: DataFrame) -> DataFrame:
    """Build the report sorted by zone and rank, with the percentage as a double."""
    return _build_report(ranked, F.col("coverage_pct").cast("double"))


def _build_report(ranked: DataFrame, coverage: Column) -> DataFrame:
    sorted_df = ranked.orderBy(F.asc_nulls_last("zone_name"), "place")
    return sorted_df.select("zone_name", "region_name", coverage)
