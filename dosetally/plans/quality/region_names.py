"""Detect region names that the reports' exact joins would drop, and suggest corrections.

Each job first aggregates its dose table to one row per spelling.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.columns import all_not_null, sum_or_zero
from dosetally.functions.parsing import normalize_name
from dosetally.operators.aggregates import count_by
from dosetally.operators.graphs import resolve_chain_ends
from dosetally.operators.joins import replace_values, union_by_name
from dosetally.operators.similarity import fuzzy_join
from dosetally.sources.tables import read_tables
from dosetally.workspace import checkpoint


def find_join_mismatches(
    summary: DataFrame, sites: DataFrame, population: DataFrame, zones: DataFrame
) -> DataFrame:
    """Return regions missing from a table or with multiple population rows, and their doses."""
    tables = {
        "summary_rows": summary.select("region_name", "total"),
        "site_rows": sites.select("region_name"),
        "population_rows": population.select("region_name"),
        "zone_rows": zones.select("region_name"),
    }
    combined = union_by_name(
        df.withColumn(count_col, F.lit(1)) for count_col, df in tables.items()
    )
    sums = [sum_or_zero(name).alias(name) for name in (*tables, "total")]
    region_counts = combined.groupBy("region_name").agg(*sums)
    return region_counts.filter(
        (F.least(*tables) == 0) | (F.col("population_rows") > 1)
    )


def suggest_aliases(
    doses: DataFrame, zones: DataFrame, aliases: DataFrame, max_distance: int = 2
) -> DataFrame:
    """Return each unknown spelling with the closest region within ``max_distance`` edits, if any.

    Matching ignores case and surrounding spaces. Ties go to the name that sorts first.
    """
    known_names = zones.select("region_name").union(aliases.select("alias_name"))
    name_counts = checkpoint(
        count_by(doses.filter(all_not_null("region_name")), ["region_name"])
    )
    unknown_names = name_counts.join(known_names, "region_name", "left_anti")

    normalized_name = normalize_name("region_name").alias("cleaned")
    queries = unknown_names.select("region_name", normalized_name)
    candidates = zones.select(
        F.col("region_name").alias("suggested_name"), normalized_name
    )
    best_matches = (
        fuzzy_join(queries, candidates, "cleaned", max_distance)
        .groupBy("region_name")
        .agg(F.min(F.struct("distance", "suggested_name")).alias("best"))
    )
    return unknown_names.join(best_matches, "region_name", "left").select(
        "region_name", "n_rows", "best.suggested_name", "best.distance"
    )


def sum_by_canonical_name(summary: DataFrame, aliases: DataFrame) -> DataFrame:
    """Return each spelling's dose total, its canonical name and the total for that name.

    Aliases are resolved transitively. A cycle resolves to the name in it that sorts first.
    """
    valid_rows = summary.filter(all_not_null("region_name"))
    totals = valid_rows.groupBy("region_name").agg(sum_or_zero("total").alias("total"))
    unresolved = totals.select(
        "region_name", F.col("region_name").alias("final_name"), "total"
    )
    canonical_names = resolve_chain_ends(aliases.select("alias_name", "region_name"))
    return replace_values(unresolved, "final_name", canonical_names).withColumn(
        "final_total", F.sum("total").over(Window.partitionBy("final_name"))
    )


def unmatched_regions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find regions that the reports would silently drop or duplicate, and the affected doses."""
    table_names = (
        "dose_summary",
        "vaccination_sites",
        "region_population",
        "region_zones",
    )
    return find_join_mismatches(*read_tables(spark, data_dir, *table_names))


def suggest_region_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest a known region for each unknown spelling in the detail table."""
    table_names = ("dose_detail", "region_zones", "region_aliases")
    return suggest_aliases(*read_tables(spark, data_dir, *table_names))


def resolve_region_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum doses per spelling and per canonical name, resolving aliases transitively."""
    return sum_by_canonical_name(
        *read_tables(spark, data_dir, "dose_summary", "region_aliases")
    )
