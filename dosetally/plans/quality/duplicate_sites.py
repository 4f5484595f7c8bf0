"""Find duplicate sites by fuzzy matching their names.

The per-site report counts every row as a site, so each duplicate lowers its region's rate.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.columns import all_not_null
from dosetally.functions.parsing import normalize_name
from dosetally.operators.aggregates import count_by, sum_by
from dosetally.operators.graphs import connected_components
from dosetally.operators.joins import broadcast_if_small, replace_values
from dosetally.operators.similarity import link_within_one_edit
from dosetally.sources.tables import read_table
from dosetally.workspace import checkpoint


def group_similar_sites(sites: DataFrame) -> DataFrame:
    """Return each area's site names with the name and row count of their duplicate group.

    Names within an area are linked if their edit distance is at most 1, ignoring case and
    surrounding spaces. Each group is a connected component, named after its lexicographically
    smallest normalized name.
    """
    valid_sites = sites.filter(all_not_null("area_id") & (F.trim("site_name") != ""))
    name_variants = count_by(
        valid_sites, ["area_id", "site_name", normalize_name("site_name").alias("name")]
    )
    # Checkpoint because the generated IDs are non-deterministic and could change on recomputation.
    normalized_names = checkpoint(
        name_variants.groupBy("area_id", "name")
        .agg(F.sum("n_rows").alias("n_rows"))
        .withColumn("id", F.monotonically_increasing_id())
    )

    components = connected_components(
        link_within_one_edit(normalized_names, "area_id", "id", "name")
    )
    members = replace_values(normalized_names, "id", components)
    duplicate_groups = (
        members.groupBy("id")
        .agg(
            F.count("*").alias("n_names"),
            F.min("name").alias("lowest"),
            F.sum("n_rows").alias("all_rows"),
        )
        .filter(F.col("n_names") > 1)
    )
    group_lookup = members.join(
        broadcast_if_small(duplicate_groups), "id", "left"
    ).select(
        "area_id",
        "name",
        F.coalesce("lowest", "name").alias("group_name"),
        F.coalesce("all_rows", "n_rows").alias("group_rows"),
    )
    return name_variants.join(group_lookup, ["area_id", "name"]).select(
        "area_id", "site_name", "group_name", "group_rows"
    )


def count_deduplicated_sites(sites: DataFrame) -> DataFrame:
    """Return ``n_sites`` per region, counting each group from ``group_similar_sites`` once.

    A group is assigned to its most frequent region. Ties go to the region most frequent across all
    sites, then to the name that sorts first. Rows without an area or site name count individually.
    """
    site_keys = ["area_id", "site_name"]
    row_counts = count_by(
        sites.filter(all_not_null("region_name")), [*site_keys, "region_name"]
    )
    row_counts = checkpoint(
        row_counts.join(group_similar_sites(sites), site_keys, "left").drop("site_name")
    )
    region_totals = row_counts.groupBy("region_name").agg(
        F.sum("n_rows").alias("all_rows")
    )
    sort_key = F.struct(-F.col("n_rows"), -F.col("all_rows"), "region_name")
    grouped_sites = (
        sum_by(row_counts, ["area_id", "group_name", "region_name"], "n_rows")
        .join(broadcast_if_small(region_totals), "region_name")
        .groupBy("area_id", "group_name")
        .agg(F.min(sort_key)["region_name"].alias("region_name"))
        .select("region_name", F.lit(1).alias("n_rows"))
    )
    ungrouped_sites = row_counts.filter(F.isnull("group_name")).select(
        "region_name", "n_rows"
    )
    return (
        ungrouped_sites.union(grouped_sites)
        .groupBy("region_name")
        .agg(F.sum("n_rows").alias("n_sites"))
    )


def link_duplicate_sites(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate site names within each area."""
    return group_similar_sites(read_table(spark, data_dir, "vaccination_sites"))
