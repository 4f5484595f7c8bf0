"""Group near-duplicates into connected components using the links between distinct values."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.operators.graphs import connected_components
from dosetally.workspace import checkpoint


def with_component_ids(nodes_df: DataFrame, links_df: DataFrame) -> DataFrame:
    """Add ``component_id``, the minimum ``first_id`` in each distinct ``node``'s component."""
    components_df = nodes_df.join(connected_components(links_df), "node", "left")
    components_df = components_df.withColumn("root", F.coalesce("root", "node"))
    # AQE can only split a large component's skewed join partition if the aggregate is materialized.
    component_ids_df = checkpoint(
        components_df.groupBy("root").agg(F.min("first_id").alias("component_id"))
    )
    return components_df.join(component_ids_df, "root").drop("root")
