"""Upsert restated daily figures into the stored summary, or preview their impact.

An update replaces all rows for an area and day. The highest ``update_id`` wins regardless of
arrival time, so merges are idempotent and batches can be applied in any order.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.columns import all_not_null, sum_or_zero
from dosetally.functions.dates import month_start
from dosetally.operators.joins import broadcast_if_small
from dosetally.operators.ordering import top_per_group
from dosetally.sources.stored import DatePartitionedTable, SnapshotTable
from dosetally.sources.tables import SCHEMAS, read_tables
from dosetally.workspace import checkpoint, scratch_path, run_concurrently

AREA_DAY_KEYS = ["area_id", "dose_date"]


def get_latest_updates(updates: DataFrame) -> DataFrame:
    """Return the update with the highest ``update_id`` for each area and day."""
    valid_updates = updates.filter(all_not_null(*AREA_DAY_KEYS, "update_id"))
    return top_per_group(valid_updates, AREA_DAY_KEYS, [F.desc("update_id")], 1).drop(
        "place"
    )


def apply_updates(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """Replace each restated area-day's rows with its latest update, whether stored or incoming."""
    originals = stored.filter(F.isnull("update_id"))
    unchanged = originals.join(
        broadcast_if_small(latest.select(AREA_DAY_KEYS)), AREA_DAY_KEYS, "left_anti"
    )
    return unchanged.unionByName(get_latest_updates(stored.unionByName(latest)))


class SummaryStore:
    """The month-partitioned summary table, plus a quarantine table for updates with null keys."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        schema = f"{SCHEMAS['dose_summary']}, update_id bigint"
        self.rows = DatePartitionedTable(spark, f"{path}/rows", schema)
        self.set_aside = SnapshotTable(
            spark, f"{path}/set_aside", SCHEMAS["summary_updates"]
        )

    def create(self, summary: DataFrame) -> None:
        """Initialize the table with the original summary, unless it has already been created."""
        if not self.rows.has("created"):
            initial_rows = summary.withColumn("update_id", F.lit(None).cast("long"))
            self.rows.replace_periods(initial_rows, "created")

    def merge(self, updates: DataFrame) -> None:
        """Upsert updates idempotently, rewriting only the affected month partitions."""
        if not self.rows.has("created"):
            raise FileNotFoundError(f"no summary is stored at {self.rows.path}")
        quarantined = self.set_aside.read().unionByName(
            updates.filter(~all_not_null(*AREA_DAY_KEYS))
        )
        latest, _ = run_concurrently(
            updates.sparkSession,
            lambda: checkpoint(get_latest_updates(updates)),
            lambda: self.set_aside.replace(quarantined.distinct()),
        )
        self.rows.merge(latest, apply_updates, "updates")


def compute_monthly_impact(summary: DataFrame, updates: DataFrame) -> DataFrame:
    """Return the regional monthly totals the updates would change, scanning the summary once."""
    is_valid = all_not_null("region_name", "dose_date", "total")
    latest = checkpoint(get_latest_updates(updates))
    restated_keys = broadcast_if_small(latest.select(AREA_DAY_KEYS)).withColumn(
        "restated", F.lit(True)
    )
    unchanged_total = F.when(F.isnull("restated"), F.col("total"))
    existing_rows = (
        summary.filter(is_valid)
        .join(restated_keys, AREA_DAY_KEYS, "left")
        .select(
            "region_name",
            "dose_date",
            F.col("total").alias("old"),
            unchanged_total.alias("new"),
        )
    )
    update_rows = latest.filter(is_valid).select(
        "region_name", "dose_date", F.col("total").alias("new")
    )
    return (
        existing_rows.unionByName(update_rows, allowMissingColumns=True)
        .groupBy("region_name", month_start("dose_date"))
        .agg(
            sum_or_zero("old").alias("old_total"), sum_or_zero("new").alias("new_total")
        )
        .withColumn("difference", F.col("new_total") - F.col("old_total"))
        .filter(F.col("difference") != 0)
    )


def merge_summary_updates(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Merge the restated days into the stored summary and return the updated table."""
    summary, updates = read_tables(spark, data_dir, "dose_summary", "summary_updates")
    store = SummaryStore(spark, output or scratch_path(spark, "summary"))
    store.create(summary)
    store.merge(updates)
    return store.rows.read()


def update_impact_by_month(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how the pending updates would change each region's monthly totals."""
    return compute_monthly_impact(
        *read_tables(spark, data_dir, "dose_summary", "summary_updates")
    )
