"""Maintain monthly totals per area incrementally, without rereading earlier loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.columns import all_not_null
from dosetally.functions.dates import Period, month_start
from dosetally.plans.campaign import SECOND_QUARTER
from dosetally.sources.stored import DatePartitionedTable
from dosetally.sources.tables import read_table
from dosetally.workspace import checkpoint, scratch_path

_SCHEMA = "area_id bigint, month_start date, total bigint, n_rows bigint, last_received_at timestamp_ntz"


class MonthTotals(DatePartitionedTable):
    """Table of total doses, row count and latest arrival time per area and month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        super().__init__(spark, path, _SCHEMA, "month_start")

    def apply(self, batch: DataFrame, load_id: str) -> bool:
        """Merge a batch of summary rows into the totals. Return False if it was already applied.

        Late-arriving rows count towards the month of their dose date. The new totals and the load
        ID are committed atomically, so an interruption cannot leave them inconsistent.
        """
        if self.has(load_id):
            return False
        df = batch.filter(all_not_null("area_id", "dose_date", "total")).select(
            "area_id",
            month_start("dose_date"),
            "total",
            F.lit(1).alias("n_rows"),
            F.col("received_at").alias("last_received_at"),
        )
        deltas = checkpoint(_merge_totals(df))
        self.merge(
            deltas, lambda stored, new: _merge_totals(stored.unionByName(new)), load_id
        )
        return True


def _merge_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy("area_id", "month_start").agg(
        F.sum("total").alias("total"),
        F.sum("n_rows").alias("n_rows"),
        F.max("last_received_at").alias("last_received_at"),
    )


def update_month_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build monthly totals per area from three loads split by arrival time, replaying one."""
    summary = read_table(spark, data_dir, "dose_summary")
    totals = MonthTotals(spark, scratch_path(spark, "month_totals"))
    for load_id, arrival_period in (
        ("until-march", Period(end=SECOND_QUARTER.start)),
        ("april-to-june", SECOND_QUARTER),
        ("april-to-june", SECOND_QUARTER),
        ("from-july", Period(SECOND_QUARTER.end)),
    ):
        totals.apply(summary.filter(arrival_period.holds("received_at")), load_id)
    return totals.read()
