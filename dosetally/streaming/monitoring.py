"""Streaming feed monitoring: reconcile the summary and detail feeds and detect reporting gaps."""

from __future__ import annotations

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.columns import all_not_null
from dosetally.functions.dates import ntz_to_epoch_micros
from dosetally.operators.joins import broadcast_if_small, rework_keys
from dosetally.operators.windows import (
    HOT_KEY_THRESHOLD,
    crowded_keys,
    with_range_window_sums,
)
from dosetally.plans.loading.restatements import AREA_DAY_KEYS
from dosetally.sources.stored import DatePartitionedTable
from dosetally.sources.tables import stream_table
from dosetally.streaming.live import LiveTable, start_foreach_batch
from dosetally.workspace import cached, checkpoint, scratch_path

_MICROSECOND = timedelta(microseconds=1)
_ARRIVAL_KEYS = [*AREA_DAY_KEYS, "received_at"]
_MATCHED_ARRIVALS_SCHEMA = (
    "area_id bigint, dose_date date, received_at timestamp_ntz, is_report boolean, "
    "own_rows bigint, own_total bigint, detail_rows bigint, detail_total bigint"
)


def live_feed_matches(
    summary: DataFrame,
    detail: DataFrame,
    folder: str,
    every: str | None = None,
    within: timedelta = timedelta(hours=24),
    crowd: int = HOT_KEY_THRESHOLD,
) -> LiveTable:
    """Aggregate the detail rows that match each summary report's area, day and arrival window.

    A report is emitted immediately with zeros and updated when its detail arrives. A stream-stream
    outer join would have to buffer it until the watermark passed and would drop later data. The
    stored table also contains detail arrivals; the result is the rows where ``is_report`` is true.
    Each micro-batch recomputes only its own areas and days. An area and day with ``crowd`` rows is
    treated as a hot key and split across several tasks.
    """
    doses = F.zeroifnull("male") + F.zeroifnull("female")
    arrivals_df = (
        summary.select(*_ARRIVAL_KEYS, F.lit(True), F.lit(0), F.lit(0))
        .union(detail.select(*_ARRIVAL_KEYS, F.lit(False), F.lit(1), doses))
        .toDF(*_ARRIVAL_KEYS, "is_report", "own_rows", "own_total")
        .filter(all_not_null(*AREA_DAY_KEYS))
    )
    table = DatePartitionedTable(
        summary.sparkSession, folder, _MATCHED_ARRIVALS_SCHEMA, by="day"
    )

    def recompute_matches(existing_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        matched_df = match_arrivals(
            existing_df.select(batch_df.columns).unionByName(batch_df), within, crowd
        )
        return matched_df.hint("rebalance", "dose_date")

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        if not table.has(batch_label):
            with cached(batch_df):
                table.merge(
                    batch_df,
                    partial(rework_keys, keys=AREA_DAY_KEYS, combine=recompute_matches),
                    batch_label,
                )

    def read_matches() -> DataFrame:
        return (
            table.read()
            .filter("is_report")
            .select(*_ARRIVAL_KEYS, "detail_rows", "detail_total")
        )

    return LiveTable(
        [start_foreach_batch(arrivals_df, folder, write_batch, every)], read_matches
    )


def match_arrivals(
    arrivals_df: DataFrame, within: timedelta, crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Group by area, day and arrival time, then sum the detail up to ``within`` before or after.

    The totals come from running sums, which avoids joining reports to individual detail rows.
    """
    aggregated_df = arrivals_df.groupBy(_ARRIVAL_KEYS).agg(
        F.bool_or("is_report").alias("is_report"),
        F.sum("own_rows").alias("own_rows"),
        F.sum("own_total").alias("own_total"),
    )
    return with_range_window_sums(
        aggregated_df.withColumn("clock", ntz_to_epoch_micros("received_at")),
        AREA_DAY_KEYS,
        position="clock",
        reach=within // _MICROSECOND,
        sums={"detail_rows": "own_rows", "detail_total": "own_total"},
        crowded=crowded_keys(arrivals_df, AREA_DAY_KEYS, crowd),
    ).drop("clock")


def start_live_reporting_sessions(
    summary: DataFrame,
    folder: str,
    every: str | None = None,
    session_gap: timedelta = timedelta(hours=72),
) -> LiveTable:
    """Sessionize each area's reports by inactivity gap, including the latest, still open session.

    Each row starts as its own session and is merged with the stored ones, so a late row can still
    extend a session or bridge two. Sessions are partitioned by end date, so a micro-batch skips
    partitions much older than its rows and rewrites only those that lose or gain a session.
    """
    initial_sessions_df = summary.filter(all_not_null("area_id")).select(
        "area_id",
        F.col("received_at").alias("first_received_at"),
        F.col("received_at").alias("last_received_at"),
        F.lit(1).cast("long").alias("n_rows"),
        F.zeroifnull("total").alias("total"),
    )
    table = DatePartitionedTable(
        summary.sparkSession,
        folder,
        initial_sessions_df.schema,
        "last_received_at",
        by="day",
    )
    # A superseded session leaves a tombstone (n_rows = 0) so that its partition is never empty.
    not_tombstone = F.col("n_rows") > 0

    def apply_changes(existing_df: DataFrame, changes_df: DataFrame) -> DataFrame:
        tombstones_df = broadcast_if_small(
            changes_df.filter(~not_tombstone).select("area_id", "first_received_at")
        )
        return (
            existing_df.filter(not_tombstone)
            .join(tombstones_df, tombstones_df.columns, "left_anti")
            .unionByName(changes_df)
        )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        if not table.has(batch_label):
            table.merge(
                _compute_session_changes(table, batch_df, session_gap),
                apply_changes,
                batch_label,
            )

    return LiveTable(
        [start_foreach_batch(initial_sessions_df, folder, write_batch, every)],
        lambda: table.read().filter(not_tombstone),
    )


def _compute_session_changes(
    table: DatePartitionedTable, batch_df: DataFrame, session_gap: timedelta
) -> DataFrame:
    """Return a micro-batch's merged sessions and tombstones for the stored ones they replace."""
    start = F.col("first_received_at")
    end = F.col("last_received_at")
    new_sessions_df = checkpoint(merge_reporting_sessions(batch_df, session_gap))
    bounds_df = new_sessions_df.select(
        "area_id", start - session_gap, end + session_gap
    ).toDF("area", "since", "until")
    earliest_date = bounds_df.agg(F.min("since").cast("date")).first()[0]
    if earliest_date is None:
        return new_sessions_df
    overlap_condition = [
        F.col("area_id") == F.col("area"),
        end > F.col("since"),
        start < F.col("until"),
    ]
    recent_df = table.read_since(earliest_date).filter(F.col("n_rows") > 0)
    overlapping_df = recent_df.join(
        broadcast_if_small(bounds_df), overlap_condition, "left_semi"
    )
    tombstones_df = overlapping_df.withColumn("n_rows", F.lit(0))
    changes_df = merge_reporting_sessions(
        overlapping_df.unionByName(new_sessions_df), session_gap
    ).unionByName(tombstones_df)
    rebalanced_df = changes_df.withColumn("day", end.cast("date")).hint(
        "rebalance", "day"
    )
    return checkpoint(rebalanced_df.drop("day"))


def merge_reporting_sessions(
    sessions_df: DataFrame, session_gap: timedelta
) -> DataFrame:
    """Merge sessions of the same area that are less than ``session_gap`` apart.

    Sessions that start in the same gap-sized time bucket always merge, so they are pre-aggregated.
    The window then processes one row per bucket, even for a skewed area with a third of all rows.
    """
    gap_micros = session_gap // _MICROSECOND
    start = ntz_to_epoch_micros("first_received_at")
    end = ntz_to_epoch_micros("last_received_at")
    aggregations = [
        F.min("first_received_at").alias("first_received_at"),
        F.max("last_received_at").alias("last_received_at"),
        F.sum("n_rows").alias("n_rows"),
        F.sum("total").alias("total"),
    ]
    area_window = Window.partitionBy("area_id").orderBy("slot")
    previous_end = F.max(end).over(
        area_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions_df.groupBy(
            "area_id", (start - F.pmod(start, F.lit(gap_micros))).alias("slot")
        )
        .agg(*aggregations)
        .withColumn("after_silence", start - previous_end >= gap_micros)
        .withColumn("spell_no", F.count_if("after_silence").over(area_window))
        .groupBy("area_id", "spell_no")
        .agg(*aggregations)
        .drop("spell_no")
    )


def stream_match_feeds(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Aggregate the matching detail rows that arrived within 24 hours of each summary report."""
    summary_df = stream_table(spark, data_dir, "dose_summary")
    detail_df = stream_table(spark, data_dir, "dose_detail")
    return live_feed_matches(
        summary_df, detail_df, output or scratch_path(spark, "feeds"), every
    ).wait()


def stream_reporting_spells(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Sessionize each area's reports using a 72-hour inactivity gap."""
    summary_df = stream_table(spark, data_dir, "dose_summary")
    return start_live_reporting_sessions(
        summary_df, output or scratch_path(spark, "spells"), every
    ).wait()
