"""Streaming ingestion jobs: load raw lines, deduplicate rows and upsert restated figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.functions.columns import all_not_null
from dosetally.operators.joins import broadcast_if_small, join_null_safe
from dosetally.plans.loading.restatements import AREA_DAY_KEYS
from dosetally.sources.deliveries import drop_empty_lines
from dosetally.sources.layouts import DETAIL, Layout
from dosetally.sources.loaded import LoadedTable
from dosetally.sources.stored import (
    AppendTable,
    DatePartitionedAppendTable,
    DatePartitionedTable,
)
from dosetally.sources.tables import stream_table
from dosetally.streaming.live import LiveTable, start_foreach_batch
from dosetally.workspace import cached, scratch_path, run_concurrently

WOMEN_DETAIL = DETAIL.only("dose_date", "age_group", "female", "region_name")


def start_live_load(
    lines_df: DataFrame,
    folder: str,
    every: str | None = None,
    layout: Layout = WOMEN_DETAIL,
) -> LiveTable:
    """Append each valid line to a typed table exactly once and quarantine other non-empty lines.

    A micro-batch may contain any part of a file, so there is no header detection. Headers are
    rejected because their dates are invalid.
    """
    table = LoadedTable(lines_df.sparkSession, folder, layout)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        if not table.has(batch_label):
            table.load(batch_df, batch_label)

    query = start_foreach_batch(drop_empty_lines(lines_df), folder, write_batch, every)
    return LiveTable([query], table.read, table.rejected)


def start_live_deduplication(
    doses_df: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Append each distinct dose row once, no matter how often or how late duplicates arrive.

    Duplicates within a micro-batch are combined before the shuffle. The remaining rows are compared
    only with stored rows for the same area and day, since duplicates always share those keys.
    """
    values_df = doses_df.drop("received_at")
    table = DatePartitionedAppendTable(
        doses_df.sparkSession, folder, values_df.schema, by="day"
    )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            keys_df = broadcast_if_small(batch_df.select(AREA_DAY_KEYS).distinct())
            existing_df = join_null_safe(
                table.read_periods_of(keys_df), keys_df, AREA_DAY_KEYS, "left_semi"
            )
            new_df = join_null_safe(
                batch_df.distinct(), existing_df, batch_df.columns, "left_anti"
            )
            table.append(new_df.hint("rebalance", "dose_date"), batch_label)

    return LiveTable(
        [start_foreach_batch(values_df, folder, write_batch, every)], table.read
    )


def start_live_updates(
    updates_df: DataFrame, folder: str, every: str | None = None
) -> LiveTable:
    """Upsert the update with the highest id for each area and day, along with the update count.

    Detecting redelivered updates requires all previous ids, so updates are logged. Only the areas
    and days in the micro-batch are recomputed from the log, and the recomputation is idempotent.
    """
    spark = updates_df.sparkSession
    has_keys = all_not_null(*AREA_DAY_KEYS)
    rejected_table = AppendTable(spark, f"{folder}/set_aside", updates_df.schema)
    log_table = DatePartitionedAppendTable(
        spark, f"{folder}/log", updates_df.schema, by="day"
    )
    latest_table = DatePartitionedTable(
        spark,
        f"{folder}/latest",
        _aggregate_latest_updates(updates_df).schema,
        by="day",
    )

    def upsert_latest(existing_df: DataFrame, incoming_df: DataFrame) -> DataFrame:
        keys_df = broadcast_if_small(incoming_df.select(AREA_DAY_KEYS).distinct())
        history_df = log_table.read_periods_of(keys_df).join(
            keys_df, AREA_DAY_KEYS, "left_semi"
        )
        restated_df = _aggregate_latest_updates(
            history_df.unionByName(incoming_df)
        ).hint("rebalance", "dose_date")
        return existing_df.join(keys_df, AREA_DAY_KEYS, "left_anti").unionByName(
            restated_df
        )

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            run_concurrently(
                spark,
                lambda: rejected_table.append(batch_df.filter(~has_keys), batch_label),
                lambda: log_table.append(
                    batch_df.filter(has_keys).hint("rebalance", "dose_date"),
                    batch_label,
                ),
                lambda: latest_table.merge(
                    batch_df.filter(has_keys), upsert_latest, batch_label
                ),
            )

    return LiveTable(
        [start_foreach_batch(updates_df, folder, write_batch, every)],
        latest_table.read,
        rejected_table.read,
    )


def _aggregate_latest_updates(updates_df: DataFrame) -> DataFrame:
    update_columns = ("update_id", "total", "first_doses", "region_name")
    return (
        updates_df.select(*AREA_DAY_KEYS, *update_columns)
        .distinct()
        .groupBy(AREA_DAY_KEYS)
        .agg(
            F.max(F.struct(*update_columns)).alias("latest"),
            F.count("*").alias("n_updates"),
        )
        .select(*AREA_DAY_KEYS, "latest.*", "n_updates")
    )


def stream_load_detail(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Ingest detail lines as they arrive, loading each valid line exactly once."""
    lines_df = stream_table(spark, data_dir, "detail_lines")
    return start_live_load(
        lines_df, output or scratch_path(spark, "detail"), every
    ).wait()


def stream_drop_resent(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Deduplicate the summary stream so that resent rows appear only once."""
    summary_df = stream_table(spark, data_dir, "dose_summary")
    return start_live_deduplication(
        summary_df, output or scratch_path(spark, "summary"), every
    ).wait()


def stream_apply_updates(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Maintain the latest restated figures per area and day from out-of-order updates."""
    updates_df = stream_table(spark, data_dir, "summary_updates")
    return start_live_updates(
        updates_df, output or scratch_path(spark, "updates"), every
    ).wait()
