"""Deduplicate rows that were delivered more than once to avoid double-counting doses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dosetally.session import get_sized_session
from dosetally.sources.stored import write_snapshot
from dosetally.sources.tables import read_table
from dosetally.workspace import scratch_path


def collapse_copies(rows: DataFrame) -> DataFrame:
    """Deduplicate rows ignoring ``received_at``, recording the first arrival time and row count.

    Uses an aggregation rather than a window so duplicates are combined map-side before the shuffle.
    """
    return rows.groupBy(rows.drop("received_at").columns).agg(
        F.min("received_at").alias("first_received_at"), F.count("*").alias("n_copies")
    )


def drop_resent_rows(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Write a deduplicated snapshot of the detail table."""
    sized_session = get_sized_session(
        spark, read_table(spark, data_dir, "dose_detail").count()
    )
    deduplicated = collapse_copies(read_table(sized_session, data_dir, "dose_detail"))
    return write_snapshot(
        deduplicated, output or scratch_path(spark, "detail"), reader=spark
    )
