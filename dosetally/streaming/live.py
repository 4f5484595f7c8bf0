"""Helpers for starting and managing streaming queries that write to stored tables."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from dosetally.session import clone_session
from dosetally.sources.stored import SnapshotTable
from dosetally.workspace import cached

# Each state partition writes a file per micro-batch, and a few are enough for all region totals.
_STATE_PARTITIONS = 8


@dataclass(frozen=True)
class LiveTable:
    """Handle to a running streaming job.

    ``read`` can be called at any time and returns the result as of the last completed micro-batch.
    ``set_aside``, if provided, returns the rows stored separately, such as rejected or late rows.
    """

    queries: Sequence[StreamingQuery]
    read: Callable[[], DataFrame]
    set_aside: Callable[[], DataFrame] | None = None

    def wait(self) -> DataFrame:
        """Block until all queries terminate and return the result. Any failure stops them all."""
        try:
            while not all([query.awaitTermination(1) for query in self.queries]):
                continue
        finally:
            self.stop()
        return self.read()

    def stop(self) -> None:
        """Stop all queries. An in-progress micro-batch is reprocessed on restart."""
        for query in self.queries:
            query.stop()


def start_foreach_batch(
    stream_df: DataFrame,
    folder: str,
    write_batch: Callable[[DataFrame, str], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch_df, batch_label)`` for each micro-batch.

    A batch replayed after a restart keeps its label. If ``every`` is a trigger interval, such as
    ``"1 hour"``, the query runs until stopped. Otherwise it processes all available data and ends.
    """
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return (
        stream_df.writeStream.outputMode(output_mode)
        .option("checkpointLocation", f"{folder}/_checkpoint")
        .foreachBatch(
            lambda batch_df, batch_id: write_batch(batch_df, f"batch-{batch_id}")
        )
        .trigger(**trigger)
        .start()
    )


def publish_totals(
    totals_df: DataFrame,
    finalize: Callable[[DataFrame], DataFrame],
    folder: str,
    every: str | None = None,
) -> LiveTable:
    """Overwrite a snapshot table with ``finalize(totals_df)`` after each micro-batch.

    Intended for small streaming aggregates.
    """
    table = SnapshotTable(totals_df.sparkSession, folder, finalize(totals_df).schema)

    def write_batch(batch_df: DataFrame, batch_label: str) -> None:
        with cached(batch_df):
            # State is committed only if the whole batch is read, which a join may short-circuit.
            batch_df.count()
            table.replace(finalize(batch_df), batch_label)

    query = start_foreach_batch(
        _with_state_partitions(totals_df), folder, write_batch, every, "complete"
    )
    return LiveTable([query], table.read)


def _with_state_partitions(stream_df: DataFrame) -> DataFrame:
    """Rebind the stream to a cloned session that caps shuffle, and therefore state, partitions."""
    spark = stream_df.sparkSession
    conf_key = "spark.sql.shuffle.partitions"
    cloned_session = clone_session(
        spark, {conf_key: min(int(spark.conf.get(conf_key)), _STATE_PARTITIONS)}
    )
    # Use a global temp view to pass the query plan between sessions.
    view_name = f"stream_{uuid.uuid4().hex}"
    stream_df.createGlobalTempView(view_name)
    try:
        return cloned_session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
