"""SCD Type 2 history of each area's daily metrics, for point-in-time queries.

At any time, a day's metrics come from the highest-ID update received so far, falling back to the
sums of its summary rows received so far. A new version starts when either metric changes.
"""

from __future__ import annotations

from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.functions.columns import all_not_null, sum_or_zero
from dosetally.functions.dates import Period
from dosetally.operators.joins import rework_keys, union_by_name
from dosetally.plans.campaign import MIDYEAR
from dosetally.plans.loading.restatements import AREA_DAY_KEYS
from dosetally.sources.stored import DatePartitionedTable
from dosetally.sources.tables import read_tables
from dosetally.workspace import checkpoint, scratch_path

# On a day's current version, update_id is the highest received, which later updates must exceed.
_SCHEMA = (
    "area_id bigint, dose_date date, version_no bigint, valid_from timestamp_ntz, "
    "valid_to timestamp_ntz, total bigint, first_doses bigint, update_id bigint"
)
_METRIC_COLUMNS = ["total", "first_doses"]
# Each commit is labelled with its max received_at, with the timestamp separators substituted.
_TIME_MARKS, _LABEL_MARKS = " :", "T_"


class SummaryHistory:
    """Version history table, partitioned by month."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._table = DatePartitionedTable(spark, path, _SCHEMA)

    def versions(self) -> DataFrame:
        """Return all versions, valid from ``valid_from`` until ``valid_to`` (null if current)."""
        return self._table.read().drop("update_id")

    def as_of(self, timestamp: datetime) -> DataFrame:
        """Return the metrics for each area and day as of ``timestamp`` (inclusive)."""
        as_of_ts = F.lit(timestamp.isoformat()).cast("timestamp_ntz")
        not_expired = F.isnull("valid_to") | (F.col("valid_to") > as_of_ts)
        active_versions = self.versions().filter(
            (F.col("valid_from") <= as_of_ts) & not_expired
        )
        return active_versions.select(*AREA_DAY_KEYS, *_METRIC_COLUMNS)

    def extend(self, summary: DataFrame, updates: DataFrame) -> None:
        """Merge rows received after the high-water mark. Other rows are assumed already processed.

        Full tables can therefore be passed repeatedly, and the scan skips their old data. Only the
        current versions of days with new rows are recomputed.
        """
        df = union_by_name([summary, updates]).filter(all_not_null(*AREA_DAY_KEYS))
        if labels := self._table.labels():
            high_water_mark = F.translate(F.lit(labels[-1]), _LABEL_MARKS, _TIME_MARKS)
            df = df.filter(F.col("received_at") > high_water_mark.cast("timestamp_ntz"))
        arrivals = checkpoint(_aggregate_by_arrival_time(df))
        label_expr = F.translate(
            F.max("received_at").cast("string"), _TIME_MARKS, _LABEL_MARKS
        )
        if label := arrivals.agg(label_expr).first()[0]:
            add_versions = partial(
                rework_keys, keys=AREA_DAY_KEYS, combine=_extend_history
            )
            self._table.merge(arrivals, add_versions, label)


def _aggregate_by_arrival_time(df: DataFrame, *extra_keys: str) -> DataFrame:
    """Sum the summary metrics and pick the highest-ID ``update`` per area, day and arrival time."""
    is_update = F.isnotnull("update_id")
    update = F.struct(
        "update_id", *(F.zeroifnull(name).alias(name) for name in _METRIC_COLUMNS)
    )
    return df.groupBy(*AREA_DAY_KEYS, "received_at", *extra_keys).agg(
        F.max(F.when(is_update, update)).alias("update"),
        *(
            sum_or_zero(F.when(~is_update, F.col(name))).alias(name)
            for name in _METRIC_COLUMNS
        ),
    )


def _extend_history(stored: DataFrame, arrivals: DataFrame) -> DataFrame:
    """Merge new arrivals into the history, using a day's current version as its first arrival."""
    current = stored.filter(F.isnull("valid_to")).withColumnRenamed(
        "valid_from", "received_at"
    )
    key_window = Window.partitionBy(AREA_DAY_KEYS)
    running_window = key_window.orderBy("received_at")
    update = F.max("update").over(running_window)
    metric_exprs = {
        name: F.coalesce(update[name], F.sum(name).over(running_window))
        for name in _METRIC_COLUMNS
    }
    metrics = F.struct(*_METRIC_COLUMNS)
    versions = (
        union_by_name([_aggregate_by_arrival_time(current, "version_no"), arrivals])
        .withColumns(metric_exprs)
        .withColumn("update_id", F.max("update.update_id").over(key_window))
        .withColumn(
            "first_no", F.coalesce(F.max("version_no").over(key_window), F.lit(1))
        )
        .withColumn(
            "unchanged", metrics.eqNullSafe(F.lag(metrics).over(running_window))
        )
        .filter(~F.col("unchanged"))
        .withColumn(
            "version_no", F.col("first_no") + F.row_number().over(running_window) - 1
        )
        .withColumn("valid_to", F.lead("received_at").over(running_window))
        .withColumnRenamed("received_at", "valid_from")
    )
    return stored.filter(all_not_null("valid_to")).union(
        versions.select(stored.columns)
    )


def build_summary_history(
    spark: SparkSession, data_dir: str, output: str | None = None
) -> DataFrame:
    """Build the history of daily area metrics with a load to midyear, then an incremental load."""
    feeds = read_tables(spark, data_dir, "dose_summary", "summary_updates")
    history = SummaryHistory(spark, output or scratch_path(spark, "history"))
    history.extend(
        *(df.filter(Period(end=MIDYEAR).holds("received_at")) for df in feeds)
    )
    history.extend(*feeds)
    return history.versions()
