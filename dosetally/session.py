"""SparkSession builders with the configuration that the jobs are tuned for.

Every job can also run on a caller-provided session and never modifies its configuration.
"""

from __future__ import annotations

import math
from collections.abc import Mapping

from pyspark.sql import SparkSession

# Each dose row with a distinct grouping key uses about 200 bytes of task memory.
ROWS_PER_TASK = 1_000_000

_SETTINGS = {
    # Adaptive query execution sizes shuffle partitions and splits skewed join partitions.
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Clean up this session's checkpoints once no DataFrame references them.
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.checkpoint.compress": "true",
    # Capturing the Python call site of each column expression slows down plan construction.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Return a session using the master set by ``spark-submit`` or the Spark defaults."""
    builder = SparkSession.builder.appName("dosetally")
    return builder.config(map={**_SETTINGS, **(settings or {})}).getOrCreate()


def build_local_session(
    cores: int = 8, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Return a local session with one shuffle partition per core and the Spark UI disabled."""
    return build_session(
        {
            "spark.master": f"local[{cores}]",
            "spark.sql.shuffle.partitions": str(cores),
            "spark.ui.enabled": "false",
            "spark.ui.showConsoleProgress": "false",
            **(settings or {}),
        }
    )


def clone_session(spark: SparkSession, settings: Mapping[str, object]) -> SparkSession:
    """Clone a session with config overrides that are isolated from other jobs."""
    clone = spark.newSession()
    for key, value in (
        spark.conf.getAll | dict(settings)
    ).items() - clone.conf.getAll.items():
        clone.conf.set(key, value)
    return clone


def get_sized_session(spark: SparkSession, n_rows: int) -> SparkSession:
    """Return a session with enough scan and shuffle tasks to group ``n_rows`` mostly distinct rows.

    Spark sizes scans by compressed bytes and never adds partitions to an aggregation, so groups per
    task would grow with the table. Returns ``spark`` itself if it already has enough parallelism.
    """
    n_tasks = math.ceil(n_rows / ROWS_PER_TASK)
    settings = {}
    min_partitions_key = "spark.sql.files.minPartitionNum"
    if n_tasks > int(
        spark.conf.get(min_partitions_key, None)
        or spark.sparkContext.defaultParallelism
    ):
        settings[min_partitions_key] = n_tasks
    if n_tasks > get_shuffle_partitions(spark):
        settings["spark.sql.shuffle.partitions"] = n_tasks
        # AQE coalescing also uses compressed size and would merge these partitions again.
        settings["spark.sql.adaptive.coalescePartitions.enabled"] = "false"
    return clone_session(spark, settings) if settings else spark


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions, before AQE coalescing."""
    initial = spark.conf.get(
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum", None
    )
    return int(initial or spark.conf.get("spark.sql.shuffle.partitions"))
