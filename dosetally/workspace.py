"""Utilities for multi-step jobs: reliable checkpoints, scratch paths, caching and concurrency."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")


def shared_folder(spark: SparkSession) -> str:
    """Return the folder named by ``spark.checkpoint.dir``.

    A local session without one gets a temporary folder, which goes when Python exits. On a cluster
    that would be a different disk for every machine, so the missing setting is an error there.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir is None:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        checkpoint_dir = tempfile.mkdtemp(prefix="dosetally-")
        atexit.register(shutil.rmtree, checkpoint_dir, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_path(spark: SparkSession, name: str) -> str:
    """Return a unique path under the shared directory without creating it."""
    return f"{shared_folder(spark).rstrip('/')}/dosetally-{uuid.uuid4().hex}/{name}"


def checkpoint(frame: DataFrame, free_shuffles: bool = False) -> DataFrame:
    """Checkpoint a DataFrame to the shared directory and return it with its lineage truncated.

    Spark keeps upstream shuffle files until they are garbage collected. ``free_shuffles`` deletes
    them immediately, which matters when the next step needs the disk space.
    """
    shared_folder(frame.sparkSession)
    checkpointed_df = frame.checkpoint()
    if free_shuffles:
        rdd = frame._jdf.queryExecution().toRdd()
        # Cleanup only traverses dependencies that have already been resolved.
        rdd.dependencies()
        rdd.cleanShuffleDependencies(True)
    return checkpointed_df


@contextmanager
def cached(frame: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. Lost partitions are recomputed from lineage."""
    frame.persist()
    try:
        yield frame
    finally:
        frame.unpersist()


def run_concurrently(spark: SparkSession, *steps: Callable[[], Result]) -> list[Result]:
    """Run independent steps concurrently so that small ones do not leave the cluster idle.

    A failed step does not cancel the others. Its exception is raised after all steps finish.
    """
    with ThreadPoolExecutor(max(len(steps), 1)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(step)) for step in steps
        ]
    return [future.result() for future in futures]
