"""Data-parallel training of small models on Spark by averaging weights across shards.

This is iterative parameter mixing (McDonald et al., "Distributed Training Strategies for the
Structured Perceptron", 2010). Examples are sharded by hash, so the model does not depend on input
partitioning, and a retried task only recomputes its own shards.
"""

from __future__ import annotations

import json
import math
from collections.abc import Callable, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def bounded_sample(df: DataFrame, key: Column, max_rows: int) -> DataFrame:
    """Deterministically sample up to ``max_rows`` rows by taking the lowest key hashes."""
    normalized_hash = F.shiftrightunsigned(F.xxhash64(key), 1) / 2.0**63
    # Pre-filter so that each task doesn't send ``max_rows`` rows to the final top-k merge.
    fraction = (2 * max_rows + 50) / max(df.count(), 1)
    return (
        df.filter(normalized_hash <= fraction).orderBy(normalized_hash).limit(max_rows)
    )


def train_round(
    examples: DataFrame,
    num_shards: int,
    weights: np.ndarray,
    train_fn: Callable[[np.ndarray, pa.Table], None],
) -> np.ndarray:
    """Run ``train_fn`` in place on a copy of the weights for each shard and return the average.

    The hash in the ``key`` column determines an example's shard and its order within that shard.
    Examples are deduplicated by key to avoid skew. Empty input returns the weights unchanged.
    """
    broadcast_weights = examples.sparkSession.sparkContext.broadcast(weights)

    def train_shard(shard: pa.Table) -> pa.Table:
        local_weights = broadcast_weights.value.copy()
        train_fn(local_weights, shard.sort_by("key"))
        return pa.table(
            {
                "place": np.arange(len(local_weights), dtype=np.int32),
                "weight": local_weights,
            }
        )

    sharded = examples.withColumn(
        "shard", F.pmod("key", F.lit(num_shards))
    ).repartition("shard")
    shard_weights = (
        sharded.dropDuplicates(["shard", "key"])
        .groupBy("shard")
        .applyInArrow(train_shard, "place int, weight float")
    )
    means = (
        shard_weights.groupBy("place").agg(F.avg("weight").alias("weight")).toArrow()
    )
    broadcast_weights.unpersist()
    averaged_weights = weights.copy()
    averaged_weights[means["place"].to_numpy()] = means["weight"].to_numpy()
    return averaged_weights


def save_weights(
    spark: SparkSession, path: str, weights: np.ndarray, metadata: dict
) -> None:
    """Write the weights and model metadata as a single Parquet row in a new directory."""
    row = pa.table({"weights": [weights], "description": [json.dumps(metadata)]})
    spark.createDataFrame(row).write.parquet(path)


def load_weights(spark: SparkSession, path: str) -> tuple[np.ndarray, dict]:
    """Load the weights and metadata written by ``save_weights``."""
    row = spark.read.parquet(path).first()
    return np.array(row.weights, np.float32), json.loads(row.description)


def split_weight_views(
    weights: np.ndarray, shapes: Sequence[tuple[int, ...]]
) -> list[np.ndarray]:
    """Split a flat weight vector into zero-copy views with the given shapes."""
    offsets = np.cumsum([math.prod(shape) for shape in shapes])[:-1]
    return [
        part.reshape(shape) for part, shape in zip(np.split(weights, offsets), shapes)
    ]


class Adam:
    """The Adam optimizer (Kingma and Ba, 2015) with linear learning rate decay to zero."""

    def __init__(self, weights: np.ndarray, learning_rate: float, steps: int) -> None:
        self._weights = weights
        self._rate = learning_rate
        self._steps = steps
        self._mean = np.zeros_like(weights)
        self._square = np.zeros_like(weights)
        self._taken = 0

    def step(self, gradient: np.ndarray) -> None:
        """Apply one gradient update to the weights in place."""
        step_size = self._rate * (1 - self._taken / self._steps)
        self._taken += 1
        step_size *= math.sqrt(1 - 0.99**self._taken) / (1 - 0.9**self._taken)
        self._mean += 0.1 * (gradient - self._mean)
        self._square += 0.01 * (gradient * gradient - self._square)
        self._weights -= step_size * self._mean / (np.sqrt(self._square) + 1e-6)
