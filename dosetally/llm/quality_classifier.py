"""Classify text quality with a factorisation machine (Rendle, "Factorization Machines", 2010).

A text is a sparse vector ``x`` of hashed words, structure statistics and hashed metadata. Each
feature has a weight and a latent vector ``v``, and feature pairs interact through the dot product
of their vectors. Pairs are never materialised: their sum is ``((sum v x)**2 - sum (v x)**2) / 2``.
"""

from __future__ import annotations

import math
from dataclasses import asdict, dataclass
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from dosetally.llm.batches import Columns, with_arrow_columns
from dosetally.llm.structure import count_bytes, compute_structure_counts
from dosetally.llm.training import (
    Adam,
    bounded_sample,
    load_weights,
    save_weights,
    train_round,
    split_weight_views,
)
from dosetally.llm.words import Words, sizes_to_bounds, is_between, list_bounds
from dosetally.workspace import checkpoint

_NUM_STATISTICS = 10


@dataclass(frozen=True)
class ClassifierSettings:
    """Feature settings, model dimensions and training hyperparameters.

    ``metadata`` lists extra feature columns: numeric ones are binned by power of two, and the rest
    are categorical. ``max_examples`` caps the sample of labelled rows. In each round, every shard
    of about ``shard_rows`` rows runs ``steps`` optimiser steps on mini-batches of ``batch_rows``.
    """

    metadata: tuple[str, ...] = ()
    word_buckets: int = 2**14
    metadata_buckets: int = 2**10
    rank: int = 8
    max_examples: int = 20_000
    shard_rows: int = 2_500
    rounds: int = 2
    steps: int = 150
    batch_rows: int = 32
    learning_rate: float = 0.02
    penalty: float = 3e-3
    seed: int = 0

    @property
    def features(self) -> int:
        """The dimension of the feature vector."""
        return self.word_buckets + _NUM_STATISTICS + self.metadata_buckets


class SparseRows(NamedTuple):
    """A CSR matrix. Row ``r`` spans ``bounds[r]`` to ``bounds[r + 1]`` and must be non-empty."""

    bounds: np.ndarray
    features: np.ndarray
    values: np.ndarray


@dataclass(frozen=True)
class FactorisationMachine:
    """A trained model whose size depends only on its settings."""

    settings: ClassifierSettings
    weights: np.ndarray

    def save(self, spark: SparkSession, path: str) -> None:
        """Save the model to a new directory."""
        save_weights(spark, path, self.weights, asdict(self.settings))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> FactorisationMachine:
        """Load a saved model."""
        weights, settings = load_weights(spark, path)
        return cls(
            ClassifierSettings(tuple(settings.pop("metadata")), **settings), weights
        )

    def log_odds(self, rows: SparseRows) -> np.ndarray:
        """Return the log-odds of label 1 for each row."""
        return self._forward(rows)[0]

    def gradient(self, rows: SparseRows, labels: np.ndarray) -> np.ndarray:
        """Compute the gradient of the mean logistic loss."""
        log_odds, scaled_factors, factor_sums = self._forward(rows)
        errors = (_sigmoid(log_odds) - labels) / len(labels)
        sizes = np.diff(rows.bounds)
        linear_grads = np.repeat(errors, sizes) * rows.values
        entry_grads = [
            linear_grads,
            *(linear_grads * (np.repeat(factor_sums, sizes, axis=1) - scaled_factors)),
        ]
        feature_grads = [
            np.bincount(rows.features, grad, self.settings.features)
            for grad in entry_grads
        ]
        return np.concatenate(
            [[errors.sum()], *feature_grads], dtype=self.weights.dtype
        )

    def _forward(self, rows: SparseRows) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        n_features = self.settings.features
        rank = self.settings.rank
        bias, linear, factors = split_weight_views(
            self.weights, [(1,), (n_features,), (rank, n_features)]
        )
        starts = rows.bounds[:-1]
        scaled_factors = factors.take(rows.features, axis=1) * rows.values
        factor_sums = np.add.reduceat(scaled_factors, starts, axis=1)
        sum_squares = np.add.reduceat(sum(np.square(scaled_factors)), starts)
        linear_terms = np.add.reduceat(linear[rows.features] * rows.values, starts)
        return (
            bias + linear_terms + (sum(np.square(factor_sums)) - sum_squares) / 2,
            scaled_factors,
            factor_sums,
        )


def train_quality_classifier(
    docs: DataFrame,
    labels: DataFrame,
    settings: ClassifierSettings = ClassifierSettings(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> FactorisationMachine:
    """Train on a bounded sample of the documents labelled 0 or 1 in an (id, label) table.

    Null ids and other labels are ignored, and duplicate rows count once. An id with both labels
    uses their mean as its target. With no training examples, every text scores about 0.5.
    """
    targets = labels.toDF("id", "label").filter(F.col("label").isin(0, 1))
    targets = targets.groupBy("id").agg(F.avg("label").alias("label"))
    inputs = docs.select(
        F.col(id_column).alias("id"), *_input_columns(docs, settings, text_column)
    )
    sampled_targets = bounded_sample(
        targets.join(inputs, "id", "semi"), F.col("id"), settings.max_examples
    )
    examples = with_arrow_columns(
        inputs.join(F.broadcast(sampled_targets), "id"),
        partial(_extract_feature_columns, settings),
        ["text", "metadata"],
        "features array<int>, values array<float>",
    )
    key = F.xxhash64(F.lit(settings.seed), "id").alias("key")
    examples = checkpoint(examples.select(key, "label", "features", "values"))
    n_shards = max(math.ceil(examples.count() / settings.shard_rows), 1)

    # Initialise the factors randomly, since all-zero factors would have zero gradient.
    rng = np.random.default_rng(settings.seed)
    factors = rng.normal(0, 0.01, settings.rank * settings.features)
    weights = np.concatenate(
        [np.zeros(1 + settings.features), factors], dtype=np.float32
    )
    for round_index in range(settings.rounds):
        weights = train_round(
            examples, n_shards, weights, partial(_train_shard, settings, round_index)
        )
    return FactorisationMachine(settings, weights)


def score_quality(
    docs: DataFrame,
    model: FactorisationMachine,
    threshold: float = 0.3,
    text_column: str = "text",
) -> DataFrame:
    """Add ``score`` (the probability of label 1) and ``predicted`` (1 if ``score >= threshold``).

    Texts are scored in full. Null text is treated as empty, null metadata is a separate category,
    and identical rows get identical scores. Other columns are preserved unless an output column
    overwrites them. Empty input produces empty output.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)

    def score_batch(texts: pa.Array, metadata: pa.Array) -> Columns:
        rows = extract_text_features(broadcast_model.value.settings, texts, metadata)
        return {
            "score": _sigmoid(broadcast_model.value.log_odds(rows).astype(np.float64))
        }

    scored = with_arrow_columns(
        docs,
        score_batch,
        _input_columns(docs, model.settings, text_column),
        "score double",
    )
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def extract_text_features(
    settings: ClassifierSettings, texts: pa.Array, metadata: pa.Array
) -> SparseRows:
    """Build sparse vectors of L2-normalised log term counts, statistics and metadata buckets."""
    terms = Words.of(texts, punctuation_apart=True)
    n_buckets = settings.word_buckets
    flat_indices = terms.owners * n_buckets + (terms.hashes % n_buckets).view(np.int64)
    flat_indices, counts = np.unique(flat_indices, return_counts=True)
    row_indices, word_features = np.divmod(flat_indices, n_buckets)
    term_weights = np.log1p(counts)
    term_weights /= np.sqrt(np.bincount(row_indices, term_weights**2))[row_indices]
    distinct_terms = np.bincount(row_indices, minlength=len(texts))

    metadata_indices = (
        metadata.flatten().to_numpy().reshape(len(texts), len(settings.metadata))
    )
    stat_indices = np.tile(np.arange(_NUM_STATISTICS), (len(texts), 1))
    extra_features = n_buckets + np.hstack(
        [stat_indices, _NUM_STATISTICS + metadata_indices]
    )
    extra_values = np.hstack(
        [
            _compute_text_statistics(Words.of(texts), terms, distinct_terms),
            np.ones(metadata_indices.shape),
        ]
    )
    n_extra = extra_features.shape[1]
    insert_positions = np.repeat(np.cumsum(distinct_terms), n_extra)
    return SparseRows(
        sizes_to_bounds(distinct_terms + n_extra),
        np.insert(word_features, insert_positions, extra_features.ravel()),
        np.insert(term_weights, insert_positions, extra_values.ravel()).astype(
            np.float32
        ),
    )


def _compute_text_statistics(
    words: Words, terms: Words, distinct_terms: np.ndarray
) -> np.ndarray:
    """Compute length and ratio features of each text's structure, scaled to roughly [0, 1]."""
    counts = compute_structure_counts(words)
    n_words = np.maximum(words.counts, 1)
    n_chars = np.maximum(counts["word_chars"], 1)
    n_lines = count_bytes(words, words.data == ord("\n")) + 1
    return np.column_stack(
        [
            np.log1p(words.counts) / 10,
            np.log1p(n_chars / n_words) / 3,
            np.log1p(words.counts / n_lines) / 5,
            np.log1p(counts["n_symbols"] / n_words),
            np.log1p((terms.counts - words.counts) / n_words),
            counts["n_dup_lines"] / n_lines,
            counts["n_repeat_words"] / n_words,
            distinct_terms / np.maximum(terms.counts, 1),
            count_bytes(words, is_between(words.data, b"AZ")) / n_chars,
            count_bytes(words, is_between(words.data, b"09")) / n_chars,
        ]
    )


def _input_columns(
    docs: DataFrame, settings: ClassifierSettings, text_column: str
) -> list[Column]:
    def hash_to_bucket(name: str) -> Column:
        value = F.col(name)
        if isinstance(docs.schema[name].dataType, NumericType):
            value = F.signum(value) * F.rint(F.log2(F.abs(value.cast("double")) + 1))
        return F.pmod(F.xxhash64(F.lit(name), value), F.lit(settings.metadata_buckets))

    metadata = F.array(*map(hash_to_bucket, settings.metadata)).cast("array<int>")
    return [F.col(text_column).alias("text"), metadata.alias("metadata")]


def _extract_feature_columns(
    settings: ClassifierSettings, texts: pa.Array, metadata: pa.Array
) -> Columns:
    rows = extract_text_features(settings, texts, metadata)
    return {
        "features": pa.ListArray.from_arrays(rows.bounds, rows.features),
        "values": pa.ListArray.from_arrays(rows.bounds, rows.values),
    }


def _train_shard(
    settings: ClassifierSettings, number: int, weights: np.ndarray, shard: pa.Table
) -> None:
    model = FactorisationMachine(settings, weights)
    optimiser = Adam(weights, settings.learning_rate, settings.steps)
    order = np.random.default_rng([settings.seed, number]).permutation(len(shard))
    shard = shard.combine_chunks().to_batches()[0]
    for batch_indices in np.resize(order, (settings.steps, settings.batch_rows)):
        batch = shard.take(batch_indices)
        entries = (batch[name].flatten().to_numpy() for name in ("features", "values"))
        rows = SparseRows(list_bounds(batch["features"]), *entries)
        gradient = model.gradient(rows, batch["label"].to_numpy())
        gradient[1:] += settings.penalty * weights[1:]
        optimiser.step(gradient)


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(0.5 * values)
