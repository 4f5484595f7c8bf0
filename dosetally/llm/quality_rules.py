"""Select texts using heuristic rules and similarity to a trusted sample relative to the raw corpus.

Unigrams and bigrams of terms (words and separate punctuation runs) are hashed into buckets, and two
multinomials are estimated over the buckets: one from trusted texts, one from the whole corpus. A
text's score is its log-likelihood ratio under the two, per n-gram (Xie et al., "Data Selection for
Language Models via Importance Resampling", 2023). A fixed threshold replaces the resampling, so
the results are deterministic.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.llm.batches import (
    Columns,
    map_arrow_partitions,
    split_batch,
    with_arrow_columns,
)
from dosetally.llm.hashing import hash_windows
from dosetally.llm.structure import STRUCTURE_SCHEMA, compute_structure_counts
from dosetally.llm.words import Words, segment_sums
from dosetally.workspace import run_concurrently


@dataclass(frozen=True)
class QualityRules:
    """Quality thresholds and settings for the two multinomials.

    ``min_log_ratio`` is in nats per n-gram. It is negative because most of a corpus resembles the
    trusted sample, so typical texts score around 0. ``smoothing`` is the pseudo-count added to each
    trusted bucket. The corpus pseudo-count is scaled in proportion to corpus size, so buckets with
    few observations have a neutral effect on the score.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    min_log_ratio: float = -0.3
    buckets: int = 2**16
    smoothing: float = 8.0


def apply_quality_rules(
    docs: DataFrame,
    trusted: DataFrame,
    rules: QualityRules = QualityRules(),
    text_column: str = "text",
) -> DataFrame:
    """Add the ``compute_structure_counts`` columns, ``log_ratio``, ``base_failed`` and ``kept``.

    ``base_failed`` flags texts with too few words, or too many in repeated trigrams. Other texts
    are kept if ``log_ratio`` is at or above the threshold. Both multinomials are estimated from the
    full text of all rows, including duplicates. Null or blank texts have no words and a ratio of 0.
    If the trusted sample has no words, every ratio is 0 and only the base rules apply. Other
    columns are preserved unless an output column overwrites them. Empty input produces empty output.
    """
    spark = docs.sparkSession
    corpus_counts, trusted_counts = run_concurrently(
        spark,
        lambda: _bucket_counts(docs.select(text_column), rules.buckets),
        lambda: _bucket_counts(trusted.select(text_column), rules.buckets),
    )
    ratios = spark.sparkContext.broadcast(
        _log_ratios(trusted_counts, corpus_counts, rules.smoothing)
    )

    def compute_metrics(texts: pa.Array) -> Columns:
        terms = Words.of(texts, punctuation_apart=True)
        unigrams, bigrams, has_next = _ngram_buckets(terms, rules.buckets)
        total = segment_sums(
            ratios.value[unigrams] + ratios.value[bigrams] * has_next, terms.bounds
        )
        n_ngrams = np.maximum(2 * terms.counts - 1, 1)
        return {
            **compute_structure_counts(Words.of(texts)),
            "log_ratio": total / n_ngrams,
        }

    scored = with_arrow_columns(
        docs, compute_metrics, [text_column], f"{STRUCTURE_SCHEMA}, log_ratio double"
    )
    n_words = F.col("n_words")
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * n_words
    base_failed = (n_words < rules.min_words) | is_repetitive
    passes_rules = ~base_failed & (F.col("log_ratio") >= rules.min_log_ratio)
    return scored.withColumns({"base_failed": base_failed, "kept": passes_rules})


def _ngram_buckets(
    terms: Words, n_buckets: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each term's unigram bucket, bigram bucket and whether it starts a valid bigram."""
    unigrams, bigrams = (
        ((hashes >> 32) * np.uint64(n_buckets) >> 32).view(np.int64)
        for hashes in (terms.hashes, hash_windows(terms.hashes, 2))
    )
    return unigrams, bigrams, terms.window_starts(2)


def _bucket_counts(texts: DataFrame, n_buckets: int) -> np.ndarray:
    """Count n-grams per bucket. Each task pre-aggregates and emits at most one row per bucket."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(n_buckets, np.int64)
        for batch in batches:
            for chunk in split_batch(batch):
                terms = Words.of(chunk.column(0), punctuation_apart=True)
                unigrams, bigrams, has_next = _ngram_buckets(terms, n_buckets)
                counts += np.bincount(
                    np.append(unigrams, bigrams[has_next]), minlength=n_buckets
                )
        nonempty_buckets = np.flatnonzero(counts)
        yield pa.record_batch(
            {"bucket": nonempty_buckets, "n": counts[nonempty_buckets]}
        )

    partial_counts = map_arrow_partitions(texts, count_partition, "bucket long, n long")
    totals = partial_counts.groupBy("bucket").agg(F.sum("n").alias("n")).toArrow()
    return np.bincount(totals["bucket"].to_numpy(), totals["n"].to_numpy(), n_buckets)


def _log_ratios(
    trusted_counts: np.ndarray, corpus_counts: np.ndarray, smoothing: float
) -> np.ndarray:
    expected = corpus_counts * (trusted_counts.sum() / max(corpus_counts.sum(), 1))
    return np.log((trusted_counts + smoothing) / (expected + smoothing))
