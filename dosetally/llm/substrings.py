"""Exact substring deduplication using difference-cover anchors.

A difference cover modulo ``p`` is a set of remainders whose pairwise differences give every
remainder. For any two positions, some shared offset of at most ``p - 1`` puts both in the cover. So
if only the short n-grams (*anchors*) starting at cover positions are hashed, two identical windows
still share an aligned anchor (Burkhardt and Kärkkäinen, "Fast Lightweight Suffix Array Construction
and Checking", 2003). Each duplicate anchor is then extended to the full windows that contain it,
and only those are compared.

Both rounds find the hashes that occur exactly *once* and treat the rest as duplicates. This takes
one aggregation with map-side partial counts and no join on the hash, so even a passage shared by a
third of the corpus shuffles only one row per task.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.llm.batches import (
    Columns,
    flat_map_arrow,
    with_arrow_columns,
    with_lookup_columns,
)
from dosetally.llm.hashing import hash_windows
from dosetally.llm.words import (
    Words,
    sizes_to_bounds,
    byte_slices,
    window_coverage_mask,
    list_bounds,
    find_runs,
    segment_sums,
)
from dosetally.operators.joins import broadcast_if_small
from dosetally.workspace import checkpoint

_RESULT_SCHEMA = (
    "n_words long, n_removed long, kept_text string, "
    "removed_spans array<struct<first_word: int, n_words: int>>"
)


@dataclass(frozen=True)
class DifferenceCover:
    """A set of remainders modulo ``period`` whose pairwise differences give every remainder."""

    period: int = 21
    remainders: tuple[int, ...] = (0, 1, 4, 14, 16)

    def __post_init__(self) -> None:
        differences = {
            (a - b) % self.period for a in self.remainders for b in self.remainders
        }
        if len(differences) < self.period:
            raise ValueError(
                f"{self.remainders} is no difference cover modulo {self.period}"
            )

    def holds(self, positions: np.ndarray) -> np.ndarray:
        """Return a mask of the positions that are in the cover."""
        in_cover = np.isin(np.arange(self.period), np.mod(self.remainders, self.period))
        return in_cover[positions % self.period]


def remove_repeated_passages(
    docs: DataFrame,
    window: int = 35,
    cover: DifferenceCover = DifferenceCover(),
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove every word covered by a ``window``-word sequence that occurs more than once.

    All occurrences are removed, including repeats within one text, and duplicates are detected on
    the original input. Adds ``n_words``, ``n_removed``, ``removed_spans`` (in words, zero-based)
    and ``kept_text``. Words are removed with their trailing whitespace. All other bytes are
    preserved, so a text with no duplicates is unchanged.

    A null text has no words and stays null. Texts shorter than the window are never modified, and
    long texts are searched in full. Identical rows count as duplicates of each other. Ids may be
    strings, null or non-unique. Windows are compared by 96-bit hash. Other columns pass through
    unless an output column replaces them, and empty input gives empty output.
    """
    if window < cover.period:
        raise ValueError(
            f"a window of {window} words is shorter than the cover's period"
        )
    finder = _RepeatedPassageFinder(window, cover)
    df = _with_row_keys(docs, id_column, text_column)
    join_keys = [F.col("id"), F.col("checksum")]
    anchors = flat_map_arrow(
        df.drop("row"), finder.anchors, "hash long, id long, place long"
    )
    unique_anchors = checkpoint(
        _find_unique_hash_positions(anchors, "lone_anchors"), free_shuffles=True
    )
    # Give both remaining passes the full row so Spark reuses a single shuffle of the texts.
    df = df.withColumn("row", F.col("row").dropFields(text_column))
    df = with_lookup_columns(df, join_keys, unique_anchors)
    windows = flat_map_arrow(
        df, finder.extensions, "hash long, check int, id long, place long"
    )
    df = with_lookup_columns(
        df, join_keys, _find_unique_hash_positions(windows, "lone_windows")
    )
    result = with_arrow_columns(
        df, finder.cut, ["text", "lone_anchors", "lone_windows", "row"], _RESULT_SCHEMA
    )
    added_columns = result.columns[len(df.columns) :]
    input_columns = [
        (F.col("text") if name == text_column else F.col("row")[name]).alias(name)
        for name in docs.drop(*added_columns).columns
    ]
    return result.select(*input_columns, *added_columns)


def _with_row_keys(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    """Return each ``text`` and its full ``row``, keyed by ``id`` and ``checksum``.

    A unique id is a sufficient key and costs only a few bytes to shuffle. Rows with a non-unique id
    are keyed by a 96-bit hash instead, so only rows with the same id and text share a key.
    """
    numeric_id = F.coalesce(
        F.col(id_column).try_cast("long"), F.xxhash64(id_column)
    ).alias("id")
    df = docs.select(
        F.col(text_column).alias("text"), numeric_id, F.struct("*").alias("row")
    )
    duplicate_ids = broadcast_if_small(df.groupBy("id").count().filter("count > 1"))
    is_unique = F.col("count").isNull()
    return df.join(duplicate_ids, "id", "left").select(
        "text",
        F.when(is_unique, F.col("id")).otherwise(F.xxhash64("id", "text")).alias("id"),
        F.when(is_unique, 0).otherwise(F.hash("text")).alias("checksum"),
        "row",
    )


def _find_unique_hash_positions(
    occurrences: DataFrame, output_column: str
) -> DataFrame:
    """Collect, for each text, the positions of hashes that occur exactly once in the corpus."""
    counts = occurrences.groupBy(occurrences.drop("id", "place").columns).agg(
        F.count("*").alias("n"), F.min("id").alias("id"), F.min("place").alias("place")
    )
    checksum = F.shiftright("place", 32).cast("int").alias("checksum")
    position = F.col("place").bitwiseAND(2**32 - 1).cast("int")
    return (
        counts.filter("n = 1")
        .groupBy("id", checksum)
        .agg(F.collect_list(position).alias(output_column))
    )


@dataclass(frozen=True)
class _RepeatedPassageFinder:
    """The three per-batch passes: hash anchors, hash candidate windows and remove duplicates."""

    window: int
    cover: DifferenceCover

    @property
    def anchor_words(self) -> int:
        return self.window - self.cover.period + 1

    def anchors(self, texts: pa.Array, ids: pa.Array, checksums: pa.Array) -> Columns:
        words = Words.of(texts)
        indices = np.flatnonzero(self._anchor_starts(words))
        hashes = hash_windows(words.hashes, self.anchor_words)[indices]
        return {
            "hash": hashes.view(np.int64),
            **_encode_word_positions(words, indices, ids, checksums),
        }

    def extensions(
        self,
        texts: pa.Array,
        ids: pa.Array,
        checksums: pa.Array,
        _: pa.Array,
        unique_anchors: pa.Array,
    ) -> Columns:
        words = Words.of(texts)
        candidates = self._candidates(words, unique_anchors)
        # Most texts have no duplicate anchor, so skip rehashing them.
        has_candidates = segment_sums(candidates, words.bounds) > 0
        indices = np.flatnonzero(candidates[has_candidates[words.owners]])
        words = Words.of(texts.filter(has_candidates))
        return {
            "hash": hash_windows(words.hashes, self.window)[indices].view(np.int64),
            "check": hash_windows(words.hashes, self.window, salt=1)[indices].astype(
                np.int32
            ),
            **_encode_word_positions(
                words,
                indices,
                ids.filter(has_candidates),
                checksums.filter(has_candidates),
            ),
        }

    def cut(
        self,
        texts: pa.Array,
        unique_anchors: pa.Array,
        unique_windows: pa.Array,
        _: pa.Array,
    ) -> Columns:
        words = Words.of(texts)
        repeated = self._candidates(words, unique_anchors) & ~_positions_to_mask(
            words, unique_windows
        )
        removal_mask = window_coverage_mask(repeated, self.window)
        return {
            "n_words": words.counts,
            "n_removed": segment_sums(removal_mask, words.bounds),
            **_remove_words(texts, words, removal_mask),
        }

    def _anchor_starts(self, words: Words) -> np.ndarray:
        return self.cover.holds(words.positions) & words.window_starts(
            self.anchor_words
        )

    def _candidates(self, words: Words, unique_anchors: pa.Array) -> np.ndarray:
        """Return a mask of the start positions of windows that contain a duplicate anchor."""
        repeated = self._anchor_starts(words) & ~_positions_to_mask(
            words, unique_anchors
        )
        has_repeated_anchor = window_coverage_mask(repeated[::-1], self.cover.period)[
            ::-1
        ]
        return has_repeated_anchor & words.window_starts(self.window)


def _encode_word_positions(
    words: Words, indices: np.ndarray, ids: pa.Array, checksums: pa.Array
) -> Columns:
    """Encode each word's location as its text id and a long packing the checksum and position."""
    doc_indices = words.owners[indices]
    packed = (checksums.to_numpy().astype(np.int64)[doc_indices] << 32) | (
        indices - words.bounds[doc_indices]
    )
    return {"id": ids.take(doc_indices), "place": packed}


def _positions_to_mask(words: Words, positions: pa.Array) -> np.ndarray:
    sizes = np.diff(list_bounds(positions))
    mask = np.zeros(len(words), bool)
    mask[np.repeat(words.bounds[:-1], sizes) + positions.flatten().to_numpy()] = True
    return mask


def _remove_words(texts: pa.Array, words: Words, removal_mask: np.ndarray) -> Columns:
    """Remove the masked words and return the remaining texts and the removed spans."""
    span_starts, span_ends = find_runs(removal_mask, words.bounds)
    doc_indices = np.searchsorted(words.bounds, span_starts, side="right") - 1
    span_bounds = np.searchsorted(span_starts, words.bounds)

    byte_starts = words.starts[span_starts]
    next_word_starts = np.append(words.starts, len(words.data))[span_ends]
    byte_ends = np.minimum(next_word_starts, words.byte_bounds[doc_indices + 1])
    kept_ranges = zip(
        [0, *byte_ends.tolist()], [*byte_starts.tolist(), len(words.data)]
    )
    data = np.concatenate([words.data[start:end] for start, end in kept_ranges])
    kept_texts = byte_slices(
        data, words.byte_bounds - sizes_to_bounds(byte_ends - byte_starts)[span_bounds]
    )
    spans = pa.StructArray.from_arrays(
        [span_starts - words.bounds[doc_indices], span_ends - span_starts],
        ["first_word", "n_words"],
    )
    return {
        "kept_text": pc.if_else(
            texts.is_valid(), kept_texts.view(pa.large_string()), None
        ),
        "removed_spans": pa.ListArray.from_arrays(span_bounds, spans),
    }
