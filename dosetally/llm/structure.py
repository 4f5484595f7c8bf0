"""Language-independent statistics on text structure."""

from __future__ import annotations

import numpy as np

from dosetally.llm.hashing import hash_windows, flag_duplicates
from dosetally.llm.words import Words, window_coverage_mask, segment_sums

STRUCTURE_SCHEMA = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long"

# Characters that are rare in prose but common in markup, menus and spam.
SYMBOLS = b"#*$%&|<>"

_REPEAT_WINDOW_WORDS = 3


def compute_structure_counts(words: Words) -> dict[str, np.ndarray]:
    """Compute five structural counts for each text.

    Returns ``n_words``; ``word_chars``, the code points in words; ``n_symbols``; ``n_dup_lines``,
    the non-blank lines that duplicate an earlier line; and ``n_repeat_words``, the words covered by
    trigrams that occur more than once in the text, including the first occurrence.
    """
    word_bytes = segment_sums(words.ends - words.starts, words.bounds)
    return {
        "n_words": words.counts,
        "word_chars": word_bytes - count_bytes(words, words.data & 0xC0 == 0x80),
        "n_symbols": count_bytes(words, is_any_of(words.data, SYMBOLS)),
        "n_dup_lines": _count_duplicate_lines(words),
        "n_repeat_words": _count_repeated_words(words),
    }


def is_any_of(data: np.ndarray, byte_values: bytes) -> np.ndarray:
    """Return a mask of the bytes that match any of a small set of ``byte_values``."""
    return np.logical_or.reduce([data == byte for byte in byte_values])


def count_bytes(words: Words, mask: np.ndarray) -> np.ndarray:
    """Count the bytes selected by ``mask`` in each text."""
    return np.diff(np.searchsorted(np.flatnonzero(mask), words.byte_bounds))


def _count_duplicate_lines(words: Words) -> np.ndarray:
    raw = words.data.tobytes()
    offsets = words.byte_bounds.tolist()
    counts = []
    for start, end in zip(offsets, offsets[1:]):
        lines = list(filter(bytes.strip, raw[start:end].split(b"\n")))
        counts.append(len(lines) - len(set(lines)))
    return np.array(counts, np.int64)


def _count_repeated_words(words: Words) -> np.ndarray:
    starts = words.window_starts(_REPEAT_WINDOW_WORDS)
    # Salt with the text index so identical windows in different texts don't count as duplicates.
    hashes = hash_windows(words.hashes, _REPEAT_WINDOW_WORDS) + words.owners.view(
        np.uint64
    )
    starts[starts] = flag_duplicates(hashes[starts])
    return segment_sums(
        window_coverage_mask(starts, _REPEAT_WINDOW_WORDS), words.bounds
    )
