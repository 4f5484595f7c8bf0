"""Vectorized word tokenization and hashing over the UTF-8 bytes of a batch of texts.

A word is a maximal run of characters other than ASCII whitespace (space and U+0009 to U+000D).
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from dosetally.llm.hashing import hash_spans


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of all texts and their offsets. Nulls are treated as empty."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def byte_slices(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Return the bytes between consecutive offsets as a zero-copy Arrow array."""
    buffers = [
        None,
        pa.py_buffer(offsets.astype(np.int64, copy=False)),
        pa.py_buffer(data),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_bounds(sizes: np.ndarray) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the end offset of the last item."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def list_bounds(lists: pa.Array) -> np.ndarray:
    """Return the list offsets into the flattened values. Null lists are treated as empty."""
    return sizes_to_bounds(pc.list_value_length(lists).fill_null(0).to_numpy())


def segment_sums(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Sum the values between consecutive offsets. The last offset must equal ``len(values)``."""
    sums = np.zeros(
        len(offsets) - 1, np.float64 if values.dtype.kind == "f" else np.int64
    )
    non_empty = offsets[:-1] < offsets[1:]
    sums[non_empty] = np.add.reduceat(values, offsets[:-1][non_empty], dtype=sums.dtype)
    return sums


def find_runs(labels: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the starts and ends of runs of equal nonzero labels, splitting runs at ``offsets``."""
    is_boundary = np.ones(len(labels) + 1, bool)
    np.not_equal(labels[:-1], labels[1:], out=is_boundary[1:-1])
    is_boundary[offsets] = True
    is_nonzero = labels != 0
    return (
        np.flatnonzero(is_nonzero & is_boundary[:-1]),
        np.flatnonzero(is_nonzero & is_boundary[1:]) + 1,
    )


def window_coverage_mask(start_mask: np.ndarray, width: int) -> np.ndarray:
    """Expand a mask of window starts into a mask of all positions those windows cover."""
    covered, covered_width = start_mask.copy(), 1
    while covered_width < width:
        step = min(covered_width, width - covered_width)
        covered[step:] |= covered[:-step]
        covered_width += step
    return covered


def is_between(data: np.ndarray, byte_range: bytes) -> np.ndarray:
    """Return a mask of the bytes between ``byte_range[0]`` and ``byte_range[1]``, inclusive."""
    return (data >= byte_range[0]) & (data <= byte_range[1])


@dataclass(frozen=True)
class Words:
    """Word ``i`` is ``data[starts[i]:ends[i]]``; text ``t`` has words ``bounds[t]:bounds[t+1]``."""

    data: np.ndarray
    byte_bounds: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, punctuation_apart: bool = False) -> Words:
        """Split on whitespace and optionally around ASCII punctuation runs. Nulls have no words."""
        data, byte_offsets = text_bytes(texts)
        byte_classes = _is_word_byte(data).view(np.uint8)
        if punctuation_apart:
            byte_classes += _is_punctuation(data)
        starts, ends = find_runs(byte_classes, byte_offsets)
        return cls(
            data, byte_offsets, starts, ends, np.searchsorted(starts, byte_offsets)
        )

    def __len__(self) -> int:
        return len(self.starts)

    @cached_property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def positions(self) -> np.ndarray:
        """The zero-based position of each word within its text."""
        return np.arange(len(self)) - np.repeat(self.bounds[:-1], self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        """The XXH64 hash of each word."""
        return hash_spans(self.data, self.starts, self.ends)

    def window_starts(self, width: int) -> np.ndarray:
        """Return a mask of the words that start an n-gram of ``width`` words within one text."""
        return np.arange(len(self)) <= np.repeat(self.bounds[1:] - width, self.counts)

    def single_spaced(self) -> Words:
        """Normalize whitespace to one space after each word, so a phrase is a single byte span."""
        offsets = sizes_to_bounds(self.ends - self.starts + 1)
        word_mask = np.ones(offsets[-1], bool)
        word_mask[offsets[1:] - 1] = False
        data = np.full(offsets[-1], ord(" "), np.uint8)
        data[word_mask] = self.data[_is_word_byte(self.data)]
        return Words(
            data, offsets[self.bounds], offsets[:-1], offsets[1:] - 1, self.bounds
        )

    def to_arrow(self) -> pa.Array:
        """Return the words as an Arrow binary array."""
        return byte_slices(
            self.data[_is_word_byte(self.data)],
            sizes_to_bounds(self.ends - self.starts),
        )


def _is_word_byte(data: np.ndarray) -> np.ndarray:
    return (data != 0x20) & ((data < 0x09) | (data > 0x0D))


def _is_punctuation(data: np.ndarray) -> np.ndarray:
    return (
        is_between(data, b"!~")
        & ~is_between(data | 0x20, b"az")
        & ~is_between(data, b"09")
    )
