"""Vectorized hashing of byte spans and sliding word windows."""

from __future__ import annotations

import numpy as np
import xxhash

# Matches the seed of Spark's xxhash64, so both produce the same hash for a string.
SEED = 42

# The five primes of the XXH64 specification.
_P1 = np.uint64(0x9E3779B185EBCA87)
_P2 = np.uint64(0xC2B2AE3D27D4EB4F)
_P3 = np.uint64(0x165667B19E3779F9)
_P4 = np.uint64(0x85EBCA77C2B2AE63)
_P5 = np.uint64(0x27D4EB2F165667C5)

# XXH64 processes inputs at least this long in stripes, and per-span call overhead becomes minor.
_STRIPE_BYTES = 32


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Return the unsigned XXH64 of each ``data[start:end]``, batching short spans by length."""
    buffer = data.tobytes()
    lengths = np.minimum(ends - starts, _STRIPE_BYTES).astype(np.uint8)
    split_points = np.cumsum(np.bincount(lengths, minlength=_STRIPE_BYTES + 1))[:-1]
    *short_spans_by_length, long_spans = np.split(
        np.argsort(lengths, kind="stable"), split_points
    )
    hashes = np.empty(len(starts), np.uint64)
    for length, spans in enumerate(short_spans_by_length):
        if len(spans):
            hashes[spans] = _hash_short(buffer, starts[spans], length)
    hashes[long_spans] = [
        xxhash.xxh64_intdigest(buffer[start:end], SEED)
        for start, end in zip(starts[long_spans].tolist(), ends[long_spans].tolist())
    ]
    return hashes


def hash_windows(hashes: np.ndarray, window_size: int, salt: int = 0) -> np.ndarray:
    """Hash the sliding window starting at each item. Windows that run past the end are invalid.

    Each step combines two windows into one up to twice as long. Unlike a polynomial hash modulo
    2**64, this mixing does not collide systematically on repetitive text.
    """
    window_hashes = hashes + np.uint64(salt)
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        window_hashes[:-step] = _avalanche(
            window_hashes[:-step] * _P1 + window_hashes[step:]
        )
        current_size += step
    return window_hashes


def flag_duplicates(hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of duplicated values, including their first occurrences."""
    order = np.argsort(hashes)
    sorted_hashes = hashes[order]
    match_idx = np.flatnonzero(sorted_hashes[1:] == sorted_hashes[:-1])
    is_duplicate = np.zeros(len(hashes), bool)
    is_duplicate[order[match_idx]] = is_duplicate[order[match_idx + 1]] = True
    return is_duplicate


def _hash_short(buffer: bytes, starts: np.ndarray, length: int) -> np.ndarray:
    def read_uints(offset: int, size: int) -> np.ndarray:
        values = np.ndarray(
            len(buffer) - offset - size + 1, f"<u{size}", buffer, offset, strides=(1,)
        )
        return values[starts].astype(np.uint64, copy=False)

    state = np.full(len(starts), _P5 + np.uint64(SEED + length))
    for offset in range(0, length - 7, 8):
        state = (
            _rotate_left(
                state ^ (_rotate_left(read_uints(offset, 8) * _P2, 31) * _P1), 27
            )
            * _P1
            + _P4
        )
    if length & 4:
        state = _rotate_left(state ^ (read_uints(length & ~7, 4) * _P1), 23) * _P2 + _P3
    for offset in range(length & ~3, length):
        state = _rotate_left(state ^ (read_uints(offset, 1) * _P5), 11) * _P1
    return _avalanche(state)


def _rotate_left(values: np.ndarray, bits: int) -> np.ndarray:
    return (values << bits) | (values >> (64 - bits))


def _avalanche(state: np.ndarray) -> np.ndarray:
    state ^= state >> 33
    state *= _P2
    state ^= state >> 29
    state *= _P3
    state ^= state >> 32
    return state
