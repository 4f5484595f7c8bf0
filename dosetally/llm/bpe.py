"""Byte-level byte-pair encoding (BPE) and lossless decoding with a given rank table.

``pretokenizer`` splits texts into pieces. Each distinct piece in a batch is looked up in a bounded
cache, and cache misses are encoded in bulk by repeatedly merging the lowest-ranked adjacent pair
(leftmost on ties) until no mergeable pair remains.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Mapping
from functools import cached_property
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.llm.batches import Columns, with_arrow_columns
from dosetally.llm.pretokenizer import piece_bounds
from dosetally.llm.words import sizes_to_bounds, byte_slices, list_bounds, text_bytes

DEFAULT_RANKS = "byte_bpe_multi_50k.tiktoken"

_TOKEN_ID_DTYPE = np.dtype("<i4")
_NO_RANK = np.iinfo(_TOKEN_ID_DTYPE).max
# Vectorized merging takes one pass per merge of the longest piece, so pieces above this length
# use a heap instead. They are not cached.
_SHORT_PIECE_BYTES = 48
_CHUNK_BYTES = 2**20


class BytePairTokenizer:
    """BPE tokenizer that uses ranks as token ids. All 256 single bytes must have a rank."""

    def __init__(self, ranks: Mapping[bytes, int], cache_pieces: int = 2**18) -> None:
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._ranks = dict(ranks)
        self._cache_pieces = cache_pieces
        self._cache: dict[bytes, bytes] = {}

    @classmethod
    def from_file(cls, path: str | None = None) -> BytePairTokenizer:
        """Load a file with one base64 token and rank per line, by default from TOKENIZER_DIR."""
        ranks_path = (
            Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS)
        )
        lines = filter(None, map(bytes.split, ranks_path.read_bytes().splitlines()))
        return cls({base64.b64decode(token): int(rank) for token, rank in lines})

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return flattened token ids, their byte offsets within each text, and per-text bounds."""
        data, text_bounds = text_bytes(texts)
        piece_offsets = piece_bounds(data, text_bounds)
        pieces = byte_slices(data, piece_offsets).dictionary_encode()
        encoded_pieces = pa.array(
            self._packed_ids(pieces.dictionary), pa.large_binary()
        )
        packed, packed_bounds = text_bytes(encoded_pieces.take(pieces.indices))
        ids = packed.view(_TOKEN_ID_DTYPE)
        bounds = (
            packed_bounds[np.searchsorted(piece_offsets, text_bounds)]
            // _TOKEN_ID_DTYPE.itemsize
        )
        starts = sizes_to_bounds(self._token_lengths.take(ids))[:-1]
        return (
            ids,
            (starts - np.repeat(text_bounds[:-1], np.diff(bounds))).astype(
                _TOKEN_ID_DTYPE
            ),
            bounds,
        )

    def decode(self, ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
        """Decode the ids between consecutive bounds to bytes. Unknown ids raise ValueError."""
        if len(ids) and not 0 <= ids.min() <= ids.max() < len(self._tokens):
            raise ValueError("an id lies outside the vocabulary")
        tokens = self._tokens.take(ids)
        if tokens.null_count:
            raise ValueError("an id lies in a gap of the vocabulary")
        data, offsets = text_bytes(tokens)
        return byte_slices(data, offsets[bounds])

    @cached_property
    def _tokens(self) -> pa.Array:
        tokens_by_id = {rank: token for token, rank in self._ranks.items()}
        return pa.array(
            map(tokens_by_id.get, range(max(tokens_by_id) + 1)), pa.large_binary()
        )

    @cached_property
    def _token_lengths(self) -> np.ndarray:
        return np.diff(text_bytes(self._tokens)[1])

    @cached_property
    def _pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge table: sorted keys of all mergeable id pairs, and each merged token's rank."""
        ranks = self._ranks
        merge_ranks = {np.iinfo(np.int64).max: _NO_RANK}
        for token, rank in ranks.items():
            for split in range(1, len(token)):
                if token[:split] in ranks and token[split:] in ranks:
                    merge_ranks[ranks[token[:split]] << 32 | ranks[token[split:]]] = (
                        rank
                    )
        keys = sorted(merge_ranks)
        return np.array(keys), np.array(
            [merge_ranks[key] for key in keys], _TOKEN_ID_DTYPE
        )

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys, ranks = self._pairs
        lookup_keys = pa.array(left.astype(np.int64) << 32 | right).dictionary_encode()
        distinct_keys = lookup_keys.dictionary.to_numpy()
        idx = np.searchsorted(keys, distinct_keys)
        return np.where(keys[idx] == distinct_keys, ranks[idx], _NO_RANK).take(
            lookup_keys.indices.to_numpy()
        )

    def _packed_ids(self, distinct_pieces: pa.Array) -> list[bytes]:
        """Return each piece's packed ids, from the cache if present. A full cache is cleared."""
        if len(self._cache) > self._cache_pieces:
            self._cache.clear()
        pieces = distinct_pieces.to_numpy(zero_copy_only=False).tolist()
        cached_ids = list(map(self._cache.get, pieces))
        short_pieces, long_piece_ids = [], {}
        for piece in (piece for piece, ids in zip(pieces, cached_ids) if ids is None):
            if piece in self._ranks:
                self._cache[piece] = self._ranks[piece].to_bytes(
                    _TOKEN_ID_DTYPE.itemsize, "little"
                )
            elif len(piece) > _SHORT_PIECE_BYTES:
                long_piece_ids[piece] = self._merge_long(piece)
            else:
                short_pieces.append(piece)
        self._cache.update(zip(short_pieces, self._merge_short(short_pieces)))
        return [
            ids or self._cache.get(piece) or long_piece_ids[piece]
            for piece, ids in zip(pieces, cached_ids)
        ]

    def _merge_short(self, pieces: list[bytes]) -> list[bytes]:
        """Run vectorized BPE on many pieces. Each pass applies one merge per unfinished piece."""
        if not pieces:
            return []
        data, bounds = text_bytes(pa.array(pieces, pa.large_binary()))
        ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], _TOKEN_ID_DTYPE
        ).take(data)
        ranks = self._pair_ranks(ids, np.roll(ids, -1))
        while True:
            ranks[bounds[1:] - 1] = _NO_RANK
            sort_keys = ranks.astype(np.int64) << 32 | np.arange(len(ranks))
            min_keys = np.minimum.reduceat(sort_keys, bounds[:-1])
            can_merge = min_keys >> 32 != _NO_RANK
            if not can_merge.any():
                packed = byte_slices(ids, bounds * _TOKEN_ID_DTYPE.itemsize)
                return packed.to_numpy(zero_copy_only=False).tolist()
            merge_idx = min_keys[can_merge] & 0xFFFFFFFF
            ids[merge_idx] = ranks[merge_idx]
            ids = np.delete(ids, merge_idx + 1)
            ranks = np.delete(ranks, merge_idx + 1)
            bounds = bounds - sizes_to_bounds(can_merge)
            merge_idx -= np.arange(len(merge_idx))
            stale_idx = np.concatenate([merge_idx - 1, merge_idx])
            ranks[stale_idx] = self._pair_ranks(
                ids[stale_idx], ids.take(stale_idx + 1, mode="wrap")
            )

    def _merge_long(self, piece: bytes) -> bytes:
        """Run heap-based BPE on one piece in ``O(n log n)``. Tokens are indexed by start offset."""
        size, ranks = len(piece), self._ranks
        next_start = array("i", range(1, size + 2))
        prev_start = array("i", range(-1, size))

        def get_pair_key(start: int) -> int | None:
            """Pack the rank and offset of the pair at ``start`` into a heap key, if mergeable."""
            if start < 0 or not 0 < next_start[start] < size:
                return None
            rank = ranks.get(piece[start : next_start[next_start[start]]])
            return None if rank is None else rank * size + start

        heap = [key for key in map(get_pair_key, range(size)) if key is not None]
        heapq.heapify(heap)
        while heap:
            key = heapq.heappop(heap)
            if key == get_pair_key(start := key % size):
                middle, end = next_start[start], next_start[next_start[start]]
                next_start[start], next_start[middle], prev_start[end] = end, 0, start
                for new_key in {
                    get_pair_key(start),
                    get_pair_key(prev_start[start]),
                } - {None}:
                    heapq.heappush(heap, new_key)
        tokens = (
            piece[start:end] for start, end in enumerate(next_start[:size]) if end
        )
        return np.fromiter(map(ranks.get, tokens), _TOKEN_ID_DTYPE).tobytes()


def encode_texts(
    docs: DataFrame,
    tokenizer: BytePairTokenizer,
    packed: bool = False,
    round_trip: bool = False,
    text_column: str = "text",
) -> DataFrame:
    """Add ``n_tokens``, ``token_ids`` and ``token_offsets`` (each token's starting byte offset).

    The offsets map any token span back to the bytes of the text. Ids and offsets are arrays, or
    with ``packed``, buffers of little-endian 32-bit integers for training. ``round_trip`` also adds
    the ``decoded`` column of ``decode_tokens``, without serializing the ids to Python again.

    Texts are encoded deterministically, without truncation or special tokens. A null text has no
    tokens, and invalid UTF-8 is replaced with U+FFFD. Other columns are preserved unless an output
    column overwrites them. Empty input produces empty output.
    """
    tokenizer_bc = docs.sparkSession.sparkContext.broadcast(tokenizer)

    def split_by_text(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
        if packed:
            return byte_slices(values, bounds * _TOKEN_ID_DTYPE.itemsize)
        return pa.ListArray.from_arrays(bounds, values)

    def encode_batch(texts: pa.Array) -> Columns:
        ids, offsets, bounds = tokenizer_bc.value.encode(texts)
        return {
            "n_tokens": np.diff(bounds),
            "token_ids": split_by_text(ids, bounds),
            "token_offsets": split_by_text(offsets, bounds),
            "decoded": tokenizer_bc.value.decode(ids, bounds) if round_trip else None,
        }

    column_type = "binary" if packed else "array<int>"
    schema = f"n_tokens long, token_ids {column_type}, token_offsets {column_type}"
    if round_trip:
        schema += ", decoded binary"
    return with_arrow_columns(
        docs, encode_batch, [F.make_valid_utf8(text_column)], schema, _CHUNK_BYTES
    )


def decode_tokens(
    encoded_df: DataFrame, tokenizer: BytePairTokenizer, ids_column: str = "token_ids"
) -> DataFrame:
    """Decode each row's token ids (array or packed binary) into a ``decoded`` column.

    The column is binary because a token sequence may end in the middle of a character. A null
    sequence decodes to empty bytes. A null or out-of-vocabulary id fails the job.
    """
    tokenizer_bc = encoded_df.sparkSession.sparkContext.broadcast(tokenizer)

    def decode_batch(sequences: pa.Array) -> Columns:
        if pa.types.is_list(sequences.type):
            ids = sequences.flatten().fill_null(-1).to_numpy()
            bounds = list_bounds(sequences)
        else:
            data, byte_bounds = text_bytes(sequences)
            ids = data.view(_TOKEN_ID_DTYPE)
            bounds = byte_bounds // _TOKEN_ID_DTYPE.itemsize
        return {"decoded": tokenizer_bc.value.decode(ids, bounds)}

    return with_arrow_columns(
        encoded_df, decode_batch, [ids_column], "decoded binary", _CHUNK_BYTES
    )
