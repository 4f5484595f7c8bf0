"""Tests for byte-level BPE: parity with tiktoken and encode/decode round trips in Spark."""

import base64
import hashlib
import os
import sys
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from dosetally.llm.bpe import (
    DEFAULT_RANKS,
    BytePairTokenizer,
    decode_tokens,
    encode_texts,
)
from dosetally.llm.pretokenizer import piece_bounds
from dosetally.llm.queries import bpe_round_trip
from dosetally.llm.words import text_bytes
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
)
from tests.support import data_dir, make_df, read_table_rows

PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


def ids_of(tokenizer, texts):
    token_ids, _, bounds = tokenizer.encode(pa.array(texts, pa.string()))
    return [token_ids[start:end].tolist() for start, end in pairwise(bounds)]


@pytest.fixture(scope="module")
def ranks():
    lines = Path(os.environ["TOKENIZER_DIR"], DEFAULT_RANKS).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)
    }


@settings(deadline=None, max_examples=500)
@given(st.lists(st.text("' \n\tstrevmldS1½é!.\xa0\x85語😀", max_size=14), max_size=5))
def test_pretokenizer_matches_reference_regex(texts):
    data, bounds = text_bytes(pa.array(texts, pa.string()))
    actual = [
        data[start:end].tobytes().decode()
        for start, end in pairwise(piece_bounds(data, bounds))
    ]
    assert actual == [piece for text in texts for piece in regex.findall(PATTERN, text)]


def test_code_point_classification_matches_tiktoken():
    # A prefix merges with the next byte only within a piece, so the ids reveal each character's class.
    pairs = [bytes([prefix, byte]) for prefix in b"a1!" for byte in range(256)]
    ranks = BYTE_RANKS | {pair: rank for rank, pair in enumerate(pairs, 256)}
    chars = [
        chr(code) for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
    ]
    for prefix in "a1!":
        text = "".join(
            f"{prefix}{char}\n" for char in chars[: 0x33000 - 0x800] + chars[::997]
        )
        assert ids_of(BytePairTokenizer(ranks), [text]) == [
            build_tiktoken_encoding(ranks).encode_ordinary(text)
        ]


@settings(deadline=None, max_examples=60)
@given(
    st.lists(st.text("ab", min_size=2, max_size=4), unique=True, max_size=12),
    st.lists(
        st.text("ab", max_size=12) | st.text("ab", min_size=49, max_size=70), max_size=6
    ),
)
def test_merges_match_tiktoken_for_ties_and_arbitrary_rank_orders(tokens, texts):
    ranks = BYTE_RANKS | {
        token.encode(): rank for rank, token in enumerate(tokens, 256)
    }
    assert ids_of(BytePairTokenizer(ranks), texts) == build_tiktoken_encoding(
        ranks
    ).encode_ordinary_batch(texts)


def test_full_cache_does_not_affect_token_ids(ranks):
    tokenizer = BytePairTokenizer(ranks, cache_pieces=300)
    texts = [generate_prose(200, seed) for seed in range(9)]
    actual = [ids_of(tokenizer, [text])[0] for text in texts]
    assert actual == build_tiktoken_encoding(ranks).encode_ordinary_batch(texts)


def test_rejects_unknown_ids_and_incomplete_vocabularies():
    for unknown_id in (-1, 256, 301):
        with pytest.raises(ValueError, match="vocabulary"):
            BytePairTokenizer(BYTE_RANKS | {b"ab": 300}).decode(
                np.array([unknown_id]), np.array([0, 1])
            )
    with pytest.raises(ValueError, match="256 bytes"):
        BytePairTokenizer({b"a": 0})


def test_edge_case_and_long_texts_round_trip_with_offsets(spark, ranks):
    texts = [
        *EDGE_CASE_TEXTS,
        "I'll <|endoftext|>",
        "I'll <|endoftext|>",
        generate_prose(200_000, 1),
    ]
    tokenizer = BytePairTokenizer(ranks)
    reference = build_tiktoken_encoding(ranks)
    encoded_df = encode_texts(
        with_conflicting_columns(documents(spark, texts)), tokenizer
    )
    for row, text in zip(
        collect_sorted_by_id(decode_tokens(encoded_df, tokenizer)), texts, strict=True
    ):
        data = (text or "").encode()
        assert row.token_ids == reference.encode_ordinary(text or "")
        assert (row.n_tokens, row.decoded) == (len(row.token_ids), data)
        token_bytes = [
            data[start:end] for start, end in pairwise([*row.token_offsets, len(data)])
        ]
        assert token_bytes == reference.decode_tokens_bytes(row.token_ids)


def test_packed_ids_round_trip_with_inline_and_separate_decoding(spark, ranks):
    tokenizer = BytePairTokenizer(ranks)
    expected = [(text or "").encode() for text in EDGE_CASE_TEXTS]
    encoded_df = encode_texts(
        documents(spark, EDGE_CASE_TEXTS), tokenizer, packed=True, round_trip=True
    )
    for df in (encoded_df, decode_tokens(encoded_df.drop("decoded"), tokenizer)):
        assert [row.decoded for row in collect_sorted_by_id(df)] == expected


def test_handles_invalid_utf8_and_null_token_ids(spark):
    tokenizer = BytePairTokenizer(BYTE_RANKS)
    # The text is deliberately malformed: 0xFF never occurs in valid UTF-8.
    encoded_df = encode_texts(
        spark.sql("SELECT CAST(X'61FF' AS STRING) AS text"), tokenizer
    )
    assert encoded_df.select("token_ids").first()[0] == [0x61, 0xEF, 0xBF, 0xBD]
    token_ids_df = make_df(spark, "token_ids array<int>", [(None,), ([0xC3],)])
    assert [
        row.decoded for row in decode_tokens(token_ids_df, tokenizer).collect()
    ] == [b"", b"\xc3"]


def test_round_trip_query_matches_tiktoken(spark, ranks):
    reference = build_tiktoken_encoding(ranks)
    expected = []
    for doc in read_table_rows(data_dir("sf0.01"), "documents"):
        token_ids = np.array(reference.encode_ordinary(doc["text"]), "<u4")
        digests = (
            hashlib.sha256(data).hexdigest()
            for data in (token_ids, doc["text"].encode())
        )
        expected.append((doc["doc_id"], len(token_ids), *digests))
    assert collect_sorted_by_id(bpe_round_trip(spark, data_dir("sf0.01"))) == sorted(
        expected
    )
