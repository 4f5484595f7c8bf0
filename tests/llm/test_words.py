"""Tests for the array helpers shared by all text operators."""

import time
from unittest import mock

import numpy as np
import pyarrow as pa
import xxhash
from hypothesis import given, settings
from hypothesis import strategies as st

from dosetally.llm.batches import map_arrow_partitions, split_batch
from dosetally.llm.hashing import hash_spans, hash_windows
from dosetally.llm.words import Words, window_coverage_mask
from dosetally.workspace import run_concurrently
from tests.llm.support import split_into_words

TEXTS = st.lists(
    st.none() | st.text("ab é語\t\n\r\v\f\x1c\xa0\x00", max_size=12), max_size=6
)


def to_word_lists(words: Words) -> list[list[str]]:
    tokens = [
        words.data[a:b].tobytes().decode() for a, b in zip(words.starts, words.ends)
    ]
    return [tokens[start:end] for start, end in zip(words.bounds, words.bounds[1:])]


@settings(deadline=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_respects_text_boundaries(texts):
    words = Words.of(pa.array(["skipped", *texts], pa.string())[1:])
    expected = [split_into_words(text) for text in texts]
    assert to_word_lists(words) == to_word_lists(words.single_spaced()) == expected
    assert [word.decode() for word in words.to_arrow().to_pylist()] == sum(expected, [])


def test_punctuation_can_be_tokenized_separately():
    tokens = Words.of(pa.array(["Go!! é-x_1", "@[`{"]), punctuation_apart=True)
    assert to_word_lists(tokens) == [["Go", "!!", "é", "-", "x", "_", "1"], ["@[`{"]]


def test_span_hashes_match_xxh64_at_every_length():
    data = np.random.default_rng(0).integers(0, 256, 90, np.uint8)
    starts, ends = np.triu_indices(len(data) + 1)
    expected = [
        xxhash.xxh64_intdigest(data[a:b].tobytes(), 42) for a, b in zip(starts, ends)
    ]
    assert hash_spans(data, starts, ends).tolist() == expected


def test_window_hashes_are_equal_only_for_equal_windows():
    # The Thue-Morse sequence is the classic source of collisions for polynomial hashes.
    tokens = ["ab"[i.bit_count() % 2] for i in range(4096)]
    hashes = Words.of(pa.array([" ".join(tokens)])).hashes
    for width in (1, 2, 3, 15, 35, 1024):
        windows = [
            "".join(tokens[i : i + width]) for i in range(len(tokens) - width + 1)
        ]
        pairs = set(zip(windows, hash_windows(hashes, width).tolist()))
        assert (
            len(pairs)
            == len(set(windows))
            == len({window_hash for _, window_hash in pairs})
        )


def test_coverage_mask_spans_full_window_width():
    starts = np.array([0, 1, 0, 0, 0, 0, 1, 0], bool)
    assert window_coverage_mask(starts, 3).tolist() == [0, 1, 1, 1, 0, 0, 1, 1]


def test_split_batch_splits_on_row_boundaries():
    texts = ["a" * 6, None, "b" * 6, "c" * 50, "", "d"]
    chunks = [
        chunk.column(0).to_pylist()
        for chunk in split_batch(pa.record_batch({"t": texts}), 10)
    ]
    assert chunks == [texts[:3], texts[3:4], texts[4:]]


def test_concurrent_threads_distribute_library_once(spark):
    df = spark.newSession().range(1)
    slow_add_py_file = mock.Mock(side_effect=lambda _: time.sleep(0.5))
    with mock.patch.object(spark.sparkContext, "addPyFile", slow_add_py_file):
        run_concurrently(
            spark,
            *[lambda: map_arrow_partitions(df, lambda batches: batches, "id long")] * 4
        )
    slow_add_py_file.assert_called_once()
