"""Test substring deduplication against brute-force counts of all sliding windows."""

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dosetally.llm.queries import substring_dedup
from dosetally.llm.substrings import DifferenceCover, remove_repeated_passages
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import data_dir, make_df, read_table_rows


def expected_deduplicated_words(texts, window=35):
    def ngrams(words):
        return [tuple(words[i : i + window]) for i in range(len(words) - window + 1)]

    word_lists = [split_into_words(text) for text in texts]
    counts = Counter(ngram for words in word_lists for ngram in ngrams(words))
    for words in word_lists:
        starts = [i for i, ngram in enumerate(ngrams(words)) if counts[ngram] > 1]
        removed = {i + offset for i in starts for offset in range(window)}
        yield [word for i, word in enumerate(words) if i not in removed]


def test_detects_full_window_duplicates_but_not_shorter_ones_at_every_alignment(
    spark, many_tasks
):
    texts = []
    for length in (35, 34):
        for first_offset in range(21):
            for second_offset in range(21):
                passage = generate_prose(length, seed=len(texts))
                for offset in (first_offset, second_offset):
                    texts.append(" ".join([f"own{len(texts)}"] * offset + [passage]))
    deduped = collect_sorted_by_id(remove_repeated_passages(documents(spark, texts)))
    assert [row.n_removed for row in deduped] == [35] * 882 + [0] * 882


@pytest.mark.parametrize(
    ("window", "cover"),
    [(12, DifferenceCover(7, (0, 1, 3))), (13, DifferenceCover(13, (0, 1, 3, 9)))],
)
def test_matches_brute_force_on_repetitive_random_texts(spark, window, cover):
    texts = [
        " ".join(generate_prose(30, seed, "a b").replace(" ", "")) for seed in range(30)
    ] + EDGE_CASE_TEXTS
    deduped = collect_sorted_by_id(
        remove_repeated_passages(documents(spark, texts), window, cover)
    )
    assert [split_into_words(row.kept_text) for row in deduped] == list(
        expected_deduplicated_words(texts, window)
    )
    assert (
        0 < sum(row.n_removed for row in deduped) < sum(row.n_words for row in deduped)
    )


def test_reports_removed_spans_and_preserves_whitespace_and_extra_columns(spark):
    passage = generate_prose(40, 1)
    long_text = generate_prose(120_000, 2)
    texts = [
        f" Start\n\n{passage}\tmiddle  part\n{passage} ",
        f"{long_text} {passage}",
        *EDGE_CASE_TEXTS,
    ]
    deduped = collect_sorted_by_id(
        remove_repeated_passages(with_conflicting_columns(documents(spark, texts)))
    )
    assert [row.kept_text for row in deduped] == [
        " Start\n\nmiddle  part\n",
        f"{long_text} ",
        *EDGE_CASE_TEXTS,
    ]
    assert [row.removed_spans for row in deduped[:3]] == [
        [(1, 40), (43, 40)],
        [(120_000, 40)],
        [],
    ]
    assert [row.text for row in deduped] == texts
    assert [row.n_words for row in deduped] == [
        len(split_into_words(text)) for text in texts
    ]
    assert {(row.id, row.row, row.hash) for row in deduped} == {("extra",) * 3}


@pytest.mark.parametrize(
    ("kind", "ids"), [("bigint", [1, 1, 2, 2]), ("string", "aabb")]
)
def test_deduplicates_identical_rows_but_not_distinct_texts_with_shared_or_null_ids(
    spark, kind, ids
):
    rows = zip(
        [*ids, None, None], (generate_prose(50, seed) for seed in (1, 1, 2, 3, 4, 5))
    )
    deduped = remove_repeated_passages(
        make_df(spark, f"doc_id {kind}, text string", rows)
    )
    assert [row.n_removed for row in collect_sorted_by_id(deduped)] == [
        50,
        50,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize("shared_id", [None, 0])
def test_distinguishes_texts_with_same_id_despite_32_bit_hash_collision(
    spark, shared_id
):
    texts = [
        f"2f16fd62 {generate_prose(50, 1)}",
        f"b5d4adb2 {generate_prose(50, 2)}",
        generate_prose(50, 2),
    ]
    docs = make_df(
        spark, "doc_id bigint, text string", zip([shared_id, shared_id, 1], texts)
    )
    assert docs.select(F.hash("text")).distinct().count() == 2
    removed_counts = {
        row.text: row.n_removed for row in remove_repeated_passages(docs).collect()
    }
    assert removed_counts == dict(zip(texts, [0, 50, 50]))


def test_rejects_invalid_settings(spark):
    with pytest.raises(ValueError, match="no difference cover"):
        DifferenceCover(7, (0, 1, 2))
    with pytest.raises(ValueError, match="shorter"):
        remove_repeated_passages(documents(spark, []), window=20)


def test_query_matches_brute_force(spark):
    docs = sorted(
        read_table_rows(data_dir("sf0.01"), "documents"), key=lambda doc: doc["doc_id"]
    )
    expected = []
    for doc, kept_words in zip(
        docs, expected_deduplicated_words([doc["text"] for doc in docs])
    ):
        n_words = len(split_into_words(doc["text"]))
        digest = hashlib.sha256(" ".join(kept_words).encode())
        expected.append(
            (doc["doc_id"], n_words, n_words - len(kept_words), digest.hexdigest())
        )
    assert collect_sorted_by_id(substring_dedup(spark, data_dir("sf0.01"))) == expected
