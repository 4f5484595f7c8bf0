"""Test base counts against a Python reference and the likelihood ratio against its formula."""

import math
from collections import Counter

import pytest

from dosetally.llm.quality_rules import QualityRules, apply_quality_rules
from dosetally.llm.queries import quality_rules
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_prose,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import data_dir, read_table_rows

BASE_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
]


def base_counts(text):
    words = split_into_words(text)
    lines = [line for line in (text or "").split("\n") if split_into_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return [
        len(words),
        sum(map(len, words)),
        sum(char in "#*$%&|<>" for char in text or ""),
        len(lines) - len(set(lines)),
        len(repeated),
        len(words) < 50 or 100 * len(repeated) > 50 * len(words),
    ]


def make_numbered_words(count, start=0):
    return " ".join(f"w{number}" for number in range(start, start + count))


def test_only_base_rules_apply_without_trusted_texts(spark):
    half_repeated = f"{make_numbered_words(15)} {make_numbered_words(30, 100)} {make_numbered_words(15)}"
    texts = [
        *EDGE_CASE_TEXTS,
        *(make_numbered_words(49), make_numbered_words(50), make_numbered_words(50)),
        *(half_repeated, half_repeated.replace("w100 ", "")),
        "a\na\r\na\n \n \n\xa0\n\xa0\n<#*$%&|>",
        "a a a a",
        generate_prose(100_000, 1),
    ]
    docs = with_conflicting_columns(documents(spark, texts))
    rows = collect_sorted_by_id(apply_quality_rules(docs, documents(spark, [None])))
    assert [[row[name] for name in BASE_COLUMNS] for row in rows] == list(
        map(base_counts, texts)
    )
    assert all(row.log_ratio == 0 and row.kept != row.base_failed for row in rows)
    assert [row.kept for row in rows[len(EDGE_CASE_TEXTS) :][:5]] == [
        False,
        True,
        True,
        True,
        False,
    ]


def test_log_ratio_matches_smoothed_multinomial_formula(spark):
    def ngrams(text):
        terms = text.replace("!", " !").split()
        return terms + list(zip(terms, terms[1:]))

    texts = ["a b c a b", "a b d", "buy! now! buy!", "buy! now! buy!"]
    raw, target = (
        Counter(n for text in corpus for n in ngrams(text))
        for corpus in (texts, texts[:2])
    )
    scale = target.total() / raw.total()
    log_ratios = {n: math.log((target[n] + 1) / (raw[n] * scale + 1)) for n in raw}
    expected = [
        sum(map(log_ratios.get, ngrams(text))) / len(ngrams(text)) for text in texts
    ]

    docs = documents(spark, [*texts, ""])
    trusted_docs = documents(spark, texts[:2])
    rules = QualityRules(min_words=0, min_log_ratio=0, smoothing=1)
    rows = collect_sorted_by_id(apply_quality_rules(docs, trusted_docs, rules))
    assert [row.log_ratio for row in rows] == pytest.approx([*expected, 0])
    assert [row.kept for row in rows] == [True, True, False, False, True]


def test_query_separates_high_and_low_quality_documents_that_pass_base_rules(spark):
    corpus_dir = data_dir("sf0.01")
    rows = {row.doc_id: row for row in quality_rules(spark, corpus_dir).collect()}
    docs = read_table_rows(corpus_dir, "documents")
    assert all(
        [rows[d["doc_id"]][name] for name in BASE_COLUMNS] == base_counts(d["text"])
        for d in docs
    )
    labelled = [
        (label["quality"], rows[label["doc_id"]])
        for label in read_table_rows(corpus_dir, "labels")
    ]
    confusion_matrix = Counter(
        (quality, row.kept) for quality, row in labelled if not row.base_failed
    )
    assert confusion_matrix[1, False] <= 0.01 * confusion_matrix[1, True]
    assert confusion_matrix[0, True] <= 0.1 * confusion_matrix[0, False]
