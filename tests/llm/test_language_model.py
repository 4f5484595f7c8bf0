"""Test the recurrent network against a reference implementation and scores against exact counts."""

import math
from collections import Counter
from zlib import crc32

import numpy as np
import pytest

from dosetally.llm.language_model import (
    LanguageModel,
    ModelSettings,
    score_texts,
    train_language_model,
)
from dosetally.llm.queries import language_model_scores
from dosetally.llm.recurrent import END, GatedNetwork, NetworkShape
from dosetally.llm.words import sizes_to_bounds
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import data_dir, make_df, read_table_rows

SHAPE = NetworkShape(hidden=3, classes=3, class_size=4)


def random_network():
    size = sum(map(math.prod, SHAPE.arrays))
    return GatedNetwork(SHAPE, np.random.default_rng(0).normal(0, 0.7, size))


def compute_reference_score(network, text):
    def softmax(logits):
        return np.exp(logits) / np.exp(logits).sum()

    state, total = np.zeros(SHAPE.hidden), 0.0
    for previous, token in zip([END, *text], text):
        input_proj = network.inputs[:, previous]
        hidden_proj = state @ network.recurrent
        reset, update = 1 / (1 + np.exp(-input_proj[:2] - hidden_proj[:2]))
        state = update * state + (1 - update) * np.tanh(
            input_proj[2] + reset * hidden_proj[2]
        )
        class_id, member_id = divmod(token, SHAPE.class_size)
        class_probs = softmax(network.classes @ [*state, 1])
        member_probs = softmax(network.members[class_id] @ [*state, 1])
        total += math.log(class_probs[class_id] * member_probs[member_id])
    return total


def tokens_of(text):
    return [*split_into_words(lower_ascii(text)), None]


def expected_baseline_rows(train_texts, texts):
    counts = Counter(token for text in train_texts for token in tokens_of(text))
    total = counts.total() + 0.5 * (len(counts) + 1)
    for tokens in map(tokens_of, texts):
        score = sum(math.log10((counts[token] + 0.5) / total) for token in tokens)
        yield len(tokens), sum(token in counts for token in tokens), pytest.approx(
            score, 1e-10
        )


def test_hidden_state_persists_across_windows_and_resets_between_texts():
    network = random_network()
    rng = np.random.default_rng(1)
    lengths = [9_000, 0, 1, 300, *rng.integers(0, 12, 600)]
    texts = [[*rng.integers(1, SHAPE.units, length), END] for length in lengths]
    actual = network.log_likelihoods(
        np.concatenate(texts), sizes_to_bounds(np.add(lengths, 1))
    )
    assert actual == pytest.approx(
        [compute_reference_score(network, text) for text in texts], 1e-10
    )


def test_backpropagation_matches_finite_differences():
    network = random_network()
    rng = np.random.default_rng(2)
    tokens = rng.integers(0, SHAPE.units, (7, 5))
    state = rng.normal(size=(5, SHAPE.hidden))
    tokens[3, 0] = END

    def loss(weights):
        return GatedNetwork(SHAPE, weights).window_loss(tokens[:-1], tokens[1:], state)[
            0
        ]

    weights = network.weights
    deltas = 1e-6 * np.eye(len(network.weights))
    expected = [
        (loss(weights + delta) - loss(weights - delta)) / 2e-6 for delta in deltas
    ]
    _, gradient, _ = network.window_loss(tokens[:-1], tokens[1:], state)
    assert gradient == pytest.approx(expected, abs=1e-7)


def test_model_learns_word_order_across_shards_and_round_trips(spark, tmp_path):
    docs = documents(spark, ["the cat sat on the mat " * 5] * 200)
    model = train_language_model(docs, ModelSettings(rounds=2, shard_tokens=1500))
    eval_docs = documents(
        spark, ["the cat sat on the mat " * 3, "mat the on sat cat the " * 3]
    )
    forward, backward = collect_sorted_by_id(score_texts(eval_docs, model))
    assert forward.base_score == pytest.approx(backward.base_score)
    assert forward.score > forward.base_score / 2 > backward.base_score > backward.score
    model.save(f"{tmp_path}/model")
    loaded_model = LanguageModel.load(spark, f"{tmp_path}/model")
    assert collect_sorted_by_id(score_texts(eval_docs, loaded_model)) == [
        forward,
        backward,
    ]


@pytest.mark.parametrize("broadcast_words", [0, 20, 10_000])
def test_counts_are_exact_for_any_broadcast_limit(spark, many_tasks, broadcast_words):
    train_texts = [*EDGE_CASE_TEXTS, generate_prose(3_000, 1), generate_prose(3_000, 1)]
    settings = ModelSettings(
        SHAPE, spelling_groups=1, broadcast_words=broadcast_words, rounds=0
    )
    model = train_language_model(
        with_conflicting_columns(documents(spark, train_texts)), settings
    )
    texts = [*EDGE_CASE_TEXTS, "never SEEN one", generate_prose(30_000, 2)]
    rows = [*enumerate(texts), (50, "ba"), (50, "ba"), (None, "de")]
    docs = with_conflicting_columns(make_df(spark, "doc_id bigint, text string", rows))
    scored = collect_sorted_by_id(score_texts(docs, model))
    assert [row[1:4] for row in scored] == list(
        expected_baseline_rows(train_texts, [text for _, text in rows])
    )
    # An untrained model with one spelling group equals the baseline, so it is also normalised.
    assert [row.score for row in scored] == pytest.approx(
        [row.base_score for row in scored], 1e-5
    )


def test_all_tokens_are_unknown_with_empty_training_set(spark):
    model = train_language_model(documents(spark, []), ModelSettings(rounds=1))
    (row,) = score_texts(documents(spark, ["two words"]), model).collect()
    assert row[1:] == (
        3,
        0,
        pytest.approx(0),
        pytest.approx(3 * math.log10(1 / 257), 1e-5),
    )


def test_query_computes_exact_baseline_and_outperforms_it_on_held_out_documents(spark):
    docs = sorted(
        read_table_rows(data_dir("sf0.01"), "documents"), key=lambda doc: doc["doc_id"]
    )
    held_out = [crc32(str(doc["doc_id"]).encode()) % 5 == 1 for doc in docs]
    train_texts = [
        doc["text"] for doc, is_held_out in zip(docs, held_out) if not is_held_out
    ]
    rows = collect_sorted_by_id(language_model_scores(spark, data_dir("sf0.01")))
    assert [row.held_out for row in rows] == held_out
    assert {row.train_tokens for row in rows} == {
        sum(len(tokens_of(text)) for text in train_texts)
    }
    expected = expected_baseline_rows(train_texts, [doc["text"] for doc in docs])
    assert [(row.n_tokens, row.n_known, row.base_score) for row in rows] == list(
        expected
    )
    assert np.mean([row.score > row.base_score for row in rows if row.held_out]) > 0.9
