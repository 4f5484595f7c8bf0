"""Test Pfair mixing: the lag bound on every schedule prefix and handling of unscheduled rows."""

from collections import Counter
from fractions import Fraction

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from corpus_pipeline import mix_to_weights
from dosetally.llm import mixing
from dosetally.llm.mixing import balanced_weights, mix_sources, pfair_period
from dosetally.llm.queries import source_mix
from tests.llm.support import collect_sorted_by_id, with_conflicting_columns
from tests.support import data_dir, make_df

SCHEMA = "doc_id bigint, source string"


def corpus(spark, sizes):
    return make_df(spark, SCHEMA, enumerate(Counter(sizes).elements()))


def compute_max_lag(schedule, weights):
    total = sum(weights.values())
    allocated = Counter()
    max_lag = 0
    for n_slots, source in enumerate(schedule, 1):
        allocated[source] += 1
        for name, weight in weights.items():
            max_lag = max(
                max_lag,
                abs(Fraction(weight) * n_slots / Fraction(total) - allocated[name]),
            )
    return max_lag


def slot_order(rows):
    source_by_slot = {row.slot: row.source for row in rows if row.slot is not None}
    return [source_by_slot[slot] for slot in range(len(source_by_slot))]


@settings(deadline=None, max_examples=50)
@given(st.lists(st.integers(1, 30), min_size=1, max_size=7))
def test_lag_stays_below_one_block_for_every_source(weights):
    source_by_slot = {
        slot: source
        for source, slots in enumerate(pfair_period(weights))
        for slot in slots
    }
    schedule = [source_by_slot[slot] for slot in range(len(source_by_slot))]
    assert compute_max_lag(schedule * 2, dict(enumerate(weights))) < 1


def test_blocks_meet_deadlines_until_a_source_is_exhausted(spark, many_tasks):
    docs = corpus(spark, {"web": 900, "code": 200, None: 40})
    weights = {"web": 5, "code": 3, None: 2}
    rows = collect_sorted_by_id(
        mix_sources(with_conflicting_columns(docs), weights, block_size=4)
    )
    scheduled = [row for row in rows if row.slot is not None]
    assert len(rows) == 1140 and {row.part for row in rows} == {"extra"}
    assert compute_max_lag(slot_order(rows), weights) < 1
    assert all(row.release_slot <= row.slot < row.deadline_slot for row in scheduled)
    assert sorted(row.mix_position for row in scheduled) == list(range(len(scheduled)))
    assert Counter(row.source for row in scheduled) == {
        "web": 108,
        "code": 64,
        None: 40,
    }


def test_order_depends_on_seed_but_not_partitioning(spark, configure):
    docs = corpus(spark, {"a": 60, "b": 60})
    weights = {"a": 1, "b": 1}
    baseline = collect_sorted_by_id(mix_sources(docs, weights))
    assert slot_order(baseline)[:2] == ["a", "b"]
    assert collect_sorted_by_id(mix_sources(docs, weights, seed=1)) != baseline
    configure({"spark.sql.shuffle.partitions": "3"})
    assert collect_sorted_by_id(mix_sources(docs.repartition(5), weights)) == baseline


def test_handles_unweighted_sources_missing_sources_and_duplicate_rows(spark):
    rows = [(1, "a"), (1, "a"), (None, "a"), (2, "unlisted"), (3, "zero")]
    mixed = mix_sources(
        make_df(spark, SCHEMA, rows), {"a": 1, "zero": 0, "absent": 9}
    ).collect()
    assert Counter(
        (row.source, row.target_weight, row.mix_position) for row in mixed
    ) == Counter(
        [
            ("a", 1, 0),
            ("a", 1, 1),
            ("a", 1, 2),
            ("unlisted", 0, None),
            ("zero", 0, None),
        ]
    )


def test_blocks_can_be_measured_in_tokens(spark):
    rows = [(n, "long", 50) for n in range(40)] + [
        (n, "short", None) for n in range(40, 540)
    ]
    docs = make_df(spark, f"{SCHEMA}, tokens int", rows)
    mixed = mix_sources(
        docs, {"long": 1, "short": 1}, 100, size_column="tokens"
    ).collect()
    scheduled_counts = Counter(row.source for row in mixed if row.slot is not None)
    assert scheduled_counts == {"long": 12, "short": 500}


def test_balanced_weights_cap_only_largest_source_and_keep_single_row_source(spark):
    docs = corpus(spark, {"hot": 600, "mid": 299, "small": 100, "stray": 1})
    weights = balanced_weights(docs, keep=0.8, block_size=1)
    assert weights == {"hot": 400, "mid": 299, "small": 100, "stray": 1}
    assert (
        Counter(slot_order(mix_sources(docs, weights, block_size=1).collect())[:800])
        == weights
    )


def test_balanced_weights_are_exact_for_large_block_counts(spark):
    docs = spark.range(3 * 2**16).selectExpr(
        "id AS doc_id", "least(id % 7, 2) AS source"
    )
    assert balanced_weights(docs, block_size=1) == {
        "0": 28_087,
        "1": 28_087,
        "2": 101_113,
    }


def test_large_mix_retains_all_rows_from_long_tail_sources(spark):
    # 1,000 sources with one block each, 500 with three blocks, and three with 30,000 blocks.
    source_expr = """CASE WHEN id < 8000 THEN concat('tiny', id % 1000)
        WHEN id < 20000 THEN concat('small', id % 500) ELSE concat('large', id % 3) END"""
    docs = spark.range(740_000).selectExpr(
        "id AS doc_id",
        "'' AS text",
        "'en' AS lang",
        f"{source_expr} AS source",
        "0L AS n_chars",
    )
    mixed_ids = (
        mix_to_weights(spark, docs, "").select("doc_id").toArrow()["doc_id"].to_pylist()
    )
    assert sum(doc_id < 20_000 for doc_id in mixed_ids) == 20_000
    assert len(set(mixed_ids)) == len(mixed_ids) >= 0.8 * 740_000 > 8 * 2**16


@pytest.mark.parametrize(
    "weights",
    [[997, 1], [400, 299, 100, 7, 1], [301, 150, *[1, 2, 3, 5] * 6], range(1, 30)],
)
def test_segmented_schedule_matches_single_pass_schedule(
    spark, many_tasks, monkeypatch, weights
):
    monkeypatch.setattr(mixing, "STRETCH_SLOTS", 16)
    sizes = {f"s{index:02}": weight for index, weight in enumerate(weights)}
    rows = mix_sources(corpus(spark, sizes), sizes, block_size=1).collect()
    source_slots = zip(sizes, pfair_period(weights))
    expected = {
        (name, block): slot
        for name, slots in source_slots
        for block, slot in enumerate(slots)
    }
    assert {(row.source, row.block): row.slot for row in rows} == expected
    assert compute_max_lag(slot_order(rows), sizes) < 1


@pytest.mark.parametrize("heavy", [2**16, 2**60])
def test_supports_period_much_longer_than_corpus(spark, heavy):
    rows = mix_sources(
        corpus(spark, {"a": 20, "b": 1}), {"a": heavy, "b": 1}, 1
    ).collect()
    assert {
        (row.source, row.release_slot, row.slot, row.deadline_slot) for row in rows
    } == {
        *(("a", n, n, n + 2) for n in range(20)),
        ("b", 0, None, heavy + 1),
    }


@pytest.mark.parametrize("weights", [{"a": -1}, {"a": 0.5}, {"a": 2**63, "b": 1}])
def test_rejects_invalid_weights(spark, weights):
    with pytest.raises(ValueError, match="weights"):
        mix_sources(corpus(spark, {"a": 1, "b": 1}), weights)


def test_query_returns_each_document_once_and_respects_lag_bound(spark):
    rows = source_mix(spark, data_dir("sf0.01")).collect()
    assert len({row.doc_id for row in rows}) == len(rows) == 1000
    assert (
        compute_max_lag(
            slot_order(rows), {row.source: row.target_weight for row in rows}
        )
        < 1
    )
