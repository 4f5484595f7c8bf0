"""Test SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
from itertools import combinations

import numpy as np
import pytest
import xxhash

from dosetally.llm.queries import simhash_dedup
from dosetally.llm.simhash import (
    link_similar_fingerprints,
    find_candidate_pairs,
    drop_near_duplicates,
    group_by_simhash,
    with_fingerprints,
)
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    find_component_ids,
    documents,
    lower_ascii,
    generate_prose,
    with_conflicting_columns,
    split_into_words,
)
from tests.support import (
    data_dir,
    make_df,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)


def fingerprint(text, width=3):
    words = split_into_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + width]) for i in range(max(len(words) - width + 1, 1))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(shingle.encode(), 42)
            for shingle in shingles
            if shingle
        ],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


@pytest.mark.parametrize("width", [1, 3])
def test_fingerprints_match_reference_for_edge_cases_ties_and_long_texts(spark, width):
    texts = [
        *EDGE_CASE_TEXTS,
        "two shingles can tie",
        "a b a b a b a b c",
        generate_prose(100_000, 1),
    ]
    rows = collect_sorted_by_id(
        with_fingerprints(with_conflicting_columns(documents(spark, texts)), width)
    )
    assert [row.fingerprint % 2**64 for row in rows] == [
        fingerprint(text, width) for text in texts
    ]


@pytest.mark.parametrize("radius", [0, 1, 2, 3, 4])
def test_ball_hashing_matches_brute_force_connected_components(
    spark, many_tasks, radius
):
    rng, fingerprints = random.Random(radius), set()
    for centre in [0, 2**64 - 1, 2**63, *(rng.getrandbits(64) for _ in range(150))]:
        fingerprints.add(centre)
        for _ in range(rng.choice([1, 1, 6])):
            flipped_bits = rng.sample(range(64), rng.randint(1, 5))
            fingerprints.add(centre ^ sum(1 << bit for bit in flipped_bits))
    signed = np.array(sorted(fingerprints), "u8").view("i8").tolist()
    edges = collect_rows(
        link_similar_fingerprints(
            make_df(spark, "fingerprint bigint", zip(signed)), radius
        )
    )
    reference_edges = [
        pair for pair in combinations(signed, 2) if distance(*pair) <= radius
    ]
    assert all(distance(*edge) <= radius for edge in edges)
    assert find_component_ids(signed, edges) == find_component_ids(
        signed, reference_edges
    )


def test_variants_are_not_broadcast_despite_small_size_estimate(spark):
    plan = get_physical_plan(
        find_candidate_pairs(
            spark.range(100_000).toDF("fingerprint"), 3, share=0, shares=2
        )
    )
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_groups_blank_texts_duplicate_rows_and_null_ids(spark):
    text = generate_prose(3_000, 1)
    rows = [
        (1, None),
        (2, " "),
        (3, text),
        (3, text),
        (4, f"{text.upper()} more"),
        (5, "other"),
    ]
    docs = with_conflicting_columns(
        make_df(spark, "doc_id bigint, text string", [*rows, (None, text)])
    )
    assert [
        row.component_id for row in collect_sorted_by_id(group_by_simhash(docs))
    ] == [1, 1, 3, 3, 3, 5, 3]
    deduped = drop_near_duplicates(docs)
    assert deduped.columns == docs.columns
    assert [row.doc_id for row in collect_sorted_by_id(deduped)] == [1, 3, 5]


def test_query_matches_brute_force(spark):
    docs = read_table_rows(data_dir("sf0.01"), "documents")
    fingerprints = dict(
        sorted((doc["doc_id"], fingerprint(doc["text"])) for doc in docs)
    )
    edges = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if distance(fingerprints[a], fingerprints[b]) <= 3
    ]
    hex_values = [f"{value:016x}" for value in fingerprints.values()]
    expected = list(
        zip(fingerprints, hex_values, find_component_ids(list(fingerprints), edges))
    )
    assert collect_sorted_by_id(simhash_dedup(spark, data_dir("sf0.01"))) == expected
