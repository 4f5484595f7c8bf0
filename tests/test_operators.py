"""Test the generic operators against brute-force references, with skewed keys and many tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dosetally.functions.columns import nulls_last
from dosetally.operators.graphs import resolve_chain_ends, connected_components
from dosetally.operators.joins import broadcast_if_small
from dosetally.operators.ordering import number_rows, rank_with_ties, sort_rows
from dosetally.operators.similarity import fuzzy_join, link_within_one_edit
from dosetally.operators.windows import crowded_keys, with_range_window_sums
from dosetally.plans.quality.duplicate_sites import link_duplicate_sites
from tests.brute_force import edit_distance, find_component_roots, find_one_edit_pairs
from tests.support import (
    to_multiset,
    make_df,
    get_physical_plan,
    collect_rows,
    read_table_rows,
)


def random_words(rng, n, max_length):
    lengths = (rng.randint(0, max_length) for _ in range(n))
    return sorted(
        {"".join(rng.choices("abé\U0001f600", k=length)) for length in lengths}
    )


def test_row_numbers_and_ranks_are_global_across_partitions(spark, many_tasks):
    rng = random.Random(2)
    scores = [rng.choice([7, None, rng.randrange(50)]) for _ in range(3000)]
    df = make_df(spark, "score bigint", [(score,) for score in scores]).repartition(6)
    ranked_df = rank_with_ties(number_rows(df, nulls_last("score")), "score", "rank")

    sorted_scores = sorted(scores, key=lambda score: (score is None, score))
    expected = [
        (n, score, sorted_scores.index(score) + 1)
        for n, score in enumerate(sorted_scores, start=1)
    ]
    assert sorted(collect_rows(ranked_df)) == expected


def test_sort_spreads_skewed_key_across_partitions(spark, many_tasks):
    value = F.when(F.col("id") % 3 == 0, 500).otherwise(F.col("id")).alias("value")
    df = spark.range(0, 30_000, numPartitions=16).select(value)
    partition_sizes_df = (
        sort_rows(df, ["value"]).groupBy(F.spark_partition_id()).count()
    )
    assert max(size for _, size in collect_rows(partition_sizes_df)) < 30_000 / 5


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (1000, "SortMergeJoin")]
)
def test_broadcast_depends_on_measured_size(spark, limit, join):
    lookup_df = spark.range(10).withColumn("text", F.repeat(F.lit("x"), 200))
    joined_df = spark.range(5, 50).join(broadcast_if_small(lookup_df, limit), "id")
    assert join in get_physical_plan(joined_df)
    assert joined_df.count() == 5


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_uses_skew_join_above_broadcast_limit(spark, configure, how):
    configure(
        {
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
            "spark.sql.shuffle.partitions": "32",
        }
    )
    df = spark.range(0, 30_000, numPartitions=8).selectExpr(
        "if(id % 3 = 0, 0, id) AS key", "id"
    )
    joined_df = df.join(
        broadcast_if_small(df.groupBy("key").count(), limit=0), "key", how
    )
    joined_df.collect()
    assert "skew=true" in get_physical_plan(joined_df)


@pytest.mark.parametrize("reach", [7, 5000, 86_400_000_000])
@pytest.mark.parametrize(("crowd", "n_crowded"), [(1, 2), (100, 1), (10**6, 0)])
def test_range_window_sums_are_independent_of_skew_threshold(
    spark, reach, crowd, n_crowded
):
    rng, points = random.Random(9), []
    for key, n in ((1, 150), (2, 5)):
        for position in (rng.randint(-3 * reach, 3 * reach) for _ in range(n)):
            offsets = (0, 0, reach - 1, reach, reach + 1)
            points += [
                (key, position + offset, rng.choice([None, -3, 1, 50]))
                for offset in offsets
            ]

    df = make_df(spark, "key bigint, at bigint, value bigint", points)
    hot_keys_df = crowded_keys(df, ["key"], crowd)
    assert hot_keys_df.count() == n_crowded
    assert to_multiset(
        with_range_window_sums(df, ["key"], "at", reach, {"near": "value"}, hot_keys_df)
    ) == to_multiset(
        (
            key,
            position,
            value,
            sum(
                v or 0 for k, t, v in points if k == key and abs(t - position) <= reach
            ),
        )
        for key, position, value in points
    )


def test_connected_components_handles_long_paths_hubs_and_random_edges(spark):
    rng = random.Random(3)
    path = rng.sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((999, n) for n in range(300, 600)),
        (5, 5),
        (2000, 2000),
    ]
    edges += [
        (rng.randrange(1000, 1300), rng.randrange(1000, 1300)) for _ in range(170)
    ]
    result_df = connected_components(make_df(spark, "a bigint, b bigint", edges))
    assert to_multiset(result_df) == to_multiset(
        pair for pair in find_component_roots(edges).items() if pair[0] != pair[1]
    )


def test_chains_resolve_to_terminal_node_or_cycle_minimum(spark):
    rng = random.Random(4)
    successors = (
        {n: n + 1 for n in range(70)}
        | {n: n + 1 for n in range(100, 130)}
        | {130: 120, 99: 99}
    )
    successors |= {n: rng.randrange(200, 228) for n in range(200, 226)}

    def find_chain_end(node):
        visited = []
        while node in successors and node not in visited:
            visited.append(node)
            node = successors[node]
        return min(visited[visited.index(node) :]) if node in visited else node

    result_df = resolve_chain_ends(
        make_df(spark, "a bigint, b bigint", successors.items())
    )
    assert dict(collect_rows(result_df)) == {
        node: find_chain_end(node) for node in successors
    }


@pytest.mark.parametrize("within", [1, 2])
def test_fuzzy_join_finds_all_pairs_within_edit_distance(spark, within):
    rng = random.Random(5)
    probes = random_words(rng, 150, 9)
    targets = random_words(rng, 80, 9)
    result_df = fuzzy_join(
        make_df(spark, "probe bigint, text string", enumerate(probes)),
        make_df(spark, "target bigint, text string", enumerate(targets)),
        "text",
        within,
    )
    pairs = [
        (i, j, edit_distance(a, b))
        for i, a in enumerate(probes)
        for j, b in enumerate(targets)
    ]
    assert to_multiset(result_df) == to_multiset(
        pair for pair in pairs if pair[2] <= within
    )


def test_detects_single_edit_at_every_position_in_short_and_long_strings(spark):
    rng = random.Random(6)
    scopes = [random_words(rng, 120, 6)]
    for length in (11, 12, 13, 24, 77, 168, 169):
        base = "".join(rng.choices("abc", k=length))
        for position in range(length + 1):
            prefix, suffix = base[:position], base[position:]
            variants = [
                prefix + "X" + suffix,
                prefix + "X" + suffix[1:],
                prefix + "XY" + suffix[1:],
            ]
            scopes += [[base, variant] for variant in variants]

    texts = [(scope, text) for scope, group in enumerate(scopes) for text in group]
    rows = [(n, *text) for n, text in enumerate(texts)]
    df = make_df(spark, "id bigint, scope bigint, text string", rows)
    edges = collect_rows(link_within_one_edit(df, "scope", "id", "text"))
    expected = [
        ((scope, a), (scope, b))
        for scope, group in enumerate(scopes)
        for a, b in find_one_edit_pairs(group)
    ]
    assert find_component_roots(
        (texts[a], texts[b]) for a, b in edges
    ) == find_component_roots(expected)


def test_edge_count_is_linear_in_number_of_near_duplicates(spark):
    near_duplicates = [(n, 1, f"Hall {chr(0x4E00 + n)}") for n in range(2000)]
    df = make_df(spark, "id bigint, scope bigint, text string", near_duplicates)
    assert link_within_one_edit(df, "scope", "id", "text").count() == 1999


@pytest.mark.parametrize("tables", ["sf0.01", "awkward"])
def test_duplicate_sites_match_pairwise_comparison(spark, folders, tables):
    sites = [
        (row["area_id"], row["site_name"], (row["site_name"] or "").strip(" ").lower())
        for row in read_table_rows(folders[tables], "vaccination_sites")
    ]
    sites = [
        (area, name, normalized)
        for area, name, normalized in sites
        if area is not None and normalized
    ]
    expected = set()
    for area in {area for area, _, _ in sites}:
        area_sites = [
            (name, normalized)
            for site_area, name, normalized in sites
            if site_area == area
        ]
        roots = find_component_roots(
            find_one_edit_pairs({normalized for _, normalized in area_sites})
        )
        groups = [
            (name, roots.get(normalized, normalized)) for name, normalized in area_sites
        ]
        sizes = Counter(group for _, group in groups)
        expected |= {(area, name, group, sizes[group]) for name, group in groups}
    assert to_multiset(link_duplicate_sites(spark, folders[tables])) == to_multiset(
        expected
    )
