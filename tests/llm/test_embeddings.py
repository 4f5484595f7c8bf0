"""Tests for embedding near-deduplication against brute-force pairwise cosine similarity."""

import math

import numpy as np
import pytest

from dosetally.llm.embeddings import (
    CellIndex,
    group_similar_embeddings,
    spherical_k_means,
)
from tests.llm.support import (
    collect_sorted_by_id,
    find_component_ids,
    with_conflicting_columns,
)
from tests.support import make_df

SCHEMA = "vec_id bigint, embedding array<double>"


def normalize_rows(vectors):
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def rotate_to_cosine(vectors, cosine, rng):
    """For each unit vector, return a random one with exactly the given cosine similarity to it."""
    noise = rng.normal(size=vectors.shape)
    orthogonal = normalize_rows(
        noise - (noise * vectors).sum(axis=1, keepdims=True) * vectors
    )
    return cosine * vectors + math.sqrt(1 - cosine**2) * orthogonal


def brute_force_groups(vectors):
    adjacency = (normalize_rows(vectors) @ normalize_rows(vectors).T >= 0.95) & ~np.eye(
        len(vectors), dtype=bool
    )
    ids = list(range(len(vectors)))
    component_ids = find_component_ids(ids, zip(*np.nonzero(adjacency)))
    return [
        (i, adjacency[i].sum(), component_ids[i], i == component_ids[i]) for i in ids
    ]


def collect_embedding_groups(spark, vectors, index=CellIndex()):
    vectors_df = make_df(spark, SCHEMA, enumerate(vectors.tolist()))
    return collect_sorted_by_id(
        group_similar_embeddings(vectors_df, index=index), "vec_id"
    )


def test_clusters_chains_and_duplicates_are_counted_once_across_cells_and_blocks(
    spark, many_tasks
):
    rng = np.random.default_rng(0)
    base_vectors = normalize_rows(rng.normal(size=(200, 16)))
    cluster = rotate_to_cosine(np.tile(base_vectors[0], (150, 1)), 0.975, rng)
    chain = [base_vectors[1:2]]
    for _ in range(12):
        chain.append(rotate_to_cosine(chain[-1], 0.96, rng))
    near_misses = rotate_to_cosine(base_vectors[10:30], 0.9499, rng)
    vectors = np.vstack(
        [
            base_vectors,
            cluster,
            cluster[:20],
            cluster[:5],
            *chain,
            near_misses,
            3 * base_vectors[40:45],
        ]
    )
    vectors = rng.permutation(vectors)
    # Any two vectors share a cell when each is assigned to more than half of the cells.
    assert collect_embedding_groups(
        spark, vectors, CellIndex(cells=5, probes=3, block_rows=64)
    ) == brute_force_groups(vectors)


@pytest.mark.parametrize("block_rows", [None, 1_300])
def test_cell_with_multiple_tiles_counts_each_pair_once(spark, block_rows):
    rng = np.random.default_rng(3)
    base_vectors = normalize_rows(rng.normal(size=(1_250, 16)))
    vectors = rng.permutation(
        np.vstack([base_vectors, rotate_to_cosine(base_vectors, 0.96, rng)])
    )
    assert collect_embedding_groups(
        spark, vectors, CellIndex(cells=1, block_rows=block_rows)
    ) == brute_force_groups(vectors)


@pytest.mark.parametrize("vectors", [0, 10**4, 10**8, 10**11])
def test_block_size_exceeds_average_cell_size(vectors):
    index = CellIndex().sized_for(vectors)
    assert vectors * index.probes / index.cells < index.block_rows
    assert 0 < index.cells <= index.max_sample


def test_default_index_has_high_recall_and_no_false_positives_near_threshold(spark):
    rng = np.random.default_rng(1)
    base_vectors = normalize_rows(rng.normal(size=(1_500, 64)))
    matches = rotate_to_cosine(base_vectors[:1000], 0.9501, rng)
    near_misses = rotate_to_cosine(base_vectors[1000:], 0.9499, rng)
    vectors = np.vstack([base_vectors, matches, near_misses])
    actual, expected = (
        [row[1] for row in groups]
        for groups in (
            collect_embedding_groups(spark, vectors),
            brute_force_groups(vectors),
        )
    )
    assert np.less_equal(actual, expected).all()
    assert sum(actual) >= 0.98 * sum(expected) > 0


def test_invalid_vectors_have_no_matches(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        *([1.0, x] for x in (None, math.nan, math.inf, -math.inf)),
    ]
    valid_vectors = [
        [1.0, 0.0],
        [1e-200, 0.0],
        [1e200, 1.0],
        [1.0, 0.0, 0.0],
        [-1.0, 0.0],
    ]
    valid_vectors.append([1.0, 0.0, -1.0, 0.0] * 50_000)
    rows = [
        *enumerate(valid_vectors + invalid_vectors * 2),
        *[(50, [0.0, 1.0])] * 2,
        (None, [0.0, 2.0]),
    ]
    result_df = group_similar_embeddings(
        with_conflicting_columns(make_df(spark, SCHEMA, rows))
    )
    assert collect_sorted_by_id(result_df, "vec_id") == [
        *[(i, 2, 0, i == 0) for i in range(3)],
        *[(i, 0, i, True) for i in range(3, 20)],
        *[(50, 2, 50, True)] * 2,
        (None, 2, 50, False),
    ]


def test_similarity_threshold_is_inclusive(spark):
    vectors_df = make_df(
        spark, SCHEMA, enumerate([[1.0, 0.0, 0.0, 0.0], [1.0, 1.0, 1.0, 1.0]])
    )
    assert [
        row.n_links
        for row in group_similar_embeddings(vectors_df, threshold=0.5).collect()
    ] == [1, 1]


def test_spherical_k_means_converges_to_cluster_centroids():
    centroids = np.eye(8)[:3]
    sample = rotate_to_cosine(
        np.tile(centroids, (200, 1)), 0.9, np.random.default_rng(2)
    )
    assert np.allclose(spherical_k_means(sample, 3, 5), centroids, atol=0.05)
