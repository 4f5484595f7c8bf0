"""Semantic deduplication of embeddings, compared only within spherical k-means cells.

Based on Abbas et al., "SemDeDup", 2023. Here each vector is assigned to its few nearest cells so
that pairs on a cell boundary are still found. A pair is counted only in its lowest shared cell.

Identical vectors are deduplicated before comparison. Oversized cells are split into blocks, and
each block pair is one unit of work. It returns link counts and a spanning forest rather than the
matching pairs themselves.
"""

from __future__ import annotations

import math
from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.llm.batches import Columns, split_batch, with_arrow_columns
from dosetally.llm.groups import with_component_ids
from dosetally.llm.training import bounded_sample
from dosetally.llm.words import list_bounds
from dosetally.operators.joins import broadcast_if_small
from dosetally.workspace import checkpoint

# Side length of the cosine similarity tile that a task holds in memory at a time.
_TILE_SIZE = 2**10
# Maximum vector components per block. Bounds task memory regardless of vector dimension.
_BLOCK_COMPONENTS = 2**22


@dataclass(frozen=True)
class CellIndex:
    """Settings for partitioning vectors into cells and blocks.

    ``cells`` defaults to twice the square root of the distinct vector count. Centroids are fitted
    on ``sample_per_cell`` vectors per cell, capped at ``max_sample`` in total, and every vector is
    then assigned. Raising ``probes`` (cells per vector) improves recall but shuffles more data.
    Oversized cells are split into blocks of ``block_rows`` rows, or fewer to fit in task memory.
    """

    cells: int | None = None
    probes: int = 4
    block_rows: int | None = None
    sample_per_cell: int = 16
    max_sample: int = 2**17
    iterations: int = 8

    def sized_for(self, n_vectors: int) -> CellIndex:
        """Return a copy with unset sizes derived from the number of distinct vectors.

        A vector is shuffled once per block in its cell, so blocks hold twice the average cell size.
        """
        cells = self.cells or min(2 * math.isqrt(n_vectors) + 1, self.max_sample)
        block_rows = self.block_rows or max(
            2 * n_vectors * self.probes // cells, 4 * _TILE_SIZE
        )
        return replace(self, cells=cells, block_rows=block_rows)


def group_similar_embeddings(
    vectors_df: DataFrame,
    threshold: float = 0.95,
    index: CellIndex = CellIndex(),
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's id, ``n_links``, ``component_id`` and ``kept`` flag.

    Rows that share a cell are linked if their double-precision cosine similarity is at least
    ``threshold``. Each component is identified by its minimum id, and that row is kept. Identical
    vectors are always linked, including duplicate rows. Null, empty and zero vectors, and those
    with a null or non-finite element, are never linked, nor are vectors of different dimensions.
    Rows with a null id are never kept. Other columns are ignored, and empty input produces empty
    output.
    """
    vector = F.col(vector_column)
    digest = F.when(
        _is_valid_vector(vector), F.struct(F.xxhash64(vector), F.hash(vector))
    )
    hashed_df = vectors_df.select(F.col(id_column), vector, digest).toDF(
        "id", "vector", "digest"
    )
    distinct_df = (
        hashed_df.filter(F.col("digest").isNotNull())
        .groupBy("vector", "digest")
        .agg(F.count("*").alias("copies"), F.min("id").alias("first_id"))
    )
    distinct_df = checkpoint(
        distinct_df.withColumn("node", F.monotonically_increasing_id())
    )

    def compare_block_pair(key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
        return _compare_blocks(members, threshold, *(part.as_py() for part in key))

    index = index.sized_for(distinct_df.count())
    assigned_df = _assign_cells(
        distinct_df, _fit_centroids(distinct_df, index), index.probes
    )
    block_pairs = _explode_block_pairs(assigned_df, index.block_rows).groupBy(
        "cell", "width", "low", "high"
    )
    links_df = block_pairs.applyInArrow(
        compare_block_pair, "node long, root long, n_links long"
    )
    links_df = checkpoint(links_df, free_shuffles=True)
    degrees_df = links_df.groupBy("node").agg(F.sum("n_links").alias("n_links"))
    nodes_df = with_component_ids(
        distinct_df.drop("vector"), links_df.select("node", "root")
    )
    nodes_df = nodes_df.join(degrees_df, "node", "left")
    component_id = F.coalesce("component_id", "id")
    n_links = F.coalesce("n_links", F.lit(0)) + F.coalesce("copies", F.lit(1)) - 1
    return hashed_df.join(nodes_df, "digest", "left").select(
        F.col("id").alias(id_column),
        n_links.alias("n_links"),
        component_id.alias("component_id"),
        F.coalesce(F.col("id") == component_id, F.lit(False)).alias("kept"),
    )


def spherical_k_means(sample: np.ndarray, n_cells: int, iterations: int) -> np.ndarray:
    """Fit unit centroids to randomly ordered unit vectors. Empty cells keep their centroid."""
    centroids = sample[:n_cells].copy()
    for _ in range(iterations):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _nearest_centroids(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _is_valid_vector(vector: Column) -> Column:
    all_finite = F.forall(vector, lambda value: F.abs(value) < math.inf)
    return all_finite & F.exists(vector, lambda value: value != 0)


def _normalize_vectors(vectors: pa.Array, dim: int) -> np.ndarray:
    """L2-normalize valid vectors. Short ones are zero-padded to ``dim``; long ones wrap around."""
    bounds = list_bounds(vectors)
    row_idx = np.repeat(np.arange(len(vectors)), np.diff(bounds))
    flat_idx = row_idx * dim + (np.arange(len(row_idx)) - bounds[row_idx]) % dim
    matrix = np.bincount(flat_idx, vectors.flatten(), len(vectors) * dim).reshape(
        -1, dim
    )
    # Scale first so that squaring very large or very small doubles cannot overflow or underflow.
    max_abs = np.abs(matrix).max(axis=1, keepdims=True)
    matrix /= np.where(max_abs > 0, max_abs, 1)
    return matrix / np.maximum(np.linalg.norm(matrix, axis=1, keepdims=True), 1)


def _chunk_rows(rows: np.ndarray, chunk_size: int) -> list[np.ndarray]:
    return [
        rows[start : start + chunk_size] for start in range(0, len(rows), chunk_size)
    ]


def _nearest_centroids(
    vectors: np.ndarray, centroids: np.ndarray, k: int
) -> np.ndarray:
    chunk_scores = (
        chunk @ centroids.T
        for chunk in _chunk_rows(vectors, max(_TILE_SIZE**2 // len(centroids), 1))
    )
    return np.vstack(
        [np.argpartition(scores, -k)[:, -k:].copy() for scores in chunk_scores]
    )


def _fit_centroids(distinct_df: DataFrame, index: CellIndex) -> np.ndarray:
    sample_size = min(index.cells * index.sample_per_cell, index.max_sample)
    sample = bounded_sample(
        distinct_df.select("vector"), F.col("vector"), sample_size
    ).toArrow()["vector"]
    if not len(sample):
        return np.ones((1, 1), np.float32)
    most_common_dim = pc.mode(pc.list_value_length(sample))[0]["mode"].as_py()
    unit_vectors = _normalize_vectors(sample.combine_chunks(), most_common_dim).astype(
        np.float32
    )
    return spherical_k_means(unit_vectors, index.cells, index.iterations)


def _assign_cells(
    distinct_df: DataFrame, centroids: np.ndarray, probes: int
) -> DataFrame:
    centroids_bc = distinct_df.sparkSession.sparkContext.broadcast(centroids)
    probes = min(probes, len(centroids))

    def assign_batch(vectors: pa.Array) -> Columns:
        unit_vectors = _normalize_vectors(vectors, centroids_bc.value.shape[1]).astype(
            np.float32
        )
        cells = _nearest_centroids(unit_vectors, centroids_bc.value, probes).ravel()
        return {
            "cells": pa.ListArray.from_arrays(
                np.arange(len(vectors) + 1) * probes, cells
            )
        }

    members_df = distinct_df.select("node", "copies", "vector")
    return checkpoint(
        with_arrow_columns(members_df, assign_batch, ["vector"], "cells array<int>")
    )


def _explode_block_pairs(assigned_df: DataFrame, block_rows: int) -> DataFrame:
    """Replicate each vector to every block pair (``low``, ``high``) that includes its block."""
    members_df = assigned_df.withColumns(
        {"cell": F.explode("cells"), "width": F.array_size("vector")}
    )
    rows_per_block = F.least(
        F.lit(block_rows), F.ceil(_BLOCK_COMPONENTS / F.col("width"))
    )
    cell_sizes_df = members_df.groupBy("cell", "width").count()
    block_counts_df = cell_sizes_df.select(
        "cell", "width", F.ceil(F.col("count") / rows_per_block).alias("blocks")
    )
    members_df = members_df.join(
        broadcast_if_small(block_counts_df), ["cell", "width"]
    ).withColumns(
        {
            "block": F.pmod(F.xxhash64("node"), "blocks"),
            "other": F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)),
        }
    )
    pair_columns = {
        "low": F.least("block", "other"),
        "high": F.greatest("block", "other"),
    }
    return members_df.withColumns(pair_columns).drop("blocks", "other")


def _compare_blocks(
    members: pa.Table,
    threshold: float,
    cell: int,
    dim: int,
    low_block: int,
    high_block: int,
) -> pa.Table:
    """Compare two blocks and return each linked node's local root and count of linked rows."""
    nodes, copies, blocks = (
        members[name].to_numpy() for name in ("node", "copies", "block")
    )
    vectors = pa.record_batch({"vector": members["vector"].combine_chunks()})
    unit_vectors = np.vstack(
        [_normalize_vectors(chunk["vector"], dim) for chunk in split_batch(vectors)]
    )
    cells = pc.list_flatten(members["cells"]).to_numpy().reshape(len(members), -1)
    left = np.flatnonzero(blocks == low_block)
    right = np.flatnonzero(blocks == high_block)
    n_links = np.zeros(len(members), np.int64)
    roots = np.arange(len(members))
    for left_idx, right_idx in product(
        _chunk_rows(left, _TILE_SIZE), _chunk_rows(right, _TILE_SIZE)
    ):
        if low_block == high_block and left_idx[0] > right_idx[0]:
            continue
        is_match = unit_vectors[left_idx] @ unit_vectors[right_idx].T >= threshold
        if left_idx[0] == right_idx[0]:
            is_match = np.triu(is_match, 1)
        if not is_match.any():
            continue
        for lower_cell in np.where(cells[left_idx] < cell, cells[left_idx], -1).T:
            for right_cell in cells[right_idx].T.copy():
                is_match &= lower_cell[:, None] != right_cell
        rows, columns = np.nonzero(is_match)
        src, dst = left_idx[rows], right_idx[columns]
        np.add.at(n_links, src, copies[dst])
        np.add.at(n_links, dst, copies[src])
        _union_sets(roots, src, dst)
    is_linked = n_links > 0
    return pa.table({"node": nodes, "root": nodes[roots], "n_links": n_links}).filter(
        is_linked
    )


def _union_sets(roots: np.ndarray, src: np.ndarray, dst: np.ndarray) -> None:
    """Union each pair's sets in place. Requires and preserves full path compression."""
    while (is_disjoint := roots[src] != roots[dst]).any():
        src = roots[src[is_disjoint]]
        dst = roots[dst[is_disjoint]]
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while ((grandparents := roots[roots]) != roots).any():
            roots[:] = grandparents
