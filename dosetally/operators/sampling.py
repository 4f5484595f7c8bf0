"""Deterministic stratified sampling with a fixed sample size per group.

Each group is sampled systematically: rows are ordered by a hash of their values and selected at
regular intervals from a random start. To avoid a full sort, rows are counted per hash range and
only ranges containing a draw are revisited. Duplicate rows are also counted, never collected.

A bucket is either a hash range or a distinct row with its duplicates. It is described by ``count``,
``_before`` (the number of preceding rows in the group) and ``_group_size``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetally.operators.joins import broadcast_if_small, join_null_safe

_HASH_BITS = 64
_BITS_PER_PASS = 12


def sample_per_group(
    df: DataFrame, key: str, size: int, seed: int = 0, rows_per_task: int = 1_000_000
) -> DataFrame:
    """Sample up to ``size`` rows per group with equal probability and without replacement.

    Adds a one-based ``draw_no`` and ``weight``, the number of rows each sampled row represents.
    Null keys form their own group. The sample is independent of row order and file layout.
    Hash ranges are subdivided, at the cost of one scan per pass, until they contain about
    ``rows_per_task`` distinct rows.
    """
    hash_inputs = [
        expr for name in df.columns for expr in (F.col(name), F.isnull(name))
    ]
    hashed_df = df.withColumn("_hash", F.xxhash64(F.lit(seed), *hash_inputs))
    draws = _DrawPositions(key, size, seed)
    prefix_bits = _BITS_PER_PASS

    initial_cols = {
        "_group_size": F.sum("count").over(Window.partitionBy(key)),
        "_before": F.lit(0),
    }
    ranges_df = (
        hashed_df.groupBy(key, _stretch(prefix_bits)).count().withColumns(initial_cols)
    )
    selected_ranges_df = broadcast_if_small(draws.among(ranges_df, ["_stretch"]))

    max_group_size = selected_ranges_df.agg(F.max("_group_size")).first()[0] or 0
    while max_group_size >> prefix_bits > rows_per_task:
        candidates_df = _filter_to_hash_ranges(
            hashed_df, selected_ranges_df, key, prefix_bits
        )
        prefix_bits += _BITS_PER_PASS
        ranges_df = candidates_df.groupBy(
            key, "_group_size", "_before", _stretch(prefix_bits)
        ).count()
        selected_ranges_df = broadcast_if_small(draws.among(ranges_df, ["_stretch"]))

    candidates_df = _filter_to_hash_ranges(
        hashed_df, selected_ranges_df, key, prefix_bits
    )
    sampled_df = draws.among(
        candidates_df.groupBy(candidates_df.columns).count(), ["_hash", *df.columns]
    )
    draw_no = F.explode(F.sequence(draws.first, draws.last))
    return sampled_df.select(
        *df.columns, draw_no.alias("draw_no"), draws.weight.alias("weight")
    )


class _DrawPositions:
    """Sample positions in a group. ``first`` and ``last`` bound the draw numbers in a bucket."""

    def __init__(self, key: str, size: int, seed: int) -> None:
        group_size = F.col("_group_size")
        n_draws = F.least(group_size, F.lit(size))
        start = F.pmod(F.xxhash64(F.lit(seed), key), group_size)

        def count_draws(n_rows: Column) -> Column:
            return F.call_function("div", n_rows * n_draws + start, group_size).cast(
                "int"
            )

        self._key = key
        self.first = count_draws(F.col("_before")) + 1
        self.last = count_draws(F.col("_before") + F.col("count"))
        self.weight = group_size / n_draws

    def among(self, buckets_df: DataFrame, order_by: list[str]) -> DataFrame:
        """Compute bucket offsets from their parent's ``_before`` and keep buckets with a draw."""
        parent_window = Window.partitionBy(self._key, "_before").orderBy(*order_by)
        offset_in_parent = F.sum("count").over(parent_window) - F.col("count")
        offsets_df = buckets_df.withColumn(
            "_before", F.col("_before") + offset_in_parent
        )
        return offsets_df.filter(self.first <= self.last)


def _stretch(prefix_bits: int) -> Column:
    return F.shiftright("_hash", _HASH_BITS - prefix_bits).alias("_stretch")


def _filter_to_hash_ranges(
    hashed_df: DataFrame, ranges_df: DataFrame, key: str, prefix_bits: int
) -> DataFrame:
    bucketed_df = hashed_df.select("*", _stretch(prefix_bits))
    return join_null_safe(bucketed_df, ranges_df.drop("count"), [key, "_stretch"]).drop(
        "_stretch"
    )
