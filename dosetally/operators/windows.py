"""Linear-time range window sums that distribute hot keys across tasks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from dosetally.operators.joins import broadcast_if_small

# Row count at which a key is worth splitting across multiple tasks.
HOT_KEY_THRESHOLD = 1_000_000

_NUM_SLICES = 1440
_SAMPLES_PER_HOT_KEY = 100


def crowded_keys(
    df: DataFrame, keys: Sequence[str], crowd: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Detect hot keys with roughly ``crowd`` or more rows.

    The result is estimated from a sample, so use it only to distribute work.
    """
    fraction = min(_SAMPLES_PER_HOT_KEY / crowd, 1.0)
    counts_df = df.select(*keys).sample(fraction, seed=0).groupBy(*keys).count()
    return broadcast_if_small(
        counts_df.filter(F.col("count") >= crowd * fraction).drop("count")
    )


def with_range_window_sums(
    df: DataFrame,
    keys: Sequence[str],
    position: str,
    reach: int,
    sums: Mapping[str, str],
    crowded: DataFrame,
) -> DataFrame:
    """Add per-key sums, given as ``{output: input}`` columns, within ``reach`` of ``position``.

    Hot keys in ``crowded`` are split into slices by ``position`` modulo ``reach``, so both ends of
    a row's window frame fall in its own slice. Other slices contribute only whole blocks, whose
    totals come from a small pre-aggregated table. The result does not depend on which keys are hot.
    """
    if crowded.isEmpty():
        window = Window.partitionBy(*keys).orderBy(position)
        return df.withColumns(
            {
                name: _around(value_col, window, reach)
                for name, value_col in sums.items()
            }
        )

    remainder = F.pmod(position, F.lit(reach))
    quotient = F.call_function("div", F.col(position) - remainder, F.lit(reach))
    bucketed_df = df.withColumn(
        "_block", quotient * _NUM_SLICES + F.floor(remainder * _NUM_SLICES / reach)
    )

    block_window = Window.partitionBy(*keys).orderBy("_block")
    other_block_sums_df = (
        bucketed_df.join(crowded, list(keys), "left_semi")
        .groupBy(*keys, "_block")
        .agg(*(F.sum(value_col).alias(name) for name, value_col in sums.items()))
        .withColumns(
            {
                name: _around(name, block_window, _NUM_SLICES - 1) - F.zeroifnull(name)
                for name in sums
            }
        )
        .withColumn("_slice", F.pmod("_block", F.lit(_NUM_SLICES)))
    )
    slice_window = Window.partitionBy(*keys, "_slice").orderBy(position)
    totals = {
        name: F.zeroifnull(name) + _around(value_col, slice_window, reach)
        for name, value_col in sums.items()
    }
    sliced_df = bucketed_df.join(
        broadcast_if_small(other_block_sums_df), [*keys, "_block"], "left"
    )
    return sliced_df.withColumns(totals).select(*df.columns, *sums)


def _around(value_col: str, window: WindowSpec, reach: int) -> Column:
    """Compute a sliding sum as the difference of two running sums.

    Spark would otherwise re-aggregate the sliding frame for every row.
    """
    sum_to_end, sum_before_start = (
        F.coalesce(
            F.sum(value_col).over(window.rangeBetween(Window.unboundedPreceding, end)),
            F.lit(0),
        )
        for end in (reach, -reach - 1)
    )
    return sum_to_end - sum_before_start
