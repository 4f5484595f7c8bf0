"""Exact quantiles of integer counts, computed from a histogram instead of individual rows.

The histogram stays small: the absolute values of ``k`` distinct integers sum to at least about
``k * k / 4``, so a group with a trillion doses has at most two million distinct values,
regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetally.operators.aggregates import count_by


def histogram(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Return one row per key and value. Group the result by key to apply the aggregates below.

    ``copies`` is the number of rows with that value, ``below`` the number with a smaller value,
    and ``group_size`` the total for the key.
    """
    cumulative_window = Window.partitionBy(*keys).orderBy(value_col)
    group_window = cumulative_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return count_by(df, [*keys, value_col], "copies").withColumns(
        {
            "below": F.sum("copies").over(cumulative_window) - F.col("copies"),
            "group_size": F.sum("copies").over(group_window),
        }
    )


def interpolated_quantile(value_col: str, p: float) -> Column:
    """Return the linearly interpolated value at zero-based position ``p * (n - 1)``."""
    position = (F.col("group_size") - 1) * p
    lower = F.max(F.when(F.col("below") <= F.floor(position), F.col(value_col))).cast(
        "double"
    )
    upper = F.max(F.when(F.col("below") <= F.ceil(position), F.col(value_col))).cast(
        "double"
    )
    return lower + (upper - lower) * F.max(position % 1)


def discrete_percentile(value_col: str, percent: int) -> Column:
    """Return the smallest value with at least the given percentage of rows at or below it."""
    return F.max(
        F.when(F.col("below") * 100 < F.col("group_size") * percent, F.col(value_col))
    )
