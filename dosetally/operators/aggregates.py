"""Aggregations that use map-side partial aggregation to keep shuffles small for hot keys."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.functions.columns import ColumnOrName, all_not_null
from dosetally.functions.dates import month_start


@dataclass(frozen=True)
class FilteredAggregation:
    """A filter and aggregation definition shared by tables, delivered files and streams."""

    keep: Column
    keys: Sequence[ColumnOrName]
    measures: Sequence[Column]

    def of(self, df: DataFrame) -> DataFrame:
        """Apply the filter, group by the keys and compute the measures."""
        return df.filter(self.keep).groupBy(*self.keys).agg(*self.measures)


def sum_by(df: DataFrame, keys: Sequence[str], value_col: str) -> DataFrame:
    """Sum a column per key, preserving its name. Rows with a null key or value are excluded."""
    return (
        df.filter(all_not_null(*keys, value_col))
        .groupBy(*keys)
        .agg(F.sum(value_col).alias(value_col))
    )


def sum_by_month(
    df: DataFrame, keys: Sequence[str], date_col: str, value_col: str
) -> DataFrame:
    """Sum a column per key and ``month_start``, excluding rows with a null key, date or value."""
    valid_df = df.filter(all_not_null(*keys, date_col, value_col))
    return valid_df.groupBy(*keys, month_start(date_col)).agg(
        F.sum(value_col).alias(value_col)
    )


def count_by(
    df: DataFrame, keys: Sequence[ColumnOrName], output_col: str = "n_rows"
) -> DataFrame:
    """Count rows per key, including duplicates and null keys."""
    return df.groupBy(*keys).agg(F.count("*").alias(output_col))


def collect_sorted(
    df: DataFrame, keys: Sequence[str], value_col: str, output_col: str
) -> DataFrame:
    """Collect each key's values into an ascending array, preserving duplicates.

    Only distinct values and their counts are shuffled. Duplicates are expanded in the final
    step, when the output row is built.
    """
    counts_df = count_by(df, [*keys, value_col], "copies")
    value_count = F.struct(
        F.col(value_col).alias("value"), F.col("copies").cast("int").alias("copies")
    )
    value_counts = F.sort_array(F.collect_list(value_count))
    values = F.flatten(
        F.transform(value_counts, lambda x: F.array_repeat(x["value"], x["copies"]))
    )
    return counts_df.groupBy(*keys).agg(values.alias(output_col))
