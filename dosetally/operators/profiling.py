"""Exact column statistics for any table with a flat schema."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dosetally.functions.columns import sum_or_zero
from dosetally.operators.joins import union_by_name


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its row, null and distinct counts, and min and max as strings.

    Each column's values are counted in a separate scan, which amounts to one full read of a
    columnar table. The counts are then unioned, with one value column per data type. Multiple
    ``count distinct`` expressions in one aggregation would instead copy each row once per column.
    """
    data_types = list(dict.fromkeys(field.dataType for field in df.schema))
    value_cols = [f"value_{i}" for i in range(len(data_types))]
    count_dfs = [
        df.groupBy(
            F.col(field.name).alias(value_cols[data_types.index(field.dataType)])
        )
        .count()
        .withColumn("column_name", F.lit(field.name))
        for field in df.schema
    ]
    # Add a zero count per column so that every column is reported even if the table is empty.
    zero_counts_df = df.sparkSession.range(1, numPartitions=1).select(
        F.explode(F.lit(df.columns)).alias("column_name"), F.lit(0).alias("count")
    )
    is_null = F.isnull(F.coalesce(*(F.col(name).cast("string") for name in value_cols)))
    return (
        union_by_name([*count_dfs, zero_counts_df])
        .groupBy("column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            sum_or_zero(F.when(is_null, F.col("count"))).alias("n_null"),
            F.count_if(~is_null).alias("n_distinct"),
            F.coalesce(*(F.min(name).cast("string") for name in value_cols)).alias(
                "min_text"
            ),
            F.coalesce(*(F.max(name).cast("string") for name in value_cols)).alias(
                "max_text"
            ),
        )
    )
