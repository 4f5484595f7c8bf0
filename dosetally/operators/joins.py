"""Join and union helpers. This is the only module that applies broadcast hints."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from dosetally.workspace import checkpoint

BROADCAST_THRESHOLD_BYTES = 64 * 2**20


def broadcast_if_small(
    df: DataFrame, limit: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Checkpoint a flat DataFrame and add a broadcast hint if it fits in ``limit`` bytes.

    Spark can only estimate the size of an aggregate, and by the time AQE has runtime statistics
    the large side has already been shuffled. Above the limit, a sort-merge join is used so that
    AQE can split skewed partitions.
    """
    string_bytes = [
        F.coalesce(F.octet_length(field.name), F.lit(0))
        for field in df.schema
        if isinstance(field.dataType, StringType)
    ]
    fixed_bytes = 8 + 8 * len(df.columns)
    row_bytes = sum(string_bytes, F.lit(fixed_bytes).cast("long"))
    df = checkpoint(df)
    # One task is enough, because the scan stops at a row count guaranteed to exceed the limit.
    limited_df = df.coalesce(1).limit(limit // fixed_bytes + 1)
    size_bytes = limited_df.agg(F.sum(row_bytes)).first()[0] or 0
    return F.broadcast(df) if size_bytes <= limit else df.hint("merge")


def join_null_safe(
    left_df: DataFrame, right_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Perform a null-safe equi-join, keeping only the left side's join keys."""
    key_aliases = {key: f"_right_{key}" for key in keys}
    conditions = [
        F.col(key).eqNullSafe(F.col(alias)) for key, alias in key_aliases.items()
    ]
    return left_df.join(right_df.withColumnsRenamed(key_aliases), conditions, how).drop(
        *key_aliases.values()
    )


def rework_keys(
    rows: DataFrame,
    changes: DataFrame,
    keys: Sequence[str],
    combine: Callable[[DataFrame, DataFrame], DataFrame],
) -> DataFrame:
    """Replace rows whose key appears in ``changes`` with ``combine(matched rows, changes)``.

    If the changed keys are small enough to broadcast, the remaining rows are not shuffled.
    """
    changed_keys_df = broadcast_if_small(changes.select(*keys).distinct())
    merged_df = combine(rows.join(changed_keys_df, list(keys), "left_semi"), changes)
    return rows.join(changed_keys_df, list(keys), "left_anti").unionByName(merged_df)


def join_lookup(rows: DataFrame, lookup_df: DataFrame, join_key: str) -> DataFrame:
    """Left-join a lookup table and append its non-key columns. Unmatched rows get nulls.

    Spark broadcasts the lookup if its files are small enough, and shuffles otherwise.
    """
    lookup_cols = [name for name in lookup_df.columns if name != join_key]
    return rows.join(lookup_df, join_key, "left").select(*rows.columns, *lookup_cols)


def replace_values(
    rows: DataFrame, column: str, replacements_df: DataFrame
) -> DataFrame:
    """Replace values non-recursively using an (old, new) mapping table with unique old values."""
    mapping_df = replacements_df.toDF(column, "_new")
    replaced_df = rows.join(mapping_df, column, "left").withColumn(
        column, F.coalesce("_new", column)
    )
    return replaced_df.select(rows.columns)


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
