"""Row numbering, ranking and top-N without moving a whole table or group to a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetally.functions.columns import ColumnOrName, array_literal
from dosetally.operators.joins import broadcast_if_small, join_null_safe
from dosetally.session import get_shuffle_partitions
from dosetally.workspace import checkpoint

# monotonically_increasing_id stores the row's index within its partition in this many low bits.
_ROW_INDEX_BITS = 33

# Spark pads part-file numbers to five digits, so more files would not sort correctly by name.
_MAX_RANGE_PARTITIONS = 100_000


def top_n_by_score(
    df: DataFrame, score_col: str, tie_breakers: Sequence[ColumnOrName], n: int
) -> DataFrame:
    """Return the ``n`` rows with the highest non-null score, with ``row_no`` as the first column.

    A first scan of the score column finds the cutoff. Without it, if the table is stored in score
    order, every full row would be copied into the running top ``n``.
    """
    cutoff = (
        df.select(score_col)
        .orderBy(F.desc(score_col))
        .limit(n)
        .agg(F.min(score_col))
        .scalar()
    )
    order_by = [F.desc(score_col), *tie_breakers]
    top_df = df.filter(F.col(score_col) >= cutoff).orderBy(*order_by).limit(n)
    return top_df.select(
        F.row_number().over(Window.orderBy(*order_by)).alias("row_no"), "*"
    )


def top_per_group_by_score(
    df: DataFrame,
    keys: Sequence[str],
    score_col: str,
    tie_breakers: Sequence[ColumnOrName],
    k: int,
) -> DataFrame:
    """Apply ``top_per_group`` by non-null score, optimized for large tables with few groups.

    A cheap first pass finds each group's ``k`` highest distinct scores, so only rows with those
    scores are sorted instead of the whole table.
    """
    scores_df = df.select(*keys, score_col).distinct()
    top_scores_df = top_per_group(scores_df, keys, [F.desc(score_col)], k)
    cutoffs_df = broadcast_if_small(
        top_scores_df.groupBy(*keys).agg(F.min(score_col).alias("_bound"))
    )
    candidates_df = join_null_safe(df, cutoffs_df, keys).filter(
        F.col(score_col) >= F.col("_bound")
    )
    return top_per_group(
        candidates_df.drop("_bound"), keys, [F.desc(score_col), *tie_breakers], k
    )


def top_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return the first ``k`` rows per group, numbered by ``place``. Ties do not add extra rows.

    Spark applies the limit in every task before the shuffle, so a skewed group costs no more than
    any other. This holds up to ``spark.sql.optimizer.windowGroupLimitThreshold``, 1000 by default.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("place", row_number).filter(F.col("place") <= k)


def sort_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], salt: Column | None = None
) -> DataFrame:
    """Sort globally into balanced range partitions, even if a third of the rows share a sort key.

    ``salt`` breaks ties so that equal keys can span partitions. It must be deterministic across
    task retries, and defaults to the input partition ID.
    """
    keys = [*order_by, "_spread"]
    salted_df = df.withColumn(
        "_spread", F.spark_partition_id() if salt is None else salt
    )
    if get_shuffle_partitions(df.sparkSession) > _MAX_RANGE_PARTITIONS:
        partitioned_df = salted_df.repartitionByRange(_MAX_RANGE_PARTITIONS, *keys)
    else:
        partitioned_df = salted_df.repartitionByRange(*keys)
    return partitioned_df.drop("_spread").sortWithinPartitions(*order_by)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], salt: Column | None = None
) -> DataFrame:
    """Sort with ``sort_rows`` and prepend a consecutive ``row_no`` column starting at 1.

    Checkpointing fixes the partition boundaries. Each row number is then its position within its
    partition plus the sizes of all preceding partitions. Only those sizes are collected.
    """
    sorted_df = sort_rows(df, order_by, salt)
    indexed_df = checkpoint(
        sorted_df.withColumn("_id", F.monotonically_increasing_id())
    )
    partition_id = F.shiftright("_id", _ROW_INDEX_BITS).cast("int")
    row_index = F.col("_id").bitwiseAND(2**_ROW_INDEX_BITS - 1)

    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=1
    )
    row_number = F.get(array_literal(offsets, "bigint"), partition_id) + row_index
    return indexed_df.select(row_number.alias("row_no"), *df.columns)


def rank_with_ties(
    numbered_df: DataFrame, score_col: str, output_col: str
) -> DataFrame:
    """Rank rows already numbered in score order, using the minimum ``row_no`` of each score."""
    ranks_df = numbered_df.groupBy(score_col).agg(F.min("row_no").alias(output_col))
    return join_null_safe(numbered_df, broadcast_if_small(ranks_df), [score_col])
