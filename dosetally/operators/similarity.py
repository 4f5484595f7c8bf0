"""Edit-distance matching using equi-joins on unchanged substrings.

An edit inserts, deletes or substitutes one code point. Both algorithms are exact, use the full
text, and avoid an all-pairs comparison.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dosetally.operators.joins import broadcast_if_small

_MIN_BLOCK_LENGTH = 12
_DIGEST_LENGTH = 64


def fuzzy_join(
    probes_df: DataFrame, targets_df: DataFrame, text_col: str, max_edits: int
) -> DataFrame:
    """Join each probe to every target within ``max_edits``, adding the Levenshtein ``distance``.

    Both inputs contain ``text_col``, which is dropped from the result. Their other columns must
    have different names and identify a row. Each target is split into ``max_edits + 1`` segments.
    At least one must appear unchanged in a matching probe, shifted by at most ``max_edits``
    positions, so only those candidate pairs are compared.
    """
    segment_no = F.explode(F.sequence(F.lit(0), F.lit(max_edits)))
    offsets = F.explode(F.sequence(F.lit(-max_edits), F.lit(max_edits)))

    def extract_segment(source_col: str, shift: Column) -> Column:
        start, end = (
            F.floor(F.col("_length") * (F.col("_segment_no") + i) / (max_edits + 1))
            for i in (0, 1)
        )
        return F.substring(
            source_col, (start + shift + 1).cast("int"), (end - start).cast("int")
        )

    target_segments_df = (
        targets_df.withColumnRenamed(text_col, "_target")
        .withColumns({"_length": F.length("_target"), "_segment_no": segment_no})
        .withColumn("_segment", extract_segment("_target", F.lit(0)))
    )
    probe_segments_df = (
        probes_df.withColumn("_growth", offsets)
        .withColumn("_length", F.length(text_col) + F.col("_growth"))
        .join(target_segments_df.select("_length"), "_length", "left_semi")
        .withColumn("_segment_no", segment_no)
        .withColumn("_shift", offsets)
        .withColumn("_segment", extract_segment(text_col, F.col("_shift")))
    )
    id_cols = [
        name for name in probes_df.columns + targets_df.columns if name != text_col
    ]
    return (
        probe_segments_df.join(
            target_segments_df, ["_length", "_segment_no", "_segment"]
        )
        .select(
            *id_cols, F.levenshtein(text_col, "_target", max_edits).alias("distance")
        )
        .filter(F.col("distance") >= 0)
        .distinct()
    )


def link_within_one_edit(
    df: DataFrame, scope_col: str, node_col: str, text_col: str
) -> DataFrame:
    """Build edges connecting exactly those distinct texts in a scope reachable by single edits.

    Texts one edit apart share a pattern with one wildcard matching zero or one code points, such
    as ``c_t`` for cat, cut and ct. Each text is linked only to the minimum node of its pattern,
    and the number of texts per pattern is bounded by the alphabet size.

    Generating every pattern would be quadratic in text length, so the wildcard is first narrowed
    to a block. Only blocks whose surrounding context is shared with another text are expanded.
    """
    blocks_df = _split_into_blocks(df.select(scope_col, node_col, text_col), text_col)
    context_cols = [scope_col, "_size", "_start", "_around"]
    # Counting hashes keeps the shuffled rows small. A collision only expands a block unnecessarily.
    blocks_df = blocks_df.withColumn("_context", F.xxhash64(*context_cols))
    shared_contexts_df = (
        blocks_df.groupBy("_context").count().filter(F.col("count") > 1).drop("count")
    )

    wildcard_pos = F.col("_gap")
    block_text = F.col("_inside")
    remainder = F.concat(
        F.left(block_text, wildcard_pos),
        F.substr(block_text, wildcard_pos + F.col("_filled") + 1),
    )
    patterns_df = (
        blocks_df.join(broadcast_if_small(shared_contexts_df), "_context", "left_semi")
        .withColumn(
            "_gap",
            F.explode(F.sequence(F.lit(0), F.length(block_text) - F.col("_filled"))),
        )
        .withColumn("_rest", remainder)
    )
    min_node = F.min(node_col).over(Window.partitionBy(*context_cols, "_gap", "_rest"))
    return patterns_df.select(node_col, min_node.alias("linked")).filter(
        F.col(node_col) != F.col("linked")
    )


def _split_into_blocks(df: DataFrame, text_col: str) -> DataFrame:
    """Split each text into blocks of about ``sqrt(size)`` for both pattern sizes it can match.

    ``_filled`` is the number of code points the wildcard matches (0 or 1). ``_inside`` is the text
    within the block and ``_around`` is the surrounding context, hashed with SHA-256 if it is long.
    """
    size, start = F.col("_size"), F.col("_start")
    block_length = F.greatest(F.lit(_MIN_BLOCK_LENGTH), F.sqrt(size).cast("int"))
    suffix_length = F.greatest(size - start - block_length, F.lit(0))
    context = F.concat(F.left(text_col, start), F.right(text_col, suffix_length))
    is_long = start + suffix_length > _DIGEST_LENGTH
    return (
        df.withColumn("_filled", F.explode(F.array(F.lit(0), F.lit(1))))
        .withColumn("_size", F.length(text_col) + 1 - F.col("_filled"))
        .filter(size > 0)
        .withColumn("_start", F.explode(F.sequence(F.lit(0), size - 1, block_length)))
        .withColumn(
            "_inside",
            F.substr(text_col, start + 1, F.length(text_col) - start - suffix_length),
        )
        .withColumn("_around", F.when(is_long, F.sha2(context, 256)).otherwise(context))
        .drop(text_col)
    )
