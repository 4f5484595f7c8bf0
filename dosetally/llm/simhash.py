"""Near-duplicate detection with SimHash (Charikar, 2002) and meet-in-the-middle ball hashing.

Two fingerprints within Hamming distance ``2h`` share a variant within ``h`` bits of both, so each
emits its Hamming ball of radius ``h`` and the variant is the join key. An odd radius, ``2h + 1``,
requires one side to flip an extra bit. At least ``h + 1`` of the differing bits are set in the same
fingerprint, so the only extra variants needed are those that *clear* ``h + 1`` bits. For radius 3,
that gives 569 variants on average instead of 2,081.

Fingerprints are deduplicated first, which bounds the rows per variant regardless of how many exact
duplicates exist. Each is paired with one representative per variant instead of with all the others.
"""

from __future__ import annotations

from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dosetally.functions.columns import array_literal
from dosetally.llm.batches import Columns, with_arrow_columns
from dosetally.llm.groups import with_component_ids
from dosetally.llm.hashing import hash_spans
from dosetally.llm.words import Words
from dosetally.operators.joins import union_by_name
from dosetally.session import get_shuffle_partitions
from dosetally.workspace import checkpoint

# Above this radius, each fingerprint's Hamming ball has more than 40,000 variants.
MAX_DISTANCE = 5

_BITS_OF_BYTE = (np.arange(256)[:, None] >> np.arange(8) & 1).astype(np.float64)


def with_fingerprints(
    docs: DataFrame, shingle_words: int = 3, text_column: str = "text"
) -> DataFrame:
    """Add a ``fingerprint`` long column: the bitwise majority of the shingles' XXH64 hashes.

    ASCII letters are lowercased, words are joined by one space, and repeated shingles count each
    time. Ties give a 0 bit, a text shorter than a shingle is treated as one shingle, and a null or
    blank text has fingerprint 0.
    """
    compute = partial(_compute_fingerprints, shingle_words=shingle_words)
    return with_arrow_columns(docs, compute, [text_column], "fingerprint long")


def group_by_simhash(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each row's id, ``fingerprint`` and ``component_id`` (its component's smallest id).

    Texts are hashed without truncation and connected if their fingerprints are within Hamming
    distance ``max_distance``. Null and blank texts match like any others, and duplicate input rows
    produce duplicate output rows. Rows with a null id still connect others, but ``component_id`` is
    null only if the component has no other ids. Other columns are ignored, and empty input gives
    empty output.
    """
    texts = docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
    fingerprints = checkpoint(with_fingerprints(texts, shingle_words).drop("text"))
    nodes = checkpoint(
        fingerprints.groupBy("fingerprint").agg(F.min("id").alias("first_id"))
    )
    edges = link_similar_fingerprints(nodes, max_distance)
    components = with_component_ids(
        nodes.withColumnRenamed("fingerprint", "node"), edges
    )
    return fingerprints.join(components, F.col("fingerprint") == F.col("node")).select(
        F.col("id").alias(id_column), "fingerprint", "component_id"
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 3,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Keep exactly one row per ``group_by_simhash`` component: the one with the smallest id.

    Null ids sort last, and ties are broken by text hash. The output has exactly the input columns,
    regardless of their names. Empty input gives empty output.
    """
    doc_id = F.col(id_column)
    rank = F.struct(
        doc_id.isNull().alias("last"),
        doc_id.alias("id"),
        F.xxhash64(text_column).alias("text"),
    )
    ranked = docs.select(rank.alias("rank"), F.struct("*").alias("row"))
    texts = ranked.select("rank", F.col("row")[text_column].alias("text"))
    groups = group_by_simhash(texts, shingle_words, max_distance, "rank")
    representatives = groups.filter(F.col("rank") == F.col("component_id"))
    return (
        ranked.join(representatives, "rank", "semi")
        .dropDuplicates(["rank"])
        .select("row.*")
    )


def link_similar_fingerprints(
    fingerprints: DataFrame, max_distance: int, shares: int = 2
) -> DataFrame:
    """Return enough verified edges to connect all distinct fingerprints within ``max_distance``.

    Variants are split into ``shares`` hash buckets, shuffled one at a time to limit peak disk usage.
    """
    if not 0 <= max_distance <= MAX_DISTANCE:
        raise ValueError(f"the distance must lie between 0 and {MAX_DISTANCE} bits")
    pairs = union_by_name(
        checkpoint(
            find_candidate_pairs(fingerprints, max_distance, share, shares),
            free_shuffles=True,
        )
        for share in range(shares)
    )
    distance = F.bit_count(F.col("one").bitwiseXOR(F.col("other")))
    return pairs.distinct().filter(distance <= max_distance)


def find_candidate_pairs(
    fingerprints: DataFrame, radius: int, share: int, shares: int
) -> DataFrame:
    """Return pairs of distinct fingerprints that collide on a variant in hash bucket ``share``.

    A fingerprint that emits a variant is within ``radius`` of any fingerprint whose inner Hamming
    ball contains that variant, so it is paired only with the smallest of those, the ``hub``.
    """
    inner_radius, extra_bit = divmod(radius, 2)
    fingerprint = F.col("fingerprint")
    hub = F.col("hub")
    mask = F.col("mask")
    in_bucket = F.pmod(F.xxhash64(fingerprint.bitwiseXOR(mask)), F.lit(shares)) == share
    # Each row explodes into hundreds below, so input size is a poor guide to the partition count.
    num_partitions = get_shuffle_partitions(fingerprints.sparkSession)
    partitioned = fingerprints.select(fingerprint).repartition(
        num_partitions, fingerprint
    )
    hubs = (
        partitioned.withColumn("mask", F.explode(_bit_masks(inner_radius)))
        .filter(in_bucket)
        .groupBy(fingerprint.bitwiseXOR(mask).alias("variant"))
        .agg(F.min(fingerprint).alias("hub"))
    )

    masks = _bit_masks(inner_radius + extra_bit)
    is_needed = (F.bit_count(mask) <= inner_radius) | (
        fingerprint.bitwiseAND(mask) == mask
    )
    variants = partitioned.select(
        fingerprint, F.posexplode(masks).alias("mask_no", "mask")
    )
    variants = variants.filter(is_needed & in_bucket)
    # Shuffle the fingerprint and mask index, which compress far better than the variant itself.
    variant = fingerprint.bitwiseXOR(F.get(masks, "mask_no"))
    # Force a sort-merge join: Spark's size estimates ignore the explode and would pick a broadcast.
    collisions = variants.join(
        hubs.hint("merge"), (variant == F.col("variant")) & (fingerprint != hub)
    )
    return collisions.select(
        F.least(fingerprint, hub).alias("one"),
        F.greatest(fingerprint, hub).alias("other"),
    ).distinct()


def _bit_masks(max_bits: int) -> Column:
    """Return an array literal of every long with at most ``max_bits`` bits set."""
    bits = [1 << bit for bit in range(63)] + [-(1 << 63)]
    masks = [
        sum(subset)
        for count in range(max_bits + 1)
        for subset in combinations(bits, count)
    ]
    return array_literal(masks, "long")


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> Columns:
    words = Words.of(pc.ascii_lower(texts)).single_spaced()
    first_word = np.flatnonzero(
        words.window_starts(shingle_words) | (words.positions == 0)
    )
    doc_indices = words.owners[first_word]
    last_word = (
        np.minimum(first_word + shingle_words, words.bounds[doc_indices + 1]) - 1
    )
    hashes = hash_spans(words.data, words.starts[first_word], words.ends[last_word])

    # A 256-bin histogram per text and hash byte takes 8 passes, versus 64 for counting bits.
    bin_offsets = doc_indices * 256
    num_bins = len(texts) * 256
    bit_counts = [
        np.bincount(bin_offsets + byte, minlength=num_bins).reshape(-1, 256)
        @ _BITS_OF_BYTE
        for byte in hashes.astype("<u8", copy=False).view(np.uint8).reshape(-1, 8).T
    ]
    majority = (
        2 * np.hstack(bit_counts)
        > np.bincount(doc_indices, minlength=len(texts))[:, None]
    )
    return {
        "fingerprint": np.packbits(majority, axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    }
