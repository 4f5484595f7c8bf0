"""Interleave sources at target weights using proportionate-fair (Pfair) scheduling.

Each source is shuffled and split into blocks. Block ``j`` of a source with weight ``w`` is released
at slot ``floor(j / w)`` and due before slot ``ceil((j + 1) / w)``. Assigning every slot to the
released block with the earliest deadline meets all deadlines, so after any number of slots each
source is less than one block from its share (Baruah et al., "Proportionate Progress", 1996).

With integer weights the schedule repeats every ``sum(weights)`` slots. Only one period is
precomputed; each row's slot is then derived with a join and arithmetic. A period can be as long as
the corpus, so it is split into chunks that are scheduled in parallel. The combined result is
identical to that of a single sequential pass.
"""

from __future__ import annotations

import heapq
import math
from bisect import bisect_left
from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dosetally.llm.batches import map_arrow_partitions, spare_name, with_lookup_columns
from dosetally.operators.joins import broadcast_if_small
from dosetally.session import get_shuffle_partitions

# Every scheduling task holds all source weights in memory. Exceeding this limit raises an error.
MAX_SOURCES = 2**16
# Minimum slots per scheduling chunk. Affects only parallelism, never the resulting schedule.
STRETCH_SLOTS = 2**16

BLOCK_SIZE = 8


def mix_sources(
    docs: DataFrame,
    weights: Mapping[str | None, int],
    block_size: int = BLOCK_SIZE,
    size_column: str | None = None,
    seed: int = 0,
    id_column: str = "doc_id",
    source_column: str = "source",
) -> DataFrame:
    """Assign each row a position in a stream that interleaves sources in proportion to weight.

    Adds ``target_weight`` (the source's share), ``block`` (within the source), ``release_slot``,
    ``deadline_slot``, ``slot`` and the sort key ``mix_position``. A block holds ``block_size``
    rows, or the rows that start within that many units of ``size_column``, such as tokens. Only a
    source's last block can be partial. Rows are never reused, so the stream ends when the scheduled
    source has no blocks left. Remaining rows and rows with no weight get a null slot and position.

    Null is treated as a regular source, and the weight of an empty source is redistributed. Sizes
    that are null or below 1 count as 1. Rows with the same id, including null, are adjacent in
    unspecified order. Deadline ties are broken by ascending source name. Texts are not read. Other
    columns are preserved unless an output column overwrites them. Empty input produces empty output.
    """
    if block_size < 1 or any(
        weight < 0 or weight != int(weight) for weight in weights.values()
    ):
        raise ValueError(
            "blocks need a positive size, and weights must be whole and not negative"
        )
    source = F.col(source_column).cast("string")
    size = _size(size_column)
    block_counts = _blocks_per_source(docs, source, size, block_size)
    names = sorted(
        (name for name in block_counts if weights.get(name)),
        key=lambda n: (n is None, n),
    )
    reduced_weights = _reduce_weights([int(weights[name]) for name in names])
    blocks = [block_counts[name] for name in names]
    period = sum(reduced_weights)
    if any(
        (n // weight + 1) * period >= 2**63
        for n, weight in zip(blocks, reduced_weights)
    ):
        raise ValueError("under these weights the deadlines do not fit in 64 bits")

    spark = docs.sparkSession
    sources = pa.table(
        {
            "source": pa.array(names, pa.string()),
            "number": pa.array(range(len(names)), pa.int64()),
            "weight": pa.array(reduced_weights, pa.int64()),
            "blocks": pa.array(blocks, pa.int64()),
        }
    )
    sources = spark.createDataFrame(sources)
    # Blocks are never reused, so the total block count bounds the number of slots.
    schedule = broadcast_if_small(
        _build_schedule(spark, reduced_weights, min(period, sum(blocks)))
    )
    unfilled_slots = schedule.join(sources, "number").filter("turn = blocks % weight")
    first_unfilled = F.min(
        _integer_divide(F.col("blocks"), F.col("weight")) * period + F.col("slot")
    )
    end_slot = unfilled_slots.agg(F.least(first_unfilled, F.lit(sum(blocks)))).first()[
        0
    ]

    offset_col, source_id_col, weight_col, period_slot_col = map(
        spare_name, ["offset", "owner", "share", "own_slot"]
    )
    source_weights = sources.drop("blocks").toDF("source", source_id_col, weight_col)
    weight = F.col(weight_col)
    block = _integer_divide(F.col(offset_col), F.lit(block_size))
    rows = _with_offsets(
        docs, offset_col, source, size, F.xxhash64(F.lit(seed), id_column)
    )
    rows = with_lookup_columns(rows, [source], F.broadcast(source_weights))
    join_keys = [F.col(source_id_col), block % weight]
    rows = with_lookup_columns(
        rows, join_keys, schedule.withColumnRenamed("slot", period_slot_col)
    )
    slot = _integer_divide(block, weight) * period + F.col(period_slot_col)
    slot = F.when(slot < end_slot, slot)
    # Both factors grow with the corpus, so use a decimal to avoid 64-bit overflow.
    scaled_block = block.cast("decimal(19, 0)") * period
    return rows.withColumns(
        {
            "target_weight": F.coalesce(weight / max(period, 1), F.lit(0.0)),
            "block": block,
            "release_slot": _integer_divide(scaled_block, weight),
            "deadline_slot": _integer_divide(
                scaled_block + period + weight - 1, weight
            ),
            "slot": slot,
            "mix_position": slot * block_size + F.col(offset_col) % block_size,
        }
    ).drop(offset_col, source_id_col, weight_col, period_slot_col)


def balanced_weights(
    docs: DataFrame,
    keep: float = 0.8,
    block_size: int = BLOCK_SIZE,
    size_column: str | None = None,
    source_column: str = "source",
) -> dict[str | None, int]:
    """Return the most uniform weights that still retain the fraction ``keep`` of the corpus.

    Small sources are used in full and the largest share a common cap, as in Chung et al., "UniMax",
    2023. This stops a tiny source from ending the mix early. Each weight is an exact block count.
    """
    source = F.col(source_column).cast("string")
    block_counts = _blocks_per_source(docs, source, _size(size_column), block_size)
    if not block_counts:
        return {}

    def count_retained(cap: int) -> int:
        return sum(min(blocks, cap) for blocks in block_counts.values())

    min_blocks = min(block_counts.values())
    max_blocks = max(block_counts.values())
    cap = bisect_left(
        range(max_blocks),
        keep * count_retained(max_blocks),
        lo=min_blocks,
        key=count_retained,
    )
    return {name: min(blocks, cap) for name, blocks in block_counts.items()}


def pfair_period(
    weights: Sequence[int], chunk: range | None = None, lag_flags: bytes | None = None
) -> list[list[int]]:
    """Return the slots assigned to each positive-weight source in one period, or a chunk of it.

    ``lag_flags`` marks the sources that enter the chunk with an earlier block still pending.
    """
    weights = _reduce_weights(weights)
    period = sum(weights)
    chunk = range(period) if chunk is None else chunk
    blocks = _next_blocks(weights, chunk.start, lag_flags)
    slots_by_source: list[list[int]] = [[] for _ in weights]
    waiting = sorted(
        (n * period // weights[source], source) for source, n in enumerate(blocks)
    )
    released: list[tuple[int, int]] = []
    for slot in chunk:
        while waiting and waiting[0][0] <= slot:
            _, source = heapq.heappop(waiting)
            deadline = -(-(blocks[source] + 1) * period // weights[source])
            heapq.heappush(released, (deadline, source))
        if released:
            _, source = heapq.heappop(released)
            slots_by_source[source].append(slot)
            blocks[source] += 1
            heapq.heappush(
                waiting, (blocks[source] * period // weights[source], source)
            )
    return slots_by_source


def _build_schedule(
    spark: SparkSession, weights: Sequence[int], slots: int
) -> DataFrame:
    """Map a period's first slots to a source index (``number``) and its block index (``turn``).

    The first pass schedules each chunk assuming no source lags at its start. The pending blocks
    then determine each chunk's actual lag flags, which a second pass uses to assign final slots.
    """
    # Propagating lag costs O(sources * chunks). This chunk size bounds it to one task's workload.
    chunk_size = max(STRETCH_SLOTS, math.isqrt(slots * len(weights)))
    chunks = [
        range(start, min(start + chunk_size, slots))
        for start in range(0, slots, chunk_size)
    ]
    lag_flags = [bytes(len(weights))]

    def compute_baseline(index: int) -> dict[str, list]:
        return {
            "index": [index],
            "left_over": [_baseline_lag_flags(weights, chunks[index])],
        }

    def schedule_chunk(index: int) -> dict[str, list]:
        start_blocks = _next_blocks(weights, chunks[index].start, lag_flags[index])
        slots_by_source = pfair_period(weights, chunks[index], lag_flags[index])
        return {
            "number": [
                source
                for source, assigned in enumerate(slots_by_source)
                for _ in assigned
            ],
            "turn": [
                start + n
                for start, assigned in zip(start_blocks, slots_by_source)
                for n in range(len(assigned))
            ],
            "slot": [slot for assigned in slots_by_source for slot in assigned],
        }

    if len(chunks) > 1:
        baselines = _flat_map_range(
            spark, len(chunks) - 1, compute_baseline, "index long, left_over binary"
        )
        for index, left_over in sorted(baselines.collect()):
            lag_flags.append(
                _propagate_lag_flags(
                    weights, chunks[index], lag_flags[index], left_over
                )
            )
    return _flat_map_range(
        spark, len(chunks), schedule_chunk, "number long, turn long, slot long"
    )


def _baseline_lag_flags(weights: Sequence[int], chunk: range) -> bytes:
    """Flag the sources that lag at the end of a chunk, assuming none lags at its start."""
    start_blocks = _next_blocks(weights, chunk.start)
    end_blocks = _next_blocks(weights, chunk.stop)
    slots_by_source = pfair_period(weights, chunk)
    return bytes(
        end - start - len(assigned)
        for start, end, assigned in zip(start_blocks, end_blocks, slots_by_source)
    )


def _propagate_lag_flags(
    weights: Sequence[int], chunk: range, lag_flags: bytes, left_over: bytes
) -> bytes:
    """Compute the lag flags at the end of a chunk from those at its start.

    A carried-over block takes the slot of the first lower-priority block, which displaces another
    in turn. Blocks pending in the baseline (``left_over``) therefore stay pending, along with the
    lowest-priority other blocks. All deadlines are met, so only a source's latest block can lag.
    """
    period = sum(weights)
    start_blocks = _next_blocks(weights, chunk.start)
    end_blocks = _next_blocks(weights, chunk.stop)
    candidates = [
        (-(-end_blocks[source] * period // weight), source)
        for source, weight in enumerate(weights)
        if (lag_flags[source] or end_blocks[source] > start_blocks[source])
        and not left_over[source]
    ]
    flags = bytearray(left_over)
    for _, source in heapq.nlargest(
        sum(end_blocks) - chunk.stop - sum(left_over), candidates
    ):
        flags[source] = 1
    return bytes(flags)


def _next_blocks(
    weights: Sequence[int], slot: int, lag_flags: bytes | None = None
) -> list[int]:
    """Return each source's first block released from ``slot`` on, or the previous one if it lags."""
    period, lag_flags = sum(weights), lag_flags or bytes(len(weights))
    return [
        -(-slot * weight // period) - lag for weight, lag in zip(weights, lag_flags)
    ]


def _flat_map_range(
    spark: SparkSession,
    count: int,
    compute: Callable[[int], dict[str, list]],
    schema: str,
) -> DataFrame:
    """Apply ``compute`` to each index in ``range(count)`` and return the combined rows."""

    def map_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index in batch["id"].to_pylist():
                yield from pa.table(compute(index)).to_batches(STRETCH_SLOTS)

    num_partitions = max(min(count, get_shuffle_partitions(spark)), 1)
    return map_arrow_partitions(
        spark.range(count, numPartitions=num_partitions), map_partition, schema
    )


def _reduce_weights(weights: Sequence[int]) -> list[int]:
    divisor = math.gcd(*weights)
    return [weight // divisor for weight in weights]


def _size(size_column: str | None) -> Column:
    one = F.lit(1).cast("long")
    return F.greatest(F.col(size_column).cast("long"), one) if size_column else one


def _integer_divide(dividend: Column, divisor: Column) -> Column:
    return F.call_function("div", dividend, divisor)


def _blocks_per_source(
    docs: DataFrame, source: Column, size: Column, block_size: int
) -> dict[str | None, int]:
    totals = docs.groupBy(source).agg(F.sum(size)).limit(MAX_SOURCES + 1).collect()
    if len(totals) > MAX_SOURCES:
        raise ValueError(f"there are more than {MAX_SOURCES} sources; group them first")
    return {name: -(-total // block_size) for name, total in totals}


def _with_offsets(
    docs: DataFrame, name: str, source: Column, size: Column, sort_hash: Column
) -> DataFrame:
    """Add the cumulative size of the preceding rows within each source, ordered by hash.

    Each source is split into hash ranges, several per task, so a skewed source is spread across all
    tasks. A row's offset is the start offset of its range plus its offset within that range.
    """
    num_partitions = get_shuffle_partitions(docs.sparkSession)
    bucket = F.shiftright(sort_hash, 64 - (8 * num_partitions).bit_length())
    bucket_sizes = docs.groupBy(source.alias("source"), bucket.alias("part")).agg(
        F.sum(size).alias("size")
    )
    start_offset = F.sum("size").over(
        Window.partitionBy("source").orderBy("part")
    ) - F.col("size")
    bucket_offsets = broadcast_if_small(
        bucket_sizes.select("source", "part", start_offset.alias(name))
    )
    cumulative_window = (
        Window.partitionBy(source, bucket)
        .orderBy(sort_hash, size)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rows = with_lookup_columns(docs, [source, bucket], bucket_offsets)
    return rows.withColumn(
        name, F.col(name) + F.sum(size).over(cumulative_window) - size
    )
