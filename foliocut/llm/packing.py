"""Pack document pieces into fixed-length training sequences, planned from a length histogram.

Planning uses shortest-pack-first histogram packing (Krell et al., "Efficient Sequence Packing
without Cross-contamination", 2021). Plan size depends on the sequence length, not the corpus size.
"""

import heapq
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    bit_count,
    broadcast,
    col,
    collect_list,
    concat,
    expr,
    lit,
    pmod,
    repeat,
    row_number,
    sort_array,
    struct,
    substring,
    transform,
    unhex,
    when,
    xxhash64,
)

from foliocut.llm.columns import unique_column_name, restore_columns, stash_columns
from foliocut.llm.tasks import materialize_mapped
from foliocut.llm.tokens import ID_TYPE

# Pieces of equal length are ranked in shards: at most this many in total, plus one per length.
_MAX_SHARDS = 50_000
_MIN_SHARD_ROWS = 256
# Columns that identify a piece. Only those present in the input are used.
_PIECE_KEY_COLUMNS = ("doc_id", "start", "ids_crc32", "ids")


class PackingPattern(NamedTuple):
    """A layout shared by `packs` sequences of `filled` tokens each.

    `contents` lists its pieces as (length, repeats) pairs.
    """

    filled: int
    contents: tuple[tuple[int, int], ...]
    packs: int


class _SlotRange(NamedTuple):
    """The slots for pieces of one length with a rank in [`first_rank`, `end_rank`)."""

    length: int
    first_rank: int
    end_rank: int
    repeats: int
    first_sequence: int
    first_offset: int
    filled: int


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece (`doc_id`, `start`, `length`) to a sequence of up to `capacity` tokens.

    Adds `sequence_id`, contiguous from 0; `offset` within the sequence, from 0 with no gaps; and
    `sequence_tokens`, the sequence's token count. These replace existing columns with the same
    names. All other columns, such as the token ids, are passed through and shuffled once.

    Pieces of equal length are assigned to slots by a hash of id, start and content, so the result
    does not depend on partitioning. Duplicate rows and null ids each get their own slot. A length
    that is null or outside 1 to `capacity` raises a ValueError. If most pieces are just over half
    a sequence long, they cannot be packed efficiently; use `pack_with_splitting` to split them.
    """
    materialized = materialize_mapped(pieces)
    return _assign_slots(
        materialized, _compute_length_histogram(materialized, capacity), capacity
    )


def pack_with_splitting(
    pieces: DataFrame,
    capacity: int,
    max_overhead: float = 0.02,
    finish: Callable[[DataFrame], DataFrame] = lambda pieces: pieces,
) -> DataFrame:
    """Pack pieces with `ids` like `pack_pieces`, splitting them if they would pack poorly.

    Pieces stay whole unless the sequence count would exceed the theoretical minimum by more than
    the fraction `max_overhead`. In that case they are recomputed and split according to
    `plan_splits`. `finish` derives the pass-through columns from the final pieces, such as a
    checksum in place of the token ids.
    """
    materialized = materialize_mapped(finish(pieces))
    histogram = _compute_length_histogram(materialized, capacity)
    splits = plan_splits(histogram, capacity, max_overhead)
    if any(len(parts) > 1 for parts in splits.values()):
        return pack_pieces(finish(_split_pieces(pieces, splits)), capacity)
    return _assign_slots(materialized, histogram, capacity)


def plan_splits(
    histogram: Mapping[int, int], capacity: int, max_overhead: float
) -> dict[int, list[int]]:
    """Map each length to the part lengths to split it into, so packing stays within `max_overhead`.

    First splits half a sequence off any longer piece, then a quarter off the remainders, and so on
    as needed. These parts pack well together, and the shrinking remainders leave ever smaller
    gaps. In the worst case only single tokens remain, so any bound can be met. Pieces that fill a
    whole sequence are never split.
    """
    if not max_overhead >= 0:
        raise ValueError("the excess must not be negative")
    min_packs = -(
        -sum(length * count for length, count in histogram.items()) // capacity
    )
    max_packs = min_packs + math.ceil(min_packs * max_overhead)
    splits = {length: [length] for length in histogram}
    length_counts = Counter(histogram)
    split_size = capacity
    while (
        split_size > 1
        and sum(p.packs for p in shortest_pack_first(+length_counts, capacity))
        > max_packs
    ):
        split_size //= 2
        for length, parts in splits.items():
            while split_size < parts[-1] < capacity:
                length_counts[parts[-1]] -= histogram[length]
                parts[-1:] = split_size, parts[-1] - split_size
                for part in parts[-2:]:
                    length_counts[part] += histogram[length]
    return splits


def assemble_sequences(
    packed_pieces: DataFrame, capacity: int, pad_id: int = 0
) -> DataFrame:
    """Concatenate the `ids` of packed pieces into one row per sequence.

    Returns `sequence_id`, `sequence_tokens`, `ids`, and `pieces` (`offset`, `doc_id`, `start`,
    `length`), from which attention masks can be derived. `ids` is padded to `capacity` with
    `pad_id`, unless the unpadded length is a power of two.
    """
    pieces = sort_array(
        collect_list(struct("offset", "doc_id", "start", "length", "ids"))
    )
    sequences = packed_pieces.groupBy("sequence_id", "sequence_tokens").agg(
        pieces.alias("pieces")
    )
    num_tokens = col("sequence_tokens")
    pad_length = (
        when(bit_count(num_tokens) == 1, 0).otherwise(capacity - num_tokens).cast("int")
    )
    ids_hex = array_join(transform("pieces", lambda piece: F.hex(piece.ids)), "")
    padding_hex = repeat(lit(np.array(pad_id, ID_TYPE).tobytes().hex()), pad_length)
    return sequences.select(
        "sequence_id",
        "sequence_tokens",
        unhex(concat(ids_hex, padding_hex)).alias("ids"),
        transform("pieces", lambda piece: piece.dropFields("ids")).alias("pieces"),
    )


def shortest_pack_first(
    histogram: Mapping[int, int], capacity: int
) -> list[PackingPattern]:
    """Return packing patterns with a slot for every piece in the length `histogram`, fullest first.

    Lengths are placed in descending order into the least-filled packs, updating all packs of a
    pattern at once. Pieces that do not fit go into as few new packs as possible. Each length adds
    at most three patterns, and each pattern has fewer than sqrt(2 * capacity) distinct lengths.
    """
    patterns: list[PackingPattern] = []
    for length, remaining in sorted(histogram.items(), reverse=True):
        while remaining and patterns and patterns[0].filled + length <= capacity:
            shortest = heapq.heappop(patterns)
            num_placed = min(shortest.packs, remaining)
            if num_placed < shortest.packs:
                heapq.heappush(
                    patterns, shortest._replace(packs=shortest.packs - num_placed)
                )
            contents = dict(shortest.contents)
            contents[length] = contents.get(length, 0) + 1
            heapq.heappush(
                patterns,
                PackingPattern(
                    shortest.filled + length, (*contents.items(),), num_placed
                ),
            )
            remaining -= num_placed
        per_pack = capacity // length
        for repeats, packs in (
            (per_pack, remaining // per_pack),
            (remaining % per_pack, 1),
        ):
            if repeats and packs:
                heapq.heappush(
                    patterns,
                    PackingPattern(length * repeats, ((length, repeats),), packs),
                )
    return sorted(patterns, reverse=True)


def _split_pieces(pieces: DataFrame, splits: Mapping[int, Sequence[int]]) -> DataFrame:
    rows = (
        (length, offset, size)
        for length, parts in splits.items()
        for offset, size in zip(accumulate(parts, initial=0), parts)
    )
    part_col = unique_column_name(pieces, "part")
    id_bytes = ID_TYPE.itemsize
    split_plan = _broadcast_plan_table(
        pieces.sparkSession, rows, ["length", "skip", "size"]
    )
    original_length, offset, size = (
        col(part_col)[field] for field in split_plan.columns
    )
    ids = substring(
        "ids", (offset * id_bytes + 1).cast("int"), (size * id_bytes).cast("int")
    )
    return (
        pieces.join(
            split_plan.select(struct("*").alias(part_col)),
            col("length") == original_length,
        )
        .withColumns({"start": col("start") + offset, "length": size, "ids": ids})
        .drop(part_col)
    )


def _compute_length_histogram(pieces: DataFrame, capacity: int) -> dict[int, int]:
    histogram = dict(pieces.groupBy("length").count().take(capacity + 1))
    if any(length is None or not 1 <= length <= capacity for length in histogram):
        raise ValueError(f"every piece must have 1 to {capacity} ids")
    return histogram


def _assign_slots(
    pieces: DataFrame, histogram: Mapping[int, int], capacity: int
) -> DataFrame:
    """Join materialized pieces to the planned slots on their length and rank within that length."""
    spark = pieces.sparkSession
    piece_hash = xxhash64(
        *(name for name in _PIECE_KEY_COLUMNS if name in pieces.columns)
    )
    stashed = stash_columns(pieces, length=col("length"), draw=piece_hash)

    # Bin ranks into strides, so that the range join compares each piece to about two slot ranges.
    slot_ranges = list(_iter_slot_ranges(shortest_pack_first(histogram, capacity)))
    ranges_per_length = Counter(row.length for row in slot_ranges)
    strides = {
        length: -(-histogram[length] // count)
        for length, count in ranges_per_length.items()
    }
    binned_ranges = (
        (*row, stride)
        for row in slot_ranges
        for stride in range(
            row.first_rank // strides[row.length],
            (row.end_rank - 1) // strides[row.length] + 1,
        )
    )
    assigned = (
        _rank_within_length(stashed, histogram)
        .join(
            _broadcast_plan_table(spark, strides.items(), ["length", "stride_size"]),
            "length",
        )
        .withColumn("stride", expr("rank DIV stride_size"))
        .join(
            _broadcast_plan_table(
                spark, binned_ranges, [*_SlotRange._fields, "stride"]
            ),
            ["length", "stride"],
        )
        .filter("first_rank <= rank AND rank < end_rank")
    )
    return assigned.select(
        restore_columns(
            pieces,
            sequence_id=expr("first_sequence + (rank - first_rank) DIV repeats"),
            offset=expr("first_offset + (rank - first_rank) % repeats * length"),
            sequence_tokens=col("filled"),
        )
    )


def _iter_slot_ranges(patterns: Iterable[PackingPattern]) -> Iterator[_SlotRange]:
    next_rank, sequence_id = Counter(), 0
    for filled, contents, packs in patterns:
        offset = 0
        for length, repeats in contents:
            first_rank = next_rank[length]
            next_rank[length] += packs * repeats
            yield _SlotRange(
                length,
                first_rank,
                next_rank[length],
                repeats,
                sequence_id,
                offset,
                filled,
            )
            offset += length * repeats
        sequence_id += packs


def _rank_within_length(pieces: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add a zero-based `rank` within each length, sharding common lengths to avoid skew."""
    rows_per_shard = max(_MIN_SHARD_ROWS, -(-sum(histogram.values()) // _MAX_SHARDS))
    shard_counts = (
        (length, -(-count // rows_per_shard)) for length, count in histogram.items()
    )
    sharded = pieces.join(
        _broadcast_plan_table(pieces.sparkSession, shard_counts, ["length", "shards"]),
        "length",
    )
    sharded = sharded.withColumn("shard", pmod("draw", "shards")).drop("shards")
    running_total = F.sum("count").over(Window.partitionBy("length").orderBy("shard"))
    shard_sizes = sharded.groupBy("length", "shard").count()
    shard_offsets = shard_sizes.select(
        "length", "shard", (running_total - col("count")).alias("before")
    )
    rank_in_shard = row_number().over(
        Window.partitionBy("length", "shard").orderBy("draw")
    )
    return (
        sharded.withColumn("in_shard", rank_in_shard)
        .join(broadcast(shard_offsets), ["length", "shard"])
        .withColumn("rank", col("before") + col("in_shard") - 1)
    )


def _broadcast_plan_table(
    spark: SparkSession, rows: Iterable[tuple], column_names: Sequence[str]
) -> DataFrame:
    """Broadcast an integer table derived from the plan, whose size is bounded by the capacity."""
    columns = np.array(list(rows), np.int64).reshape(-1, len(column_names)).T
    return broadcast(spark.createDataFrame(pa.table(dict(zip(column_names, columns)))))
