"""Link 64-bit fingerprints within a Hamming distance, using a range join on segment bit counts.

Each fingerprint is embedded as a 32-dimensional point whose coordinates are the number of set bits
in each two-bit segment. Flipping a bit changes one coordinate by one, so the Manhattan distance
between two points is a lower bound on the Hamming distance between their fingerprints.

In 32 dimensions a single grid has too many neighboring cells to search. Instead, for a radius d,
the axes are assigned round-robin to 2d groups. Points within the radius differ in at most d groups,
so they match in at least d. Each combination of d groups defines a grid whose cells have unit width
on those axes and are unbounded on the rest. Points within the radius share a cell in some grid.
"""

from collections.abc import Iterable, Iterator
from functools import partial
from itertools import combinations, count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    col,
    explode,
    lit,
    pmod,
    shiftleft,
    shiftrightunsigned,
    split,
    struct,
    xxhash64,
)

from foliocut.llm.tasks import Batches, map_batches, get_shuffle_partitions
from foliocut.operators.groups import broadcast_if_small
from foliocut.session import materialize

MAX_RADIUS = 6
_SEGMENTS = 32
_LOW_BITS_MASK = 0x5555555555555555
# Expected number of sampled members for a cell at the size limit when detecting hot cells.
_CELL_SAMPLE_SIZE = 128


def link_fingerprints(
    df: DataFrame, max_bits: int, max_cell_size: int = 4096
) -> DataFrame:
    """Return edges (`a`, `b`) that connect `fingerprint`s within Hamming distance `max_bits`.

    The edges give the same connected components as all matching pairs without enumerating them:
    each cell emits fewer edges than it has members. Cells with more than about `max_cell_size`
    members are too large for one task and fall back to `_link_by_midpoints`, which is exact and
    linear in the number of members, so `max_cell_size` only affects how the work is distributed.
    """
    if not 0 <= max_bits <= MAX_RADIUS:
        raise ValueError(f"fingerprints can be linked at 0 to {MAX_RADIUS} bits")
    points = df.select("fingerprint").distinct()
    sample_interval = max(max_cell_size // _CELL_SAMPLE_SIZE, 1)
    sample = points.filter(pmod(xxhash64("fingerprint"), lit(sample_interval)) == 0)
    sample_counts = _assign_grid_cells(sample, max_bits).groupBy("cell").count()
    hot_cells = materialize(
        sample_counts.filter(col("count") * sample_interval > max_cell_size).select(
            "cell"
        )
    )
    hot_cells = broadcast_if_small(hot_cells)

    cells = _assign_grid_cells(_spread(points), max_bits)
    by_cell = cells.join(hot_cells, "cell", "left_anti").repartition("cell")
    edges = map_batches(
        by_cell.sortWithinPartitions("cell", "fingerprint"),
        partial(_link_cells, max_bits=max_bits),
        "a long, b long",
    )
    hot_cell_points = (
        cells.join(hot_cells, "cell", "left_semi").select("fingerprint").distinct()
    )
    return edges.unionByName(_link_by_midpoints(_spread(hot_cell_points), max_bits))


def embed_fingerprint(fingerprint: Column) -> Column:
    """Replace each two-bit segment with its bit count in unary: 00, 01 or 11.

    In this encoding, the Manhattan distance between two points is the bit count of their XOR.
    """
    low = fingerprint.bitwiseAND(_LOW_BITS_MASK)
    high = shiftrightunsigned(fingerprint, 1).bitwiseAND(_LOW_BITS_MASK)
    return low.bitwiseOR(high).bitwiseOR(shiftleft(low.bitwiseAND(high), 1))


def _spread(points: DataFrame) -> DataFrame:
    """Repartition before an explode, since Spark cannot anticipate the growth in rows."""
    return points.repartition(get_shuffle_partitions(points), xxhash64("fingerprint"))


def _assign_grid_cells(points: DataFrame, max_bits: int) -> DataFrame:
    """Assign each fingerprint a `cell` in every grid. Unbounded axes get the unused code 10."""
    group_masks = [
        sum(0b11 << 2 * segment for segment in range(group, _SEGMENTS, 2 * max_bits))
        for group in range(2 * max_bits)
    ]
    grid_masks = _long_array_literal(
        sum(masks) for masks in combinations(group_masks, max_bits)
    )
    unbounded = col("unbounded")
    cell = (
        col("point")
        .bitwiseOR(unbounded)
        .bitwiseXOR(unbounded.bitwiseAND(_LOW_BITS_MASK))
    )
    return (
        points.withColumn("point", embed_fingerprint(col("fingerprint")))
        .withColumn("unbounded", explode(grid_masks))
        .select(cell.alias("cell"), "fingerprint")
    )


def _link_cells(batches: Batches, max_bits: int) -> Iterator[pa.RecordBatch]:
    """Yield edges from batches sorted by cell, buffering the last cell as it may span batches."""
    cells = fingerprints = np.empty(0, np.int64)
    for batch in filter(len, batches):
        cells = np.concatenate([cells, batch["cell"].to_numpy()])
        fingerprints = np.concatenate([fingerprints, batch["fingerprint"].to_numpy()])
        last_cell_start = np.searchsorted(cells, cells[-1])
        yield _find_spanning_links(
            cells[:last_cell_start], fingerprints[:last_cell_start], max_bits
        )
        cells = cells[last_cell_start:]
        fingerprints = fingerprints[last_cell_start:]
    yield _find_spanning_links(cells, fingerprints, max_bits)


def _find_spanning_links(
    cells: np.ndarray, fingerprints: np.ndarray, max_bits: int
) -> pa.RecordBatch:
    """Return edges that span each cell's connected components.

    Rows in a cell are compared at offsets 1, 2, ..., first by the Manhattan lower bound and then
    by exact Hamming distance.
    """
    bits = fingerprints.view(np.uint64)
    low = bits & np.uint64(_LOW_BITS_MASK)
    high = bits >> np.uint64(1) & np.uint64(_LOW_BITS_MASK)
    points = low | high | (low & high) << np.uint64(1)
    cell_ends = np.searchsorted(cells, cells, side="right")
    indices = np.arange(len(cells))
    roots = np.arange(len(cells))
    for offset in count(1):
        indices = indices[indices + offset < cell_ends[indices]]
        if not len(indices):
            break
        candidates = indices[
            np.bitwise_count(points[indices] ^ points[indices + offset]) <= max_bits
        ]
        matches = candidates[
            np.bitwise_count(bits[candidates] ^ bits[candidates + offset]) <= max_bits
        ]
        roots = _union_sets(roots, matches, matches + offset)
    non_roots = np.flatnonzero(roots != np.arange(len(cells)))
    return pa.record_batch(
        {"a": fingerprints[non_roots], "b": fingerprints[roots[non_roots]]}
    )


def _union_sets(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of each `left`/`right` pair. A set's root is its smallest index."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(compressed := roots[roots], roots):
            roots = compressed
    return roots


def _link_by_midpoints(points: DataFrame, max_bits: int) -> DataFrame:
    """Link fingerprints through shared midpoints, without pairwise comparisons.

    Each fingerprint is expanded to all values within Hamming distance ceil(`max_bits` / 2). The
    size of that neighborhood also bounds the rows per midpoint: 2,081 when `max_bits` is 4. If two
    fingerprints' distances to a midpoint sum to at most `max_bits`, both are also within
    `max_bits` of the fingerprint nearest to that midpoint.
    """
    distances = range((max_bits + 1) // 2 + 1)
    bit_masks = [1 << position for position in range(64)]
    flip_masks = _long_array_literal(
        sum(masks)
        for distance in distances
        for masks in combinations(bit_masks, distance)
    )
    midpoints = points.withColumn("flip", explode(flip_masks)).select(
        "fingerprint",
        col("fingerprint").bitwiseXOR(col("flip")).alias("midpoint"),
        bit_count("flip").alias("way"),
    )
    nearest = F.min(struct("way", "fingerprint")).over(Window.partitionBy("midpoint"))
    return (
        midpoints.withColumn("nearest", nearest)
        .filter(col("way") + col("nearest.way") <= max_bits)
        .select(col("fingerprint").alias("a"), col("nearest.fingerprint").alias("b"))
        .filter("a != b")
    )


def _long_array_literal(masks: Iterable[int]) -> Column:
    """Build an array literal from unsigned 64-bit masks, avoiding one JVM call per element."""
    signed = np.fromiter(masks, np.uint64).view(np.int64)
    return split(lit(",".join(map(str, signed))), ",").cast("array<long>")
