"""Helpers for running Python on the executors over size-bounded slices of Arrow batches."""

from collections.abc import Callable, Iterable, Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from foliocut.session import default_settings, materialize, ship_package

Batches = Iterable[pa.RecordBatch]

SLICE_BYTES = 2**21
BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"


def get_shuffle_partitions(df: DataFrame) -> int:
    """Return the session's number of shuffle partitions."""
    return int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def map_batches(
    df: DataFrame, function: Callable[[Batches], Batches], schema: str
) -> DataFrame:
    """Ship this package to the executors and apply `function` with `mapInArrow`."""
    ship_package(df.sparkSession)
    return df.mapInArrow(partial(_apply_and_release_memory, function), schema)


def map_text_slices(
    df: DataFrame, function: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    """Apply `function` to every slice of `df` produced by `iter_text_slices`."""
    return map_batches(
        df, lambda batches: map(function, iter_text_slices(batches)), schema
    )


def materialize_mapped(df: DataFrame) -> DataFrame:
    """Materialize the output of `map_text_slices`, sending texts to Python one slice at a time.

    Spark's default batches are 32 times larger, and each is held in several copies off-heap, where
    it cannot spill. A batch size explicitly configured on the session takes precedence.
    """
    with default_settings(df.sparkSession, {BATCH_BYTES_SETTING: str(SLICE_BYTES)}):
        return materialize(df)


def iter_text_slices(batches: Batches) -> Iterator[pa.RecordBatch]:
    """Split batches into slices of one `text` value plus at most `SLICE_BYTES` of other texts."""
    for batch in filter(len, batches):
        slice_ids = np.cumsum(pc.binary_length(batch["text"]).to_numpy()) // SLICE_BYTES
        bounds = find_run_boundaries(slice_ids)
        for start, end in zip(bounds, bounds[1:]):
            yield batch.slice(start, end - start)


def find_run_boundaries(*columns: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal rows, followed by the row count."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.any(
        [column[1:] != column[:-1] for column in columns], axis=0
    )
    return np.flatnonzero(is_boundary)


def pack_binary_column(values: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Pack the raw bytes of `values` into a binary column, one row per adjacent `bounds` pair."""
    offsets = (bounds * values.itemsize).astype(np.int32)
    buffers = [None, pa.py_buffer(offsets), pa.py_buffer(values.tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)


def unpack_binary_column(column: pa.Array, dtype: np.dtype | str) -> np.ndarray:
    """Unpack all rows of a column built by `pack_binary_column` into one flat array."""
    single_list = pa.ListArray.from_arrays([0, len(column)], column)
    return np.frombuffer(
        pc.binary_join(single_list, pa.scalar(b"", column.type))[0].as_buffer(), dtype
    )


def _apply_and_release_memory(
    function: Callable[[Batches], Batches], batches: Batches
) -> Batches:
    """Apply `function`, then release unused memory from Arrow's pool.

    Python workers are reused across tasks and would otherwise hold memory that later stages need.
    """
    yield from function(batches)
    pa.default_memory_pool().release_unused()
