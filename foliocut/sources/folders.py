"""List a folder tree as rows of (modification_time, path, length), without reading file contents.

Listings exclude empty files, files whose name or subfolder starts with "." or "_", and files
deleted during the listing. To report those too, pass the operators a table of paths instead.
A folder that cannot be traversed is listed as a file, so that it gets a record.
"""

import time
from collections import deque
from collections.abc import Iterable, Iterator
from functools import partial, reduce
from itertools import count, islice

import pyarrow as pa
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count_if, lit

from foliocut.session import create_scratch_folder, ship_package
from foliocut.sources import blobs
from foliocut.sources.hadoop import HadoopPath
from foliocut.sources.tasks import repartition_by_workload

LISTING_SCHEMA = "modification_time timestamp, path string, length bigint"

_ENTRY_TYPE = pa.struct(
    {
        "modification_time": pa.timestamp("us", "UTC"),
        "path": pa.string(),
        "length": pa.int64(),
    }
)
_ENTRIES_PER_BATCH = 10_000
_FIRST_PASS_SECONDS = 0.5


def list_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list the files in `folder`, repartitioned by the cost of reading them."""
    return repartition_by_workload(
        walk(spark, folder, create_scratch_folder(spark, "listing"))
    )


def walk(spark: SparkSession, folder: str, work_dir: str) -> DataFrame:
    """List a folder tree on the executors, writing the results to tables under `work_dir`.

    Each task lists breadth-first until its deadline, then returns its unvisited paths, which may
    be folders or the remaining files of one large folder. The next pass redistributes them across
    the cluster and doubles the time limit, so a tree of any shape takes only a few passes.
    """
    root = HadoopPath(spark, folder)
    if not root.exists():
        raise FileNotFoundError(root.uri)
    ship_package(spark)
    pending_df = spark.range(0, 1, 1, 1).select(lit(root.uri).alias("path"))
    is_unvisited = col("length").isNull()
    pass_dfs = []
    for pass_index in count():
        table = HadoopPath(spark, work_dir) / f"pass-{pass_index}"
        metrics = Observation()
        walk_partition = partial(
            _walk_batches, seconds=_FIRST_PASS_SECONDS * 2**pass_index
        )
        # Write without a shuffle: a retried task may stop at a different point, so each attempt's
        # output must be committed or discarded as a whole.
        listed_df = pending_df.mapInArrow(walk_partition, LISTING_SCHEMA)
        listed_df.observe(metrics, count_if(is_unvisited).alias("left")).write.parquet(
            table.uri
        )
        pass_dfs.append(spark.read.schema(LISTING_SCHEMA).parquet(table.pattern))
        if not metrics.get["left"]:
            return reduce(DataFrame.union, pass_dfs).filter(col("length") > 0)
        num_tasks = min(metrics.get["left"], 2 * spark.sparkContext.defaultParallelism)
        pending_df = (
            pass_dfs[-1]
            .filter(is_unvisited)
            .select("path")
            .repartition(num_tasks, "path")
        )


def _walk_batches(
    batches: Iterable[pa.RecordBatch], seconds: float
) -> Iterator[pa.RecordBatch]:
    root_paths = (path for batch in batches for path in batch["path"].to_pylist())
    entries = _walk(root_paths, time.monotonic() + seconds)
    while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _ENTRY_TYPE))


def _walk(root_paths: Iterable[str], deadline: float) -> Iterator[blobs.ListingEntry]:
    for root_path in root_paths:
        pending = deque([root_path])
        while pending and time.monotonic() < deadline:
            for entry in blobs.entries(pending.popleft(), deadline):
                if entry.length is None and time.monotonic() < deadline:
                    pending.append(entry.path)
                else:
                    yield entry
        yield from (blobs.ListingEntry(None, path, None) for path in pending)
