"""Read file stores: Parquet tables with one row per file, including its binary content."""

from bisect import bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import accumulate, groupby
from operator import itemgetter
from urllib.parse import unquote

import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, spark_partition_id, struct

from foliocut.sources import blobs
from foliocut.sources.dataset import STORED_FILE_SCHEMA, stream_parquet, table_location
from foliocut.sources.hadoop import HadoopPath
from foliocut.sources.tasks import repartition_scan

# Compressed bytes per task: the size below which task overhead dominates, Spark's minimum split
# size, and Spark's target split size, respectively.
_MIN_TASK_BYTES = 2**18
_MIN_SPLIT_BYTES = 2**22
_SPLIT_BYTES = 2**27
# Cap the task count: a job may select only a few files, and even empty tasks have overhead.
_MAX_TASKS = 50_000
_DECODED_ROWS = 32
# Stream a large store in bounded micro-batches, so that a failure loses only the current batch.
_PARTS_PER_BATCH = 10_000


@dataclass(frozen=True)
class FileStore:
    """A file store reader that keeps file contents out of joins.

    To process every file, scan `files`. To process a subset, join the metadata-only `listing` to
    select it, call `arrange` on the result, and pass that to `profile` or `trim`.
    The store's size is cached per instance; create a new one to size tasks after the store grows.
    """

    spark: SparkSession
    location: str

    @classmethod
    def sources(cls, spark: SparkSession, data_dir: str) -> "FileStore":
        """Return the store of a dataset's input files."""
        return cls(spark, table_location(data_dir, "source_files"))

    @classmethod
    def copies(cls, spark: SparkSession, data_dir: str) -> "FileStore":
        """Return the store of trimmed copies written by a dataset's previous runs."""
        return cls(spark, table_location(data_dir, "trimmed_copies"))

    def files(self) -> DataFrame:
        """Return all files, including their `content`."""
        return self._spread(self._scan())

    def stream(self) -> DataFrame:
        """Stream file metadata from the Parquet part files, with `stored_at` but no `content`."""
        stream_df = stream_parquet(
            self.spark, self.location, STORED_FILE_SCHEMA, _PARTS_PER_BATCH
        )
        stored_at = "struct(_metadata.file_path AS part, _metadata.row_index AS row) AS stored_at"
        return stream_df.selectExpr("modification_time", "path", "length", stored_at)

    def listing(self) -> DataFrame:
        """Return all files, with `content` replaced by a `stored_at` pointer to it."""
        part_path = col("_metadata.file_path")
        row_index = col("_metadata.row_index")
        # Keep each split's rows in one task, unless the store is too small to use all cores.
        task_id = (
            F.hash(part_path, row_index) if self._is_small() else spark_partition_id()
        )
        stored_at = struct(
            part_path.alias("part"), row_index.alias("row"), task_id.alias("task")
        )
        return self._scan().withColumn("stored_at", stored_at).drop("content")

    def arrange(self, df: DataFrame) -> DataFrame:
        """Repartition and sort rows by `stored_at` to match the storage order.

        Each task then reads whole splits sequentially, like a scan, but skips row groups with no
        selected rows. Rows with a null `stored_at` are hash-partitioned by `path`.
        """
        partitioned_df = df.repartitionById(
            self.tasks(), coalesce("stored_at.task", F.hash("path"))
        )
        return partitioned_df.sortWithinPartitions("stored_at")

    def tasks(self) -> int:
        """Return the number of tasks to use for the store's size."""
        size = self._size
        cores = self.spark.sparkContext.defaultParallelism
        return max(
            min(cores, size // _MIN_TASK_BYTES + 1),
            min(size // _SPLIT_BYTES, _MAX_TASKS),
        )

    def _spread(self, files: DataFrame) -> DataFrame:
        """Repartition only if the store is so small that its scan would leave cores idle."""
        return repartition_scan(files, self.tasks()) if self._is_small() else files

    def _is_small(self) -> bool:
        return (
            self._size < _MIN_SPLIT_BYTES * self.spark.sparkContext.defaultParallelism
        )

    @cached_property
    def _size(self) -> int:
        return HadoopPath(self.spark, self.location).size()

    def _scan(self) -> DataFrame:
        table = HadoopPath(self.spark, self.location)
        return self.spark.read.schema(STORED_FILE_SCHEMA).parquet(table.pattern)


def read_stored_contents(pointers: list[dict | None]) -> Iterator[bytes | None]:
    """Yield the content for each `stored_at` pointer, or None for a null. Runs inside a task."""
    contents = (
        content
        for part_path, group in groupby(filter(None, pointers), itemgetter("part"))
        for content in _read_rows(unquote(part_path), map(itemgetter("row"), group))
    )
    return (pointer and next(contents) for pointer in pointers)


def _read_rows(part_path: str, row_indices: Iterable[int]) -> Iterator[bytes]:
    filesystem, path = blobs.resolve_location(part_path)
    with pq.ParquetFile(path, filesystem=filesystem, buffer_size=2**20) as file:
        group_sizes = (
            file.metadata.row_group(i).num_rows for i in range(file.num_row_groups)
        )
        group_starts = list(accumulate(group_sizes, initial=0))
        row_group, batch_start, batch = None, 0, []
        for row_index in row_indices:
            if (
                row_group is None
                or not batch_start <= row_index < group_starts[row_group + 1]
            ):
                row_group = bisect_right(group_starts, row_index) - 1
                batches = file.iter_batches(
                    _DECODED_ROWS, [row_group], ["content"], use_threads=False
                )
                batch_start, batch = group_starts[row_group], []
            while row_index >= batch_start + len(batch):
                batch_start, batch = batch_start + len(batch), next(batches)["content"]
            yield batch[row_index - batch_start].as_py()
