"""Size partitions by the cost of reading files, which Spark cannot infer from row sizes."""

import math
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession

from foliocut.session import default_settings

PATHS_PER_PART = 100_000

# Opening a file costs about as much as reading this many bytes of it.
_OPEN_COST_BYTES = 2**16
# Minimum and maximum work per task, in bytes, including the cost of opening files.
_MIN_TASK_WORK = 2**23
_MAX_TASK_COST_BYTES = 2**29
_SPLITS_PER_CORE = 8
_ARROW_BATCH_SIZE_KEY = "spark.sql.execution.arrow.maxRecordsPerBatch"


def estimate_task_count(spark: SparkSession, num_files: int, total_bytes: int) -> int:
    """Estimate a task count that uses all cores and keeps tasks short, without excess overhead."""
    cost = num_files * _OPEN_COST_BYTES + total_bytes
    cores = spark.sparkContext.defaultParallelism
    num_tasks = max(
        min(cores, math.ceil(cost / _MIN_TASK_WORK)), cost // _MAX_TASK_COST_BYTES
    )
    return max(1, min(num_files, num_tasks))


def use_small_scan_splits(spark: SparkSession) -> AbstractContextManager[None]:
    """Use smaller scan splits within the block, for jobs with a high processing cost per byte.

    Spark targets one split per core by default, so one straggler would leave the other cores idle.
    """
    num_splits = _SPLITS_PER_CORE * spark.sparkContext.defaultParallelism
    return default_settings(spark, {"spark.sql.files.minPartitionNum": str(num_splits)})


def measure_workload(paths_df: DataFrame) -> tuple[int, int]:
    """Return the row count and the sum of `length`, which is 0 if the column is missing."""
    length_expr = "length" if "length" in paths_df.columns else "0"
    return tuple(
        paths_df.selectExpr("count(*)", f"coalesce(sum({length_expr}), 0)").first()
    )


def repartition_by_workload(paths_df: DataFrame) -> DataFrame:
    """Repartition paths by workload, as sizing by row bytes would put a million in one task."""
    return paths_df.repartition(
        estimate_task_count(paths_df.sparkSession, *measure_workload(paths_df)), "path"
    )


def repartition_scan(df: DataFrame, num_tasks: int) -> DataFrame:
    """Repartition scanned files into `num_tasks` partitions, avoiding a shuffle for just one.

    Files from a file store are range-partitioned and sorted by `stored_at` to match storage order.
    """
    if "stored_at" not in df.columns:
        return df.repartition(num_tasks, "path") if num_tasks > 1 else df.coalesce(1)
    partitioned_df = (
        df.repartitionByRange(num_tasks, "stored_at")
        if num_tasks > 1
        else df.coalesce(1)
    )
    return partitioned_df.sortWithinPartitions("stored_at")


def coalesce_paths(paths_df: DataFrame, num_paths: int) -> DataFrame:
    """Coalesce a scan of `num_paths` paths to avoid writing many small part files."""
    return paths_df.coalesce(math.ceil(num_paths / PATHS_PER_PART))


def assign_batches(
    part_df: DataFrame,
    batch_size: int,
    batch_bytes: int,
    batch_ids: range,
    num_groups: int,
) -> DataFrame:
    """Split the files listed in one Parquet part file into batches, adding a `batch` ID column.

    Only the batches in `batch_ids` are returned, assigned in contiguous ranges to `num_groups`
    task groups. Each group has enough tasks for one batch and processes its batches sequentially.
    """
    tasks_per_batch = estimate_task_count(part_df.sparkSession, batch_size, batch_bytes)
    batch_expr = f"_metadata.row_index div {batch_size}"
    group_expr = (
        f"({batch_expr} - {batch_ids.start}) * {num_groups} div {len(batch_ids)}"
    )
    task_offset_expr = (
        f"_metadata.row_index % {batch_size} * {tasks_per_batch} div {batch_size}"
    )
    batched_df = part_df.selectExpr(
        "*",
        f"{batch_expr} AS batch",
        f"int({group_expr} * {tasks_per_batch} + {task_offset_expr}) AS task",
    )
    selected_df = batched_df.filter(
        f"batch >= {batch_ids.start} AND batch < {batch_ids.stop}"
    )
    partitioned_df = selected_df.repartitionById(
        num_groups * tasks_per_batch, "task"
    ).drop("task")
    return partitioned_df.sortWithinPartitions(
        "stored_at" if "stored_at" in part_df.columns else "batch"
    )


def set_arrow_batch_size(spark: SparkSession, max_files: int) -> None:
    """Limit Arrow batches sent to Python workers to `max_files`, for the rest of the session."""
    if not 0 < int(spark.conf.get(_ARROW_BATCH_SIZE_KEY)) <= max_files:
        spark.conf.set(_ARROW_BATCH_SIZE_KEY, min(max_files, 2**31 - 1))


def coalesce_results(results_df: DataFrame) -> DataFrame:
    """Rebalance the small outputs of file-reading tasks, to write fewer, larger part files."""
    return results_df.hint("rebalance")
