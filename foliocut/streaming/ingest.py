"""Incremental ingestion: write one metadata record, and optionally one copy, per new file.

Copies are written at least once, always complete and byte-identical. Records are appended exactly
once. A path is ingested only once, even if it failed or is overwritten later; use the jobs in
`history.refresh` to reprocess such files.

All sources follow the same pipeline regardless of size: a stream delivers file locations, and
each batch is measured, processed and committed. No commit exceeds the job's batch size limit.

One trigger may deliver the files for several batches. On restart, Spark's checkpoint identifies
the trigger to resume, and that trigger's numbered commits identify the last completed batch.
"""

import json
import math
from collections.abc import Callable, Iterator
from contextlib import closing
from functools import partial

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, format_string, lit

from foliocut.functions.paths import (
    file_id,
    flat_destination,
    tree_destination,
    strip_mount_prefix,
)
from foliocut.operators.groups import broadcast_if_small
from foliocut.operators.process import process
from foliocut.records import RECORD_COLUMNS, TABLE_SCHEMA
from foliocut.session import temporary_folder
from foliocut.sources.folders import walk
from foliocut.sources.hadoop import HadoopPath
from foliocut.sources.store import FileStore
from foliocut.sources.tables import AppendTable
from foliocut.sources.tasks import (
    coalesce_results,
    assign_batches,
    coalesce_paths,
    repartition_scan,
    set_arrow_batch_size,
    estimate_task_count,
    measure_workload,
)
from foliocut.streaming.batches import start_foreach_batch
from foliocut.streaming.discovery import ListingFeed, read_inventory
from foliocut.streaming.job import IngestJob
from foliocut.streaming.progress import IngestRun, ProgressLog, Tally

# Changing these under an existing checkpoint would silently affect new files only.
_IMMUTABLE_SETTINGS = (
    "source_kind",
    "mode",
    "max_pages",
    "report_limit",
    "repair",
    "mount",
)


class Ingest:
    """An ingest job and its persisted state. The constructor validates paths and writes nothing."""

    def __init__(self, spark: SparkSession, job: IngestJob, *, lenient: bool = False):
        """Reject a subfolder outside the output folder. If `lenient`, fail each copy instead."""
        if job.trims and not job.copies_dir and not lenient:
            raise ValueError("subfolder must lie inside the output folder")
        self.spark, self.job = spark, job
        self._source = HadoopPath(spark, job.source)
        self._copies = HadoopPath(spark, job.copies_dir) if job.copies_dir else None
        state_dir = HadoopPath(spark, job.state_dir)
        table_name = job.versioned_table.lower()
        for managed_dir in filter(None, (state_dir, self._copies)):
            if self._source.contains(managed_dir):
                raise ValueError(
                    f"{managed_dir.uri} lies in the source and would be ingested"
                )
        if (
            self._copies
            and job.layout == "tree"
            and self._copies.contains(self._source)
        ):
            raise ValueError(
                "the source lies in the output folder, where copies could replace it"
            )
        self._mount = HadoopPath(spark, job.mount) if job.mount else None
        if self._mount and not f"{self._source.uri}/".startswith(f"{self._mount.uri}/"):
            raise ValueError(f"the source does not lie in the mount {self._mount.uri}")
        self.table = AppendTable(
            spark, f"{state_dir.uri}/_tables/{table_name}", TABLE_SCHEMA
        )
        self._checkpoints = state_dir / f"_checkpoints/{table_name}"
        self._runs = state_dir / f"_logs/{table_name}/runs"
        self._progress = ProgressLog(state_dir / f"_logs/{table_name}/batches")

    def run(self, **options) -> Tally:
        """Ingest all currently available files, then stop. Accepts the same options as `start`."""
        return self.start(**options).wait()

    def start(
        self,
        *,
        poll_seconds: float | None = None,
        before_commit: Callable[[Tally], None] | None = None,
    ) -> IngestRun:
        """Start ingesting in the background, resuming from the checkpoint.

        Args:
            poll_seconds: If set, run continuously and poll for new files at this interval.
            before_commit: Hook called with each batch's totals before its records become
                visible. If it raises, the run fails and the next run retries that batch.
        """
        if poll_seconds is not None and poll_seconds <= 0:
            raise ValueError(f"poll_seconds must be above 0, not {poll_seconds!r}")
        run_no = self._begin_run()
        checkpoint_dir = self._checkpoint()
        polling = poll_seconds is not None
        batch_handler = partial(self._ingest, run_no=run_no, gate=before_commit)
        feed = None
        if self.job.source_kind == "store":
            stream_df = FileStore(self.spark, self._source.uri).stream()
        else:
            feed = ListingFeed(
                self._list_files, checkpoint_dir, self.job.files_per_trigger, polling
            )
            stream_df = feed.open()
            batch_handler = partial(feed.serve, batch_handler)
        return IngestRun(
            start_foreach_batch(
                stream_df, batch_handler, checkpoint_dir / "stream", poll_seconds
            ),
            feed if polling else None,
            lambda: self._progress.added[run_no],
            partial(self.table.refresh, self.job.versioned_table),
        )

    def reset_checkpoint(self) -> None:
        """Make the next run re-ingest every file into the same table. Nothing is deleted."""
        self._check_state()
        self._checkpoint(ahead=1).make_folder()

    def records(self) -> DataFrame:
        """Read the current contents of the metadata table by its catalog name."""
        return self.table.read_as(self.job.versioned_table)

    def progress(self) -> DataFrame:
        """Return one row of totals per committed batch, across all runs."""
        return self._progress.read()

    def history(self) -> DataFrame:
        """Return the records with the `run_no`, `batch_no` and `appended_at` of their commits."""
        batches_df = self.progress().select(
            "commit", "run_no", "batch_no", "appended_at"
        )
        return (
            self.table.read_with_commits()
            .withColumnRenamed("modificationTime", "modification_time")
            .join(broadcast_if_small(batches_df), "commit", "left")
            .select(*RECORD_COLUMNS, "run_no", "batch_no", "appended_at")
        )

    def _check_state(self) -> None:
        if not self._source.exists():
            raise ValueError(f"the source {self._source.uri} does not exist")
        for first_run in self._runs.children()[:1]:
            self._require_same_settings(
                json.loads((self._runs / first_run).read_bytes())
            )

    def _begin_run(self) -> int:
        """Validate the state, prepare the table and output folder, and return a new run number."""
        self._check_state()
        self.table.register(self.job.versioned_table)
        run_no = (
            max(
                (int(name.partition(".")[0]) for name in self._runs.children()),
                default=0,
            )
            + 1
        )
        (self._runs / f"{run_no:09d}.json").write_bytes(
            json.dumps(self._settings()).encode()
        )
        if self._copies:
            self._copies.make_folder()
        return run_no

    def _list_files(self, work_dir: str) -> DataFrame:
        if self.job.source_kind == "inventory":
            return read_inventory(self.spark, self._source.uri)
        return walk(self.spark, self._source.uri, work_dir)

    def _ingest(
        self,
        files_df: DataFrame,
        token: str,
        run_no: int,
        gate: Callable[[Tally], None] | None,
    ) -> None:
        """Process and commit a trigger's files, skipping any committed by an earlier attempt."""
        commit_format = f"{token}-%07d"
        batch_index = 0
        batch_size = self.job.batch_cap
        while self.table.has_commit(commit_id := commit_format % batch_index):
            if not self._progress.has(commit_id):
                totals = (
                    self.table.read_commit(commit_id).agg(*Tally.measures()).first()
                )
                self._progress.add(commit_id, run_no, Tally(*totals))
            batch_index += 1
        if batch_index:
            path_col = (
                strip_mount_prefix(self._mount.uri, "path") if self._mount else "path"
            )
            committed_df = self.table.read_commits(token).select("id")
            files_df = files_df.join(
                committed_df,
                file_id("modification_time", path_col) == col("id"),
                "anti",
            )
        # A streaming query runs in a cloned session, so this does not affect the caller's config.
        set_arrow_batch_size(files_df.sparkSession, batch_size)
        with closing(self._portions(files_df)) as chunks:
            for chunk_df, file_count, total_bytes in chunks:
                if file_count > batch_size:
                    commit_col = format_string(
                        commit_format, col("batch") + batch_index
                    )
                    for batch_range, parallelism in self._waves(
                        math.ceil(file_count / batch_size), run_no
                    ):
                        batches_df = assign_batches(
                            chunk_df,
                            batch_size,
                            total_bytes * batch_size // file_count,
                            batch_range,
                            parallelism,
                        )
                        self._commit_each(
                            batches_df.withColumn("commit", commit_col), run_no, gate
                        )
                else:
                    task_count, commit_id = (
                        estimate_task_count(self.spark, file_count, total_bytes),
                        commit_format % batch_index,
                    )
                    self._progress.add(
                        commit_id,
                        run_no,
                        self._commit(chunk_df, task_count, commit_id, gate),
                    )
                batch_index += math.ceil(file_count / batch_size)

    def _waves(self, batch_count: int, run_no: int) -> Iterator[tuple[range, int]]:
        """Yield each range of batch numbers to stage together, along with its parallelism.

        A run starts with one batch per core, so that little work is lost if it fails immediately.
        """
        cores = self.spark.sparkContext.defaultParallelism
        committed_count, _ = self._progress.added[run_no]
        initial_count = 0 if committed_count else min(batch_count, cores)
        for batch_range in filter(
            None, (range(initial_count), range(initial_count, batch_count))
        ):
            parallelism = cores * math.ceil(
                len(batch_range) / (cores * self.job.batches_per_task)
            )
            yield batch_range, min(
                parallelism, len(batch_range), self.job.parallel_batches
            )

    def _portions(self, files_df: DataFrame) -> Iterator[tuple[DataFrame, int, int]]:
        """Yield chunks of files to process together, each with its file count and total bytes.

        A stream sizes triggers by whole Parquet part files and replays a failed trigger unchanged.
        A trigger can therefore be oversized if a limit was lowered or the part files were not
        sized for this stream. A chunk that spans several batches is always a single part file.
        """
        file_count, total_bytes = measure_workload(files_df)
        if file_count > self.job.batch_cap:
            with temporary_folder(self.spark, "steps") as work_dir:
                writer = coalesce_paths(files_df, file_count).write
                writer.option("maxRecordsPerFile", self.job.files_per_trigger).parquet(
                    work_dir
                )
                work_path = HadoopPath(self.spark, work_dir)
                reader = files_df.sparkSession.read
                for part_file in work_path.children():
                    chunk_df = reader.schema(files_df.schema).parquet(
                        (work_path / part_file).pattern
                    )
                    file_count, total_bytes = measure_workload(chunk_df)
                    if file_count:
                        yield chunk_df, file_count, total_bytes
        elif file_count:
            yield files_df, file_count, total_bytes

    def _commit(
        self,
        files_df: DataFrame,
        task_count: int,
        commit_id: str,
        gate: Callable[[Tally], None] | None,
    ) -> Tally:
        records_df = self._records_of(repartition_scan(files_df, task_count))
        observation = Observation()
        observed_df = (
            coalesce_results(records_df) if task_count > 1 else records_df
        ).observe(observation, *Tally.measures())
        self.table.append(
            observed_df,
            commit_id,
            (lambda: gate(Tally(**observation.get))) if gate else None,
        )
        return Tally(**observation.get)

    def _commit_each(
        self, batches_df: DataFrame, run_no: int, gate: Callable[[Tally], None] | None
    ) -> None:
        """Process batches in parallel, then validate, commit and log each one in order."""
        cores = self.spark.sparkContext.defaultParallelism
        records_df = self._records_of(batches_df, "commit").repartition(cores, "commit")
        with self.table.drafted(records_df) as staging_table:
            # Collects only one row per staged batch.
            batch_totals = (
                staging_table.read_with_commits()
                .groupBy("commit")
                .agg(*Tally.measures())
                .collect()
            )
            for commit_id, *totals in sorted(batch_totals):
                if gate:
                    gate(Tally(*totals))
                self.table.publish(staging_table, commit_id)
                self._progress.add(commit_id, run_no, Tally(*totals))

    def _records_of(self, files_df: DataFrame, *passthrough_cols: str) -> DataFrame:
        records_df = process(
            files_df,
            self.job.mode,
            self._destination(),
            self.job.max_pages,
            report_limit=self.job.report_limit,
            repair=self.job.repair,
            mount=self._mount and self._mount.uri,
            carried=passthrough_cols,
        )
        return records_df.withColumnRenamed("modification_time", "modificationTime")

    def _destination(self) -> Column:
        if self._copies is None:
            return lit(None).cast("string")
        if self.job.layout == "flat":
            return flat_destination(lit(self._copies.uri), "path")
        source_root = self._source.uri if self.job.source_kind == "folder" else "/"
        return tree_destination(lit(self._copies.uri), "path", source_root)

    def _checkpoint(self, ahead: int = 0) -> HadoopPath:
        latest_checkpoint_no = max(map(int, self._checkpoints.children()), default=1)
        return self._checkpoints / f"{latest_checkpoint_no + ahead:06d}"

    def _settings(self) -> dict:
        immutable_settings = {
            name: getattr(self.job, name) for name in _IMMUTABLE_SETTINGS
        }
        copies_setting = self._copies and f"{self.job.layout} in {self._copies.uri}"
        return {
            "source": self._source.uri,
            **immutable_settings,
            "copies": copies_setting,
        }

    def _require_same_settings(self, initial_settings: dict) -> None:
        changed_keys = [
            name
            for name, value in self._settings().items()
            if initial_settings[name] != value
        ]
        if changed_keys:
            initial_values = ", ".join(
                f"{name}={initial_settings[name]!r}" for name in changed_keys
            )
            raise ValueError(
                f"{self.job.versioned_table} was begun with {initial_values}; use a new version to change that"
            )
