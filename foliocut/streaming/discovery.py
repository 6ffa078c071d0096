"""File discovery streams for ingestion. Rows hold file locations and metadata, not content."""

import threading
import time
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foliocut.operators.groups import get_latest_rows
from foliocut.session import materialize, temporary_folder
from foliocut.sources.dataset import create_file_stream_reader
from foliocut.sources.folders import LISTING_SCHEMA
from foliocut.sources.hadoop import HadoopPath
from foliocut.sources.tables import AppendTable, UpsertTable
from foliocut.sources.tasks import PATHS_PER_PART, coalesce_results, coalesce_paths


def read_inventory(spark: SparkSession, location: str) -> DataFrame:
    """Read a Parquet inventory with `LISTING_SCHEMA`, keeping the latest row for each path.

    Object stores publish such inventories, which can be read in parallel even for flat layouts.
    """
    inventory_df = spark.read.schema(LISTING_SCHEMA).parquet(
        HadoopPath(spark, location).pattern
    )
    valid_df = inventory_df.filter(col("path").isNotNull() & (col("length") > 0))
    return get_latest_rows(valid_df, ["path"], ["modification_time"]).select(
        *inventory_df.columns
    )


class ListingFeed:
    """A stream that delivers each path discovered in a source exactly once.

    Executors list the source and an anti-join finds the new paths, so no single process lists or
    tracks all files. A non-polling run lists the source once, into a backlog table that a file
    stream consumes. A polling run lists it on every Spark trigger and adds the new files to that
    trigger's micro-batch. These arrivals are stored in a table that compacts its old commits, so
    the cost of a trigger does not grow with the number of earlier deliveries.
    """

    def __init__(
        self,
        list_files: Callable[[str], DataFrame],
        state_dir: HadoopPath,
        max_files: int,
        polling: bool,
    ):
        """`list_files` takes a working directory. `max_files` limits the backlog batch size."""
        self.spark = state_dir.spark
        self._list_files = list_files
        self._max_files, self._polls = max_files, polling
        self._part_rows = min(max_files, PATHS_PER_PART)
        backlog_uri = (state_dir / "listing").uri
        arrivals_uri = (state_dir / "arrivals").uri
        self._backlog = AppendTable(
            self.spark, backlog_uri, LISTING_SCHEMA, self._part_rows
        )
        self._arrivals = UpsertTable(
            self.spark,
            arrivals_uri,
            f"{LISTING_SCHEMA}, token string",
            merge=lambda df: df,
        )
        # A polling run consumes the whole backlog in one batch, or two if the first is a replay.
        self._batches_with_backlog = 2 if self._backlog.commits() else 0
        self._looking = threading.Lock()
        self._stopped = False
        self.served_as_of = 0.0

    def open(self) -> DataFrame:
        """Return the streaming DataFrame, whose micro-batches must be passed to `serve`."""
        self._backlog.folder.make_folder()
        if not self._polls:
            with self._new_files() as (new_files_df, work_dir):
                discovered_df = materialize(new_files_df, f"{work_dir}/new")
                # Coalesce, as a trigger reads a fixed number of part files regardless of size.
                if file_count := discovered_df.count():
                    self._backlog.append(coalesce_paths(discovered_df, file_count))
        backlog_stream = (
            create_file_stream_reader(
                self.spark, None if self._polls else self._max_files // self._part_rows
            )
            .schema(LISTING_SCHEMA)
            .parquet(self._backlog.folder.pattern, recursiveFileLookup=True)
        )
        # Spark skips a trigger if no source has new data. This source forces one but adds no rows.
        heartbeat_stream = self.spark.readStream.load(
            format="rate-micro-batch", rowsPerBatch=1
        )
        return backlog_stream.unionByName(
            heartbeat_stream.select().filter("false"), allowMissingColumns=True
        )

    def serve(
        self,
        ingest_fn: Callable[[DataFrame, str], None],
        batch_df: DataFrame,
        token: str,
    ) -> None:
        """Call `ingest_fn` with all files in a micro-batch. A replay reuses its stored arrivals."""
        started_at = time.time()
        with self._looking:
            if (
                self._polls
                and not self._stopped
                and self._arrivals.last_token() != token
            ):
                self._note_arrivals(token)
            has_arrivals = self._arrivals.last_token() == token
        if has_arrivals:
            arrivals_df = self._arrivals.read().filter(col("token") == token)
            ingest_fn(batch_df.unionByName(arrivals_df.drop("token")), token)
        elif self._batches_with_backlog or not self._polls:
            ingest_fn(batch_df, token)
        self._batches_with_backlog = max(self._batches_with_backlog - 1, 0)
        if not self._batches_with_backlog:
            self.served_as_of = started_at

    def stop_polling(self) -> None:
        """Prevent further listings and wait for any listing in progress to finish."""
        self._stopped = True
        with self._looking:
            return

    def _note_arrivals(self, token: str) -> None:
        with self._new_files() as (new_files_df, work_dir):
            arrivals_df = materialize(
                new_files_df.withColumn("token", lit(token)), f"{work_dir}/new"
            )
            if not arrivals_df.isEmpty():
                self._arrivals.upsert(arrivals_df, token)

    @contextmanager
    def _new_files(self) -> Iterator[tuple[DataFrame, str]]:
        known_paths_df = (
            self._backlog.read()
            .select("path")
            .union(self._arrivals.read().select("path"))
        )
        with temporary_folder(self.spark, "listing") as work_dir:
            yield coalesce_results(
                self._list_files(work_dir).join(known_paths_df, "path", "left_anti")
            ), work_dir
