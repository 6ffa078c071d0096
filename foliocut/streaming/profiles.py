"""Streaming profile tables, built from file notifications or from the metadata history."""

import json
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from foliocut.functions.paths import plain_path, tree_destination
from foliocut.operators.groups import get_latest_rows
from foliocut.operators.listed import locate_files
from foliocut.operators.process import process, validate_mode, validate_page_limit
from foliocut.records import (
    ATTEMPT_ORDER,
    DEFAULT_MAX_PAGES,
    PROFILE,
    RECORD_COLUMNS,
    RECORD_SCHEMA,
    TABLE_SCHEMA,
)
from foliocut.session import materialize, ship_package, temporary_folder
from foliocut.sources.hadoop import HadoopPath
from foliocut.sources.store import FileStore
from foliocut.sources.tables import AppendTable, UpsertTable
from foliocut.sources.tasks import coalesce_results
from foliocut.streaming.batches import deduplicate_stream, consume_batch
from foliocut.streaming.live_table import LiveTable


class NoticeIngest(LiveTable):
    """Ingest files from a notification stream, keeping the first notification per normalized path.

    No directory is listed and previously seen paths are tracked in the state store, so the cost
    of a batch depends on its notifications rather than on the corpus size. Files are read from
    the file system, or from `store`, in which case its path column is scanned to locate them.

    In trim `mode`, copies trimmed to `max_pages` pages are written to `output_dir`, preserving the
    directory structure. These three settings cannot change after the first run in `location`.
    If `table` is set, the records are registered in the catalog under that name.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        store: FileStore | None = None,
        *,
        mode: str = PROFILE,
        max_pages: int = DEFAULT_MAX_PAGES,
        output_dir: str | None = None,
        table: str | None = None,
    ):
        validate_mode(mode)
        validate_page_limit(max_pages)
        if mode != PROFILE and not output_dir:
            raise ValueError(f"mode {mode} needs an output folder")
        super().__init__(spark, location)
        self._store = store
        self._name = table
        self._mode = mode
        self._max_pages = max_pages
        self._copies = output_dir and HadoopPath(spark, output_dir).uri
        self._table = AppendTable(spark, f"{self.folder.uri}/records", TABLE_SCHEMA)

    def read(self) -> DataFrame:
        records = self._table.read_as(self._name) if self._name else self._table.read()
        return records.withColumnRenamed("modificationTime", "modification_time")

    def _prepare(self, notices: DataFrame) -> DataFrame:
        self._pin_settings()
        if self._name:
            self._table.register(self._name)
        ship_package(self.spark)
        keyed_notices = notices.filter(col("path").isNotNull()).select(
            plain_path("path").alias("file"),
            "path",
            col("modification_time").alias("noticed_time"),
        )
        return deduplicate_stream(keyed_notices, ["file"]).drop("file")

    def _apply(self, batch: DataFrame, commit_token: str) -> None:
        if self._table.has_commit(commit_token):
            consume_batch(batch)
        elif self._store:
            # Use a fresh FileStore instance so that its size is recomputed once per batch.
            self._append(locate_files(batch, replace(self._store)), commit_token)
        else:
            with temporary_folder(self.spark, "batch") as work_dir:
                # Materialize the batch: task sizing also reads it and would rerun the aggregation.
                self._append(
                    locate_files(materialize(batch, work_dir), None), commit_token
                )

    def _append(self, files: DataFrame, commit_token: str) -> None:
        input_df = files.withColumn(
            "modification_time", coalesce("stored_time", "noticed_time")
        )
        destination = (
            tree_destination(lit(self._copies), "path") if self._copies else None
        )
        records = process(input_df, self._mode, destination, self._max_pages)
        self._table.append(
            coalesce_results(records.toDF(*self._table.schema.names)), commit_token
        )
        if self._name:
            self.spark.catalog.refreshTable(self._name)

    def _pin_settings(self) -> None:
        """Save the settings on the first run and reject changes on later runs.

        Ingested paths are never reprocessed, so a change would only apply to new files.
        """
        settings_path = self.folder / "settings.json"
        settings = {
            "mode": self._mode,
            "max_pages": self._max_pages,
            "output_dir": self._copies,
        }
        if not settings_path.exists():
            settings_path.write_bytes(json.dumps(settings).encode())
        elif (saved_settings := json.loads(settings_path.read_bytes())) != settings:
            raise ValueError(
                f"{self.folder.uri} was begun with {saved_settings}; use a new location"
            )


class CurrentProfiles(LiveTable):
    """Upsert the latest attempt per path from the history stream.

    An older row never overwrites a newer one.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = f"{RECORD_SCHEMA}, job_id bigint, appended_at timestamp"
        self._table = UpsertTable(
            spark, f"{self.folder.uri}/profiles", schema, _get_latest_per_path
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _prepare(self, history: DataFrame) -> DataFrame:
        return history.select(*RECORD_COLUMNS, "job_id", "appended_at")

    def _apply(self, batch: DataFrame, commit_token: str) -> None:
        self._table.upsert(_get_latest_per_path(batch), commit_token)


def _get_latest_per_path(rows: DataFrame) -> DataFrame:
    return get_latest_rows(rows, ["path"], ATTEMPT_ORDER)
