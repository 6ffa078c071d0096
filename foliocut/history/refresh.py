"""Refresh metadata tables by comparing them with the source files, without a checkpoint.

A checkpoint never revisits a path, so it misses overwritten files and never retries failed ones.
These jobs use metadata alone to decide which files need processing, and open only those.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    current_timestamp,
    greatest,
    lit,
    timestamp_micros,
    unix_micros,
    when,
)

from foliocut.functions.outcomes import failed
from foliocut.functions.paths import file_id
from foliocut.history.attempts import current_profiles
from foliocut.operators.groups import get_latest_rows
from foliocut.operators.listed import locate_files
from foliocut.operators.process import to_records, process, profile
from foliocut.session import materialize, generate_unique_name
from foliocut.sources.store import FileStore
from foliocut.sources.tables import AppendTable, UpsertTable
from foliocut.sources.tasks import coalesce_results


def insert_new_versions(table: AppendTable, store: FileStore) -> str:
    """Profile and append file versions whose id is not in `table`. Returns the commit name."""
    versions = store.listing().withColumn("id", file_id("modification_time", "path"))
    new_versions = versions.join(
        table.read().select("id").distinct(), "id", "left_anti"
    )
    files = store.arrange(new_versions.select("path", "modification_time", "stored_at"))
    return table.append(coalesce_results(process(files)))


def retry_failures(
    history: AppendTable,
    store: FileStore | None = None,
    operator: Callable[[DataFrame], DataFrame] = profile,
) -> DataFrame:
    """Reprofile each path whose latest attempt failed, and append the new attempts.

    Files are read from `store`, or from the file system if it is None. Each new row inherits the
    job and volume of the failed attempt. Returns the new rows, each with its `old_error`.
    To also write the copies that failed attempts did not produce, pass an `operator` that trims.
    """
    latest = current_profiles(history.read(), "modification_time", "volume", "error")
    failed_attempts = latest.filter(failed()).withColumnRenamed("error", "old_error")
    # Timestamp the retry after the failure so that it is the latest attempt despite clock skew.
    min_retry_time = timestamp_micros(unix_micros("appended_at") + 1)
    retried = operator(locate_files(failed_attempts, store)).withColumns(
        {
            "modification_time": coalesce("stored_time", "modification_time"),
            "appended_at": greatest(current_timestamp(), min_retry_time),
        }
    )
    records = to_records(retried, "volume", "job_id", "appended_at", "old_error")
    attempts = materialize(coalesce_results(records))
    history.append(attempts)
    return attempts


class ProfileIndex:
    """A persistent table of the current profile per path, updated from a file store by `sync`.

    `action` is the file's status in the last sync: `inserted`, `updated`, `unchanged` or `gone`.
    Deleted files are soft-deleted: they are marked `gone` and keep their last profile.
    """

    PROFILE_COLUMNS = ("modification_time", "size_bytes", "total_pages", "error")
    _SCHEMA = (
        "path string, modification_time timestamp, size_bytes bigint, total_pages int, "
        "error string, action string, sync_id string"
    )

    def __init__(self, spark: SparkSession, location: str):
        self._table = UpsertTable(
            spark,
            location,
            self._SCHEMA,
            lambda df: get_latest_rows(df, ["path"], ["commit"]),
        )

    def seed(self, history: DataFrame) -> None:
        """Initialize the index from each path's latest attempt. No-op if already initialized."""
        if self._table.last_token() is None:
            latest = current_profiles(history, *self.PROFILE_COLUMNS)
            self._upsert(latest.withColumn("action", lit("unchanged")))

    def sync(self, store: FileStore) -> None:
        """Profile new and overwritten files and mark deleted ones, in a single commit."""
        source = store.listing().select(
            "path", "stored_at", col("modification_time").alias("stored_time")
        )
        target = self._table.read().withColumn("was_gone", col("action") == "gone")
        action = (
            when(col("stored_at").isNull(), "gone")
            .when(col("was_gone").isNull(), "inserted")
            .when(col("stored_time").eqNullSafe(col("modification_time")), "unchanged")
            .otherwise("updated")
        )
        compared = target.join(source, "path", "full").withColumn("action", action)
        needs_profile = col("action").isin("inserted", "updated")
        existence_changed = col("was_gone") != (col("action") == "gone")
        changes = materialize(compared.filter(needs_profile | existence_changed))

        changed_files = changes.filter(needs_profile).select(
            "path", "action", "stored_at", col("stored_time").alias("modification_time")
        )
        status_updates = changes.filter(~needs_profile).select(
            "path", "action", *self.PROFILE_COLUMNS
        )
        self._upsert(
            coalesce_results(profile(store.arrange(changed_files))).unionByName(
                status_updates
            )
        )

    def read(self) -> DataFrame:
        """Return one row per path, as of the last sync."""
        is_action_current = (col("action") == "gone") | (
            col("sync_id") == self._table.last_token()
        )
        action = when(is_action_current, col("action")).otherwise("unchanged")
        return self._table.read().select(
            "path", action.alias("action"), *self.PROFILE_COLUMNS
        )

    def _upsert(self, df: DataFrame) -> None:
        sync_id = generate_unique_name("sync")
        self._table.upsert(df.withColumn("sync_id", lit(sync_id)), sync_id)
