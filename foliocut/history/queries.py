"""Jobs that read, rewrite and refresh a dataset's metadata history.

The source dataset is never modified. Jobs that write create a new version in `output_dir`, or in
a temporary directory if it is not set. The merge, retry and upsert jobs bootstrap their table from
the history once; later runs with the same `output_dir` reuse it without rereading the history.
"""

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct, count_if, lit

from foliocut.functions.outcomes import failed, outcome, total
from foliocut.history import (
    failures,
    maintenance,
    publishing,
    refresh,
    results,
    timelines,
)
from foliocut.records import HISTORY_SCHEMA, RECORD_COLUMNS, RECORD_SCHEMA
from foliocut.session import output_folder, table_name_for, write_version
from foliocut.sources.dataset import read_history, read_table
from foliocut.sources.store import FileStore
from foliocut.sources.tables import AppendTable

ARCHIVE_END = datetime(2025, 1, 1, tzinfo=UTC)


def read_results(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    table: str | None = None,
) -> DataFrame:
    """Publish the records as the catalog table `table` and read them back by that name."""
    location = f"{output_folder(spark, output_dir)}/records"
    table_name = table or table_name_for(location)
    return publishing.publish(read_history(spark, data_dir), table_name, location)


def publish_job_tables(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    archive_end: datetime = ARCHIVE_END,
) -> DataFrame:
    """Publish each job's records to its configured table and return per-table totals.

    Records appended before `archive_end` are published first. A second publish receives all
    records and adds the remainder. Totals come from a new reader given only the location.
    """
    location = f"{output_folder(spark, output_dir)}/job_tables"
    settings = read_table(spark, data_dir, "job_settings")
    records = publishing.with_table_names(read_history(spark, data_dir), settings)
    for batch in (records.filter(col("appended_at") < lit(archive_end)), records):
        publishing.PublishedTables(spark, location).publish(batch)
    reader = publishing.PublishedTables(spark, location)
    by_table = reader.read(*reader.names()).groupBy("table_name")
    return by_table.agg(
        count("*").alias("table_rows"),
        count("error").alias("errors"),
        count_if("trimmed").alias("trimmed_files"),
        count_distinct("id").alias("versions"),
        total("size_bytes").alias("total_bytes"),
        total("total_pages").alias("pages"),
    )


def failed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the records of all failed attempts."""
    return results.failures(read_history(spark, data_dir)).select(*RECORD_COLUMNS)


def trimmed_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all records for which a trimmed copy was written."""
    return results.filter_copied_records(read_history(spark, data_dir)).select(
        *RECORD_COLUMNS
    )


def preview_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return up to five arbitrary records for spot-checking a run."""
    return results.preview(read_history(spark, data_dir).select(*RECORD_COLUMNS))


def compact_history(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the history with one row per job and file version."""
    compacted = maintenance.compact(read_history(spark, data_dir))
    return write_version(
        compacted, f"{output_folder(spark, output_dir)}/compacted_history"
    )


def migrate_trim_counts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a new history version with corrected page counts for copies, and report the changes."""
    corrected = maintenance.correct_trim_counts(read_history(spark, data_dir))
    return write_version(
        corrected, f"{output_folder(spark, output_dir)}/migrated_history"
    ).select(
        "id",
        "job_id",
        "appended_at",
        "size_bytes",
        "total_pages",
        "requested_pages",
        "pages_after_trim",
        "pages_dropped",
        "corrected",
    )


def merge_new_versions(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Insert missing file versions into a table bootstrapped from the history."""
    table = _bootstrap_table_from_history(
        spark, data_dir, output_dir, "merged_records", RECORD_SCHEMA
    )
    commit = refresh.insert_new_versions(table, FileStore.sources(spark, data_dir))
    return table.read_with_commits().select(
        "id",
        "path",
        "size_bytes",
        "total_pages",
        failed().alias("failed"),
        (col("commit") == commit).alias("inserted"),
    )


def retry_failed_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Retry files whose latest attempt failed, appending the results to a copy of the history."""
    table = _bootstrap_table_from_history(
        spark, data_dir, output_dir, "retried_history", HISTORY_SCHEMA
    )
    return refresh.retry_failures(table, FileStore.sources(spark, data_dir)).select(
        "path", "old_error", outcome().alias("outcome"), "size_bytes", "total_pages"
    )


def upsert_current_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Sync the per-path profile table with the source files and report each path's action."""
    index = refresh.ProfileIndex(
        spark, f"{output_folder(spark, output_dir)}/current_profiles"
    )
    index.seed(read_history(spark, data_dir))
    index.sync(FileStore.sources(spark, data_dir))
    return index.read().withColumn("failed", failed()).drop("error")


def file_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each path's versions with their validity intervals and page count changes."""
    return timelines.build_version_history(read_history(spark, data_dir))


def run_summaries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each job's commits, including reprocessed files and time since the prior commit."""
    return timelines.summarize_commits(read_history(spark, data_dir))


def error_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize all attempts by volume and outcome type."""
    return failures.summarize_outcomes_by_volume(read_history(spark, data_dir))


def failure_recovery(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether and how each path that ever failed later recovered."""
    return failures.summarize_recoveries(read_history(spark, data_dir))


def _bootstrap_table_from_history(
    spark: SparkSession, data_dir: str, output_dir: str | None, name: str, schema: str
) -> AppendTable:
    """Return a table with the history as its first commit. Idempotent: reruns reuse that commit."""
    table = AppendTable(spark, f"{output_folder(spark, output_dir)}/{name}", schema)
    table.append(read_history(spark, data_dir), "history")
    return table
