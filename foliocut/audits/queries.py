"""Read-only audit queries over a dataset."""

from pyspark.sql import DataFrame, SparkSession

from foliocut.audits import arrivals, copies, lineage
from foliocut.sources.dataset import read_history, read_table
from foliocut.sources.store import FileStore


def reconcile_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which copies are missing, orphaned, unreadable or have the wrong page count."""
    copies_df = FileStore.copies(spark, data_dir).files()
    return copies.reconcile_copy_status(read_history(spark, data_dir), copies_df)


def overwritten_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find trimmed files whose copy was overwritten by another file with the same name."""
    return copies.overwritten(read_history(spark, data_dir))


def outdated_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stored copies whose source was overwritten or removed after they were written."""
    return copies.find_outdated_copies(
        read_history(spark, data_dir),
        read_table(spark, data_dir, "source_files"),
        read_table(spark, data_dir, "trimmed_copies"),
    )


def missed_trims(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find files that trim jobs processed but never copied."""
    settings_df = read_table(spark, data_dir, "job_settings")
    return copies.find_uncopied_files(read_history(spark, data_dir), settings_df)


def trim_byte_savings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the pages and bytes saved by each job's copies relative to their originals."""
    copy_listing_df = read_table(spark, data_dir, "trimmed_copies")
    return copies.compute_savings_by_job(read_history(spark, data_dir), copy_listing_df)


def copy_lineage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace each copy to its original across any number of jobs."""
    return lineage.trace_copy_lineage(read_history(spark, data_dir))


def ingest_backlog(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize, per volume, files pending ingestion and files a checkpoint will always skip."""
    return arrivals.summarize_backlog(
        read_table(spark, data_dir, "source_files"),
        read_history(spark, data_dir),
        read_table(spark, data_dir, "file_notices"),
    )


def ingest_lag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the lag from file notification to ingestion for each volume."""
    notices_df = read_table(spark, data_dir, "file_notices")
    return arrivals.compute_lag_by_volume(notices_df, read_history(spark, data_dir))
