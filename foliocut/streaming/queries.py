"""Streaming jobs over a dataset's tables. Each processes all available data and returns a table.

State and results are written to `output_dir`, so later calls only process new data. If it is not
set, a temporary directory is used.
"""

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from foliocut.functions.outcomes import outcome
from foliocut.functions.paths import plain_path, relative_to
from foliocut.operators.listed import to_copy_inputs
from foliocut.operators.process import profile
from foliocut.records import PROFILE_AND_TRIM
from foliocut.session import output_folder, table_name_for
from foliocut.sources.dataset import read_table, stream_table, table_location
from foliocut.sources.store import FileStore
from foliocut.streaming.ingest import Ingest
from foliocut.streaming.job import IngestJob
from foliocut.streaming.monitors import ErrorRates, HourlyArrivals, UploadBursts
from foliocut.streaming.overdue import OverdueFiles
from foliocut.streaming.profiles import CurrentProfiles, NoticeIngest
from foliocut.streaming.progress import summarize_progress


def ingest_profile_then_trim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile the stored files as version 1, trim them as version 2, and return both versions."""
    folder = output_folder(spark, output_dir)
    profile_job = IngestJob(
        source=table_location(data_dir, "source_files"),
        source_kind="store",
        table=table_name_for(folder),
        state_dir=folder,
    )
    trim_job = replace(
        profile_job, version=2, mode=PROFILE_AND_TRIM, output_dir=f"{folder}/copies"
    )

    def run_job(job: IngestJob) -> DataFrame:
        ingest = Ingest(spark, job)
        ingest.run()
        return ingest.records().withColumn("version", lit(job.version))

    combined_df = run_job(profile_job).union(run_job(trim_job))
    return combined_df.select(
        "version", "path", "total_pages", "trimmed", "pages_after_trim"
    )


def ingest_progress(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Profile about a third of the stored files per batch and sum the batch metrics."""
    folder = output_folder(spark, output_dir)
    job = IngestJob(
        source=table_location(data_dir, "source_files"),
        source_kind="store",
        table=table_name_for(f"{folder}/progress"),
        state_dir=folder,
        max_files_per_batch=read_table(spark, data_dir, "source_files").count() // 3
        + 1,
    )
    ingest = Ingest(spark, job)
    ingest.run()
    return summarize_progress(ingest.progress()).drop("copies")


def stream_notice_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Deduplicate file notifications by path and profile each file once."""
    location = f"{output_folder(spark, output_dir)}/notice_ingest"
    table = NoticeIngest(spark, location, FileStore.sources(spark, data_dir))
    return table.refresh(stream_table(spark, data_dir, "file_notices")).select(
        plain_path("path").alias("plain_path"),
        outcome().alias("outcome"),
        "size_bytes",
        "total_pages",
    )


def stream_notice_trim(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim each notified file once, record it in a catalog table, and profile the copies."""
    folder = f"{output_folder(spark, output_dir)}/notice_trim"
    ingest = NoticeIngest(
        spark,
        folder,
        FileStore.sources(spark, data_dir),
        mode=PROFILE_AND_TRIM,
        output_dir=f"{folder}/copies",
        table=table_name_for(folder),
    )
    records = ingest.refresh(stream_table(spark, data_dir, "file_notices")).withColumns(
        {"outcome": outcome(), "source_bytes": col("size_bytes")}
    )
    return profile(
        to_copy_inputs(records, "outcome", "source_bytes", "trimmed")
    ).select(
        plain_path("source_path").alias("plain_path"),
        "outcome",
        col("source_bytes").alias("size_bytes"),
        col("source_pages").alias("total_pages"),
        "trimmed",
        relative_to(f"{folder}/copies", "path").alias("trimmed_path"),
        col("total_pages").alias("pages_after_trim"),
    )


def stream_current_profiles(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Maintain a table with the latest profile for each path."""
    table = CurrentProfiles(
        spark, f"{output_folder(spark, output_dir)}/latest_profiles"
    )
    return table.refresh(stream_table(spark, data_dir, "profile_history"))


def stream_hourly_arrivals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Count arriving files and bytes per volume and hour."""
    table = HourlyArrivals(spark, f"{output_folder(spark, output_dir)}/hourly_arrivals")
    return table.refresh(stream_table(spark, data_dir, "file_notices"))


def stream_upload_bursts(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Group file notifications into bulk uploads."""
    table = UploadBursts(spark, f"{output_folder(spark, output_dir)}/upload_bursts")
    return table.refresh(stream_table(spark, data_dir, "file_notices"))


def stream_error_rates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute each job's error rate over a one-week sliding window."""
    table = ErrorRates(spark, f"{output_folder(spark, output_dir)}/error_rates")
    return table.refresh(stream_table(spark, data_dir, "profile_history"))


def stream_overdue_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Report files with no profile record within one day of their notification."""
    table = OverdueFiles(spark, f"{output_folder(spark, output_dir)}/overdue_files")
    return table.refresh(
        stream_table(spark, data_dir, "file_notices"),
        stream_table(spark, data_dir, "profile_history"),
    )
