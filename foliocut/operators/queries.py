"""Batch jobs that profile, trim and triage the stored files of a dataset.

Jobs that write output accept an `output_dir`, which defaults to a scratch directory.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit

from foliocut.functions.outcomes import failed, outcome
from foliocut.functions.paths import relative_to, tree_destination
from foliocut.operators.inspection import (
    compute_content_digests,
    compute_trim_losses,
    extract_page_contents,
)
from foliocut.operators.listed import to_copy_inputs, once_per_file
from foliocut.operators.process import (
    to_records,
    process,
    profile,
    require_copies_written,
    trim,
)
from foliocut.operators.triage import quarantine, salvage
from foliocut.session import materialize, output_folder, generate_unique_name
from foliocut.sources.dataset import read_table, table_location
from foliocut.sources.store import FileStore
from foliocut.sources.tasks import coalesce_results, use_small_scan_splits


def profile_stored_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and page count, or the error, for every stored file."""
    records = process(FileStore.sources(spark, data_dir).files())
    return records.withColumn("failed", failed()).select(
        "id",
        "modification_time",
        "path",
        "size_bytes",
        "total_pages",
        "failed",
        "error",
    )


def profile_delivered_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile a landing zone, accepting PDFs with a corrupt xref index if all pages are intact."""
    files = FileStore(spark, table_location(data_dir, "delivered_files")).files()
    return profile(files, repair=True).select(
        "path", outcome().alias("outcome"), "size_bytes", "total_pages", "error"
    )


def trim_stored_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy every PDF's first ten pages to a mirrored directory tree, and profile the copies."""
    output_root = output_folder(spark, output_dir)
    records = _trim_into(FileStore.sources(spark, data_dir), output_root)
    return profile(to_copy_inputs(records, "trimmed")).select(
        col("source_path").alias("path"),
        col("source_pages").alias("total_pages"),
        "trimmed",
        relative_to(output_root, "path").alias("trimmed_path"),
        col("total_pages").alias("pages_after_trim"),
        col("size_bytes").alias("copy_bytes"),
    )


def trim_long_files_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim only PDFs over ten pages, and return the path consumers should read for each PDF.

    If a copy cannot be written, the profile table is saved with the error and the job fails,
    so that consumers are never pointed to a file that exceeds the limit.
    """
    output_root = output_folder(spark, output_dir)
    destination = tree_destination(lit(f"{output_root}/trimmed"), "path")
    results = trim(
        FileStore.sources(spark, data_dir).files(), destination, only_longer=True
    )
    records = materialize(
        coalesce_results(to_records(results)),
        f"{output_root}/{generate_unique_name('profiles')}",
    )
    require_copies_written(records)
    return records.filter(col("total_pages").isNotNull()).select(
        "path",
        "total_pages",
        "trimmed",
        coalesce(relative_to(f"{output_root}/", "trimmed_path"), "path").alias(
            "read_path"
        ),
        coalesce("pages_after_trim", "total_pages").alias("pages_to_read"),
    )


def trim_accounting(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim, and report the legacy `pages_after_trim` (the limit) with each copy's actual count."""
    output_root = output_folder(spark, output_dir)
    records = _trim_into(
        FileStore.sources(spark, data_dir), output_root, report_limit=True
    )
    return profile(to_copy_inputs(records, "trimmed", "pages_after_trim")).select(
        col("source_path").alias("path"),
        "trimmed",
        relative_to(output_root, "path").alias("trimmed_path"),
        "pages_after_trim",
        col("total_pages").alias("copy_pages"),
    )


def retrim_copies(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim existing copies to three pages, and compute content digests of the written files."""
    output_root = output_folder(spark, output_dir)
    records = _trim_into(FileStore.copies(spark, data_dir), output_root, max_pages=3)
    return compute_content_digests(to_copy_inputs(records)).select(
        col("source_path").alias("path"),
        col("source_pages").alias("pages_before"),
        col("total_pages").alias("pages_after"),
        "content_md5",
    )


def trimmed_page_contents(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim every PDF, then return one row per page of each written copy for validation."""
    records = _trim_into(
        FileStore.sources(spark, data_dir), output_folder(spark, output_dir)
    )
    return extract_page_contents(to_copy_inputs(records)).select(
        col("source_path").alias("path"),
        "page_no",
        "content_md5",
        "width",
        "height",
        "rotation",
        "image_bytes",
    )


def trim_losses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report what each readable PDF would lose if trimmed to ten pages."""
    losses_df = compute_trim_losses(FileStore.sources(spark, data_dir).files())
    return losses_df.filter(col("total_pages").isNotNull()).select(
        "path",
        "pages_dropped",
        "links_cut",
        "loses_info",
        "loses_outline",
        "loses_attachments",
    )


def profile_listed_paths(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the profile, or the error, for the file referenced by each notice."""
    notices = read_table(spark, data_dir, "file_notices")
    # Salt by row index so that duplicate notices can also be spread across tasks.
    indexed_notices = notices.select("notice_id", "path", "_metadata.row_index")
    profiled_df = once_per_file(
        indexed_notices, profile, FileStore.sources(spark, data_dir), ["row_index"]
    )
    return profiled_df.select(
        "notice_id",
        "path",
        outcome().alias("outcome"),
        "size_bytes",
        "total_pages",
        "error",
    )


def trim_listed_paths(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Trim each file referenced by a notice once, and return the result for each notice."""
    output_root = output_folder(spark, output_dir)
    notices = (
        read_table(spark, data_dir, "file_notices")
        .select("notice_id", "path")
        .distinct()
    )
    trimmed_df = once_per_file(
        notices,
        lambda files: trim(files, tree_destination(lit(output_root), "path")),
        FileStore.sources(spark, data_dir),
        ["notice_id"],
    )
    return trimmed_df.select(
        "notice_id",
        outcome().alias("outcome"),
        "total_pages",
        relative_to(output_root, "trimmed_path").alias("trimmed_path"),
        "pages_after_trim",
    )


def quarantine_bad_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Quarantine the files that cannot be profiled, partitioned by reason, and list them."""
    location = f"{output_folder(spark, output_dir)}/quarantine"
    quarantined_df = quarantine(FileStore.sources(spark, data_dir).files(), location)
    return quarantined_df.select("path", "volume", "length", "reason")


def salvage_damaged_files(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Rebuild the first pages of damaged PDFs, and report the recovery result for each file."""
    output_root = output_folder(spark, output_dir)
    files = FileStore.sources(spark, data_dir).files()
    return materialize(
        coalesce_results(salvage(files, tree_destination(lit(output_root), "path")))
    ).select(
        "path",
        "volume",
        "size_bytes",
        "reason",
        "method",
        "declared_pages",
        "recovered_pages",
        relative_to(output_root, "salvaged_path").alias("salvaged_path"),
        "salvaged_pages",
        "error",
    )


def _trim_into(store: FileStore, output_root: str, **options) -> DataFrame:
    results = trim(store.files(), tree_destination(lit(output_root), "path"), **options)
    projected_df = results.select(
        "path", "total_pages", "trimmed", "trimmed_path", "pages_after_trim"
    )
    with use_small_scan_splits(store.spark):
        return materialize(coalesce_results(projected_df))
