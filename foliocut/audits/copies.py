"""Reconcile the trimmed copies recorded in the history with the copies in storage."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    col,
    count,
    count_if,
    struct,
    try_divide,
    when,
)

from foliocut.functions.outcomes import failed, pages_kept
from foliocut.functions.paths import plain_path
from foliocut.history.attempts import get_copy_claims, get_latest_claims
from foliocut.operators.documents import map_documents
from foliocut.operators.groups import (
    join_key_aggregates,
    broadcast_if_small,
    get_latest_rows,
    skew_safe_left_join,
)
from foliocut.records import ATTEMPT_ORDER, PROFILE_AND_TRIM
from foliocut.session import materialize


def profile_copies(copies_df: DataFrame) -> DataFrame:
    """Return each stored file's `copy_path`, `copy_bytes` and `copy_pages`, for any extension."""
    return map_documents(copies_df, any_name=True).select(
        plain_path("path").alias("copy_path"),
        col("length").alias("copy_bytes"),
        col("total_pages").alias("copy_pages"),
    )


def reconcile_copy_status(history_df: DataFrame, copies_df: DataFrame) -> DataFrame:
    """Return a status for every copy path found in the history, in storage, or in both."""
    claims_df = get_latest_claims(history_df, "total_pages", "pages_after_trim")
    expected_pages = pages_kept(col("pages_after_trim"))
    actual_pages = col("copy_pages")
    status = (
        when(col("copy_bytes").isNull(), "missing")
        .when(col("id").isNull(), "orphan")
        .when(actual_pages.isNull(), "broken")
        .when(actual_pages != expected_pages, "wrong_pages")
        .otherwise("ok")
    )
    return claims_df.join(profile_copies(copies_df), "copy_path", "full").select(
        "copy_path",
        status.alias("status"),
        expected_pages.alias("expected_pages"),
        actual_pages.alias("actual_pages"),
    )


def overwritten(history_df: DataFrame) -> DataFrame:
    """Find files whose copy was overwritten by another file, along with the latest writer."""
    writers_df = (
        get_copy_claims(history_df)
        .groupBy("trimmed_path", "path")
        .agg(F.max(struct(*ATTEMPT_ORDER)).alias("claim"))
    )
    # The key can be skewed: a common name such as scan.pdf can have any number of writers.
    with_owner_df = join_key_aggregates(
        writers_df,
        ["trimmed_path"],
        ["path"],
        F.max(struct("claim", "path")).alias("owner"),
    )
    return with_owner_df.filter(col("path") != col("owner.path")).select(
        "trimmed_path",
        "path",
        col("claim.appended_at").alias("written_at"),
        col("owner.path").alias("owner_path"),
        col("owner.claim.appended_at").alias("owner_written_at"),
    )


def find_outdated_copies(
    history_df: DataFrame, listing_df: DataFrame, copy_listing_df: DataFrame
) -> DataFrame:
    """Find stored copies whose source has since been overwritten or removed, without opening files.

    Checkpointed paths are never reprocessed, so nothing else would refresh or retire these copies.
    A source may itself be a copy, so it is looked up in both listings.
    """
    stored_df = copy_listing_df.select(
        plain_path("path").alias("copy_path"), col("length").alias("copy_bytes")
    )
    stored_claims_df = materialize(
        get_latest_claims(history_df, "path", "modification_time")
        .join(stored_df, "copy_path")
        .withColumn("source_path", plain_path("path"))
    )
    current_versions_df = (
        listing_df.select("path", "modification_time")
        .union(copy_listing_df.select("path", "modification_time"))
        .groupBy(plain_path("path").alias("source_path"))
        .agg(F.max("modification_time").alias("present_version"))
    )
    copied_version = col("modification_time")
    current_version = col("present_version")
    return (
        skew_safe_left_join(
            stored_claims_df, current_versions_df, ["source_path"], ["copy_path"]
        )
        .filter(~current_version.eqNullSafe(copied_version))
        .select(
            "copy_path",
            "copy_bytes",
            "source_path",
            when(current_version.isNull(), "source_gone")
            .otherwise("source_changed")
            .alias("cause"),
            copied_version.alias("copied_version"),
            "present_version",
        )
    )


def find_uncopied_files(history_df: DataFrame, settings_df: DataFrame) -> DataFrame:
    """Find readable files in trim jobs whose latest version has no copy, along with the cause."""
    trim_jobs_df = settings_df.filter(col("mode") == PROFILE_AND_TRIM).select("job_id")
    attempts_df = (
        history_df.join(broadcast_if_small(trim_jobs_df), "job_id", "left_semi")
        .withColumn("failed", failed())
        .select(
            "path",
            *ATTEMPT_ORDER,
            "modification_time",
            "total_pages",
            "trimmed",
            "failed"
        )
    )
    versions_df = get_latest_rows(
        attempts_df,
        ["job_id", "path", "id"],
        ["appended_at"],
        bool_or("trimmed").alias("copied"),
    )
    latest_df = get_latest_rows(versions_df, ["job_id", "path"], ["appended_at", "id"])
    cause = when(col("failed"), "write_failed").otherwise("profiled_only")
    return latest_df.filter(col("total_pages").isNotNull() & ~col("copied")).select(
        "job_id", "path", "modification_time", "total_pages", cause.alias("cause")
    )


def compute_savings_by_job(
    history_df: DataFrame, copy_listing_df: DataFrame
) -> DataFrame:
    """Compute the pages and bytes saved by each job's stored copies, without opening them."""
    metric_cols = ["size_bytes", "total_pages", "pages_after_trim"]
    stored_df = copy_listing_df.select(plain_path("path").alias("copy_path"), "length")
    pages_dropped = col("total_pages").cast("bigint") - pages_kept(
        col("pages_after_trim")
    )
    job_totals_df = (
        get_latest_claims(history_df, *metric_cols)
        .dropna(subset=metric_cols)
        .join(stored_df, "copy_path")
        .groupBy("job_id")
        .agg(
            count("*").alias("copies"),
            F.sum("size_bytes").alias("original_bytes"),
            F.sum("length").alias("copy_bytes"),
            F.sum(pages_dropped).alias("pages_dropped"),
            count_if(col("length") > col("size_bytes")).alias("grown"),
        )
    )
    bytes_saved = col("original_bytes") - col("copy_bytes")
    return job_totals_df.withColumn(
        "saved_share", try_divide(bytes_saved, "original_bytes")
    )
