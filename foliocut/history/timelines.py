"""File version histories and per-job commit timelines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, min_by, struct, when

from foliocut.functions.numbers import epoch_hours, seconds_between
from foliocut.functions.outcomes import failed, total
from foliocut.history.attempts import deduplicate_attempts
from foliocut.operators.groups import is_hot_key, apply_blockwise_window
from foliocut.records import ATTEMPT_ORDER
from foliocut.session import materialize


def build_version_history(history: DataFrame) -> DataFrame:
    """Return each path's versions with their validity intervals and page count changes.

    Versions are ordered by first-seen time, so a restored older file counts as a new version.
    """
    pages = col("total_pages")
    latest_page_count = F.max(when(pages.isNotNull(), struct(*ATTEMPT_ORDER, pages)))[
        "total_pages"
    ]
    versions = history.groupBy("path", "modification_time").agg(
        F.min("appended_at").alias("valid_from"), latest_page_count.alias("total_pages")
    )
    windowed = apply_blockwise_window(
        versions,
        ["path"],
        ["valid_from", "modification_time"],
        when(is_hot_key(history, "path"), epoch_hours("valid_from")),
        running={"version_no": lit(1)},
        neighbours=["valid_from", "total_pages"],
    )
    return windowed.select(
        "path",
        "modification_time",
        col("version_no").cast("int"),
        "valid_from",
        col("following.valid_from").alias("valid_to"),
        "total_pages",
        (pages.cast("bigint") - col("previous.total_pages")).alias("page_change"),
    )


def summarize_commits(history: DataFrame) -> DataFrame:
    """Summarize each job's commits: totals, reprocessed work and time since the previous commit.

    Reprocessed counts are totals minus first occurrences, which avoids joining rows to versions.
    """
    attempts = deduplicate_attempts(
        history.withColumn("failed", failed()), "total_pages", "failed"
    )
    first_occurrences = (
        history.groupBy("job_id", "id")
        .agg(
            F.min("appended_at").alias("appended_at"),
            min_by("total_pages", "appended_at").alias("first_pages"),
        )
        .withColumn("is_first", lit(True))
    )
    commits = (
        attempts.unionByName(first_occurrences, allowMissingColumns=True)
        .groupBy("job_id", "appended_at")
        .agg(
            count("failed").alias("files"),
            count_if("failed").alias("errors"),
            total("total_pages").alias("pages"),
            (count("failed") - count("is_first")).alias("repeated_files"),
            (total("total_pages") - total("first_pages")).alias("repeated_pages"),
        )
    )
    windowed = apply_blockwise_window(
        materialize(commits),
        ["job_id"],
        ["appended_at"],
        epoch_hours("appended_at"),
        running={"files_so_far": col("files")},
        neighbours=["appended_at"],
    )
    gap = seconds_between("previous.appended_at", "appended_at")
    return windowed.select(*commits.columns, gap.alias("gap_seconds"), "files_so_far")
