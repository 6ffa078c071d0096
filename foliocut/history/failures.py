"""Failure and recovery metrics by volume and path."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, count_if, struct, when

from foliocut.functions.outcomes import failed, outcome
from foliocut.history.attempts import deduplicate_attempts
from foliocut.operators.groups import skew_safe_left_join
from foliocut.records import ATTEMPT_ORDER


def summarize_outcomes_by_volume(history_df: DataFrame) -> DataFrame:
    """Count attempts and distinct paths per volume and outcome, with each outcome's share."""
    labelled_df = history_df.withColumn("outcome", outcome())
    counts_df = (
        deduplicate_attempts(labelled_df, "volume", "outcome", "path")
        .groupBy("volume", "outcome")
        .agg(
            count("*").alias("attempts"),
            count_distinct("path").alias("paths"),
            F.max("appended_at").alias("last_seen"),
        )
    )
    # Each window partition has one row per outcome, so at most five rows.
    share = col("attempts") / F.sum("attempts").over(Window.partitionBy("volume"))
    return counts_df.select(
        "volume", "outcome", "attempts", "paths", share.alias("share"), "last_seen"
    )


def summarize_recoveries(history_df: DataFrame) -> DataFrame:
    """Report whether each path that ever failed recovered, and whether the file changed first."""
    attempt = col("attempt")
    first_failure = col("first_failure")
    attempt_struct = struct(
        *ATTEMPT_ORDER, "modification_time", failed().alias("failed")
    )
    # The filter gives both sides of the salted join the same subplan, so they reuse one shuffle.
    attempts_df = (
        history_df.filter("path IS NOT NULL")
        .select("path", attempt_struct.alias("attempt"))
        .distinct()
    )
    first_failure_agg = F.min(attempt_struct).alias("first_failure")
    first_failures_df = (
        history_df.filter(failed()).groupBy("path").agg(first_failure_agg)
    )
    joined_df = skew_safe_left_join(
        attempts_df, first_failures_df, ["path"], ["attempt"]
    )
    failed_path_attempts_df = joined_df.filter(first_failure.isNotNull())
    path_stats_df = failed_path_attempts_df.groupBy("path", "first_failure").agg(
        count("*").alias("attempts"),
        count_if(attempt.failed).alias("failures"),
        F.min(when(~attempt.failed & (attempt > first_failure), attempt)).alias(
            "recovery"
        ),
        F.max(attempt).failed.alias("still_failing"),
    )
    recovery = col("recovery")
    return path_stats_df.select(
        "path",
        "attempts",
        "failures",
        first_failure.appended_at.alias("first_failed_at"),
        recovery.appended_at.alias("recovered_at"),
        (recovery.modification_time != first_failure.modification_time).alias(
            "file_changed"
        ),
        "still_failing",
    )
