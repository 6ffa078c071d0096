"""Base views of the history table, shared by most jobs."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from foliocut.functions.paths import plain_path
from foliocut.operators.groups import get_latest_rows
from foliocut.records import ATTEMPT_ORDER


def deduplicate_attempts(history_df: DataFrame, *columns: str) -> DataFrame:
    """Return distinct attempts, selecting the `ATTEMPT_ORDER` columns and `columns`."""
    return history_df.select(*ATTEMPT_ORDER, *columns).distinct()


def current_profiles(history_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest attempt for each path, with the `ATTEMPT_ORDER` columns and `columns`."""
    return get_latest_rows(
        history_df.select("path", *ATTEMPT_ORDER, *columns), ["path"], ATTEMPT_ORDER
    )


def get_copy_claims(history_df: DataFrame) -> DataFrame:
    """Return claims (rows that record writing a copy), adding the normalized `copy_path`."""
    claims_df = history_df.filter(col("trimmed") & col("trimmed_path").isNotNull())
    return claims_df.withColumn("copy_path", plain_path("trimmed_path"))


def get_latest_claims(history_df: DataFrame, *columns: str) -> DataFrame:
    """Return the latest recorded write for each `copy_path`."""
    claims_df = get_copy_claims(history_df).select(
        "copy_path", *ATTEMPT_ORDER, *columns
    )
    return get_latest_rows(claims_df, ["copy_path"], ATTEMPT_ORDER)
