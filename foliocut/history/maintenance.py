"""History compaction and corrections. These return new DataFrames without modifying the table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, when

from foliocut.functions.outcomes import pages_kept
from foliocut.operators.groups import get_latest_rows
from foliocut.records import RECORD_COLUMNS


def compact(history_df: DataFrame) -> DataFrame:
    """Keep the latest row per job and file version, with a count of the rows merged into it.

    Duplicate versions within a job come from checkpoint resets and repeated appends.
    """
    columns = ["job_id", *RECORD_COLUMNS, "appended_at"]
    return get_latest_rows(
        history_df.select(*columns),
        ["job_id", "id"],
        ["appended_at"],
        F.min("appended_at").alias("first_appended_at"),
        count("*").alias("rows_merged"),
    ).select(*columns, "first_appended_at", "rows_merged")


def correct_trim_counts(history_df: DataFrame) -> DataFrame:
    """Set `pages_after_trim` to the copy's page count where legacy rows store the requested limit.

    The original value is preserved in `requested_pages`, and duplicate rows are dropped.
    """
    requested_pages = col("requested_pages")
    actual_pages = col("pages_after_trim")
    return (
        history_df.distinct()
        .withColumn("requested_pages", col("pages_after_trim"))
        .withColumn(
            "pages_after_trim", when(col("trimmed"), pages_kept(requested_pages))
        )
        .withColumn("pages_dropped", col("total_pages").cast("bigint") - actual_pages)
        .withColumn("corrected", ~actual_pages.eqNullSafe(requested_pages))
    )
