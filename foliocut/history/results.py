"""Common queries on a metadata table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, count_distinct

from foliocut.functions.outcomes import failed


def failures(records: DataFrame) -> DataFrame:
    """Return the records that have an error."""
    return records.filter(failed())


def filter_copied_records(records: DataFrame) -> DataFrame:
    """Return the records for which a trimmed copy was written."""
    return records.filter("trimmed")


def count_rows_per_path(records: DataFrame) -> DataFrame:
    """Count rows and distinct versions per path. Checkpoint resets increase only the row count."""
    return records.groupBy("path").agg(
        count("*").alias("table_rows"),
        count_distinct("id").alias("distinct_ids"),
        F.max("total_pages").alias("total_pages"),
    )


def preview(records: DataFrame, num_rows: int = 5) -> DataFrame:
    """Return up to `num_rows` records, unsorted so that Spark can stop scanning early."""
    return records.limit(num_rows)
