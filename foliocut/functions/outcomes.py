"""Expressions over the columns of a metadata record."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, when

from foliocut.records import NOT_A_PDF, NOT_FOUND


def failed() -> Column:
    """Return whether the attempt failed. An empty error string also counts as a failure."""
    return col("error").isNotNull()


def outcome() -> Column:
    """Classify the attempt as not_pdf, not_found, unreadable, write_failed or ok."""
    error = col("error")
    return (
        when(error.isNull(), "ok")
        .when(error == NOT_A_PDF, "not_pdf")
        .when(error.startswith(NOT_FOUND), "not_found")
        .when(col("total_pages").isNull(), "unreadable")
        .otherwise("write_failed")
    )


def trim_outcome() -> Column:
    """Classify the trim result as trimmed, bad_file or write_failed."""
    return (
        when(col("total_pages").isNull(), "bad_file")
        .when(col("trimmed"), "trimmed")
        .otherwise("write_failed")
    )


def pages_kept(limit: Column | int) -> Column:
    """Return the smaller of `total_pages` and `limit`. Unlike `least`, this propagates nulls."""
    total_pages = col("total_pages")
    limit = lit(limit)
    return when(total_pages <= limit, total_pages).when(total_pages > limit, limit)


def total(column: Column | str) -> Column:
    """Sum a column, returning 0 instead of null when it has no non-null values."""
    return coalesce(F.sum(column), lit(0))
