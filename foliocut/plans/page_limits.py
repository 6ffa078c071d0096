"""Choose a page limit based on the number of pages it would save.

Both jobs pre-aggregate to file counts per volume and page count. That table stays small at any
corpus size: a million distinct page counts would require half a trillion pages.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    lit,
    row_number,
    try_divide,
    when,
)

from foliocut.functions.numbers import integer_divide
from foliocut.functions.outcomes import pages_kept

DEFAULT_LIMITS = (1, 3, 5, 10, 20, 50, 100)


def compare_limits(
    profiles: DataFrame, limits: Sequence[int] = DEFAULT_LIMITS
) -> DataFrame:
    """Count the files that would be trimmed and the pages kept, per volume and page limit."""
    files = col("files")
    pages = col("total_pages")
    limit = col("page_limit")
    comparison_df = (
        _count_files_by_page_count(profiles.filter(pages.isNotNull()))
        .withColumn("page_limit", explode(lit(sorted(set(limits)))))
        .groupBy("volume", "page_limit")
        .agg(
            F.sum(files).alias("files"),
            F.sum(when(pages > limit, files).otherwise(0)).alias("files_cut"),
            F.sum(files * pages).alias("pages"),
            F.sum(files * pages_kept(limit)).alias("pages_kept"),
        )
    )
    pages_saved = col("pages") - col("pages_kept")
    return comparison_df.withColumn("saved_share", try_divide(pages_saved, "pages"))


def find_limit_for_budget(profiles: DataFrame, budget_percent: int = 50) -> DataFrame:
    """Find the largest limit per volume that keeps at most `budget_percent` of its pages.

    Between consecutive observed page counts, raising the limit by one adds one page per longer
    file. The result therefore lies in the interval below the first page count that exceeds the
    budget, and can be computed with a single division.
    """
    if not 0 <= budget_percent < 100:
        raise ValueError(
            f"the budget must be from 0 to 99 percent, not {budget_percent!r}"
        )
    files = col("files")
    pages = col("total_pages")
    volume_window = Window.partitionBy("volume")
    pages_desc_window = volume_window.orderBy(desc("total_pages"))
    untrimmed_pages = col("pages") - col("pages_of_cut")
    limit = integer_divide(col("budget") - untrimmed_pages, col("files_cut"))
    return (
        _count_files_by_page_count(profiles.filter(pages > 0))
        .withColumn("pages", F.sum(files * pages).over(volume_window))
        .withColumn("budget", integer_divide(col("pages") * budget_percent, 100))
        .withColumn("files_cut", F.sum(files).over(pages_desc_window))
        .withColumn("pages_of_cut", F.sum(files * pages).over(pages_desc_window))
        .filter(untrimmed_pages + pages * col("files_cut") > col("budget"))
        .withColumn("position", row_number().over(volume_window.orderBy("total_pages")))
        .filter(col("position") == 1)
        .select(
            "volume",
            "pages",
            "budget",
            limit.cast("int").alias("page_limit"),
            (untrimmed_pages + limit * col("files_cut")).alias("pages_kept"),
            "files_cut",
        )
    )


def _count_files_by_page_count(profiles: DataFrame) -> DataFrame:
    return profiles.groupBy("volume", "total_pages").agg(count("*").alias("files"))
