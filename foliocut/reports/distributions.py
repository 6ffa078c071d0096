"""Per-volume distributions of file sizes and page counts, and distinct file counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    col,
    date_from_unix_date,
    desc,
    explode,
    floor,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    hll_union_agg,
    length,
    lit,
    map_from_arrays,
    percentile_approx,
    row_number,
    substring_index,
    trunc,
    unix_seconds,
    when,
    xxhash64,
)

from foliocut.history.attempts import current_profiles

# The relative rank error of an approximate percentile is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 5000
# 2**14 HyperLogLog registers: nearly exact up to 1,000 values, then a standard error of 0.8%.
_SKETCH_BITS = 14


def compute_page_histogram(history: DataFrame) -> DataFrame:
    """Count files per volume in power-of-two page buckets, with the cumulative share of files."""
    pages = col("total_pages").cast("bigint")
    next_power = call_function(
        "shiftleft", lit(1).cast("bigint"), length(F.bin(pages - 1))
    )
    buckets = (
        current_profiles(history, "volume", "total_pages")
        .filter(pages >= 0)
        .groupBy(
            "volume", when(pages <= 1, pages).otherwise(next_power).alias("up_to_pages")
        )
        .agg(F.count("*").alias("files"), F.sum(pages).alias("pages"))
    )
    # Each window partition has one row per bucket, so at most 33 rows.
    window = Window.partitionBy("volume")
    cumulative_files = F.sum("files").over(window.orderBy("up_to_pages"))
    return buckets.withColumn(
        "cumulative_share", cumulative_files / F.sum("files").over(window)
    )


def get_largest_files_per_volume(history: DataFrame, count: int = 10) -> DataFrame:
    """Return the `count` largest files in each volume.

    Spark applies the rank filter in every task before the shuffle, so even the largest volume
    shuffles only `count` rows per task.
    """
    size_window = Window.partitionBy("volume").orderBy(desc("size_bytes"), "path")
    bytes_per_page = when(
        col("total_pages") > 0, col("size_bytes") / col("total_pages")
    )
    return (
        current_profiles(history, "volume", "size_bytes", "total_pages")
        .filter(col("size_bytes").isNotNull())
        .withColumn("size_rank", row_number().over(size_window))
        .filter(col("size_rank") <= count)
        .withColumn("bytes_per_page", bytes_per_page)
        .select(
            "volume", "size_rank", "path", "size_bytes", "total_pages", "bytes_per_page"
        )
    )


def estimate_percentiles(
    history: DataFrame, percents: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate size and page count percentiles over all rows per volume, using quantile sketches."""
    fractions = [percent / 100 for percent in percents]
    summaries = (
        history.unpivot("volume", ["size_bytes", "total_pages"], "measure", "value")
        .filter(col("value").isNotNull())
        .groupBy("volume", "measure")
        .agg(
            F.count("*").alias("n"),
            percentile_approx("value", fractions, _RANK_ACCURACY).alias("estimates"),
        )
    )
    percentile_map = map_from_arrays(lit(list(percents)), "estimates")
    return summaries.select(
        "*", explode(percentile_map).alias("pct", "estimate")
    ).select("volume", "measure", "pct", "n", col("estimate").cast("bigint"))


def estimate_distinct(history: DataFrame) -> DataFrame:
    """Estimate distinct paths and versions per volume, for each UTC month and for `all` time.

    The history is scanned once. The all-time estimates come from merging the monthly HLL sketches.
    """
    utc_day = date_from_unix_date(
        floor(unix_seconds("appended_at") / 86_400).cast("int")
    )
    monthly_df = history.groupBy("volume", trunc(utc_day, "month").alias("month")).agg(
        F.count("*").alias("table_rows"),
        hll_sketch_agg(xxhash64("path"), _SKETCH_BITS).alias("paths"),
        hll_sketch_agg(xxhash64("id"), _SKETCH_BITS).alias("versions"),
    )
    periods = array(substring_index(col("month").cast("string"), "-", 2), lit("all"))
    return (
        monthly_df.withColumn("period", explode(periods))
        .groupBy("volume", "period")
        .agg(
            F.sum("table_rows").alias("table_rows"),
            _estimate_sketch_union("paths").alias("paths"),
            _estimate_sketch_union("versions").alias("versions"),
        )
    )


def _estimate_sketch_union(sketch_col: str) -> Column:
    # Union the sketch with itself, because an unmerged sketch's estimate depends on row order.
    merged = hll_union_agg(sketch_col)
    return hll_sketch_estimate(hll_union(merged, merged))
