"""Ingestion backlog and lag metrics."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_if, lit, when

from foliocut.functions.numbers import seconds_between, integer_divide
from foliocut.functions.outcomes import total
from foliocut.functions.paths import plain_path
from foliocut.operators.groups import apply_blockwise_window
from foliocut.session import materialize

_VERSION_KEY = ["path", "modification_time"]
_LAG_BLOCK_SECONDS = 8192


def summarize_backlog(
    listing_df: DataFrame, history_df: DataFrame, notices_df: DataFrame
) -> DataFrame:
    """Summarize stored files by volume and state: `new`, `seen`, or `overwritten` since ingestion.

    Checkpoints track files by path only, so overwritten files are never reprocessed.
    `unnoticed` counts files whose current version is missing from the notification feed.
    """
    ingested_versions_df = _normalize_paths(history_df).select(*_VERSION_KEY).distinct()
    ingested_paths_df = ingested_versions_df.select("path").distinct()
    notified_versions_df = _normalize_paths(notices_df).select(*_VERSION_KEY).distinct()
    state = (
        when(col("version_known"), "seen")
        .when(col("path_known"), "overwritten")
        .otherwise("new")
    )
    return (
        _normalize_paths(listing_df)
        .join(
            ingested_versions_df.withColumn("version_known", lit(True)),
            _VERSION_KEY,
            "left",
        )
        .join(
            notified_versions_df.withColumn("noticed", lit(True)), _VERSION_KEY, "left"
        )
        .join(ingested_paths_df.withColumn("path_known", lit(True)), "path", "left")
        .groupBy("volume", state.alias("state"))
        .agg(
            count("*").alias("files"),
            F.sum("length").alias("total_bytes"),
            F.min("modification_time").alias("oldest_modified"),
            count_if(col("noticed").isNull()).alias("unnoticed"),
        )
    )


def compute_lag_by_volume(notices_df: DataFrame, history_df: DataFrame) -> DataFrame:
    """Compute exact percentiles of the lag from a version's first notification to its first record.

    Uses a cumulative count over a lag histogram, so no single task has to hold an entire volume.
    """
    first_notified_df = (
        _normalize_paths(notices_df)
        .dropna(subset=["volume", *_VERSION_KEY])
        .groupBy("volume", *_VERSION_KEY)
        .agg(F.min("noticed_at").alias("noticed_at"))
    )
    first_ingested_df = (
        _normalize_paths(history_df)
        .groupBy(*_VERSION_KEY)
        .agg(F.min("appended_at").alias("appended_at"))
    )
    raw_lag = seconds_between("noticed_at", "appended_at")
    histogram_df = materialize(
        first_notified_df.join(first_ingested_df, _VERSION_KEY, "left")
        .groupBy("volume", when(raw_lag < 0, 0).otherwise(raw_lag).alias("lag"))
        .agg(count("*").alias("versions"))
    )
    lag = col("lag")
    ingested_count = when(lag.isNotNull(), col("versions"))
    ranked_df = apply_blockwise_window(
        histogram_df,
        ["volume"],
        ["lag"],
        coalesce(integer_divide(lag, _LAG_BLOCK_SECONDS), lit(-1)),
        running={"rank": ingested_count},
        overall={"lags": (F.sum, ingested_count)},
    )

    def percentile(percent: int) -> Column:
        return F.min(when(col("rank") * 100 >= col("lags") * percent, lag))

    return ranked_df.groupBy("volume").agg(
        F.sum("versions").alias("versions"),
        total(ingested_count).alias("ingested"),
        percentile(50).alias("p50_seconds"),
        percentile(95).alias("p95_seconds"),
        F.max(lag).alias("max_seconds"),
    )


def _normalize_paths(df: DataFrame) -> DataFrame:
    return df.withColumn("path", plain_path("path"))
