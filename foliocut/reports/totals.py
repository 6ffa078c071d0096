"""Roll up corpus totals by catalog hierarchy and by folder hierarchy."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    call_function,
    coalesce,
    col,
    concat_ws,
    count,
    count_if,
    explode,
    inline,
    lit,
    regexp_count,
    sequence,
    struct,
    when,
)

from foliocut.functions.outcomes import failed, pages_kept, total
from foliocut.functions.paths import is_pdf, parent_folder, plain_path
from foliocut.history.attempts import current_profiles
from foliocut.records import DEFAULT_MAX_PAGES


def inventory(listing: DataFrame) -> DataFrame:
    """Add `is_pdf` and, for PDFs, `size_bytes` to a file listing without opening any files."""
    flagged_df = listing.withColumn("is_pdf", is_pdf("path"))
    return flagged_df.withColumn("size_bytes", when(col("is_pdf"), col("length")))


def aggregate_by_catalog(history: DataFrame, volumes: DataFrame) -> DataFrame:
    """Aggregate the latest profile of each path per volume, schema and catalog, and overall.

    Empty volumes report zeros. Files in unknown volumes count only toward the grand total.
    """
    latest = current_profiles(
        history.withColumn("failed", failed()),
        *("volume", "failed", "trimmed", "size_bytes", "total_pages"),
    )
    per_volume = latest.groupBy("volume").agg(
        count("*").alias("files"),
        count_if("failed").alias("errors"),
        count_if("trimmed").alias("trimmed_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.sum("total_pages").alias("pages"),
    )
    overall = _level_struct("all", lit("*"))
    levels = array(
        _level_struct("volume", col("volume")),
        _level_struct("schema", concat_ws(".", "catalog_name", "schema_name")),
        _level_struct("catalog", col("catalog_name")),
        overall,
    )
    # A sentinel row that matches no volume guarantees a grand total row even for empty input.
    sentinel = history.sparkSession.range(1).select(array(overall).alias("levels"))
    hierarchy = volumes.select("volume", levels.alias("levels"))
    measures = per_volume.columns[1:]
    return (
        per_volume.join(
            hierarchy.unionByName(sentinel, allowMissingColumns=True), "volume", "full"
        )
        .select(inline(coalesce("levels", array(overall))), *measures)
        .groupBy("level", "name")
        .agg(*(total(measure).alias(measure) for measure in measures))
    )


def aggregate_by_folder(
    profiles: DataFrame, max_pages: int = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Compute recursive totals for every folder from profiles with a `length` column.

    Files are pre-aggregated by parent folder, so only folder rows are exploded per ancestor.
    """
    per_folder = profiles.groupBy(
        parent_folder(plain_path("path")).alias("own_folder")
    ).agg(
        count("*").alias("files"),
        F.sum("length").alias("total_bytes"),
        count_if(failed()).alias("errors"),
        F.sum("total_pages").alias("pages"),
        F.sum(pages_kept(max_pages)).alias("pages_kept"),
    )
    folder_depth = regexp_count("own_folder", lit("/"))
    ancestor = call_function(
        "substring_index", col("own_folder"), lit("/"), col("depth") + 1
    )
    direct_files = when(col("folder") == col("own_folder"), col("files"))
    return (
        per_folder.withColumn("depth", explode(sequence(lit(0), folder_depth)))
        .withColumn("folder", ancestor)
        .filter(col("folder") != "")
        .groupBy("folder", "depth")
        .agg(
            total(direct_files).alias("direct_files"),
            *(total(measure).alias(measure) for measure in per_folder.columns[1:]),
        )
    )


def _level_struct(level: str, name: Column) -> Column:
    return struct(lit(level).alias("level"), name.alias("name"))
