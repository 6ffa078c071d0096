"""Refresh or retire copies whose originals were overwritten or removed."""

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, concat, expr, least, lit, struct

from foliocut.audits.lineage import resolve_ancestors
from foliocut.functions.paths import plain_path, tree_destination
from foliocut.history.attempts import get_latest_claims
from foliocut.operators.documents import map_documents
from foliocut.operators.groups import skew_safe_left_join
from foliocut.operators.listed import to_copy_inputs, locate_files
from foliocut.operators.process import to_records, require_copies_written, trim
from foliocut.records import DEFAULT_MAX_PAGES
from foliocut.session import materialize, generate_unique_name
from foliocut.sources import blobs
from foliocut.sources.store import FileStore
from foliocut.sources.tables import AppendTable
from foliocut.sources.tasks import coalesce_results, repartition_by_workload


def find_stale_copies(
    history_df: DataFrame, listing_df: DataFrame, copies_df: DataFrame
) -> DataFrame:
    """Return the `origin_path`, page `limit` and `stale` flag for each stored `copy_path`.

    Lineage is traced through intermediate copies, stored or not, to an input file or to a path
    with no recorded write. A copy is current if its original is still the version that was
    copied and no intermediate copy was written after the one derived from it. A copy whose lineage
    is cyclic or ends at a stored copy cannot be verified and is not stale. No files are opened.
    """
    originals_df = listing_df.select(
        plain_path("path").alias("ancestor"),
        col("modification_time").alias("present_version"),
    )
    stored_df = copies_df.select(plain_path("path").alias("copy_path"))
    claims_df = get_latest_claims(
        history_df, "path", "modification_time", "pages_after_trim"
    )
    written_at = col("appended_at")
    page_limit = expr("if(pages_after_trim > 0, pages_after_trim, NULL)")
    edges_df = claims_df.join(
        originals_df, col("copy_path") == col("ancestor"), "left_anti"
    ).select(
        "copy_path",
        plain_path("path").alias("ancestor"),
        _build_path_summary(
            written_at, written_at, lit(True), page_limit, col("modification_time")
        ).alias("trail"),
    )
    lineage_df = stored_df.join(
        resolve_ancestors(edges_df, _merge_path_summaries), "copy_path", "left"
    ).withColumn("ancestor", coalesce("ancestor", "copy_path"))
    copy_roots_df = stored_df.selectExpr("copy_path AS ancestor", "true AS is_copy")
    roots_df = originals_df.join(copy_roots_df, "ancestor", "full")
    is_current = col("trail.in_order") & col("trail.version").eqNullSafe(
        col("present_version")
    )
    is_verifiable = col("at_origin") & col("is_copy").isNull()
    return skew_safe_left_join(
        lineage_df, roots_df, ["ancestor"], ["copy_path"]
    ).select(
        "copy_path",
        col("ancestor").alias("origin_path"),
        coalesce("trail.limit", lit(DEFAULT_MAX_PAGES)).alias("limit"),
        (is_verifiable & ~is_current).alias("stale"),
    )


def refresh_stale_copies(
    history_df: DataFrame,
    source_store: FileStore,
    copies_df: DataFrame,
    table: AppendTable,
    retired_dir: str,
    mount: str = "/",
) -> DataFrame:
    """Regenerate each stale copy from its original, or retire it if the original is unreadable.

    `copies_df` is the listing of the output folders under `mount`. A new copy fully replaces the
    old one and is recorded in `table`. Retired copies are moved to a new subfolder of
    `retired_dir`, never deleted. If a copy cannot be written, the remaining copies are processed
    before an error is raised.

    Returns the `action` (kept, rewritten or retired) for each `copy_path`. Rewritten copies also
    have their `origin_path` and the `copy_pages` read back from the new file.
    """
    plan_df = materialize(
        find_stale_copies(history_df, source_store.listing(), copies_df)
    )
    stale_df = plan_df.filter("stale").withColumn(
        "path", concat(lit("file:"), "origin_path")
    )
    copy_location = tree_destination(lit(mount), "copy_path")
    results_df = materialize(
        coalesce_results(
            trim(locate_files(stale_df, source_store), copy_location, col("limit"))
        )
    )
    rewritten_df = results_df.filter("trimmed")
    retired_df = results_df.filter("total_pages IS NULL")
    record_overrides = {
        "modification_time": col("stored_time"),
        "trimmed_path": col("copy_path"),
    }
    table.append(
        to_records(rewritten_df.withColumns(record_overrides)), unless_empty=True
    )

    archive_location = tree_destination(
        lit(f"{retired_dir}/{generate_unique_name('run')}"), "copy_path"
    )
    moves_df = repartition_by_workload(
        retired_df.select(copy_location.alias("path"), archive_location.alias("target"))
    )
    moves_df.mapInArrow(_move_files, moves_df.schema).write.format("noop").mode(
        "append"
    ).save()
    require_copies_written(results_df)

    new_copies_df = map_documents(
        to_copy_inputs(rewritten_df, "copy_path", "origin_path"), any_name=True
    )
    other_actions_df = retired_df.select(
        "copy_path", lit("retired").alias("action")
    ).union(plan_df.filter("NOT stale").select("copy_path", lit("kept")))
    return new_copies_df.selectExpr(
        "copy_path", "'rewritten' AS action", "origin_path", "total_pages AS copy_pages"
    ).unionByName(other_actions_df, allowMissingColumns=True)


def _build_path_summary(*values: Column) -> Column:
    field_names = ("nearest_at", "furthest_at", "in_order", "limit", "version")
    return struct(
        *(value.alias(name) for name, value in zip(field_names, values, strict=True))
    )


def _merge_path_summaries(near: Column, far: Column) -> Column:
    in_order = near.in_order & far.in_order & (far.nearest_at <= near.furthest_at)
    page_limit = least(near["limit"], far["limit"])
    return _build_path_summary(
        near.nearest_at, far.furthest_at, in_order, page_limit, far.version
    )


def _move_files(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for row in batch.to_pylist():
            blobs.move_file(row["path"], row["target"])
        yield batch
