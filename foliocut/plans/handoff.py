"""Prepare trimmed copies for downstream consumers."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, shiftright, when, xxhash64

from foliocut.audits.copies import profile_copies
from foliocut.functions.numbers import integer_divide
from foliocut.functions.outcomes import pages_kept
from foliocut.history.attempts import get_latest_claims, current_profiles
from foliocut.operators.groups import apply_blockwise_window
from foliocut.operators.process import validate_page_limit
from foliocut.records import ATTEMPT_ORDER
from foliocut.session import materialize
from foliocut.sources.tasks import coalesce_results

# Each volume's files are split into 2**16 blocks by the high bits of the path hash.
_BLOCK_SHIFT = 48


def build_manifest(history: DataFrame, copies: DataFrame) -> DataFrame:
    """Return the copies that are current, intact and not overwritten by a name collision."""
    latest = current_profiles(history, "total_pages", "pages_after_trim")
    pages = col("copy_pages")
    return (
        latest.join(get_latest_claims(history), [*ATTEMPT_ORDER])
        .join(profile_copies(copies), "copy_path")
        .filter((pages > 0) & (pages == pages_kept(col("pages_after_trim"))))
        .select("path", "id", "total_pages", "copy_path", "copy_pages", "copy_bytes")
    )


def pack_batches(profiles: DataFrame, batch_pages: int = 500) -> DataFrame:
    """Assign each volume's files to batches of at most `batch_pages` pages.

    Batches are numbered consecutively from 1. A file over half the limit gets its own batch. The
    rest are ordered by path hash and bucketed by their starting offset in the running page total.
    The bucket width leaves room for the longest of them to extend past a boundary, so batches are
    over half full on average, and nearly full when files are short. Unlike greedy bin packing,
    this needs only a running sum, which can be computed in parallel for a large volume.
    """
    validate_page_limit(batch_pages)
    pages = col("pages")
    files = profiles.select("path", "volume", col("total_pages").alias("pages")).filter(
        pages > 0
    )
    is_large = pages > batch_pages // 2
    packed_pages = when(~is_large, pages)
    windowed_df = apply_blockwise_window(
        materialize(coalesce_results(files)).withColumn("hash", xxhash64("path")),
        ["volume"],
        ["hash", "path"],
        shiftright("hash", _BLOCK_SHIFT),
        running={"line_end": packed_pages, "loner_no": is_large.cast("int")},
        overall={
            "longest": (F.max, packed_pages),
            "loners": (F.sum, is_large.cast("int")),
        },
    )
    bucket_index = integer_divide(
        col("line_end") - pages, batch_pages + 1 - col("longest")
    )
    batch_no = when(is_large, col("loner_no")).otherwise(
        col("loners") + bucket_index + 1
    )
    return windowed_df.select("path", "volume", "pages", batch_no.alias("batch_no"))
