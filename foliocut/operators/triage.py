"""Classify and quarantine files that cannot be profiled, and recover pages from damaged PDFs."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, length, lit, substring, when

from foliocut.functions.files import pdf_profile_function
from foliocut.functions.outcomes import pages_kept
from foliocut.functions.paths import is_pdf, plain_path
from foliocut.operators.documents import map_documents
from foliocut.operators.process import validate_page_limit, write_excerpt
from foliocut.pdf.document import ENCRYPTED_MESSAGE, HEADER
from foliocut.pdf.recovery import RecoveredDocument
from foliocut.records import DEFAULT_MAX_PAGES, UNREADABLE, UNSUPPORTED
from foliocut.session import write_version


def find_bad_files(files: DataFrame) -> DataFrame:
    """Return the stored files that are not readable PDFs, with their `content` and a `reason`.

    The reason indicates the fix: rename `misnamed` files, decrypt `encrypted` files, re-upload
    `empty`, `no_header` or `damaged` files, and move `other_type` files elsewhere.
    """
    has_pdf_extension = is_pdf("path")
    has_header = substring("content", 1, len(HEADER)) == lit(HEADER)
    profile_udf = pdf_profile_function(files.sparkSession)
    error = col("_profile.error")
    reason = (
        when(length("content") == 0, "empty")
        .when(~has_pdf_extension & has_header, "misnamed")
        .when(~has_pdf_extension, "other_type")
        .when(~has_header, "no_header")
        .when(error == UNSUPPORTED + ENCRYPTED_MESSAGE, "encrypted")
        .when(error.isNotNull(), "damaged")
    )
    profiled_df = files.withColumn(
        "_profile", profile_udf(when(has_pdf_extension & has_header, col("content")))
    )
    return (
        profiled_df.withColumn("reason", reason)
        .filter(col("reason").isNotNull())
        .drop("_profile")
    )


def quarantine(files: DataFrame, location: str) -> DataFrame:
    """Write the bad files to a new table version, partitioned by `reason`, and return it."""
    return write_version(find_bad_files(files), location, "reason")


def salvage(
    files: DataFrame, destination: Column, max_pages: int = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Rebuild the first pages of each damaged PDF in the stored `files` as a valid PDF.

    Returns one row per damaged file. `declared_pages` is the page count the file declares, if
    still readable. `recovered_pages` counts the pages found, and `method` indicates how reliable
    that is (see `RecoveredDocument`). Files with no recoverable pages get an `error` and no copy.
    As with `trim`, every action on the result rewrites the copies.
    """
    validate_page_limit(max_pages)
    damaged_df = find_bad_files(files).filter(
        col("reason").isin("damaged", "no_header")
    )
    rebuilt_df = map_documents(
        damaged_df,
        partial(_rebuild_document, max_pages=max_pages),
        ["method string", "declared_pages int", "trimmed_path string"],
        [plain_path(destination)],
        reader=RecoveredDocument,
    )
    salvaged_pages = when(col("trimmed_path").isNotNull(), pages_kept(max_pages))
    return rebuilt_df.withColumn("salvaged_pages", salvaged_pages).withColumnsRenamed(
        {"total_pages": "recovered_pages", "trimmed_path": "salvaged_path"}
    )


def _rebuild_document(
    document: RecoveredDocument, destination: str | None, max_pages: int
) -> dict:
    recovery_info = {
        "method": document.method,
        "declared_pages": document.declared_pages,
    }
    if not document.page_count:
        return recovery_info | {"error": f"{UNREADABLE}no page is left"}
    return recovery_info | write_excerpt(document, destination, max_pages)
