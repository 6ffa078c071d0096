"""Inspect documents: page metadata, content digests and what trimming would remove."""

import hashlib
from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, inline

from foliocut.functions.files import format_error
from foliocut.functions.outcomes import pages_kept
from foliocut.operators.documents import map_documents
from foliocut.operators.process import validate_page_limit
from foliocut.pdf.document import Document, Page
from foliocut.pdf.syntax import PdfError
from foliocut.records import DEFAULT_MAX_PAGES

_PAGE_FIELDS = "page_no int, content_md5 string, width double, height double, rotation int, image_bytes bigint"
_DESCRIBED_ENTRIES = (b"/MediaBox", b"/Resources", b"/Rotate")
_LOSS_FIELDS = (
    "links_cut int",
    "loses_info boolean",
    "loses_outline boolean",
    "loses_attachments boolean",
)


def extract_page_contents(files: DataFrame) -> DataFrame:
    """Return one row per page of each readable file, with its digest, dimensions and image bytes.

    If a page's content cannot be decoded, its digest is null and the file's `error` has the reason.
    """
    with_pages = map_documents(
        files, _describe_pages, [f"pages array<struct<{_PAGE_FIELDS}>>"]
    )
    return with_pages.select("*", inline("pages")).drop("pages")


def compute_content_digests(
    files: DataFrame, max_pages: int | None = None
) -> DataFrame:
    """Profile files and add `content_md5`, a digest of the first `max_pages` pages' content.

    The digest ignores compression and object numbering, so a correctly trimmed copy has the same
    digest as the first pages of its original. Without `max_pages` it covers every page. Content of
    any size is hashed in bounded memory. Decoding failures are reported in `error`.
    """
    return map_documents(
        files, partial(_digest_pages, max_pages=max_pages), ["content_md5 string"]
    )


def compute_trim_losses(
    files: DataFrame, max_pages: int = DEFAULT_MAX_PAGES
) -> DataFrame:
    """Profile files and report what trimming would remove, without writing any output.

    This covers the pages over the limit and the links to them, plus the document information,
    outline and attachments, which are always dropped regardless of page count.
    """
    validate_page_limit(max_pages)
    losses = map_documents(
        files, partial(_find_losses, max_pages=max_pages), _LOSS_FIELDS
    )
    return losses.withColumn(
        "pages_dropped", col("total_pages") - pages_kept(max_pages)
    )


def _describe_pages(document: Document) -> dict:
    pages, first_error, metadata_cache = [], None, {}
    for page_no, page in enumerate(document.pages(), 1):
        # The document keeps its objects alive, so pages that share them get the same `id()` values.
        cache_key = tuple(
            [id(document.get(page.entries.get(key))) for key in _DESCRIBED_ENTRIES]
        )
        if cache_key not in metadata_cache:
            metadata_cache[cache_key] = _describe_page(document, page)
        pages.append({"page_no": page_no, **metadata_cache[cache_key]})
        try:
            pages[-1]["content_md5"] = _content_md5(document, [page])
        except PdfError as error:
            first_error = first_error or f"{format_error(error)} on page {page_no}"
    return {"pages": pages, "error": first_error}


def _describe_page(document: Document, page: Page) -> dict:
    media_box = [
        float(document.get(coord))
        for coord in document.get_list(page.entries, b"/MediaBox")
    ]
    xobjects = document.get(page.entries, b"/Resources", b"/XObject")
    rotation = int(float(document.get(page.entries, b"/Rotate") or 0))
    return {
        "width": abs(media_box[2] - media_box[0]) if len(media_box) == 4 else None,
        "height": abs(media_box[3] - media_box[1]) if len(media_box) == 4 else None,
        "rotation": rotation if abs(rotation) < 2**31 else rotation % 360,
        "image_bytes": _sum_image_bytes(document, xobjects) if xobjects else 0,
    }


def _sum_image_bytes(document: Document, xobjects: dict) -> int:
    resolved = map(document.get, xobjects.values())
    images = [
        xobject
        for xobject in resolved
        if document.get(xobject, b"/Subtype") == b"/Image"
    ]
    return sum(document.stream_end(image) - image.start for image in images)


def _digest_pages(document: Document, max_pages: int | None) -> dict:
    return {"content_md5": _content_md5(document, document.pages(max_pages))}


def _content_md5(document: Document, pages: Iterable[Page]) -> str:
    digest = hashlib.md5(usedforsecurity=False)
    for page in pages:
        for chunk in document.content_chunks(page.entries):
            digest.update(chunk)
    return digest.hexdigest()


def _find_losses(document: Document, max_pages: int) -> dict:
    dropped_pages = set(document.page_numbers()[max_pages:])
    link_targets = (
        document.link_target(annotation)
        for page in document.pages(max_pages)
        for annotation in document.get_list(page.entries, b"/Annots")
    )
    catalog = document.get(document.trailer, b"/Root")
    return {
        "links_cut": sum(target in dropped_pages for target in link_targets),
        "loses_info": document.trailer.get(b"/Info") is not None,
        "loses_outline": catalog.get(b"/Outlines") is not None,
        "loses_attachments": document.get(catalog, b"/Names", b"/EmbeddedFiles")
        is not None,
    }
