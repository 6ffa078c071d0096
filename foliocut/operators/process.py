"""Profile files and write copies of their first pages. Supports batch and streaming DataFrames."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, when

from foliocut.functions.outcomes import failed, pages_kept
from foliocut.functions.paths import file_id, plain_path, strip_mount_prefix
from foliocut.operators.documents import map_documents
from foliocut.pdf.document import Document
from foliocut.pdf.excerpt import excerpt
from foliocut.pdf.recovery import open_or_repair
from foliocut.records import (
    DEFAULT_MAX_PAGES,
    MODES,
    PROFILE,
    RECORD_COLUMNS,
    RECORD_TYPES,
    WRITE_FAILED,
)
from foliocut.sources import blobs


def profile(files: DataFrame, *, repair: bool = False) -> DataFrame:
    """Add each file's `size_bytes`, `total_pages` and `error`, without shuffling or writing data.

    `files` must have a `path` column. Bytes are read from the `content` column if present, and
    from the file at `path` otherwise. With `repair`, a PDF with a corrupt xref index is still
    read if all of its pages can be recovered intact.
    """
    return map_documents(files, reader=open_or_repair if repair else Document)


def trim(
    files: DataFrame,
    destination: Column,
    max_pages: int | Column = DEFAULT_MAX_PAGES,
    *,
    only_longer: bool = False,
    report_limit: bool = False,
    repair: bool = False,
) -> DataFrame:
    """Profile each file and write its first pages to `destination`, parsing it only once.

    Adds `trimmed`, `trimmed_path` and `pages_after_trim` to the `profile` columns. Files within
    the limit are also copied unless `only_longer` is set. With `report_limit`, `pages_after_trim`
    is the limit even for shorter files, matching legacy metadata tables. Pass a column as
    `max_pages` to set a per-file limit.

    Every action on the result rewrites the copies, so materialize it before querying it.
    """
    if not isinstance(max_pages, Column):
        validate_page_limit(max_pages)
    results = map_documents(
        files,
        partial(write_excerpt, only_longer=only_longer),
        ["trimmed_path string"],
        [plain_path(destination), lit(max_pages)],
        reader=open_or_repair if repair else Document,
    )
    is_trimmed = col("trimmed_path").isNotNull()
    reported_pages = lit(max_pages) if report_limit else pages_kept(max_pages)
    return results.withColumns(
        {"trimmed": is_trimmed, "pages_after_trim": when(is_trimmed, reported_pages)}
    )


def process(
    files: DataFrame,
    mode: str = PROFILE,
    destination: Column | None = None,
    max_pages: int = DEFAULT_MAX_PAGES,
    *,
    report_limit: bool = False,
    repair: bool = False,
    mount: str | None = None,
    carried: Sequence[str] = (),
) -> DataFrame:
    """Profile or trim files according to `mode`, and return one metadata record per file.

    If `mount` is set, that prefix is stripped from `path`, so that paths and ids do not depend
    on the storage mount point. `carried` lists columns of `files` to pass through after the
    record columns.
    """
    validate_mode(mode)
    if mode == PROFILE:
        results = profile(files, repair=repair)
    elif destination is None:
        raise ValueError(f"mode {mode} needs a destination")
    else:
        results = trim(
            files, destination, max_pages, report_limit=report_limit, repair=repair
        )
    normalized_df = (
        results.withColumn("path", strip_mount_prefix(mount, "path"))
        if mount
        else results
    )
    return to_records(normalized_df, *carried)


def to_records(results: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Project `profile` or `trim` results to the nine record columns, then `extra_columns`."""
    missing_columns = {
        name: expr("false" if name == "trimmed" else f"CAST(NULL AS {data_type})")
        for name, data_type in RECORD_TYPES.items()
        if name not in results.columns
    }
    records = results.withColumns(missing_columns).withColumn(
        "id", file_id("modification_time", "path")
    )
    return records.select(*RECORD_COLUMNS, *extra_columns)


def require_copies_written(records: DataFrame) -> None:
    """Raise `OSError` if materialized trim results contain a readable file whose copy failed."""
    failed_writes_df = records.filter(col("total_pages").isNotNull() & failed())
    failure_count, sample_error = failed_writes_df.agg(
        count("*"), F.min("error")
    ).first()
    if failure_count:
        raise OSError(
            f"{failure_count} copies could not be written, for example: {sample_error}"
        )


def validate_mode(mode: str) -> None:
    """Raise `ValueError` for an unknown mode."""
    if mode not in MODES:
        raise ValueError(f"mode must be one of {', '.join(MODES)}, not {mode!r}")


def validate_page_limit(max_pages: int) -> None:
    """Raise `ValueError` unless `max_pages` is a positive 32-bit integer."""
    if type(max_pages) is not int or not 0 < max_pages < 2**31:
        raise ValueError(
            f"the page limit must be a whole number from 1 up, not {max_pages!r}"
        )


def write_excerpt(
    document: Document,
    destination: str | None,
    max_pages: int,
    only_longer: bool = False,
) -> dict:
    """Write one trimmed copy within a task. Return its path or an error, or `{}` if skipped."""
    if only_longer and document.page_count <= max_pages:
        return {}
    if destination is None:
        return {"error": f"{WRITE_FAILED}the file has no place in the output folder"}
    try:
        blobs.write_file(destination, excerpt(document, max_pages))
    except OSError as error:
        return {"error": f"{WRITE_FAILED}{error}"}
    return {"trimmed_path": destination}
