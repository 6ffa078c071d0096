"""Path expressions. Paths are treated literally: never trimmed, case-folded or decoded."""

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    concat_ws,
    left,
    length,
    lit,
    md5,
    regexp_replace,
    right,
    startswith,
    substr,
    substring_index,
    timestamp_add,
    translate,
    unix_micros,
    url_encode,
    when,
)

_SCHEME_PATTERN = "^[A-Za-z][A-Za-z0-9+.-]*:"


def plain_path(path: Column | str, scheme: str = "file") -> Column:
    """Strip one leading `scheme:` prefix from the path. Later occurrences are preserved."""
    prefix = lit(f"{scheme}:")
    start = when(startswith(path, prefix), length(prefix) + 1).otherwise(1)
    return substr(path, start)


def base_name(path: Column | str) -> Column:
    """Return the part after the last slash, or the whole path if there is no slash."""
    return substring_index(path, "/", -1)


def parent_folder(path: Column | str) -> Column:
    """Return the part before the last slash, or an empty string if there is no slash."""
    return left(path, length(path) - length(base_name(path)) - 1)


def is_pdf(path: Column | str) -> Column:
    """Return whether the path ends in ".pdf", ignoring case. Returns false for null."""
    suffix = translate(right(path, lit(4)), "PDF", "pdf")
    return suffix.eqNullSafe(".pdf")


def file_id(modification_time: Column | str, path: Column | str) -> Column:
    """Return the id of a file version: the MD5 of "time|path", omitting null parts.

    The time is formatted like Spark's string cast in UTC, regardless of the session time zone.
    """
    epoch = lit("1970-01-01").cast("timestamp_ntz")
    utc_time = timestamp_add("MICROSECOND", unix_micros(modification_time), epoch)
    return md5(concat_ws("|", utc_time.cast("string"), path))


def flat_destination(folder: Column, path: Column | str) -> Column:
    """Build an output path directly in `folder`. Files with the same name overwrite each other."""
    return concat(_strip_trailing_slashes(folder), lit("/"), base_name(path))


def tree_destination(
    folder: Column, path: Column | str, source_root: str = "/"
) -> Column:
    """Build an output path under `folder`, preserving the subfolders relative to `source_root`.

    Returns null if the path is outside `source_root` or contains a ".." traversal.
    """
    root = re.sub(_SCHEME_PATTERN, "", source_root).strip("/")
    prefix = f"/{root}/" if root else "/"
    absolute_path = regexp_replace(path, f"{_SCHEME_PATTERN}/*|^/*", "/")
    is_under_root = absolute_path.startswith(prefix) & ~absolute_path.contains("/../")
    relative_path = substr(absolute_path, lit(len(prefix)))
    return when(is_under_root, concat(_strip_trailing_slashes(folder), relative_path))


def volume_folder(root: str, volume: Column | str) -> Column:
    """Build a per-volume folder path under `root`, URL-encoding the volume name."""
    return concat(lit(f"{root}/volume="), url_encode(volume))


def relative_to(folder: str, path: Column | str) -> Column:
    """Strip the `folder` prefix from the path, ignoring "file:". Returns null if it is absent."""
    prefix = folder.removeprefix("file:")
    normalized_path = plain_path(path)
    return when(
        normalized_path.startswith(prefix),
        substr(normalized_path, lit(len(prefix) + 1)),
    )


def strip_mount_prefix(mount: str, path: Column | str) -> Column:
    """Convert a path under the mount point `mount` to its "file:" path on the mounted storage."""
    return concat(lit("file:"), relative_to(mount.rstrip("/"), path))


def _strip_trailing_slashes(folder: Column) -> Column:
    return regexp_replace(folder, r"/+\z", "")
