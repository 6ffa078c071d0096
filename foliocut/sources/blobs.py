"""List, read and write files inside a task, on any file system that Arrow supports."""

import math
import os
import re
import stat
import time
from collections.abc import Iterable, Iterator
from contextlib import contextmanager, suppress
from functools import lru_cache
from pathlib import Path
from typing import BinaryIO, NamedTuple

import pyarrow as pa
from pyarrow import fs

BLOCK_BYTES = 2**18
_CACHED_BLOCKS = 256
# Below this size, one request for the whole file is cheaper than several range requests.
_WHOLE_FILE_BYTES = 2**21
_WRITE_BUFFER_BYTES = 2**16

_HIDDEN_PREFIXES = (".", "_")
_URI = re.compile(r"([A-Za-z][A-Za-z0-9+.-]*):(?://([^/]*)|(?=/))(.*)", re.DOTALL)
# Maps Hadoop URI schemes to their Arrow equivalents.
_ARROW_SCHEMES = {"s3a": "s3", "s3n": "s3"}
# File systems where an upload becomes visible atomically on close, and a rename is a copy.
_OBJECT_STORES = ("s3", "gcs")


class ListingEntry(NamedTuple):
    """A file with its modification time (microseconds) and length, or an unvisited path."""

    modification_time: int | None
    path: str
    length: int | None


def resolve_location(location: str) -> tuple[fs.FileSystem, str]:
    """Resolve a location to its file system and path, without URL-decoding it."""
    match = _URI.fullmatch(location)
    if match is None:
        return _get_filesystem("file", "")[0], os.path.join(
            os.curdir, location.removeprefix("file:")
        )
    scheme, authority, path = match.groups("")
    filesystem, root = _get_filesystem(
        _ARROW_SCHEMES.get(scheme.lower(), scheme.lower()), authority
    )
    return filesystem, root.rstrip("/") + path


def entries(location: str, deadline: float = math.inf) -> Iterator[ListingEntry]:
    """Yield a folder's non-hidden entries, a file's own entry, or nothing for a missing path.

    On a mounted file system each file needs a separate stat call, which is deferred once the
    monotonic clock passes `deadline`.
    """
    filesystem, path = resolve_location(location)
    if filesystem.type_name != "local":
        yield from _list_remote_entries(filesystem, path, location)
        return
    root_entries = list(_get_local_entry(path))
    if not root_entries or root_entries[0].length is not None:
        yield from root_entries
        return
    with suppress(FileNotFoundError), os.scandir(path) as children:
        for child in children:
            if not child.name.startswith(_HIDDEN_PREFIXES):
                before_deadline = time.monotonic() < deadline
                yield from (
                    _get_local_entry(child.path)
                    if before_deadline
                    else [_entry(f"file:{child.path}")]
                )


def modification_time(location: str | None) -> int | None:
    """Return a file's modification time in microseconds, as listed, or None if unavailable."""
    with suppress(OSError, ValueError):
        filesystem, path = resolve_location(location or "")
        if (info := filesystem.get_file_info(path)).is_file:
            return _entry(location, info.mtime_ns).modification_time
    return None


@contextmanager
def open_bytes(location: str) -> Iterator["bytes | BlockReader"]:
    """Yield a file's bytes, or for a large file a reader that fetches byte ranges on demand."""
    filesystem, path = resolve_location(location)
    if (
        filesystem.type_name == "local"
        and (content := _read_small_file(path)) is not None
    ):
        yield content
        return
    with filesystem.open_input_file(path) as file:
        yield file.read() if file.size() <= _WHOLE_FILE_BYTES else BlockReader(file)


def write_file(location: str, chunks: Iterable[bytes]) -> None:
    """Write a file atomically, creating parent folders as needed.

    Each attempt uses its own hidden temporary file, so retried and speculative tasks cannot
    interleave their writes.
    """
    filesystem, path = resolve_location(location)
    if filesystem.type_name in _OBJECT_STORES:
        content = b"".join(chunks)
        with filesystem.open_output_stream(path, compression=None) as stream:
            stream.write(content)
        return
    temp_path = f"{path.rpartition('/')[0]}/.{os.urandom(16).hex()}.tmp"
    try:
        with _create(filesystem, temp_path) as file:
            file.writelines(chunks)
        filesystem.move(temp_path, path)
    except BaseException:
        with suppress(OSError):
            filesystem.delete_file(temp_path)
        raise


def move_file(location: str, target: str) -> None:
    """Move a file within its file system, unless an earlier attempt has already moved it."""
    (filesystem, path), (_, target_path) = resolve_location(location), resolve_location(
        target
    )
    filesystem.create_dir(target_path.rpartition("/")[0], recursive=True)
    with suppress(FileNotFoundError):
        filesystem.move(path, target_path)


class BlockReader:
    """A bytes-like view of an open file with `len`, slicing and search, in bounded memory."""

    def __init__(self, file: pa.NativeFile):
        self._file, self._size = file, file.size()
        self._block = lru_cache(_CACHED_BLOCKS)(
            lambda index: file.read_at(BLOCK_BYTES, index * BLOCK_BYTES)
        )

    def __len__(self) -> int:
        return self._size

    def __getitem__(self, span: slice) -> bytes:
        start, stop, _ = span.indices(self._size)
        if stop <= start:
            return b""
        if stop - start > BLOCK_BYTES:
            return self._file.read_at(stop - start, start)
        index, offset = divmod(start, BLOCK_BYTES)
        head = self._block(index)[offset : offset + stop - start]
        remaining = stop - start - len(head)
        return head + self._block(index + 1)[:remaining] if remaining else head

    def find(self, needle: bytes, start: int) -> int:
        for offset in range(start, self._size, BLOCK_BYTES - len(needle)):
            if (index := self[offset : offset + BLOCK_BYTES].find(needle)) >= 0:
                return offset + index
        return -1

    def rfind(self, needle: bytes) -> int:
        for end in range(self._size, 0, len(needle) - BLOCK_BYTES):
            offset = max(0, end - BLOCK_BYTES)
            if (index := self[offset:end].rfind(needle)) >= 0:
                return offset + index
        return -1


def _read_small_file(path: str) -> bytes | None:
    """Read a small mounted file with minimal system calls.

    Return None for a large file or on any error, so that the caller falls back to Arrow.
    """
    try:
        fd = os.open(path.encode(), os.O_RDONLY)
        try:
            size = os.lseek(fd, 0, os.SEEK_END)
            content = os.pread(fd, size, 0) if size <= _WHOLE_FILE_BYTES else b""
        finally:
            os.close(fd)
    except (OSError, ValueError):
        return None
    return content if len(content) == size else None


def _create(filesystem: fs.FileSystem, path: str) -> BinaryIO | pa.NativeFile:
    """Open a file for writing, creating its parent folder if needed.

    The parent usually exists, so on a mounted file system it is created only if the open fails.
    """
    if filesystem.type_name == "local":
        with suppress(OSError, ValueError):
            return open(path.encode(), "wb", _WRITE_BUFFER_BYTES)
    filesystem.create_dir(path.rpartition("/")[0], recursive=True)
    return filesystem.open_output_stream(
        path, compression=None, buffer_size=_WRITE_BUFFER_BYTES
    )


def _list_remote_entries(
    filesystem: fs.FileSystem, path: str, location: str
) -> Iterator[ListingEntry]:
    root_info = filesystem.get_file_info(path)
    selector = fs.FileSelector(path, allow_not_found=True)
    for info in (
        [root_info] if root_info.is_file else filesystem.get_file_info(selector)
    ):
        child = (
            location
            if root_info.is_file
            else f"{location.rstrip('/')}/{info.base_name}"
        )
        if not info.base_name.startswith(_HIDDEN_PREFIXES):
            yield (
                _entry(child, info.mtime_ns, info.size)
                if info.is_file
                else _entry(child)
            )


def _get_local_entry(path: str) -> Iterator[ListingEntry]:
    """Yield the listing entry for a local path, or nothing if it does not exist.

    A folder that cannot be traversed is listed as a file, so that it gets a record. This covers
    missing permissions, symlink cycles and non-UTF-8 names, which a string column cannot hold.
    """
    with suppress(FileNotFoundError):
        info = os.lstat(path)
        is_cycle = False
        if stat.S_ISLNK(info.st_mode):
            with suppress(OSError):
                info = os.stat(path)
            is_cycle = any(
                os.path.samestat(info, parent.stat()) for parent in Path(path).parents
            )
        if not stat.S_ISDIR(info.st_mode):
            yield _entry(f"file:{path}", info.st_mtime_ns, info.st_size)
        elif (
            is_cycle
            or _escape_non_utf8(path) != path
            or not os.access(path, os.R_OK | os.X_OK)
        ):
            yield _entry(f"file:{path}", info.st_mtime_ns, info.st_size or 1)
        else:
            yield _entry(f"file:{path}")


def _entry(
    location: str, mtime_ns: int | None = None, length: int | None = None
) -> ListingEntry:
    """Build an entry, truncating its time to milliseconds so that IDs match Spark's listings."""
    return ListingEntry(
        None if mtime_ns is None else mtime_ns // 10**6 * 1000,
        _escape_non_utf8(location),
        length,
    )


def _escape_non_utf8(location: str) -> str:
    """Backslash-escape non-UTF-8 bytes so that distinct names stay distinct."""
    return os.fsencode(location).decode(errors="backslashreplace")


@lru_cache(maxsize=64)
def _get_filesystem(scheme: str, authority: str) -> tuple[fs.FileSystem, str]:
    try:
        return fs.FileSystem.from_uri(f"{scheme}://{authority}/")
    except pa.ArrowException as error:
        raise OSError(str(error)) from error
