"""File and folder operations through the Hadoop FileSystem API, using Spark's credentials."""

import os
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from functools import cached_property, lru_cache
from pathlib import Path

from pyspark.sql import SparkSession

_GLOB_CHARACTER = re.compile(r"([\\*?\[\]{}])")


@lru_cache(maxsize=1)
def _get_path_class(jvm):
    return getattr(jvm, "org.apache.hadoop.fs.Path")


class HadoopPath:
    """A path resolved as Spark resolves it. Driver-side only; tasks use `sources.blobs`."""

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self._path = _get_path_class(spark._jvm)(location)

    @cached_property
    def _system(self):
        return self._path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    @cached_property
    def uri(self) -> str:
        """The fully qualified URI, not URL-encoded."""
        return self._system.makeQualified(self._path).toString()

    @property
    def pattern(self) -> str:
        """The URI with glob characters escaped, so that Spark's readers match it literally."""
        return _GLOB_CHARACTER.sub(r"\\\1", self.uri)

    def __truediv__(self, name: str) -> "HadoopPath":
        return self._on_same_system(f"{self.uri.rstrip('/')}/{name}")

    def contains(self, other: "HadoopPath") -> bool:
        """Return whether `other` is this folder or a descendant, after resolving symlinks."""
        return f"{other._real_uri()}/".startswith(f"{self._real_uri().rstrip('/')}/")

    def exists(self) -> bool:
        return self._system.exists(self._path)

    def is_folder(self) -> bool:
        return self.exists() and self._system.getFileStatus(self._path).isDirectory()

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self._system.getContentSummary(self._path).getLength()

    def children(self) -> list[str]:
        """Return the sorted non-hidden names in this folder, or an empty list if it is missing."""
        if not self.exists():
            return []
        names = (
            status.getPath().getName() for status in self._system.listStatus(self._path)
        )
        return sorted(name for name in names if not name.startswith((".", "_")))

    def make_folder(self) -> None:
        if not self._system.mkdirs(self._path):
            raise OSError(f"cannot create the folder {self.uri}")

    def read_bytes(self) -> bytes:
        stream = self._system.open(self._path)
        try:
            return bytes(stream.readAllBytes())
        finally:
            stream.close()

    def write_bytes(self, data: bytes) -> None:
        """Create a small file atomically."""
        temp_path = self._on_same_system(
            f"{self.uri.rpartition('/')[0]}/.{uuid.uuid4().hex}.tmp"
        )
        temp_path._create(data)
        temp_path.rename(self)

    def rename(self, target: "HadoopPath") -> None:
        """Move this file or folder to `target`, which must not exist."""
        if target.exists():
            raise FileExistsError(target.uri)
        if not self._system.rename(self._path, target._path):
            raise OSError(f"cannot rename {self.uri} to {target.uri}")

    def child_until_exit(self, prefix: str) -> "HadoopPath":
        """Create a randomly named subfolder that is deleted when Spark exits."""
        child = self._random_child(prefix)
        child.make_folder()
        self._system.deleteOnExit(child._path)
        return child

    @contextmanager
    def temporary_child(self, prefix: str) -> Iterator["HadoopPath"]:
        """Yield a randomly named child path, and delete it recursively after the block."""
        child = self._random_child(prefix)
        try:
            yield child
        finally:
            self._system.delete(child._path, True)

    def _on_same_system(self, location: str) -> "HadoopPath":
        """Build a path that reuses this file system, avoiding JVM calls to look it up again."""
        other = HadoopPath(self.spark, location)
        other._system = self._system
        return other

    def _create(self, data: bytes) -> None:
        scheme, _, path = self.uri.partition(":")
        if scheme == "file":
            # Without its native library, Hadoop spawns two processes for each local file.
            Path(path).parent.mkdir(parents=True, exist_ok=True)
            Path(path).write_bytes(data)
            return
        stream = self._system.create(self._path, False)
        try:
            stream.write(data)
        finally:
            stream.close()

    def _real_uri(self) -> str:
        scheme, _, path = self.uri.partition(":")
        return f"file:{os.path.realpath(path)}" if scheme == "file" else self.uri

    def _random_child(self, prefix: str) -> "HadoopPath":
        return self / f"{prefix}-{uuid.uuid4().hex}"
