"""Ingest job configuration, validated before anything is written."""

import posixpath
import re
from dataclasses import dataclass

from foliocut.operators.process import validate_mode, validate_page_limit
from foliocut.records import DEFAULT_MAX_PAGES, PROFILE, PROFILE_AND_TRIM

SOURCE_KINDS = ("folder", "inventory", "store")
LAYOUTS = ("tree", "flat")
# Even with no configured limit, a backlog is committed in batches so a failure loses only one.
_DEFAULT_FILES_PER_BATCH = 10_000_000
_TABLE_NAME_PATTERN = re.compile(r"\w+(\.\w+){0,2}", re.ASCII)


@dataclass(frozen=True, kw_only=True)
class IngestJob:
    """Source, processing and output settings for an ingest. Invalid settings raise `ValueError`.

    Attributes:
        source: The directory to watch, or the Parquet table for the other source kinds.
        table: The catalog name of the metadata table.
        state_dir: The directory that holds the table's data, checkpoint and run log.
        mode: "profile" records sizes and page counts; "profile_and_trim" also writes copies.
        max_pages: The maximum number of pages in a trimmed copy.
        output_dir: The output directory for copies. Created if it does not exist.
        subfolder: An optional subdirectory of `output_dir`.
        layout: "tree" preserves the source directory structure. "flat" keeps only base names, so
            files with the same name overwrite each other.
        version: Increment to reprocess everything into a new table with a new checkpoint.
        source_kind: "folder" for a directory of files, or "store" for a table of file contents.
            A store is streamed by its Parquet part files, so it must be append-only.
            "inventory" is a table that lists files (modification_time, path, length), for
            storage that is too large or too flat to list directly.
        max_files_per_batch: The maximum number of files per commit. May change between runs.
        parallel_batches: The number of batches that may be processed in parallel, each in its
            own tasks. They are still committed sequentially. Increase it if one batch is too
            small to saturate the cluster. May change between runs.
        batches_per_task: The number of batches a task may process sequentially, never taking
            more files at a time than the batch size limit. Each batch still has its own commit.
            Increase it if task startup takes as long as a batch. May change between runs.
        report_limit: Record `max_pages` as `pages_after_trim` even for shorter files.
        repair: Accept PDFs with a corrupt object index, as long as no page is lost.
        mount: A parent directory of `source` to strip from record paths, and so from their IDs.
    """

    source: str
    table: str
    state_dir: str
    mode: str = PROFILE
    max_pages: int = DEFAULT_MAX_PAGES
    output_dir: str | None = None
    subfolder: str = ""
    layout: str = "tree"
    version: int = 1
    source_kind: str = "folder"
    max_files_per_batch: int | None = None
    parallel_batches: int = 1
    batches_per_task: int = 1
    report_limit: bool = False
    repair: bool = False
    mount: str | None = None

    def __post_init__(self) -> None:
        validate_mode(self.mode)
        validate_page_limit(self.max_pages)
        for name in (
            "source",
            "table",
            "state_dir",
            *(["output_dir"] if self.trims else []),
        ):
            if not getattr(self, name):
                raise ValueError(f"{name} must not be empty")
        if not _TABLE_NAME_PATTERN.fullmatch(self.table):
            raise ValueError(
                f"table must be up to three words joined by dots, not {self.table!r}"
            )
        for name, choices in (("layout", LAYOUTS), ("source_kind", SOURCE_KINDS)):
            if getattr(self, name) not in choices:
                raise ValueError(f"{name} must be one of {', '.join(choices)}")
        for name in (
            "version",
            "max_files_per_batch",
            "parallel_batches",
            "batches_per_task",
        ):
            if (value := getattr(self, name)) is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value!r}")
        if self.mount and self.source_kind != "folder":
            raise ValueError(
                "only a folder can have a mount; a table names its files itself"
            )

    @property
    def trims(self) -> bool:
        return self.mode == PROFILE_AND_TRIM

    @property
    def batch_cap(self) -> int:
        return self.max_files_per_batch or _DEFAULT_FILES_PER_BATCH

    @property
    def files_per_trigger(self) -> int:
        """The number of files needed to fill the tasks of all parallel batches."""
        return self.batch_cap * self.parallel_batches * self.batches_per_task

    @property
    def versioned_table(self) -> str:
        """The catalog name of this version's table."""
        return self.table if self.version == 1 else f"{self.table}_v{self.version}"

    @property
    def copies_dir(self) -> str | None:
        """The directory for copies. None if the job writes none or the subfolder escapes it."""
        subfolder = posixpath.normpath(self.subfolder.strip("/"))
        if not self.trims or subfolder.partition("/")[0] == "..":
            return None
        return self.output_dir if subfolder == "." else f"{self.output_dir}/{subfolder}"
