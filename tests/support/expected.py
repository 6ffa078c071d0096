"""Pure-Python reference implementations of the jobs and helpers for comparing results."""

import hashlib
from collections import Counter
from collections.abc import Callable, Iterable
from datetime import UTC, datetime
from functools import cache
from pathlib import Path

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from tests.support import naive_pdf


@cache
def table(data_dir: str, name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def collect_rows(df: DataFrame) -> list[dict]:
    return df.toArrow().to_pylist()


def assert_rows_equal(actual: DataFrame | list[dict], expected: Iterable[dict]) -> None:
    """Assert that the rows are equal, ignoring order.

    Only the columns of `actual` are compared, and `expected` must contain all of them.
    """
    actual = collect_rows(actual) if isinstance(actual, DataFrame) else actual
    expected = list(expected)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    columns = list(actual[0]) if actual else []

    def to_multiset(rows: list[dict]) -> Counter:
        return Counter(
            tuple(_normalize_value(row[name]) for name in columns) for row in rows
        )

    extra = to_multiset(actual) - to_multiset(expected)
    missing = to_multiset(expected) - to_multiset(actual)
    assert (
        not extra
    ), f"{columns}\nunexpected: {list(extra)[:3]}\nmissing: {list(missing)[:3]}"


def assert_matches_sql(actual: DataFrame, sql: str, data_dir: str) -> None:
    """Assert that the schema and rows match the result of running `sql` on the dataset in DuckDB."""
    with duckdb.connect() as connection:
        for table_path in Path(data_dir).glob("*.parquet"):
            file_glob = (
                f"{table_path}/*.parquet" if table_path.is_dir() else str(table_path)
            )
            connection.read_parquet(file_glob).create_view(table_path.stem)
        expected_table = connection.sql(sql).to_arrow_table()
    actual_table = actual.toArrow()
    assert _get_column_types(actual_table.schema) == _get_column_types(
        expected_table.schema
    ), actual_table.schema
    assert_rows_equal(actual_table.to_pylist(), expected_table.to_pylist())


def read_files_recursively(directory: Path | str) -> dict[str, bytes]:
    """Read all files under a directory, including hidden files, keyed by relative path."""
    files = (path for path in Path(directory).rglob("*") if path.is_file())
    return {f"/{path.relative_to(directory)}": path.read_bytes() for path in files}


def strip_file_scheme(path: str | None) -> str | None:
    return path and path.removeprefix("file:")


def is_pdf(path: str | None) -> bool:
    return (path or "").lower().endswith(".pdf")


def is_listed(file: dict) -> bool:
    """Return whether a directory listing includes the file (non-empty and not hidden)."""
    return file["length"] > 0 and "/." not in file["path"] and "/_" not in file["path"]


def file_id(modified_at: datetime, path: str) -> str:
    timestamp = (
        modified_at.astimezone(UTC)
        .strftime("%Y-%m-%d %H:%M:%S.%f")
        .rstrip("0")
        .rstrip(".")
    )
    return hashlib.md5(f"{timestamp}|{path}".encode()).hexdigest()


def min_or_none(first: int | None, second: int | None) -> int | None:
    return None if first is None or second is None else min(first, second)


def verdict(path: str | None, content: bytes | None) -> dict:
    """Return the expected outcome, size and page count. `content` is None for a missing file."""
    opened = is_pdf(path) and content is not None
    page_count = naive_pdf.page_count(content) if opened else None
    failure_reason = (
        "unreadable" if opened else "not_found" if is_pdf(path) else "not_pdf"
    )
    return {
        "outcome": failure_reason if page_count is None else "ok",
        "size_bytes": len(content) if opened else None,
        "total_pages": page_count,
        "failed": page_count is None,
    }


def get_profiled_files(data_dir: str, name: str = "source_files") -> list[dict]:
    """Return the rows of a stored-files table with their file ID and expected profile added."""
    return [
        {**file, "id": file_id(file["modification_time"], file["path"])}
        | verdict(file["path"], file["content"])
        for file in table(data_dir, name)
    ]


def get_readable_files(data_dir: str, name: str = "source_files") -> list[dict]:
    return [file for file in get_profiled_files(data_dir, name) if not file["failed"]]


@cache
def contents(data_dir: str, name: str = "source_files") -> dict[str, bytes]:
    return {
        strip_file_scheme(file["path"]): file["content"]
        for file in table(data_dir, name)
    }


def get_latest_records(
    history: Iterable[dict], key: Callable[[dict], str]
) -> dict[str, dict]:
    sorted_rows = sorted(
        history, key=lambda row: (row["appended_at"], row["job_id"], row["id"])
    )
    return {key(row): row for row in sorted_rows}


def get_latest_by_path(data_dir: str) -> dict[str, dict]:
    return get_latest_records(
        table(data_dir, "profile_history"), lambda row: row["path"]
    )


def get_latest_by_trimmed_path(data_dir: str) -> dict[str, dict]:
    history = table(data_dir, "profile_history")
    trim_records = (
        row for row in history if row["trimmed"] and row["trimmed_path"] is not None
    )
    return get_latest_records(
        trim_records, lambda row: strip_file_scheme(row["trimmed_path"])
    )


def _normalize_value(value):
    if isinstance(value, dict):
        return tuple(value.items())
    return f"{value + 0.0:.12g}" if isinstance(value, float) else value


def _get_column_types(schema) -> list[tuple[str, str]]:
    return [(field.name, str(field.type).partition(", tz=")[0]) for field in schema]
