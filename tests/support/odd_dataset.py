"""A small edge-case dataset. All names, files and errors in it are synthetic."""

import random
from datetime import UTC, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.support import pdfs
from tests.support.expected import file_id

_TIMESTAMP_TYPE = pa.timestamp("us", "UTC")
_FILE_TYPES = {
    "path": pa.string(),
    "volume": pa.string(),
    "modification_time": _TIMESTAMP_TYPE,
    "length": pa.int64(),
    "content": pa.binary(),
}
_SETTINGS_COLUMNS = (
    "catalog source_schema source_volume dest_schema dest_volume dest_subfolder "
    "dest_metadata_table trim_to_pages mode"
).split()
TABLE_TYPES = {
    "source_files": _FILE_TYPES,
    "trimmed_copies": _FILE_TYPES,
    "file_notices": {
        "notice_id": pa.int64(),
        "noticed_at": _TIMESTAMP_TYPE,
        "volume": pa.string(),
        "path": pa.string(),
        "modification_time": _TIMESTAMP_TYPE,
        "length": pa.int64(),
    },
    "profile_history": {
        "id": pa.string(),
        "modification_time": _TIMESTAMP_TYPE,
        "path": pa.string(),
        "size_bytes": pa.int32(),
        "total_pages": pa.int32(),
        "trimmed": pa.bool_(),
        "trimmed_path": pa.string(),
        "pages_after_trim": pa.int32(),
        "error": pa.string(),
        "volume": pa.string(),
        "job_id": pa.int64(),
        "appended_at": _TIMESTAMP_TYPE,
    },
    "job_settings": {
        "job_id": pa.int64(),
        **dict.fromkeys(_SETTINGS_COLUMNS, pa.string()),
    },
    "storage_volumes": {
        **dict.fromkeys(
            ("volume", "catalog_name", "schema_name", "volume_name"), pa.string()
        ),
        "read_only": pa.bool_(),
    },
}
TABLE_TYPES["planned_jobs"] = TABLE_TYPES["job_settings"]
TABLE_TYPES["delivered_files"] = {
    name: dtype for name, dtype in _FILE_TYPES.items() if name != "volume"
}
# Daylight saving time ends in New York on the following day.
START_TIME = datetime(2024, 11, 2, 12, tzinfo=UTC)
VOLUMES = ("c.s.inbox", "c.s.locked", "c.t.unlisted")


def write_table(path: Path, table_name: str, rows: list[dict]) -> str:
    """Write rows to Parquet with the schema of `table_name`, using small row groups."""
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        pa.Table.from_pylist(rows, pa.schema(TABLE_TYPES[table_name])),
        path,
        row_group_size=16,
    )
    return str(path)


def write_dataset(folder: Path, **tables: list[dict]) -> str:
    """Write every table in the dataset. Omitted tables are written with no rows."""
    for name in TABLE_TYPES:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def make_stored_file(
    name: str,
    content: bytes,
    volume: str = VOLUMES[0],
    modified_at: datetime = START_TIME,
) -> dict:
    path = f"file:/Volumes/{volume.replace('.', '/')}/{name}"
    return dict(
        path=path,
        volume=volume,
        modification_time=modified_at,
        length=len(content),
        content=content,
    )


def attempt(
    path: str,
    appended_at: datetime = START_TIME,
    modified_at: datetime = START_TIME,
    **overrides,
) -> dict:
    row = dict(
        path=path,
        modification_time=modified_at,
        id=file_id(modified_at, path),
        appended_at=appended_at,
    )
    return (
        row
        | dict(trimmed="trimmed_path" in overrides, volume=VOLUMES[0], job_id=1)
        | overrides
    )


def make_notice(notice_id: int, noticed_at: datetime, **overrides) -> dict:
    return (
        dict(notice_id=notice_id, noticed_at=noticed_at, volume=VOLUMES[0]) | overrides
    )


def make_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = random.Random(seed)
    sources, copies = _make_sources(), _copies()
    history = _make_history(rng, sources, copies)
    return {
        "source_files": sources,
        "trimmed_copies": copies,
        "profile_history": history,
        "file_notices": _make_notices(rng, sources + history),
        "job_settings": _make_jobs(),
        "storage_volumes": [
            dict(
                zip(
                    TABLE_TYPES["storage_volumes"],
                    (name, *name.split("."), "locked" in name),
                    strict=True,
                )
            )
            for name in ("c.s.inbox", "c.s.locked", "c.s.out", "d.s.empty")
        ],
    }


def _make_sources() -> list[dict]:
    contents = {
        **{
            f"sizes/{pages}.pdf": pdfs.make_pdf(pages)
            for pages in (0, 1, 9, 10, 11, 120)
        },
        **{f"{layout}/scan.pdf": pdfs.rich(12, layout) for layout in pdfs.LAYOUTS},
        "stream/Scan.PDF": pdfs.make_shortened_pdf(14, [14, 2, 1], "stream"),
        "sp ace/p+l%20us #1 [final] {a,b}*.Pdf": pdfs.make_pdf(2, "stream"),
        "year=2025/Verträge/報告書 📄.pdf": pdfs.assemble_pdf(
            pdfs.make_objects(13, deflate=True)
        ),
        "folder.pdf/a/b/c/d/profile:7.pdf": pdfs.make_pdf(3),
        "café.pdf": pdfs.make_pdf(4),
        "café.pdf": pdfs.make_pdf(5),
        ".hidden.pdf": pdfs.make_pdf(6),
        "_staging/late.pdf": pdfs.make_pdf(7),
        "_key=value/hidden.pdf": pdfs.make_pdf(8),
        "misnamed.pdf.bak": pdfs.make_pdf(2),
        "padded.pdf ": pdfs.make_pdf(2),
        "nodotpdf": b"some notes",
        "empty.pdf": b"",
        "empty.txt": b"",
        "page.pdf": b"<html>not a document</html>",
        "locked.pdf": pdfs.encrypted(),
        "cyclic.pdf": pdfs.cyclic(),
        "cut.pdf": pdfs.make_truncated_pdf(),
    }
    base_time = datetime(2025, 4, 1, tzinfo=UTC)
    timestamps = [
        base_time + timedelta(days=days, milliseconds=120 * (days % 3))
        for days in (0, 30, 40, 61)
    ]
    timestamps.append(datetime(1999, 12, 31, 23, 59, 59, 999000, UTC))
    return [
        make_stored_file(
            name, content, volume, timestamps[(index // 2 + offset) % len(timestamps)]
        )
        for offset, volume in enumerate(VOLUMES)
        for index, (name, content) in enumerate(contents.items())
    ]


def _copies() -> list[dict]:
    page_counts = [0, 1, 2, 3, 10, 10, 10, 249, 250, 250, 251, 500, 501]
    contents = {
        f"{index}.pdf": pdfs.make_pdf(pages) for index, pages in enumerate(page_counts)
    }
    contents |= {
        "cut.pdf": pdfs.make_truncated_pdf(),
        "empty.pdf": b"",
        ".3.pdf.tmp": pdfs.make_pdf(3),
    }
    copies = [
        make_stored_file(name, content, "c.s.out") for name, content in contents.items()
    ]
    return [
        *copies,
        make_stored_file("rich.pdf", pdfs.rich(), "c.s.b"),
        make_stored_file("a.pdf", pdfs.make_pdf(300), "c.s.c"),
    ]


def _make_history(
    rng: random.Random, sources: list[dict], copies: list[dict]
) -> list[dict]:
    output_paths = [copy["path"] for copy in copies[5:]] + [
        f"file:/out/{n}.pdf" for n in range(6)
    ]
    missing_sources = [
        dict(path=path, modification_time=START_TIME)
        for path in (*output_paths, "/out/1.pdf", "")
    ]
    files = [*rng.sample(sources, 40), *missing_sources]
    errors = ["", " ", "two\nlines", "Path is not a PDF file.", "PDF not found: /x.pdf"]
    rows_by_key = {}
    for _ in range(500):
        file = files[0] if rng.random() < 0.33 else rng.choice(files)
        modified_at = file["modification_time"] - timedelta(
            hours=rng.choice([0, 0, 1, rng.randrange(99)])
        )
        row = attempt(
            file["path"],
            START_TIME
            + timedelta(
                hours=rng.choice([0, 12, 24, 36, 1500]),
                microseconds=rng.randrange(-2, 3) * 400_000,
            ),
            modified_at,
            size_bytes=rng.choice([None, 0, 700, 700, 5000, 2**31 - 1]),
            total_pages=rng.choice([None, -1, 0, 1, 2, 3, 10, 16, 17, 2**31 - 1]),
            trimmed=rng.random() < 0.5,
            trimmed_path=rng.choice(
                [None, output_paths[0], rng.choice(output_paths).removeprefix("file:")]
            ),
            pages_after_trim=rng.choice([None, 3, 10, 10]),
            error=rng.choice([None] * 6 + errors),
            volume=rng.choice(VOLUMES),
            job_id=rng.choice([1, 2, 2**40]),
        )
        rows_by_key[row["id"], row["job_id"], row["appended_at"]] = row

    def make_trim_record(source: str, target: str, total_pages: int | None) -> dict:
        return attempt(
            source,
            trimmed_path=target,
            total_pages=total_pages,
            pages_after_trim=10,
            size_bytes=0,
        )

    history = [
        *rows_by_key.values(),
        *(
            make_trim_record(f"file:/sound/{n}.pdf", copies[n]["path"], n)
            | {"job_id": 3}
            for n in range(5)
        ),
        *(
            make_trim_record(f"file:/chain/{n}.pdf", f"/chain/{n + 1}.pdf", 50 - n)
            for n in range(19)
        ),
        *(
            make_trim_record(f"file:/ring/{n}.pdf", f"/ring/{(n + 1) % 3}.pdf", None)
            for n in range(3)
        ),
        make_trim_record("file:/ring/0.pdf", "/ring/tail.pdf", 4) | {"job_id": 2},
        make_trim_record("file:/self.pdf", "/self.pdf", 4),
    ]
    history += rng.choices(history, k=60)
    rng.shuffle(history)
    return history


def _make_notices(rng: random.Random, files: list[dict]) -> list[dict]:
    notices = []
    for notice_id in range(300):
        file = rng.choice(files[:78] if notice_id % 2 else files)
        path = file["path"]
        path_variants = [path] * 5 + [
            path.removeprefix("file:"),
            f"file:{path}",
            path.upper(),
            None,
            "",
        ]
        # Use 30-minute steps, plus or minus one microsecond, to exercise every time boundary.
        noticed_at = START_TIME + timedelta(
            minutes=30 * rng.randrange(-60, 60), microseconds=rng.choice([-1, 0, 0, 1])
        )
        week_ago = noticed_at - timedelta(hours=168, microseconds=rng.choice([0, 1]))
        notices.append(
            make_notice(
                notice_id,
                noticed_at if notice_id % 20 else noticed_at + timedelta(hours=1476),
                volume=rng.choice(VOLUMES),
                path=rng.choice(
                    [*path_variants, files[1]["path"], "file:/Volumes/c/s/"]
                ),
                modification_time=rng.choice(
                    [file["modification_time"]] * 4 + [week_ago, None]
                ),
                length=rng.choice([None, 0, 900, 2**33]),
            )
        )
    notices.append(make_notice(2**40, START_TIME, volume="only.null.values"))
    notices += rng.choices(notices, k=40)
    rng.shuffle(notices)
    return notices


def _make_jobs() -> list[dict]:
    valid_settings = dict(
        zip(
            _SETTINGS_COLUMNS,
            "c s inbox s out . table 10 profile_and_trim".split(),
            strict=True,
        )
    )
    overrides = [
        {"dest_subfolder": ""},
        {"mode": None, "trim_to_pages": None, "dest_metadata_table": "Odd name-1"},
        {
            "source_volume": "locked",
            "trim_to_pages": "003",
            "dest_subfolder": "//first pages/a//",
        },
        {"catalog": "d", "source_volume": "empty", "dest_subfolder": "/"},
        {"dest_volume": "inbox"},
        {"source_schema": "t", "source_volume": "unlisted"},
        *(
            {"trim_to_pages": text}
            for text in ("", "0", "ten", "2.5", "5\n", "٣", "1234567890")
        ),
        *({"mode": text} for text in ("", "Profile")),
        *(
            {name: value}
            for name in _SETTINGS_COLUMNS[:5] + _SETTINGS_COLUMNS[6:7]
            for value in (None, "")
        ),
    ]
    return [
        valid_settings | {"job_id": job_id, "dest_subfolder": None} | override
        for job_id, override in enumerate(overrides, 1)
    ]
