"""Test batch profiling, trimming and triage against a row-by-row reference implementation."""

import os

import pytest
from pyspark.sql.functions import current_timestamp, lit

from foliocut import (
    flat_destination,
    once_per_file,
    process,
    profile,
    tree_destination,
    trim,
)
from foliocut.operators import queries
from foliocut.operators.inspection import extract_page_contents
from foliocut.records import RECORD_COLUMNS
from foliocut.session import materialize
from tests.support import expected, naive_pdf, pdfs
from tests.support.expected import (
    assert_rows_equal,
    read_files_recursively,
    strip_file_scheme,
    collect_rows,
    min_or_none,
)
from tests.support.odd_dataset import make_stored_file, write_dataset


def make_paths_df(spark, paths):
    return spark.createDataFrame([(path,) for path in paths], "path string")


def test_process_reports_first_error_and_preserves_partial_results(spark, tmp_path):
    valid_pdf = pdfs.make_pdf(12)
    contents = {
        "a.txt": valid_pdf,
        "bad.pdf": b"text",
        "ok.pdf": valid_pdf,
        "no.pdf": valid_pdf,
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content)
    (tmp_path / "out/no.pdf").mkdir(parents=True)
    names = ["a.txt", "gone.pdf", "bad.pdf", "ok.pdf", "no.pdf", "out/no.pdf"]
    files_df = make_paths_df(
        spark, [None, *(f"file:{tmp_path}/{name}" for name in names)]
    )
    records_df = process(
        files_df, "profile_and_trim", flat_destination(lit(f"{tmp_path}/out"), "path")
    )
    assert records_df.columns == list(RECORD_COLUMNS)
    rows = records_df.collect()
    assert [tuple(row)[3:8] for row in rows] == [
        *[(None, None, False, None, None)] * 3,
        (4, None, False, None, None),
        (len(valid_pdf), 12, True, f"{tmp_path}/out/ok.pdf", 10),
        (len(valid_pdf), 12, False, None, None),
        (None, None, False, None, None),
    ]
    errors = [row.error for row in rows]
    assert errors[:3] == [
        *["Path is not a PDF file."] * 2,
        f"PDF not found: {tmp_path}/gone.pdf",
    ]
    error_types = [error and error.partition(":")[0] for error in errors[3:]]
    assert error_types == ["Unreadable PDF", None, "Write failed", "Read failed"]
    assert list(read_files_recursively(tmp_path / "out")) == ["/ok.pdf"]


def test_three_gigabyte_file_is_profiled_and_trimmed(spark, tmp_path):
    body, marker, tail = pdfs.make_pdf(11).rpartition(b"startxref")
    with open(tmp_path / "huge.pdf", "wb") as sparse_file:
        sparse_file.write(body)
        sparse_file.seek(3 * 2**30 - len(marker + tail))
        sparse_file.write(marker + tail)
    row = trim(
        make_paths_df(spark, [sparse_file.name]), lit(f"{tmp_path}/copy.pdf")
    ).collect()[0]
    assert (row.size_bytes, row.total_pages) == (3 * 2**30, 11)
    assert naive_pdf.page_count((tmp_path / "copy.pdf").read_bytes()) == 10


def test_path_traversal_outside_output_dir_is_rejected(spark, tmp_path):
    files_df = spark.createDataFrame(
        [("file:/../escaped.pdf", pdfs.make_pdf(1))], ["path", "content"]
    )
    row = trim(files_df, tree_destination(lit(f"{tmp_path}/out"), "path")).collect()[0]
    assert row.error.startswith("Write failed: ") and not read_files_recursively(
        tmp_path
    )


@pytest.mark.parametrize(
    "arguments",
    [
        ("trim", "out", 10),
        ("profile_and_trim", None, 10),
        ("profile_and_trim", "out", 0),
    ],
)
def test_invalid_arguments_are_rejected_before_execution(spark, arguments):
    mode, destination, max_pages = arguments
    with pytest.raises(ValueError):
        process(
            make_paths_df(spark, []), mode, destination and lit(destination), max_pages
        )


def test_repair_accepts_corrupt_xref_but_not_missing_pages(spark):
    # Synthetic files, deliberately corrupted.
    contents = [
        pdfs.make_truncated_pdf(4),
        b"junk" + pdfs.make_pdf(2),
        pdfs.cyclic(),
        pdfs.encrypted(),
        b"text",
    ]
    contents.append(pdfs.make_pdf(1).partition(b"103 0 obj")[0])
    files_df = spark.createDataFrame(
        [("a.pdf", content) for content in contents], ["path", "content"]
    )
    rows = process(files_df, repair=True).collect()
    assert [row.total_pages for row in rows] == [4, 2, None, None, None, None]


def test_worker_crash_after_writing_copies_leaves_no_duplicates_or_temp_files(
    spark, tmp_path
):
    def crash_once(batches):
        batches = list(batches)
        if not (tmp_path / "died").exists():
            (tmp_path / "died").touch()
            os._exit(1)
        yield from batches

    files_df = spark.createDataFrame(
        [(f"/{n}.pdf", pdfs.make_pdf(n)) for n in range(20)], ["path", "content"]
    )
    result_df = trim(
        files_df.repartition(2), tree_destination(lit(f"{tmp_path}/out"), "path")
    )
    materialized_df = materialize(result_df.mapInArrow(crash_once, result_df.schema))
    assert sorted(row.total_pages for row in materialized_df.collect()) == list(
        range(20)
    )
    page_counts = {
        name: naive_pdf.page_count(content)
        for name, content in read_files_recursively(tmp_path / "out").items()
    }
    assert page_counts == {f"/{n}.pdf": min(n, 10) for n in range(20)}


def test_listed_paths_include_hidden_and_empty_files(spark, tmp_path):
    (tmp_path / "_a.pdf").write_bytes(pdfs.make_pdf(2))
    (tmp_path / "empty.pdf").touch()
    pages_by_path = {
        f"{tmp_path}/_a.pdf": 2,
        f"file:{tmp_path}/_a.pdf": 2,
        f"{tmp_path}/empty.pdf": None,
    }
    paths = [*pages_by_path, *pages_by_path, None]
    paths_df = make_paths_df(spark, paths).withColumn("checked_at", current_timestamp())
    result_df = once_per_file(paths_df, profile).select("path", "total_pages")
    assert_rows_equal(
        result_df,
        [dict(path=path, total_pages=pages_by_path.get(path)) for path in paths],
    )


def test_profile_stored_files(spark, data_dir):
    rows = collect_rows(queries.profile_stored_files(spark, data_dir))
    for row in rows:
        error = row.pop("error")
        assert bool(error) == row["failed"]
        assert (error == "Path is not a PDF file.") != expected.is_pdf(row["path"])
    assert_rows_equal(rows, expected.get_profiled_files(data_dir))


def trimmed(file: dict, limit: int = 10) -> dict:
    trimmed_path = None if file["failed"] else strip_file_scheme(file["path"])
    pages = min_or_none(file["total_pages"], limit)
    return file | dict(
        trimmed=bool(trimmed_path), trimmed_path=trimmed_path, pages_after_trim=pages
    )


def test_trim_stored_files_is_idempotent(spark, data_dir, tmp_path):
    queries.trim_stored_files(spark, data_dir, str(tmp_path))
    result_df = queries.trim_stored_files(spark, data_dir, str(tmp_path))
    copies = read_files_recursively(tmp_path)
    files = [trimmed(file) for file in expected.get_profiled_files(data_dir)]
    assert {
        name: naive_pdf.page_count(content) for name, content in copies.items()
    } == {
        file["trimmed_path"]: file["pages_after_trim"]
        for file in files
        if file["trimmed"]
    }
    sizes = {name: len(content) for name, content in copies.items()}
    assert_rows_equal(
        result_df,
        [file | {"copy_bytes": sizes.get(file["trimmed_path"])} for file in files],
    )


def test_trim_accounting(spark, data_dir):
    files = [
        file
        | dict(
            copy_pages=file["pages_after_trim"],
            pages_after_trim=10 if file["trimmed"] else None,
        )
        for file in map(trimmed, expected.get_profiled_files(data_dir))
    ]
    assert_rows_equal(queries.trim_accounting(spark, data_dir), files)


def test_trim_long_files_only(spark, data_dir, tmp_path):
    files = expected.get_readable_files(data_dir)
    for file in files:
        is_long = file["total_pages"] > 10
        read_path = (
            f"trimmed{strip_file_scheme(file['path'])}" if is_long else file["path"]
        )
        file |= dict(
            trimmed=is_long,
            read_path=read_path,
            pages_to_read=min(10, file["total_pages"]),
        )
    assert_rows_equal(
        queries.trim_long_files_only(spark, data_dir, str(tmp_path)), files
    )
    assert set(read_files_recursively(tmp_path / "trimmed")) == {
        strip_file_scheme(f["path"]) for f in files if f["trimmed"]
    }
    profiles_df = spark.read.parquet(f"{tmp_path}/profiles_*").select(
        "id", "total_pages"
    )
    assert_rows_equal(profiles_df, expected.get_profiled_files(data_dir))


def test_failed_copy_raises_instead_of_falling_back_to_untrimmed_file(
    spark, odd_dir, tmp_path
):
    (tmp_path / "trimmed").write_text("a file where the folder should be")
    long_file_count = sum(
        file["total_pages"] > 10 for file in expected.get_readable_files(odd_dir)
    )
    with pytest.raises(
        OSError, match=f"^{long_file_count} copies could not be written"
    ):
        queries.trim_long_files_only(spark, odd_dir, str(tmp_path))
    profiles_df = spark.read.parquet(f"{tmp_path}/profiles_*")
    assert profiles_df.filter("error LIKE 'Write failed: %'").count() == long_file_count


def test_delivered_files_are_accepted_unless_pages_are_missing(spark, tmp_path):
    valid_pdf = pdfs.make_pdf(6)
    # Every file except the first simulates corruption during transfer.
    cases = {
        "whole.pdf": (valid_pdf, 6),
        "mail header.pdf": (b"Content-Type: application/pdf\n\n" + valid_pdf, 6),
        "shifted.pdf": (valid_pdf.replace(b"\n1 0 obj", b"\n% padding\n1 0 obj"), 6),
        "cut in the index.pdf": (pdfs.make_truncated_pdf(6), 6),
        "cut among the pages.pdf": (valid_pdf.partition(b"page 4.")[0], None),
    }
    files = [make_stored_file(name, content) for name, (content, _) in cases.items()]
    result_df = queries.profile_delivered_files(
        spark, write_dataset(tmp_path, delivered_files=files)
    )
    assert {
        row.path.rpartition("/")[2]: (row[1], row[3]) for row in result_df.collect()
    } == {
        name: ("ok" if pages else "unreadable", pages)
        for name, (_, pages) in cases.items()
    }


def test_retrim_copies(spark, data_dir):
    files = expected.get_profiled_files(data_dir, "trimmed_copies")
    for file in files:
        document = naive_pdf.read(file["content"])
        digest = None if file["failed"] else naive_pdf.md5(document.pages[:3])
        pages = file["total_pages"]
        file |= dict(
            pages_before=pages, pages_after=min_or_none(pages, 3), content_md5=digest
        )
    assert_rows_equal(queries.retrim_copies(spark, data_dir), files)


def test_trimmed_page_contents(spark, data_dir):
    pages = [
        dict(
            vars(page),
            path=file["path"],
            page_no=page_no,
            content_md5=naive_pdf.md5([page]),
        )
        for file in expected.get_readable_files(data_dir)
        for page_no, page in enumerate(naive_pdf.read(file["content"]).pages[:10], 1)
    ]
    assert_rows_equal(queries.trimmed_page_contents(spark, data_dir), pages)


@pytest.mark.parametrize("coding", [b"/LZWDecode", b"/ASCII85Decode", b"/FlateDecode"])
def test_undecodable_page_still_returns_metadata(spark, coding):
    undecodable_pdf = pdfs.assemble_pdf(
        pdfs.make_objects(2) | {103: pdfs.stream(b"{junk}", b"/Filter" + coding)}
    )
    pages = extract_page_contents(
        spark.createDataFrame([("a.pdf", undecodable_pdf)], ["path", "content"])
    ).collect()
    assert [(page.width, bool(page.content_md5)) for page in pages] == [
        (600, False),
        (600, True),
    ]
    assert pages[0].error.startswith("Unreadable PDF: ") and pages[0].error.endswith(
        "page 1"
    )


def test_trim_losses(spark, data_dir):
    files = expected.get_readable_files(data_dir)
    for file in files:
        document = naive_pdf.read(file["content"])
        dropped_pages = [page.number for page in document.pages[10:]]
        file |= dict(
            pages_dropped=len(dropped_pages),
            links_cut=sum(
                target in dropped_pages
                for page in document.pages[:10]
                for target in page.link_targets
            ),
            loses_info=document.has_info,
            loses_outline=document.has_outline,
            loses_attachments=document.has_attachments,
        )
    assert_rows_equal(queries.trim_losses(spark, data_dir), files)


def noticed(data_dir: str) -> list[dict]:
    contents = expected.contents(data_dir)
    return [
        notice
        | expected.verdict(
            notice["path"], contents.get(strip_file_scheme(notice["path"]))
        )
        for notice in expected.table(data_dir, "file_notices")
    ]


def test_profile_listed_paths(spark, data_dir):
    rows = collect_rows(queries.profile_listed_paths(spark, data_dir))
    for row in rows:
        error = row.pop("error")
        assert (error == f"PDF not found: {strip_file_scheme(row['path'])}") == (
            row["outcome"] == "not_found"
        )
    assert_rows_equal(rows, noticed(data_dir))


def test_trim_listed_paths(spark, data_dir, tmp_path):
    notices = {
        notice["notice_id"]: trimmed(notice) for notice in noticed(data_dir)
    }.values()
    assert_rows_equal(
        queries.trim_listed_paths(spark, data_dir, str(tmp_path)), notices
    )
    assert set(read_files_recursively(tmp_path)) == {
        n["trimmed_path"] for n in notices if n["trimmed"]
    }


def get_quarantined_files(data_dir: str) -> list[dict]:
    files = [file for file in expected.get_profiled_files(data_dir) if file["failed"]]
    for file in files:
        has_pdf_extension = expected.is_pdf(file["path"])
        has_pdf_header = file["content"].startswith(b"%PDF-")
        reasons = {
            "empty": not file["content"],
            "misnamed": has_pdf_header and not has_pdf_extension,
            "other_type": not has_pdf_extension,
            "no_header": not has_pdf_header,
            "encrypted": naive_pdf.is_encrypted(file["content"]),
            "damaged": True,
        }
        file["reason"] = next(reason for reason, applies in reasons.items() if applies)
    return files


def test_quarantine_bad_files(spark, data_dir, tmp_path):
    assert_rows_equal(
        queries.quarantine_bad_files(spark, data_dir, str(tmp_path)),
        get_quarantined_files(data_dir),
    )
    reader = spark.read.schema("path string, content binary, reason string")
    assert_rows_equal(
        reader.parquet(f"{tmp_path}/quarantine/v000001"),
        get_quarantined_files(data_dir),
    )


def test_salvage_reports_every_damaged_file_and_writes_valid_copies(
    spark, data_dir, tmp_path
):
    rows = collect_rows(queries.salvage_damaged_files(spark, data_dir, str(tmp_path)))
    damaged_files = [
        file
        for file in get_quarantined_files(data_dir)
        if file["reason"] in ("damaged", "no_header")
    ]
    assert sorted(row["path"] for row in rows) == sorted(
        file["path"] for file in damaged_files
    )
    assert all(bool(row["error"]) != bool(row["recovered_pages"]) for row in rows)
    assert {
        name: naive_pdf.page_count(content)
        for name, content in read_files_recursively(tmp_path).items()
    } == {
        row["salvaged_path"]: row["salvaged_pages"]
        for row in rows
        if row["recovered_pages"]
    }


def test_salvage_recovers_exactly_the_intact_pages_of_truncated_files(spark, tmp_path):
    valid_pdf = pdfs.make_pdf(14)
    # Truncate the same synthetic document just before each page after the first.
    truncation_offsets = {
        n - 1: valid_pdf.index(b"\n%d 0 obj" % pdfs.page_object(n))
        for n in range(2, 15)
    }
    files = [
        make_stored_file(f"{intact_pages}.pdf", valid_pdf[:offset])
        for intact_pages, offset in truncation_offsets.items()
    ]
    data_dir = write_dataset(tmp_path / "data", source_files=files)
    rows = queries.salvage_damaged_files(spark, data_dir, f"{tmp_path}/out").collect()
    assert sorted(row.recovered_pages for row in rows) == [*truncation_offsets]
    assert {row.declared_pages for row in rows} == {14}
    for row in rows:
        salvaged_pdf = naive_pdf.read(
            read_files_recursively(tmp_path / "out")[row.salvaged_path]
        )
        first_pages = range(1, min(10, row.recovered_pages) + 1)
        assert [page.content for page in salvaged_pdf.pages] == [
            pdfs.page_text(n) for n in first_pages
        ]
