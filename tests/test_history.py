"""Test the jobs that refresh a metadata table. Read-only jobs are compared with their SQL."""

import os
from datetime import timedelta
from functools import partial

from pyspark.sql.functions import lit

from foliocut import trim
from foliocut.history import queries, refresh
from foliocut.records import HISTORY_SCHEMA, RECORD_COLUMNS
from foliocut.sources.store import FileStore
from foliocut.sources.tables import AppendTable
from tests.support import expected, pdfs
from tests.support.expected import assert_rows_equal, strip_file_scheme, collect_rows
from tests.support.odd_dataset import START_TIME, attempt, make_stored_file, write_table


def test_preview_results(spark, data_dir):
    history = expected.table(data_dir, "profile_history")
    unmatched_rows = [{name: row[name] for name in RECORD_COLUMNS} for row in history]
    rows = collect_rows(queries.preview_results(spark, data_dir))
    assert len(rows) == min(5, len(history))
    for row in rows:
        unmatched_rows.remove(row)


def test_merge_new_versions_is_idempotent(spark, data_dir, tmp_path):
    history = expected.table(data_dir, "profile_history")
    existing_ids = {row["id"] for row in history}
    expected_rows = [
        row | dict(failed=row["error"] is not None, inserted=False) for row in history
    ]
    expected_rows += [
        f | dict(inserted=True)
        for f in expected.get_profiled_files(data_dir)
        if f["id"] not in existing_ids
    ]
    assert_rows_equal(
        queries.merge_new_versions(spark, data_dir, str(tmp_path)), expected_rows
    )
    rerun_df = queries.merge_new_versions(spark, data_dir, str(tmp_path))
    assert_rows_equal(rerun_df, [row | dict(inserted=False) for row in expected_rows])


def test_upsert_current_profiles_is_idempotent(spark, data_dir, tmp_path):
    index = {
        path: row | dict(failed=row["error"] is not None, action="gone")
        for path, row in expected.get_latest_by_path(data_dir).items()
    }
    for file in expected.get_profiled_files(data_dir):
        existing = index.get(file["path"])
        if existing and existing["modification_time"] == file["modification_time"]:
            existing["action"] = "unchanged"
        else:
            index[file["path"]] = file | dict(
                action="updated" if existing else "inserted"
            )
    assert_rows_equal(
        queries.upsert_current_profiles(spark, data_dir, str(tmp_path)), index.values()
    )
    expected_after_rerun = [
        r if r["action"] == "gone" else r | dict(action="unchanged")
        for r in index.values()
    ]
    assert_rows_equal(
        queries.upsert_current_profiles(spark, data_dir, str(tmp_path)),
        expected_after_rerun,
    )


def test_restored_file_is_no_longer_marked_gone(spark, tmp_path):
    index = refresh.ProfileIndex(spark, f"{tmp_path}/index")
    file = make_stored_file("a.pdf", pdfs.make_pdf(3))
    steps = [([file], "inserted"), ([], "gone"), ([file], "unchanged")]
    for step, (files, action) in enumerate(steps):
        index.sync(
            FileStore(
                spark, write_table(tmp_path / f"{step}.parquet", "source_files", files)
            )
        )
        assert_rows_equal(
            index.read().select("action", "total_pages"),
            [dict(action=action, total_pages=3)],
        )


def test_retry_failed_files(spark, data_dir, tmp_path):
    contents = expected.contents(data_dir)
    retried_rows = [
        dict(path=path, old_error=row["error"])
        | expected.verdict(path, contents.get(strip_file_scheme(path)))
        for path, row in expected.get_latest_by_path(data_dir).items()
        if row["error"] is not None
    ]
    assert_rows_equal(
        queries.retry_failed_files(spark, data_dir, str(tmp_path)), retried_rows
    )
    history_df = spark.read.parquet(f"{tmp_path}/retried_history").select(
        "path", "total_pages"
    )
    assert_rows_equal(
        history_df, expected.table(data_dir, "profile_history") + retried_rows
    )


def test_retry_reads_files_from_disk_and_stops_after_success(spark, tmp_path):
    history = AppendTable(spark, f"{tmp_path}/history", HISTORY_SCHEMA)
    failure = attempt(f"file:{tmp_path}/a.pdf", error="a made-up timeout")
    history.append(spark.createDataFrame([failure], HISTORY_SCHEMA))
    (tmp_path / "a.pdf").write_bytes(pdfs.make_pdf(6))
    reuploaded_at = START_TIME + timedelta(days=1)
    os.utime(tmp_path / "a.pdf", (reuploaded_at.timestamp(),) * 2)
    trim_operator = partial(trim, destination=lit(f"{tmp_path}/copy.pdf"), max_pages=2)
    (row,) = refresh.retry_failures(history, operator=trim_operator).collect()
    assert (row.total_pages, row.pages_after_trim) == (6, 2)
    assert row.id == expected.file_id(reuploaded_at, failure["path"])
    assert refresh.retry_failures(history).isEmpty()
