"""Test incremental ingestion across restarts, crashes, checkpoint resets and version changes."""

import json
import os
import subprocess
import sys
from dataclasses import replace
from functools import partial
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import spark_partition_id

from foliocut import FileStore, Fleet, Ingest, IngestJob, list_folder, process
from foliocut.history.failures import summarize_outcomes_by_volume
from foliocut.session import default_settings, generate_unique_name
from foliocut.sources.hadoop import HadoopPath
from foliocut.sources.tables import UpsertTable
from foliocut.streaming.progress import ProgressLog, Tally
from tests.support import expected, naive_pdf, pdfs
from tests.support.expected import (
    assert_rows_equal,
    read_files_recursively,
    collect_rows,
)
from tests.support.odd_dataset import (
    START_TIME,
    make_edge_case_tables,
    make_stored_file,
    write_dataset,
    write_table,
)

SECONDS_PER_DAY = 86_400


def write_source_file(
    job: IngestJob, name: str, page_count: int | None, age: int = 0
) -> None:
    """Write a PDF to the source directory, or invalid content if `page_count` is None."""
    target = Path(job.source, name)
    target.parent.mkdir(parents=True, exist_ok=True)
    temp_file = target.with_name(".arriving")
    temp_file.write_bytes(b"junk" if page_count is None else pdfs.make_pdf(page_count))
    os.utime(temp_file, (START_TIME.timestamp() - age,) * 2)
    temp_file.replace(target)


def get_pages_by_name(ingest: Ingest) -> list[tuple]:
    rows = ingest.records().collect()
    return sorted(
        (row.path.removeprefix(f"file:{ingest.job.source}/"), row.total_pages)
        for row in rows
    )


def copy_pages(output_dir: str) -> dict[str, int]:
    return {
        name: naive_pdf.page_count(content)
        for name, content in read_files_recursively(output_dir).items()
    }


@pytest.fixture
def job(tmp_path) -> IngestJob:
    (tmp_path / "in [a]").mkdir()
    return IngestJob(
        source=f"{tmp_path}/in [a]",
        table=generate_unique_name("pdfs"),
        state_dir=f"{tmp_path}/state",
    )


def crash_after(ingest: Ingest, commits: int) -> None:
    """Run until the table has `commits` commits, then fail the next batch before it commits."""

    def inject_failure(batch: Tally) -> None:
        if len(ingest.table.commits()) >= commits:
            raise RuntimeError("a made-up power cut")

    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest.run(before_commit=inject_failure)


def get_batch_sizes(ingest: Ingest) -> list[tuple[int, int]]:
    return (
        ingest.progress()
        .orderBy("run_no", "batch_no")
        .select("run_no", "files")
        .collect()
    )


@pytest.fixture
def trim_job(job, tmp_path) -> IngestJob:
    return replace(
        job, mode="profile_and_trim", max_pages=3, output_dir=f"{tmp_path}/out"
    )


@pytest.mark.parametrize(
    "change",
    [
        {"source": ""},
        {"table": ""},
        {"table": "../up"},
        {"state_dir": ""},
        {"output_dir": None},
        {"mode": "Profile"},
        {"max_pages": 0},
        {"max_pages": 2.5},
        {"layout": "deep"},
        {"version": 0},
        {"max_files_per_batch": 0},
        {"parallel_batches": 0},
        {"batches_per_task": 0},
        {"source": "{source}/absent"},
        {"output_dir": "{source}"},
        {"output_dir": "{source}/../out/../in [a]/copies"},
        {"output_dir": "{source}/.."},
        {"subfolder": "../elsewhere"},
        {"state_dir": "file:{source}/state"},
        {"mount": "{source}/below"},
    ],
    ids=str,
)
def test_invalid_config_is_rejected_before_any_write(spark, trim_job, tmp_path, change):
    change = {
        name: value.format(source=trim_job.source) if isinstance(value, str) else value
        for name, value in change.items()
    }
    with pytest.raises(ValueError):
        Ingest(spark, replace(trim_job, **change)).run()
    assert [path.name for path in tmp_path.rglob("*")] == ["in [a]"]


def test_output_dir_symlinked_to_source_is_rejected(spark, trim_job):
    Path(trim_job.output_dir).symlink_to(trim_job.source)
    with pytest.raises(ValueError, match="lies in the source"):
        Ingest(spark, trim_job)


def test_streaming_output_matches_batch_output(spark, job):
    files = {"a.pdf": 2, "x/y/p+l%20us [1]:.PDF": 12, "bad.pdf": None, "b.txt": 1}
    for name, pages in files.items():
        write_source_file(job, name, pages)
    original_conf = spark.conf.getAll
    ingest = Ingest(spark, job)
    assert ingest.run() == Tally(
        4, 2, 0, len(pdfs.make_pdf(2) + pdfs.make_pdf(12) + b"junk"), 14
    )
    ingested_df = spark.sql(f"SELECT * FROM {job.table}")
    batch_df = process(list_folder(spark, job.source)).withColumnRenamed(
        "modification_time", "modificationTime"
    )
    assert ingested_df.dtypes == batch_df.dtypes
    assert_rows_equal(ingested_df, collect_rows(batch_df))
    assert spark.conf.getAll == original_conf and not spark.streams.active


def test_small_folder_does_not_launch_one_task_per_file(spark, job):
    for i in range(200):
        write_source_file(job, f"{i}.pdf", 1)
    run = Ingest(spark, job).start()
    run.wait()
    tracker = spark.sparkContext.statusTracker()
    spark_jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(run.query.runId))
    stages = [
        tracker.getStageInfo(stage)
        for spark_job in spark_jobs
        for stage in spark_job.stageIds
    ]
    # Spark may already have evicted skipped stages from the status tracker.
    task_count = sum(stage.numTasks for stage in stages if stage)
    assert 0 < task_count < 50 + 2 * spark.sparkContext.defaultParallelism


def test_operators_run_in_plain_streaming_query(spark, job):
    write_table(
        Path(job.source, "part.parquet"),
        "source_files",
        [make_stored_file("a.pdf", pdfs.make_pdf(2))],
    )
    writer = process(FileStore(spark, job.source).stream()).writeStream.trigger(
        availableNow=True
    )
    writer.option("checkpointLocation", job.state_dir).toTable(
        job.table
    ).awaitTermination()
    assert [row.total_pages for row in spark.read.table(job.table).collect()] == [2]


def test_symlinks_are_followed_and_cycles_are_recorded(spark, job, tmp_path):
    write_source_file(job, "../outside/a.pdf", 2)
    for name, target in {
        "linked": tmp_path / "outside",
        "again": ".",
        "self": "self",
    }.items():
        Path(job.source, name).symlink_to(target)
    ingest = Ingest(spark, job)
    ingest.run()
    assert get_pages_by_name(ingest) == [
        ("again", None),
        ("linked/a.pdf", 2),
        ("self", None),
    ]


def test_non_utf8_folder_name_produces_error_record(spark, job):
    for name in (b"a.pdf", b"caf\xe9/b.pdf", b"caf\xe8/c.pdf"):
        write_source_file(job, os.fsdecode(name), 1)
    ingest = Ingest(spark, job)
    assert ingest.run().errors == 2
    assert get_pages_by_name(ingest) == [
        ("a.pdf", 1),
        ("caf\\xe8", None),
        ("caf\\xe9", None),
    ]


def test_inventory_table_replaces_directory_listing(spark, job, tmp_path):
    ingest = Ingest(
        spark, replace(job, source=f"{tmp_path}/inventory", source_kind="inventory")
    )
    for pages in (1, 2):
        write_source_file(job, f"{pages}.pdf", pages)
        list_folder(spark, job.source).write.mode("append").parquet(ingest.job.source)
        assert ingest.run().pages == pages


def test_empty_source_produces_empty_table(spark, job):
    ingest = Ingest(spark, job)
    assert ingest.run() == Tally()
    assert ingest.records().isEmpty() and ingest.history().isEmpty()


@pytest.mark.parametrize(
    ("layout", "copies"),
    [("tree", ["/s/a/x.pdf", "/s/b/x.pdf"]), ("flat", ["/s/x.pdf"])],
)
def test_output_layouts(spark, trim_job, layout, copies):
    write_source_file(trim_job, "a/x.pdf", 5)
    write_source_file(trim_job, "b/x.pdf", 7)
    originals = read_files_recursively(trim_job.source)
    assert (
        Ingest(spark, replace(trim_job, layout=layout, subfolder="/s/")).run().copies
        == 2
    )
    assert copy_pages(trim_job.output_dir) == dict.fromkeys(copies, 3)
    assert read_files_recursively(trim_job.source) == originals


def test_resumed_run_ingests_only_new_files_regardless_of_age(spark, job):
    write_source_file(job, "first.pdf", 1)
    write_source_file(job, "failed.pdf", None)
    Ingest(spark, job).run()
    assert spark.read.table(job.table).count() == 2
    write_source_file(job, "archive.pdf", 2, age=9000 * SECONDS_PER_DAY)
    write_source_file(job, "failed.pdf", 9, age=-SECONDS_PER_DAY)
    ingest = Ingest(spark, job)
    assert [ingest.run().files, ingest.run().files] == [1, 0]
    assert spark.read.table(job.table).count() == 3
    assert get_pages_by_name(ingest) == [
        ("archive.pdf", 2),
        ("failed.pdf", None),
        ("first.pdf", 1),
    ]
    assert [row.run_no for row in ingest.history().orderBy("path").collect()] == [
        2,
        1,
        1,
    ]


def test_empty_file_is_ingested_once_it_has_content(spark, job):
    write_source_file(job, "whole.pdf", 1)
    Path(job.source, "uploading.pdf").touch()
    ingest = Ingest(spark, job)
    assert [ingest.run().files, ingest.run().files] == [1, 0]
    write_source_file(job, "uploading.pdf", 2)
    ingest.run()
    assert get_pages_by_name(ingest) == [("uploading.pdf", 2), ("whole.pdf", 1)]


def test_lowered_batch_limit_applies_to_backlog_and_failed_batch(spark, job, tmp_path):
    def make_ingest(max_files: int) -> Ingest:
        return Ingest(
            spark, replace(job, mount=str(tmp_path), max_files_per_batch=max_files)
        )

    for i in range(10):
        write_source_file(job, f"{i}.pdf", i)
    crash_after(make_ingest(4), commits=1)
    crash_after(make_ingest(2), commits=2)
    make_ingest(1).run()
    assert get_batch_sizes(make_ingest(1)) == [(1, 4), (2, 2), *[(3, 1)] * 4]
    assert sorted(
        row.total_pages for row in make_ingest(1).records().collect()
    ) == list(range(10))


def test_batch_limit_counts_stored_files_not_part_files(spark, job):
    files = [make_stored_file(f"{i}.pdf", pdfs.make_pdf(i % 7)) for i in range(600)]
    write_table(Path(job.source, "only part.parquet"), "source_files", files)
    ingest = Ingest(spark, replace(job, source_kind="store", max_files_per_batch=100))
    ingest.run()
    assert get_batch_sizes(ingest) == [(1, 100)] * 6
    pages_by_path = dict(ingest.records().select("path", "total_pages").collect())
    assert pages_by_path == {file["path"]: i % 7 for i, file in enumerate(files)}


def test_cli_resumes_in_new_process(spark, job, tmp_path):
    write_source_file(job, "first.pdf", 1)
    Ingest(spark, job).run()
    write_source_file(job, "second.pdf", 2)
    # Avoid PYTHONPATH so that workers can import the package only if it is shipped to them.
    package_parent = str(Path(__file__).parents[1])
    bootstrap_code = (
        f"import sys; sys.path.append({package_parent!r}); import foliocut.__main__"
    )
    cli_args = [
        "--source",
        job.source,
        "--table",
        job.table,
        "--state-dir",
        job.state_dir,
    ]
    result = subprocess.run(
        [sys.executable, "-c", bootstrap_code, "ingest", *cli_args],
        cwd=tmp_path,
        env=os.environ
        | {"PYSPARK_SUBMIT_ARGS": "--conf spark.ui.enabled=false pyspark-shell"},
        capture_output=True,
        check=True,
        timeout=300,
    )
    assert json.loads(result.stdout.splitlines()[-1])["files"] == 1
    assert get_pages_by_name(Ingest(spark, job)) == [
        ("first.pdf", 1),
        ("second.pdf", 2),
    ]


def test_each_batch_has_its_own_commit_and_progress_record(spark, job):
    for i in range(5):
        write_source_file(job, f"{i}.pdf", 1)
    ingest = Ingest(spark, replace(job, max_files_per_batch=2))
    run = ingest.start()
    run.wait()
    assert (run.status().active, run.status().batches, run.status().done.pages) == (
        False,
        3,
        5,
    )
    assert [row.files for row in ingest.progress().orderBy("batch_no").collect()] == [
        2,
        2,
        1,
    ]
    assert sorted(row.batch_no for row in ingest.history().collect()) == [0, 0, 1, 1, 2]


def test_parallel_batches_share_triggers_but_not_tasks_or_commits(
    spark, job, monkeypatch
):
    partition_sizes = []

    def process_spy(files, *args, **kwargs):
        partition_sizes.extend(files.groupBy(spark_partition_id()).count().collect())
        return process(files, *args, **kwargs)

    monkeypatch.setattr("foliocut.streaming.ingest.process", process_spy)
    for i in range(13):
        write_source_file(job, f"{i:02d}.pdf", i)
    ingest = Ingest(spark, replace(job, max_files_per_batch=2, parallel_batches=4))
    commit_counts = []
    run = ingest.start(
        before_commit=lambda batch: commit_counts.append(len(ingest.table.commits()))
    )
    run.wait()
    assert run.query.lastProgress.batchId == 1 and commit_counts == list(range(7))
    assert sorted(file_count for _, file_count in partition_sizes) == [1, *[2] * 6]
    assert get_batch_sizes(ingest) == [*[(1, 2)] * 6, (1, 1)]
    pages_by_batch = ingest.history().groupBy("batch_no").sum("total_pages").collect()
    assert dict(pages_by_batch) == dict(
        ingest.progress().select("batch_no", "pages").collect()
    )
    assert get_pages_by_name(ingest) == [(f"{i:02d}.pdf", i) for i in range(13)]


def test_parallel_batches_resume_from_last_commit_with_lower_batch_limit(
    spark, job, monkeypatch
):
    processed_paths = []

    def process_spy(files, *args, **kwargs):
        processed_paths.extend(row.path for row in files.collect())
        return process(files, *args, **kwargs)

    for i in range(11):
        write_source_file(job, f"{i:02d}.pdf", i)
    initial_ingest = Ingest(
        spark, replace(job, max_files_per_batch=4, parallel_batches=2)
    )
    crash_after(initial_ingest, commits=1)
    committed_paths = {row.path for row in initial_ingest.records().collect()}
    monkeypatch.setattr("foliocut.streaming.ingest.process", process_spy)
    resumed_ingest = Ingest(spark, replace(initial_ingest.job, max_files_per_batch=2))
    resumed_ingest.run()
    assert get_batch_sizes(resumed_ingest) == [(1, 4), *[(2, 2)] * 3, (2, 1)]
    assert len(processed_paths) == 7 and committed_paths.isdisjoint(processed_paths)
    assert get_pages_by_name(resumed_ingest) == [(f"{i:02d}.pdf", i) for i in range(11)]


def test_batches_sharing_a_task_respect_batch_limit_and_commit_separately(
    spark, job, monkeypatch
):
    num_cores = spark.sparkContext.defaultParallelism
    batch_sizes_per_task = []

    def count_rows_per_batch(batches):
        yield pa.record_batch({"sizes": [[batch.num_rows for batch in batches]]})

    def process_spy(files, *args, **kwargs):
        batch_sizes_per_task.extend(
            row.sizes
            for row in files.mapInArrow(
                count_rows_per_batch, "sizes array<long>"
            ).collect()
        )
        return process(files, *args, **kwargs)

    monkeypatch.setattr("foliocut.streaming.ingest.process", process_spy)
    files = [(f"{i:04d}.pdf", i % 7) for i in range(8 * num_cores)]
    for name, pages in files:
        write_source_file(job, name, pages)
    limits = {
        "max_files_per_batch": 2,
        "parallel_batches": 2 * num_cores,
        "batches_per_task": 3,
    }
    original_conf = spark.conf.getAll
    ingest = Ingest(spark, replace(job, **limits))
    crash_after(ingest, commits=num_cores + 1)
    assert batch_sizes_per_task == [[2]] * num_cores + [[2, 2, 2]] * num_cores
    batch_sizes_per_task.clear()
    ingest.run()
    assert [size for sizes in batch_sizes_per_task for size in sizes] == [2] * (
        3 * num_cores - 1
    )
    assert get_batch_sizes(ingest) == [(1, 2)] * (num_cores + 1) + [(2, 2)] * (
        3 * num_cores - 1
    )
    assert get_pages_by_name(ingest) == files and spark.conf.getAll == original_conf


def test_batches_of_large_stored_files_are_distributed_across_shared_tasks(
    spark, job, monkeypatch
):
    monkeypatch.setattr("foliocut.sources.tasks._MIN_TASK_WORK", 1)
    files = [make_stored_file(f"{i}.pdf", pdfs.make_pdf(i)) for i in range(17)]
    write_table(Path(job.source, "part.parquet"), "source_files", files)
    limits = {"max_files_per_batch": 3, "parallel_batches": 2, "batches_per_task": 3}
    ingest = Ingest(spark, replace(job, source_kind="store", **limits))
    ingest.run()
    assert get_batch_sizes(ingest) == [*[(1, 3)] * 5, (1, 2)]
    rows = sorted(ingest.records().select("total_pages", "path").collect())
    assert rows == [(i, file["path"]) for i, file in enumerate(files)]


def test_run_failing_before_first_commit_processes_one_batch_per_core(spark, trim_job):
    num_cores = spark.sparkContext.defaultParallelism
    for i in range(6 * num_cores):
        write_source_file(trim_job, f"{i}.pdf", 1)
    limits = {"max_files_per_batch": 2, "parallel_batches": 3 * num_cores}
    crash_after(Ingest(spark, replace(trim_job, **limits)), commits=0)
    assert len(copy_pages(trim_job.output_dir)) == 2 * num_cores


def test_listing_with_many_small_partitions_fills_triggers_and_batches(spark, job):
    for i in range(40):
        write_source_file(job, f"{i}.pdf", 1)
    ingest = Ingest(spark, replace(job, max_files_per_batch=10, parallel_batches=4))
    with default_settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        run = ingest.start()
        run.wait()
    assert (
        run.query.lastProgress.batchId == 0 and get_batch_sizes(ingest) == [(1, 10)] * 4
    )


def test_store_with_small_part_files_fills_batches(spark, job, tmp_path):
    job = replace(job, source=f"{tmp_path}/store")
    for i in range(12):
        file = make_stored_file(f"{i}.pdf", pdfs.make_pdf(1))
        write_table(Path(job.source, f"{i}.parquet"), "source_files", [file])
    ingest = Ingest(spark, replace(job, source_kind="store", max_files_per_batch=6))
    ingest.run()
    assert get_batch_sizes(ingest) == [(1, 6)] * 2


def test_parallel_batches_trim_stored_files(spark, trim_job):
    files = [make_stored_file(f"{i}.pdf", pdfs.make_pdf(i)) for i in range(1, 8)]
    write_table(Path(trim_job.source, "part.parquet"), "source_files", files)
    limits = {"max_files_per_batch": 2, "parallel_batches": 3}
    ingest = Ingest(spark, replace(trim_job, source_kind="store", **limits))
    ingest.run()
    assert get_batch_sizes(ingest) == [*[(1, 2)] * 3, (1, 1)]
    expected_pages = {f"/Volumes/c/s/inbox/{n}.pdf": min(n, 3) for n in range(1, 8)}
    assert copy_pages(trim_job.output_dir) == expected_pages


def test_crash_between_write_and_commit_causes_no_data_loss_or_duplicates(
    spark, trim_job
):
    for i in range(3):
        write_source_file(trim_job, f"{i}.pdf", 5, age=-i)
    ingest = Ingest(spark, replace(trim_job, max_files_per_batch=1))
    crash_after(ingest, commits=1)
    assert (ingest.records().count(), len(copy_pages(trim_job.output_dir))) == (1, 2)
    committed_copy = ingest.records().first().trimmed_path
    written_at = os.stat(committed_copy).st_mtime_ns
    assert ingest.run().files == 2
    assert get_pages_by_name(ingest) == [(f"{i}.pdf", 5) for i in range(3)]
    assert copy_pages(trim_job.output_dir) == {f"/{i}.pdf": 3 for i in range(3)}
    assert os.stat(committed_copy).st_mtime_ns == written_at


def test_crash_between_commit_and_checkpoint_causes_no_reprocessing(
    spark, job, monkeypatch
):
    write_source_file(job, "a.pdf", 4)
    ingest = Ingest(spark, job)
    with monkeypatch.context() as patcher, pytest.raises(StreamingQueryException):
        patcher.setattr(ProgressLog, "add", None)
        ingest.run()
    write_source_file(job, "a.pdf", 9)
    ingest.run()
    assert get_pages_by_name(ingest) == [("a.pdf", 4)]
    assert [row.pages for row in ingest.progress().collect()] == [4]


def test_file_deleted_after_listing_does_not_fail_run(spark, job):
    for i in range(3):
        write_source_file(job, f"{i}.pdf", 1, age=-i)
    ingest = Ingest(spark, replace(job, max_files_per_batch=1))

    def delete_source_files(batch: Tally) -> None:
        for file in Path(job.source).iterdir():
            file.unlink()

    assert ingest.run(before_commit=delete_source_files).pages == 1
    first_row, *not_found_rows = ingest.history().orderBy("batch_no").collect()
    missing_paths = {f"{job.source}/{i}.pdf" for i in range(3)} - {
        expected.strip_file_scheme(first_row.path)
    }
    assert sorted((row.path, row.error) for row in not_found_rows) == [
        (f"file:{path}", f"PDF not found: {path}") for path in sorted(missing_paths)
    ]


def test_file_deleted_at_batch_start_does_not_fail_run(spark, job, monkeypatch):
    write_source_file(job, "stays.pdf", 1)
    write_source_file(job, "goes.pdf", 1)
    ingest = Ingest(spark, job)
    original_has_commit = ingest.table.has_commit

    def delete_file_and_check_commit(commit: str) -> bool:
        Path(job.source, "goes.pdf").unlink(missing_ok=True)
        return original_has_commit(commit)

    monkeypatch.setattr(ingest.table, "has_commit", delete_file_and_check_commit)
    ingest.run()
    assert get_pages_by_name(ingest) == [("goes.pdf", None), ("stays.pdf", 1)]


@pytest.mark.parametrize("by_hand", [False, True])
def test_checkpoint_reset_appends_all_files_again(spark, job, tmp_path, by_hand):
    write_source_file(job, "a.pdf", 1)
    ingest = Ingest(spark, job)
    ingest.run()
    write_source_file(job, "b.pdf", 2)
    if by_hand:
        Path(job.state_dir, "_checkpoints").rename(tmp_path / "old checkpoints")
    else:
        ingest.reset_checkpoint()
    assert [ingest.run().files, ingest.run().files] == [2, 0]
    assert get_pages_by_name(ingest) == [("a.pdf", 1), ("a.pdf", 1), ("b.pdf", 2)]


def test_changing_mode_or_page_limit_requires_new_version(
    spark, job, trim_job, tmp_path
):
    write_source_file(job, "a.pdf", 5)
    ingest_v1 = Ingest(spark, job)
    ingest_v1.run()
    paths_before = set(tmp_path.rglob("*"))
    for changed_job in (trim_job, replace(job, max_pages=4)):
        with pytest.raises(ValueError, match="new version"):
            Ingest(spark, changed_job).run()
        with pytest.raises(ValueError, match="new version"):
            Ingest(spark, changed_job).reset_checkpoint()
    assert set(tmp_path.rglob("*")) == paths_before
    ingest_v2 = Ingest(spark, replace(trim_job, version=2))
    ingest_v2.run()
    assert [row.pages_after_trim for row in ingest_v2.records().collect()] == [3]
    for change in ({"layout": "flat"}, {"subfolder": "elsewhere"}):
        with pytest.raises(ValueError, match="new version"):
            Ingest(spark, replace(ingest_v2.job, **change)).run()
    assert [row.trimmed for row in ingest_v1.records().collect()] == [False]


def test_polling_run_processes_files_as_they_arrive(spark, trim_job):
    ingest = Ingest(spark, trim_job)
    with ingest.start(poll_seconds=0.2) as run:
        for file_count in (1, 2):
            write_source_file(trim_job, f"{file_count}/a.pdf", 5)
            run.catch_up()
            assert run.status().active
            assert ingest.records().count() == run.status().done.copies == file_count
    assert not run.status().active and run.query.exception() is None


def test_polling_state_listings_stay_bounded_as_files_arrive(spark, job, monkeypatch):
    listing_sizes = []
    original_children = HadoopPath.children

    def children_spy(folder: HadoopPath) -> list[str]:
        listing_sizes.append(len(names := original_children(folder)))
        return names

    monkeypatch.setattr(HadoopPath, "children", children_spy)
    early_compaction_table = partial(UpsertTable, fold_after=2)
    monkeypatch.setattr(
        "foliocut.streaming.discovery.UpsertTable", early_compaction_table
    )
    ingest = Ingest(spark, job)
    with ingest.start(poll_seconds=0.1) as run:
        for i in range(6):
            write_source_file(job, f"{i}.pdf", i)
            run.catch_up()
    assert get_pages_by_name(ingest) == [(f"{i}.pdf", i) for i in range(6)]
    assert max(listing_sizes) == 2 and not list(
        Path(job.state_dir).glob("_checkpoints/*/*/listing/*")
    )


def test_polling_and_one_shot_runs_resume_from_each_others_checkpoints(spark, job):
    def inject_failure(batch: Tally) -> None:
        raise RuntimeError("a made-up power cut")

    for i in range(3):
        write_source_file(job, f"{i}.pdf", i)
    ingest = Ingest(spark, replace(job, max_files_per_batch=1))
    crash_after(ingest, commits=1)
    with ingest.start(poll_seconds=0.1) as run:
        run.catch_up()
        assert run.status().done.files == 2
    write_source_file(job, "3.pdf", 3)
    with pytest.raises(StreamingQueryException, match="power cut"):
        ingest.run(poll_seconds=0.1, before_commit=inject_failure)
    write_source_file(job, "4.pdf", 4)
    ingest.run()
    assert get_pages_by_name(ingest) == [(f"{i}.pdf", i) for i in range(5)]


def test_fleet_ingests_folders_on_disk_and_populates_reports(spark, tmp_path):
    tables = make_edge_case_tables()
    root = tmp_path / "Volumes"
    files = [file for file in tables["source_files"] if expected.is_listed(file)]
    for file in files:
        target = Path(f"{tmp_path}{expected.strip_file_scheme(file['path'])}")
        target.parent.mkdir(parents=True, exist_ok=True)
        target.write_bytes(file["content"])
    data_dir = write_dataset(tmp_path / "data", **tables)
    fleet = Fleet.of_dataset(
        spark, data_dir, str(root), prefix=generate_unique_name("test")
    )
    (root / "c/s/out/120.pdf").mkdir(parents=True)
    with pytest.raises(ExceptionGroup, match=r"these jobs failed: \[4\]"):
        fleet.run()
    (root / "d/s/empty").mkdir(parents=True)
    fleet.run()
    files_per_volume = len(files) // 3
    file_counts = {
        row.job_id: row.files for row in fleet.summary().filter("accepted").collect()
    }
    assert file_counts == {
        1: files_per_volume,
        2: files_per_volume,
        3: files_per_volume,
        4: 0,
    }
    assert [
        row.job_id for row in fleet.summary().filter("failed_copies = 1").collect()
    ] == [1]
    assert copy_pages(root / "c/s/out/first pages/a")["/120.pdf"] == 3
    attempts = (
        summarize_outcomes_by_volume(fleet.history())
        .groupBy("volume")
        .sum("attempts")
        .collect()
    )
    assert dict(attempts) == {
        "c.s.inbox": 2 * files_per_volume,
        "c.s.locked": files_per_volume,
    }


def test_job_keeps_its_table_when_job_with_same_table_name_is_removed(spark, tmp_path):
    tables = make_edge_case_tables()
    prefix = generate_unique_name("test")
    duplicate_jobs = [
        tables["job_settings"][0] | {"job_id": job_id} for job_id in (1, 2)
    ]
    (tmp_path / "c/s/inbox").mkdir(parents=True)
    table_names = []
    for jobs in (duplicate_jobs, duplicate_jobs[1:]):
        data_dir = write_dataset(
            tmp_path / f"data{len(jobs)}", **tables | {"job_settings": jobs}
        )
        fleet = Fleet.of_dataset(spark, data_dir, str(tmp_path), prefix=prefix)
        fleet.run()
        table_names.append(
            {job_id: ingest.job.table for job_id, ingest in fleet.ingests.items()}
        )
    assert table_names[0][1] != table_names[0][2] == table_names[1][2]
