import json

import pytest

from foliocut.cli import discover_jobs, main
from tests.support import naive_pdf, pdfs
from tests.support.odd_dataset import make_edge_case_tables, write_dataset

pytestmark = pytest.mark.usefixtures("spark")


def test_ingest_trims_and_prints_totals(tmp_path, capsys):
    (tmp_path / "in").mkdir()
    (tmp_path / "in/a.pdf").write_bytes(pdfs.make_pdf(5))
    command = (
        f"ingest --source {tmp_path}/in --table cli_records --state-dir {tmp_path}/state "
        f"--mode profile_and_trim --max-pages 2 --output-dir {tmp_path}/out --subfolder first"
    ).split()
    for extra_args, expected_copies in (([], 1), ([], 0), (["--reset-checkpoint"], 1)):
        main([*command, *extra_args])
        assert json.loads(capsys.readouterr().out)["copies"] == expected_copies
    assert naive_pdf.page_count((tmp_path / "out/first/a.pdf").read_bytes()) == 2


def test_invalid_setting_exits_with_error_message(tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(
            f"ingest --source {tmp_path}/absent --table t --state-dir {tmp_path}/state".split()
        )
    assert "does not exist" in capsys.readouterr().err


def test_fleet_saves_history(spark, tmp_path):
    tables = make_edge_case_tables()
    data_dir = write_dataset(
        tmp_path / "data",
        job_settings=tables["job_settings"][:1],
        storage_volumes=tables["storage_volumes"],
    )
    (tmp_path / "c/s/inbox").mkdir(parents=True)
    (tmp_path / "c/s/inbox/a.pdf").write_bytes(pdfs.make_pdf(5))
    main(
        f"fleet --data-dir {data_dir} --root {tmp_path} --save-history {tmp_path}/history".split()
    )
    (row,) = spark.read.parquet(f"{tmp_path}/history").collect()
    assert (row.job_id, row.volume, row.total_pages) == (1, "c.s.inbox", 5)
    assert row.appended_at >= row.modification_time


def test_run_saves_result(spark, odd_dir, tmp_path):
    main(f"run error_summary --data-dir {odd_dir} --save {tmp_path}/result".split())
    assert (
        spark.read.parquet(f"{tmp_path}/result").select("outcome").distinct().count()
        == 5
    )


def test_job_that_writes_files_requires_output_dir(odd_dir, capsys):
    with pytest.raises(SystemExit):
        main(f"run trim_stored_files --data-dir {odd_dir}".split())
    assert "needs --output-dir" in capsys.readouterr().err


def test_jobs_command_lists_all_jobs(capsys):
    main(["jobs"])
    assert [line.split()[0] for line in capsys.readouterr().out.splitlines()] == [
        *discover_jobs()
    ]
