"""Test that table-writing jobs can be rerun and that published tables persist across sessions."""

import subprocess
import sys
from collections import Counter
from pathlib import Path

import pytest
from pyspark.sql.functions import explode, lit

from foliocut.cli import discover_jobs
from foliocut.history import queries
from foliocut.history.publishing import PublishedTables
from foliocut.sources.dataset import read_history
from tests.support import expected
from tests.support.expected import (
    assert_rows_equal,
    read_files_recursively,
    collect_rows,
)

READER_SCRIPT = """
import sys
from pyspark.sql import SparkSession
sys.path.append(sys.argv[1])
from foliocut.history.publishing import PublishedTables, open_published

spark = SparkSession.builder.master("local[1]").config("spark.ui.enabled", "false").getOrCreate()
open_published(spark, "all_records", "out/records")
print(spark.sql("SELECT * FROM all_records").count())
print(PublishedTables(spark, "out/job_tables").read("c.s.Odd name-1").count())
"""


@pytest.mark.parametrize(
    "name",
    [
        "compact_history",
        "migrate_trim_counts",
        "quarantine_bad_files",
        "downstream_manifest",
    ],
)
def test_rerun_writes_new_version_and_preserves_previous(
    spark, odd_dir, tmp_path, name
):
    first_df, second_df = (
        discover_jobs()[name](spark, odd_dir, str(tmp_path)) for _ in range(2)
    )
    assert_rows_equal(first_df, collect_rows(second_df))
    assert sorted(path.name for path in tmp_path.glob("*/*")) == ["v000001", "v000002"]


def test_publish_is_idempotent_and_readable_from_new_process(spark, odd_dir, tmp_path):
    snapshots = []
    for _ in range(2):
        queries.read_results(spark, odd_dir, f"{tmp_path}/out", "all_records")
        queries.publish_job_tables(spark, odd_dir, f"{tmp_path}/out")
        snapshots.append(read_files_recursively(tmp_path / "out"))
    assert snapshots[0] == snapshots[1]
    command = [sys.executable, "-c", READER_SCRIPT, str(Path(__file__).parents[1])]
    result = subprocess.run(
        command, cwd=tmp_path, capture_output=True, check=True, timeout=300
    )
    row_counts_by_job = Counter(
        row["job_id"] for row in expected.table(odd_dir, "profile_history")
    )
    assert list(map(int, result.stdout.split()[-2:])) == [
        row_counts_by_job.total(),
        row_counts_by_job[2],
    ]


def test_publish_matches_table_names_exactly_and_preserves_duplicate_counts(
    spark, odd_dir, tmp_path
):
    record_df = read_history(spark, odd_dir).limit(1)
    tables = PublishedTables(spark, str(tmp_path))
    for names in (["a/b", "A/B", "a/b"], ["a/b", "a/b", "a/b", "../*"]):
        tables.publish(record_df.withColumn("table_name", explode(lit(names))))
    counts = {name: tables.read(name).count() for name in tables.names()}
    assert counts == {"a/b": 3, "A/B": 1, "../*": 1}
    assert tables.read("a/b").columns[1] == "modificationTime"
