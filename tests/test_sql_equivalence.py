"""Test that every job expressible in SQL matches the result of its companion .sql file."""

from pathlib import Path

import pytest

import foliocut
from foliocut.cli import discover_jobs
from tests.support.expected import assert_matches_sql

JOBS = discover_jobs()
PACKAGE = Path(foliocut.__file__).parent
SQL_FILES = sorted(file for file in PACKAGE.glob("*/sql/*.sql") if file.stem in JOBS)


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)
def test_job_matches_reference_sql(spark, data_dir, sql_file):
    result_df = JOBS[sql_file.stem](spark, data_dir)
    assert_matches_sql(result_df, sql_file.read_text("utf-8"), data_dir)
