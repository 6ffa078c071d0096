"""Check text jobs that have a SQL equivalent against their reference .sql files."""

from pathlib import Path

import pytest

from foliocut.llm import queries
from tests.support.expected import assert_matches_sql

SQL_FILES = sorted(Path(queries.__file__).parent.glob("sql/*.sql"))


@pytest.mark.parametrize("sql_file", SQL_FILES, ids=lambda file: file.stem)
def test_job_matches_reference_sql(spark, corpus_dir, sql_file):
    result_df = getattr(queries, sql_file.stem)(spark, corpus_dir)
    assert_matches_sql(result_df, sql_file.read_text("utf-8"), corpus_dir)
