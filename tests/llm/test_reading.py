"""Tests for reading a dataset's documents."""

from collections import Counter

import pyarrow.parquet as pq

from foliocut.llm.queries import read_repartitioned_documents
from tests.llm.support import documents, make_edge_case_documents


def test_repartitions_single_small_file_and_preserves_rows(spark, tmp_path):
    docs = documents(spark, make_edge_case_documents())
    pq.write_table(docs.toArrow(), tmp_path / "documents.parquet")
    repartitioned_df = read_repartitioned_documents(spark, str(tmp_path))
    assert repartitioned_df.dtypes == docs.dtypes and Counter(
        repartitioned_df.collect()
    ) == Counter(docs.collect())
    assert len(repartitioned_df.inputFiles()) >= min(
        2, spark.sparkContext.defaultParallelism
    )


def test_reads_directory_of_part_files_in_place(spark, tmp_path):
    documents(spark, [(1, "one")]).write.parquet(f"{tmp_path}/documents.parquet")
    files = read_repartitioned_documents(spark, str(tmp_path)).inputFiles()
    assert files and all(f"{tmp_path}/documents.parquet/" in file for file in files)
