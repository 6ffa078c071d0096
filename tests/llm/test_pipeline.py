"""End-to-end tests for the corpus pipeline, from documents to packed pieces."""

from collections import Counter

import pytest
from pyspark.sql.functions import length

import corpus_pipeline
from foliocut.session import materialize
from tests.llm.support import documents, make_edge_case_documents, generate_text

ARTICLE = generate_text("article", 3000)
ROWS = [
    *(
        (n, f"{generate_text(n, 80)}\nAll rights reserved, {2000 + n}", "shop")
        for n in range(40)
    ),
    *[
        (50, ARTICLE, "a"),
        (51, ARTICLE.upper(), "b"),
        (52, f"{ARTICLE} postscript", "c"),
    ],
    (53, "too short", "a"),
    *make_edge_case_documents(),
]


def run_stages(spark, docs) -> dict:
    results = {}
    for name, stage in corpus_pipeline.STAGES:
        docs = results[name] = materialize(stage(spark, docs, "unused"))
    return results


@pytest.fixture(scope="module")
def docs(spark):
    return documents(spark, ROWS).withColumn("n_chars", length("text").cast("long"))


@pytest.fixture(scope="module")
def results(spark, docs) -> dict:
    return run_stages(spark, docs)


def test_each_stage_consumes_previous_stage_output(results):
    filtered, exact_deduped, near_deduped, mixed, packed = (
        Counter(
            row.doc_id for row in df.collect() if "start" not in row or row.start == 0
        )
        for df in results.values()
    )
    assert filtered == Counter(
        [*range(40), 50, 51, 52, 9005, 9010, 9010, 9011, 9011, None, None]
    )
    assert exact_deduped == filtered - Counter(
        [50, 9010]
    ) and near_deduped == exact_deduped - Counter([52])
    assert mixed.keys() <= near_deduped.keys() and max(mixed.values()) > 2
    assert packed == mixed


def test_stages_preserve_schema_and_update_n_chars(docs, results):
    *stage_schemas, _ = (df.dtypes for df in results.values())
    assert stage_schemas == [docs.dtypes] * 4
    stripped_row = results["simhash_near_dedup"].filter("doc_id = 7").first()
    assert (stripped_row.text, stripped_row.n_chars) == (
        generate_text(7, 80),
        len(generate_text(7, 80)),
    )


def test_full_run_matches_stage_by_stage_result(spark, docs, results, tmp_path):
    docs.repartition(2).write.parquet(f"{tmp_path}/documents.parquet")
    actual = corpus_pipeline.run(spark, str(tmp_path)).collect()
    assert Counter(actual) == Counter(results["packing"].collect())


def test_all_stages_handle_empty_input(spark):
    assert run_stages(spark, documents(spark, []))["packing"].collect() == []
