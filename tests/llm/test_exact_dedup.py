"""Tests for exact deduplication and its underlying Bloom filters."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import xxhash64

from foliocut.llm.bloom import BloomFilter
from foliocut.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    get_executed_plan,
    generate_text,
    sha256,
)

ROWS = [
    *[(1, "Ab É"), (2, "aB É"), (3, "ab é"), (4, "ab  É"), (None, "AB É")],
    *[(5, "ABC"), (6, "abc")],
    *((100 + n, "a hot text") for n in range(300)),
    *((500 + n, generate_text(n, 5)) for n in range(300)),
    *make_edge_case_documents(),
]


@pytest.mark.parametrize("max_blocks", [1, 2**21], ids=["full filter", "roomy filter"])
def test_duplicate_groups_match_brute_force_comparison(spark, max_blocks):
    expected = Counter()
    normalized = [(doc_id, lower_ascii(text)) for doc_id, text in ROWS]
    for doc_id, text in normalized:
        group = [other_id for other_id, other_text in normalized if other_text == text]
        keep_id = max(
            (other_id for other_id in group if other_id is not None), default=None
        )
        expected[doc_id, keep_id, len(group), doc_id == keep_id, sha256(text)] += 1
    actual_df = find_exact_duplicates(documents(spark, ROWS), max_blocks)
    assert Counter(map(tuple, actual_df.collect())) == expected


def test_keeps_one_row_per_text_and_preserves_columns(spark):
    docs = documents(spark, [*ROWS, (7, "TIE"), (7, "tie")])
    deduplicated_df = drop_exact_duplicates(docs)
    rows = deduplicated_df.collect()
    assert deduplicated_df.columns == docs.columns and set(rows) <= set(docs.collect())
    texts = {lower_ascii(text) for _, text in ROWS} | {"tie"}
    assert sorted(lower_ascii(row.text) for row in rows) == sorted(texts)
    assert {row.doc_id for row in rows} & set(range(400)) == {2, 3, 4, 6, 7, 399}


def test_bloom_filter_matches_all_duplicate_keys_with_few_false_positives(spark):
    df = spark.range(50_000).union(spark.range(2000))
    key = xxhash64("id")
    candidates_df, unique_df = BloomFilter.of_repeated(df, key, max_size=1000).split(
        df, key
    )
    assert unique_df.agg(F.min("id")).first()[0] >= 2000
    assert 4000 <= candidates_df.count() < 4500


def test_unique_rows_use_broadcast_anti_join(spark):
    plan = get_executed_plan(find_exact_duplicates(documents(spark, ROWS[:7])))
    assert (
        "LeftAnti, BuildRight" in plan and "Python" not in plan and "Arrow" not in plan
    )


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, [])).collect() == []
