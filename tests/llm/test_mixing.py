"""Tests for source mixing by Poisson resampling."""

import math
from collections import Counter
from itertools import accumulate, count

import pyarrow as pa
import pytest
from pyspark.sql.functions import col

from foliocut.llm import queries
from foliocut.llm.mixing import (
    fixed_weights,
    mix_sources,
    poisson_quantile,
    temperature_weights,
)
from tests.llm.support import documents, make_edge_case_documents, table

ROWS = [
    *((n, "x" * 9, "web") for n in range(9000)),
    *((10_000 + n, "x" * 19, "books") for n in range(400)),
    *((20_000 + n, "x" * 9, None) for n in range(100)),
    *((30_000 + n, "x" * 9, "unwanted") for n in range(100)),
]
WEIGHTS = {"web": 5, "books": 3, None: 2, "absent": 7}


def reference_quantile(mean: float, probability: float) -> int:
    pmf = (math.exp(k * math.log(mean) - mean - math.lgamma(k + 1)) for k in count())
    return next(k for k, cdf in enumerate(accumulate(pmf)) if cdf > probability)


def test_poisson_quantile_inverts_cdf_for_extreme_means(spark):
    cases = [
        (m, u)
        for m in (1e-9, 0.3, 1.0, 7.5, 900.0, 5e4)
        for u in (1e-6, 0.2, 0.5, 0.99999)
    ]
    df = table(spark, cases, mean=pa.float64(), level=pa.float64())
    actual = df.select("*", poisson_quantile(col("mean"), col("level"))).collect()
    assert sorted(actual) == sorted(
        (*case, reference_quantile(*case)) for case in cases
    )


def test_sources_match_target_shares_with_poisson_copy_counts(spark):
    mixed = mix_sources(
        documents(spark, ROWS), fixed_weights(WEIGHTS), epochs=2
    ).collect()
    size_by_source = Counter()
    for row in mixed:
        size_by_source[row.source] += len(row.text) + 1
    assert size_by_source == pytest.approx(
        {"web": 100_000, "books": 60_000, None: 40_000}, rel=0.05
    )
    copy_histogram = Counter(
        Counter(row.doc_id for row in mixed if row.source == "web").values()
    )
    for k in (1, 2, 3):
        expected_probability = math.exp(-10 / 9) * (10 / 9) ** k / math.factorial(k)
        assert copy_histogram[k] / 9000 == pytest.approx(
            expected_probability, abs=0.015
        )


def test_shuffle_order_is_global_and_depends_only_on_seed(spark):
    docs = documents(spark, ROWS)
    weight = fixed_weights(WEIGHTS)
    mixed = mix_sources(docs, weight, annotate=True).collect()
    assert mixed == mix_sources(docs.repartition(7), weight, annotate=True).collect()
    assert mixed == sorted(mixed, key=lambda row: row.shuffle_key)
    assert {row.source for row in mixed[:100]} == {"web", "books", None}
    assert len({(row.doc_id, row["copy"]) for row in mixed}) == len(mixed)
    assert mixed[:9] != mix_sources(docs, weight, seed=1, annotate=True).take(9)


def test_single_document_can_be_upsampled_thousands_of_times(spark):
    mixed = mix_sources(
        documents(spark, [(1, "x")]), temperature_weights(), 10_000, annotate=True
    )
    copy_indices = sorted(row[0] for row in mixed.select("copy").collect())
    assert (
        copy_indices == list(range(len(copy_indices)))
        and 9600 < len(copy_indices) < 10_400
    )


def test_preserves_edge_case_rows_and_schema(spark):
    docs = documents(spark, make_edge_case_documents())
    mixed = mix_sources(docs, temperature_weights(), epochs=20)
    assert mixed.dtypes == docs.dtypes and set(mixed.collect()) == set(docs.collect())


def test_preserves_approximate_corpus_size(spark, corpus_dir, corpus):
    mixed = queries.mixed_documents(spark, corpus_dir).collect()
    assert {row[:5] for row in mixed} <= set(corpus)
    assert len(mixed) == pytest.approx(len(corpus), rel=0.1)
    assert sum(
        {row.source: row.target_share for row in mixed}.values()
    ) == pytest.approx(1)


def test_empty_input_or_weights_return_no_rows_and_negative_weight_raises(spark):
    assert mix_sources(documents(spark, []), temperature_weights()).collect() == []
    assert mix_sources(documents(spark, ROWS[:5]), fixed_weights({})).collect() == []
    with pytest.raises(ValueError):
        fixed_weights({"web": -1})
