"""Tests for SimHash fingerprints, the grid join and connected components."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
import xxhash
from pyspark.sql.functions import col

from foliocut.llm import queries
from foliocut.llm.components import connected_components
from foliocut.llm.grid_join import embed_fingerprint, link_fingerprints
from foliocut.llm.simhash import drop_near_duplicates, find_near_duplicates
from tests.llm.support import (
    documents,
    lower_ascii,
    make_edge_case_documents,
    generate_text,
    find_connected_components,
    table,
    split_words,
)

BASE_TEXT = generate_text("base", 900)
ROWS = [
    *((n, f"{BASE_TEXT} {generate_text(n, n)}") for n in range(1, 30)),
    *[
        (40, BASE_TEXT.upper()),
        (None, BASE_TEXT),
        (41, "a b"),
        (42, "A\tb\n"),
        (43, "a b c d e"),
    ],
    *make_edge_case_documents(),
]


def reference_fingerprint(text: str | None) -> int:
    words = split_words(lower_ascii(text))
    shingles = [
        " ".join(words[i : i + 4]) for i in range(max(len(words) - 3, bool(words)))
    ]
    hashes = np.array(
        [xxhash.xxh64(shingle.encode(), seed=42).intdigest() for shingle in shingles],
        "u8",
    )
    return sum(
        1 << bit for bit in range(64) if 2 * (hashes >> bit & 1).sum() > len(hashes)
    )


def hamming_distance(a: int, b: int) -> int:
    return ((a ^ b) % 2**64).bit_count()


def reference_components(fingerprints: set[int], max_bits: int) -> dict[int, int]:
    pairs = combinations(fingerprints, 2)
    edges = ((a, b) for a, b in pairs if hamming_distance(a, b) <= max_bits)
    return find_connected_components(fingerprints, edges)


def reference_result(rows: list[tuple]) -> Counter:
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    roots = reference_components({value for _, value in fingerprints}, 4)
    min_doc_ids = {}
    for doc_id, value in sorted(row for row in fingerprints if row[0] is not None):
        min_doc_ids.setdefault(roots[value], doc_id)
    return Counter(
        (doc_id, f"{value:016x}", min_doc_ids.get(roots[value]))
        for doc_id, value in fingerprints
    )


def make_clustered_fingerprints() -> set[int]:
    """Generate fingerprint chains and one dense cluster.

    Hamming distances between consecutive chain members span every tested threshold.
    """
    rng, values = random.Random(1), [0, 2**64 - 1]

    def random_bit_mask(max_flips: int) -> int:
        return sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, max_flips)))

    for i in range(500):
        values.append(values[-1] ^ random_bit_mask(6) if i % 5 else rng.getrandbits(64))
    values += [values[9] ^ random_bit_mask(5) for _ in range(100)]
    return {value - (value >> 63 << 64) for value in values}


def test_clusters_match_all_pairs_reference(spark):
    actual = find_near_duplicates(documents(spark, ROWS)).collect()
    assert Counter(row[:3] for row in actual) == reference_result(ROWS)
    assert len({row.fingerprint for row in actual if row.component_id == 1}) > 3


def test_corpus_clusters_match_all_pairs_reference(spark, corpus_dir, corpus):
    actual = queries.near_duplicates(spark, corpus_dir).collect()
    assert Counter(row[:3] for row in actual) == reference_result(
        [row[:2] for row in corpus]
    )


@pytest.mark.parametrize(
    ("max_bits", "max_cell"), [(4, 4096), (4, 3), (3, 3), (1, 4096), (0, 4096)]
)
def test_grid_join_components_match_reference_regardless_of_cell_limit(
    spark, max_bits, max_cell
):
    fingerprints = make_clustered_fingerprints()
    df = table(spark, zip([*fingerprints, *fingerprints]), fingerprint=pa.int64())
    edges = link_fingerprints(df, max_bits, max_cell).collect()
    assert find_connected_components(fingerprints, edges) == reference_components(
        fingerprints, max_bits
    )


def test_embedding_measures_manhattan_distance_between_bit_counts(spark):
    df = table(spark, zip(make_clustered_fingerprints()), value=pa.int64())
    points = df.select("value", embed_fingerprint(col("value"))).take(60)
    counts = {
        v: np.array([(v >> shift & 3).bit_count() for shift in range(0, 64, 2)])
        for v, _ in points
    }
    for (a, point_a), (b, point_b) in combinations(points, 2):
        manhattan = abs(counts[a] - counts[b]).sum()
        assert manhattan == hamming_distance(point_a, point_b) <= hamming_distance(a, b)


def test_deduplication_keeps_one_full_row_per_cluster(spark):
    docs_df = documents(spark, ROWS)
    deduplicated = drop_near_duplicates(docs_df).collect()
    roots = reference_components({reference_fingerprint(text) for _, text in ROWS}, 4)
    assert sorted(
        roots[reference_fingerprint(row.text)] for row in deduplicated
    ) == sorted({*roots.values()})
    assert set(deduplicated) <= set(docs_df.collect())
    assert {row.doc_id for row in deduplicated} == {
        component for *_, component in reference_result(ROWS)
    }


def test_connected_components_handles_chain_star_and_degenerate_edges(spark):
    chain = random.Random(0).sample(range(100), 100)
    edges = [
        *zip(chain, chain[1:]),
        *((5000, leaf) for leaf in range(1000, 3000)),
        (200, 201),
    ]
    degenerate_edges = [(201, 200), (300, 300), (None, 301), (None, None)]
    actual = connected_components(
        table(spark, edges + degenerate_edges, a=pa.int64(), b=pa.int64())
    ).collect()
    expected = dict.fromkeys(range(1, 100), 0) | dict.fromkeys(
        [*range(1001, 3000), 5000], 1000
    )
    assert sorted(map(tuple, actual)) == sorted((expected | {201: 200}).items())


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []
