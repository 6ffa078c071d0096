"""Tests for tokenization, splitting and sequence packing."""

import math
import os
import zlib
from collections import Counter, defaultdict
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, when
from tokenizers import Tokenizer

from foliocut.llm import queries, tokens
from foliocut.llm.packing import (
    assemble_sequences,
    pack_pieces,
    pack_with_splitting,
    plan_splits,
    shortest_pack_first,
)
from foliocut.llm.tokens import tokenize_into_pieces
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    with_conflicting_columns,
)

EDGE_CASE_ROWS = [
    (1, "It's  O'Neil's\t'LL <|endoftext|>x <|ENDOFTEXT|> 3.14"),
    (3, "J\u030c, Word., Word.. ÉTÉ, Été. A×b. . , x.y"),
    (
        4,
        " ".join(
            f"a{chr(code)}b {chr(code)}, {chr(code) * 2}." for code in range(0x400)
        ),
    ),
    (2, "ΟΔΟΣ ΟΔΟΣ. e\u0301 \u0301e \u1100 \u1161 a\u3000b\x1fc " + "long" * 300),
]


def get_tokenizer_path(name: str = queries.TOKENIZER_FILE) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def reference_pieces(rows, tokenizer_path: str, capacity: int) -> Counter:
    tokenizer = Tokenizer.from_file(tokenizer_path)
    pieces = Counter()
    for doc_id, text in rows:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for start in range(0, len(ids), capacity):
            piece_ids = np.array(ids[start : start + capacity], "<u4")
            pieces[doc_id, start, len(piece_ids), len(ids), piece_ids.tobytes()] += 1
    return pieces


def assert_contiguous(packed: list, capacity: int) -> int:
    """Assert that each sequence's pieces are contiguous and fit, and return the sequence count.

    Sequence IDs must be consecutive and start at 0.
    """
    sequences = defaultdict(list)
    for piece in packed:
        sequences[piece.sequence_id].append(
            (piece.offset, piece.length, piece.sequence_tokens)
        )
    for pieces in sequences.values():
        offsets, lengths, totals = zip(*sorted(pieces))
        assert list(offsets) == [0, *accumulate(lengths[:-1])]
        assert set(totals) == {sum(lengths)} and sum(lengths) <= capacity
    assert sorted(sequences) == list(range(len(sequences)))
    return len(sequences)


@pytest.mark.parametrize(
    ("name", "by_word"), [(queries.TOKENIZER_FILE, True), ("byte_bpe_50k.json", False)]
)
def test_pieces_match_full_text_tokenization(spark, name, by_word):
    rows = EDGE_CASE_ROWS + make_edge_case_documents()
    tokenizer_path = get_tokenizer_path(name)
    packed = pack_pieces(
        tokenize_into_pieces(documents(spark, rows), tokenizer_path, 2, 100, by_word),
        100,
    ).collect()
    assert Counter(piece[:5] for piece in packed) == reference_pieces(
        rows, tokenizer_path, 100
    )
    assert_contiguous(packed, 100)


def test_full_word_cache_stays_bounded_and_preserves_token_ids(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHED_WORDS", 200)
    encoder = tokens._Encoder(Tokenizer.from_file(get_tokenizer_path()).to_str())
    for text in [
        *(generate_text(seed % 5, 90) for seed in range(12)),
        "",
        "long" * 300,
        generate_text("big", 900),
    ]:
        texts = pa.array([text])
        assert encoder.word_by_word(texts) == encoder.whole_texts(texts)
        cached_words = encoder._known["word"].to_pylist()
        assert (
            len(set(cached_words)) == len(cached_words) <= 200
            and max(map(len, cached_words)) <= 40
        )


def test_by_word_rejects_tokenizer_that_encodes_spaces(spark):
    with pytest.raises(ValueError):
        tokenize_into_pieces(
            documents(spark, []),
            get_tokenizer_path("byte_bpe_50k.json"),
            2,
            10,
            by_word=True,
        )


def test_packs_entire_corpus_with_little_padding(spark, corpus_dir, corpus):
    packed = queries.packed_pieces(spark, corpus_dir).collect()
    expected = reference_pieces([doc[:2] for doc in corpus], get_tokenizer_path(), 4096)
    assert sorted(piece[:5] for piece in packed) == sorted(
        (doc_id, start, length, zlib.crc32(ids), total)
        for doc_id, start, length, total, ids in expected
    )
    assert sum(piece.length for piece in packed) > 0.98 * 4096 * assert_contiguous(
        packed, 4096
    )


def test_packing_skewed_lengths_is_independent_of_partitioning(spark):
    length = when(col("id") % 3 == 0, 7).otherwise(col("id") % 64 + 1).alias("length")
    pieces = spark.range(6000).select(
        col("id").alias("doc_id"), lit(0).alias("start"), length
    )
    pieces = with_conflicting_columns(
        pieces.withColumnRenamed("length", "n")
    ).withColumn("length", col("n"))
    first, second = (pack_pieces(pieces.repartition(n), 64).collect() for n in (1, 5))
    assert sorted(first) == sorted(second) and {piece.rank for piece in first} == {
        "own rank"
    }
    assert sorted(piece.doc_id for piece in first) == list(range(6000))
    assert sum(piece.length for piece in first) > 0.99 * 64 * assert_contiguous(
        first, 64
    )


@given(st.dictionaries(st.integers(1, 30), st.integers(1, 40)))
def test_histogram_plan_matches_per_piece_packing(histogram):
    packs = []
    for length in sorted(Counter(histogram).elements(), reverse=True):
        packs.sort()
        packs.append(
            length + (packs.pop(0) if packs and packs[0] + length <= 30 else 0)
        )
    slot_counts = Counter()
    pack_size_counts = Counter()
    for pack_size, contents, count in shortest_pack_first(histogram, 30):
        assert pack_size == sum(length * repeats for length, repeats in contents)
        slot_counts.update({length: repeats * count for length, repeats in contents})
        pack_size_counts[pack_size] += count
    assert slot_counts == histogram and pack_size_counts == Counter(packs)


@given(
    st.dictionaries(st.integers(1, 60), st.integers(1, 10**6)),
    st.sampled_from([60, 61, 64, 100]),
    st.sampled_from([0, 0.02, 0.3]),
)
def test_splitting_keeps_pack_count_within_max_overhead(
    histogram, capacity, max_overhead
):
    lengths = Counter()
    for length, parts in plan_splits(histogram, capacity, max_overhead).items():
        assert sum(parts) == length and min(parts) > 0
        for part in parts:
            lengths[part] += histogram[length]
    min_packs = math.ceil(
        sum(length * count for length, count in histogram.items()) / capacity
    )
    n_packs = sum(pattern.packs for pattern in shortest_pack_first(lengths, capacity))
    assert min_packs <= n_packs <= min_packs + math.ceil(min_packs * max_overhead)


def test_splits_pieces_only_as_needed():
    assert plan_splits({40: 500, 24: 500}, 64, 0) == {40: [40], 24: [24]}
    assert plan_splits({64: 9, 40: 800}, 64, 0) == {64: [64], 40: [32, 8]}


def test_splits_documents_just_over_half_capacity_and_preserves_token_ids(spark):
    rows = [(n, generate_text(n, 20)) for n in range(120)] + [
        (200, None),
        (None, generate_text("long", 99)),
    ]
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    docs = documents(spark, rows)
    expected_ids = {
        n: [*tokenizer.encode(text or "", add_special_tokens=False).ids, 2]
        for n, text in rows
    }
    capacity = 2 * min(len(expected_ids[n]) for n in range(120)) - 1
    pieces = tokenize_into_pieces(docs, get_tokenizer_path(), 2, capacity).withColumn(
        "part", lit("own")
    )
    packed = pack_with_splitting(pieces, capacity).collect()

    reassembled_ids = defaultdict(list)
    for piece in sorted(packed, key=lambda piece: piece.start):
        assert (piece.start, piece.length) == (
            len(reassembled_ids[piece.doc_id]),
            len(piece.ids) // 4,
        )
        reassembled_ids[piece.doc_id] += np.frombuffer(piece.ids, "<u4").tolist()
    assert reassembled_ids == expected_ids and {piece.part for piece in packed} == {
        "own"
    }
    min_packs = math.ceil(sum(map(len, expected_ids.values())) / capacity)
    assert assert_contiguous(packed, capacity) <= math.ceil(1.02 * min_packs) < 120


def test_plan_size_is_bounded_for_trillions_of_pieces():
    histogram = {length: 10**12 // (length + 50) for length in range(1, 4097)}
    assert len(shortest_pack_first(histogram, 4096)) <= 3 * 4096


def test_pads_sequences_unless_length_is_power_of_two(spark):
    docs = documents(spark, [(1, "a " * 7), (2, "a " * 5), (3, "a a")])
    packed = pack_pieces(tokenize_into_pieces(docs, get_tokenizer_path(), 2, 10), 10)
    a_id = Tokenizer.from_file(get_tokenizer_path()).token_to_id("a</w>")
    actual = sorted(assemble_sequences(packed, 10, pad_id=258).collect())
    assert [np.frombuffer(row.ids, "<u4").tolist() for row in actual] == [
        [a_id, a_id, a_id, a_id, a_id, 2, a_id, a_id, 2, 258],
        [a_id, a_id, a_id, a_id, a_id, a_id, a_id, 2],
    ]
    assert actual[0].pieces == [(0, 2, 0, 6), (6, 3, 0, 3)]


def test_empty_input_returns_no_rows_and_oversized_piece_raises(spark):
    assert queries.pack_documents(documents(spark, [])).collect() == []
    assert pack_pieces(
        tokenize_into_pieces(documents(spark, []), get_tokenizer_path(), 2, 9), 9
    ).isEmpty()
    with pytest.raises(ValueError):
        pack_pieces(spark.sql("SELECT 1 AS doc_id, 0 AS start, 11 AS length"), 10)
