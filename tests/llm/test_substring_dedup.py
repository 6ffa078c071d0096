"""Tests for substring deduplication (removal of repeated passages)."""

import random
from collections import Counter

import pytest

from foliocut.llm.substring_dedup import remove_repeated_passages
from tests.llm.support import (
    documents,
    make_edge_case_documents,
    generate_text,
    split_words,
)


def reference_result(rows: list[tuple], window: int) -> Counter:
    def make_ngrams(words: list[str]) -> list[str]:
        return [" ".join(words[i : i + window]) for i in range(len(words) - window + 1)]

    tokenized = [(doc_id, split_words(text)) for doc_id, text in rows]
    counts = Counter(ngram for _, words in tokenized for ngram in make_ngrams(words))
    result = Counter()
    for doc_id, words in tokenized:
        starts = [i for i, ngram in enumerate(make_ngrams(words)) if counts[ngram] > 1]
        removed_indices = {
            start + offset for start in starts for offset in range(window)
        }
        deduplicated_text = " ".join(
            word for i, word in enumerate(words) if i not in removed_indices
        )
        result[doc_id, deduplicated_text, len(words), len(removed_indices)] += 1
    return result


def assert_matches_reference(spark, rows: list[tuple], window: int) -> None:
    actual = remove_repeated_passages(documents(spark, rows), window).collect()
    summary = (
        (row.doc_id, " ".join(split_words(row.text)), *row[2:4]) for row in actual
    )
    assert Counter(summary) == reference_result(rows, window)


def test_detects_window_length_duplicates_at_every_alignment(spark):
    rows = make_edge_case_documents()
    for shift in range(40):
        for length in (34, 35):
            passage = generate_text((shift, length), length)
            for prefix_length in (shift, 7 * shift % 19):
                rows.append(
                    (
                        len(rows),
                        f"{generate_text(len(rows), prefix_length)} {passage} end{len(rows)}",
                    )
                )
    hot_passage = generate_text("hot", 80)
    intra_doc_repeat = generate_text("inner", 40)
    rows += [
        (1000 + n, f"{generate_text(-n, n % 25)} {hot_passage}") for n in range(200)
    ]
    rows += [
        (2000, f"{intra_doc_repeat} between {intra_doc_repeat}"),
        (2001, "la " * 36),
        (2002, "lo " * 35),
    ]
    rows += [
        (2003, f"{hot_passage} tail"),
        (2003, generate_text("same id", 90)),
        (2004, intra_doc_repeat.upper()),
    ]
    assert_matches_reference(spark, rows, 35)


@pytest.mark.parametrize("window", [1, 8, 11])
def test_small_vocabulary_texts_match_reference(spark, window):
    rng = random.Random(window)
    rows = [
        (n, " ".join(rng.choices("abc", k=rng.randrange(60))) + f" {n}")
        for n in range(150)
    ]
    assert_matches_reference(spark, rows, window)


def test_removes_maximal_spans_and_preserves_other_whitespace(spark):
    rows = [(1, " é\ta b c d\n\nmid  x y z"), (2, "a b c"), (3, "b\nc d | x y z !")]
    actual = remove_repeated_passages(documents(spark, rows), 3).collect()
    assert {row.doc_id: (row.text, row.removed) for row in actual} == {
        1: (" é\tmid  ", [(1, 5), (6, 9)]),
        2: ("", [(0, 3)]),
        3: ("| !", [(0, 3), (4, 7)]),
    }


@pytest.mark.parametrize(
    "rows", [[], [(1, None), (2, "")]], ids=["no rows", "no words"]
)
def test_handles_empty_input(spark, rows):
    assert_matches_reference(spark, rows, 35)
