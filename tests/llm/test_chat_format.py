"""Tests for chat formatting. The inline turns are synthetic, and many imitate turn delimiters."""

import random
from collections import defaultdict

import pyarrow as pa
import pytest
from pyspark.errors import SparkRuntimeException

from foliocut.llm.chat_format import ChatTemplate, format_conversations
from foliocut.llm.queries import chat_digests, read_corpus
from tests.llm.support import (
    get_executed_plan,
    generate_text,
    sha256,
    table,
    with_conflicting_columns,
)

FRAGMENTS = ["### ", "</turn>", "</", "<|end|>", ": ", "\\0", "\\1", *"#\\3\n😀é "]
TEMPLATES = [
    ChatTemplate(),
    ChatTemplate("<|start|>", "\n", "<|end|>"),
    ChatTemplate("##", "::", "\n\n"),
]


def make_turns_df(spark, rows):
    column_types = {
        "conv_id": pa.int64(),
        "turn": pa.int64(),
        "role": pa.utf8(),
        "text": pa.utf8(),
    }
    return with_conflicting_columns(table(spark, rows, **column_types))


def reference_digests(rows) -> dict:
    conversations = defaultdict(list)
    for conv_id, turn, role, text in rows:
        conversations[conv_id].append((turn is None, turn or 0, role or "", text or ""))
    digests = {}
    for conv_id, turns in conversations.items():
        full_text = "".join(f"{role}\n{text}\n" for *_, role, text in sorted(turns))
        loss_text = "".join(
            text for *_, role, text in sorted(turns) if role == "assistant"
        )
        digests[conv_id] = (
            len(turns),
            sha256(full_text),
            len(loss_text),
            sha256(loss_text),
        )
    return digests


@pytest.mark.parametrize("template", TEMPLATES, ids=lambda template: template.opening)
def test_adversarial_and_edge_case_turns_round_trip(spark, template):
    rng = random.Random(0)
    fuzzed_texts = [
        "".join(rng.choices(FRAGMENTS, k=rng.randrange(6))) for _ in range(2000)
    ]
    roles = [
        rng.choice(["user", "assistant", fuzzed_role])
        for fuzzed_role in reversed(fuzzed_texts)
    ]
    rows = [(n // 4, n % 4, *turn) for n, turn in enumerate(zip(roles, fuzzed_texts))]
    rows += [
        (-1, None, "assistant", "last"),
        (-1, 0, None, None),
        (-1, 0, "assistant", "tie"),
    ]
    rows += [(None, 1, "assistant", "twice")] * 2 + [
        (-2, 0, "assistant", generate_text(0, 200_000))
    ]
    actual = chat_digests(make_turns_df(spark, rows), template).collect()
    assert {row.conv_id: row[1:5] for row in actual} == reference_digests(rows)


def test_corpus_round_trips(spark, corpus_dir):
    turns = read_corpus(spark, corpus_dir, "conversations")
    actual_df = chat_digests(turns)
    assert {row.conv_id: row[1:5] for row in actual_df.collect()} == reference_digests(
        turns.collect()
    )
    assert (
        "Python" not in get_executed_plan(actual_df)
        and get_executed_plan(chat_digests(turns)).count("Exchange") == 1
    )


def test_only_conflicting_turns_are_escaped(spark):
    rows = [
        (1, 0, "user", r"é: C:\new #1"),
        (1, 1, "assistant", r"\### user: </turn> ok"),
    ]
    (actual,) = format_conversations(make_turns_df(spark, rows)).collect()
    escaped = r"\0\1## user: \3/turn> ok"
    assert (
        actual.text
        == f"### user: é: C:\\new #1</turn>\n### assistant: {escaped}</turn>\n"
    )
    assert [actual.text.encode()[start:end] for start, end in actual.loss_mask] == [
        escaped.encode()
    ]
    assert actual.n_escaped_turns == 1


def test_long_conversation_parts_concatenate_to_full_text(spark):
    turns = make_turns_df(spark, [(1, n, "assistant", f"### {n}") for n in range(250)])
    parts = format_conversations(turns, turns_per_part=100).orderBy("part").collect()
    assert [len(part.loss_mask) for part in parts] == [100, 100, 50]
    assert (
        "".join(part.text for part in parts) == format_conversations(turns).first().text
    )


def test_rejects_ambiguous_template(spark):
    with pytest.raises(ValueError):
        ChatTemplate(opening="")
    with pytest.raises(SparkRuntimeException, match="cannot be read back"):
        turns = make_turns_df(spark, [(1, 0, "user", "hi")])
        format_conversations(turns, ChatTemplate("|", "|", "|")).collect()


def test_empty_input_returns_no_rows(spark):
    assert chat_digests(make_turns_df(spark, [])).collect() == []
