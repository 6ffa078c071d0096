"""Synthetic documents and shared helpers for the text operator tests."""

import hashlib
import random
import re
from collections.abc import Hashable, Iterable

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

# Names of the operators' intermediate columns, plus one name that requires quoting.
CONFLICTING_COLUMNS = (
    "key block bits kept rate copy row count of draw root line lines number host change own_0 "
    "document content positions digest fingerprint spans part level length rank piece shard a.b"
).split()

_SYLLABLES = (
    "ba de fi go hu ja ke li mo nu pa re si to vu wa xe yo zu an er in on ur".split()
)


def generate_text(seed: Hashable, n_words: int) -> str:
    """Generate one line of random words. Texts with different seeds overlap only by chance."""
    rng = random.Random(str(seed))
    return " ".join("".join(rng.choices(_SYLLABLES, k=3)) for _ in range(n_words))


def table(
    spark: SparkSession, rows: Iterable[tuple], **column_types: pa.DataType
) -> DataFrame:
    records = [dict(zip(column_types, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, pa.schema(column_types))
    ).repartition(3)


def documents(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    """Create a DataFrame from (doc_id, text[, source]) tuples and add `CONFLICTING_COLUMNS`."""
    return with_conflicting_columns(
        table(spark, rows, doc_id=pa.int64(), text=pa.utf8(), source=pa.utf8())
    )


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.select(
        "*", *(lit(f"own {name}").alias(name) for name in CONFLICTING_COLUMNS)
    )


def make_edge_case_documents(first_id: int = 9000) -> list[tuple]:
    """Return rows with nulls, blanks, unusual whitespace, long text, and duplicate rows and IDs."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r",
        "one",
        "Ünï\u00a0cöde \x1c \x85 \u2028 😀 İ ß \x00",
        generate_text("long", 120_000),
    ]
    rows = list(enumerate(texts, first_id))
    duplicate_row = (first_id + 10, generate_text("twice", 60))
    shared_id = first_id + 11
    rows += [
        duplicate_row,
        duplicate_row,
        (shared_id, generate_text("left", 60)),
        (shared_id, generate_text("right", 60)),
    ]
    return [
        *rows,
        (None, generate_text("no id", 60)),
        (None, generate_text("none either", 60)),
        (-5, "negative"),
    ]


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text: str | None) -> str:
    return re.sub("[A-Z]", lambda match: match[0].lower(), text or "")


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def find_connected_components(nodes: Iterable, edges: Iterable[tuple]) -> dict:
    """Map each node to the smallest node in its connected component."""
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            components[a] |= components[b]
            components.update(dict.fromkeys(components[b], components[a]))
    return {node: min(component) for node, component in components.items()}


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()
