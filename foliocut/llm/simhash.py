"""Near-duplicate detection by Hamming distance between 64-bit SimHash fingerprints."""

from functools import partial
from itertools import islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, format_string, isnull, struct
from xxhash import xxh64_intdigest

from foliocut.llm.bloom import drop_duplicates_by_group
from foliocut.llm.columns import null_to_empty, row_key
from foliocut.llm.components import connected_components
from foliocut.llm.grid_join import link_fingerprints
from foliocut.llm.tasks import map_text_slices, materialize_mapped
from foliocut.operators.groups import join_key_aggregates, skew_safe_left_join

HASH_SEED = 42
_SHINGLE_BATCH_SIZE = 2**16


def find_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Group documents into connected components of fingerprints within `max_bits` of each other.

    Returns one row per input row: `doc_id`, `fingerprint` (16 hex digits), `component_id` (the
    group's smallest id), `group_size` and `kept`, which is true for that smallest id. Identical
    fingerprints are deduplicated before the search, and no match between distinct ones is missed.

    Null and empty texts get fingerprint zero and are matched normally. A null id becomes the
    `component_id` only if the group has no other id. Duplicate rows each count towards
    `group_size` and share the same `kept` value. If rows in a group have the same id but different
    texts, only one is kept.
    """
    return _find_duplicate_groups(docs, shingle_words, max_bits).select(
        "key.doc_id",
        format_string("%016x", "fingerprint").alias("fingerprint"),
        col("keeper.doc_id").alias("component_id"),
        "group_size",
        "kept",
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4
) -> DataFrame:
    """Return the rows that `find_near_duplicates` keeps, unchanged. Duplicate rows appear once."""
    return drop_duplicates_by_group(
        docs, _find_duplicate_groups(docs, shingle_words, max_bits)
    )


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute the SimHash of `text` as a signed long: the bitwise majority of its shingles' XXH64.

    ASCII letters are lowercased, and repeated shingles count once per occurrence. A text shorter
    than `shingle_words` forms a single shingle, and a text without words has no shingles.
    """
    words = text.lower().split()
    shingles = zip(
        *(
            islice(words, offset, None)
            for offset in range(min(shingle_words, len(words)))
        )
    )
    hashes = map(xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLE_BATCH_SIZE), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.int32)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles), "little", signed=True
    )


def _find_duplicate_groups(
    docs: DataFrame, shingle_words: int, max_bits: int
) -> DataFrame:
    if shingle_words < 1:
        raise ValueError("a shingle needs at least one word")
    texts = docs.select(
        row_key().alias("key"), null_to_empty("text").cast("binary").alias("text")
    )
    schema = f"key {texts.schema['key'].dataType.simpleString()}, fingerprint long"
    fingerprints = materialize_mapped(
        map_text_slices(
            texts, partial(_compute_fingerprints, words=shingle_words), schema
        )
    )
    components = connected_components(link_fingerprints(fingerprints, max_bits)).toDF(
        "fingerprint", "root"
    )
    with_root = skew_safe_left_join(
        fingerprints, components, ["fingerprint"], spread_by=["key"]
    ).withColumn("root", coalesce("root", "fingerprint"))
    representative = F.min(struct(isnull("key.doc_id"), "key")).key.alias("keeper")
    grouped = join_key_aggregates(
        with_root, ["root"], ["key"], representative, count("*").alias("group_size")
    )
    return grouped.withColumn("kept", col("key") == col("keeper"))


def _compute_fingerprints(rows: pa.RecordBatch, words: int) -> pa.RecordBatch:
    fingerprints = [fingerprint(text, words) for text in rows["text"].to_pylist()]
    return pa.record_batch(
        {"key": rows["key"], "fingerprint": pa.array(fingerprints, pa.int64())}
    )
