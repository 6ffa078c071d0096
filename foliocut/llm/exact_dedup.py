"""Exact deduplication that shuffles only candidate duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, lower, sha2, unhex, xxhash64

from foliocut.llm.bloom import MAX_BLOCKS, BloomFilter, drop_duplicates_by_group
from foliocut.llm.columns import ascii_lower, null_to_empty, row_key
from foliocut.operators.groups import join_key_aggregates
from foliocut.session import materialize


def find_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Group documents whose texts are identical after ASCII lowercasing.

    Returns one row per input row: `doc_id`, `keep_id` (the group's largest id), `group_size`,
    `kept` and `text_sha256`, the digest of the normalized text.

    The first pass builds a Bloom filter of digests that may be duplicated. The second groups the
    candidates by their full digest, which eliminates false positives; all other rows skip the
    shuffle. `max_blocks` caps the size of the broadcast filter and never affects the result;
    allow about one block per eight duplicated texts.

    Null and empty texts form one group. A null id is kept only if its group has no other id.
    Duplicate rows each count toward `group_size` and share the same `kept` value. Among rows with
    the same id whose texts differ only in case, one is kept.
    """
    return _find_duplicate_groups(docs, max_blocks).select(
        "key.doc_id",
        col("keeper.doc_id").alias("keep_id"),
        "group_size",
        "kept",
        lower(F.hex("digest")).alias("text_sha256"),
    )


def drop_exact_duplicates(docs: DataFrame, max_blocks: int = MAX_BLOCKS) -> DataFrame:
    """Return the rows kept by `find_exact_duplicates`, unchanged. Duplicate rows appear once."""
    return drop_duplicates_by_group(docs, _find_duplicate_groups(docs, max_blocks))


def _find_duplicate_groups(docs: DataFrame, max_blocks: int) -> DataFrame:
    digest = unhex(sha2(ascii_lower(null_to_empty("text")), 256))
    digests = materialize(docs.select(row_key().alias("key"), digest.alias("digest")))
    short_hash = xxhash64("digest")
    bloom_filter = BloomFilter.of_repeated(digests, short_hash, max_blocks)
    candidates, unique = bloom_filter.split(digests, short_hash)
    grouped = join_key_aggregates(
        candidates,
        ["digest"],
        ["key"],
        F.max("key").alias("keeper"),
        count("*").alias("group_size"),
    )
    singletons = unique.withColumns(
        {"keeper": col("key"), "group_size": lit(1).cast("long")}
    )
    return singletons.unionByName(grouped).withColumn(
        "kept", col("key") == col("keeper")
    )
