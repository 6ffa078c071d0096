"""Bloom filters built from DataFrame operations, used to prefilter rows before a shuffle."""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    bit_count,
    bit_or,
    broadcast,
    call_function,
    col,
    explode,
    lit,
    pmod,
    struct,
    xxhash64,
)

from foliocut.llm.columns import unique_column_name, row_key
from foliocut.session import materialize

# Caps the broadcast table at this many rows of two longs, enough for 16 million keys at a false
# positive rate of about 4%. Additional keys only send more rows through the exact check.
MAX_BLOCKS = 2**21
# Each key sets one bit in each of three slices of a 64-bit block, so a probe is a single lookup.
_NUM_HASHES = 3
_BITS_PER_HASH = 21


@dataclass(frozen=True)
class BloomFilter:
    """A Bloom filter of 64-bit hashes with `size` blocks. `table` stores only non-zero blocks."""

    table: DataFrame
    size: int

    @classmethod
    def of(cls, df: DataFrame, key: Column, size: int = MAX_BLOCKS) -> "BloomFilter":
        """Build a filter containing all keys in `df`."""
        blocks = df.groupBy(pmod(key, lit(size)).alias("block"))
        return cls(blocks.agg(bit_or(_bloom_mask(key)).alias("bits")), size)

    @classmethod
    def of_repeated(
        cls, df: DataFrame, key: Column, max_size: int = MAX_BLOCKS
    ) -> "BloomFilter":
        """Build a filter containing every duplicate key in `df`, with few false positives.

        Keys are first added to a counting Bloom filter with one block per row, so it cannot
        saturate. A duplicate key raises all of its counters to at least two. Only those counters
        are kept, as bits, and folded into at most `max_size` blocks. Counters are aggregated
        map-side, so hot keys cause no skew.
        """
        num_rows = max(df.count(), 1)
        size = min(num_rows, max_size)
        counting_size = size * -(-num_rows // size)
        counters = df.select(
            pmod(key, lit(counting_size)).alias("block"),
            explode(array(*_bit_positions(key))).alias("bit"),
        )
        table = (
            counters.groupBy("block", "bit")
            .count()
            .filter(col("count") > 1)
            .groupBy("block")
            .agg(bit_or(_single_bit_mask(col("bit"))).alias("bits"))
            .filter(bit_count("bits") >= _NUM_HASHES)
            .groupBy((col("block") % size).alias("block"))
            .agg(bit_or("bits").alias("bits"))
        )
        return cls(table, size)

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split `df` into possible matches and definite non-matches, without shuffling it."""
        block_col = unique_column_name(df, "block")
        bits_col = unique_column_name(df, "bits")
        table = broadcast(self.table.toDF(block_col, bits_col))
        in_block = pmod(key, lit(self.size)) == col(block_col)
        might_contain = in_block & (
            bit_count(col(bits_col).bitwiseAND(_bloom_mask(key))) == _NUM_HASHES
        )
        return df.join(table, might_contain, "left_semi"), df.join(
            table, might_contain, "left_anti"
        )


def split_by_bloom_filter(
    df: DataFrame, key: Column, lookup: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split `df` into rows whose `key` may be in `lookup.key` and rows whose key is not."""
    return BloomFilter.of(lookup, xxhash64("key")).split(df, xxhash64(key))


def bloom_left_join(
    df: DataFrame, key: Column, lookup: DataFrame, struct_name: str
) -> DataFrame:
    """Left join `lookup` to `df`, adding the matching row (or null) as the struct `struct_name`.

    Wide rows are shuffled only if the Bloom filter reports a possible match. `lookup` must be
    materialized and unique on its `key` column.
    """
    candidates, unmatched = split_by_bloom_filter(df, key, lookup)
    joined = candidates.join(
        lookup.select(struct("*").alias(struct_name)),
        key == col(struct_name).key,
        "left",
    )
    return joined.unionByName(unmatched, allowMissingColumns=True)


def drop_duplicates_by_group(docs: DataFrame, groups: DataFrame) -> DataFrame:
    """Return documents without duplicates, plus one row for each duplicate group's kept document.

    `groups` provides `key` (see `row_key`), `group_size` and `kept` for every row. Texts are
    shuffled only for documents that may belong to a group with multiple members.
    """
    members = materialize(
        groups.filter("group_size > 1").select("key", "kept").distinct()
    )
    key_col = unique_column_name(docs, "key")
    candidates, unique_docs = split_by_bloom_filter(docs, row_key(), members)
    dropped_keys = members.filter("NOT kept").select(col("key").alias(key_col))
    deduplicated = (
        candidates.withColumn(key_col, row_key())
        .dropDuplicates([key_col])
        .join(dropped_keys, key_col, "anti")
    )
    return unique_docs.unionByName(deduplicated.drop(key_col))


def _bit_positions(key: Column) -> list[Column]:
    return [
        (
            pmod(xxhash64(key, lit(hash_index)), lit(_BITS_PER_HASH))
            + hash_index * _BITS_PER_HASH
        ).cast("int")
        for hash_index in range(_NUM_HASHES)
    ]


def _single_bit_mask(number: Column) -> Column:
    return call_function("shiftleft", lit(1).cast("long"), number)


def _bloom_mask(key: Column) -> Column:
    return reduce(
        lambda acc, mask: acc.bitwiseOR(mask),
        map(_single_bit_mask, _bit_positions(key)),
    )
