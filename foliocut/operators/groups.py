"""Skew-safe joins, aggregations and windows for data with hot keys.

A window partitioned by volume, job or path sends a hot key to a single task, as does a plain join
on it. These operators produce the same results using partial aggregation, salting and blocks.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    collect_set,
    desc,
    explode_outer,
    lag,
    lead,
    lit,
    max_by,
    min_by,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)

NUM_SALTS = 256
MAX_BROADCAST_ROWS = 100_000
_HOT_KEY_MIN_ROWS = 5000
_HOT_KEY_SAMPLE_FRACTION = 0.002
_MAX_HOT_KEYS = 1000


def broadcast_if_small(df: DataFrame) -> DataFrame:
    """Add a broadcast hint to a materialized table of narrow rows if its row count is small.

    Larger tables fall back to a shuffle join, where adaptive query execution splits hot keys.
    """
    is_small = df.select().offset(MAX_BROADCAST_ROWS).isEmpty()
    return broadcast(df) if is_small else df


def is_hot_key(df: DataFrame, key: str) -> Column:
    """Return a predicate for the most frequent `key` values in `df`, sampled eagerly.

    Any other key has at most about 10,000 rows or 0.1% of all rows. The predicate only affects how
    work is partitioned, never the results.
    """
    counts = (
        df.select(key).sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(key).count()
    )
    hot_keys = counts.filter(
        col("count") >= _HOT_KEY_MIN_ROWS * _HOT_KEY_SAMPLE_FRACTION
    ).orderBy(desc("count"))
    return col(key).isin([row[key] for row in hot_keys.take(_MAX_HOT_KEYS)])


def get_latest_rows(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], *aggregates: Column
) -> DataFrame:
    """Return the latest row per key by `order_by`, with `aggregates` over all of the key's rows."""
    value_columns = [name for name in df.columns if name not in (*keys, *order_by)]
    latest = F.max(
        struct(*(name for name in order_by if name not in keys), *value_columns)
    )
    grouped = df.groupBy(*keys).agg(latest.alias("_last"), *aggregates)
    return grouped.select("*", "_last.*").drop("_last")


def join_key_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    spread_by: Sequence[str],
    *aggregates: Column,
    describe: Callable[[DataFrame], DataFrame] = lambda groups: groups,
) -> DataFrame:
    """Compute columns once per key and add them to every row with a salted join.

    The added columns are `aggregates` over the key's rows, plus any that `describe` adds to the
    DataFrame of one row per key. They are null for null keys and for keys that `describe` drops.

    Rows are salted by a hash of `spread_by`. Each key's result is replicated only for the salts it
    uses, so a hot key is spread over `NUM_SALTS` tasks while a rare key is not replicated at all.
    Rows with equal `spread_by` values share a salt; adaptive query execution splits their
    partition if it is still skewed.
    """
    salted = df.withColumn("_salt", pmod(xxhash64(*spread_by), lit(NUM_SALTS)))
    groups = salted.groupBy(*keys).agg(collect_set("_salt").alias("_salt"), *aggregates)
    salted_aggregates = describe(groups).withColumn("_salt", explode_outer("_salt"))
    return salted.join(salted_aggregates, [*keys, "_salt"], "left").drop("_salt")


def skew_safe_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Left-join `df`, which may have hot keys, with `lookup`, which has one row per key."""
    return join_key_aggregates(
        df, keys, spread_by, describe=lambda groups: groups.join(lookup, [*keys])
    )


def apply_blockwise_window(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    block: Column,
    *,
    running: Mapping[str, Column] | None = None,
    overall: Mapping[str, tuple[Callable[[Column], Column], Column]] | None = None,
    neighbours: Sequence[str] = (),
) -> DataFrame:
    """Apply window functions per key in `order_by` order, without sending a whole key to one task.

    `order_by` must be unique within a key. `block` splits a key's rows into contiguous ranges and
    must be non-decreasing in `order_by`, such as the date of a timestamp. Windows run within each
    block, and a second window over one summary row per block carries results across blocks. To
    skip that step for a key small enough for one task, make `block` null in all of its rows.

    Adds a running sum, including the current row, for each entry of `running`; an aggregate over
    the whole key (sum, min or max) for each entry of `overall`; and the structs `previous` and
    `following`, with the `neighbours` columns of the adjacent rows.
    """
    block_window = Window.partitionBy("_block")
    key_window = Window.partitionBy("_key")
    within_block = block_window.orderBy(*order_by)
    across_blocks = key_window.orderBy("_block.position")
    block_aggs, carry_exprs, output_exprs = {}, {}, {}
    for name, value in (running or {}).items():
        running_sum = F.sum(value).over(
            within_block.rowsBetween(Window.unboundedPreceding, 0)
        )
        block_aggs[name] = F.sum(value)
        carry_exprs[name] = F.sum(name).over(
            across_blocks.rowsBetween(Window.unboundedPreceding, -1)
        )
        output_exprs[name] = zeroifnull(running_sum) + zeroifnull(f"_carried.{name}")
    for name, (agg_fn, value) in (overall or {}).items():
        block_aggs[name] = agg_fn(value)
        carry_exprs[name] = agg_fn(col(name)).over(key_window)
        output_exprs[name] = coalesce(
            f"_carried.{name}", agg_fn(value).over(block_window)
        )
    if neighbours:
        values = struct(*neighbours)
        for name, offset_fn, boundary_fn in (
            ("previous", lag, max_by),
            ("following", lead, min_by),
        ):
            block_aggs[name] = boundary_fn(values, struct(*order_by))
            carry_exprs[name] = offset_fn(name).over(across_blocks)
            output_exprs[name] = coalesce(
                offset_fn(values).over(within_block), f"_carried.{name}"
            )

    block_key = struct(struct(*keys).alias("key"), block.alias("position"))
    with_block = df.withColumn("_block", block_key)
    carry_df = (
        with_block.filter(block.isNotNull())
        .groupBy("_block")
        .agg(*_alias_columns(block_aggs))
        .withColumn("_key", col("_block.key"))
        .select("_block", struct(*_alias_columns(carry_exprs)).alias("_carried"))
    )
    return with_block.join(carry_df, "_block", "left").select(
        *df.columns, *_alias_columns(output_exprs)
    )


def _alias_columns(columns: Mapping[str, Column]) -> list[Column]:
    return [column.alias(name) for name, column in columns.items()]
