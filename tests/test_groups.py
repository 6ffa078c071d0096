"""Test that skew-safe operators match plain windows and joins while distributing the hot key."""

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    floor,
    lag,
    lead,
    spark_partition_id,
    struct,
    zeroifnull,
)

from foliocut.operators import groups
from tests.support.expected import assert_rows_equal, collect_rows


@pytest.fixture(scope="module")
def skewed(spark):
    """Return a DataFrame in which half the rows share one key and some keys and values are null.

    Automatic broadcast joins are disabled in its session.
    """
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session.range(4000).selectExpr(
        "id",
        "CASE WHEN id % 2 = 0 THEN 0 ELSE nullif(id % 101, 7) END AS key",
        "nullif(id % 5, 3) AS value",
    )


def max_partition_share(df) -> float:
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def test_blockwise_window_matches_plain_window(skewed):
    key_window = Window.partitionBy("key")
    ordered_window = key_window.orderBy("id")
    result_df = groups.apply_blockwise_window(
        skewed,
        ["key"],
        ["id"],
        floor(col("id") / 50),
        running={"so_far": col("value")},
        overall={"top": (F.max, col("id")), "all": (F.sum, col("value"))},
        neighbours=["value"],
    )
    expected_df = skewed.withColumns(
        {
            "so_far": zeroifnull(F.sum("value").over(ordered_window)),
            "top": F.max("id").over(key_window),
            "all": F.sum("value").over(key_window),
            "previous": lag(struct("value")).over(ordered_window),
            "following": lead(struct("value")).over(ordered_window),
        }
    )
    assert_rows_equal(result_df, collect_rows(expected_df))
    assert max_partition_share(result_df.filter("so_far >= 0")) < 0.25
    assert max_partition_share(expected_df.filter("so_far >= 0")) > 0.5


def test_skew_safe_left_join_matches_plain_left_join(skewed):
    lookup_df = skewed.sparkSession.range(50).selectExpr("id AS key", "id * 2 AS found")
    result_df = groups.skew_safe_left_join(skewed, lookup_df, ["key"], ["id"])
    assert_rows_equal(result_df, collect_rows(skewed.join(lookup_df, "key", "left")))
    assert max_partition_share(result_df) < 0.25


def test_join_key_aggregates_matches_group_by_and_join(skewed):
    total = F.sum("value").alias("total")
    result_df = groups.join_key_aggregates(skewed, ["key"], ["id"], total)
    assert_rows_equal(
        result_df,
        collect_rows(skewed.join(skewed.groupBy("key").agg(total), "key", "left")),
    )
    assert max_partition_share(result_df) < 0.25


def test_aqe_splits_skewed_partition_of_duplicate_rows(skewed):
    session = skewed.sparkSession.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    for setting in (
        "skewJoin.skewedPartitionThresholdInBytes",
        "advisoryPartitionSizeInBytes",
    ):
        session.conf.set(f"spark.sql.adaptive.{setting}", "1000")
    duplicates_df = session.range(0, 200_000, 1, 8).selectExpr(
        "if(id % 1000 = 0, id, 1) AS key"
    )
    lookup_df = session.range(50).selectExpr("id AS key", "id AS found")
    assert (
        max_partition_share(
            groups.skew_safe_left_join(duplicates_df, lookup_df, ["key"], ["key"])
        )
        < 0.25
    )


def test_get_latest_rows_returns_full_latest_row_per_key(skewed):
    latest_by_key = {row["key"]: row for row in collect_rows(skewed.orderBy("id"))}
    assert_rows_equal(
        groups.get_latest_rows(skewed, ["key"], ["id"]), latest_by_key.values()
    )


def test_broadcast_hint_is_applied_only_within_row_limit(spark):
    small_df = spark.range(groups.MAX_BROADCAST_ROWS)
    large_df = spark.range(groups.MAX_BROADCAST_ROWS + 1)
    assert groups.broadcast_if_small(small_df) is not small_df
    assert groups.broadcast_if_small(large_df) is large_df
