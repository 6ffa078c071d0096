"""Trace copies back to their originals through jobs that read each other's output."""

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    lit,
    struct,
    when,
)

from foliocut.functions.paths import plain_path
from foliocut.history.attempts import get_latest_claims
from foliocut.operators.groups import skew_safe_left_join
from foliocut.session import materialize


def trace_copy_lineage(history_df: DataFrame) -> DataFrame:
    """Return each copy's original and lineage depth, or flag its lineage as cyclic."""
    without_self_loops_df = history_df.filter(
        plain_path("path") != plain_path("trimmed_path")
    )
    edges_df = get_latest_claims(without_self_loops_df, "path", "total_pages").select(
        "copy_path",
        plain_path("path").alias("ancestor"),
        expr("struct(1L AS depth, total_pages AS pages) AS trail"),
    )
    lineage_df = resolve_ancestors(
        edges_df, lambda near, far: far.withField("depth", near.depth + far.depth)
    )
    at_origin = col("at_origin")
    return lineage_df.select(
        "copy_path",
        when(at_origin, col("ancestor")).alias("origin_path"),
        when(at_origin, col("trail.depth")).cast("int").alias("depth"),
        when(at_origin, col("trail.pages")).alias("origin_pages"),
        (~at_origin).alias("cyclic"),
    )


def resolve_ancestors(
    edges_df: DataFrame, merge_fn: Callable[[Column, Column], Column]
) -> DataFrame:
    """Resolve each `copy_path` to its root: the first `ancestor` that has no row of its own.

    `trail` summarizes one edge, and `merge_fn(near, far)` merges the summaries of two consecutive
    segments. The result has the last ancestor reached, the `trail` for the full path, and
    `at_origin`, which is false if the path leads into a cycle.

    Uses pointer jumping: each iteration extends a copy's path with that of its current ancestor,
    doubling the distance covered. A chain of n copies takes about log2(n) iterations, each over
    the unresolved paths only. Depths are contiguous, so once an iteration resolves no paths, no
    later iteration can, and the remaining paths are cyclic.
    """
    all_paths_df = unresolved_df = materialize(
        edges_df.withColumn("at_origin", lit(False))
    )
    resolved_dfs = []
    while True:
        observation = Observation()
        metrics = count("*").alias("walks"), count_if("at_origin").alias("arrivals")
        paths_df = materialize(
            _pointer_jump(unresolved_df, all_paths_df, merge_fn).observe(
                observation, *metrics
            )
        )
        resolved_dfs.append(paths_df.filter("at_origin"))
        unresolved_df = paths_df.filter(~col("at_origin"))
        all_paths_df = reduce(DataFrame.unionByName, resolved_dfs, unresolved_df)
        if observation.get["arrivals"] in (0, observation.get["walks"]):
            return all_paths_df


def _pointer_jump(
    paths_df: DataFrame,
    all_paths_df: DataFrame,
    merge_fn: Callable[[Column, Column], Column],
) -> DataFrame:
    """Extend each path with its ancestor's path. An ancestor without a row is a root."""
    ancestor_paths_df = all_paths_df.select(
        struct("ancestor", "trail", "at_origin").alias("onward"), "copy_path"
    ).withColumnRenamed("copy_path", "ancestor")
    extended_path = col("onward").withField(
        "trail", merge_fn(col("trail"), col("onward.trail"))
    )
    resolved_path = expr("struct(ancestor, trail, true AS at_origin)")
    return (
        skew_safe_left_join(paths_df, ancestor_paths_df, ["ancestor"], ["copy_path"])
        .select("copy_path", coalesce(extended_path, resolved_path).alias("walk"))
        .select("copy_path", "walk.*")
    )
