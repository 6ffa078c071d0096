"""Tests for reports that open files or compute estimates. Others have SQL equivalence tests."""

from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict

from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, lit, md5, timestamp_seconds

from foliocut.reports import distributions, queries
from tests.support import expected
from tests.support.expected import assert_rows_equal, strip_file_scheme, collect_rows


def test_folder_totals(spark, data_dir):
    folder_totals = defaultdict(Counter)
    for file in expected.get_profiled_files(data_dir):
        path, pages = strip_file_scheme(file["path"]), file["total_pages"] or 0
        for end in (
            index for index, character in enumerate(path) if index and character == "/"
        ):
            folder_totals[path[:end]].update(
                direct_files=int(end == path.rindex("/")),
                files=1,
                total_bytes=file["length"],
                errors=int(file["failed"]),
                pages=pages,
                pages_kept=min(10, pages),
            )
    assert_rows_equal(
        queries.folder_totals(spark, data_dir),
        [
            dict(totals, folder=folder, depth=folder.count("/"))
            for folder, totals in folder_totals.items()
        ],
    )


def assert_percentiles_are_close(estimates: list[dict], history: list[dict]) -> None:
    values = defaultdict(list)
    for row in history:
        for measure in ("size_bytes", "total_pages"):
            if row[measure] is not None:
                values[row["volume"], measure].append(row[measure])
    actual_keys = sorted(
        (row["volume"], row["measure"], row["pct"]) for row in estimates
    )
    assert actual_keys == sorted(
        (*group, pct) for group in values for pct in (50, 90, 99)
    )
    for row in estimates:
        sorted_values = sorted(values[row["volume"], row["measure"]])
        min_rank = bisect_left(sorted_values, row["estimate"]) + 1
        max_rank = bisect_right(sorted_values, row["estimate"])
        tolerance = len(sorted_values) / 200 + 1
        assert row["n"] == len(sorted_values) and min_rank <= max_rank
        assert (
            min_rank - tolerance <= row["n"] * row["pct"] / 100 <= max_rank + tolerance
        )


def assert_distinct_counts_are_close(
    estimates: list[dict], history: list[dict]
) -> None:
    groups = defaultdict(list)
    for row in history:
        for period in (f"{row['appended_at']:%Y-%m}", "all"):
            groups[row["volume"], period].append(row)
    assert sorted((row["volume"], row["period"]) for row in estimates) == sorted(groups)
    for row in estimates:
        group_rows = groups[row["volume"], row["period"]]
        assert row["table_rows"] == len(group_rows)
        for estimate_column, source_column in (("paths", "path"), ("versions", "id")):
            exact_count = len({record[source_column] for record in group_rows})
            assert abs(row[estimate_column] - exact_count) <= max(3, exact_count * 0.05)


def test_dataset_estimates_are_within_tolerance(spark, data_dir):
    history = expected.table(data_dir, "profile_history")
    percentiles_df = queries.approx_size_page_quantiles(spark, data_dir)
    assert_percentiles_are_close(collect_rows(percentiles_df), history)
    assert_distinct_counts_are_close(
        collect_rows(queries.approx_distinct_files(spark, data_dir)), history
    )


def test_estimates_are_within_tolerance_when_sketches_compress(spark):
    history_df = spark.range(0, 90_000, 1, 8).select(
        lit("one.large.volume").alias("volume"),
        md5((col("id") % 70_000).cast("string")).alias("id"),
        concat(lit("/"), col("id") % 20_011).alias("path"),
        F.abs(F.hash("id")).alias("size_bytes"),
        (col("id") % 977).alias("total_pages"),
        timestamp_seconds(col("id") * 100).alias("appended_at"),
    )
    rows = collect_rows(history_df)
    assert_percentiles_are_close(
        collect_rows(distributions.estimate_percentiles(history_df)), rows
    )
    distinct_estimates = collect_rows(distributions.estimate_distinct(history_df))
    assert_distinct_counts_are_close(distinct_estimates, rows)
    for variant_df in (
        history_df.union(history_df),
        history_df.orderBy("id").coalesce(1),
    ):
        assert_rows_equal(
            distributions.estimate_distinct(variant_df).drop("table_rows"),
            distinct_estimates,
        )
