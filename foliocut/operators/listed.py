"""Apply an operator to the files referenced by a table of paths, reading each file only once."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit

from foliocut.functions.files import make_modification_time_udf
from foliocut.functions.paths import plain_path
from foliocut.operators.groups import join_key_aggregates
from foliocut.session import materialize
from foliocut.sources.store import FileStore
from foliocut.sources.tasks import coalesce_results, repartition_by_workload


def once_per_file(
    df: DataFrame,
    operator: Callable[[DataFrame], DataFrame],
    store: FileStore | None = None,
    salt_columns: Sequence[str] = ("path",),
) -> DataFrame:
    """Run `operator` (e.g. `profile`) once per distinct file and join the results back to `df`.

    Values in `path` may be duplicated or null, with or without the "file:" scheme. Files are
    looked up in `store`, or in the file system if it is None. The operator runs eagerly and its
    results are materialized.

    `salt_columns` distinguish rows that reference the same file, so that a skewed key is spread
    across tasks. Like `path`, they must be deterministic across evaluations of `df`.
    """

    def apply_operator(paths: DataFrame) -> DataFrame:
        results = operator(locate_files(paths, store).drop("stored_time"))
        return materialize(coalesce_results(results.drop("path")))

    # Null and empty paths produce the same result, so they can share a join key.
    keyed_df = df.withColumn("_file", coalesce(plain_path("path"), lit("")))
    min_path = F.min("path").alias("path")
    return join_key_aggregates(
        keyed_df, ["_file"], salt_columns, min_path, describe=apply_operator
    ).drop("_file")


def locate_files(paths: DataFrame, store: FileStore | None) -> DataFrame:
    """Prepare distinct paths for `profile` or `trim`, adding each file's current `stored_time`."""
    if store is None:
        modification_time_udf = make_modification_time_udf(paths.sparkSession)
        return repartition_by_workload(paths).withColumn(
            "stored_time", modification_time_udf("path")
        )
    listing_df = store.listing().select(
        plain_path("path").alias("_plain"),
        col("modification_time").alias("stored_time"),
        "stored_at",
    )
    joined_df = paths.withColumn("_plain", plain_path("path")).join(
        listing_df, "_plain", "left"
    )
    return store.arrange(joined_df.drop("_plain"))


def to_copy_inputs(records: DataFrame, *passthrough_columns: str) -> DataFrame:
    """Point `path` in materialized trim results at the trimmed copy, for downstream operators.

    The original path and page count become `source_path` and `source_pages`. `path` is null if
    no copy was written.
    """
    return repartition_by_workload(records).select(
        col("path").alias("source_path"),
        col("total_pages").alias("source_pages"),
        col("trimmed_path").alias("path"),
        *passthrough_columns,
    )
