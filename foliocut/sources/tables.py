"""Parquet tables with atomic, idempotent commits.

Each write goes to a hidden staging folder, which a single rename publishes under its commit ID.
Like streaming checkpoints, these tables therefore require a file system with atomic renames.
"""

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, lit
from pyspark.sql.types import StructType

from foliocut.session import default_settings
from foliocut.sources.hadoop import HadoopPath

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. `limit(0)` lets the optimizer prune it from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


class AppendTable:
    """An append-only table with one subfolder per commit.

    Spark's built-in file sink identifies batches only by number, so it silently skips new batches
    after a checkpoint reset. Here the writer supplies each commit ID, and any number of streams
    and batch jobs can append concurrently.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        max_part_rows: int = 0,
        partition_by: Sequence[str] = (),
    ):
        """`max_part_rows` limits the rows per Parquet part file; 0 means no limit."""
        self.spark = spark
        self.folder = HadoopPath(spark, location)
        self.schema = StructType.fromDDL(schema)
        self._max_part_rows = max_part_rows
        self._partition_by = list(partition_by)

    def append(
        self,
        df: DataFrame,
        commit_id: str | None = None,
        before_commit: Callable[[], None] | None = None,
        *,
        unless_empty: bool = False,
    ) -> str:
        """Append `df` and return the commit ID. If that commit exists, `df` is not evaluated.

        `before_commit` is called once the rows are staged, and can abort the commit by raising.
        With `unless_empty`, an empty `df` creates no commit.
        """
        commit_id = commit_id or uuid.uuid4().hex
        if self.has_commit(commit_id):
            return commit_id
        df, metrics = df.to(self.schema), Observation()
        if unless_empty:
            df = df.observe(metrics, count("*").alias("rows"))
        writer = df.write.option("maxRecordsPerFile", self._max_part_rows)
        with self.folder.temporary_child(".draft") as staging_dir:
            writer.parquet(staging_dir.uri, partitionBy=self._partition_by or None)
            if before_commit:
                before_commit()
            if not unless_empty or metrics.get["rows"]:
                staging_dir.rename(self._commit_folder(commit_id))
        return commit_id

    @contextmanager
    def drafted(self, df: DataFrame) -> Iterator["AppendTable"]:
        """Stage `df` in a hidden table partitioned by its `commit` column, for use with `publish`.

        Commits that are still unpublished at the end of the block are discarded.
        """
        schema = StructType(list(self.schema)).add("commit", "string")
        writer = df.to(schema).write.option("maxRecordsPerFile", self._max_part_rows)
        with self.folder.temporary_child(".draft") as staging_dir:
            staging_table = AppendTable(
                self.spark, f"{staging_dir.uri}/commits", self.schema.toDDL()
            )
            writer.parquet(
                staging_table.folder.uri, partitionBy=["commit", *self._partition_by]
            )
            yield staging_table

    def publish(self, staging_table: "AppendTable", commit_id: str) -> None:
        """Publish one of the commits staged by `drafted`."""
        staging_table._commit_folder(commit_id).rename(self._commit_folder(commit_id))

    def has_commit(self, commit_id: str) -> bool:
        return self._commit_folder(commit_id).exists()

    def commits(self) -> list[str]:
        """Return the sorted commit IDs."""
        return [name.removeprefix("commit=") for name in self.folder.children()]

    def read(self) -> DataFrame:
        """Read all committed rows."""
        return self.read_with_commits().drop("commit")

    def read_with_commits(self) -> DataFrame:
        """Read all committed rows, with the commit ID in a `commit` column."""
        schema = StructType(list(self.schema)).add("commit", "string")
        if not self.folder.exists():
            return create_empty_df(self.spark, schema)
        with self._few_listing_tasks():
            return self.spark.read.schema(schema).parquet(self.folder.pattern)

    def read_commit(self, commit_id: str) -> DataFrame:
        """Read the rows of a single commit."""
        return self.spark.read.schema(self.schema).parquet(
            self._commit_folder(commit_id).pattern
        )

    def read_commits(self, prefix: str) -> DataFrame:
        """Read the commits whose IDs start with `prefix`. At least one must exist."""
        pattern = f"{self._commit_folder(prefix).pattern}*"
        with self._few_listing_tasks():
            return self.spark.read.schema(self.schema).parquet(pattern)

    def register(self, name: str) -> None:
        """Register the table in the catalog, so that SQL and `spark.read.table` can use `name`."""
        if self.spark.catalog.tableExists(name):
            self._require_own(name)
            return
        self.folder.make_folder()
        self.spark.catalog.createTable(
            name, self.folder.uri, "parquet", self.schema, recursiveFileLookup="true"
        )

    def read_as(self, name: str) -> DataFrame:
        """Read all committed rows through the catalog, registering the table if needed."""
        self.register(name)
        self.refresh(name)
        return self.spark.read.table(name)

    def refresh(self, name: str) -> None:
        """Refresh the catalog table so that it includes the latest commits."""
        with self._few_listing_tasks():
            self.spark.catalog.refreshTable(name)

    def _few_listing_tasks(self) -> AbstractContextManager[None]:
        """Limit listing parallelism, as Spark would otherwise start one task per commit folder."""
        num_tasks = 2 * self.spark.sparkContext.defaultParallelism
        return default_settings(self.spark, {_LISTING_PARALLELISM_KEY: str(num_tasks)})

    def _require_own(self, name: str) -> None:
        details_df = self.spark.sql(
            "DESCRIBE EXTENDED IDENTIFIER(:name)", {"name": name}
        )
        location = details_df.filter(col("col_name") == "Location").first()
        if (
            not location
            or HadoopPath(self.spark, location.data_type).uri != self.folder.uri
        ):
            raise ValueError(
                f"the name {name} is taken by a table outside {self.folder.uri}"
            )

    def _commit_folder(self, commit_id: str) -> HadoopPath:
        return self.folder / f"commit={commit_id}"


class UpsertTable:
    """A single-writer, merge-on-read table with one row per key.

    `merge` combines rows that share a key into one. It may use their `commit` column, which sorts
    from oldest to newest. An upsert writes only its changes, so its cost does not grow with the
    table. Every `fold_after` upserts, the table is compacted into a new generation.
    Older generations are never read again and are left to the owner's retention policy.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        schema: str,
        merge: Callable[[DataFrame], DataFrame],
        fold_after: int = 32,
    ):
        self.spark = spark
        self.folder = HadoopPath(spark, location)
        self._schema = schema
        self._merge = merge
        self._fold_after = fold_after
        self._reached: int | None = None

    def upsert(self, changes_df: DataFrame, token: str | None = None) -> bool:
        """Upsert `changes_df`, which must have one row per key.

        Return False without writing if the idempotency `token` is in the current generation.
        """
        token = token or uuid.uuid4().hex
        generation, commits = self._current()
        if any(commit_id.partition("-")[2] == token for commit_id in commits):
            return False
        if len(commits) < self._fold_after:
            self._generation(generation).append(
                changes_df, f"{len(commits):06d}-{token}"
            )
            return True
        existing_df = self._generation(generation).read_with_commits()
        incoming_df = changes_df.withColumn("commit", lit(f"{len(commits):06d}"))
        combined_df = existing_df.unionByName(incoming_df.select(*existing_df.columns))
        self._generation(generation + 1).append(
            self._merge(combined_df), f"{0:06d}-{token}"
        )
        return True

    def read(self) -> DataFrame:
        """Return a snapshot of the table that is unaffected by later upserts."""
        generation, commits = self._current()
        table = self._generation(generation)
        if not commits:
            return create_empty_df(self.spark, table.schema)
        if len(commits) == 1:
            return table.read_commit(commits[0])
        return self._merge(table.read_with_commits()).select(*table.schema.names)

    def last_token(self) -> str | None:
        """Return the token of the latest upsert, or None if there has been none."""
        commits = self._current()[1]
        return commits[-1].partition("-")[2] if commits else None

    def _current(self) -> tuple[int, list[str]]:
        """Return the latest non-empty generation and its commit IDs.

        Older generations are listed only on the first call.
        """
        if self._reached is None:
            # The last folder may be left over from a failed compaction, so start one before it.
            names = self.folder.children()[-2:]
            self._reached = int(names[0].removeprefix("generation-")) if names else 0
        while self._generation(self._reached + 1).commits():
            self._reached += 1
        return self._reached, self._generation(self._reached).commits()

    def _generation(self, number: int) -> AppendTable:
        return AppendTable(
            self.spark, f"{self.folder.uri}/generation-{number:09d}", self._schema
        )
