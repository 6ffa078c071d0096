"""Run each job in a settings table as a separate ingest with its own table and checkpoint."""

import hashlib
import logging
import re
from collections.abc import Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from itertools import islice

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, lit, when, zeroifnull

from foliocut.functions.outcomes import failed, pages_kept
from foliocut.plans.settings import check_settings
from foliocut.records import HISTORY_SCHEMA
from foliocut.session import materialize
from foliocut.sources.dataset import read_table
from foliocut.sources.hadoop import HadoopPath
from foliocut.sources.tables import create_empty_df
from foliocut.streaming.ingest import Ingest
from foliocut.streaming.job import IngestJob

# Maximum number of job tables to read in a single query plan.
_JOBS_PER_PLAN = 200

_log = logging.getLogger(__name__)


class Fleet:
    """Orchestrates the jobs in a settings table, over volumes at `root`/catalog/schema/name.

    A job's state is stored in its destination schema's directory, and its table in the database
    `prefix` + catalog + "__" + schema. Copies keep only their base names. If `store_root` is set,
    volumes are read from file stores with the same layout under it, instead of from directories.

    Jobs are validated solely by `check_settings`, as in the preflight check. A job whose
    subfolder escapes its volume still runs, but each of its copies is recorded as a failed write.

    Attributes:
        ingests: The ingest for each accepted job, keyed by job ID.
        volumes: The source volume of each accepted job.
        rejections: The rejection reason for each rejected job.
    """

    def __init__(
        self,
        settings_df: DataFrame,
        volumes_df: DataFrame,
        root: str,
        *,
        store_root: str | None = None,
        prefix: str = "",
    ):
        self.spark = settings_df.sparkSession
        self._root = HadoopPath(self.spark, root)
        self._store_root = store_root
        self._prefix = prefix
        self.ingests: dict[int, Ingest] = {}
        self.volumes: dict[int, str] = {}
        self.rejections: dict[int, str] = {}
        self._tables: set[str] = set()
        for row in (
            check_settings(settings_df, volumes_df).orderBy("job_id").toLocalIterator()
        ):
            if row.rejection:
                self.rejections[row.job_id] = row.rejection
            else:
                self._admit(row)

    @classmethod
    def of_dataset(
        cls, spark: SparkSession, data_dir: str, root: str, **options
    ) -> "Fleet":
        """Create a fleet from a dataset's `job_settings` and `storage_volumes` tables."""
        settings_df = read_table(spark, data_dir, "job_settings")
        return cls(
            settings_df, read_table(spark, data_dir, "storage_volumes"), root, **options
        )

    def run(self, concurrency: int = 8) -> None:
        """Run every accepted job to completion. Failures are raised after all jobs finish."""
        for job_id, rejection in self.rejections.items():
            _log.warning("job %s is rejected: %s", job_id, rejection)
        self._claim_tables()
        wrap_thread_target = inheritable_thread_target(self.spark)
        with ThreadPoolExecutor(concurrency) as pool:
            futures = {
                job_id: pool.submit(wrap_thread_target(ingest.run))
                for job_id, ingest in self.ingests.items()
            }
        errors = {
            job_id: future.exception()
            for job_id, future in futures.items()
            if future.exception()
        }
        if errors:
            raise ExceptionGroup(
                f"these jobs failed: {sorted(errors)}", list(errors.values())
            )

    def summary(self) -> DataFrame:
        """Return one row per job with its rejection reason or its metadata table totals.

        `errors` counts unreadable files, and `failed_copies` counts readable files whose copy
        could not be written. `pages_kept` counts pages up to the limit, including failed copies.
        """
        rejection_by_job = dict.fromkeys(self.ingests) | self.rejections
        job_status_df = self.spark.createDataFrame(
            pa.table(
                {
                    "job_id": list(rejection_by_job),
                    "rejection": list(rejection_by_job.values()),
                }
            ),
            "job_id bigint, rejection string",
        )
        empty_df = create_empty_df(
            self.spark, "job_id bigint, page_limit int, total_pages int, error string"
        )
        job_dfs = (
            ingest.table.read().selectExpr(
                f"{job_id}L",
                f"{ingest.job.max_pages * ingest.job.trims}",
                "total_pages",
                "error",
            )
            for job_id, ingest in self.ingests.items()
        )
        is_readable = col("total_pages").isNotNull()
        totals_df = (
            _union_all(empty_df, job_dfs)
            .groupBy("job_id")
            .agg(
                count("*").alias("files"),
                count_if(~is_readable).alias("errors"),
                count_if(is_readable & failed()).alias("failed_copies"),
                F.sum("total_pages").alias("pages"),
                F.sum(pages_kept(col("page_limit"))).alias("pages_kept"),
            )
        )
        is_accepted = col("rejection").isNull()
        count_cols = [
            when(is_accepted, zeroifnull(name)).alias(name)
            for name in totals_df.columns[1:]
        ]
        return job_status_df.join(totals_df, "job_id", "left").select(
            "job_id", is_accepted.alias("accepted"), "rejection", *count_cols
        )

    def history(self) -> DataFrame:
        """Return the union of all job histories, used as input for audits and reports."""
        empty_df = create_empty_df(self.spark, HISTORY_SCHEMA)
        history_dfs = (
            ingest.history()
            .withColumns({"volume": lit(self.volumes[job_id]), "job_id": lit(job_id)})
            .to(empty_df.schema)
            for job_id, ingest in self.ingests.items()
        )
        return _union_all(empty_df, history_dfs)

    def _admit(self, row: Row) -> None:
        job = IngestJob(
            source=f"{self._store_root or self._root.uri}/{row.source_folder}",
            source_kind="store" if self._store_root else "folder",
            table=self._table_name(row),
            state_dir=f"{self._root.uri}/{row.state_folder}",
            mode=row.mode,
            max_pages=row.max_pages,
            output_dir=f"{self._root.uri}/{row.output_folder}",
            subfolder=row.dest_subfolder or "",
            layout="flat",
        )
        self._tables.add(job.table)
        self.ingests[row.job_id] = Ingest(self.spark, job, lenient=True)
        self.volumes[row.job_id] = (
            f"{row.catalog}.{row.source_schema}.{row.source_volume}"
        )

    def _table_name(self, row: Row) -> str:
        """Return the configured table name, plus the job ID if another job uses or used it.

        Jobs that shared a table would also share its checkpoint and skip each other's files.
        """
        database = _to_identifier(f"{self._prefix}{row.catalog}__{row.dest_schema}")
        table = f"{database}.{_to_identifier(row.dest_metadata_table)}"
        owner_file = self._root / f"_owners/{table}"
        is_taken = (
            int(owner_file.read_bytes()) != row.job_id
            if owner_file.exists()
            else table in self._tables
        )
        if not is_taken:
            return table
        unique_table = table + _to_identifier(f"_job_{row.job_id}")
        _log.warning(
            "job %s writes to %s, because another job has %s",
            row.job_id,
            unique_table,
            table,
        )
        return unique_table

    def _claim_tables(self) -> None:
        """Record which job owns each table and create any missing databases."""
        for job_id, ingest in self.ingests.items():
            owner_file = self._root / f"_owners/{ingest.job.table}"
            if not owner_file.exists():
                owner_file.write_bytes(b"%d" % job_id)
        for database in {
            ingest.job.table.partition(".")[0] for ingest in self.ingests.values()
        }:
            self.spark.sql(
                "CREATE DATABASE IF NOT EXISTS IDENTIFIER(:name) LOCATION :location",
                {
                    "name": database,
                    "location": f"{self._root.uri}/_databases/{database}",
                },
            )


def _union_all(base_df: DataFrame, other_dfs: Iterable[DataFrame]) -> DataFrame:
    """Union any number of DataFrames, materializing each full chunk to keep query plans small."""
    other_dfs = iter(other_dfs)
    while chunk := list(islice(other_dfs, _JOBS_PER_PLAN)):
        chunk_df = reduce(DataFrame.union, chunk)
        base_df = base_df.union(
            materialize(chunk_df) if len(chunk) == _JOBS_PER_PLAN else chunk_df
        )
    return base_df


def _to_identifier(text: str) -> str:
    """Sanitize text into a catalog identifier. A hash avoids collisions, as case is ignored."""
    sanitized = re.sub("[^a-z0-9_]", "_", text.lower())
    return (
        sanitized
        if sanitized == text
        else f"{sanitized}_{hashlib.sha256(text.encode()).hexdigest()[:8]}"
    )
