"""Ingest monitoring: a handle for an active run and a persistent log of batch progress."""

import json
import time
from collections import defaultdict
from collections.abc import Callable
from dataclasses import asdict, astuple, dataclass, fields
from datetime import UTC, datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if, expr
from pyspark.sql.streaming import StreamingQuery

from foliocut.functions.outcomes import total
from foliocut.sources.hadoop import HadoopPath
from foliocut.sources.tables import create_empty_df
from foliocut.streaming.discovery import ListingFeed

_LOG_SCHEMA = (
    "commit string, run_no int, batch_no bigint, appended_at timestamp, "
    "files bigint, errors bigint, copies bigint, size_bytes bigint, pages bigint"
)


@dataclass(frozen=True)
class Tally:
    """Aggregate metrics for the records of a batch or a run."""

    files: int = 0
    errors: int = 0
    copies: int = 0
    size_bytes: int = 0
    pages: int = 0

    def __add__(self, other: "Tally") -> "Tally":
        return Tally(*map(sum, zip(astuple(self), astuple(other), strict=True)))

    @staticmethod
    def measures() -> list[Column]:
        """Return the aggregate expressions that compute these metrics from records."""
        return [
            expr("count(*) AS files"),
            expr("count(error) AS errors"),
            expr("count_if(trimmed) AS copies"),
            expr("coalesce(sum(size_bytes), 0) AS size_bytes"),
            expr("coalesce(sum(total_pages), 0) AS pages"),
        ]


class RunStatus(NamedTuple):
    """The current state of a run and its committed batch count and totals."""

    active: bool
    message: str
    batches: int
    done: Tally


class ProgressLog:
    """A directory with one single-line JSON file per committed batch.

    Spark itself only retains progress for the last 100 batches.

    `added` maps each run number to the batch count and totals logged by this instance.
    """

    def __init__(self, folder: HadoopPath):
        self._folder = folder
        self.added: dict[int, tuple[int, Tally]] = defaultdict(lambda: (0, Tally()))

    def has(self, commit: str) -> bool:
        return (self._folder / f"{commit}.json").exists()

    def add(self, commit: str, run_no: int, metrics: Tally) -> None:
        """Log a commit as the next batch of a run. Batch numbers start at 0 for each run."""
        batch_count, totals = self.added[run_no]
        entry = {
            "commit": commit,
            "run_no": run_no,
            "batch_no": batch_count,
            "appended_at": datetime.now(UTC).isoformat(),
            **asdict(metrics),
        }
        (self._folder / f"{commit}.json").write_bytes(json.dumps(entry).encode())
        self.added[run_no] = batch_count + 1, totals + metrics

    def read(self) -> DataFrame:
        """Return one row per logged batch."""
        spark = self._folder.spark
        if not self._folder.exists():
            return create_empty_df(spark, _LOG_SCHEMA)
        return spark.read.schema(_LOG_SCHEMA).json(self._folder.pattern)


def summarize_progress(progress: DataFrame) -> DataFrame:
    """Aggregate a progress log into one row with the non-empty batch count and metric totals."""
    sums = (total(field.name).alias(field.name) for field in fields(Tally))
    return progress.agg(count_if(col("files") > 0).alias("batches"), *sums)


class IngestRun:
    """A handle for a running ingest. Call `wait` or `stop`, or use it as a context manager."""

    def __init__(
        self,
        query: StreamingQuery,
        listing_feed: ListingFeed | None,
        get_committed: Callable[[], tuple[int, Tally]],
        on_stop: Callable[[], None],
    ):
        self.query = query
        self._polled = listing_feed
        self._committed = get_committed
        self._on_stop = on_stop

    def status(self) -> RunStatus:
        """Return the current status and progress of the run."""
        return RunStatus(
            self.query.isActive, self.query.status["message"], *self._committed()
        )

    def wait(self) -> Tally:
        """Block until the run terminates and return its totals, or raise its exception."""
        with self:
            self._wait_until(lambda: False)
        return self._committed()[1]

    def catch_up(self, as_of: float | None = None) -> None:
        """Block until all files present at Unix time `as_of` (default: now) are ingested."""
        as_of = as_of or time.time()
        if self._polled:
            self._wait_until(lambda: self._polled.served_as_of >= as_of)
        else:
            self.query.processAllAvailable()

    def stop(self) -> None:
        """Stop the run. Any in-flight batch is aborted and reprocessed by the next run."""
        if self._polled:
            self._polled.stop_polling()
        self.query.stop()
        self._on_stop()

    def _wait_until(self, condition: Callable[[], bool]) -> None:
        while not condition():
            if self.query.awaitTermination(0.1):
                return

    def __enter__(self) -> "IngestRun":
        return self

    def __exit__(self, *exc_info) -> None:
        self.stop()
