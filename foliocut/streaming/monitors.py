"""Streaming window aggregations for arrivals, upload bursts and error rates."""

from abc import abstractmethod
from collections.abc import Callable
from typing import ClassVar

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, lag, lit, when, window

from foliocut.functions.numbers import micros_between
from foliocut.functions.outcomes import failed
from foliocut.functions.paths import is_pdf
from foliocut.records import ATTEMPT_ORDER, NOT_A_PDF
from foliocut.sources.tables import UpsertTable
from foliocut.streaming.batches import deduplicate_stream, consume_batch
from foliocut.streaming.live_table import LiveTable

_MICROS_PER_MINUTE = 60_000_000
BACKDATED_AFTER_HOURS = 168
BURST_GAP_MINUTES = 30
ALERT_MIN_ATTEMPTS = 5
ALERT_ERROR_RATE = 0.25


class WindowTotals(LiveTable):
    """Aggregates per key and time window, counting redelivered rows only once.

    Rows are deduplicated using the state store. Each batch's new rows are aggregated, then merged
    into the existing totals with the same aggregate functions.
    """

    schema: ClassVar[str]
    keys: ClassVar[tuple[str, ...]]
    measures: ClassVar[dict[str, Callable[[str], Column]]]

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self._table = UpsertTable(
            spark, f"{self.folder.uri}/totals", self.schema, self._combine
        )

    def read(self) -> DataFrame:
        return self._table.read()

    @abstractmethod
    def _measured(self, stream_df: DataFrame) -> DataFrame:
        """Select only the columns the state store needs: row key, event time and measures."""

    @abstractmethod
    def _windowed(self, df: DataFrame) -> DataFrame:
        """Add the window key column, assigning each row to one or more time windows."""

    def _prepare(self, stream_df: DataFrame) -> DataFrame:
        return self._windowed(deduplicate_stream(self._measured(stream_df)))

    def _apply(self, batch_df: DataFrame, token: str) -> None:
        previous_token = self._table.last_token() or token
        if previous_token.partition("-")[0] != token.partition("-")[0]:
            raise ValueError(
                f"{self.folder.uri} has lost its checkpoint and would count twice"
            )
        if not self._table.upsert(self._combine(batch_df), token):
            consume_batch(batch_df)

    def _combine(self, df: DataFrame) -> DataFrame:
        agg_exprs = (agg_fn(name).alias(name) for name, agg_fn in self.measures.items())
        return df.groupBy(*self.keys).agg(*agg_exprs)


class HourlyArrivals(WindowTotals):
    """Notices and bytes per volume and UTC hour. `backdated` counts files over a week old."""

    schema = (
        "volume string, hour_start timestamp, "
        "notices bigint, pdf_notices bigint, total_bytes bigint, backdated bigint"
    )
    keys = ("volume", "hour_start")
    measures = dict.fromkeys(
        ("notices", "pdf_notices", "total_bytes", "backdated"), F.sum
    )

    def _measured(self, stream_df: DataFrame) -> DataFrame:
        age_micros = micros_between("modification_time", "noticed_at")
        is_backdated = age_micros > BACKDATED_AFTER_HOURS * 60 * _MICROS_PER_MINUTE
        return stream_df.select(
            *_notice_measures(),
            is_pdf("path").cast("int").alias("pdf_notices"),
            when(is_backdated, 1).otherwise(0).alias("backdated"),
        )

    def _windowed(self, df: DataFrame) -> DataFrame:
        return df.withColumn("hour_start", window("noticed_at", "1 hour").start)


class UploadBursts(WindowTotals):
    """Sessionizes each volume's notices into bursts with no gap longer than 30 minutes.

    A session window would send a whole volume to one task. Instead, notices are pre-aggregated
    into tumbling windows (slots) as long as the gap, so no slot can contain two bursts. Adjacent
    slots are merged on read. A late notice updates one slot, which can merge two bursts.
    """

    schema = (
        "volume string, slot timestamp, "
        "first_at timestamp, last_at timestamp, notices bigint, total_bytes bigint"
    )
    keys = ("volume", "slot")
    measures = {
        "first_at": F.min,
        "last_at": F.max,
        "notices": F.sum,
        "total_bytes": F.sum,
    }

    def read(self) -> DataFrame:
        # Each window partition has at most 48 rows per day, regardless of the number of notices.
        volume_window = Window.partitionBy("volume").orderBy("slot")
        gap_micros = micros_between(lag("last_at").over(volume_window), "first_at")
        return (
            self._table.read()
            .withColumn(
                "after_pause", gap_micros > BURST_GAP_MINUTES * _MICROS_PER_MINUTE
            )
            .withColumn("slot", count_if("after_pause").over(volume_window))
            .transform(self._combine)
            .drop("slot")
        )

    def _measured(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.select(*_notice_measures())

    def _windowed(self, df: DataFrame) -> DataFrame:
        event_time = col("noticed_at")
        slot_start = window(event_time, f"{BURST_GAP_MINUTES} minutes").start
        return df.withColumns(
            {"slot": slot_start, "first_at": event_time, "last_at": event_time}
        )


class ErrorRates(WindowTotals):
    """Error rate per job over 7-day sliding windows from each UTC midnight. Excludes non-PDFs."""

    schema = "job_id bigint, window_start timestamp, attempts bigint, errors bigint"
    keys = ("job_id", "window_start")
    measures = {"attempts": F.sum, "errors": F.sum}

    def read(self) -> DataFrame:
        attempts = col("attempts")
        errors = col("errors")
        should_alert = (attempts >= ALERT_MIN_ATTEMPTS) & (
            errors >= ALERT_ERROR_RATE * attempts
        )
        return self._table.read().withColumns(
            {"error_rate": errors / attempts, "alert": should_alert}
        )

    def _measured(self, stream_df: DataFrame) -> DataFrame:
        return stream_df.filter(~col("error").eqNullSafe(NOT_A_PDF)).select(
            *ATTEMPT_ORDER,
            lit(1).alias("attempts"),
            failed().cast("int").alias("errors"),
        )

    def _windowed(self, df: DataFrame) -> DataFrame:
        return df.withColumn(
            "window_start", window("appended_at", "7 days", "1 day").start
        )


def _notice_measures() -> list[Column | str]:
    size_bytes = coalesce("length", lit(0))
    return [
        "notice_id",
        "volume",
        "noticed_at",
        lit(1).alias("notices"),
        size_bytes.alias("total_bytes"),
    ]
