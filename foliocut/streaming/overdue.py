"""Detect stalled ingests by matching the notice stream against the record stream."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, lit

from foliocut.functions.numbers import add_hours
from foliocut.functions.paths import plain_path
from foliocut.operators.groups import broadcast_if_small, skew_safe_left_join
from foliocut.session import materialize, temporary_folder
from foliocut.sources.tables import UpsertTable
from foliocut.streaming.live_table import LiveTable

DEADLINE_HOURS = 24

_VERSION_COLUMNS = ("plain_path", "modification_time")
_NOTICE_COLUMNS = ("notice_id", "volume", "path", "deadline", *_VERSION_COLUMNS)
_PENDING_SCHEMA = (
    "notice_id bigint, volume string, path string, deadline timestamp, "
    "plain_path string, modification_time timestamp, served boolean"
)


class OverdueFiles(LiveTable):
    """Notices whose file version was not recorded within 24 hours. Inputs: (notices, history).

    A stream-stream outer join requires a watermark and cannot retract an alert, but a record may
    arrive long before its notice or weeks late. Both streams therefore feed one aggregation, which
    tracks when each version was first recorded and re-emits it for every notice or record of that
    version. Pending notices are stored in a table. Deadlines use the history's event time: a
    notice is overdue once any record has been appended after its deadline.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        base_uri = self.folder.uri
        self._waiting = UpsertTable(
            spark, f"{base_uri}/waiting", _PENDING_SCHEMA, _get_unserved_notices
        )
        self._clock = UpsertTable(
            spark, f"{base_uri}/clock", "last_at timestamp", _get_latest_time
        )

    def read(self) -> DataFrame:
        overdue_df = self._waiting.read().filter(
            col("deadline") < self._clock.read().scalar()
        )
        return overdue_df.select("notice_id", "volume", "path", "deadline")

    def _prepare(self, notices_df: DataFrame, history_df: DataFrame) -> DataFrame:
        expected_df = (
            notices_df.dropna(subset=["path", "modification_time"])
            .withColumn("plain_path", plain_path("path"))
            .withColumn("deadline", add_hours("noticed_at", DEADLINE_HOURS))
            .select(*_NOTICE_COLUMNS)
        )
        updated_versions_df = (
            history_df.withColumn("plain_path", plain_path("path"))
            .select(*_VERSION_COLUMNS, "appended_at")
            .unionByName(
                expected_df.select(*_VERSION_COLUMNS), allowMissingColumns=True
            )
            .groupBy(*_VERSION_COLUMNS)
            .agg(
                F.min("appended_at").alias("first_at"),
                F.max("appended_at").alias("last_at"),
            )
            .filter(col("first_at").isNotNull())
        )
        return expected_df.unionByName(updated_versions_df, allowMissingColumns=True)

    def _apply(self, batch_df: DataFrame, token: str) -> None:
        with temporary_folder(self.spark, "batch") as work_dir:
            # Materialize the batch, as each of the reads below would recompute the aggregation.
            materialized_df = materialize(batch_df, work_dir)
            is_notice = col("notice_id").isNotNull()
            versions_df = materialized_df.filter(~is_notice).select(
                *_VERSION_COLUMNS, "first_at"
            )
            self._waiting.upsert(
                self._changes(materialized_df.filter(is_notice), versions_df), token
            )
            # Advance the event time last, so readers never see an alert that this batch resolves.
            self._clock.upsert(_get_latest_time(materialized_df), token)

    def _changes(self, notices_df: DataFrame, versions_df: DataFrame) -> DataFrame:
        """Return new notices that are still pending and pending notices that are now resolved."""
        version_keys_df = broadcast_if_small(versions_df.select(*_VERSION_COLUMNS))
        affected_df = self._waiting.read().join(
            version_keys_df, [*_VERSION_COLUMNS], "left_semi"
        )
        candidates_df = (
            notices_df.select(*_NOTICE_COLUMNS, lit(False).alias("was_waiting"))
            .union(affected_df.select(*_NOTICE_COLUMNS, lit(True)))
            .groupBy(*_NOTICE_COLUMNS)
            .agg(bool_or("was_waiting").alias("was_waiting"))
        )
        met_deadline = coalesce(col("first_at") <= col("deadline"), lit(False))
        joined_df = skew_safe_left_join(
            candidates_df, versions_df, _VERSION_COLUMNS, ["notice_id"]
        )
        return joined_df.withColumn("served", met_deadline).filter(
            "served = was_waiting"
        )


def _get_latest_time(rows: DataFrame) -> DataFrame:
    return rows.agg(F.max("last_at").alias("last_at"))


def _get_unserved_notices(rows: DataFrame) -> DataFrame:
    return (
        rows.groupBy(*_NOTICE_COLUMNS)
        .agg(bool_or("served").alias("served"))
        .filter(~col("served"))
    )
