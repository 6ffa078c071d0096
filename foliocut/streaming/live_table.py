"""Base class for tables that are incrementally maintained by a streaming query."""

from abc import ABC, abstractmethod

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from foliocut.session import default_settings
from foliocut.sources.hadoop import HadoopPath
from foliocut.streaming.batches import start_foreach_batch

# Rows can arrive arbitrarily late, so state is never evicted and must be on disk, not on the heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the row count metric would cost an extra lookup per write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class LiveTable(ABC):
    """A materialized result and its checkpoint, stored in `location`. Use a new one to rebuild.

    Live tables have no watermark. Late rows are always included, so the result does not depend
    on arrival order, batching or restarts.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.folder = HadoopPath(spark, location)

    def start(
        self, *streams: DataFrame, poll_seconds: float | None = None
    ) -> StreamingQuery:
        """Start a query over the available data, or run it indefinitely with `poll_seconds`."""
        spark_context = self.spark.sparkContext
        settings = dict(_STATE_SETTINGS)
        if spark_context.master.startswith("local"):
            # Each partition has its own state store, and 200 is excessive for a single machine.
            settings["spark.sql.shuffle.partitions"] = str(
                spark_context.defaultParallelism
            )
        checkpoint_dir = self.folder / "checkpoint"
        with default_settings(self.spark, settings):
            return start_foreach_batch(
                self._prepare(*streams), self._handle, checkpoint_dir, poll_seconds
            )

    def refresh(self, *streams: DataFrame) -> DataFrame:
        """Process the data that has arrived since the last run and return the updated table."""
        query = self.start(*streams)
        try:
            query.awaitTermination()
        finally:
            query.stop()
        return self.read()

    def _handle(self, batch_df: DataFrame, token: str) -> None:
        """Apply a batch with adaptive query execution, which Spark disables in stateful streams.

        The stateful part of the plan is already fixed at this point. Downstream stages benefit
        from coalescing small partitions and splitting skewed ones.
        """
        batch_conf = batch_df.sparkSession.conf
        aqe_key = "spark.sql.adaptive.enabled"
        original_value = batch_conf.get(aqe_key)
        batch_conf.set(aqe_key, self.spark.conf.get(aqe_key))
        try:
            self._apply(batch_df, token)
        finally:
            batch_conf.set(aqe_key, original_value)

    @abstractmethod
    def read(self) -> DataFrame:
        """Return the result for all data processed so far."""

    @abstractmethod
    def _prepare(self, *streams: DataFrame) -> DataFrame:
        """Build the streaming part of the query plan."""

    @abstractmethod
    def _apply(self, batch_df: DataFrame, token: str) -> None:
        """Write one micro-batch. Must be idempotent for a given token."""
