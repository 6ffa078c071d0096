"""Run a stream batch by batch, so that each batch's effect happens exactly once."""

import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp
from pyspark.sql.streaming import StreamingQuery

from foliocut.sources.hadoop import HadoopPath


def start_foreach_batch(
    stream: DataFrame,
    handle: Callable[[DataFrame, str], None],
    checkpoint: HadoopPath,
    poll_seconds: float | None = None,
) -> StreamingQuery:
    """Start calling `handle(batch, token)`: until the input is drained, or every `poll_seconds`.

    A batch that is replayed after a crash has the same token again. No other batch has, not even
    after the checkpoint was removed, because the token holds a random name kept inside it.
    """
    writer = _get_writer_id(checkpoint)
    trigger = (
        {"availableNow": True}
        if poll_seconds is None
        else {"processingTime": f"{int(poll_seconds * 1000)} milliseconds"}
    )
    return (
        stream.writeStream.foreachBatch(
            lambda batch, no: handle(batch, f"{writer}-{no:010d}")
        )
        .option("checkpointLocation", checkpoint.uri)
        .outputMode("update")
        .trigger(**trigger)
        .start()
    )


def _get_writer_id(checkpoint: HadoopPath) -> str:
    """The random name with which the tokens of a checkpoint's batches start."""
    name_file = checkpoint / "writer_name"
    if not name_file.exists():
        name_file.write_bytes(uuid.uuid4().hex[:16].encode())
    return name_file.read_bytes().decode()


def deduplicate_stream(
    stream: DataFrame, keys: Sequence[str] | None = None
) -> DataFrame:
    """Each distinct row, or one row per `keys`, in the batch in which it first arrives.

    A streaming `dropDuplicates` shuffles every copy of a row to one task. An aggregation merges
    copies before the shuffle, and a row is new as long as only one batch has delivered it.
    Columns that are not keys get their greatest value in that batch.
    """
    keys = keys or stream.columns
    others = [F.max(name).alias(name) for name in stream.columns if name not in keys]
    return (
        stream.withColumn("_batch_time", current_timestamp())
        .groupBy(*keys)
        .agg((F.min("_batch_time") == F.max("_batch_time")).alias("_is_new"), *others)
        .filter("_is_new")
        .select(*stream.columns)
    )


def consume_batch(batch: DataFrame) -> None:
    """Compute a replayed batch that is stored already; state is kept only for what is read."""
    batch.write.format("noop").mode("append").save()
