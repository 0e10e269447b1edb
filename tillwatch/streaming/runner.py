"""Helpers for attaching micro-batch handlers and running streaming queries."""

import json
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from tillwatch.sources.folders import Folder
from tillwatch.sources.scratch import cached

TRIGGER_INTERVAL = "10 seconds"


def for_each_load(
    stream_df: DataFrame,
    checkpoint: str,
    handler: Callable[[DataFrame, str], object],
    cache: bool = True,
    mode: str = "update",
) -> DataStreamWriter:
    """Call ``handler(batch_df, load_id)`` for every micro-batch, in the given output ``mode``.

    A batch's ``load_id`` is stable across retries and unique across checkpoints, so sinks that
    deduplicate on it get exactly-once semantics.

    Disable ``cache`` only for stateless streams whose batches are read once.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        query_id = batch_df.sparkSession.sparkContext.getLocalProperty(
            "sql.streaming.queryId"
        )
        handler(batch_df, f"{query_id}-{batch_id:010d}")

    def process_cached_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df):
            # count() materializes the whole batch, which Spark requires to commit its state.
            # Skip empty batches except the first, which creates the outputs.
            if batch_df.count() > 0 or batch_id == 0:
                process_batch(batch_df, batch_id)

    writer = stream_df.writeStream.outputMode(mode).option(
        "checkpointLocation", checkpoint
    )
    return writer.foreachBatch(process_cached_batch if cache else process_batch)


def is_own_load(spark: SparkSession, checkpoint: str, load_id: str) -> bool:
    """Return whether ``for_each_load`` generated ``load_id`` under this checkpoint."""
    folder = Folder(spark, checkpoint)
    if not folder.exists("metadata"):
        return False
    return load_id.startswith(json.loads(folder.read_text("metadata"))["id"])


def with_shared_shuffle(stream_df: DataFrame) -> DataFrame:
    """Add a shuffle so that a stream feeding two plan branches is read and parsed only once.

    Spark reuses an exchange that both branches have in common. Shuffling on the whole row prevents
    column pruning from making their exchanges differ.
    """
    return (
        stream_df.selectExpr("struct(*) AS _row").repartition("_row").select("_row.*")
    )


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all data that has arrived since the query's last checkpoint, then stop."""
    writer.trigger(availableNow=True).start().awaitTermination()


def start_with_interval(
    writer: DataStreamWriter, interval: str = TRIGGER_INTERVAL
) -> StreamingQuery:
    """Start the query in the background, with one micro-batch per interval."""
    return writer.trigger(processingTime=interval).start()
