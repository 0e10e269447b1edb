"""Read and write topics of keyed JSON messages.

A topic's location is either ``kafka://host:port[,host:port]/name`` (requires Spark's Kafka
connector) or a directory of Parquet files that emulates one. Both use the schema
``schemas.TOPIC_MESSAGES``. Connector options go in the query string, as in
``?maxOffsetsPerTrigger=1000000&kafka.group.id=scorer``.

A file-backed topic orders its files by modification time, so copies must preserve those times.
"""

from urllib.parse import parse_qsl, urlsplit

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, shiftleft

from tillwatch.functions.features import IS_SCORED_TYPE, SCORED_TYPES
from tillwatch.schemas import ARRIVAL_ORDER, MESSAGE_FIELDS, get_column_names
from tillwatch.sources import json_records
from tillwatch.sources.datasets import MESSAGES, is_archive
from tillwatch.sources.folders import Folder

_PARTITION_BITS = 16
_BATCH_MESSAGES = 10_000_000


def read_stream(spark: SparkSession, topic: str) -> DataFrame:
    """Stream the topic from its earliest message, splitting a backlog across micro-batches."""
    if kafka_options := get_kafka_options(topic):
        reader = spark.readStream.format("kafka").option(
            "maxOffsetsPerTrigger", _BATCH_MESSAGES
        )
        return from_kafka_records(reader.options(**kafka_options).load())
    # Archive files are unordered, so they must all be read in a single micro-batch.
    return MESSAGES.stream_at(spark, topic, bounded=not is_archive(topic))


def read(spark: SparkSession, topic: str) -> DataFrame:
    """Read all messages currently in the topic as a batch."""
    if kafka_options := get_kafka_options(topic):
        return from_kafka_records(
            spark.read.format("kafka").options(**kafka_options).load()
        )
    return MESSAGES.read_at(spark, topic)


def publish(messages: DataFrame, topic: str, delivery_id: str) -> None:
    """Publish messages, preserving arrival order within each key.

    File-backed writes are atomic and exactly-once per ``delivery_id``; Kafka is at-least-once.
    """
    if kafka_options := get_kafka_options(topic):
        to_kafka_records(messages).write.format("kafka").options(**kafka_options).save()
        return
    topic_dir = Folder(messages.sparkSession, topic)
    if not topic_dir.exists(delivery_id):
        with topic_dir.committing(delivery_id) as pending:
            # Sort globally so that a micro-batch can safely end at any file boundary.
            messages.orderBy(*ARRIVAL_ORDER).write.parquet(pending.location)
            pending.touch_in_order("part-*")


def transactions(messages: DataFrame) -> DataFrame:
    """Parse well-formed messages into typed rows, keeping the arrival order columns."""
    parsed = json_records.parse_well_formed(messages, "payload", MESSAGE_FIELDS)
    return parsed.selectExpr(*ARRIVAL_ORDER, *get_column_names(MESSAGE_FIELDS))


def get_scorable_transactions(messages: DataFrame) -> DataFrame:
    """Return the well-formed transactions whose type is in ``SCORED_TYPES``."""
    # Skip parsing payloads that contain neither a scored type nor a Unicode escape.
    prefilter = " OR ".join(
        f"contains(payload, r'{text}')" for text in (*SCORED_TYPES, r"\u")
    )
    return transactions(messages.filter(prefilter)).filter(IS_SCORED_TYPE)


def get_kafka_options(topic: str) -> dict[str, str]:
    """Return the connector options for a Kafka URL, or an empty dict for a file-backed topic."""
    url = urlsplit(topic)
    if url.scheme != "kafka":
        return {}
    topic_name = url.path.strip("/")
    return {
        "kafka.bootstrap.servers": url.netloc,
        "subscribe": topic_name,
        "topic": topic_name,
        "startingOffsets": "earliest",
        **dict(parse_qsl(url.query)),
    }


def from_kafka_records(records: DataFrame) -> DataFrame:
    """Convert Kafka records to messages. ``msg_id`` is unique and increases with the offset."""
    return records.select(
        (shiftleft("offset", _PARTITION_BITS) + col("partition")).alias("msg_id"),
        col("timestamp").alias("received_at"),
        col("key").cast("string").alias("msg_key"),
        col("value").cast("string").alias("payload"),
    )


def to_kafka_records(messages: DataFrame) -> DataFrame:
    """Convert messages to Kafka records. Per-key ordering requires a single producer per key."""
    partition_key = coalesce("msg_key", col("msg_id").cast("string"))
    ordered = messages.repartition(partition_key).sortWithinPartitions(*ARRIVAL_ORDER)
    return ordered.select(col("msg_key").alias("key"), col("payload").alias("value"))
