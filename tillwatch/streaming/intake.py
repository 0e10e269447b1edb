"""Clean the raw topic: dead-letter malformed messages and deduplicate redeliveries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.sql import aliased_columns, parse_expressions
from tillwatch.operators.reshape import first_per_key, union_by_name
from tillwatch.schemas import ARRIVAL_ORDER, MESSAGE_FIELDS, get_column_names
from tillwatch.sources import json_records
from tillwatch.sources import topic as topics
from tillwatch.sources.tables import Table
from tillwatch.streaming.runner import with_shared_shuffle, for_each_load


def validator(
    spark: SparkSession, topic: str, output: str, dead_letters: str, checkpoint: str
) -> DataStreamWriter:
    """Write well-formed messages as typed rows; dead-letter the rest as is, with a ``reason``."""
    output_table = Table(spark, output)
    dead_letter_table = Table(spark, dead_letters)

    def route_batch(batch: DataFrame, load_id: str) -> None:
        valid = batch.filter("well_formed").selectExpr(
            *ARRIVAL_ORDER, *get_column_names(MESSAGE_FIELDS)
        )
        output_table.append(valid, load_id)
        malformed = batch.filter("NOT well_formed").select(
            "msg_id", "msg_key", "received_at", "payload"
        )
        dead_letter_table.append(
            json_records.with_rejection_reason(malformed, "payload", MESSAGE_FIELDS),
            load_id,
        )

    parsed = json_records.parse_records(
        topics.read_stream(spark, topic), "payload", MESSAGE_FIELDS
    )
    pruned = parsed.withColumns(
        parse_expressions(payload="if(well_formed, NULL, payload)")
    )
    return for_each_load(pruned, checkpoint, route_batch)


def deduplicator(
    spark: SparkSession, topic: str, output: str, checkpoint: str
) -> DataStreamWriter:
    """Write the first well-formed message per transaction id, however late duplicates arrive.

    ``dropDuplicates`` would keep an arbitrary duplicate within a micro-batch. Instead, the state
    counts deliveries per id: an id is new if all of its deliveries are in the current batch.
    """
    table = Table(spark, output)

    def append_new_transactions(batch: DataFrame, load_id: str) -> None:
        # Message rows have a null delivery count, so they sort before their id's count row.
        order_by = ["deliveries", *ARRIVAL_ORDER]
        is_new = "max(deliveries) = count(msg_id)"
        first_messages = first_per_key(
            batch, ["transaction_id"], order_by, is_new=is_new
        )
        table.append(
            first_messages.filter("is_new").drop("is_new", "deliveries"), load_id
        )

    transactions = with_shared_shuffle(
        topics.transactions(topics.read_stream(spark, topic))
    )
    delivery_counts = transactions.groupBy("transaction_id").agg(
        *aliased_columns(deliveries="count(*)")
    )
    return for_each_load(
        union_by_name([transactions, delivery_counts]),
        checkpoint,
        append_new_transactions,
    )
