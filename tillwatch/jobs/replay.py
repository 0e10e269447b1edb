"""Replay ledger rows to the transaction topic as live events."""

import logging
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, current_timestamp, expr

from tillwatch.functions.sql import all_not_null
from tillwatch.operators.windows import count_earlier_rows
from tillwatch.schemas import MESSAGE_FIELDS, TRANSACTION_FIELDS
from tillwatch.sources import json_records
from tillwatch.sources import topic as topics
from tillwatch.sources.catalog import read_table

# The first step of the batch layer's usual holdout; replaying from here makes the layers overlap.
HOLDOUT_START_STEP = 355

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class ReplayReport:
    sent: int
    unsendable: int


def replay_ledger(
    spark: SparkSession,
    ledger: str,
    topic: str,
    start_step: int | None = None,
    limit: int | None = None,
) -> ReplayReport:
    """Replay the ledger from ``start_step``, optionally stopping after ``limit`` messages."""
    ledger_df = read_table(spark, ledger)
    if start_step is not None:
        ledger_df = ledger_df.filter(col("step") >= start_step)
    return send_rows(ledger_df, topic, limit)


def send_rows(df: DataFrame, topic: str, limit: int | None = None) -> ReplayReport:
    """Publish each row with no null amounts as an unlabelled message keyed by destination.

    ``row_id`` is used as the ``msg_id``, so arrival order matches ledger order.
    """
    is_sendable = all_not_null(
        *(f.column for f in TRANSACTION_FIELDS if f.type == "double")
    )
    counts_df = df.selectExpr(
        f"count_if({is_sendable})", f"count_if(NOT {is_sendable})"
    )
    n_sendable, n_unsendable = counts_df.first()
    df = df.filter(is_sendable)
    if limit is not None and limit < n_sendable:
        df = count_earlier_rows(df, [], ["row_id"], "place").filter(f"place < {limit}")
        n_sendable = limit
    if not topics.get_kafka_options(topic):
        # File-backed topics sort their messages. Range-partition first to avoid shuffling JSON.
        df = df.repartitionByRange("row_id")

    delivery_id = uuid.uuid4().hex
    messages_df = (
        df.withColumn("transaction_id", expr(_delivery_uuid_expr(delivery_id)))
        .withColumn("event_timestamp", current_timestamp())
        .withColumn("payload", json_records.encode(MESSAGE_FIELDS))
        .selectExpr(
            "row_id AS msg_id",
            "event_timestamp AS received_at",
            "nullif(namedest, '') AS msg_key",
            "payload",
        )
    )
    topics.publish(messages_df, topic, delivery_id)
    report = ReplayReport(sent=n_sendable, unsendable=n_unsendable)
    log.info("replayed to %s: %s", topic, report)
    return report


def _delivery_uuid_expr(delivery_id: str) -> str:
    """Return SQL for a name-based UUID that differs per delivery but is stable on task retry."""
    digest = f"md5(concat('{delivery_id}', string(row_id)))"
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return f"regexp_replace({digest}, '{pattern}', '$1-$2-3$3-8$4-$5')"
