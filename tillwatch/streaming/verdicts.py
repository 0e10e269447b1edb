"""Streaming jobs that maintain current labels and join verdicts to live transactions."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.clock import MICROSECOND
from tillwatch.operators.joins import drop_existing_keys
from tillwatch.operators.reshape import union_by_name
from tillwatch.plans.labels import latest_verdicts
from tillwatch.sources import topic as topics
from tillwatch.sources.tables import Table, UpsertTable
from tillwatch.streaming.runner import with_shared_shuffle, for_each_load

MAX_WAIT = timedelta(days=7)

_MESSAGE_COLUMNS = ("msg_id", "transaction_id", "event_timestamp")
_VERDICT_COLUMNS = ("verdict_id", "transaction_id", "isfraud", "decided_at")


def label_keeper(verdicts: DataFrame, output: str, checkpoint: str) -> DataStreamWriter:
    """Upsert each transaction's latest verdict into a label table, regardless of arrival order."""
    label_table = _open_label_table(verdicts.sparkSession, output)
    return for_each_load(verdicts, checkpoint, label_table.upsert, cache=False)


def read_labels(spark: SparkSession, output: str) -> DataFrame:
    """Read the current labels from the table written by ``label_keeper``."""
    return _open_label_table(spark, output).read()


def verdict_joiner(
    messages: DataFrame,
    verdicts: DataFrame,
    output: str,
    checkpoint: str,
    max_wait: timedelta = MAX_WAIT,
) -> DataStreamWriter:
    """Join scorable messages to verdicts decided within ``max_wait`` after their event time.

    This stream-stream inner join has no watermark because messages can be arbitrarily late. Both
    sides therefore stay in the state store, where each micro-batch looks up only its own join keys.
    """
    message_table, match_table = _open_join_tables(messages.sparkSession, output)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        match_table.append(batch_df.filter("verdict_id IS NOT NULL"), load_id)
        message_table.append(
            batch_df.filter("verdict_id IS NULL").select(*_MESSAGE_COLUMNS), load_id
        )

    scorable_df = with_shared_shuffle(
        topics.get_scorable_transactions(messages).select(*_MESSAGE_COLUMNS)
    )
    valid_verdicts_df = verdicts.filter("transaction_id IS NOT NULL").select(
        *_VERDICT_COLUMNS
    )
    delay_expr = "unix_micros(decided_at) - unix_micros(event_timestamp)"
    joined_df = scorable_df.join(
        valid_verdicts_df.dropDuplicates(["verdict_id"]), "transaction_id"
    )
    matched_df = joined_df.filter(
        f"{delay_expr} BETWEEN 0 AND {max_wait // MICROSECOND}"
    )
    return for_each_load(
        union_by_name([matched_df, scorable_df]), checkpoint, write_batch, mode="append"
    )


def read_joined(spark: SparkSession, output: str) -> DataFrame:
    """Read the matches from ``verdict_joiner``, plus unmatched messages with null verdicts."""
    message_table, match_table = _open_join_tables(spark, output)
    unmatched_df = drop_existing_keys(
        message_table.read(), match_table.read(), "msg_id"
    )
    return union_by_name([match_table.read(), unmatched_df]).select(
        "msg_id",
        "verdict_id",
        "transaction_id",
        "event_timestamp",
        "isfraud",
        "decided_at",
    )


def _open_label_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(spark, output, latest_verdicts)


def _open_join_tables(spark: SparkSession, output: str) -> list[Table]:
    return [Table(spark, f"{output}/{name}") for name in ("messages", "matches")]
