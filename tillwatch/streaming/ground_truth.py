"""Maintain the ground truth: the ledger plus live transactions with their latest known labels."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.sql import comma_separated, aliased_columns
from tillwatch.operators.reshape import union_by_name
from tillwatch.schemas import (
    ARRIVAL_ORDER,
    TRANSACTION_FIELDS,
    VERDICT_ORDER,
    get_column_names,
)
from tillwatch.sources import topic as topics
from tillwatch.sources.catalog import parquet_table_ref, publish_view, read_table
from tillwatch.sources.datasets import VERDICTS
from tillwatch.sources.tables import Table, UpsertTable
from tillwatch.streaming.runner import for_each_load

GROUND_TRUTH_VIEW = "tillwatch.ground_truth"

_TRANSACTION_COLUMNS = get_column_names(TRANSACTION_FIELDS)
_MERGE_AGGREGATIONS = {"message": "min(message)", "verdict": "max(verdict)"}


def ground_truth_keeper(
    spark: SparkSession,
    ledger: str,
    topic: str,
    verdicts: str,
    output: str,
    checkpoint: str,
    table: str = GROUND_TRUTH_VIEW,
) -> DataStreamWriter:
    """Maintain a catalog view of the ledger and all live transactions, with their latest labels.

    The ledger is copied once. Each load upserts the first message and the latest verdict by
    transaction id. A verdict is excluded from the view until its message arrives. The merge is
    idempotent and order-independent, so reprocessing after a crash or a lost checkpoint is safe.

    ``table`` is a merge-on-read view, so loads never rewrite the historical data.
    """
    history_path = f"{output}/history"
    live_path = f"{output}/live"
    history_table = Table(spark, history_path)
    if not history_table.exists:
        history_table.append(read_table(spark, ledger))

    message_stream = topics.transactions(topics.read_stream(spark, topic))
    verdict_stream = VERDICTS.stream_at(spark, verdicts).filter(
        "transaction_id IS NOT NULL"
    )
    message = aliased_columns(
        message=f"struct({comma_separated([*ARRIVAL_ORDER, *_TRANSACTION_COLUMNS])})"
    )
    verdict = aliased_columns(
        verdict=f"struct({comma_separated(VERDICT_ORDER)}, isfraud)"
    )
    changes = union_by_name(
        [
            message_stream.select("transaction_id", *message),
            verdict_stream.select("transaction_id", *verdict),
        ]
    )

    live_table = UpsertTable(spark, live_path, _merge_by_transaction)
    if not live_table.stored.exists:
        live_table.stored.replace(spark.range(0).to(changes.schema.toNullable()))
    query = _build_view_query(
        parquet_table_ref(spark, history_path), parquet_table_ref(spark, live_path)
    )
    publish_view(spark, query, table, output)
    return for_each_load(changes, checkpoint, live_table.upsert, cache=False)


def _merge_by_transaction(news: DataFrame) -> DataFrame:
    return news.groupBy("transaction_id").agg(*aliased_columns(**_MERGE_AGGREGATIONS))


def _build_view_query(history_ref: str, live_ref: str) -> str:
    return f"""
        SELECT 'history' AS source, row_id AS source_id, string(NULL) AS transaction_id,
            {comma_separated(_TRANSACTION_COLUMNS)}, isfraud, timestamp(NULL) AS decided_at
        FROM {history_ref}
        UNION ALL
        SELECT 'live', message.msg_id, transaction_id,
            {comma_separated(f"message.{name}" for name in _TRANSACTION_COLUMNS)}, verdict.isfraud, verdict.decided_at
        FROM (
            SELECT transaction_id, {comma_separated(f"{expr} AS {name}" for name, expr in _MERGE_AGGREGATIONS.items())}
            FROM {live_ref} GROUP BY transaction_id)
        WHERE message IS NOT NULL"""
