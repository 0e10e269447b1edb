"""Speed layer: compute features, a score and a flag for each scorable message on arrival."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.models.scoring import with_stream_score
from tillwatch.models.store import load_model
from tillwatch.schemas import ARRIVAL_ORDER, STAGED_FIELDS, get_column_names
from tillwatch.sources import json_records
from tillwatch.sources import topic as topics
from tillwatch.sources.scratch import cached
from tillwatch.sources.staging import write_scores
from tillwatch.sources.tables import Table
from tillwatch.streaming.counts import (
    get_transactions_with_counts,
    with_destination_totals,
)
from tillwatch.streaming.runner import for_each_load


def scorer(
    spark: SparkSession,
    topic: str,
    models: str,
    model_no: int,
    checkpoint: str,
    *,
    staging: str | None = None,
    table: str | None = None,
    alerts: str | None = None,
    history: DataFrame | None = None,
) -> DataStreamWriter:
    """Score a topic's transactions with a stored model.

    Scores are written to JSON files under ``staging``, to ``table``, or both, and flagged records
    are published to the ``alerts`` topic. The counts are checkpointed but the model is not, so a
    restart can use a different model. On the first run, ``history`` can seed the counts.
    """
    n_outputs = sum(location is not None for location in (staging, table, alerts))
    if n_outputs == 0:
        raise ValueError("the scorer needs a staging area, a table or an alerts topic")
    model = load_model(spark, models, model_no)
    score_table = Table(spark, table) if table else None

    def score_batch(batch_df: DataFrame, load_id: str) -> None:
        scored_df = with_stream_score(
            get_transactions_with_counts(batch_df), model, model_no
        )
        records_df = scored_df.selectExpr(
            *ARRIVAL_ORDER, *get_column_names(STAGED_FIELDS)
        )
        with cached(records_df) if n_outputs > 1 else nullcontext():
            if staging:
                write_scores(records_df, staging, load_id, checkpoint)
            if score_table:
                score_table.append(records_df, load_id)
            if alerts:
                topics.publish(_to_alert_messages(records_df), alerts, load_id)

    transactions_df = topics.get_scorable_transactions(topics.read_stream(spark, topic))
    stream_df = with_destination_totals(transactions_df, checkpoint, history)
    return for_each_load(stream_df, checkpoint, score_batch)


def read_alerts(spark: SparkSession, alerts: str) -> DataFrame:
    """Read the scored records from an alerts topic."""
    records_df = json_records.parse_well_formed(
        topics.read(spark, alerts), "payload", STAGED_FIELDS
    )
    return records_df.selectExpr("msg_id", *get_column_names(STAGED_FIELDS))


def _to_alert_messages(records_df: DataFrame) -> DataFrame:
    flagged_df = records_df.filter("is_flagged = 1")
    encoded_df = flagged_df.withColumn("payload", json_records.encode(STAGED_FIELDS))
    return encoded_df.selectExpr(*ARRIVAL_ORDER, "namedest AS msg_key", "payload")
