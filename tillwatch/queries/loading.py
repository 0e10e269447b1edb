"""Queries that run topic and table load jobs in scratch storage and read back the output."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.sql import aliased_columns
from tillwatch.jobs import landing
from tillwatch.jobs.destination_counts import refresh_counts
from tillwatch.jobs.ingest import build_ledger, ingest_files
from tillwatch.jobs.replay import HOLDOUT_START_STEP, replay_ledger
from tillwatch.schemas import MESSAGE_FIELDS, get_column_names
from tillwatch.sources import json_records
from tillwatch.sources import topic as topics
from tillwatch.sources.datasets import (
    CSV_LINES,
    LEDGER,
    MESSAGES,
    SPEED_SCORES,
    STAGED_LINES,
    VERDICTS,
)
from tillwatch.sources.scratch import scratch_location, get_scratch_locations
from tillwatch.sources.staging import build_folder_report
from tillwatch.sources.tables import Table
from tillwatch.streaming.landing import lander
from tillwatch.streaming.playback import replay_archive
from tillwatch.streaming.runner import run_available_now
from tillwatch.streaming.verdicts import label_keeper, read_labels


def ingest_history_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the source CSV files and return the valid lines as typed transactions."""
    table, _ = _ingest(spark, data_dir)
    return Table(spark, table).read().drop("line_no")


def quarantined_history_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the CSV lines that failed to parse, with their quarantine reasons."""
    _, quarantine = _ingest(spark, data_dir)
    return Table(spark, quarantine).read()


def ledger_from_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a ledger for downstream jobs from the source CSV files."""
    (table, _), ledger = _ingest(spark, data_dir), scratch_location(spark, "ledger")
    build_ledger(spark, table, ledger)
    return Table(spark, ledger).read()


def replay_history_to_topic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ledger's holdout period to a topic as unlabelled JSON and parse the messages."""
    topic = scratch_location(spark, "topic")
    replay_ledger(spark, LEDGER.location(data_dir), topic, HOLDOUT_START_STEP)
    decoded = json_records.parse_records(
        topics.read(spark, topic), "payload", MESSAGE_FIELDS
    )
    return decoded.selectExpr(
        "msg_id AS row_id", "msg_key", *get_column_names(MESSAGE_FIELDS)
    )


def staging_folder_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the lines the landing job accepts and skips in each hourly staging folder."""
    return build_folder_report(STAGED_LINES.read(spark, data_dir))


def land_staged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the speed table after an insert-only merge of the staged transactions."""
    table = _copy_speed_table(spark, data_dir)
    landing.land(spark, STAGED_LINES.location(data_dir), table)
    return Table(spark, table).read()


def landing_schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize old and new speed table rows by ``model_version``, added by schema evolution."""
    aggregations = aliased_columns(
        n_rows="count(*)",
        n_flagged="sum(is_flagged)",
        mean_probability="avg(fraud_probability)",
        first_step="min(step)",
        last_step="max(step)",
    )
    return (
        land_staged_scores(spark, data_dir).groupBy("model_version").agg(*aggregations)
    )


def landing_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the staged scores one day at a time and return the speed table's version history."""
    table = _copy_speed_table(spark, data_dir)
    landing.land_by_day(spark, STAGED_LINES.location(data_dir), table)
    return landing.load_history(spark, table).selectExpr(
        "version_no",
        "if(version_no > 0, regexp_replace(load_id, '/[0-9]+$', ''), NULL) AS load_day",
        "records_read",
        "rows_written AS rows_inserted",
        "records_read - rows_written AS rows_skipped",
        "total_rows",
    )


def stream_land_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stream the staging folders into a new speed table."""
    table, checkpoint = get_scratch_locations(spark, "speed", "checkpoint")
    job = partial(lander, table=table, checkpoint=checkpoint)
    replay_archive(
        spark, STAGED_LINES, STAGED_LINES.location(data_dir), ["folder"], job
    )
    return Table(spark, table).read()


def dedupe_speed_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the speed table by transaction ID."""
    table = scratch_location(spark, "speed")
    landing.repair(spark, SPEED_SCORES.location(data_dir), table)
    score_columns = [
        "txn_key",
        "dest_txn_count_so_far",
        "fraud_probability",
        "is_flagged",
    ]
    return Table(spark, table).read().select("transaction_id", *score_columns, "copies")


def upsert_latest_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the verdict stream into the labels table and return the current labels."""
    labels_table, checkpoint = get_scratch_locations(spark, "labels", "checkpoint")
    run_available_now(
        label_keeper(VERDICTS.stream(spark, data_dir), labels_table, checkpoint)
    )
    current_labels = read_labels(spark, labels_table)
    return current_labels.select(
        "transaction_id", "verdict_id", "isfraud", "decided_at"
    )


def upsert_destination_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count ledger transactions per destination, then merge in each day's message counts."""
    location = scratch_location(spark, "counts")
    return refresh_counts(
        spark, LEDGER.location(data_dir), MESSAGES.location(data_dir), location
    )


def _ingest(spark: SparkSession, data_dir: str) -> tuple[str, str]:
    table, quarantine = get_scratch_locations(spark, "history", "quarantine")
    ingest_files(spark, CSV_LINES.location(data_dir), table, quarantine)
    return table, quarantine


def _copy_speed_table(spark: SparkSession, data_dir: str) -> str:
    table = scratch_location(spark, "speed")
    landing.import_scores(spark, SPEED_SCORES.location(data_dir), table)
    return table
