"""Queries that run the streaming jobs on the archived topic and return their output."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.jobs import serving
from tillwatch.jobs.destination_counts import compute_ledger_counts
from tillwatch.jobs.rehearsal import soak
from tillwatch.plans import monitoring
from tillwatch.schemas import ARRIVAL_ORDER
from tillwatch.sources.datasets import (
    IN_SERVICE,
    LEDGER,
    MESSAGES,
    MODELS,
    SPEED_SCORES,
    SUCCESSOR,
    VERDICTS,
)
from tillwatch.sources.scratch import (
    SCRATCH_DATABASE,
    scratch_location,
    get_scratch_locations,
)
from tillwatch.sources.staging import read_scores
from tillwatch.sources.tables import Table
from tillwatch.streaming import counts, intake, monitors, recency, verdicts
from tillwatch.streaming.ground_truth import ground_truth_keeper
from tillwatch.streaming.memory import estimate_shard_count
from tillwatch.streaming.playback import (
    ArchiveReplayer,
    replay_archive,
    get_replay_session,
)
from tillwatch.streaming.runner import run_available_now
from tillwatch.streaming.scorer import read_alerts, scorer

MODEL_CHANGEOVER = "2024-02-04T00:00:00Z"


def score_message_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the whole topic in the speed layer and read the results from its staging files."""
    models_path = MODELS.location(data_dir)
    staging_path = scratch_location(spark, "staging")
    _run_on_archived_topic(
        spark,
        data_dir,
        scorer,
        models=models_path,
        model_no=IN_SERVICE,
        staging=staging_path,
    )
    return read_scores(spark, staging_path).drop("scored_at", "model_version")


def restart_scorer_with_new_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the topic, restarting the scorer with the successor model at ``MODEL_CHANGEOVER``."""
    messages_df = MESSAGES.read(spark, data_dir)
    models_path = MODELS.location(data_dir)
    scores_path, checkpoint = get_scratch_locations(spark, "scores", "checkpoint")
    job = partial(scorer, models=models_path, checkpoint=checkpoint, table=scores_path)
    replayer = ArchiveReplayer(messages_df, ARRIVAL_ORDER)
    before_changeover = f"received_at < TIMESTAMP '{MODEL_CHANGEOVER}'"
    for model_no, predicate in (
        (IN_SERVICE, before_changeover),
        (SUCCESSOR, f"NOT {before_changeover}"),
    ):
        replayer.play(partial(job, model_no=model_no), where=predicate)
    scores_df = Table(spark, scores_path).read()
    return scores_df.selectExpr(
        "msg_id",
        "transaction_id",
        "namedest",
        "dest_txn_count_so_far",
        "int(model_version) AS model_no",
        "fraud_probability",
        "is_flagged",
    )


def stream_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alerts published by a scorer that also writes every score to a table."""
    scores_path, alerts_path = get_scratch_locations(spark, "scores", "alerts")
    model_kwargs = {"models": MODELS.location(data_dir), "model_no": IN_SERVICE}
    _run_on_archived_topic(
        spark, data_dir, scorer, **model_kwargs, table=scores_path, alerts=alerts_path
    )
    transaction_columns = [
        "msg_id",
        "transaction_id",
        "step",
        "nameorig",
        "namedest",
        "amount",
    ]
    score_columns = ["dest_txn_count_so_far", "fraud_probability"]
    return read_alerts(spark, alerts_path).select(*transaction_columns, *score_columns)


def stream_counts_from_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running destination counts initialized from the ledger's counts instead of zero."""
    history_df = compute_ledger_counts(LEDGER.read(spark, data_dir))
    output_path = scratch_location(spark, "counts")
    _run_on_archived_topic(
        spark,
        data_dir,
        counts.destination_counter,
        output=output_path,
        history=history_df,
    )
    count_columns = ["history_count", "stream_count", "dest_txn_count_so_far"]
    return (
        Table(spark, output_path)
        .read()
        .select("msg_id", "transaction_id", "namedest", *count_columns)
    )


def stream_batch_count_parity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare streaming destination counts with a batch recomputation over the same messages."""
    output_path = scratch_location(spark, "counts")
    _run_on_archived_topic(
        spark, data_dir, counts.destination_counter, output=output_path
    )
    return counts.compare_stream_and_batch_counts(Table(spark, output_path).read())


def stream_counts_with_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return running destination counts, expiring state for accounts idle for more than a day."""
    output_path = scratch_location(spark, "counts")
    n_shards = estimate_shard_count(MESSAGES.read(spark, data_dir).count())
    _run_on_archived_topic(
        spark,
        data_dir,
        recency.expiring_counter,
        output=output_path,
        state_shards=n_shards,
    )
    return Table(spark, output_path).read().drop("received_at")


def stream_origin_velocity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return sender velocity per message: past-hour activity and time since the last message."""
    output_path = scratch_location(spark, "velocity")
    n_shards = estimate_shard_count(MESSAGES.read(spark, data_dir).count())
    _run_on_archived_topic(
        spark,
        data_dir,
        recency.velocity_tracker,
        output=output_path,
        state_shards=n_shards,
    )
    return Table(spark, output_path).read()


def message_schema_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the topic against the message schema and report the results per field."""
    return monitoring.message_schema_report(MESSAGES.read(spark, data_dir))


def stream_dead_letters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dead-letter messages with their rejection reasons."""
    output_path, dead_letter_path = get_scratch_locations(
        spark, "transactions", "dead-letters"
    )
    _run_on_archived_topic(
        spark,
        data_dir,
        intake.validator,
        output=output_path,
        dead_letters=dead_letter_path,
    )
    return Table(spark, dead_letter_path).read()


def stream_dedupe_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the topic into typed transactions and deduplicate redelivered messages."""
    output_path = scratch_location(spark, "transactions")
    _run_on_archived_topic(spark, data_dir, intake.deduplicator, output=output_path)
    deduped_df = Table(spark, output_path).read()
    return deduped_df.select(
        "transaction_id", *deduped_df.drop("transaction_id", "received_at").columns
    )


def stream_message_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the topic's message rate and malformed message count for each minute."""
    output_path = scratch_location(spark, "minutes")
    _run_on_archived_topic(
        spark, data_dir, monitors.message_rate_monitor, output=output_path
    )
    return monitors.read_windows(spark, output_path)


def stream_hourly_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate counts and amounts of on-time messages by event-time hour and transaction type."""
    output_path, off_time_path = get_scratch_locations(spark, "hours", "off-time")
    _run_on_archived_topic(
        spark,
        data_dir,
        monitors.hourly_volume_monitor,
        output=output_path,
        off_time=off_time_path,
    )
    return monitors.read_windows(spark, output_path)


def stream_off_time_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the late or future-dated messages excluded from the hourly volume."""
    output_path, off_time_path = get_scratch_locations(spark, "hours", "off-time")
    _run_on_archived_topic(
        spark,
        data_dir,
        monitors.hourly_volume_monitor,
        output=output_path,
        off_time=off_time_path,
    )
    return Table(spark, off_time_path).read()


def stream_sliding_dest_volume(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the transaction volume per destination over sliding one-hour windows."""
    output_path = scratch_location(spark, "windows")
    _run_on_archived_topic(
        spark, data_dir, monitors.destination_volume_monitor, output=output_path
    )
    return monitors.read_windows(spark, output_path)


def stream_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate p50 and p99 scoring latency per hour, updated as scores arrive."""
    output_path, checkpoint = get_scratch_locations(spark, "hours", "checkpoint")
    session = get_replay_session(SPEED_SCORES.read(spark, data_dir))
    run_available_now(
        monitors.latency_monitor(
            SPEED_SCORES.stream(session, data_dir), output_path, checkpoint
        )
    )
    return monitors.read_windows(spark, output_path)


def stream_join_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join live transactions to the verdicts decided within seven days of their event time."""
    output_path, checkpoint = get_scratch_locations(spark, "joined", "checkpoint")
    session = get_replay_session(MESSAGES.read(spark, data_dir))
    input_streams = MESSAGES.stream(session, data_dir), VERDICTS.stream(
        session, data_dir
    )
    run_available_now(verdicts.verdict_joiner(*input_streams, output_path, checkpoint))
    return verdicts.read_joined(spark, output_path)


def maintain_ground_truth_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the catalog table of ledger rows and live transactions with their latest verdicts."""
    source_paths = (
        dataset.location(data_dir) for dataset in (LEDGER, MESSAGES, VERDICTS)
    )
    scratch_paths = get_scratch_locations(spark, "ground-truth", "checkpoint")
    table_name = f"{SCRATCH_DATABASE}.ground_truth"
    run_available_now(
        ground_truth_keeper(spark, *source_paths, *scratch_paths, table_name)
    )
    return spark.table(table_name)


def train_and_serve_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train and store a model, score the topic with it, and join the scores to later verdicts."""
    models_path, output_path, checkpoint = get_scratch_locations(
        spark, "models", "scores", "checkpoint"
    )
    model_no, model = serving.load_or_fit_model(
        spark, LEDGER.location(data_dir), models_path, checkpoint
    )
    job = partial(
        scorer,
        models=models_path,
        model_no=model_no,
        checkpoint=checkpoint,
        table=output_path,
    )
    replay_archive(spark, MESSAGES, MESSAGES.location(data_dir), ARRIVAL_ORDER, job)
    evaluation_df = serving.build_serving_evaluation(
        spark, output_path, VERDICTS.location(data_dir), model
    )
    feature_columns = ["amount", "amount_to_balance_ratio", "dest_txn_count_so_far"]
    score_columns = ["offline_probability", "fraud_probability", "is_flagged"]
    return evaluation_df.select(
        "msg_id", "transaction_id", *feature_columns, *score_columns, "isfraud"
    )


def live_soak_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replay the ledger over 15 minutes and return throughput, backlog and latency per minute."""
    ledger_path = LEDGER.location(data_dir)
    models_path = MODELS.location(data_dir)
    return soak(
        spark, ledger_path, models_path, scratch_location(spark, "soak"), IN_SERVICE
    )


def _run_on_archived_topic(
    spark: SparkSession,
    data_dir: str,
    job: Callable[..., DataStreamWriter],
    **arguments,
) -> None:
    """Run a job on the archived topic in arrival order, using a new checkpoint."""
    configured_job = partial(
        job, checkpoint=scratch_location(spark, "checkpoint"), **arguments
    )
    replay_archive(
        spark, MESSAGES, MESSAGES.location(data_dir), ARRIVAL_ORDER, configured_job
    )
