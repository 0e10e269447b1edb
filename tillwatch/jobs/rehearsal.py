"""Run the pipeline end to end on a ledger, as a single pass or a live soak test."""

import time
from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.clock import MILLISECOND, SECOND, elapsed
from tillwatch.functions.features import IS_SCORED_TYPE
from tillwatch.functions.sql import (
    all_not_null,
    literal,
    aliased_columns,
    parse_expressions,
)
from tillwatch.jobs.landing import land
from tillwatch.jobs.reconcile import reconcile
from tillwatch.jobs.replay import HOLDOUT_START_STEP, send_rows
from tillwatch.models.scoring import with_batch_score
from tillwatch.models.store import load_model
from tillwatch.operators.reshape import union_by_name
from tillwatch.operators.skew import GroupSpec
from tillwatch.operators.statistics import quantiles
from tillwatch.operators.windows import with_running_aggregates
from tillwatch.plans.features import build_holdout_features
from tillwatch.plans.monitoring import LATENCY_LEVELS
from tillwatch.plans.splits import time_split
from tillwatch.schemas import ARRIVAL_ORDER, TRANSACTION_FIELDS, get_column_names
from tillwatch.sources import topic as topics
from tillwatch.sources.catalog import publish_table, read_table
from tillwatch.sources.datasets import MESSAGES
from tillwatch.sources.folders import Folder
from tillwatch.sources.scratch import SCRATCH_DATABASE, materialize
from tillwatch.sources.tables import Table
from tillwatch.streaming.landing import lander
from tillwatch.streaming.playback import (
    replay_archive,
    get_replay_session,
    write_range_partitions,
)
from tillwatch.streaming.runner import start_with_interval
from tillwatch.streaming.scorer import read_alerts, scorer

REHEARSAL_TABLE = f"{SCRATCH_DATABASE}.rehearsal_scores"
SOAK_DURATION = timedelta(minutes=15)
SOAK_WAVES = 450
SOAK_PERIOD = timedelta(minutes=1)

_SOAK_TRIGGER = "200 milliseconds"


def rehearse(
    spark: SparkSession,
    ledger: str,
    models: str,
    workspace: str,
    speed_model_no: int,
    batch_model_no: int,
    start_step: int = HOLDOUT_START_STEP,
) -> DataFrame:
    """Run the ledger's most recent rows through the speed and batch layers, then reconcile them.

    Only complete transactions of the scored types are included, so both layers see the same rows.
    ``workspace`` must be empty.
    """
    work_dir = _require_empty_workspace(spark, workspace)
    topic, staging, speed_table = map(work_dir.path, ("topic", "staging", "speed"))
    is_complete = all_not_null(*get_column_names(TRANSACTION_FIELDS))
    scorable_df = read_table(spark, ledger).filter(IS_SCORED_TYPE).filter(is_complete)
    split = time_split(scorable_df)
    # Materialize the recent rows once, because both layers scan them several times.
    recent_df = materialize(scorable_df.filter(f"step >= {start_step} OR {split.test}"))

    send_rows(recent_df.filter(f"step >= {start_step}"), topic)
    locations = {
        "models": models,
        "checkpoint": work_dir.path("checkpoint"),
        "staging": staging,
    }
    speed_layer = partial(scorer, model_no=speed_model_no, **locations)
    replay_archive(spark, MESSAGES, topic, ARRIVAL_ORDER, speed_layer)
    land(spark, staging, speed_table)

    holdout_df = build_holdout_features(
        recent_df.filter(split.test), earlier=scorable_df.filter(split.train)
    )
    batch_scores_df = with_batch_score(
        holdout_df, load_model(spark, models, batch_model_no)
    )
    publish_table(batch_scores_df, REHEARSAL_TABLE, work_dir.path("warehouse"))
    return reconcile(spark, speed_table, REHEARSAL_TABLE)


def soak(
    spark: SparkSession,
    ledger: str,
    models: str,
    workspace: str,
    model_no: int,
    duration: timedelta = SOAK_DURATION,
    waves: int = SOAK_WAVES,
    period: timedelta = SOAK_PERIOD,
) -> DataFrame:
    """Soak test live scoring, alerting and landing by sending the entire ledger in waves.

    Waves are spread evenly over ``duration`` without backpressure, so a backlog builds up if the
    streams fall behind. Returns one row per ``period`` of send time. Latency is measured from
    message send to score commit. ``workspace`` must be empty.
    """
    work_dir = _require_empty_workspace(spark, workspace)
    topic, staging, alerts, speed_table = map(
        work_dir.path, ("topic", "staging", "alerts", "speed")
    )
    ledger_df = read_table(spark, ledger)
    partitions = write_range_partitions(
        ledger_df, ["row_id"], waves, work_dir.path("waves")
    )

    for source in (topic, staging):
        Folder(spark, source).create()
    replay_session = get_replay_session(ledger_df)
    outputs = {"staging": staging, "table": work_dir.path("scores"), "alerts": alerts}
    jobs = [
        scorer(
            replay_session, topic, models, model_no, work_dir.path("scorer"), **outputs
        ),
        lander(replay_session, staging, speed_table, work_dir.path("lander")),
    ]
    queries = [start_with_interval(job, _SOAK_TRIGGER) for job in jobs]
    try:
        start_time = time.monotonic()
        for n_sent, range_no in enumerate(partitions, start=1):
            wave_df = spark.read.schema(ledger_df.schema).parquet(
                work_dir.path(f"waves/range_no={range_no}")
            )
            send_rows(wave_df, topic)
            next_send_time = start_time + duration.total_seconds() * n_sent / len(
                partitions
            )
            time.sleep(max(0.0, next_send_time - time.monotonic()))
            if not all(query.isActive for query in queries):
                break
        for query in queries:
            query.processAllAvailable()
    finally:
        for query in queries:
            query.stop()
    commits_df = (
        Table(spark, outputs["table"]).history().select("version_no", "committed_at")
    )
    scored_df = spark.read.parquet(outputs["table"]).join(commits_df, "version_no")
    sent_df = topics.read(spark, topic)
    landed_df = Table(spark, speed_table).read()
    return build_soak_report(
        sent_df, scored_df, landed_df, read_alerts(spark, alerts), period
    )


def build_soak_report(
    messages: DataFrame,
    scored_df: DataFrame,
    landed_df: DataFrame,
    alerts: DataFrame,
    period: timedelta,
) -> DataFrame:
    """Report counts, throughput, backlog and latency per ``period`` since the first message.

    ``scored_df`` must include each transaction's ``committed_at``. ``backlog`` is the peak number
    of transactions from earlier waves still uncommitted when a wave in the period was sent.
    """
    start_micros = messages.selectExpr("min(unix_micros(received_at))").first()[0]
    start_expr = f"timestamp_micros(bigint({literal(start_micros)}))"
    period_no = parse_expressions(
        period_no=f"floor({elapsed(start_expr, 'sent_at', period)})"
    )

    def count_by_time(df: DataFrame, timestamp_col: str, count_col: str) -> DataFrame:
        return df.groupBy(timestamp_col).count().toDF("sent_at", count_col)

    scored_df = scored_df.selectExpr("event_timestamp AS sent_at", "committed_at")
    # Pre-aggregate to one row per wave and per micro-batch, regardless of transaction volume.
    backlog_df = with_running_aggregates(
        union_by_name(
            [
                count_by_time(scored_df, "sent_at", "n_due"),
                count_by_time(scored_df, "committed_at", "n_done"),
            ]
        ),
        GroupSpec([], ["sent_at", "n_due"]),
        sums={"backlog": "coalesce(n_due, -n_done)"},
    )
    wave_metric_dfs = [
        count_by_time(messages, "received_at", "n_sent"),
        count_by_time(
            topics.get_scorable_transactions(messages), "event_timestamp", "n_scorable"
        ),
        count_by_time(landed_df, "event_timestamp", "n_landed"),
        count_by_time(alerts, "event_timestamp", "n_alerts"),
        backlog_df.filter("n_due IS NOT NULL"),
        scored_df.groupBy("sent_at").agg(
            *aliased_columns(finished_at="max(committed_at)")
        ),
    ]
    latency_ms = elapsed("sent_at", "committed_at", MILLISECOND)
    latency_df = quantiles(
        scored_df.withColumns(period_no), ["period_no"], latency_ms, LATENCY_LEVELS
    )
    count_cols = ["n_sent", "n_scorable", "n_landed", "n_alerts"]
    elapsed_seconds = elapsed("min(sent_at)", "max(finished_at)", SECOND)
    aggregations = aliased_columns(
        first_sent_at="min(sent_at)",
        n_waves="count(n_sent)",
        **{name: f"coalesce(sum({name}), 0)" for name in count_cols},
        backlog="coalesce(max(backlog), 0)",
        messages_per_second=f"try_divide(sum(n_sent), {elapsed_seconds})",
        **{name: f"max({name})" for name in LATENCY_LEVELS},
    )
    metric_dfs = [union_by_name(wave_metric_dfs).withColumns(period_no), latency_df]
    return union_by_name(metric_dfs).groupBy("period_no").agg(*aggregations)


def _require_empty_workspace(spark: SparkSession, workspace: str) -> Folder:
    work_dir = Folder(spark, workspace)
    if work_dir.names("*"):
        raise FileExistsError(
            f"{workspace} is in use; give each run a workspace of its own"
        )
    return work_dir
