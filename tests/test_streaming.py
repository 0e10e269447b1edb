"""Tests for streaming jobs across stops, restarts and crashes. All messages are synthetic."""

import re
from datetime import timedelta
from pathlib import Path

import pytest

from tests.helpers import (
    START,
    create_df,
    create_ledger_df,
    message,
    collect_records,
    create_topic_df,
    values,
)
from tillwatch import schemas, settings
from tillwatch.functions.clock import DAY, HOUR, MICROSECOND
from tillwatch.queries import streams
from tillwatch.sources import staging
from tillwatch.sources import topic as topics
from tillwatch.sources.catalog import read_table
from tillwatch.sources.datasets import VERDICTS
from tillwatch.sources.tables import Table
from tillwatch.streaming import counts, intake, monitors, recency, verdicts
from tillwatch.streaming.ground_truth import ground_truth_keeper
from tillwatch.streaming.playback import get_replay_session
from tillwatch.streaming.runner import run_available_now
from tillwatch.streaming.scorer import read_alerts, scorer

ACCOUNT_DRAIN_FIELDS = {"amount": 900_000.0, "oldbalanceOrg": 900_000.0}


@pytest.fixture(autouse=True)
def few_state_partitions(configure):
    configure({"spark.sql.shuffle.partitions": 2})


@pytest.fixture
def send(spark, at):
    def publish(*messages):
        topics.publish(
            create_topic_df(spark, messages),
            at("topic"),
            f"from-{messages[0]['msg_id']}",
        )

    return publish


@pytest.fixture
def decide(spark, at):
    def append_verdicts(*rows):
        create_df(spark, schemas.VERDICTS, rows).write.mode("append").parquet(
            at("verdicts")
        )

    return append_verdicts


@pytest.fixture
def crash_and_retry(crash_on_commit):
    """Return a helper that crashes a job while it commits to a location, then reruns it."""

    def run(job, location):
        crash_on_commit(location)
        with pytest.raises(Exception, match="made-up crash"):
            run_available_now(job())
        run_available_now(job())

    return run


def test_scorer_outputs_are_consistent_after_crash(
    spark, at, send, models, crash_and_retry
):
    outputs = {name: at(name) for name in ("staging", "table", "alerts")}

    def build_writer():
        return scorer(spark, at("topic"), models, 1, at("checkpoint"), **outputs)

    send(
        message(2, **ACCOUNT_DRAIN_FIELDS),
        message(1),
        message(3, type="PAYMENT"),
        message(4, amount="x"),
    )
    run_available_now(build_writer())
    send(message(5, **ACCOUNT_DRAIN_FIELDS), message(6, nameDest="C3"), message(7))
    crash_and_retry(build_writer, at("alerts"))

    scores_df = read_table(spark, at("table"))
    columns = ["msg_id", "dest_txn_count_so_far"]
    assert values(scores_df, *columns) == [(1, 0), (2, 1), (5, 2), (6, 0), (7, 3)]
    columns += ["fraud_probability", "is_flagged"]
    assert values(staging.read_scores(spark, at("staging")), *columns) == values(
        scores_df, *columns
    )
    flagged = values(scores_df.filter("is_flagged = 1"), *columns)
    assert values(read_alerts(spark, at("alerts")), *columns) == flagged
    assert [msg_id for msg_id, *_ in flagged] == [2, 5]
    folders = [folder.name for folder in Path(at("staging")).glob("[!.]*")]
    assert all(re.fullmatch(r"\d{4}-\d\d-\d\d--\d\d", name) for name in folders)


def test_backlog_is_processed_in_order_in_bounded_batches(spark, at, send, configure):
    configure({settings.REPLAY_BATCH_BYTES: 1, "spark.sql.adaptive.enabled": False})
    send(*map(message, range(19, -1, -1)))
    send(*map(message, range(39, 19, -1)))
    run_available_now(
        counts.destination_counter(spark, at("topic"), at("counted"), at("checkpoint"))
    )
    counts_table = Table(spark, at("counted"))
    assert counts_table.n_loads == 4
    assert values(counts_table.read(), "msg_id", "dest_txn_count_so_far") == [
        (n, n) for n in range(40)
    ]


def test_scorer_requires_an_output(spark, at, models):
    with pytest.raises(ValueError, match="needs a staging area"):
        scorer(spark, at("topic"), models, 1, at("checkpoint"))


@pytest.mark.parametrize("job", [counts.destination_counter, intake.deduplicator])
def test_each_message_is_read_and_parsed_once(spark, at, send, job, capsys):
    send(message(1))
    writer = job(spark, at("topic"), at("output"), at("checkpoint"))
    query = writer.trigger(availableNow=True).start()
    query.awaitTermination()
    query.explain()
    plan = capsys.readouterr().out
    assert plan.count("FileScan") == plan.count("from_json(") == 1


def test_small_archive_uses_separate_session_with_fewer_state_partitions(
    spark, configure
):
    configure(
        {
            "spark.sql.shuffle.partitions": 2000,
            "spark.sql.session.timeZone": "Asia/Tokyo",
        }
    )
    replay_session = get_replay_session(spark.range(10))
    cores = spark.sparkContext.defaultParallelism
    assert replay_session.conf.get("spark.sql.shuffle.partitions") == str(cores)
    assert replay_session.conf.get("spark.sql.session.timeZone") == "Asia/Tokyo"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "2000"
    assert get_replay_session(spark.range(10**12)) is spark


def test_unicode_escaped_type_is_scorable(spark):
    escaped = message(1)
    escaped["payload"] = escaped["payload"].replace("TRANSFER", "\\u0054RANSFER")
    assert (
        topics.get_scorable_transactions(create_topic_df(spark, [escaped])).count() == 1
    )


def test_historical_counts_are_added_once(spark, at, send, crash_and_retry):
    history_df = create_df(
        spark, "namedest string, txn_count long", [("C2", 10), ("C3", 2**40)]
    )

    def build_writer():
        return counts.destination_counter(
            spark, at("topic"), at("out"), at("checkpoint"), history_df
        )

    send(message(1))
    crash_and_retry(build_writer, at("out"))
    send(message(2), message(3, nameDest="C3"), message(4, nameDest="new"))
    run_available_now(build_writer())
    actual = values(read_table(spark, at("out")), "msg_id", "dest_txn_count_so_far")
    assert actual == [(1, 10), (2, 11), (3, 2**40), (4, 0)]


def test_rejects_history_for_checkpoint_started_without_it(spark, at, send):
    locations = at("topic"), at("out"), at("checkpoint")
    send(message(1))
    run_available_now(counts.destination_counter(spark, *locations))
    history_df = create_df(spark, "namedest string, txn_count long", [("C2", 10)])
    with pytest.raises(ValueError, match="started without history"):
        counts.destination_counter(spark, *locations, history_df)


def test_every_message_is_routed_exactly_once(spark, at, send, crash_and_retry):
    def build_writer():
        return intake.validator(
            spark, at("topic"), at("good"), at("dead"), at("checkpoint")
        )

    invalid_message = message(2, step="x")
    send(message(1, type="unheard of"), invalid_message)
    crash_and_retry(build_writer, at("dead"))
    assert values(read_table(spark, at("good")), "msg_id") == [(1,)]
    dead_letters = values(read_table(spark, at("dead")), "payload", "reason")
    assert dead_letters == [(invalid_message["payload"], "wrong_type")]


def test_deduplication_state_never_expires(spark, at, send, crash_and_retry):
    def build_writer():
        return intake.deduplicator(spark, at("topic"), at("out"), at("checkpoint"))

    send(
        *(message(n, transaction_id="x") for n in (3, 2)),
        message(1, transaction_id="y", step=""),
    )
    run_available_now(build_writer())
    send(
        message(4, 400 * DAY, transaction_id="x"),
        message(5, 400 * DAY, transaction_id="y"),
    )
    crash_and_retry(build_writer, at("out"))
    assert values(read_table(spark, at("out")), "transaction_id", "msg_id") == [
        ("x", 2),
        ("y", 5),
    ]


def test_idle_destinations_are_reset_and_evicted_from_state(
    spark, at, send, crash_and_retry
):
    def build_writer():
        return recency.expiring_counter(spark, at("topic"), at("out"), at("checkpoint"))

    def read_state_keys():
        return values(
            spark.read.format("statestore").load(at("checkpoint")), "key.account"
        )

    send(
        message(1, 0 * DAY),
        *(message(n, 0 * DAY, nameDest=f"idle {n}") for n in range(10, 1010)),
    )
    run_available_now(build_writer())
    assert len(read_state_keys()) == 1001
    send(message(3, DAY), message(4, DAY - 2 * HOUR, nameDest="also idle"))
    crash_and_retry(build_writer, at("out"))
    send(message(5, 2 * DAY + MICROSECOND))
    run_available_now(build_writer())
    actual = values(read_table(spark, at("out")), "msg_id", "dest_txn_count_so_far")
    assert actual == [
        (1, 0),
        (3, 1),
        (4, 0),
        (5, 0),
        *((n, 0) for n in range(10, 1010)),
    ]
    assert read_state_keys() == [("C2",)]


def test_sender_lookback_state_persists_across_restarts(
    spark, at, send, crash_and_retry
):
    def build_writer():
        return recency.velocity_tracker(spark, at("topic"), at("out"), at("checkpoint"))

    send(message(1, 0 * HOUR, amount=10), message(2, 0 * HOUR, amount=30))
    run_available_now(build_writer())
    send(message(3, HOUR, amount=50), message(4, HOUR + MICROSECOND, amount=70))
    crash_and_retry(build_writer, at("out"))
    send(message(5, 30 * DAY + HOUR + MICROSECOND))
    run_available_now(build_writer())
    features_df = read_table(spark, at("out")).drop("nameorig", "amount")
    assert sorted(values(features_df)) == [
        (1, 0, None, None, None),
        (2, 1, 10.0, 20.0, 0.0),
        (3, 2, 20.0, 30.0, 3600.0),
        (4, 1, 50.0, 20.0, 0.000001),
        (5, 0, None, None, 30 * 86400.0),
    ]


@pytest.fixture
def replay_with_state(spark, at, monkeypatch):
    """Return a helper that runs a query on archived messages and returns its result and state."""

    def replay(query, messages):
        monkeypatch.setattr(streams, "scratch_location", lambda _, label: at(label))
        create_topic_df(spark, messages).write.parquet(at("data/txn_messages.parquet"))
        return query(spark, at("data")), spark.read.format("statestore").load(
            at("checkpoint")
        )

    return replay


def test_archive_replay_shards_sender_state(replay_with_state):
    messages = [message(n, 0 * HOUR, nameOrig=f"C{n % 2000}") for n in range(2500)]
    features_df, state_df = replay_with_state(streams.stream_origin_velocity, messages)
    assert values(features_df, "msg_id", "recent_count") == [
        (n, n // 2000) for n in range(2500)
    ]
    assert state_df.count() == 3


def test_senders_in_same_shard_stay_isolated_across_restarts(
    spark, at, send, crash_and_retry
):
    def build_writer(shards=None):
        locations = map(at, ("topic", "out", "checkpoint"))
        return recency.velocity_tracker(spark, *locations, state_shards=shards)

    def send_transactions(*rows):
        send(
            *(
                message(n, hours * HOUR, nameOrig=sender, amount=n)
                for n, hours, sender in rows
            )
        )

    send_transactions((1, 0, "A"), (2, 0, "B"), (3, 0.5, "A"), (4, 0.5, "B"))
    run_available_now(build_writer(1))
    send_transactions((5, 1, "A"), (6, 9, "C"))
    crash_and_retry(build_writer, at("out"))
    [(state,)] = values(
        spark.read.format("statestore").load(at("checkpoint")), "value.groupState"
    )
    assert (state["account"], state["amount"]) == (["A", "B", "C"], [5, 4, 6])
    send_transactions((7, 10, "B"), (8, 10, "C"))
    run_available_now(build_writer(7))
    features_df = read_table(spark, at("out")).drop("nameorig", "amount")
    assert sorted(values(features_df)) == [
        (1, 0, None, None, None),
        (2, 0, None, None, None),
        (3, 1, 1.0, 2.0, 1800.0),
        (4, 1, 2.0, 2.0, 1800.0),
        (5, 2, 2.0, 3.0, 1800.0),
        (6, 0, None, None, None),
        (7, 0, None, None, 9.5 * 3600),
        (8, 1, 6.0, 2.0, 3600.0),
    ]


def test_archive_replay_shards_destination_state(replay_with_state):
    messages = [message(n, 0 * HOUR, nameDest=f"C{n % 2000}") for n in range(2500)]
    counts_df, state_df = replay_with_state(streams.stream_counts_with_expiry, messages)
    expected = [(n, n // 2000) for n in range(2500)]
    assert values(counts_df, "msg_id", "dest_txn_count_so_far") == expected
    assert state_df.count() == 3


@pytest.mark.parametrize("shards", [1, 20])
def test_destinations_in_sharded_state_expire_independently(spark, at, send, shards):
    def run_and_read_state(*rows):
        send(
            *(
                message(n, offset, nameDest=destination)
                for n, offset, destination in rows
            )
        )
        locations = map(at, ("topic", "out", "checkpoint"))
        run_available_now(
            recency.expiring_counter(spark, *locations, state_shards=shards)
        )
        state_df = spark.read.format("statestore").load(at("checkpoint"))
        return values(state_df.selectExpr("explode_outer(value.groupState.account)"))

    first_batch = (
        (1, 0 * DAY, "C"),
        (2, HOUR, "B"),
        (3, 2 * HOUR, "A"),
        (4, DAY, "A"),
        (5, DAY, "C"),
    )
    assert run_and_read_state(*first_batch) == [("A",), ("B",), ("C",)]
    assert run_and_read_state((6, 2 * DAY, "A"), (7, 2 * DAY + MICROSECOND, "C")) == [
        ("A",),
        ("C",),
    ]
    assert run_and_read_state(
        (8, 3 * DAY, "A"), (9, 3 * DAY, "C"), (10, 9 * DAY, "B")
    ) == [("B",)]
    counts_df = read_table(spark, at("out"))
    _, prior_counts, run_starts = zip(
        *values(counts_df, "msg_id", "dest_txn_count_so_far", "run_started_at")
    )
    assert prior_counts == (0, 0, 0, 1, 1, 2, 0, 3, 1, 0)
    assert run_starts[-3:] == (
        START + 2 * HOUR,
        START + 2 * DAY + MICROSECOND,
        START + 9 * DAY,
    )


def test_updates_windows_and_quarantines_late_and_future_events(
    spark, at, send, crash_and_retry
):
    def build_writer():
        locations = map(at, ("topic", "hours", "strays", "checkpoint"))
        return monitors.hourly_volume_monitor(spark, *locations)

    def make_event(msg_id, arrival, event_offset):
        return message(
            msg_id,
            arrival,
            event_timestamp=(START + arrival + event_offset).isoformat(),
        )

    send(
        make_event(1, HOUR, -HOUR),
        make_event(2, HOUR, HOUR),
        make_event(3, HOUR, 9 * DAY),
    )
    run_available_now(build_writer())
    send(make_event(4, HOUR, -HOUR), make_event(5, HOUR, -HOUR - MICROSECOND))
    crash_and_retry(build_writer, at("strays"))
    hourly_counts = values(
        monitors.read_windows(spark, at("hours")), "hour_start", "n_messages"
    )
    assert hourly_counts == [(START, 2), (START + 2 * HOUR, 1)]
    assert values(read_table(spark, at("strays")), "msg_id") == [(3,), (5,)]


def test_older_verdict_does_not_overwrite_newer_verdict(
    spark, at, decide, crash_and_retry
):
    def build_writer():
        verdicts_df = VERDICTS.stream_at(spark, at("verdicts"))
        return verdicts.label_keeper(verdicts_df, at("labels"), at("checkpoint"))

    decide((5, "x", 1, START + DAY), (6, "y", 1, START), (7, None, 1, START))
    run_available_now(build_writer())
    decide((9, "x", 0, START), (8, "y", None, START))
    crash_and_retry(build_writer, at("labels"))
    labels_df = verdicts.read_labels(spark, at("labels"))
    assert dict(values(labels_df, "transaction_id", "isfraud")) == {"x": 1, "y": None}


def test_verdict_join_handles_either_side_arriving_first(
    spark, at, send, decide, crash_and_retry
):
    def build_writer():
        input_dfs = topics.read_stream(spark, at("topic")), VERDICTS.stream_at(
            spark, at("verdicts")
        )
        return verdicts.verdict_joiner(*input_dfs, at("joined"), at("checkpoint"))

    week = timedelta(days=7)
    early_verdict = (10, "t3", 1, START)
    send(message(1, 0 * DAY), message(2, 0 * DAY))
    decide(early_verdict)
    run_available_now(build_writer())
    send(message(3, 30 * DAY, event_timestamp=START.isoformat()))
    decide(
        early_verdict,
        (11, "t1", 0, START + week),
        (12, "t2", 1, START + week + MICROSECOND),
    )
    crash_and_retry(build_writer, at("joined/messages"))
    joined = collect_records(verdicts.read_joined(spark, at("joined")))
    assert sorted((row["msg_id"], row["verdict_id"]) for row in joined) == [
        (1, 11),
        (2, None),
        (3, 10),
    ]


def test_ground_truth_handles_out_of_order_inputs(
    spark, at, send, decide, crash_and_retry
):
    def build_writer(checkpoint="checkpoint"):
        locations = map(at, ("ledger", "topic", "verdicts", "truth", checkpoint))
        return ground_truth_keeper(spark, *locations, table="kept.truth")

    def read_ground_truth():
        return values(
            spark.table("kept.truth"), "source", "source_id", "amount", "isfraud"
        )

    create_ledger_df(spark, {}).write.parquet(at("ledger"))
    send(message(1))
    decide((1, "t1", 0, START), (2, "t2", 1, START), (3, "unknown", 1, START))
    run_available_now(build_writer())
    assert read_ground_truth() == [("history", 0, 100, 0), ("live", 1, 100, 0)]
    send(message(2), message(3, transaction_id="t1", amount=5))
    decide((4, "t1", 1, START + DAY), (5, "t2", 0, START - DAY))
    crash_and_retry(build_writer, at("truth/live"))
    run_available_now(build_writer("another checkpoint"))
    assert read_ground_truth() == [
        ("history", 0, 100, 0),
        ("live", 1, 100, 1),
        ("live", 2, 100, 1),
    ]
