"""Test that landing staged files and refreshing counts are idempotent across reruns and crashes."""

import logging
from datetime import timedelta

import pytest

from tests.helpers import (
    create_df,
    create_ledger_df,
    message,
    make_staged_record,
    create_topic_df,
    values,
)
from tillwatch import schemas
from tillwatch.jobs import landing, reconcile
from tillwatch.jobs.destination_counts import refresh_counts
from tillwatch.sources import topic as topics
from tillwatch.sources.catalog import read_table
from tillwatch.sources.folders import Folder
from tillwatch.sources.tables import Table
from tillwatch.streaming.landing import lander
from tillwatch.streaming.runner import run_available_now


@pytest.fixture
def stage(tmp_path):
    """Return a function that stages a file of synthetic records from (transaction ID, count) pairs."""

    def write(path, *records):
        lines = [
            make_staged_record(transaction_id=t, dest_txn_count_so_far=n)
            for t, n in records
        ]
        file = tmp_path / "staging" / path
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text("\n".join([*lines, "a made-up error text"]))

    return write


@pytest.fixture
def landed(spark, at):
    return lambda: values(
        read_table(spark, at("speed")), "transaction_id", "dest_txn_count_so_far"
    )


def test_landing_keeps_first_record_per_id_across_loads(spark, at, stage, landed):
    stage("2024-01-28--17/a.json", ("x", 0), ("y", 4))
    stage("2024-01-28--16/b.json", ("x", 9), ("x", 8))
    stage("2024-01-28--16/.c.json.inprogress", ("unfinished", 0))
    first_load = landing.land(spark, at("staging"), at("speed"))
    assert (first_load.records_read, first_load.rows_written) == (4, 2)
    assert landing.land(spark, at("staging"), at("speed")).rows_written == 0

    stage("2024-01-27--00/late.json", ("x", 0), ("z", 1))
    assert landing.land(spark, at("staging"), at("speed")).total_rows == 3
    assert landed() == [("x", 8), ("y", 4), ("z", 1)]


def test_land_by_day_backfills_partially_loaded_day(spark, at, stage, landed):
    stage("2024-01-28--16/a.json", ("x", 0))
    landing.land_by_day(spark, at("staging"), at("speed"))
    stage("2024-01-28--23/a.json", ("y", 1))
    stage("2024-01-29--00/a.json", ("y", 2), ("z", 3))
    for _ in range(2):
        landing.land_by_day(spark, at("staging"), at("speed"))
    assert landed() == [("x", 0), ("y", 1), ("z", 3)]
    history_df = landing.load_history(spark, at("speed"))
    assert values(history_df, "version_no", "records_read") == [(0, 1), (1, 2), (2, 2)]


def test_streaming_landing_recovers_from_crash_and_checkpoint_loss(
    spark, at, stage, landed, crash_on_commit
):
    def run(checkpoint):
        run_available_now(lander(spark, at("staging"), at("speed"), at(checkpoint)))

    stage("2024-01-28--16/a.json", ("x", 1), ("x", 0))
    run("checkpoint")
    stage("2024-01-28--17/a.json", ("x", 5), ("y", 2))
    crash_on_commit(at("speed"))
    with pytest.raises(Exception, match="made-up crash"):
        run("checkpoint")
    run("checkpoint")
    run("another checkpoint")
    assert landed() == [("x", 0), ("y", 2)]

    landing.compact(spark, at("speed"))
    assert landed() == [("x", 0), ("y", 2)]
    assert len(read_table(spark, at("speed")).inputFiles()) == 1


def test_stream_reads_target_table_only_after_external_write(
    spark, at, stage, landed, monkeypatch
):
    reads, original_read = [], Table.read
    monkeypatch.setattr(
        Table, "read", lambda table: reads.append(1) or original_read(table)
    )

    def land_and_count_reads(name, *records):
        stage(f"2024-01-28--16/{name}.json", *records)
        reads.clear()
        run_available_now(lander(spark, at("staging"), at("speed"), at("checkpoint")))
        return len(reads)

    assert land_and_count_reads("a", ("x", 0)) == 0
    external_row = {"transaction_id": "y", "dest_txn_count_so_far": 1}
    Table(spark, at("speed")).append(
        create_df(spark, schemas.SPEED_SCORES, [external_row])
    )
    assert land_and_count_reads("b", ("z", 2)) > 0
    assert land_and_count_reads("c", ("w", 3), ("x", 4), ("y", 5)) == 0
    assert landed() == [("w", 3), ("x", 0), ("y", 1), ("z", 2)]


def test_path_lookups_per_append_do_not_grow_with_table_history(spark, at, monkeypatch):
    lookup_counts = [0] * 50
    original_entry = Folder._entry
    table = Table(spark, at("t"))
    df = spark.range(1, numPartitions=1)

    def entry_spy(folder, name):
        assert "version_no=*" not in name
        lookup_counts[load_no] += 1
        return original_entry(folder, name)

    monkeypatch.setattr(Folder, "_entry", entry_spy)
    for load_no in range(50):
        table.append(df, f"batch-{load_no}")
    assert lookup_counts[49] == lookup_counts[4]


def test_repair_deduplicates_table_in_place(spark, at, landed):
    records = [("x", 2), ("x", 1), ("x", 1), ("y", 7)]
    rows = [{"transaction_id": t, "dest_txn_count_so_far": n} for t, n in records]
    create_df(spark, schemas.SPEED_SCORES, rows).write.parquet(at("old"))
    for _ in range(2):
        assert landing.import_scores(spark, at("old"), at("speed")).total_rows == 4
    landing.repair(spark, at("speed"), at("speed"))
    assert landed() == [("x", 1), ("y", 7)]


def test_refresh_counts_is_idempotent_across_redeliveries_and_crashes(
    spark, at, crash_on_commit
):
    def run_refresh():
        return values(refresh_counts(spark, at("ledger"), at("topic"), at("totals")))

    create_ledger_df(spark, {}, {"txn_type": "PAYMENT"}).write.parquet(at("ledger"))
    topics.publish(
        create_topic_df(spark, [message(1), message(2, nameDest="C3")]),
        at("topic"),
        "one",
    )
    assert run_refresh() == run_refresh() == [("C2", 2, 744), ("C3", 1, 744)]

    next_batch = [
        message(3, timedelta(days=1), transaction_id="t1"),
        message(4, timedelta(2), step=800),
    ]
    topics.publish(create_topic_df(spark, next_batch), at("topic"), "two")
    crash_on_commit(at("totals/counts"))
    with pytest.raises(OSError, match="made-up crash"):
        run_refresh()
    assert run_refresh() == [("C2", 3, 800), ("C3", 1, 744)]


def test_reconcile_warns_and_returns_null_metrics_when_no_keys_match(
    spark, at, stage, caplog
):
    stage("2024-01-28--16/a.json", ("x", 0))
    landing.land(spark, at("staging"), at("speed"))
    batch_row = {
        "txn_key": "k",
        "batch_fraud_probability": 0.5,
        "batch_is_flagged": 1,
        "isfraud": 1,
    }
    create_df(spark, schemas.BATCH_SCORES, [batch_row]).write.parquet(at("batch"))
    with caplog.at_level(logging.WARNING, "tillwatch"):
        summary_df = reconcile.summarize(spark, at("speed"), at("batch"))
    assert values(summary_df) == [(1, 1, 0, 0, None, 0, 0, None, None, None, None)]
    assert "share no txn_key" in caplog.text
