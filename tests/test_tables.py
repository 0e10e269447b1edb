"""Tests for tables, the catalog and scratch space: idempotency, crash recovery and time travel."""

from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import SparkSession

from tests.helpers import create_df, values
from tillwatch.operators.reshape import last_per_key
from tillwatch.sources import scratch
from tillwatch.sources.catalog import publish_table, read_table
from tillwatch.sources.datasets import Dataset
from tillwatch.sources.tables import Table, UpsertTable


def test_append_with_same_load_id_is_idempotent_across_runs(spark, at):
    first_result = Table(spark, at("t")).append(spark.range(3), "monday")
    assert Table(spark, at("t")).append(spark.range(9), "monday") == first_result
    assert read_table(spark, at("t")).count() == 3


def test_every_version_stays_readable(spark, at):
    table = Table(spark, at("t"))
    table.append(spark.range(2))
    table.append(spark.range(2, 3))
    table.replace(spark.range(7, 8))
    assert [values(table.read(n)) for n in range(3)] == [
        [(0,), (1,)],
        [(0,), (1,), (2,)],
        [(7,)],
    ]
    assert values(table.history(), "version_no", "operation", "total_rows") == [
        (0, "append", 2),
        (1, "append", 3),
        (2, "replace", 1),
    ]
    with pytest.raises(LookupError, match="no version 3"):
        table.read(3)


def test_readers_never_mix_current_and_replaced_rows(spark, at):
    def crash(_):
        raise OSError("made-up crash")

    dataset = Dataset("t", "id long")
    location = at("t.parquet")
    Table(spark, location).append(spark.range(5))
    with pytest.raises(OSError, match="made-up crash"):
        Table(spark, location).replace(spark.range(2), "retried", hand_over=crash)
    assert (
        dataset.read(spark, at("")).count()
        == dataset.read_at(spark, location).count()
        == 2
    )
    Table(spark, location).replace(spark.range(2), "retried")
    assert spark.read.parquet(location).count() == 2
    with pytest.raises(ValueError, match="would see its rows again"):
        dataset.stream_at(spark, location)


def test_schema_evolution_allows_new_columns_but_rejects_type_changes(spark, at):
    table = Table(spark, at("t"))
    table.append(create_df(spark, "id long", [(1,)]))
    table.append(create_df(spark, "note string, id long", [("new", 2)]))
    assert dict(values(table.read())) == {1: None, 2: "new"}
    assert table.read(0).columns == ["id"]
    with pytest.raises(ValueError, match="id cannot change"):
        table.append(create_df(spark, "id string", [("3",)]))


def test_failed_commit_leaves_table_unchanged(spark, at, crash_on_commit):
    Table(spark, at("t")).append(spark.range(1))
    crash_on_commit(at("t"))
    with pytest.raises(OSError, match="made-up crash"):
        Table(spark, at("t")).append(spark.range(5), "retried")
    assert spark.read.parquet(at("t")).count() == 1
    assert Table(spark, at("t")).append(spark.range(5), "retried").total_rows == 6


def test_concurrent_writer_fails_instead_of_overwriting(spark, at):
    first_writer = Table(spark, at("t"))
    second_writer = Table(spark, at("t"))
    first_writer.append(spark.range(1))
    with pytest.raises(OSError, match="cannot move"):
        second_writer.append(spark.range(5))
    assert read_table(spark, at("t")).count() == 1


def test_small_upserts_are_appended_until_compaction_threshold(spark, at):
    table = UpsertTable(
        spark, at("t"), partial(last_per_key, keys=["key"], order=["revision"])
    )
    loads = [[("a", 5), ("b", 1)], [("a", 4)], [("b", 2)], [("c", 1)], [("c", 3)]]
    for load_no, rows in enumerate(loads):
        table.upsert(create_df(spark, "key string, revision int", rows), str(load_no))
    assert values(table.read()) == [("a", 5), ("b", 2), ("c", 3)]
    operations = [table.stored.load(version_no).operation for version_no in range(5)]
    assert operations == ["replace", "append", "append", "replace", "append"]


def test_publish_overwrites_on_success_and_preserves_table_on_failure(spark, at):
    table_name = "published.numbers"
    publish_table(spark.range(5), table_name, at("warehouse"))
    publish_table(spark.range(2).toDF("n"), table_name, at("warehouse"))
    failing_df = spark.range(1).selectExpr("int(raise_error('made-up failure')) AS n")
    with pytest.raises(Exception, match="made-up failure"):
        publish_table(failing_df, table_name, at("warehouse"))
    assert values(spark.sql(f"SELECT n FROM {table_name}")) == values(
        read_table(spark, table_name)
    )
    assert values(spark.table(table_name)) == values(
        read_table(spark, at("warehouse/numbers"))
    )
    assert values(spark.table(table_name)) == [(0,), (1,)]


def test_crash_during_publish_leaves_previous_table_readable(spark, at, monkeypatch):
    def crash(_, statement, **kwargs):
        raise OSError(f"made-up crash in {statement}")

    table_name = "published.guarded"
    publish_table(spark.range(5), table_name, at("warehouse"))
    with monkeypatch.context() as patch, pytest.raises(OSError, match="SET LOCATION"):
        patch.setattr(SparkSession, "sql", crash)
        publish_table(spark.range(2), table_name, at("warehouse"))
    assert spark.table(table_name).count() == 5
    assert publish_table(spark.range(3), table_name, at("warehouse")).count() == 3


def test_table_stays_readable_while_adding_column(spark, at, monkeypatch):
    table_name = "published.widened"
    original_sql = SparkSession.sql
    snapshots = []

    def run_sql_and_snapshot(session, statement, **kwargs):
        result = original_sql(session, statement, **kwargs)
        snapshots.append(values(spark.table(table_name)))
        return result

    publish_table(spark.range(1), table_name, at("warehouse"))
    monkeypatch.setattr(SparkSession, "sql", run_sql_and_snapshot)
    publish_table(
        spark.range(7, 8).selectExpr("id", "'new' AS note"), table_name, at("warehouse")
    )
    assert snapshots == [[(0, None)], [(7, "new")]]


def test_publishing_never_drops_a_managed_table(spark, at):
    spark.range(1).write.saveAsTable("managed")
    with pytest.raises(ValueError, match="would delete its data"):
        publish_table(spark.range(5), "managed", at("warehouse"))
    assert spark.table("managed").count() == 1


def test_materialize_writes_to_checkpoint_dir(spark):
    checkpoint_uri = Path(
        scratch.get_checkpoint_dir(spark).removeprefix("file:")
    ).as_uri()
    assert all(
        file.startswith(checkpoint_uri)
        for file in scratch.materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match=scratch.CHECKPOINT_DIR):
        scratch.get_checkpoint_dir(SimpleNamespace(sparkContext=context, conf={}))
