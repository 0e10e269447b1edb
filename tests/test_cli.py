"""CLI tests, including an end-to-end pipeline run from a CSV file."""

import shlex

import pyarrow.csv
import pytest

from tests.helpers import (
    START,
    create_df,
    create_ledger_df,
    message,
    run_sql,
    create_topic_df,
    values,
)
from tillwatch import cli, schemas
from tillwatch.functions.clock import HOUR
from tillwatch.queries import run_query
from tillwatch.sources.catalog import read_table


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``~`` to ``tmp_path`` and returns the captured stdout."""

    def run_command(command_line):
        cli.main(shlex.split(command_line.replace("~", str(tmp_path))))
        return capsys.readouterr().out

    return run_command


@pytest.mark.parametrize("command", cli.COMMANDS)
def test_command_help_includes_docstring_summary(command, capsys):
    with pytest.raises(SystemExit, match="0"):
        cli.build_parser().parse_args([command, "--help"])
    assert cli.COMMANDS[command].__doc__.splitlines()[0] in capsys.readouterr().out


def test_query_command_prints_or_saves_result(spark, run, at, sample_dir):
    query = f"query --name class_balance --data-dir {sample_dir}"
    assert "pct" in run(query)
    run(f"{query} --save-to ~/result")
    assert values(spark.read.parquet(at("result")), "isfraud") == [(0,), (1,)]
    with pytest.raises(LookupError, match="no query named"):
        run(f"query --name unheard_of --data-dir {sample_dir}")


def test_commands_accept_stream_count_and_duration_options(spark, run, at, models):
    create_ledger_df(spark, {}, {}).write.parquet(at("ledger"))
    create_topic_df(spark, [message(1)]).write.parquet(at("old-topic"))
    create_topic_df(spark, [message(2), message(3)]).write.parquet(at("topic"))
    verdicts = [(1, "t2", 1, START + HOUR), (2, "t3", 1, START + 2 * HOUR)]
    create_df(spark, schemas.VERDICTS, verdicts).write.parquet(at("verdicts"))

    run("refresh-counts --ledger ~/ledger --topic ~/old-topic --location ~/counts")
    model_args = f"--models {models} --model-no 1"
    run(
        f"score --topic ~/topic {model_args} --checkpoint ~/a --table ~/scores --history ~/counts"
    )
    assert values(read_table(spark, at("scores")), "dest_txn_count_so_far") == [
        (3,),
        (4,),
    ]

    run("watch-latency --scores ~/scores --output ~/hours --checkpoint ~/b")
    run("windows --output ~/hours --save-to ~/latency")
    assert values(spark.read.parquet(at("latency")), "n_timed") == [(2,)]

    stream_args = "--messages ~/topic --verdicts ~/verdicts"
    run(f"join-verdicts {stream_args} --output ~/joined --checkpoint ~/c --max-wait 90")
    run("joined-verdicts --output ~/joined --save-to ~/labelled")
    labelled = values(spark.read.parquet(at("labelled")), "msg_id", "verdict_id")
    assert dict(labelled) == {2: 1, 3: None}

    run("keep-labels --verdicts ~/verdicts --output ~/labels --checkpoint ~/d")
    assert "t3" in run("labels --output ~/labels")


def test_end_to_end_from_csv_to_reconciliation_report(
    spark, run, tmp_path, at, sample_dir
):
    ledger = run_sql(
        sample_dir, "SELECT * EXCLUDE (row_id) FROM txn_history ORDER BY row_id"
    )
    pyarrow.csv.write_csv(ledger, tmp_path / "ledger.csv")

    assert "quarantined=0" in run(
        "ingest --source ~/ledger.csv --table ~/lines --quarantine ~/bad"
    )
    run("build-ledger --table ~/lines --ledger ~/ledger")
    train_args = "--ledger ~/ledger --models ~/models --trees 3 --depth 3"
    assert "model_no=1" in run(f"train {train_args}")
    assert "model_no=2" in run(
        f"retrain {train_args} --warehouse ~/warehouse --table cli.scores"
    )
    run("replay --ledger ~/ledger --topic ~/topic --start-step 355")
    run(
        "score --topic ~/topic --models ~/models --model-no 1 --checkpoint ~/c --staging ~/staging"
    )
    run("land --staging ~/staging --table ~/speed")
    assert "append" in run("history --table ~/speed")
    run(
        "report --speed-table ~/speed --batch-table ~/warehouse/scores --save-to ~/report"
    )

    report = spark.read.parquet(at("report")).first()
    assert report.batch_rows == spark.table("cli.scores").count()
    assert report.matched_rows > 0.9 * report.batch_rows
    assert min(report.agreement_rate, report.speed_auc, report.batch_auc) > 0.85


def test_table_rewrite_jobs_are_idempotent(spark, run, at, sample_dir):
    ledger_path = "~/txn_history.parquet"
    speed_path = "~/speed_scores.parquet"
    batch_scores_df = spark.read.parquet(f"{sample_dir}/batch_scores.parquet")
    batch_scores_df.write.parquet(at("batch_scores.parquet"))

    def run_jobs_and_collect_reports():
        run(
            f"ingest --source {sample_dir}/csv_lines.parquet --table ~/lines --quarantine ~/bad"
        )
        run(f"build-ledger --table ~/lines --ledger {ledger_path}")
        run(f"repair --source {sample_dir}/speed_scores.parquet --table {speed_path}")
        run(f"compact --table {speed_path}")
        query_names = ("type_filter_effect", "flag_crosstab")
        results = [values(run_query(spark, name, at(""))) for name in query_names]
        return results, spark.read.parquet(at("lines")).count()

    assert run_jobs_and_collect_reports() == run_jobs_and_collect_reports()
