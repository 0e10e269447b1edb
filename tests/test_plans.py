"""Test the physical plan properties that determine performance at scale."""

import re

import pytest

from tests.helpers import LARGE_INPUT_CONFIG
from tillwatch import settings
from tillwatch.jobs.replay import send_rows
from tillwatch.models.store import load_model
from tillwatch.plans.features import batch_features
from tillwatch.queries import run_query
from tillwatch.schemas import ARRIVAL_ORDER
from tillwatch.sources import deliveries, staging
from tillwatch.sources import topic as topics
from tillwatch.sources.datasets import LEDGER, MESSAGES, STAGED_LINES
from tillwatch.sources.scratch import materialize


@pytest.fixture
def plan_of(capsys, configure):
    configure(
        {
            "spark.sql.maxMetadataStringLength": 1000,
            "spark.sql.debug.maxToStringFields": 99,
        }
    )

    def explain(df):
        df.explain()
        return capsys.readouterr().out

    return explain


def test_scan_uses_predicate_pushdown_and_column_pruning(spark, sample_dir, plan_of):
    plan = plan_of(run_query(spark, "fraud_by_step", sample_dir))
    assert re.search(r"PushedFilters: .*In\(txn_type", plan)
    assert "balance" not in plan


def test_json_is_parsed_once(spark, sample_dir, plan_of):
    messages_df = topics.get_scorable_transactions(MESSAGES.read(spark, sample_dir))
    records_df = staging.parse_committed_records(STAGED_LINES.read(spark, sample_dir))
    assert (
        plan_of(messages_df).count("from_json(")
        == plan_of(records_df).count("from_json(")
        == 1
    )


def test_csv_export_is_parsed_in_one_scan(
    spark, tmp_path, configure, plan_of, monkeypatch
):
    configure({settings.SMALL_INPUT_BYTES: 20_000, settings.MIN_SLICE_ROWS: 1})
    # Synthetic export, large enough to be treated as a hot (skewed) file.
    (tmp_path / "a.csv").write_text(
        "row_id,amount\n" + "".join(f"{n},1\n" for n in range(5000))
    )
    materialized_plans = []
    monkeypatch.setattr(
        deliveries,
        "materialize",
        lambda df: materialized_plans.append(plan_of(df)) or materialize(df),
    )
    result_dfs = deliveries.parse_csv_by_header(
        deliveries.read_files(spark, str(tmp_path))
    )
    assert (
        "".join([*materialized_plans, *map(plan_of, result_dfs)]).count("bad_quoting")
        == 1
    )


def test_features_and_scoring_use_one_shuffle_and_no_python_udfs(
    spark, sample_dir, models, plan_of
):
    features_df = batch_features(LEDGER.read(spark, sample_dir))
    plan = plan_of(load_model(spark, models, 2).score(features_df, "p"))
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan


@pytest.mark.parametrize(
    "name", ["flag_crosstab", "confusion_metrics", "reconcile_coverage"]
)
def test_pairwise_metrics_avoid_joins(spark, sample_dir, plan_of, name):
    assert "Join" not in plan_of(run_query(spark, name, sample_dir))


def test_top_alerts_apply_window_group_limit_before_shuffle(spark, sample_dir, plan_of):
    plan = plan_of(run_query(spark, "top_risk_alerts", sample_dir))
    assert re.search("WindowGroupLimit.*Partial", plan)


@pytest.mark.parametrize(
    "name",
    [
        "study_feature_table",
        "rolling_amount_deviation",
        "type_risk_encoding",
        "stratified_folds",
        "precision_recall_curves",
        "reconcile_layers",
        "drain_then_cash_out",
    ],
)
def test_large_results_avoid_single_partition_and_cross_join(
    spark, awkward_dir, configure, plan_of, name
):
    configure(LARGE_INPUT_CONFIG)
    plan = plan_of(run_query(spark, name, awkward_dir))
    assert not re.search("SinglePartition|CartesianProduct|NestedLoop", plan)


def test_replay_sorts_rows_before_encoding_payloads(
    spark, sample_dir, plan_of, monkeypatch
):
    published_dfs = []
    monkeypatch.setattr(
        topics, "publish", lambda messages_df, *_: published_dfs.append(messages_df)
    )
    send_rows(LEDGER.read(spark, sample_dir), "/a/folder")
    post_shuffle, pre_shuffle = plan_of(published_dfs[0].orderBy(*ARRIVAL_ORDER)).split(
        "Exchange"
    )
    assert "payload" in post_shuffle and "payload" not in pre_shuffle


@pytest.mark.parametrize("name", ["approx_active_accounts", "heavy_destinations"])
def test_mergeable_sketches_do_not_coalesce_input_partitions(
    spark, sample_dir, plan_of, name
):
    assert "Coalesce" not in plan_of(run_query(spark, name, sample_dir))


def test_schema_report_does_not_shuffle_payloads(spark, sample_dir, capsys):
    run_query(spark, "message_schema_report", sample_dir).explain("formatted")
    shuffle_inputs = re.findall(r"\) Exchange\nInput .*", capsys.readouterr().out)
    assert shuffle_inputs and not re.search("payload|text", "".join(shuffle_inputs))
