"""Tests for results with no single correct value: estimates, stratified folds and the soak run."""

import math
import time
from collections import Counter, defaultdict
from datetime import timedelta

import pytest

from tests.helpers import LARGE_INPUT_CONFIG, collect_records, run_sql, values
from tillwatch.functions.clock import HOUR
from tillwatch.jobs.rehearsal import soak
from tillwatch.plans import profile
from tillwatch.plans.features import filter_study_rows
from tillwatch.plans.splits import with_stratified_fold
from tillwatch.queries import leakage_sql, run_query
from tillwatch.queries.shared_sql import LEDGER, IS_SCORED_TYPE, STUDY_ROWS
from tillwatch.streaming import scorer


@pytest.fixture(params=["sample_dir", "awkward_dir", "empty_dir"])
def data_dir(request, configure):
    if request.param == "awkward_dir":
        configure(LARGE_INPUT_CONFIG)
    return request.getfixturevalue(request.param)


def exact(data_dir, statement):
    return [tuple(row.values()) for row in run_sql(data_dir, statement).to_pylist()]


def assert_near_quantile(estimate, sorted_values, quantile, slack):
    n = len(sorted_values)
    min_rank = math.floor((quantile - slack) * n)
    max_rank = math.ceil((quantile + slack) * n) + 1
    assert (
        sorted_values[max(min_rank, 1) - 1]
        <= estimate
        <= sorted_values[min(max_rank, n) - 1]
    )


def test_approx_error_quantiles_are_within_tolerance(spark, data_dir):
    non_fraud_sql = f"{LEDGER} WHERE isfraud = 0 AND dest_balance_error NOTNULL"
    errors = sorted(
        e for (e,) in exact(data_dir, f"SELECT dest_balance_error FROM {non_fraud_sql}")
    )
    quantiles = values(run_query(spark, "approx_error_quantiles", data_dir))
    assert [row[0] for row in quantiles] == [1, 10, 900, 950, 970, 990, 995, 999]
    for per_mille, n_values, estimate in quantiles:
        assert n_values == len(errors)
        if errors:
            assert_near_quantile(estimate, errors, per_mille / 1000, slack=0.0002)
        else:
            assert estimate is None


def test_approx_feature_auc_is_within_tolerance(spark, data_dir):
    expected = {
        name: metrics
        for name, *metrics in exact(data_dir, leakage_sql.SINGLE_FEATURE_AUC)
    }
    estimates = values(run_query(spark, "approx_feature_auc", data_dir))
    assert len(estimates) == 4
    for name, *metrics in estimates:
        assert metrics == pytest.approx(expected[name], abs=0.003)


def test_approx_active_account_counts_are_within_tolerance(spark, data_dir):
    expected = exact(
        data_dir,
        f"""WITH dated AS (
            SELECT *, floor(step / 24)::INT AS day_no FROM txn_history
            WHERE {IS_SCORED_TYPE} AND step NOTNULL)
        SELECT day_no, count(*), count(DISTINCT nameorig), count(DISTINCT namedest),
            (SELECT count(DISTINCT namedest) FROM dated past WHERE past.day_no <= dated.day_no)
        FROM dated GROUP BY day_no ORDER BY day_no""",
    )
    estimates = values(run_query(spark, "approx_active_accounts", data_dir))
    assert [row[:2] for row in estimates] == [row[:2] for row in expected]
    for estimate, expected_row in zip(estimates, expected):
        assert estimate == pytest.approx(expected_row, rel=0.05, abs=2)


def test_finds_all_heavy_hitters_among_many_rare_destinations(spark):
    dest_expr = "CASE WHEN id % 3 = 0 THEN 'hot' WHEN id % 999 = 1 THEN 'barely' ELSE string(id) END"
    ledger_df = spark.range(300_000).selectExpr(f"{dest_expr} AS namedest")
    heavy_hitters = values(profile.heavy_destinations(ledger_df))
    assert heavy_hitters == [("barely", 301, 300_000), ("hot", 100_000, 300_000)]


def test_hourly_latency_percentiles_are_within_tolerance(spark, data_dir):
    latencies = defaultdict(list)
    timestamps_sql = (
        "SELECT epoch_us(scored_at), epoch_us(event_timestamp) FROM speed_scores"
    )
    for scored_at, sent_at in exact(
        data_dir, f"{timestamps_sql} WHERE scored_at NOTNULL"
    ):
        latencies[scored_at // 3_600_000_000 * 3600].append(
            (scored_at - sent_at) / 1000
        )
    windows = values(run_query(spark, "stream_latency_percentiles", data_dir))
    assert [start.timestamp() for start, *_ in windows] == sorted(latencies)
    for start, n_timed, p50, p99 in windows:
        sorted_latencies = sorted(latencies[start.timestamp()])
        assert n_timed == len(sorted_latencies)
        assert_near_quantile(p50, sorted_latencies, 0.5, slack=0.002)
        assert_near_quantile(p99, sorted_latencies, 0.99, slack=0.002)


def test_stratified_folds_are_balanced_and_independent_of_partitioning(spark, data_dir):
    assignments = values(run_query(spark, "stratified_folds", data_dir))
    study_rows = exact(
        data_dir, f"SELECT row_id, isfraud FROM {STUDY_ROWS} ORDER BY row_id"
    )
    assert [row[:3] for row in assignments] == [
        (i, n, label) for i, label in study_rows for n in (1, 2)
    ]

    sizes = Counter(row[1:] for row in assignments)
    for stratum in {row[1:3] for row in assignments}:
        fold_sizes = [sizes[*stratum, fold] for fold in range(1, 6)]
        assert max(fold_sizes) - min(fold_sizes) <= 1
    if assignments:
        assert (
            len(
                {
                    (first[3], second[3])
                    for first, second in zip(assignments[::2], assignments[1::2])
                }
            )
            > 5
        )

    repartitioned_df = spark.read.parquet(
        f"{data_dir}/txn_history.parquet"
    ).repartition(7)
    reassigned_df = with_stratified_fold(filter_study_rows(repartitioned_df))
    assert (
        values(reassigned_df, "row_id", "repeat_no", "isfraud", "fold") == assignments
    )


def test_soak_run_loads_all_scorable_rows_and_reports_latency_spike(
    spark, at, awkward_dir, models, monkeypatch
):
    delays, write_scores = [5], scorer.write_scores

    def write_with_one_delay(*args):
        write_scores(*args)
        time.sleep(delays.pop() if delays else 0)

    monkeypatch.setattr(scorer, "write_scores", write_with_one_delay)
    ledger_path = f"{awkward_dir}/txn_history.parquet"
    duration = timedelta(seconds=6)
    [report] = collect_records(
        soak(spark, ledger_path, models, at("soak"), 1, duration, waves=6, period=HOUR)
    )
    [(n_sendable, n_scorable)] = exact(
        awkward_dir,
        f"""SELECT count(*), count(step || nameorig || namedest) FILTER ({IS_SCORED_TYPE}) FROM txn_history
        WHERE amount + oldbalanceorg + newbalanceorig + oldbalancedest + newbalancedest NOTNULL""",
    )
    assert (report["n_waves"], report["n_sent"]) == (6, n_sendable)
    assert (
        report["n_alerts"] <= report["n_landed"] == report["n_scorable"] == n_scorable
    )
    assert 0 < report["backlog"] < n_scorable
    assert 0 < report["p50_ms"] < report["p99_ms"] and report["p99_ms"] > 5000
    with pytest.raises(FileExistsError):
        soak(spark, ledger_path, models, at("soak"), 1, duration)
