"""Run the model training queries with production settings and check their holdout performance."""

from functools import partial
from statistics import mean

import pytest

from tests.helpers import collect_records, roc_auc, run_sql, running_ahead
from tillwatch.jobs import batch_layer
from tillwatch.queries import modelling_sql, run_query
from tillwatch.queries.shared_sql import (
    DEDUPED_MESSAGES,
    LATEST_VERDICTS,
    MODEL_ROWS,
    STUDY_ROWS,
)

IS_HOLDOUT = "step > quantile_cont(step, 0.8) OVER ()"
# Minimum out-of-time AUC for 200 unregularized trees on a ledger with only a few hundred frauds.
MIN_AUC = 0.75


def query(name):
    """Parametrize a test so its ``rows`` fixture returns the named query's results."""
    return pytest.mark.parametrize("rows", [name], indirect=True)


@pytest.fixture(scope="module")
def stored_models():
    """Capture every model saved by the batch layer jobs."""
    models = []
    original_save_model = batch_layer.save_model

    def save_model_spy(spark, model, store):
        models.append(model)
        return original_save_model(spark, model, store)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(batch_layer, "save_model", save_model_spy)
        yield models


@pytest.fixture(scope="module")
def results(request, spark, sample_dir, stored_models):
    def run(name):
        return collect_records(run_query(spark, name, sample_dir))

    tests = [test for test in request.session.items if test.path == request.path]
    query_names = [
        test.callspec.params["rows"] for test in tests if "rows" in test.fixturenames
    ]
    with running_ahead({name: partial(run, name) for name in query_names}) as futures:
        yield futures


@pytest.fixture
def rows(request, results):
    return results[request.param].result()


@pytest.fixture(scope="module")
def folds(sample_dir):
    fold_rows = run_sql(sample_dir, modelling_sql.WALK_FORWARD_FOLDS).to_pylist()
    return {fold["fold"]: fold for fold in fold_rows}


def auc(rows, score_col):
    assert all(0 <= row[score_col] <= 1 for row in rows)
    return roc_auc([row["isfraud"] for row in rows], [row[score_col] for row in rows])


def assert_shared_columns_match(rows, expected, key_col):
    expected = {row[key_col]: row for row in expected}
    assert {row[key_col] for row in rows} == set(expected)
    for row in rows:
        expected_row = {
            name: value for name, value in expected[row[key_col]].items() if name in row
        }
        assert {name: row[name] for name in expected_row} == pytest.approx(expected_row)


@query("clean_vs_leaky_features")
def test_clean_and_leaky_feature_sets_exceed_min_auc(rows, folds):
    folds_used = sum(not fold["skipped"] for fold in folds.values())
    actual = sorted(
        (row["feature_set"], row["n_features"], row["folds_used"]) for row in rows
    )
    assert actual == [("clean", 4, folds_used), ("leaky", 7, folds_used)]
    assert all(
        row["auc_mean"] > MIN_AUC and 0 < row["pr_auc_mean"] <= 1 for row in rows
    )


@query("walk_forward_validation")
def test_walk_forward_validation(rows, folds):
    assert len(rows) == 5
    assert_shared_columns_match(rows, folds.values(), "fold")
    assert all((row["auc"] is None) == row["skipped"] for row in rows)
    assert mean(row["auc"] for row in rows if not row["skipped"]) > MIN_AUC


@query("retrain_and_publish")
def test_nightly_job_publishes_all_holdout_rows(rows, sample_dir):
    holdout = run_sql(sample_dir, f"FROM {MODEL_ROWS} QUALIFY {IS_HOLDOUT}").to_pylist()
    assert len(rows) == len(holdout)
    assert_shared_columns_match(rows, holdout, "row_id")
    assert all(
        row["batch_is_flagged"] == (row["batch_fraud_probability"] >= 0.5)
        for row in rows
    )
    assert auc(rows, "batch_fraud_probability") > MIN_AUC


@query("retrain_and_publish")
def test_all_nightly_model_trees_have_splits(rows, stored_models):
    split_tree_counts = {
        len({n.tree_no for n in m.nodes if not n.is_leaf}) for m in stored_models
    }
    assert rows and split_tree_counts == {200}


@query("backtest_leaky_model")
def test_fold_metrics_match_returned_scores(rows, folds):
    assert_shared_columns_match(rows, folds.values(), "fold")
    aucs = []
    for fold in folds.values():
        test_rows = [row for row in rows if row["fold"] == fold["fold"]]
        assert (
            len({row["row_id"] for row in test_rows})
            == len(test_rows)
            == fold["test_size"]
        )
        assert all(
            (row["fraud_probability"] is None) == fold["skipped"] for row in test_rows
        )
        if not fold["skipped"]:
            aucs.append(auc(test_rows, "fraud_probability"))
            assert test_rows[0]["auc"] == pytest.approx(aucs[-1])
    assert mean(aucs) > MIN_AUC


@query("train_and_serve_stream")
def test_streaming_scores_match_offline_scores(rows, sample_dir):
    expected = (
        f"FROM {DEDUPED_MESSAGES} LEFT JOIN {LATEST_VERDICTS} USING (transaction_id)"
    )
    expected = run_sql(sample_dir, expected).to_pylist()
    assert len(rows) == len(expected)
    assert_shared_columns_match(rows, expected, "msg_id")
    for row in rows:
        assert row["fraud_probability"] == pytest.approx(
            row["offline_probability"], abs=5.1e-7
        )
        assert row["is_flagged"] == (row["offline_probability"] >= 0.5)
    assert auc(rows, "fraud_probability") > 0.8


@query("train_serving_model")
def test_loaded_serving_model_matches_fitted_model(rows, sample_dir):
    study_rows = run_sql(sample_dir, f"FROM {STUDY_ROWS}").to_pylist()
    assert len(rows) == len(study_rows)
    assert_shared_columns_match(rows, study_rows, "row_id")
    assert all(row["fitted_probability"] == row["loaded_probability"] for row in rows)
    assert auc(rows, "loaded_probability") > 0.97


@query("feature_importance")
def test_amount_to_balance_ratio_is_most_important_feature(rows):
    ranked = sorted(rows, key=lambda row: row["rank_no"])
    assert [row["rank_no"] for row in ranked] == [1, 2, 3, 4]
    assert ranked[0]["feature_name"] == "amount_to_balance_ratio"
    assert (ranked[3]["feature_name"], ranked[3]["importance"]) == (
        "is_transfer_type",
        0,
    )
    assert sum(row["importance"] for row in rows) == pytest.approx(1)


@query("cross_validate_models")
def test_cross_validation_tests_every_row_once_per_repeat(rows, sample_dir):
    totals_sql = f"SELECT count(*) AS test_size, sum(isfraud)::INT AS test_frauds FROM {STUDY_ROWS}"
    [totals] = run_sql(sample_dir, totals_sql).to_pylist()
    assert len(rows) == 20
    for name in ("logistic", "boosted"):
        for repeat_no in (1, 2):
            fold_rows = [
                r
                for r in rows
                if (r["model_name"], r["repeat_no"]) == (name, repeat_no)
            ]
            assert {
                column: sum(row[column] for row in fold_rows) for column in totals
            } == totals
            assert mean(row["auc"] for row in fold_rows) > 0.9


@query("frozen_vs_retrained_drift")
def test_retrained_model_outperforms_frozen_model(rows, folds):
    frozen, retrained = (
        sorted(
            (row for row in rows if row["policy"] == policy),
            key=lambda row: row["fold"],
        )
        for policy in ("frozen", "retrained")
    )
    assert len(frozen) == len(retrained) == 5
    assert_shared_columns_match(rows, folds.values(), "fold")
    assert frozen[0] | {"policy": "retrained"} == retrained[0]
    assert mean(row["auc"] for row in retrained) > max(
        0.85, mean(row["auc"] for row in frozen)
    )


@query("logistic_baseline")
def test_logistic_baseline(rows, sample_dir):
    holdout = run_sql(sample_dir, f"FROM {STUDY_ROWS} QUALIFY {IS_HOLDOUT}").to_pylist()
    assert len(rows) == len(holdout)
    assert_shared_columns_match(rows, holdout, "row_id")
    assert auc(rows, "fraud_probability") > 0.9


@query("retrain_with_new_labels")
def test_retraining_with_new_labels_holds_out_latest_labelled_rows(rows, sample_dir):
    holdout = run_sql(
        sample_dir,
        f"""WITH live AS (FROM {DEDUPED_MESSAGES} WHERE is_first),
        every_row AS (
            SELECT namedest, step FROM live UNION ALL
            SELECT namedest, step FROM txn_history
            WHERE txn_type IN ('TRANSFER', 'CASH_OUT') AND amount NOTNULL)
        SELECT transaction_id, step, isfraud, (
            SELECT count(*) FROM every_row e WHERE e.namedest = live.namedest AND e.step < live.step
        ) AS dest_txn_count_so_far
        FROM live JOIN {LATEST_VERDICTS} USING (transaction_id)
        WHERE isfraud NOTNULL QUALIFY {IS_HOLDOUT}""",
    ).to_pylist()
    assert len(rows) == len(holdout)
    assert_shared_columns_match(rows, holdout, "transaction_id")
    assert auc(rows, "new_probability") > 0.8
    assert auc(rows, "old_probability") > 0.5


@pytest.mark.parametrize(
    ("name", "n_rows"),
    [
        ("backtest_leaky_model", 0),
        ("clean_vs_leaky_features", 2),
        ("cross_validate_models", 20),
        ("feature_importance", 4),
        ("frozen_vs_retrained_drift", 10),
        ("logistic_baseline", 0),
        ("retrain_and_publish", 0),
        ("retrain_with_new_labels", 0),
        ("train_and_serve_stream", 0),
        ("train_serving_model", 0),
        ("walk_forward_validation", 0),
    ],
)
def test_row_count_for_empty_input(spark, empty_dir, name, n_rows):
    assert len(collect_records(run_query(spark, name, empty_dir))) == n_rows
