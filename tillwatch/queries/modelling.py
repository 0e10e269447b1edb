"""Queries for train/test splits, model training, validation and scoring."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.features import LEAKY_FEATURES, MODEL_FEATURES
from tillwatch.functions.sql import literal
from tillwatch.jobs import batch_layer
from tillwatch.models import scoring, validation
from tillwatch.models.store import load_model, save_model
from tillwatch.models.training import fit_boosted_trees, fit_logistic, prepare
from tillwatch.operators.reshape import explode_cases
from tillwatch.plans import splits
from tillwatch.plans.features import (
    batch_features,
    filter_model_rows,
    build_study_features,
    filter_study_rows,
)
from tillwatch.sources.datasets import (
    IN_SERVICE,
    LEDGER,
    MESSAGES,
    MODELS,
    SUCCESSOR,
    VERDICTS,
)
from tillwatch.sources.scratch import (
    SCRATCH_DATABASE,
    materialize,
    scratch_location,
    get_scratch_locations,
)

_FOLD_SIDES = ("train_size", "test_size", "train_fraud_rate", "test_fraud_rate")
_FOLD_RESULTS = (*_FOLD_SIDES, "skipped", "auc", "pr_auc")


def time_split_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report train and test sizes, fraud rates and class weights for the 80/20 time split."""
    return splits.summarize_time_split(filter_study_rows(LEDGER.read(spark, data_dir)))


def walk_forward_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bounds, sizes and fraud rates of five expanding-window folds."""
    return splits.build_walk_forward_folds(
        filter_study_rows(LEDGER.read(spark, data_dir))
    )


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deterministically assign study rows to five folds stratified by label, with two repeats."""
    fold_assignments = splits.with_stratified_fold(
        filter_study_rows(LEDGER.read(spark, data_dir))
    )
    return fold_assignments.select("row_id", "repeat_no", "isfraud", "fold")


def walk_forward_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Retrain and evaluate the production model on each of five expanding-window folds."""
    return batch_layer.validate(spark, LEDGER.location(data_dir)).select(
        "fold", *_FOLD_RESULTS
    )


def clean_vs_leaky_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare walk-forward validation results with and without the leaky balance features."""
    feature_sets = {
        "clean": MODEL_FEATURES,
        "leaky": (*MODEL_FEATURES, *LEAKY_FEATURES),
    }
    features_df = _build_feature_table(spark, data_dir, feature_sets["leaky"])
    return validation.summarize_folds(
        validation.walk_forward_validate(features_df, feature_sets), feature_sets
    )


def backtest_leaky_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the leaky seven-feature model's out-of-time scores with their fold metrics."""
    backtest_scores = batch_layer.backtest_leaky_model(spark, LEDGER.location(data_dir))
    return backtest_scores.select(
        "row_id", "fold", "isfraud", "fraud_probability", *_FOLD_RESULTS
    )


def frozen_vs_retrained_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure drift by comparing a frozen model with one retrained before each period."""
    return validation.compare_frozen_and_retrained(
        _build_feature_table(spark, data_dir)
    )


def cross_validate_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare logistic regression and boosted trees using repeated stratified cross-validation."""
    return validation.cross_validate(_build_feature_table(spark, data_dir))


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank the production features by their share of the model's total gain."""
    importances = fit_boosted_trees(
        prepare(_build_feature_table(spark, data_dir))
    ).importances
    ranked_features = sorted(importances, key=lambda name: (-importances[name], name))
    cases = {
        name: {"importance": literal(importances[name]), "rank_no": literal(rank_no)}
        for rank_no, name in enumerate(ranked_features, start=1)
    }
    return spark.range(1).select(explode_cases("feature_name", cases))


def logistic_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a logistic regression on the earliest 80% of rows and score the holdout set."""
    features_df = _build_feature_table(spark, data_dir)
    split = splits.time_split(features_df)
    model = fit_logistic(prepare(features_df.filter(split.train)))
    holdout = model.score(features_df.filter(split.test), "fraud_probability")
    scored = materialize(holdout.drop("step", "is_transfer_type"))
    batch_layer.log_quality(
        "the logistic baseline", scoring.evaluate_scores(scored, "fraud_probability")
    )
    return scored


def retrain_and_publish(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the nightly retraining job and return the published holdout scores."""
    model_store, warehouse = get_scratch_locations(spark, "models", "warehouse")
    table = f"{SCRATCH_DATABASE}.batch_scores"
    return batch_layer.retrain(
        spark, LEDGER.location(data_dir), model_store, warehouse, table
    ).scores


def train_serving_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train the final model on all labelled rows and return scores before and after save/load."""
    model_store = scratch_location(spark, "models")
    return batch_layer.train_for_serving(
        spark, LEDGER.location(data_dir), model_store
    ).scores


def retrain_with_new_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score the latest labelled live transactions with the serving model and a retrained model."""
    model_store = scratch_location(spark, "models")
    serving_version = save_model(
        spark, load_model(spark, MODELS.location(data_dir), IN_SERVICE), model_store
    )
    sources = (dataset.location(data_dir) for dataset in (LEDGER, MESSAGES, VERDICTS))
    return batch_layer.retrain_with_verdicts(
        spark, *sources, model_store, serving_version
    ).scores.select(
        "transaction_id",
        "step",
        "isfraud",
        "dest_txn_count_so_far",
        "old_probability",
        "new_probability",
    )


def backfill_history_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill all historical scores with the successor model and return the published rows."""
    warehouse = scratch_location(spark, "warehouse")
    table = f"{SCRATCH_DATABASE}.history_scores"
    scores = batch_layer.backfill_scores(
        spark,
        LEDGER.location(data_dir),
        MODELS.location(data_dir),
        SUCCESSOR,
        warehouse,
        table,
    )
    return scores.select(
        "row_id",
        "txn_key",
        "dest_txn_count_so_far",
        "batch_fraud_probability",
        "batch_is_flagged",
    )


def compare_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the serving model and its successor on the same labelled holdout set."""
    ledger = LEDGER.read(spark, data_dir)
    model_store = MODELS.location(data_dir)
    holdout = batch_features(ledger).filter(
        splits.time_split(filter_model_rows(ledger)).test
    )
    models = {
        version: load_model(spark, model_store, version)
        for version in (IN_SERVICE, SUCCESSOR)
    }
    return scoring.compare_models(holdout.filter("isfraud IS NOT NULL"), models)


def train_serve_skew(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how training-serving skew in destination counts affects scores and flags."""
    model = load_model(spark, MODELS.location(data_dir), IN_SERVICE)
    return scoring.train_serve_skew(LEDGER.read(spark, data_dir), model)


def _build_feature_table(
    spark: SparkSession, data_dir: str, features: Sequence[str] = MODEL_FEATURES
) -> DataFrame:
    features_df = build_study_features(LEDGER.read(spark, data_dir))
    return materialize(features_df.select("row_id", "step", "isfraud", *features))
