"""Batch layer jobs: rebuild features from the ledger, train models, and publish curated tables."""

import logging
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast

from tillwatch.functions.features import LEAKY_FEATURES, MODEL_FEATURES
from tillwatch.models.scoring import evaluate_scores, compare_scores, with_batch_score
from tillwatch.models.store import load_model, save_model
from tillwatch.models.training import (
    PRODUCTION_PARAMS,
    BoostingParams,
    fit_boosted_trees,
    prepare,
)
from tillwatch.models.validation import backtest, summarize_folds, walk_forward_validate
from tillwatch.plans.features import (
    batch_features,
    build_combined_features,
    build_study_features,
)
from tillwatch.plans.splits import split_at, split_step, time_split
from tillwatch.sources import topic as topics
from tillwatch.sources.catalog import publish_table, read_table
from tillwatch.sources.scratch import materialize

FEATURE_TABLE = "tillwatch.batch_features"
HOLDOUT_TABLE = "tillwatch.batch_scores"
BACKFILL_TABLE = "tillwatch.history_scores"

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class TrainingResult:
    """The version number of a newly saved model and the rows it scored."""

    model_no: int
    scores: DataFrame = field(repr=False)


def publish_features(
    spark: SparkSession, ledger: str, warehouse: str, table: str = FEATURE_TABLE
) -> DataFrame:
    """Publish the production features for the entire ledger."""
    return publish_table(batch_features(read_table(spark, ledger)), table, warehouse)


def backfill_scores(
    spark: SparkSession,
    ledger: str,
    models: str,
    model_no: int,
    warehouse: str,
    table: str = BACKFILL_TABLE,
) -> DataFrame:
    """Score all historical transactions with a saved model and publish the results."""
    model = load_model(spark, models, model_no)
    scored_df = with_batch_score(batch_features(read_table(spark, ledger)), model)
    return publish_table(scored_df, table, warehouse)


def retrain(
    spark: SparkSession,
    ledger: str,
    models: str,
    warehouse: str,
    table: str = HOLDOUT_TABLE,
    settings: BoostingParams = PRODUCTION_PARAMS,
) -> TrainingResult:
    """Train on the earliest 80 percent of the data and publish scores for the holdout.

    This is the nightly job. It saves a new model version, so the serving model is unaffected.
    """
    features_df = materialize(batch_features(read_table(spark, ledger)))
    split = time_split(features_df)
    model = fit_boosted_trees(prepare(features_df.filter(split.train)), settings).model
    model_no = save_model(spark, model, models)

    holdout_df = features_df.filter(split.test)
    published_df = publish_table(with_batch_score(holdout_df, model), table, warehouse)
    expected = summarize_scores(holdout_df).first()
    actual = summarize_scores(spark.table(table)).first()
    if actual != expected:
        raise RuntimeError(f"{table} holds {actual}, but the holdout has {expected}")
    log.info("published %s: %s", table, actual.asDict())
    log_quality(
        f"model {model_no}", evaluate_scores(published_df, "batch_fraud_probability")
    )
    return TrainingResult(model_no, published_df)


def train_for_serving(
    spark: SparkSession,
    ledger: str,
    models: str,
    settings: BoostingParams = PRODUCTION_PARAMS,
) -> TrainingResult:
    """Train on all labelled history and save the model for the streaming scorer.

    The training rows are scored before saving and after reloading to verify the export.
    """
    train_df = build_study_features(read_table(spark, ledger)).select(
        "row_id", "isfraud", *MODEL_FEATURES
    )
    train_df = materialize(train_df)
    fitted_model = fit_boosted_trees(prepare(train_df), settings).model
    model_no = save_model(spark, fitted_model, models)
    loaded_model = load_model(spark, models, model_no)
    scored_df = loaded_model.score(
        fitted_model.score(train_df, "fitted_probability"), "loaded_probability"
    )
    return TrainingResult(model_no, scored_df)


def validate(
    spark: SparkSession, ledger: str, settings: BoostingParams = PRODUCTION_PARAMS
) -> DataFrame:
    """Run walk-forward validation of the production model on five expanding-window folds.

    The fraud rate drifts so much over time that a single holdout would be misleading.
    """
    features_df = build_study_features(read_table(spark, ledger)).select(
        "step", "isfraud", *MODEL_FEATURES
    )
    feature_sets = {"production": MODEL_FEATURES}
    fold_metrics_df = materialize(
        walk_forward_validate(materialize(features_df), feature_sets, settings)
    )
    log_quality("all folds", summarize_folds(fold_metrics_df, feature_sets))
    return fold_metrics_df.drop("feature_set")


def backtest_leaky_model(
    spark: SparkSession, ledger: str, settings: BoostingParams = PRODUCTION_PARAMS
) -> DataFrame:
    """Score each time fold with a model that also uses the three leaky balance features.

    Returns each test row with its ``fraud_probability`` and its fold's sizes, rates and metrics.
    """
    feature_sets = {"leaky": (*MODEL_FEATURES, *LEAKY_FEATURES)}
    features_df = materialize(build_study_features(read_table(spark, ledger)))
    fold_metrics_df, scores_df = backtest(features_df, feature_sets, settings)
    log_quality("a fold", fold_metrics_df)
    log_quality("all folds", summarize_folds(fold_metrics_df, feature_sets))
    predictions_df = scores_df.selectExpr(
        "row_id", "fold", "isfraud", "score AS fraud_probability"
    )
    return predictions_df.join(broadcast(fold_metrics_df.drop("feature_set")), "fold")


def retrain_with_verdicts(
    spark: SparkSession,
    ledger: str,
    topic: str,
    verdicts: str,
    models: str,
    old_model_no: int,
    settings: BoostingParams = PRODUCTION_PARAMS,
) -> TrainingResult:
    """Retrain on the ledger plus the live transactions that have been labelled by a verdict.

    The latest 20 percent of the labelled live rows are held out and scored by both models.
    """
    live_df = topics.get_scorable_transactions(topics.read(spark, topic))
    features_df = build_combined_features(
        read_table(spark, ledger), live_df, read_table(spark, verdicts)
    )
    labelled_df = materialize(features_df.filter("isfraud IS NOT NULL"))
    labelled_live_df = labelled_df.filter("transaction_id IS NOT NULL")
    cutoff_step = split_step(labelled_live_df)
    split = split_at(cutoff_step)
    train_df = labelled_df if cutoff_step is None else labelled_df.filter(split.train)

    old_model = load_model(spark, models, old_model_no)
    new_model = fit_boosted_trees(prepare(train_df), settings).model
    model_no = save_model(spark, new_model, models)

    holdout_df = old_model.score(labelled_live_df.filter(split.test), "old_probability")
    holdout_df = materialize(new_model.score(holdout_df, "new_probability"))
    score_columns = {old_model_no: "old_probability", model_no: "new_probability"}
    log_quality("the old and the new model", compare_scores(holdout_df, score_columns))
    return TrainingResult(model_no, holdout_df)


def summarize_scores(scores: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``n_fraud``, used to verify a published table."""
    return scores.selectExpr("count(*) AS n_rows", "count_if(isfraud = 1) AS n_fraud")


def log_quality(subject: str, metrics_df: DataFrame) -> None:
    """Log a metrics DataFrame that has one row per model or feature set."""
    for row in metrics_df.collect():
        log.info("quality of %s: %s", subject, row.asDict())
