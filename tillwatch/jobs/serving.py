"""Train a model on the ledger, serve it, and evaluate it against later verdicts."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.features import MODEL_FEATURES
from tillwatch.jobs.batch_layer import log_quality
from tillwatch.models.forest import Forest
from tillwatch.models.scoring import evaluate_scores
from tillwatch.models.store import load_model, save_model
from tillwatch.models.training import (
    PRODUCTION_PARAMS,
    BoostingParams,
    fit_boosted_trees,
    prepare,
)
from tillwatch.operators.joins import lookup
from tillwatch.plans.features import build_study_features
from tillwatch.plans.labels import latest_verdicts
from tillwatch.sources.catalog import read_table
from tillwatch.sources.folders import Folder
from tillwatch.sources.scratch import materialize
from tillwatch.streaming.runner import run_available_now
from tillwatch.streaming.scorer import scorer


def train_and_serve(
    spark: SparkSession,
    ledger: str,
    topic: str,
    verdicts: str,
    models: str,
    output: str,
    checkpoint: str,
    settings: BoostingParams = PRODUCTION_PARAMS,
) -> DataFrame:
    """Train and save a model, score the topic with the saved model, and evaluate the scores.

    A rerun with the same checkpoint reuses the model and scores only new messages.
    """
    model_no, model = load_or_fit_model(spark, ledger, models, checkpoint, settings)
    run_available_now(scorer(spark, topic, models, model_no, checkpoint, table=output))
    return build_serving_evaluation(spark, output, verdicts, model)


def load_or_fit_model(
    spark: SparkSession,
    ledger: str,
    models: str,
    checkpoint: str,
    settings: BoostingParams = PRODUCTION_PARAMS,
) -> tuple[int, Forest]:
    """Return the version number and model for this checkpoint, training one if none exists."""
    marker_dir = Folder(spark, f"{checkpoint}/model_no")
    if markers := marker_dir.names("*"):
        return int(markers[0]), load_model(spark, models, int(markers[0]))
    train_df = build_study_features(read_table(spark, ledger)).select(
        "isfraud", *MODEL_FEATURES
    )
    model = fit_boosted_trees(prepare(materialize(train_df)), settings).model
    model_no = save_model(spark, model, models)
    marker_dir.create(str(model_no))
    return model_no, model


def build_serving_evaluation(
    spark: SparkSession, output: str, verdicts: str, model: Forest
) -> DataFrame:
    """Return the streaming scores with the model's ``offline_probability`` and latest labels."""
    rescored_df = model.score(read_table(spark, output), "offline_probability")
    labels_df = latest_verdicts(read_table(spark, verdicts)).select(
        "transaction_id", "isfraud"
    )
    evaluation_df = materialize(lookup(rescored_df, labels_df, ["transaction_id"]))
    log_quality(
        "the model in service", evaluate_scores(evaluation_df, "fraud_probability")
    )
    return evaluation_df
