"""Apply models to feature rows and evaluate the scores."""

from collections.abc import Iterable, Mapping

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillwatch.functions.features import (
    IS_SCORED_TYPE,
    ROW_FEATURES,
    SCORE_PLACES,
    TXN_KEY,
    risk_flag,
)
from tillwatch.functions.sql import (
    all_not_null,
    as_flag,
    aliased_columns,
    parse_expressions,
)
from tillwatch.models.forest import Forest
from tillwatch.operators.ranking import prepare_labelled_scores, compute_ranking_metrics
from tillwatch.operators.reshape import build_cartesian_product, explode_cases
from tillwatch.operators.skew import find_hot_groups
from tillwatch.operators.windows import with_running_aggregates
from tillwatch.plans.features import LEDGER_ORDER


def with_stream_score(
    transactions: DataFrame, model: Forest, model_no: int
) -> DataFrame:
    """Score transactions that already have running counts. The flag uses the unrounded score."""
    scored = model.score(
        transactions.withColumns(parse_expressions(**ROW_FEATURES)), "exact"
    )
    output_cols = parse_expressions(
        txn_key=TXN_KEY,
        fraud_probability=f"round(exact, {SCORE_PLACES})",
        is_flagged=risk_flag("exact"),
        scored_at="current_timestamp()",
        model_version=f"'{model_no}'",
    )
    return scored.withColumns(output_cols).drop("exact")


def with_batch_score(features: DataFrame, model: Forest) -> DataFrame:
    """Add the batch layer's unrounded probability and its flag."""
    scored = model.score(features, "batch_fraud_probability")
    return scored.withColumns(
        parse_expressions(batch_is_flagged=risk_flag("batch_fraud_probability"))
    )


def evaluate_scores(scored: DataFrame, score: str, **trials: Iterable) -> DataFrame:
    """Compute evaluation metrics for each trial.

    ``trials`` maps each grouping column to its values. Returns one row for every combination, with
    ``n_rows``, ``n_fraud``, ``n_flagged``, ``true_positives``, ``auc`` and ``pr_auc``.
    """
    count_exprs = {
        "n_rows": "sum(positives + negatives)",
        "n_fraud": "sum(positives)",
        "n_flagged": f"sum({risk_flag('score')} * (positives + negatives))",
        "true_positives": f"sum({risk_flag('score')} * positives)",
    }
    metrics = compute_ranking_metrics(
        prepare_labelled_scores(scored, score), list(trials), **count_exprs
    )
    if trials:
        trial_grid = build_cartesian_product(scored.sparkSession, **trials)
        metrics = trial_grid.join(broadcast(metrics), list(trials), "left")
    filled_counts = (f"coalesce({name}, 0) AS {name}" for name in count_exprs)
    return metrics.selectExpr(*trials, *filled_counts, "auc", "pr_auc")


def compare_models(holdout: DataFrame, models: Mapping[int, Forest]) -> DataFrame:
    """Score the same rows with every model and run ``evaluate_scores`` per ``model_no``."""
    score_cols = {model_no: f"score_{model_no}" for model_no in models}
    for model_no, model in models.items():
        holdout = model.score(holdout, score_cols[model_no])
    return compare_scores(holdout, score_cols)


def compare_scores(scored: DataFrame, score_cols: Mapping[int, str]) -> DataFrame:
    """Run ``evaluate_scores`` per ``model_no``, given each model's score column."""
    cases = {model_no: {"score": column} for model_no, column in score_cols.items()}
    return evaluate_scores(
        scored.select("isfraud", explode_cases("model_no", cases)),
        "score",
        model_no=score_cols,
    )


def train_serve_skew(ledger: DataFrame, model: Forest) -> DataFrame:
    """Measure how training-serving skew in the destination transaction count affects flags.

    Training counts all of a destination's rows, while serving counts only those eligible for
    scoring. Returns one row per combination of training flag and serving flag.
    """
    valid_rows = ledger.filter(all_not_null("step", "namedest"))
    is_served = f"{IS_SCORED_TYPE} AND amount IS NOT NULL"
    with_counts = with_running_aggregates(
        valid_rows,
        find_hot_groups(valid_rows, ["namedest"], LEDGER_ORDER),
        sums={"training_count": "1", "serving_count": as_flag(is_served)},
    )
    scored = with_counts.filter(is_served).withColumns(
        parse_expressions(**ROW_FEATURES)
    )
    for mode in ("training", "serving"):
        scored = model.score(scored, mode, dest_txn_count_so_far=f"{mode}_count")
    flags = aliased_columns(
        training_flag=risk_flag("training"), serving_flag=risk_flag("serving")
    )
    metrics = aliased_columns(
        n_rows="count(*)",
        n_count_differs="count_if(training_count != serving_count)",
        mean_count_gap="avg(training_count - serving_count)",
        mean_probability_shift="avg(abs(training - serving))",
    )
    return scored.groupBy(*flags).agg(*metrics)
