"""Validation experiments that fit many models in parallel on a materialized feature table."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from concurrent.futures import ThreadPoolExecutor
from itertools import chain, product

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.features import MODEL_FEATURES
from tillwatch.functions.sql import literal, aliased_columns, parse_expressions
from tillwatch.models.forest import Forest
from tillwatch.models.scoring import evaluate_scores
from tillwatch.models.training import (
    LIGHTWEIGHT_PARAMS,
    PRODUCTION_PARAMS,
    BoostingParams,
    TrainingSet,
    compute_expanding_bin_edges,
    fit_boosted_trees,
    fit_logistic,
    prepare,
)
from tillwatch.operators.reshape import explode_cases, union_by_name
from tillwatch.plans.splits import (
    N_FOLDS,
    N_REPEATS,
    Split,
    fold_split,
    build_walk_forward_folds,
    with_stratified_fold,
)
from tillwatch.sources.scratch import materialize

FOLDS = range(1, N_FOLDS + 1)
REPEATS = range(1, N_REPEATS + 1)

# Each fit runs a long series of small Spark jobs, so several fits can share the cluster.
_PARALLEL_FITS = 10


def walk_forward_validate(
    df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    params: BoostingParams = PRODUCTION_PARAMS,
) -> DataFrame:
    """Return fold metadata and test ``auc`` and ``pr_auc`` for each ``feature_set`` and fold.

    Bins, class weights and trees are fitted on each fold's training rows only. Skipped folds
    have null metrics.
    """
    folds_df = materialize(build_walk_forward_folds(df))
    scores = _score_out_of_time(df, folds_df, feature_sets, params)
    # Materialize so the downstream filter on score does not evaluate the models a second time.
    scores = materialize(scores.select("feature_set", "fold", "isfraud", "score"))
    return _compute_fold_metrics(scores, folds_df, feature_sets)


def backtest(
    df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    params: BoostingParams = PRODUCTION_PARAMS,
) -> tuple[DataFrame, DataFrame]:
    """Return the ``walk_forward_validate`` metrics and every test row with its ``score``.

    Test rows from skipped folds are included with a null score.
    """
    folds_df = materialize(build_walk_forward_folds(df))
    scores = materialize(_score_out_of_time(df, folds_df, feature_sets, params))
    return materialize(_compute_fold_metrics(scores, folds_df, feature_sets)), scores


def summarize_folds(
    metrics_df: DataFrame, feature_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the mean and sample stddev of ``walk_forward_validate`` metrics per feature set."""
    cases = {
        name: {"n_features": literal(len(features))}
        for name, features in feature_sets.items()
    }
    feature_counts_df = metrics_df.sparkSession.range(1).select(
        explode_cases("feature_set", cases)
    )
    aggregates = aliased_columns(
        n_features="max(n_features)",
        folds_used="int(count_if(NOT skipped))",
        auc_mean="avg(auc)",
        auc_std="stddev_samp(auc)",
        pr_auc_mean="avg(pr_auc)",
        pr_auc_std="stddev_samp(pr_auc)",
    )
    return (
        union_by_name([feature_counts_df, metrics_df])
        .groupBy("feature_set")
        .agg(*aggregates)
    )


def compare_frozen_and_retrained(
    df: DataFrame, params: BoostingParams = LIGHTWEIGHT_PARAMS
) -> DataFrame:
    """Compare a model retrained for each fold against the frozen model from the first fold."""
    splits = _collect_fold_splits(build_walk_forward_folds(df))
    training_sets = _prepare_training_sets(df, splits, MODEL_FEATURES)

    def fit(fold: int) -> Forest:
        return fit_boosted_trees(training_sets[fold], params).model

    models = _fit_in_parallel(df.sparkSession, fit, product(splits))
    test_specs = {}
    for fold, split in splits.items():
        test_specs["frozen", fold] = split, models[(FOLDS[0],)]
        test_specs["retrained", fold] = split, models[(fold,)]
    return _evaluate_test_sets(
        df, test_specs, policy=["frozen", "retrained"], fold=FOLDS
    ).selectExpr(
        "policy",
        "fold",
        "test_size",
        "test_frauds",
        "n_flagged",
        "true_positives",
        "try_divide(true_positives, n_flagged) AS flag_precision",
        "try_divide(true_positives, test_frauds) AS flag_recall",
        "auc",
    )


def cross_validate(
    df: DataFrame, params: BoostingParams = LIGHTWEIGHT_PARAMS
) -> DataFrame:
    """Compare logistic regression and boosted trees on the same repeated stratified folds."""
    stratified_df = materialize(with_stratified_fold(df))

    def build_split(repeat_no: int, fold: int) -> Split:
        repeat_filter = f"repeat_no = {repeat_no}"
        return Split(
            train=f"{repeat_filter} AND fold != {fold}",
            test=f"{repeat_filter} AND fold = {fold}",
        )

    def fit(repeat_no: int, fold: int) -> dict[str, Forest]:
        training = prepare(stratified_df.filter(build_split(repeat_no, fold).train))
        return {
            "logistic": fit_logistic(training),
            "boosted": fit_boosted_trees(training, params).model,
        }

    models_by_trial = _fit_in_parallel(df.sparkSession, fit, product(REPEATS, FOLDS))
    test_specs = {
        (name, *trial): (build_split(*trial), model)
        for trial, models in models_by_trial.items()
        for name, model in models.items()
    }
    trials = {
        "model_name": ["logistic", "boosted"],
        "repeat_no": REPEATS,
        "fold": FOLDS,
    }
    return _evaluate_test_sets(stratified_df, test_specs, **trials).drop(
        "n_flagged", "true_positives"
    )


def _score_out_of_time(
    df: DataFrame,
    folds_df: DataFrame,
    feature_sets: Mapping[str, Sequence[str]],
    params: BoostingParams,
) -> DataFrame:
    splits = _collect_fold_splits(folds_df)
    trainable_splits = _collect_fold_splits(folds_df.filter("NOT skipped"))
    features = list(dict.fromkeys(chain(*feature_sets.values())))
    training_sets = _prepare_training_sets(df, trainable_splits, features)

    def fit(feature_set: str, fold: int) -> Forest:
        training = training_sets[fold].narrowed(feature_sets[feature_set])
        return fit_boosted_trees(training, params).model

    models = _fit_in_parallel(
        df.sparkSession, fit, product(feature_sets, trainable_splits)
    )
    trials = product(feature_sets, splits)
    test_specs = {
        (name, fold): (splits[fold], models.get((name, fold))) for name, fold in trials
    }
    return _score_test_sets(df, test_specs, feature_set=feature_sets, fold=FOLDS)


def _prepare_training_sets(
    df: DataFrame, splits: Mapping[int, Split], features: Sequence[str]
) -> dict[int, TrainingSet]:
    """Prepare a training set per fold. The expanding windows share scans to compute bin edges."""
    edges = compute_expanding_bin_edges(
        df, features, {fold: split.train for fold, split in splits.items()}
    )

    def prepare_fold(fold: int) -> TrainingSet:
        return prepare(df.filter(splits[fold].train), features, edges[fold])

    training_sets = _fit_in_parallel(df.sparkSession, prepare_fold, product(splits))
    return {fold: training_sets[(fold,)] for fold in splits}


def _compute_fold_metrics(
    scores: DataFrame, folds_df: DataFrame, feature_sets: Iterable[str]
) -> DataFrame:
    scored_df = scores.filter("score IS NOT NULL")
    metrics_df = evaluate_scores(
        scored_df, "score", feature_set=feature_sets, fold=FOLDS
    )
    return metrics_df.select("feature_set", "fold", "auc", "pr_auc").join(
        folds_df, "fold"
    )


def _collect_fold_splits(folds_df: DataFrame) -> dict[int, Split]:
    bounds = folds_df.select("fold", "train_end", "test_end").collect()
    return {fold: fold_split(*map(literal, cutoffs)) for fold, *cutoffs in bounds}


def _fit_in_parallel(
    spark: SparkSession, fit: Callable, trials: Iterable[tuple]
) -> dict:
    """Call ``fit(*trial)`` per trial in threads that inherit the caller's Spark job properties."""
    with ThreadPoolExecutor(_PARALLEL_FITS) as pool:
        futures = {
            t: pool.submit(inheritable_thread_target(spark)(fit), *t) for t in trials
        }
    return {trial: future.result() for trial, future in futures.items()}


def _score_test_sets(
    df: DataFrame,
    test_specs: Mapping[tuple, tuple[Split, Forest | None]],
    **trials: Iterable,
) -> DataFrame:
    """Score each trial's test rows with its model. Trials not in ``test_specs`` produce no rows."""

    def score_trial(trial: tuple) -> DataFrame:
        split, model = test_specs.get(trial, (Split("false", "false"), None))
        test_df = df.filter(split.test)
        if model:
            test_df = model.score(test_df, "score")
        else:
            test_df = test_df.withColumns(parse_expressions(score="double(NULL)"))
        return test_df.withColumns(
            parse_expressions(**dict(zip(trials, map(literal, trial))))
        )

    return union_by_name(map(score_trial, product(*trials.values())))


def _evaluate_test_sets(
    df: DataFrame, test_specs: Mapping[tuple, tuple[Split, Forest]], **trials: Iterable
) -> DataFrame:
    metrics_df = evaluate_scores(
        _score_test_sets(df, test_specs, **trials), "score", **trials
    )
    return metrics_df.withColumnsRenamed(
        {"n_rows": "test_size", "n_fraud": "test_frauds"}
    )
