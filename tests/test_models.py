"""Test scoring against a reference tree traversal, the model store, and training on synthetic data."""

import math
import random

import pytest
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, expr, lit, udf

from tests.helpers import (
    START,
    create_df,
    create_ledger_df,
    message,
    collect_records,
    roc_auc,
    create_topic_df,
    values,
)
from tillwatch import schemas, settings
from tillwatch.jobs.batch_layer import retrain
from tillwatch.jobs.serving import train_and_serve
from tillwatch.models import forest, validation
from tillwatch.models.forest import Forest, Node
from tillwatch.models.scoring import with_stream_score
from tillwatch.models.store import load_model, save_model
from tillwatch.models.training import (
    BoostingParams,
    fit_boosted_trees,
    fit_logistic,
    prepare,
)
from tillwatch.operators.binning import bucketize

FAST_BOOSTING = BoostingParams(trees=4, depth=3, rate=0.3)
FEATURES = ("constant", "ratio", "noise")
EXAMPLES_SCHEMA = "row_id int, isfraud int, constant int, ratio double, noise double"


def predict_by_traversal(model, row):
    nodes = {(node.tree_no, node.node_no): node for node in model.nodes}
    log_odds = 0.0
    for node in (node for node in model.nodes if node.node_no == 0):
        while not node.is_leaf:
            value = row[node.feature]
            goes_left = (
                node.null_goes_left if value is None else value < node.split_value
            )
            node = nodes[node.tree_no, node.left_no if goes_left else node.right_no]
        log_odds += node.leaf_value
    return 1 / (1 + math.exp(-log_odds))


def examples(spark, seed, size=3000):
    """Generate rows where frauds have a null ratio or one just below 1. Some rows are unlabelled."""
    rng, rows = random.Random(seed), []
    for row_id in range(size):
        label = rng.choice([1, None, *[0] * 18])
        fraud_ratio = rng.choice([None, rng.uniform(0.999, 1), rng.uniform(0.999, 1)])
        ratio = fraud_ratio if label == 1 else rng.lognormvariate(0, 3)
        rows.append((row_id, label, 1, ratio, rng.random()))
    return create_df(spark, EXAMPLES_SCHEMA, rows)


@pytest.mark.parametrize(
    "grid_cells", [forest.MAX_GRID_CELLS, 0], ids=["grid", "bitmaps"]
)
@pytest.mark.parametrize("model_no", [1, 2])
def test_scores_match_tree_traversal_at_split_boundaries(
    spark, models, monkeypatch, model_no, grid_cells
):
    monkeypatch.setattr(forest, "MAX_GRID_CELLS", grid_cells)
    model = load_model(spark, models, model_no)
    rng = random.Random(6)
    candidates = {name: [None, -0.0, -1e300, 1e300] * 5 for name in model.features}
    for feature, threshold in {
        (n.feature, n.split_value) for n in model.nodes if not n.is_leaf
    }:
        candidates[feature] += [threshold, math.nextafter(threshold, -math.inf)]
    rows = [
        {name: rng.choice(candidates[name]) for name in candidates} for _ in range(400)
    ]
    schema = ", ".join(f"{name} double" for name in reversed(model.features))
    scored = collect_records(model.score(create_df(spark, schema, rows), "p"))
    assert len(scored) == len(rows)
    assert [row["p"] for row in scored] == pytest.approx(
        [predict_by_traversal(model, r) for r in scored], 1e-12
    )


def test_flag_uses_unrounded_probability(spark):
    below_threshold_model = Forest(("amount",), (Node(0, 0, True, leaf_value=-1e-6),))
    df = create_ledger_df(spark, {}).withColumn("dest_txn_count_so_far", lit(0))
    scored_df = with_stream_score(df, below_threshold_model, model_no=7)
    assert values(scored_df, "fraud_probability", "is_flagged", "model_version") == [
        (0.5, 0, "7")
    ]


def test_save_model_preserves_earlier_versions_and_feature_order(spark, at, models):
    first = load_model(spark, models, 1)
    second = Forest(("z", "a"), (Node(0, 0, True, leaf_value=0.25),))
    assert [save_model(spark, model, at("store")) for model in (first, second)] == [
        1,
        2,
    ]
    assert [load_model(spark, at("store"), model_no) for model_no in (1, 2)] == [
        first,
        second,
    ]
    with pytest.raises(LookupError, match="no model 3"):
        load_model(spark, at("store"), 3)


def test_prepare_aggregates_labelled_rows_and_balances_class_weights(spark):
    df = examples(spark, seed=1)
    training = prepare(df, FEATURES)
    n_legitimate = df.filter("isfraud = 0").count()
    weights = dict(values(training.cells.groupBy("isfraud").sum("weight")))
    assert weights == pytest.approx({0: n_legitimate, 1: n_legitimate})
    assert training.cells.count() < n_legitimate


def test_narrowed_matches_prepare_on_feature_subset(spark):
    df = examples(spark, seed=1)
    feature_subset = ("ratio", "constant")
    narrowed = prepare(df, FEATURES).narrowed(feature_subset)
    expected = prepare(df, feature_subset)
    assert (narrowed.features, narrowed.edges) == (feature_subset, expected.edges)
    assert values(narrowed.cells) == values(expected.cells)


def test_each_fold_is_binned_once_for_all_feature_sets(spark, monkeypatch):
    calls = []
    monkeypatch.setattr(
        validation, "prepare", lambda *args: calls.append(args) or prepare(*args)
    )
    df = examples(spark, seed=1).withColumn("step", col("row_id"))
    feature_sets = {"blind": ("constant", "noise"), "informed": ("noise", "ratio")}
    metrics_df = validation.walk_forward_validate(
        df, feature_sets, BoostingParams(trees=1, depth=3)
    )
    assert values(metrics_df.filter("auc > 0.9"), "feature_set") == [("informed",)] * 5
    assert len(calls) == 5


def test_folds_share_scans_to_compute_bin_edges(spark, monkeypatch, configure):
    configure({settings.SMALL_INPUT_BYTES: 0})
    size = 3000
    prepared_folds = []
    rows_read = spark.sparkContext.accumulator(0)

    @udf("double")
    def count_reads(value):
        rows_read.add(1)
        return value

    def prepare_spy(df, *args):
        training = prepare(df, *args)
        prepared_folds.append((df, training))
        return training

    monkeypatch.setattr(validation, "prepare", prepare_spy)
    df = examples(spark, seed=1, size=size).withColumn("step", col("row_id"))
    df = df.withColumn("ratio", count_reads("ratio"))
    validation.backtest(df, {"all": FEATURES}, BoostingParams(trees=1, depth=3))
    # Read budget in sixths of the input: 2 * 5 for all bin edges, 15 for binning, 5 for scoring.
    assert rows_read.value <= size * (2 * 5 + 15 + 5) / 6

    assert len(prepared_folds) == 5
    for train_df, actual in prepared_folds:
        expected = prepare(train_df, FEATURES)
        assert actual.edges == expected.edges
        assert values(actual.cells) == values(expected.cells)


def test_exported_trees_match_spark_ml_predictions(spark, monkeypatch):
    fitted, original_fit = [], GBTClassifier.fit
    monkeypatch.setattr(
        GBTClassifier,
        "fit",
        lambda *args: fitted.append(original_fit(*args)) or fitted[0],
    )
    training = prepare(examples(spark, seed=1), FEATURES)
    test_df = examples(spark, seed=2)
    trees = fit_boosted_trees(training, FAST_BOOSTING)

    binned_df = bucketize(test_df, training.edges).fillna(-1, FEATURES)
    features_df = binned_df.withColumn("features", array_to_vector(array(*FEATURES)))
    expected_df = (
        fitted[0]
        .transform(features_df)
        .select("row_id", vector_to_array("probability")[1])
    )
    actual = values(trees.model.score(test_df, "p"), "row_id", "p")
    assert dict(actual) == pytest.approx(dict(values(expected_df)), 1e-12)
    assert {node.tree_no for node in trees.model.nodes} == set(
        range(FAST_BOOSTING.trees)
    )
    assert trees.importances["constant"] == 0
    assert trees.importances["ratio"] > 0.9


def fit_a_few_trees(training):
    return fit_boosted_trees(training, FAST_BOOSTING).model


@pytest.mark.parametrize("fit", [fit_a_few_trees, fit_logistic])
def test_model_learns_signal_from_narrow_range_and_nulls(spark, fit):
    model = fit(prepare(examples(spark, seed=1), FEATURES))
    scored = values(model.score(examples(spark, seed=2), "p"), "isfraud", "p")
    assert roc_auc(*zip(*scored)) > 0.97


@pytest.mark.parametrize("kept", ["isfraud = 0", "isfraud = 1", "false"])
def test_single_class_or_empty_input_yields_constant_model(spark, kept):
    df = examples(spark, seed=1, size=200)
    trees = fit_boosted_trees(prepare(df.filter(kept), FEATURES), FAST_BOOSTING)
    [(probability,)] = set(values(trees.model.score(df, "p"), "p"))
    assert (probability > 0.5) == (kept == "isfraud = 1")
    assert set(trees.importances.values()) == {0}


def test_scores_are_independent_of_holdout_labels_and_row_order(spark, at, sample_dir):
    def run_retrain(name, df):
        df.write.parquet(at(name))
        result = retrain(
            spark,
            at(name),
            at("models"),
            at("warehouse"),
            "nightly.scores",
            FAST_BOOSTING,
        )
        return result.scores

    ledger_df = spark.read.parquet(f"{sample_dir}/txn_history.parquet")
    original_df = run_retrain("original", ledger_df)
    holdout_start = original_df.agg(F.min("step")).first()[0]
    expected = values(original_df, "row_id", "batch_fraud_probability")
    flipped_label = expr(f"if(step >= {holdout_start}, 1 - isfraud, isfraud)")
    changed_df = run_retrain(
        "changed", ledger_df.withColumn("isfraud", flipped_label).repartition(5)
    )
    assert values(changed_df, "row_id", "batch_fraud_probability") == expected


def test_bin_edges_are_exact_quantiles_of_all_rows(spark):
    df = spark.range(64_001).selectExpr("0 AS isfraud", "id AS amount")
    assert prepare(df, ["amount"]).edges == {"amount": list(range(2000, 64_000, 2000))}


def test_serving_resumes_without_retraining_or_duplicating_rows(spark, at, sample_dir):
    def serve_messages(*messages):
        create_topic_df(spark, messages).write.mode("append").parquet(at("topic"))
        paths = map(at, ("topic", "verdicts", "models", "scores", "checkpoint"))
        scored_df = train_and_serve(
            spark, f"{sample_dir}/txn_history.parquet", *paths, FAST_BOOSTING
        )
        return sorted(
            values(
                scored_df, "msg_id", "dest_txn_count_so_far", "model_version", "isfraud"
            )
        )

    create_df(spark, schemas.VERDICTS, [(1, "t2", 1, START)]).write.parquet(
        at("verdicts")
    )
    assert serve_messages(message(1)) == [(1, 0, "1", None)]
    assert serve_messages(message(2)) == [(1, 0, "1", None), (2, 1, "1", 1)]
