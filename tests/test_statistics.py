"""Test exact quantiles against NumPy and ranking metrics against hand-computed values."""

import numpy as np
import pytest

from tests.helpers import assert_same_rows, create_df, roc_auc, values
from tillwatch.operators.binning import bucketize
from tillwatch.operators.ranking import prepare_labelled_scores, compute_ranking_metrics
from tillwatch.operators.statistics import (
    bin_counts,
    describe,
    expanding_quantiles,
    quantiles,
)


def test_describe_matches_numpy(spark, either_way):
    rng = np.random.default_rng(3)
    groups = {
        "heavy tails": rng.standard_cauchy(500) ** 3,
        "a third tied": np.r_[np.zeros(200), rng.normal(size=400)],
        "within one band": 1e6 + rng.integers(0, 5000, 700) / 100,
        "constant": np.full(50, 0.1),
        "two": np.array([-0.0, 9e12]),
        None: np.array([7.0]),
    }
    rows = [(name, value) for name, group in groups.items() for value in [*group, None]]
    summary_df = describe(
        create_df(spark, "name string, x double", rows), ["name"], "x"
    )
    expected = [
        (
            name,
            len(group),
            group.mean(),
            group.std(ddof=1) if len(group) > 1 else None,
            *np.quantile(group, [0, 0.25, 0.5, 0.75, 1]),
        )
        for name, group in groups.items()
    ]
    assert_same_rows(values(summary_df), expected)


def test_quantiles_of_all_null_column_are_null(spark, either_way):
    null_df = create_df(spark, "x double", [(None,)])
    assert values(quantiles(null_df, [], "x", {"median": 0.5})) == [(0, None)]


def test_expanding_quantiles_match_numpy_in_every_period(spark, either_way):
    rng = np.random.default_rng(4)
    periods = [1, 2, 4, 5]
    levels = {"least": 0.0, "tenth": 0.1, "median": 0.5, "most": 1.0}
    groups = {
        ("drifting", 1): rng.standard_cauchy(200),
        ("drifting", 3): np.r_[np.zeros(100), rng.normal(50, 1, 300)],
        ("drifting", 6): np.full(400, 1e9),
        ("drifting", None): np.full(400, -1e9),
        ("within one band", 2): 1e6 + rng.integers(0, 500, 700) / 100,
        ("within one band", 4): 1e6 + rng.integers(300, 5000, 700) / 100,
        (None, 4): np.array([7.0]),
    }
    rows = [(*key, value) for key, group in groups.items() for value in [*group, None]]
    rows = create_df(spark, "name string, period int, x double", rows)
    windows = {}
    for (name, start_period), group in groups.items():
        for period in (
            p for p in periods if start_period is not None and start_period <= p
        ):
            windows.setdefault((period, name), []).extend(group)
    expected = [
        (*key, len(x), *np.quantile(x, list(levels.values())))
        for key, x in windows.items()
    ]
    assert_same_rows(
        values(expanding_quantiles(rows, ["name"], "x", levels, periods)), expected
    )


def test_last_bin_includes_upper_edge(spark):
    df = create_df(spark, "x double", [(0.0,), (0.9,), (2.0,), (4.0,)])
    assert bin_counts(df, [], "x", 4).first().asDict() == {
        "counts": [2, 0, 1, 1],
        "total": 4,
    }


def test_bucketize_assigns_edge_values_to_upper_bin(spark):
    df = create_df(
        spark, "i int, x double", enumerate([-1.0, -0.0, 0.0, 4.9, 5.0, None])
    )
    bins = dict(values(bucketize(df, {"x": [0.0, 5.0]})))
    assert bins == dict(enumerate([0, 1, 1, 1, 2, None]))


def test_ranking_metrics_match_hand_computed_values(spark, either_way):
    # Each case is (fraud scores, legitimate scores, expected ROC AUC, expected average precision).
    cases = {
        "perfect": ([0.9, 0.8], [0.2, 0.1], 1.0, 1.0),
        "inverted": ([0.2, 0.1], [0.9, 0.8], 0.0, (1 / 3 + 2 / 4) / 2),
        "all tied": ([0.5], [0.5] * 3, 0.5, 0.25),
        "steps, not trapezoids": ([0.8, 0.35], [0.4, 0.1], 0.75, (1 + 2 / 3) / 2),
        "unscored rows": ([0.9, None], [0.1, None], 1.0, 1.0),
        "no fraud": ([], [0.3], None, None),
        "only fraud": ([0.3], [], None, None),
    }
    rows = [
        (name, label, score)
        for name, (fraud_scores, legitimate_scores, *_) in cases.items()
        for label, scores in ((1, fraud_scores), (0, legitimate_scores), (None, [0.6]))
        for score in scores
    ]
    scored_df = prepare_labelled_scores(
        create_df(spark, "name string, isfraud int, p double", rows), "p"
    )
    metrics = values(
        compute_ranking_metrics(scored_df, ["name"]), "name", "auc", "pr_auc"
    )
    assert_same_rows(metrics, [(name, *case[2:]) for name, case in cases.items()])


def test_ranking_metrics_match_reference_implementation(spark, either_way):
    rng = np.random.default_rng(4)
    labels = (rng.random(800) < 0.1).astype(int)
    scores = np.where(rng.random(800) < 0.3, 0, rng.normal(labels).round(2))
    df = create_df(spark, "isfraud int, p double", zip(labels.tolist(), scores))
    avg_precision = np.mean(
        [labels[scores >= score].mean() for score in scores[labels == 1]]
    )
    metrics_df = compute_ranking_metrics(prepare_labelled_scores(df, "p"), [])
    assert_same_rows(
        values(metrics_df), [(800, roc_auc(labels, scores), avg_precision)]
    )


def test_auc_does_not_overflow_when_pair_count_exceeds_bigint(spark):
    large_count = 4 * 10**12
    score_counts = [
        (0.9, large_count, 0),
        (0.5, large_count, large_count),
        (0.1, 0, large_count),
    ]
    df = create_df(spark, "score double, positives long, negatives long", score_counts)
    assert compute_ranking_metrics(df, []).first().auc == pytest.approx(0.875)
