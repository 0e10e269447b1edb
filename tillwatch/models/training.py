"""Fraud model training with Spark ML.

Boosting scans its input once per tree level: up to 1,200 times for the production model. To keep
this cheap, features are binned first, as tree learners do anyway, and rows with the same bins and
label are aggregated into one weighted cell. Every row contributes, but the raw data is scanned
only a few times. The estimators train on the cells, whose count is bounded by the number of bin
combinations.
"""

import math
import re
import sys
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.ml.classification import (
    GBTClassificationModel,
    GBTClassifier,
    LogisticRegression,
)
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import expr, lit

from tillwatch.functions.features import MODEL_FEATURES
from tillwatch.functions.sql import comma_separated, literal, aliased_columns
from tillwatch.models.forest import Forest, Node
from tillwatch.operators.binning import bucketize
from tillwatch.operators.reshape import melt
from tillwatch.operators.statistics import expanding_quantiles, quantiles
from tillwatch.settings import get_shuffle_partitions
from tillwatch.sources.scratch import materialize

BINS_PER_CLASS = 32

# Maps each feature to its bin edges, in ascending order.
Edges = Mapping[str, Sequence[float]]

_EDGE_QUANTILES = {f"edge_{i}": i / BINS_PER_CLASS for i in range(1, BINS_PER_CLASS)}
_NULL_BIN = -1
_CELLS_PER_TASK = 50_000
_MAX_LEAF_SHARE = 0.1
_TREE_LINE_PATTERN = re.compile(r"If \(feature (\d+) <= (\S+)\)|Predict: (\S+)")


@dataclass(frozen=True)
class BoostingParams:
    """Hyperparameters for gradient-boosted trees. The defaults match the production model.

    The last two are disabled by default and can prevent leaves from overfitting to individual
    frauds. They are expressed in terms of fraud counts, since fraud is the minority class.
    """

    trees: int = 200
    depth: int = 6
    rate: float = 0.1
    seed: int = 42
    # Minimum leaf weight, as an equivalent number of fraud rows.
    min_leaf_frauds: float = 0
    # Divided by the fraud count to get the minimum split gain. Smaller gains are treated as noise.
    min_split_gain: float = 0


PRODUCTION_PARAMS = BoostingParams()
# For experiments that compare many models with each other rather than with production.
LIGHTWEIGHT_PARAMS = BoostingParams(trees=20, depth=4, rate=0.3)


@dataclass(frozen=True)
class TrainingSet:
    """Labelled rows aggregated into ``cells``: a bin per feature, ``isfraud`` and ``weight``."""

    edges: Edges
    cells: DataFrame
    n_frauds: int
    n_legitimate: int

    @property
    def features(self) -> tuple[str, ...]:
        return tuple(self.edges)

    @property
    def has_both_classes(self) -> bool:
        return self.n_frauds > 0 and self.n_legitimate > 0

    def upper_edge(self, feature: str, bin_index: int) -> float:
        """Return the exclusive upper bound of a feature's bin. The null bin sorts lowest."""
        return (
            -sys.float_info.max
            if bin_index == _NULL_BIN
            else self.edges[feature][bin_index]
        )

    def narrowed(self, features: Sequence[str]) -> "TrainingSet":
        """Return the training set for a feature subset without rescanning the source rows."""
        if tuple(features) == self.features:
            return self
        edges = {name: self.edges[name] for name in features}
        return _build_training_set(self.cells, edges, self.n_frauds, self.n_legitimate)

    def examples(self, features_expr: str) -> DataFrame:
        """Return the cells as Spark ML input, partitioned and sorted for reproducible fits."""
        key_cols = [*self.features, "isfraud"]
        target_partitions = math.ceil(self.cells.count() / _CELLS_PER_TASK)
        n_partitions = min(
            target_partitions, get_shuffle_partitions(self.cells.sparkSession)
        )
        sorted_df = self.cells.repartition(
            n_partitions, *key_cols
        ).sortWithinPartitions(*key_cols)
        vector = array_to_vector(expr(f"cast({features_expr} AS array<double>)"))
        return sorted_df.select(
            vector.alias("features"), *aliased_columns(label="isfraud"), "weight"
        )


@dataclass(frozen=True)
class BoostedTrees:
    """A fitted model and its normalised, gain-based feature importances."""

    model: Forest
    importances: Mapping[str, float]


def prepare(
    df: DataFrame, features: Sequence[str] = MODEL_FEATURES, edges: Edges | None = None
) -> TrainingSet:
    """Bin and aggregate the labelled rows of ``df``, weighting frauds to balance the classes.

    Pass ``edges`` to reuse a ``compute_expanding_bin_edges`` result for the same rows and features.
    """
    df = df.filter("isfraud IS NOT NULL").selectExpr("isfraud", *features)
    class_counts_df = df.selectExpr("count_if(isfraud = 1)", "count_if(isfraud = 0)")
    n_frauds, n_legitimate = class_counts_df.first()
    edges = edges or _compute_bin_edges(df, features)
    binned_df = bucketize(df, edges).fillna(_NULL_BIN).withColumn("_n_rows", lit(1))
    return _build_training_set(binned_df, edges, n_frauds, n_legitimate)


def compute_expanding_bin_edges(
    df: DataFrame, features: Sequence[str], periods: Mapping[int, str]
) -> dict[int, Edges]:
    """Compute the bin edges ``prepare`` would use for the rows matching each period's predicate.

    Each predicate must also match all rows of earlier periods. This lets the periods share scans
    without leakage: a row only affects the edges of periods whose predicate it matches.
    """
    if not periods:
        return {}
    when_clauses = " ".join(
        f"WHEN {periods[period]} THEN {period}" for period in sorted(periods)
    )
    df = df.filter("isfraud IS NOT NULL").withColumn(
        "period", expr(f"CASE {when_clauses} END")
    )
    melted_df = melt(df, ["period", "isfraud"], features, "feature")
    keys = ["feature", "isfraud"]
    class_quantiles = expanding_quantiles(
        melted_df, keys, "value", _EDGE_QUANTILES, list(periods)
    ).collect()
    return {
        p: _quantiles_to_edges(
            (row for row in class_quantiles if row.period == p), features
        )
        for p in periods
    }


def _build_training_set(
    binned_df: DataFrame, edges: Edges, n_frauds: int, n_legitimate: int
) -> TrainingSet:
    weight_expr = (
        f"sum(_n_rows) * if(isfraud = 1, {literal(n_legitimate / max(n_frauds, 1))}, 1)"
    )
    cells_df = binned_df.groupBy("isfraud", *edges).agg(
        *aliased_columns(weight=weight_expr, _n_rows="sum(_n_rows)")
    )
    return TrainingSet(edges, materialize(cells_df), n_frauds, n_legitimate)


def _compute_bin_edges(df: DataFrame, features: Sequence[str]) -> Edges:
    """Compute edges from exact per-class quantiles, so narrow fraud ranges get their own bins."""
    melted_df = melt(df, ["isfraud"], features, "feature")
    class_quantiles = quantiles(
        melted_df, ["feature", "isfraud"], "value", _EDGE_QUANTILES
    ).collect()
    return _quantiles_to_edges(class_quantiles, features)


def _quantiles_to_edges(
    class_quantiles: Iterable[Row], features: Sequence[str]
) -> Edges:
    edges = {name: set() for name in features}
    for row in class_quantiles:
        edges[row.feature].update(row[level] for level in _EDGE_QUANTILES)
    return {name: sorted(values or [0.0]) for name, values in edges.items()}


def fit_boosted_trees(
    training: TrainingSet, params: BoostingParams = PRODUCTION_PARAMS
) -> BoostedTrees:
    """Fit gradient-boosted trees. Nulls sort below all other values of a feature."""
    if not training.has_both_classes:
        return BoostedTrees(
            _build_base_rate_model(training), dict.fromkeys(training.features, 0.0)
        )
    # After class balancing, frauds account for half of the total weight.
    min_leaf_fraction = params.min_leaf_frauds / training.n_frauds / 2
    gbt_model = GBTClassifier(
        weightCol="weight",
        maxIter=params.trees,
        maxDepth=params.depth,
        stepSize=params.rate,
        seed=params.seed,
        minWeightFractionPerNode=min(min_leaf_fraction, _MAX_LEAF_SHARE),
        minInfoGain=params.min_split_gain / training.n_frauds,
        maxBins=2 * BINS_PER_CLASS + 1,
    ).fit(
        training.examples(f"array({comma_separated(training.features)})").checkpoint()
    )
    model = Forest(
        training.features, tuple(sorted(_parse_tree_nodes(gbt_model, training)))
    )
    importances = gbt_model.featureImportances.toArray().tolist()
    return BoostedTrees(model, dict(zip(training.features, importances)))


def _parse_tree_nodes(
    gbt_model: GBTClassificationModel, training: TrainingSet
) -> Iterator[Node]:
    """Yield the model's nodes, converting split thresholds from bin indices to feature values.

    PySpark exposes tree structure only as a debug string, which lists the nodes in pre-order.
    """
    matches = _TREE_LINE_PATTERN.finditer(gbt_model.toDebugString)

    def parse_subtree(tree_no: int, node_no: int, weight: float) -> Iterator[Node]:
        feature_index, threshold, prediction = next(matches).groups()
        if prediction is not None:
            # Spark's margin is half the log-odds.
            yield Node(
                tree_no,
                node_no,
                is_leaf=True,
                leaf_value=2 * weight * float(prediction),
            )
            return
        feature = training.features[int(feature_index)]
        edge = training.upper_edge(feature, math.floor(float(threshold)))
        children = 2 * node_no + 1, 2 * node_no + 2
        yield Node(tree_no, node_no, False, feature, edge, *children)
        for child in children:
            yield from parse_subtree(tree_no, child, weight)

    for tree_no, weight in enumerate(gbt_model.treeWeights):
        yield from parse_subtree(tree_no, 0, weight)


def fit_logistic(training: TrainingSet, penalty: float = 0.01) -> Forest:
    """Fit a logistic regression on step indicators, one per bin edge of each feature.

    Raw amounts and ratios span ten orders of magnitude and have a nonlinear effect on risk. Step
    indicators need no scaling or null imputation. Each nonzero coefficient becomes a decision stump.
    """
    if not training.has_both_classes:
        return _build_base_rate_model(training)
    bins = {
        feature: range(_NULL_BIN, len(edges))
        for feature, edges in training.edges.items()
    }
    indicators = comma_separated(
        f"transform({literal(bins[name])}, i -> {name} > i)" for name in bins
    )
    estimator = LogisticRegression(
        weightCol="weight", regParam=penalty, standardization=False, tol=1e-4
    )
    lr_model = estimator.fit(training.examples(f"concat({indicators})"))

    nodes = [Node(0, 0, is_leaf=True, leaf_value=lr_model.intercept)]
    feature_bins = [
        (feature, bin_index) for feature in bins for bin_index in bins[feature]
    ]
    terms = [
        (*feature_bin, c)
        for feature_bin, c in zip(
            feature_bins, lr_model.coefficients.toArray().tolist()
        )
        if c != 0
    ]
    for tree_no, (feature, bin_index, coefficient) in enumerate(terms, start=1):
        nodes += [
            Node(
                tree_no,
                0,
                False,
                feature,
                training.upper_edge(feature, bin_index),
                1,
                2,
            ),
            Node(tree_no, 1, is_leaf=True),
            Node(tree_no, 2, is_leaf=True, leaf_value=coefficient),
        ]
    return Forest(training.features, tuple(nodes))


def _build_base_rate_model(training: TrainingSet) -> Forest:
    """Build a fallback model predicting the smoothed fraud rate, for when a class is missing."""
    log_odds = math.log((training.n_frauds + 0.5) / (training.n_legitimate + 1))
    return Forest(training.features, (Node(0, 0, is_leaf=True, leaf_value=log_odds),))
