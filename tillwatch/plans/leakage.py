"""Target leakage analysis of the balance columns."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast

from tillwatch.functions.features import (
    DEST_BALANCE_ERROR,
    ORIG_BALANCE_ERROR,
    dest_error_flag,
)
from tillwatch.functions.sql import (
    as_flag,
    comma_separated,
    literal,
    aliased_columns,
    parse_expressions,
)
from tillwatch.operators.binning import bucketize
from tillwatch.operators.ranking import prepare_labelled_scores, compute_ranking_metrics
from tillwatch.operators.reshape import (
    build_cartesian_product,
    explode_cases,
    melt,
    union_by_name,
)
from tillwatch.operators.sizing import coalesce_to_parallelism
from tillwatch.operators.statistics import bin_counts, describe, quantiles
from tillwatch.plans.features import with_row_level_features
from tillwatch.sources.scratch import materialize

# Tail quantiles to report, the quantile used as the flag threshold, and histogram settings.
TAIL_PER_MILLE = (1, 10, 900, 950, 970, 990, 995, 999)
THRESHOLD_LEVEL = 0.99
HISTOGRAM_BINS = 100
HISTOGRAM_RANGES = {
    "dest_balance_error": (-1e6, 1e7),
    "orig_balance_error": (-1e6, 1e6),
}

# Accounting artifacts that could leak the label.
ARTIFACTS = {
    "dest_unchanged": "newbalancedest = oldbalancedest",
    "orig_both_zero": "oldbalanceorg = 0 AND newbalanceorig = 0",
    "orig_reconciles": f"abs({ORIG_BALANCE_ERROR}) < 0.01",
    "dest_error_over_1m": f"{DEST_BALANCE_ERROR} > 1000000",
}

# The relative rank error of percentile_approx is at most 1 / accuracy.
_SKETCH_ACCURACY = 10_000
_SCREENING_BINS = 250


def compute_error_quantiles(ledger: DataFrame) -> DataFrame:
    """Compute exact tail quantiles of the destination balance error for legitimate transactions."""
    levels = {f"q{per_mille}": per_mille / 1000 for per_mille in TAIL_PER_MILLE}
    tail_quantiles = quantiles(
        ledger.filter("isfraud = 0"), [], DEST_BALANCE_ERROR, levels
    )
    cases = {
        per_mille: {"error_value": f"q{per_mille}"} for per_mille in TAIL_PER_MILLE
    }
    return tail_quantiles.select(explode_cases("per_mille", cases))


def estimate_error_quantiles(ledger: DataFrame) -> DataFrame:
    """Approximate ``compute_error_quantiles`` in one scan, with at most 0.01 percent rank error."""
    quantiles_expr = _approx_percentile_expr(
        DEST_BALANCE_ERROR, [per_mille / 1000 for per_mille in TAIL_PER_MILLE]
    )
    agg_exprs = aliased_columns(n=f"count({DEST_BALANCE_ERROR})", tails=quantiles_expr)
    cases = {
        per_mille: {"n_values": "n", "error_value": f"tails[{i}]"}
        for i, per_mille in enumerate(TAIL_PER_MILLE)
    }
    legitimate = coalesce_to_parallelism(ledger.filter("isfraud = 0"))
    return legitimate.agg(*agg_exprs).select(explode_cases("per_mille", cases))


def fit_error_threshold(
    ledger: DataFrame, level: float = THRESHOLD_LEVEL
) -> float | None:
    """Return the ``level`` quantile of the destination balance error for legitimate rows."""
    legitimate = ledger.filter("isfraud = 0")
    return (
        quantiles(legitimate, [], DEST_BALANCE_ERROR, {"threshold": level})
        .first()
        .threshold
    )


def with_error_flag(ledger: DataFrame, threshold: float | None) -> DataFrame:
    """Add row-level features, both balance errors, the threshold and a flag for exceeding it."""
    flag_columns = parse_expressions(
        threshold=f"double({literal(threshold)})",
        dest_error_flag=dest_error_flag(threshold),
    )
    return with_row_level_features(ledger).withColumns(flag_columns)


def compute_flag_rates(flagged: DataFrame) -> DataFrame:
    """Compute the error flag rate per label and its ratio to the rate for legitimate rows."""
    agg_exprs = aliased_columns(
        flagged_count="sum(dest_error_flag)",
        total_count="count(*)",
        flag_rate="avg(dest_error_flag)",
    )
    global_agg_exprs = aliased_columns(
        rates="collect_list(struct(*))",
        base_rate="max(flag_rate) FILTER (WHERE isfraud = 0)",
    )
    return (
        flagged.filter("isfraud IS NOT NULL")
        .groupBy("isfraud", "threshold")
        .agg(*agg_exprs)
        .agg(*global_agg_exprs)
        .selectExpr("inline(rates)", "base_rate")
        .withColumns(
            parse_expressions(flag_rate_ratio="try_divide(flag_rate, base_rate)")
        )
        .drop("base_rate")
    )


def compute_error_histograms(
    ledger: DataFrame, n_bins: int = HISTOGRAM_BINS
) -> DataFrame:
    """Compute density histograms of both balance errors per label, including empty bins."""
    positions, axes = {}, []
    for measure, (low, high) in HISTOGRAM_RANGES.items():
        start, end, width = map(literal, (low, high, (high - low) / n_bins))
        position = f"if({measure} BETWEEN {start} AND {end}, ({measure} - {start}) / {width}, NULL)"
        positions[measure] = {"position": position}
        axes.append(f"'{measure}', struct({start} AS start, {width} AS width)")

    labelled = with_row_level_features(ledger.filter("isfraud IS NOT NULL"))
    padded = union_by_name(
        [labelled, build_cartesian_product(ledger.sparkSession, isfraud=[0, 1])]
    )
    bin_positions = padded.select("isfraud", explode_cases("measure_name", positions))
    in_range = as_flag("position IS NOT NULL")
    return (
        bin_counts(
            bin_positions,
            ["measure_name", "isfraud"],
            "position",
            n_bins,
            weight=in_range,
        )
        .withColumns(
            parse_expressions(axis=f"map({comma_separated(axes)})[measure_name]")
        )
        .selectExpr("*", "posexplode(counts) AS (bin_no, n_values)")
        .selectExpr(
            "measure_name",
            "isfraud",
            "bin_no",
            "axis.start + bin_no * axis.width AS bin_start",
            "n_values",
            "try_divide(n_values, axis.width * total) AS density",
        )
    )


def compute_artifact_rates(ledger: DataFrame) -> DataFrame:
    """Compute the count and rate of each pattern in ``ARTIFACTS`` per label."""
    agg_exprs = aliased_columns(
        n="count(*)",
        **{name: f"count_if({check})" for name, check in ARTIFACTS.items()},
    )
    counts = ledger.filter("isfraud IS NOT NULL").groupBy("isfraud").agg(*agg_exprs)
    cases = {
        name: {"n_hits": name, "n_rows": "n", "hit_share": f"{name} / n"}
        for name in ARTIFACTS
    }
    return counts.select("isfraud", explode_cases("check_name", cases))


def compute_class_overlap(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Summarize each feature per label, with the fraction of the other class inside its range.

    A small ``other_class_share`` means that the feature almost perfectly separates the classes.
    """
    keys = ["feature_name", "isfraud"]
    melted = melt(df, ["isfraud"], features, "feature_name")
    class_stats = materialize(describe(melted, keys, "value"))
    # Both broadcast tables have at most two rows per feature.
    overlap = (
        melted.withColumns(parse_expressions(isfraud="1 - isfraud"))
        .join(broadcast(class_stats), keys)
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                other_class_share="avg(int(value BETWEEN min_value AND max_value))"
            )
        )
    )
    return class_stats.join(broadcast(overlap), keys, "left")


def compute_feature_auc(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute the exact univariate ROC AUC of each feature."""
    melted = melt(df, ["isfraud"], features, "feature_name")
    metrics = compute_ranking_metrics(
        prepare_labelled_scores(melted, "value"), ["feature_name"]
    )
    all_features = build_cartesian_product(df.sparkSession, feature_name=features)
    feature_metrics = all_features.join(broadcast(metrics), "feature_name", "left")
    return feature_metrics.selectExpr(
        "feature_name", "coalesce(n_values, 0) AS n_values", "auc"
    )


def estimate_feature_auc(df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Approximate ``compute_feature_auc`` to within 0.003 in two scans, without sorting the rows.

    Values are binned at the fraud class's quantiles, and each quantile also gets its own bin, so
    frequent ties are handled exactly. Only pairs within the same intermediate bin add error, at
    most 0.5 each, and each such bin holds about 1/250 of the frauds.
    """
    levels = [i / _SCREENING_BINS for i in range(_SCREENING_BINS + 1)]
    quantile_exprs = aliased_columns(
        **{feature: _approx_percentile_expr(feature, levels) for feature in features}
    )
    frauds = coalesce_to_parallelism(df.filter("isfraud = 1"))
    bin_edges = {}
    for feature, cut_points in frauds.agg(*quantile_exprs).first().asDict().items():
        cut_points = cut_points or [0.0]
        bin_edges[feature] = sorted(
            {*cut_points, *(math.nextafter(point, math.inf) for point in cut_points)}
        )
    return compute_feature_auc(bucketize(df, bin_edges), features)


def _approx_percentile_expr(value_expr: str, levels: Sequence[float]) -> str:
    return f"percentile_approx({value_expr}, {literal(levels)}, {_SKETCH_ACCURACY})"
