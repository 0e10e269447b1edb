"""Metrics over all pairs of speed-layer and batch-layer rows with the same ``txn_key``.

A key with m speed rows and n batch rows has m * n pairs, so the tables are never joined. Pair
counts are products of per-key counts, and score statistics weight each row by its number of pairs.
The cost stays linear in the table sizes regardless of duplicate keys.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast

from tillwatch.functions.clock import DAY_NO
from tillwatch.functions.sql import (
    as_flag,
    comma_separated,
    aliased_columns,
    parse_expressions,
)
from tillwatch.operators.ranking import (
    compute_ranking_metrics,
    compute_threshold_counts,
)
from tillwatch.operators.reshape import (
    explode_cases,
    last_per_key,
    concat_columns,
    union_by_name,
)
from tillwatch.operators.sizing import materialize_if_large
from tillwatch.operators.statistics import bin_counts
from tillwatch.operators.windows import with_group_totals

LAYERS = ("speed", "batch")
SCORE_BINS = 50

# Indicator expressions summed per key. Only batch rows have a label.
_COUNT_EXPRS = {
    "speed_rows": as_flag("layer = 'speed'"),
    "speed_flags": as_flag("layer = 'speed' AND flagged = 1"),
    "batch_rows": as_flag("layer = 'batch'"),
    "batch_flags": as_flag("layer = 'batch' AND flagged = 1"),
    "frauds": as_flag("isfraud = 1"),
    "flagged_frauds": as_flag("isfraud = 1 AND flagged = 1"),
    "legits": as_flag("isfraud = 0"),
    "flagged_legits": as_flag("isfraud = 0 AND flagged = 1"),
}

# Per-key counts of speed rows, batch rows and batch frauds, indexed by flag value (0 or 1).
_SPEED_COUNTS_BY_FLAG = ("(speed_rows - speed_flags)", "speed_flags")
_BATCH_COUNTS_BY_FLAG = ("(batch_rows - batch_flags)", "batch_flags")
_FRAUD_COUNTS_BY_FLAG = ("(frauds - flagged_frauds)", "flagged_frauds")

_PRECISION_RECALL = {
    "flag_precision": "try_divide(tp, tp + fp)",
    "flag_recall": "try_divide(tp, tp + fn)",
}
_F1 = "try_divide(2 * tp, 2 * tp + fp + fn)"


def count_by_key(speed_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Count each key's rows and flags per layer, and its batch rows by label and flag."""
    return (
        _union_layers(speed_df, batch_df)
        .groupBy("txn_key")
        .agg(*_sums_or_zero(**_COUNT_EXPRS))
    )


def count_matches(key_counts_df: DataFrame) -> DataFrame:
    """Return one row with both tables' row counts and the number of matched pairs."""
    row_counts = {name: name for name in ("speed_rows", "batch_rows")}
    return key_counts_df.agg(
        *_sums_or_zero(**row_counts, matched_rows="speed_rows * batch_rows")
    )


def compute_key_coverage(key_counts_df: DataFrame) -> DataFrame:
    """Count keys, rows and duplicate keys, grouped by which layers contain the key."""
    coverage_expr = """CASE WHEN batch_rows = 0 THEN 'speed_only'
        WHEN speed_rows = 0 THEN 'batch_only' ELSE 'both' END"""
    aggs = aliased_columns(
        n_keys="count(*)",
        speed_rows="sum(speed_rows)",
        batch_rows="sum(batch_rows)",
        speed_repeated_keys="count_if(speed_rows > 1)",
        batch_repeated_keys="count_if(batch_rows > 1)",
        joined_rows="sum(speed_rows * batch_rows)",
    )
    return key_counts_df.groupBy(*aliased_columns(coverage=coverage_expr)).agg(*aggs)


def summarize_one_to_one_matches(key_counts_df: DataFrame) -> DataFrame:
    """Return one row counting one-to-one matches, plus duplicate keys and unmatched rows by layer."""
    aggs = _sums_or_zero(
        matched_rows="least(speed_rows, batch_rows)",
        speed_repeated_keys=as_flag("speed_rows > 1"),
        batch_repeated_keys=as_flag("batch_rows > 1"),
        speed_unmatched_rows="greatest(speed_rows - batch_rows, 0)",
        batch_unmatched_rows="greatest(batch_rows - speed_rows, 0)",
    )
    return key_counts_df.agg(*aggs)


def flag_crosstab(key_counts_df: DataFrame) -> DataFrame:
    """Count pairs and fraud pairs for each observed combination of speed and batch flags."""
    cells = comma_separated(
        f"""struct({speed_flag} AS speed_flagged, {batch_flag} AS batch_flagged,
            sum({_SPEED_COUNTS_BY_FLAG[speed_flag]} * {_BATCH_COUNTS_BY_FLAG[batch_flag]}) AS n_pairs,
            sum({_SPEED_COUNTS_BY_FLAG[speed_flag]} * {_FRAUD_COUNTS_BY_FLAG[batch_flag]}) AS n_fraud)"""
        for speed_flag in (0, 1)
        for batch_flag in (0, 1)
    )
    crosstab_df = key_counts_df.agg(*aliased_columns(cells=f"array({cells})"))
    return crosstab_df.selectExpr("inline(cells)").filter("n_pairs > 0")


def compute_confusion_metrics(key_counts_df: DataFrame) -> DataFrame:
    """Compute each layer's confusion matrix, precision, recall and F1 over labelled pairs."""
    totals = _sums_or_zero(
        fraud_pairs="speed_rows * frauds",
        legit_pairs="speed_rows * legits",
        speed_tp="speed_flags * frauds",
        speed_fp="speed_flags * legits",
        batch_tp="speed_rows * flagged_frauds",
        batch_fp="speed_rows * flagged_legits",
    )
    confusion_exprs = {
        layer: {
            "tp": f"{layer}_tp",
            "fp": f"{layer}_fp",
            "fn": f"fraud_pairs - {layer}_tp",
            "tn": f"legit_pairs - {layer}_fp",
        }
        for layer in LAYERS
    }
    metric_cols = parse_expressions(**_PRECISION_RECALL, f1=_F1)
    return (
        key_counts_df.agg(*totals)
        .select(explode_cases("layer", confusion_exprs))
        .withColumns(metric_cols)
    )


def compute_daily_precision_recall(
    speed_df: DataFrame, batch_df: DataFrame
) -> DataFrame:
    """Compute precision, recall and their day-over-day changes by layer and the batch row's day."""
    df = _with_key_counts(speed_df, batch_df, "speed_rows", "speed_flags")
    flagged_pairs = {
        "speed": {"flags": "speed_flags"},
        "batch": {"flags": "speed_rows * flagged"},
    }
    aggs = aliased_columns(
        n_pairs="sum(speed_rows)",
        tp="sum(flags * isfraud)",
        fp="sum(flags * (1 - isfraud))",
        fn="sum((speed_rows - flags) * isfraud)",
    )
    day_window = "OVER (PARTITION BY layer ORDER BY day_no)"
    change_cols = parse_expressions(
        precision_change=f"flag_precision - lag(flag_precision) {day_window}",
        recall_change=f"flag_recall - lag(flag_recall) {day_window}",
    )
    return (
        df.filter("isfraud IS NOT NULL AND speed_rows > 0")
        .select(
            "day_no", "isfraud", "speed_rows", explode_cases("layer", flagged_pairs)
        )
        .groupBy("layer", "day_no")
        .agg(*aggs)
        .withColumns(parse_expressions(**_PRECISION_RECALL))
        .withColumns(change_cols)
    )


def compute_weighted_scores(speed_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Count rows (``n_rows``) and their matched pairs per ``layer``, ``score`` and flag.

    Of those ``n_pairs``, the ``positives`` are fraud, the ``negatives`` are legitimate, and
    ``batch_alerts`` were flagged by the batch layer.
    """
    count_cols = {
        "n_pairs": "batch_rows",
        "positives": "frauds",
        "negatives": "legits",
        "batch_alerts": "batch_flags",
    }
    weights = {
        name: f"sum(if(layer = 'speed', {count_col}, speed_rows * {_COUNT_EXPRS[count_col]}))"
        for name, count_col in count_cols.items()
    }
    df = _with_key_counts(speed_df, batch_df, "speed_rows", *count_cols.values())
    score_groups = df.groupBy("layer", "score", "flagged")
    return materialize_if_large(
        score_groups.agg(*aliased_columns(n_rows="count(*)", **weights))
    )


def summarize_agreement(weighted_df: DataFrame) -> DataFrame:
    """Return one row with row and pair counts, flag agreement rate and missed frauds per layer."""

    def sum_for_layer(layer: str, expr: str) -> str:
        return f"coalesce(sum({expr}) FILTER (WHERE layer = '{layer}'), 0)"

    agreeing_pairs = sum_for_layer(
        "speed", "if(flagged = 1, batch_alerts, n_pairs - batch_alerts)"
    )
    aggs = aliased_columns(
        **{f"{layer}_rows": sum_for_layer(layer, "n_rows") for layer in LAYERS},
        matched_rows=sum_for_layer("speed", "n_pairs"),
        fraud_rows=sum_for_layer("speed", "positives"),
        agreement_rate=f"try_divide({agreeing_pairs}, {sum_for_layer('speed', 'n_pairs')})",
        **{
            f"{layer}_missed": sum_for_layer(layer, "positives * (1 - flagged)")
            for layer in LAYERS
        },
    )
    return weighted_df.agg(*aggs)


def compute_layer_metrics(weighted_df: DataFrame) -> DataFrame:
    """Return one row with each layer's ROC AUC and average precision over labelled pairs."""
    aggs = {
        f"{layer}_{name}": f"max({metric}) FILTER (WHERE layer = '{layer}')"
        for layer in LAYERS
        for name, metric in (("auc", "auc"), ("ap", "pr_auc"))
    }
    return compute_ranking_metrics(weighted_df, ["layer"]).agg(*aliased_columns(**aggs))


def build_reconciliation_summary(speed_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Combine ``summarize_agreement`` and ``compute_layer_metrics`` into one row."""
    weighted_df = compute_weighted_scores(speed_df, batch_df)
    return concat_columns(
        summarize_agreement(weighted_df), compute_layer_metrics(weighted_df)
    )


def precision_recall_curves(weighted_df: DataFrame) -> DataFrame:
    """Compute each layer's precision and recall using every distinct score as a threshold."""
    curves_df = compute_threshold_counts(weighted_df, ["layer"]).withColumnRenamed(
        "score", "threshold"
    )
    return curves_df.select(
        "layer", "threshold", "tp", "fp", *aliased_columns(**_PRECISION_RECALL)
    )


def find_best_thresholds(weighted_df: DataFrame) -> DataFrame:
    """Find the threshold that maximizes F1 for each layer, choosing the highest on ties."""
    curves_df = compute_threshold_counts(weighted_df, ["layer"]).withColumnRenamed(
        "score", "threshold"
    )
    metrics_df = curves_df.select(
        "layer", "threshold", *aliased_columns(**_PRECISION_RECALL, f1=_F1)
    )
    return last_per_key(metrics_df, ["layer"], ["f1", "threshold"])


def compute_score_histograms(
    weighted_df: DataFrame, bins: int = SCORE_BINS
) -> DataFrame:
    """Count each layer's pairs in equal-width bins between its minimum and maximum score."""
    margin = "if(min(score) = max(score), 0.5D, 0D)"
    edges = aliased_columns(low=f"min(score) - {margin}", high=f"max(score) + {margin}")
    matched_df = weighted_df.filter("n_pairs > 0")
    score_ranges_df = matched_df.groupBy("layer").agg(*edges)
    histograms_df = bin_counts(
        matched_df.join(broadcast(score_ranges_df), "layer"),
        score_ranges_df.columns,
        position=f"(score - low) / (high - low) * {bins}",
        bins=bins,
        weight="n_pairs",
    )
    return histograms_df.selectExpr(
        "*", "posexplode(counts) AS (bin_no, n_pairs)"
    ).selectExpr(
        "layer",
        "bin_no",
        f"low + bin_no * (high - low) / {bins} AS bin_start",
        "n_pairs",
    )


def _union_layers(speed_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Union both layers under a common schema so that one shuffle co-locates each key's rows."""
    speed_scores_df = speed_df.selectExpr(
        "txn_key",
        "'speed' AS layer",
        "fraud_probability AS score",
        "is_flagged AS flagged",
    )
    batch_scores_df = batch_df.selectExpr(
        "txn_key",
        "'batch' AS layer",
        "batch_fraud_probability AS score",
        "batch_is_flagged AS flagged",
        "isfraud",
        f"{DAY_NO} AS day_no",
    )
    return union_by_name([speed_scores_df, batch_scores_df])


def _with_key_counts(
    speed_df: DataFrame, batch_df: DataFrame, *count_cols: str
) -> DataFrame:
    count_exprs = {name: _COUNT_EXPRS[name] for name in count_cols}
    return with_group_totals(
        _union_layers(speed_df, batch_df), ["txn_key"], count_exprs
    )


def _sums_or_zero(**exprs: str) -> list[Column]:
    """Build sum aggregates that return 0 instead of null on empty input."""
    return aliased_columns(
        **{name: f"coalesce(sum({expr}), 0)" for name, expr in exprs.items()}
    )
