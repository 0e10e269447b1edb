"""Distributed computation of exact ROC AUC, average precision and precision-recall curves.

Each input row has a ``score`` and counts of ``positives`` and ``negatives`` with that score, so
it can represent one labelled transaction or many.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from tillwatch.functions.sql import aliased_columns, parse_expressions
from tillwatch.operators.sizing import materialize_if_large
from tillwatch.operators.skew import find_hot_groups
from tillwatch.operators.windows import with_running_aggregates


def prepare_labelled_scores(
    df: DataFrame, score: str, label: str = "isfraud"
) -> DataFrame:
    """Derive ranking inputs from a score and a 0/1 label. The metrics ignore unlabelled rows."""
    return df.withColumns(
        parse_expressions(score=score, positives=label, negatives=f"1 - {label}")
    )


def compute_threshold_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``tp`` and ``fp`` per group, using each distinct score as an inclusive threshold.

    Also returns ``positives`` and ``negatives`` per score and the group totals ``all_positives``
    and ``all_negatives``. The input is scanned once and only the aggregated counts are sorted.
    """
    valid_df = df.filter("score IS NOT NULL AND positives + negatives > 0")
    aggregates = aliased_columns(positives="sum(positives)", negatives="sum(negatives)")
    counts_df = materialize_if_large(valid_df.groupBy(*keys, "score").agg(*aggregates))
    cumulative_df = with_running_aggregates(
        counts_df,
        find_hot_groups(counts_df, keys, ["score"]),
        sums={"fn": "positives", "tn": "negatives"},
        totals={"all_positives": "positives", "all_negatives": "negatives"},
    )
    return cumulative_df.withColumns(
        parse_expressions(tp="all_positives - fn", fp="all_negatives - tn")
    )


def compute_ranking_metrics(
    df: DataFrame, keys: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute ``n_values``, ``auc``, ``pr_auc`` and any ``extra_aggs`` over each group's scores.

    ``auc`` gives ties half credit. ``pr_auc`` is average precision: the recall increment times
    precision, summed over distinct scores without interpolation. Both are null if a class is missing.
    """
    # Use doubles because the number of (positive, negative) pairs can overflow a bigint.
    auc = "sum(double(positives) * (tn + negatives / 2)) / sum(positives) / sum(negatives)"
    pr_auc = "sum(positives * (tp / (tp + fp))) / sum(positives)"
    has_both_classes = "sum(positives) > 0 AND sum(negatives) > 0"
    aggregates = aliased_columns(
        n_values="sum(positives) + sum(negatives)",
        auc=f"if({has_both_classes}, {auc}, NULL)",
        pr_auc=f"if({has_both_classes}, {pr_auc}, NULL)",
        **extra_aggs,
    )
    return compute_threshold_counts(df, keys).groupBy(*keys).agg(*aggregates)
