"""Data profiling for the ledger: completeness, class balance, volumes and distributions."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr, lit

from tillwatch.functions.clock import DAY_NO
from tillwatch.functions.features import IS_SCORED_TYPE
from tillwatch.functions.sql import (
    all_not_null,
    literal,
    aliased_columns,
    parse_expressions,
)
from tillwatch.operators.reshape import explode_cases, melt
from tillwatch.operators.sizing import build_partial_sketches, materialize_if_large
from tillwatch.operators.statistics import (
    QUARTILES,
    describe,
    describe_exprs,
    quantiles,
)
from tillwatch.operators.windows import count_earlier_rows

VOLUME_DROP_STEP = 400
WHISKER_IQR_MULTIPLIER = 1.5

# 2**14 HyperLogLog registers give a standard error of 0.8 percent.
_SKETCH_BITS = 14
# Keeps the sketch's count error below half the heavy-hitter threshold.
_COUNTERS_PER_CANDIDATE = 5


def count_nulls(df: DataFrame) -> DataFrame:
    """Count null and non-null values per column in a single scan."""
    counts = df.agg(
        *aliased_columns(_rows="count(*)", **{c: f"count({c})" for c in df.columns})
    )
    cases = {
        column: {"n_null": f"_rows - {column}", "n_filled": column}
        for column in df.columns
    }
    return counts.select(explode_cases("column_name", cases))


def class_balance(ledger: DataFrame) -> DataFrame:
    """Return the row count and percentage of labelled rows for each label present."""
    counts = ledger.agg(
        *aliased_columns(labelled="count(isfraud)", frauds="sum(isfraud)")
    )
    cases = {0: {"n_rows": "labelled - frauds"}, 1: {"n_rows": "frauds"}}
    class_counts = counts.select("labelled", explode_cases("isfraud", cases)).filter(
        "n_rows > 0"
    )
    return class_counts.selectExpr(
        "isfraud", "n_rows", "100 * n_rows / labelled AS pct"
    )


def compute_fraud_rate_by(df: DataFrame, key: str) -> DataFrame:
    """Compute the fraud count, labelled row count and fraud rate grouped by ``key``."""
    agg_exprs = aliased_columns(
        fraud_count="sum(isfraud)", total_count="count(*)", fraud_rate="avg(isfraud)"
    )
    return df.filter(all_not_null(key, "isfraud")).groupBy(key).agg(*agg_exprs)


def rank_by_fraud_rate(df: DataFrame, key: str) -> DataFrame:
    """Return ``compute_fraud_rate_by`` with a 1-based ``rank_no`` by descending fraud rate."""
    rates = materialize_if_large(compute_fraud_rate_by(df, key))
    ranked = count_earlier_rows(rates, [], ["-fraud_rate", key], "rank_no")
    return ranked.withColumns(parse_expressions(rank_no="int(rank_no + 1)"))


def summarize_step_volume(
    df: DataFrame, cutoff_step: int = VOLUME_DROP_STEP
) -> DataFrame:
    """Summarize hourly volume, fraud count and fraud rate overall and on each side of a cutoff."""
    period_expr = f"explode(array('all', if(step <= {cutoff_step}, 'early', 'late')))"
    step_stats = compute_fraud_rate_by(df, "step").withColumns(
        parse_expressions(volume="total_count", period=period_expr)
    )
    melted = melt(
        step_stats, ["period"], ["volume", "fraud_count", "fraud_rate"], "measure_name"
    )
    # Groups stay small: each has one value per hour of history.
    agg_exprs = aliased_columns(n_steps="count(*)", **describe_exprs("value"))
    return melted.groupBy("period", "measure_name").agg(*agg_exprs)


def describe_by_label(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Compute summary statistics for each measure per label."""
    melted = melt(
        df.filter("isfraud IS NOT NULL"), ["isfraud"], measures, "measure_name"
    )
    return describe(melted, ["isfraud", "measure_name"], "value")


def compute_boxplot_by_label(df: DataFrame, measure: str) -> DataFrame:
    """Compute quartiles, whiskers and the outlier count per label."""
    df = df.filter(all_not_null("isfraud", measure))
    quartiles_by_label = quantiles(df, ["isfraud"], measure, QUARTILES)
    fence_offset = f"{WHISKER_IQR_MULTIPLIER} * (p75 - p25)"
    is_inlier = f"({measure} BETWEEN p25 - {fence_offset} AND p75 + {fence_offset})"
    agg_exprs = aliased_columns(
        whisker_low=f"min({measure}) FILTER (WHERE {is_inlier})",
        whisker_high=f"max({measure}) FILTER (WHERE {is_inlier})",
        n_outliers=f"count_if(NOT {is_inlier})",
    )
    return (
        df.join(broadcast(quartiles_by_label), "isfraud")
        .groupBy(*quartiles_by_label.columns)
        .agg(*agg_exprs)
    )


def count_transactions_per_account(ledger: DataFrame) -> DataFrame:
    """Count transactions per account and side (origin or destination)."""
    sides = {"origin": {"account": "nameorig"}, "destination": {"account": "namedest"}}
    accounts = ledger.select(explode_cases("side", sides)).filter("account IS NOT NULL")
    return accounts.groupBy("side", "account").agg(*aliased_columns(n_rows="count(*)"))


def summarize_account_activity(ledger: DataFrame) -> DataFrame:
    """Summarize transactions per account by side, to assess whether velocity features are viable."""
    agg_exprs = aliased_columns(
        n_accounts="count(*)",
        n_single="count_if(n_rows = 1)",
        n_5_plus="count_if(n_rows >= 5)",
        n_10_plus="count_if(n_rows >= 10)",
        # Cardinality is low: counts that sum to n have fewer than sqrt(2n) distinct values.
        **describe_exprs("n_rows"),
    )
    return count_transactions_per_account(ledger).groupBy("side").agg(*agg_exprs)


def type_filter_effect(ledger: DataFrame) -> DataFrame:
    """Compute the volume reduction and fraud recall of filtering to scored transaction types."""
    agg_exprs = aliased_columns(
        n_rows="count(*)",
        n_kept=f"count_if({IS_SCORED_TYPE})",
        n_fraud="count_if(isfraud = 1)",
        n_fraud_kept=f"count_if(isfraud = 1 AND {IS_SCORED_TYPE})",
    )
    ratio_columns = parse_expressions(
        volume_reduction="try_divide(n_rows - n_kept, n_rows)",
        fraud_recall="try_divide(n_fraud_kept, n_fraud)",
    )
    return ledger.agg(*agg_exprs).withColumns(ratio_columns)


def estimate_active_accounts(ledger: DataFrame) -> DataFrame:
    """Estimate daily distinct senders, receivers and cumulative receivers of scored transactions.

    The ledger is reduced to two HLL sketches per day, so the running union reads one row per day.
    """

    def build_sketch_expr(column: str) -> str:
        # Hash first, because hll_sketch_agg ignores empty strings.
        return f"hll_sketch_agg(if({column} IS NULL, NULL, xxhash64({column})), {_SKETCH_BITS})"

    scored_txns = ledger.filter(f"{IS_SCORED_TYPE} AND step IS NOT NULL")
    sketch_exprs = {
        "origins": build_sketch_expr("nameorig"),
        "receivers": build_sketch_expr("namedest"),
    }
    partial_sketches = build_partial_sketches(
        scored_txns.withColumns(parse_expressions(day_no=DAY_NO)),
        "day_no",
        n_rows="count(*)",
        **sketch_exprs,
    )
    merge_exprs = {name: f"hll_union_agg({name})" for name in sketch_exprs}
    daily_sketches = partial_sketches.groupBy("day_no").agg(
        *aliased_columns(n_rows="sum(n_rows)", **merge_exprs)
    )
    estimates = aliased_columns(
        n_origins="hll_sketch_estimate(origins)",
        n_destinations="hll_sketch_estimate(receivers)",
        destinations_so_far="hll_sketch_estimate(hll_union_agg(receivers) OVER (ORDER BY day_no))",
    )
    return daily_sketches.select("day_no", "n_rows", *estimates)


def heavy_destinations(ledger: DataFrame, min_share: float = 0.001) -> DataFrame:
    """Return the accounts that receive at least ``min_share`` of all transactions.

    A frequent-items sketch yields at most ``2 / min_share`` candidates, including every heavy
    hitter. A second scan counts those exactly, so the other accounts are never shuffled.
    """
    destinations = ledger.select("namedest").filter("namedest IS NOT NULL")
    max_candidates = math.ceil(2 / min_share)
    sketch_expr = (
        f"approx_top_k_accumulate(namedest, {_COUNTERS_PER_CANDIDATE * max_candidates})"
    )
    agg_exprs = aliased_columns(
        top=f"approx_top_k_estimate(approx_top_k_combine(sketch), {max_candidates})"
    )
    # Unlike a global aggregate, grouping by a constant returns no rows for empty input.
    top_k = (
        build_partial_sketches(destinations, sketch=sketch_expr)
        .groupBy(lit(True))
        .agg(*agg_exprs)
    )
    candidates = broadcast(top_k.selectExpr("explode(top.item) AS candidate"))
    return (
        destinations.join(candidates, expr("namedest = candidate"), "left")
        .groupBy(*aliased_columns(namedest="candidate"))
        .agg(*aliased_columns(estimated_count="count(*)"))
        .agg(
            *aliased_columns(
                counts="collect_list(struct(*))", total_rows="sum(estimated_count)"
            )
        )
        .selectExpr("inline(counts)", "total_rows")
        .filter(
            f"namedest IS NOT NULL AND estimated_count / total_rows >= {literal(min_share)}"
        )
    )
