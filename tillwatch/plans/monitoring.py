"""Production monitoring metrics: latency, drift, alerts and message quality."""

from pyspark.sql import DataFrame

from tillwatch.functions.clock import DAY_NO, LATENCY_MS
from tillwatch.functions.sql import (
    all_not_null,
    literal,
    aliased_columns,
    parse_expressions,
)
from tillwatch.operators.joins import lookup
from tillwatch.operators.ranking import compute_ranking_metrics
from tillwatch.operators.reshape import (
    build_cartesian_product,
    first_per_key,
    concat_columns,
    union_by_name,
    with_columns_no_inline,
)
from tillwatch.operators.statistics import bin_counts, quantiles
from tillwatch.plans import comparison
from tillwatch.plans.comparison import LAYERS, SCORE_BINS
from tillwatch.schemas import MESSAGE_FIELDS, get_column_names
from tillwatch.sources import json_records

LATENCY_LEVELS = {"p50_ms": 0.5, "p99_ms": 0.99}

# Minimum bin share, which keeps the population stability index finite when a bin is empty.
_PSI_EPSILON = 0.000001


def message_schema_report(messages: DataFrame) -> DataFrame:
    """Count messages by validation status for each payload field."""
    # Nearly all messages are fully valid and skip per-field validation. Only counts are shuffled.
    is_valid = all_not_null(*get_column_names(MESSAGE_FIELDS)) + " AND well_formed"
    parsed = json_records.parse_records(
        messages.select("payload"), "payload", MESSAGE_FIELDS
    )
    payload_to_validate = f"if({is_valid}, NULL, payload)"
    prechecked = with_columns_no_inline(
        parsed, flawless=is_valid, text=payload_to_validate
    )
    all_ok = literal(["ok"] * len(MESSAGE_FIELDS))
    status_counts = (
        json_records.with_field_statuses(prechecked, "text", MESSAGE_FIELDS)
        .groupBy(*aliased_columns(statuses=f"if(flawless, {all_ok}, statuses)"))
        .agg(*aliased_columns(n="count(*)"))
        .selectExpr("n", "posexplode(statuses) AS (field_no, status)")
    )
    all_fields = build_cartesian_product(
        messages.sparkSession, field_no=range(len(MESSAGE_FIELDS))
    )
    agg_exprs = aliased_columns(
        field_name=f"{literal([field.name for field in MESSAGE_FIELDS])}[field_no]",
        is_required=f"{literal([field.required for field in MESSAGE_FIELDS])}[field_no]",
        **{
            f"n_{s}": f"sum(if(status = '{s}', n, 0))"
            for s in json_records.FIELD_STATUSES
        },
    )
    return (
        union_by_name([status_counts, all_fields])
        .groupBy("field_no")
        .agg(*agg_exprs)
        .drop("field_no")
    )


def compute_score_drift(speed: DataFrame, n_bins: int = SCORE_BINS) -> DataFrame:
    """Compute each day's score histogram and population stability index against the first day."""
    speed_with_day = speed.withColumns(parse_expressions(day_no=DAY_NO))
    histograms = bin_counts(
        speed_with_day, ["day_no"], f"fraud_probability * {n_bins}", n_bins
    ).withColumns(
        parse_expressions(
            shares=f"transform(counts, n -> greatest(n / total, {literal(_PSI_EPSILON)}))"
        )
    )
    psi_terms = "zip_with(shares, first_shares, (a, b) -> (a - b) * ln(a / b))"
    return (
        histograms.withColumn(
            "first_shares", histograms.selectExpr("min_by(shares, day_no)").scalar()
        )
        .withColumns(
            parse_expressions(
                psi=f"aggregate({psi_terms}, 0D, (sum, term) -> sum + term)"
            )
        )
        .selectExpr("*", "posexplode(counts) AS (bin_no, n_rows)")
        .selectExpr("day_no", "bin_no", "n_rows", "n_rows / total AS bin_share", "psi")
    )


def get_top_alerts(speed: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each day's highest-risk alerts. Spark pushes the limit down to each input partition."""
    output_columns = ["transaction_id", "txn_key", "amount", "fraud_probability"]
    sort_key = "struct(-fraud_probability, -amount) AS safety"
    alerts = speed.filter("is_flagged = 1").selectExpr(
        *output_columns, "step", sort_key
    )
    rank_no = "row_number() OVER (PARTITION BY day_no ORDER BY safety, transaction_id)"
    return (
        first_per_key(alerts, ["transaction_id"], ["safety", "step", "txn_key"])
        .withColumns(parse_expressions(day_no=DAY_NO))
        .select("day_no", *aliased_columns(rank_no=rank_no), *output_columns)
        .filter(f"rank_no <= {top_n}")
    )


def compute_latency_vs_accuracy(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Compute the speed layer's daily scoring latency and its AUC gap to the batch layer."""
    speed = speed.withColumns(parse_expressions(day_no=DAY_NO))
    latency = quantiles(speed, ["day_no"], LATENCY_MS, LATENCY_LEVELS)
    metrics = compute_ranking_metrics(
        _compute_daily_weighted_scores(speed, batch), ["day_no", "layer"]
    )
    agg_exprs = aliased_columns(
        n_timed="coalesce(max(n_values), 0)",
        **{name: f"max({name})" for name in LATENCY_LEVELS},
        **{
            f"{layer}_auc": f"max(auc) FILTER (WHERE layer = '{layer}')"
            for layer in LAYERS
        },
    )
    return (
        union_by_name(
            [speed.select("day_no"), latency, metrics.select("day_no", "layer", "auc")]
        )
        .groupBy("day_no")
        .agg(*agg_exprs)
        .withColumns(parse_expressions(auc_gap="batch_auc - speed_auc"))
    )


def _compute_daily_weighted_scores(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Weight each layer's scores by labelled pair count, using the day of the pair's speed row."""
    labelled = batch.filter("isfraud IS NOT NULL")
    class_count_exprs = aliased_columns(
        positives="sum(isfraud)", negatives="sum(1 - isfraud)"
    )
    class_counts_by_key = labelled.groupBy("txn_key").agg(*class_count_exprs)
    speed_scores = lookup(speed, class_counts_by_key, ["txn_key"], "inner").selectExpr(
        "day_no",
        "'speed' AS layer",
        "fraud_probability AS score",
        "positives",
        "negatives",
    )
    # The key includes the step, so each list normally has one day and is bounded by the date range.
    days_by_key = (
        speed.groupBy("txn_key", "day_no")
        .agg(*aliased_columns(speed_rows="count(*)"))
        .groupBy("txn_key")
        .agg(*aliased_columns(days="collect_list(struct(day_no, speed_rows))"))
    )
    batch_with_day = lookup(labelled, days_by_key, ["txn_key"], "inner").selectExpr(
        "*", "inline(days)"
    )
    batch_scores = batch_with_day.selectExpr(
        "day_no",
        "'batch' AS layer",
        "batch_fraud_probability AS score",
        "speed_rows * isfraud AS positives",
        "speed_rows * (1 - isfraud) AS negatives",
    )
    return union_by_name([speed_scores, batch_scores])


def compute_dashboard_kpis(speed: DataFrame, batch: DataFrame) -> DataFrame:
    """Return one row of KPIs: transactions, alerts, latency, agreement and both layers' AUC."""
    transactions = speed.groupBy("transaction_id").agg(
        *aliased_columns(alert="max(is_flagged) = 1")
    )
    return concat_columns(
        transactions.agg(
            *aliased_columns(n_transactions="count(*)", n_alerts="count_if(alert)")
        ),
        quantiles(speed, [], LATENCY_MS, LATENCY_LEVELS).drop("n_values"),
        comparison.build_reconciliation_summary(speed, batch).select(
            "agreement_rate", "speed_auc", "batch_auc"
        ),
    )
