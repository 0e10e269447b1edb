"""Label plans based on verdicts, which arrive days after a transaction and may be revised."""

from pyspark.sql import DataFrame

from tillwatch.functions.clock import HOUR, elapsed
from tillwatch.functions.sql import comma_separated, aliased_columns, parse_expressions
from tillwatch.operators.joins import lookup
from tillwatch.operators.reshape import last_per_key, union_by_name
from tillwatch.schemas import VERDICT_ORDER


def latest_verdicts(verdicts: DataFrame) -> DataFrame:
    """Return the latest verdict for each transaction. Its label may be null."""
    valid_verdicts = verdicts.filter("transaction_id IS NOT NULL")
    return last_per_key(valid_verdicts, ["transaction_id"], VERDICT_ORDER)


def with_current_label(scores: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Add each row's latest verdict, label delay and ``label_status``, preserving the row count."""
    label_columns = parse_expressions(
        label_delay_hours=elapsed("event_timestamp", "decided_at", HOUR),
        label_status="""CASE WHEN verdict_id IS NULL THEN 'pending'
            WHEN isfraud IS NULL THEN 'open' ELSE 'labelled' END""",
    )
    return lookup(scores, latest_verdicts(verdicts), ["transaction_id"]).withColumns(
        label_columns
    )


def build_alert_timeline(speed: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Count transactions, alerts by outcome and missed frauds per step."""
    outcome_counts = aliased_columns(
        n_transactions="count(*)",
        n_alerts="count_if(alert)",
        alerts_confirmed="count_if(alert AND isfraud = 1)",
        alerts_cleared="count_if(alert AND isfraud = 0)",
        alerts_pending="count_if(alert AND isfraud IS NULL)",
        frauds_missed="count_if(NOT alert AND isfraud = 1)",
    )
    return (
        speed.groupBy("transaction_id")
        .agg(*aliased_columns(step="min(step)", alert="max(is_flagged) = 1"))
        .join(latest_verdicts(verdicts), "transaction_id", "left")
        .groupBy("step")
        .agg(*outcome_counts)
    )


def build_three_way_comparison(
    speed: DataFrame, batch: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Return both layers' scores and the best available label for each key in either layer.

    The latest verdict on any of the key's transactions takes precedence over the ledger's label.
    """
    verdict_expr = f"struct({comma_separated(VERDICT_ORDER)}, isfraud) AS verdict"
    speed_with_verdicts = lookup(speed, latest_verdicts(verdicts), ["transaction_id"])
    layers = [
        speed_with_verdicts.selectExpr(
            "txn_key", "fraud_probability", "is_flagged", verdict_expr
        ),
        batch.select(
            "txn_key", "batch_fraud_probability", "batch_is_flagged", "isfraud"
        ),
    ]
    agg_exprs = aliased_columns(
        speed_probability="max(fraud_probability)",
        speed_flagged="max(is_flagged)",
        batch_probability="max(batch_fraud_probability)",
        batch_flagged="max(batch_is_flagged)",
        true_label="coalesce(max(verdict).isfraud, max(isfraud))",
        label_source="""CASE WHEN max(verdict).isfraud IS NOT NULL THEN 'verdict'
            WHEN max(isfraud) IS NOT NULL THEN 'batch' END""",
    )
    return union_by_name(layers).groupBy("txn_key").agg(*agg_exprs)
