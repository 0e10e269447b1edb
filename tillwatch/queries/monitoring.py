"""Metrics for the production monitoring dashboard."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import comparison, labels, monitoring
from tillwatch.sources.datasets import SPEED_SCORES, VERDICTS, read_score_tables


def dashboard_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row of KPIs: volume, alerts, latency, agreement rate and AUC."""
    return monitoring.compute_dashboard_kpis(*read_score_tables(spark, data_dir))


def precision_recall_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily precision and recall for each layer."""
    return comparison.compute_daily_precision_recall(
        *read_score_tables(spark, data_dir)
    )


def score_distribution_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed layer's daily score distribution and its PSI against the first day."""
    return monitoring.compute_score_drift(SPEED_SCORES.read(spark, data_dir))


def latency_vs_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the speed layer's daily p50 and p99 latency and its AUC gap to the batch layer."""
    return monitoring.compute_latency_vs_accuracy(*read_score_tables(spark, data_dir))


def attach_delayed_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the current label and label delay to each speed layer score."""
    speed_scores = SPEED_SCORES.read(spark, data_dir)
    verdicts = VERDICTS.read(spark, data_dir)
    label_columns = ["isfraud", "decided_at", "label_delay_hours", "label_status"]
    labelled = labels.with_current_label(speed_scores, verdicts)
    return labelled.select(
        "transaction_id", "fraud_probability", "is_flagged", *label_columns
    )


def alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare hourly alert counts with subsequently confirmed fraud."""
    return labels.build_alert_timeline(
        SPEED_SCORES.read(spark, data_dir), VERDICTS.read(spark, data_dir)
    )


def top_risk_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 flagged transactions per day by fraud probability."""
    return monitoring.get_top_alerts(SPEED_SCORES.read(spark, data_dir))
