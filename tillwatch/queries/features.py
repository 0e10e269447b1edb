"""Queries for per-transaction ledger features."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.features import MODEL_FEATURES
from tillwatch.jobs import batch_layer
from tillwatch.plans import features, leakage
from tillwatch.sources.datasets import LEDGER
from tillwatch.sources.scratch import SCRATCH_DATABASE, scratch_location


def batch_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish production features for the full ledger to the catalog and read them back."""
    warehouse = scratch_location(spark, "warehouse")
    table = f"{SCRATCH_DATABASE}.batch_features"
    return batch_layer.publish_features(
        spark, LEDGER.location(data_dir), warehouse, table
    )


def study_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven leakage study features for each labelled, scored transaction."""
    balance_features = ["dest_balance_error", "dest_error_flag", "orig_balance_error"]
    df = features.build_study_features(LEDGER.read(spark, data_dir))
    return df.select("row_id", "step", "isfraud", *balance_features, *MODEL_FEATURES)


def balance_error_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's balance errors, flagged by a threshold fit on legitimate rows."""
    ledger = LEDGER.read(spark, data_dir)
    return leakage.with_error_flag(ledger, leakage.fit_error_threshold(ledger)).select(
        "row_id",
        "is_transfer_type",
        "orig_balance_error",
        "dest_balance_error",
        "threshold",
        "dest_error_flag",
    )


def dest_count_variants(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each transaction's total (leaky) and point-in-time destination counts."""
    df = features.with_dest_counts(LEDGER.read(spark, data_dir))
    return df.select(
        "row_id", "namedest", "step", "dest_txn_count", "dest_txn_count_so_far"
    )


def rolling_txn_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sender's rolling transaction count over the previous 24 hours."""
    df = features.with_rolling_txn_count(LEDGER.read(spark, data_dir))
    return df.select("row_id", "nameorig", "step", "recent_count")


def rolling_amount_deviation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each amount with the mean and standard deviation of the sender's previous ten."""
    return features.with_amount_deviation(LEDGER.read(spark, data_dir)).select(
        "row_id",
        "nameorig",
        "amount",
        "prior_count",
        "prior_mean",
        "prior_std",
        "amount_deviation",
    )


def time_since_last_txn(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the hours since each sender's previous transaction."""
    df = features.with_time_since_last(LEDGER.read(spark, data_dir))
    return df.select("row_id", "nameorig", "step", "previous_step", "steps_since_last")


def type_risk_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the transaction type using its fraud rate in earlier hours."""
    df = features.with_risk_encoding(
        LEDGER.read(spark, data_dir), "txn_type", "type_risk"
    )
    return df.select(
        "row_id", "txn_type", "step", "prior_labelled", "prior_frauds", "type_risk"
    )


def merchant_risk_encoding(spark: SparkSession, data_dir: str) -> DataFrame:
    """Target-encode the destination account using its fraud rate in earlier hours."""
    df = features.with_risk_encoding(
        LEDGER.read(spark, data_dir), "namedest", "dest_risk"
    )
    return df.select(
        "row_id", "namedest", "step", "prior_labelled", "prior_frauds", "dest_risk"
    )
