"""Data profiling reports for the ledger."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.functions.features import IS_SCORED_TYPE
from tillwatch.operators.sizing import materialize_if_large
from tillwatch.operators.statistics import describe
from tillwatch.plans import profile
from tillwatch.plans.features import (
    filter_study_rows,
    with_dest_counts,
    with_row_level_features,
)
from tillwatch.sources.datasets import LEDGER


def column_null_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count null and non-null values in each ledger column except ``row_id``."""
    return profile.count_nulls(LEDGER.read(spark, data_dir).drop("row_id"))


def class_balance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the class distribution of labelled transactions."""
    return profile.class_balance(LEDGER.read(spark, data_dir))


def fraud_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank transaction types by fraud rate."""
    return profile.rank_by_fraud_rate(LEDGER.read(spark, data_dir), "txn_type")


def fraud_by_step(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute hourly volume, fraud count and fraud rate for the scored transaction types."""
    return profile.compute_fraud_rate_by(
        filter_study_rows(LEDGER.read(spark, data_dir)), "step"
    )


def step_volume_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize hourly volume and fraud before and after the volume drop that skews fraud rates."""
    return profile.summarize_step_volume(
        filter_study_rows(LEDGER.read(spark, data_dir))
    )


def describe_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize amounts, balance errors and the amount-to-balance ratio by label."""
    measures = [
        "amount",
        "newbalancedest",
        "amount_to_balance_ratio",
        "orig_balance_error",
        "dest_balance_error",
    ]
    return profile.describe_by_label(
        with_row_level_features(LEDGER.read(spark, data_dir)), measures
    )


def amount_by_type(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics for amounts by transaction type."""
    transactions = LEDGER.read(spark, data_dir).filter("txn_type IS NOT NULL")
    return describe(transactions, ["txn_type"], "amount")


def amount_boxplot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics of amounts by label for the scored transaction types."""
    return profile.compute_boxplot_by_label(
        LEDGER.read(spark, data_dir).filter(IS_SCORED_TYPE), "amount"
    )


def account_txn_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the transactions sent and received by each account."""
    return profile.count_transactions_per_account(LEDGER.read(spark, data_dir))


def account_activity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize how often senders and receivers recur, to assess velocity feature viability."""
    return profile.summarize_account_activity(LEDGER.read(spark, data_dir))


def type_filter_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure the volume reduction and fraud recall of the transaction type filter."""
    return profile.type_filter_effect(LEDGER.read(spark, data_dir))


def dest_count_by_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize total and running destination counts by label to assess class separation."""
    measures = ["dest_txn_count", "dest_txn_count_so_far"]
    counts = with_dest_counts(LEDGER.read(spark, data_dir)).select("isfraud", *measures)
    return profile.describe_by_label(materialize_if_large(counts), measures)


def approx_active_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily and cumulative distinct account counts for sizing streaming state."""
    return profile.estimate_active_accounts(LEDGER.read(spark, data_dir))


def heavy_destinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find heavy hitters: accounts that receive at least 0.1% of transactions."""
    return profile.heavy_destinations(LEDGER.read(spark, data_dir))
