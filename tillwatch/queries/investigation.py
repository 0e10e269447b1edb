"""Queries that generate leads for fraud investigators."""

from pyspark.sql import DataFrame, SparkSession

from tillwatch.plans import investigation
from tillwatch.sources.datasets import LEDGER


def drain_then_cash_out(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match account-draining transfers to cash-outs of the same funds within 24 hours."""
    return investigation.match_drains_to_cash_outs(LEDGER.read(spark, data_dir))


def trace_drained_funds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return accounts that stolen funds could reach via later transfers, with the earliest step."""
    return investigation.trace_tainted_accounts(LEDGER.read(spark, data_dir))


def fraud_account_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group victim and mule accounts into connected components of fraudulent transfers."""
    return investigation.group_fraud_accounts(LEDGER.read(spark, data_dir))
