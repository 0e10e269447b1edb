"""Trace account-takeover fraud through account drains, onward transfers and cash-outs."""

from pyspark.sql import DataFrame

from tillwatch.functions.features import AMOUNT_TO_BALANCE_RATIO
from tillwatch.functions.sql import all_not_null, aliased_columns
from tillwatch.operators.graph import connected_components, find_earliest_arrivals
from tillwatch.operators.joins import interval_join, lookup
from tillwatch.sources.scratch import materialize

# A drain transfers 99.99-100% of the sender's balance; its cash-out may lag by CASH_OUT_STEPS.
IS_DRAIN = f"txn_type = 'TRANSFER' AND {AMOUNT_TO_BALANCE_RATIO} BETWEEN 0.9999 AND 1"
CASH_OUT_STEPS = 24


def match_drains_to_cash_outs(
    ledger: DataFrame, within_steps: int = CASH_OUT_STEPS
) -> DataFrame:
    """Join each drain to its recipient's same-amount cash-outs up to ``within_steps`` later."""
    valid_df = ledger.filter("step IS NOT NULL AND amount > 0")
    drains_df = valid_df.filter(IS_DRAIN).selectExpr(
        "row_id AS drain_row_id",
        "nameorig AS victim",
        "namedest AS mule",
        "amount",
        "step AS drain_step",
    )
    cash_outs_df = valid_df.filter("txn_type = 'CASH_OUT'").selectExpr(
        "row_id AS cash_out_row_id", "nameorig AS mule", "amount", "step"
    )
    matched_df = interval_join(
        drains_df, cash_outs_df, ["mule", "amount"], "drain_step", "step", within_steps
    )
    delay_expr = "step - drain_step AS steps_between"
    return matched_df.selectExpr(
        "drain_row_id", "cash_out_row_id", "victim", "mule", "amount", delay_expr
    )


def trace_tainted_accounts(ledger: DataFrame) -> DataFrame:
    """Find every account that stolen funds could have reached, with the earliest possible step."""
    transfers_df = _build_transfer_edges(ledger).filter("time IS NOT NULL")
    seeds_df = transfers_df.filter("isfraud = 1").selectExpr("target AS node", "time")
    direct_recipients_df = seeds_df.selectExpr("node", "true AS direct").distinct()
    return (
        find_earliest_arrivals(seeds_df, transfers_df)
        .join(direct_recipients_df, "node", "left")
        .selectExpr(
            "node AS account", "time AS first_step", "direct IS NOT NULL AS is_direct"
        )
    )


def group_fraud_accounts(ledger: DataFrame) -> DataFrame:
    """Group accounts connected by fraudulent transfers, using the minimum account as group ID."""
    components_df = materialize(
        connected_components(_build_transfer_edges(ledger).filter("isfraud = 1"))
    )
    component_stats_df = components_df.groupBy("component").agg(
        *aliased_columns(group_id="min(node)", group_size="count(*)")
    )
    accounts_df = lookup(components_df, component_stats_df, ["component"], "inner")
    return accounts_df.selectExpr("node AS account", "group_id", "group_size")


def _build_transfer_edges(ledger: DataFrame) -> DataFrame:
    transfers_df = ledger.filter("txn_type = 'TRANSFER'").filter(
        all_not_null("nameorig", "namedest")
    )
    return transfers_df.selectExpr(
        "nameorig AS source", "namedest AS target", "step AS time", "isfraud"
    )
