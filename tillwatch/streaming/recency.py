"""Streaming session and velocity features, based on each account's message arrival times.

Each micro-batch holds new messages (``is_new``) and the previous state of their accounts.
Features are computed with window functions over both, splitting hot accounts to limit skew.
"""

from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.clock import (
    DAY,
    HOUR,
    MICROSECOND,
    SECOND,
    elapsed,
    shift_timestamp,
)
from tillwatch.functions.sql import as_flag, aliased_columns, parse_expressions
from tillwatch.operators.reshape import union_by_name
from tillwatch.operators.skew import find_hot_groups
from tillwatch.operators.windows import with_running_aggregates
from tillwatch.schemas import ARRIVAL_ORDER
from tillwatch.sources import topic as topics
from tillwatch.sources.tables import Table
from tillwatch.streaming.memory import (
    StateSpec,
    track_account_state,
    resolve_shard_count,
)
from tillwatch.streaming.runner import with_shared_shuffle, for_each_load

_RECEIVED_AT_MICROS = "unix_micros(received_at)"
_STATE_ROW_EXPRS = ("timestamp_micros(time) AS received_at", "false AS is_new")


def expiring_counter(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    max_idle: timedelta = DAY,
    state_shards: int | None = None,
) -> DataStreamWriter:
    """Count each destination's scorable messages, resetting after a gap longer than ``max_idle``.

    Gaps are measured in arrival time, never wall-clock time. Idle destinations are evicted from
    the state store.
    """
    table = Table(spark, output)
    transactions_df = topics.get_scorable_transactions(topics.read_stream(spark, topic))
    messages_df = with_shared_shuffle(
        transactions_df.selectExpr(*ARRIVAL_ORDER, "namedest", "true AS is_new")
    )
    updates_df = messages_df.select(
        *aliased_columns(
            account="namedest",
            time=_RECEIVED_AT_MICROS,
            start=_RECEIVED_AT_MICROS,
            n="1L",
        )
    )
    n_shards = resolve_shard_count(spark, checkpoint, state_shards)
    previous_state_df = track_account_state(
        updates_df, _session_state_spec(max_idle), n_shards
    ).selectExpr(
        *_STATE_ROW_EXPRS,
        "account AS namedest",
        "n - 1 AS dest_txn_count_so_far",
        "timestamp_micros(start) AS run_started_at",
    )
    return for_each_load(
        union_by_name([messages_df, previous_state_df]),
        checkpoint,
        lambda batch_df, load_id: table.append(
            _with_session_counts(batch_df, max_idle), load_id
        ),
    )


def _session_state_spec(max_idle: timedelta) -> StateSpec:
    """Build a state spec that tracks each account's latest session.

    An entry summarizes ``n`` messages from ``start`` to ``time`` with no gap over ``max_idle``.
    """
    max_gap_micros = max_idle // MICROSECOND

    def pre_aggregate(updates: pd.DataFrame) -> pd.DataFrame:
        time_bucket = (updates["time"] // (max_gap_micros + 1)).rename("period")
        grouped = updates.groupby(["account", time_bucket])
        return grouped.agg({"time": "max", "start": "min", "n": "sum"}).reset_index(
            "account"
        )

    def merge(
        account: np.ndarray, time: np.ndarray, start: np.ndarray, counts: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        # Ranks increase with the account, so the suffix minimum never comes from a later account.
        start_order = np.lexsort((start, account))
        suffix_min_start = start[start_order][
            np.minimum.accumulate(np.argsort(start_order)[::-1])[::-1]
        ]
        is_boundary = (account[1:] != account[:-1]) | (
            suffix_min_start[1:] - time[:-1] > max_gap_micros
        )
        session_offsets = np.flatnonzero(np.append(True, is_boundary))
        last_idx = np.flatnonzero(np.append(account[1:] != account[:-1], True))
        last_session = np.searchsorted(session_offsets, last_idx, "right") - 1
        session_counts = np.add.reduceat(counts, session_offsets)
        return (
            account[last_idx],
            time[last_idx],
            suffix_min_start[session_offsets[last_session]],
            session_counts[last_session],
        )

    return StateSpec(pre_aggregate, merge, max_idle)


def _with_session_counts(df: DataFrame, max_idle: timedelta) -> DataFrame:
    """Compute each new row's count from the latest anchor: a state row or a session's first row."""
    destination_groups = find_hot_groups(df, ["namedest"], ["is_new", *ARRIVAL_ORDER])
    numbered_df = with_running_aggregates(
        df, destination_groups, sums={"place": "1"}, maxima={"previous": "received_at"}
    )
    anchor_expr = f"""if(is_new AND received_at <= {shift_timestamp("previous", max_idle)}, NULL, struct(
        place,
        coalesce(dest_txn_count_so_far, 0) AS count,
        coalesce(run_started_at, received_at) AS started_at))"""
    return (
        with_running_aggregates(
            numbered_df, destination_groups, maxima={"last_anchor": anchor_expr}
        )
        .where("is_new")
        .withColumns(parse_expressions(anchor=f"coalesce({anchor_expr}, last_anchor)"))
        .selectExpr(
            *ARRIVAL_ORDER,
            "namedest",
            "anchor.count + place - anchor.place AS dest_txn_count_so_far",
            "anchor.started_at AS run_started_at",
        )
    )


def velocity_tracker(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    lookback: timedelta = HOUR,
    state_shards: int | None = None,
) -> DataStreamWriter:
    """Compute each message's velocity features over its sender's preceding ``lookback`` window."""
    table = Table(spark, output)
    transactions_df = topics.transactions(topics.read_stream(spark, topic))
    columns = [*ARRIVAL_ORDER, "nameorig", "amount", "true AS is_new"]
    messages_df = with_shared_shuffle(transactions_df.selectExpr(*columns))
    updates_df = messages_df.select(
        *aliased_columns(account="nameorig", time=_RECEIVED_AT_MICROS), "amount"
    )
    n_shards = resolve_shard_count(spark, checkpoint, state_shards)
    previous_state_df = track_account_state(
        updates_df, _velocity_state_spec(lookback), n_shards
    )
    return for_each_load(
        union_by_name(
            [
                messages_df,
                previous_state_df.selectExpr(
                    *_STATE_ROW_EXPRS, "account AS nameorig", "amount"
                ),
            ]
        ),
        checkpoint,
        lambda batch_df, load_id: table.append(
            _compute_velocity_features(batch_df, lookback), load_id
        ),
    )


def _velocity_state_spec(lookback: timedelta) -> StateSpec:
    """Build a state spec that retains entries within ``lookback`` of each sender's latest one.

    Older entries cannot affect future features.
    """
    lookback_micros = lookback // MICROSECOND

    def prune(updates: pd.DataFrame) -> pd.DataFrame:
        return updates[
            updates["time"]
            >= updates.groupby("account")["time"].transform("max") - lookback_micros
        ]

    def merge(
        account: np.ndarray, time: np.ndarray, amount: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        keep_mask = (
            time
            >= time[np.searchsorted(account, account, "right") - 1] - lookback_micros
        )
        return account[keep_mask], time[keep_mask], amount[keep_mask]

    return StateSpec(prune, merge, lookback, keeps_last=True)


def _compute_velocity_features(df: DataFrame, lookback: timedelta) -> DataFrame:
    """Compute velocity features for the new rows.

    A sliding window frame would re-aggregate a hot sender's whole lookback for every row. Instead,
    each new row gets a marker at the start of its lookback, and the running totals at the marker
    are subtracted from those at the row. Decimal arithmetic keeps that difference exact.
    """
    marker_columns = parse_expressions(
        received_at=shift_timestamp("received_at", -lookback), is_message="false"
    )
    messages_df = df.withColumns(parse_expressions(is_message="true"))
    events_df = messages_df.unionByName(df.where("is_new").withColumns(marker_columns))
    running_totals_df = with_running_aggregates(
        events_df,
        find_hot_groups(
            events_df, ["nameorig"], ["received_at", "is_message", "msg_id"]
        ),
        sums={
            "n": as_flag("is_message"),
            "money": "if(is_message, try_cast(amount AS decimal(26, 6)), NULL)",
        },
        maxima={"previous": "if(is_message, received_at, NULL)"},
    )
    count_expr = "sum(if(is_message, n, -n))"
    total_amount_expr = "sum(if(is_message, money, -money))"
    mean_expr = f"try_divide(double({total_amount_expr}), {count_expr})"
    gap_expr = elapsed("previous", "received_at", SECOND)
    features = aliased_columns(
        recent_count=count_expr,
        recent_mean_amount=mean_expr,
        amount_deviation=f"amount - {mean_expr}",
        seconds_since_last=f"max(if(is_message, {gap_expr}, NULL))",
    )
    return (
        running_totals_df.where("is_new")
        .groupBy("msg_id", "nameorig", "amount")
        .agg(*features)
    )
