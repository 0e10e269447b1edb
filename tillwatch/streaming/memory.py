"""Per-account streaming state, kept in Spark's state store.

Passing all of an account's messages to a stateful function would send a hot key to a single task.
Instead, the function receives small numeric updates that are pre-aggregated before the shuffle.
It emits the state from before the micro-batch, while the full messages bypass it.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from datetime import timedelta

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from tillwatch.functions.clock import MILLISECOND
from tillwatch.functions.sql import comma_separated
from tillwatch.sources.folders import Folder

# State is retained this long past its TTL, since a topic's partitions are not read in lockstep.
_GRACE_PERIOD = "1 hour"

_MESSAGES_PER_SHARD = 1000
_STATE_SHARDS_NAME = "state_shards"


@dataclass(frozen=True)
class StateSpec:
    """Defines how updates are merged into state and when that state expires.

    The functions are closures, so executors do not need this package installed.

    Attributes:
        thin: Pre-aggregates or prunes a pandas DataFrame of updates for many accounts.
        merge: Takes one array per column, holding existing entries and new updates sorted by
            account and time, and returns the entries to store in the same format. Accounts are
            integer-encoded. Must be idempotent, leaving already merged entries unchanged.
        term: The state TTL. An account's state is evicted after this long without an update.
        keeps_last: Whether to retain an account's latest entry after the TTL expires.
    """

    thin: Callable[[pd.DataFrame], pd.DataFrame]
    merge: Callable[..., tuple[np.ndarray, ...]]
    term: timedelta
    keeps_last: bool = False


def estimate_shard_count(n_messages: int) -> int:
    """Estimate the state shard count for a backlog, keeping the shard size roughly constant."""
    return n_messages // _MESSAGES_PER_SHARD + 1


def resolve_shard_count(
    spark: SparkSession, checkpoint: str, requested_shards: int | None
) -> int | None:
    """Return the checkpoint's shard count, saving the requested count on the first run.

    The count cannot change afterwards, or existing account state would no longer be found.
    """
    folder = Folder(spark, checkpoint)
    if (
        requested_shards
        and not folder.exists(_STATE_SHARDS_NAME)
        and not folder.exists("metadata")
    ):
        with folder.committing(_STATE_SHARDS_NAME) as pending:
            pending.write_text("count", str(requested_shards))
    return (
        int(folder.read_text(f"{_STATE_SHARDS_NAME}/count"))
        if folder.exists(_STATE_SHARDS_NAME)
        else None
    )


def track_account_state(
    updates_df: DataFrame, spec: StateSpec, n_shards: int | None = None
) -> DataFrame:
    """Update the state of each account in a micro-batch and emit its previous state.

    Updates have ``account``, ``time`` in microseconds, and further numeric columns. Late updates
    are never dropped: the watermark only expires state, and is driven by heartbeat rows with a
    null account.

    Each state row that a micro-batch touches costs one Python call. One row per account suits
    small batches; for large ones, ``n_shards`` hashes the accounts into that many rows.
    """
    columns = updates_df.columns
    ttl_ms = spec.term // MILLISECOND + 1
    pre_aggregate = spec.thin
    merge = spec.merge
    keep_last = spec.keeps_last
    # Unsharded state is keyed by account, so it does not need to store the account column.
    stored_slice = slice(0 if n_shards else 1, None)

    def pre_aggregate_with_heartbeats(
        pdfs: Iterator[pd.DataFrame],
    ) -> Iterator[pd.DataFrame]:
        for pdf in pdfs:
            yield pre_aggregate(pdf)
            yield pdf.nlargest(1, "time").assign(account=None)

    def update_state(key: tuple, pdfs: Iterator[pd.DataFrame], state: GroupState):
        chunks = [
            [pdf[name].to_numpy() for name in columns] for pdf in pdfs if len(pdf)
        ]
        if key[0] is None:
            return
        n_new = sum(len(chunk[0]) for chunk in chunks)
        if state.exists:
            accounts, *value_arrays = (
                state.get if n_shards else (key * len(state.get[0]), *state.get)
            )
            chunks.append([np.array(accounts, object), *value_arrays])
        accounts, *value_arrays = arrays = [
            np.concatenate(values) for values in zip(*chunks)
        ]
        unique_accounts, account_idx = np.unique(accounts, return_inverse=True)
        is_active = np.bincount(account_idx[:n_new], minlength=len(unique_accounts)) > 0
        previous_idx = n_new + np.flatnonzero(is_active[account_idx[n_new:]])
        if len(previous_idx):
            yield pd.DataFrame(
                {name: values[previous_idx] for name, values in zip(columns, arrays)}
            )

        order = np.lexsort((value_arrays[0], account_idx))
        account_idx, *value_arrays = merge(
            account_idx[order], *(values[order] for values in value_arrays)
        )
        last_idx = np.searchsorted(account_idx, account_idx, "right") - 1
        expiry_ms = value_arrays[0][last_idx] // 1000 + ttl_ms
        watermark_ms = state.getCurrentWatermarkMs()
        is_ttl_exempt = keep_last & (last_idx == np.arange(len(last_idx)))
        keep_mask = is_active[account_idx] | (expiry_ms >= watermark_ms) | is_ttl_exempt
        if not keep_mask.any():
            state.remove()
            return
        state.update(
            tuple(
                values[keep_mask].tolist()
                for values in [unique_accounts[account_idx], *value_arrays][
                    stored_slice
                ]
            )
        )
        pending_expiries = expiry_ms[keep_mask & ~is_ttl_exempt]
        if len(pending_expiries):
            state.setTimeoutTimestamp(
                max(int(pending_expiries.min()), watermark_ms + 1)
            )

    state_schema = comma_separated(
        f"`{name}` array<{dtype}>" for name, dtype in updates_df.dtypes[stored_slice]
    )
    output_schema = updates_df.schema.toNullable()
    timeout = GroupStateTimeout.EventTimeTimeout
    watermarked_df = (
        updates_df.mapInPandas(pre_aggregate_with_heartbeats, output_schema)
        .withColumn("clock", expr("if(account IS NULL, timestamp_micros(time), NULL)"))
        .withWatermark("clock", _GRACE_PERIOD)
    )
    if n_shards:
        shard_expr = (
            f"if(account IS NULL, NULL, string(pmod(xxhash64(account), {n_shards})))"
        )
        watermarked_df = watermarked_df.withColumn("shard", expr(shard_expr))
    grouped = watermarked_df.groupBy("shard" if n_shards else "account")
    return grouped.applyInPandasWithState(
        update_state, output_schema, state_schema, "update", timeout
    )
