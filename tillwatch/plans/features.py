"""Feature tables built from the ledger.

The destination count has two variants. Production counts only scored transactions, matching the
streaming job. The feature study counts all of a destination's transactions.
"""

from pyspark.sql import DataFrame

from tillwatch.functions.features import (
    BALANCE_FEATURES,
    IS_SCORED_TYPE,
    LEAKY_FEATURES,
    MODEL_FEATURES,
    ROW_FEATURES,
    TXN_KEY,
)
from tillwatch.functions.sql import (
    all_not_null,
    as_flag,
    aliased_columns,
    parse_expressions,
)
from tillwatch.operators.reshape import first_per_key, union_by_name
from tillwatch.operators.sizing import materialize_if_large
from tillwatch.operators.skew import find_hot_groups
from tillwatch.operators.windows import (
    with_running_aggregates,
    count_earlier_rows,
    aggregate_preceding_rows,
    sum_preceding_steps,
)
from tillwatch.plans.labels import latest_verdicts
from tillwatch.schemas import ARRIVAL_ORDER
from tillwatch.sources.scratch import materialize

LEDGER_ORDER = ("step", "row_id")
BATCH_ORDER = ("step", "nameorig", "row_id")

_IS_STUDIED = (
    f"{IS_SCORED_TYPE} AND {all_not_null('step', 'amount', 'namedest', 'isfraud')}"
)


def filter_model_rows(ledger: DataFrame) -> DataFrame:
    """Return the transactions the batch layer scores: scored types with a complete natural key."""
    return ledger.filter(IS_SCORED_TYPE).filter(
        all_not_null("step", "amount", "nameorig", "namedest")
    )


def filter_study_rows(ledger: DataFrame) -> DataFrame:
    """Return labelled transactions of the scored types, used to evaluate features and models."""
    return ledger.filter(_IS_STUDIED)


def with_row_level_features(transactions_df: DataFrame) -> DataFrame:
    """Add all features derived from a single transaction, including the leaky ones."""
    return transactions_df.withColumns(
        parse_expressions(**ROW_FEATURES, **BALANCE_FEATURES)
    )


def batch_features(ledger: DataFrame) -> DataFrame:
    """Compute the natural key and production model features for transactions to be scored."""
    df = filter_model_rows(ledger).withColumns(parse_expressions(**ROW_FEATURES))
    with_counts_df = count_earlier_rows(
        df, ["namedest"], BATCH_ORDER, "dest_txn_count_so_far"
    )
    return with_counts_df.selectExpr(
        "row_id",
        f"{TXN_KEY} AS txn_key",
        "step",
        "namedest",
        *MODEL_FEATURES,
        "isfraud",
    )


def build_holdout_features(holdout: DataFrame, earlier: DataFrame) -> DataFrame:
    """Compute ``batch_features`` for a ledger's last steps, given all ``earlier`` rows.

    Earlier rows only affect the destination counts, so they are aggregated without sorting. The
    counts are materialized if large, which lets Spark split the join for skewed destinations.
    """
    prior_counts_df = (
        filter_model_rows(earlier)
        .groupBy("namedest")
        .agg(*aliased_columns(n_earlier="count(*)"))
    )
    features_df = batch_features(holdout)
    adjusted_count = parse_expressions(
        dest_txn_count_so_far="dest_txn_count_so_far + coalesce(n_earlier, 0)"
    )
    with_counts_df = features_df.join(
        materialize_if_large(prior_counts_df), "namedest", "left"
    ).withColumns(adjusted_count)
    return with_counts_df.select(*features_df.columns)


def build_study_features(ledger: DataFrame) -> DataFrame:
    """Compute model features and potentially leaky balance features for the study rows."""
    df = with_row_level_features(ledger.filter(all_not_null("step", "namedest")))
    # Rows outside the study are only counted, so null out their values to reduce shuffle size.
    value_cols = ["isfraud", "amount", *ROW_FEATURES, *BALANCE_FEATURES]
    masked_df = df.withColumns(
        parse_expressions(
            **{name: f"if({_IS_STUDIED}, {name}, NULL)" for name in value_cols}
        )
    )
    with_counts_df = count_earlier_rows(
        masked_df, ["namedest"], LEDGER_ORDER, "dest_txn_count_so_far"
    )
    study_df = with_counts_df.filter("isfraud IS NOT NULL")
    return study_df.select(
        "row_id", "step", "isfraud", *LEAKY_FEATURES, *MODEL_FEATURES
    )


def build_combined_features(
    ledger: DataFrame, live: DataFrame, verdicts: DataFrame
) -> DataFrame:
    """Compute model features over the union of the ledger and ``live`` transactions.

    Live transactions are deduplicated by ``transaction_id`` and labelled with their latest
    verdict. The sources have no common order within a step, so only earlier steps are counted.
    """
    columns = ["step", "txn_type", "amount", "oldbalanceorg", "namedest"]
    historical_df = ledger.filter(IS_SCORED_TYPE).filter(
        all_not_null("step", "amount", "namedest")
    )
    events_df = live.select("transaction_id", *ARRIVAL_ORDER, *columns)
    recent_df = first_per_key(events_df, ["transaction_id"], ARRIVAL_ORDER).join(
        latest_verdicts(verdicts), "transaction_id", "left"
    )
    recent_df = materialize(recent_df.select("transaction_id", "isfraud", *columns))
    combined_df = union_by_name(
        [recent_df, historical_df.select("isfraud", *columns)]
    ).withColumns(parse_expressions(**ROW_FEATURES))
    with_counts_df = sum_preceding_steps(
        combined_df, "namedest", {"dest_txn_count_so_far": "1"}
    )
    return with_counts_df.select("transaction_id", "step", "isfraud", *MODEL_FEATURES)


def with_dest_counts(ledger: DataFrame) -> DataFrame:
    """Add each destination's running transaction count and its total, which leaks future data."""
    df = ledger.filter("namedest IS NOT NULL")
    with_counts_df = with_running_aggregates(
        df,
        find_hot_groups(df, ["namedest"], LEDGER_ORDER),
        sums={"earlier": as_flag("step IS NOT NULL")},
        totals={"dest_txn_count": "1"},
    )
    running_count = parse_expressions(
        dest_txn_count_so_far="if(step IS NULL, NULL, earlier)"
    )
    return with_counts_df.withColumns(running_count).drop("earlier")


def with_rolling_txn_count(ledger: DataFrame, steps: int = 24) -> DataFrame:
    """Add ``recent_count``: the sender's transaction count over the preceding ``steps`` steps."""
    df = ledger.filter(all_not_null("nameorig", "step"))
    return sum_preceding_steps(df, "nameorig", {"recent_count": "1"}, span=steps)


def with_amount_deviation(ledger: DataFrame, depth: int = 10) -> DataFrame:
    """Add the amount's deviation from the mean of the sender's previous ``depth`` transactions."""
    df = ledger.filter(all_not_null("nameorig", "step", "amount"))
    prior_aggs = {
        "prior_count": "count(amount)",
        "prior_mean": "avg(amount)",
        "prior_std": "stddev_samp(amount)",
    }
    with_stats_df = aggregate_preceding_rows(
        df, ["nameorig"], LEDGER_ORDER, depth, prior_aggs
    )
    return with_stats_df.withColumns(
        parse_expressions(amount_deviation="amount - prior_mean")
    )


def with_time_since_last(ledger: DataFrame) -> DataFrame:
    """Add the step of the sender's previous transaction and the number of steps elapsed."""
    df = ledger.filter(all_not_null("nameorig", "step"))
    sender_groups = find_hot_groups(df, ["nameorig"], LEDGER_ORDER)
    with_previous_df = with_running_aggregates(
        df, sender_groups, maxima={"previous_step": "step"}
    )
    return with_previous_df.withColumns(
        parse_expressions(steps_since_last="bigint(step) - previous_step")
    )


def with_risk_encoding(ledger: DataFrame, key: str, name: str) -> DataFrame:
    """Target-encode ``key`` as its fraud rate over strictly earlier steps to avoid label leakage."""
    label_indicators = {
        "prior_labelled": as_flag("isfraud IS NOT NULL"),
        "prior_frauds": as_flag("isfraud = 1"),
    }
    with_counts_df = sum_preceding_steps(
        ledger.filter(all_not_null(key, "step")), key, label_indicators
    )
    return with_counts_df.selectExpr(
        "*", f"try_divide(prior_frauds, prior_labelled) AS {name}"
    )
