"""DuckDB SQL equivalents of the ``profile`` queries."""

from tillwatch.queries.shared_sql import (
    SUMMARY_STATS,
    DEST_COUNTS,
    LEDGER,
    IS_SCORED_TYPE,
    STUDY_ROWS,
    melt,
)

COLUMN_NULL_COUNTS = """
SELECT column_name, (SELECT count(*) FROM txn_history) - n_filled AS n_null, n_filled
FROM (
    UNPIVOT (SELECT count(COLUMNS(* EXCLUDE (row_id))) FROM txn_history)
    ON COLUMNS(*) INTO NAME column_name VALUE n_filled)"""

CLASS_BALANCE = """
SELECT isfraud, count(*) AS n_rows, 100 * n_rows / sum(n_rows) OVER () AS pct
FROM txn_history WHERE isfraud NOTNULL GROUP BY isfraud"""

_FRAUD_RATE = """sum(isfraud)::BIGINT AS fraud_count, count(*) AS total_count,
    fraud_count / total_count AS fraud_rate"""

FRAUD_BY_TYPE = f"""
SELECT txn_type, {_FRAUD_RATE},
    row_number() OVER (ORDER BY fraud_rate DESC, txn_type)::INT AS rank_no
FROM txn_history WHERE txn_type NOTNULL AND isfraud NOTNULL GROUP BY txn_type"""

FRAUD_BY_STEP = f"SELECT step, {_FRAUD_RATE} FROM {STUDY_ROWS} GROUP BY step"

_STEPS_BY_PERIOD = f"""(
    SELECT *, total_count AS volume, unnest(['all', if(step <= 400, 'early', 'late')]) AS period
    FROM ({FRAUD_BY_STEP}))"""

STEP_VOLUME_SUMMARY = f"""
SELECT period, measure_name, count(*) AS n_steps, {SUMMARY_STATS}
FROM {melt(_STEPS_BY_PERIOD, "measure_name", "volume", "fraud_count", "fraud_rate")}
GROUP BY ALL"""


def _describe_by_label_sql(relation: str, *measures: str) -> str:
    return f"""
        SELECT isfraud, measure_name, count(*) AS n_values, {SUMMARY_STATS}
        FROM {melt(relation, "measure_name", *measures)}
        WHERE isfraud NOTNULL AND value NOTNULL GROUP BY ALL"""


DESCRIBE_BY_LABEL = _describe_by_label_sql(
    LEDGER,
    "amount",
    "newbalancedest",
    "amount_to_balance_ratio",
    "orig_balance_error",
    "dest_balance_error",
)

DEST_COUNT_BY_LABEL = _describe_by_label_sql(
    DEST_COUNTS, "dest_txn_count", "dest_txn_count_so_far"
)

AMOUNT_BY_TYPE = f"""
SELECT txn_type, count(*) AS n_values, {SUMMARY_STATS}
FROM (SELECT txn_type, amount AS value FROM txn_history)
WHERE txn_type NOTNULL AND value NOTNULL GROUP BY ALL"""

AMOUNT_BOXPLOT = f"""
SELECT isfraud, count(*) AS n_values, p25, p50, p75, min(amount) FILTER (inside) AS whisker_low,
    max(amount) FILTER (inside) AS whisker_high, count(*) FILTER (NOT inside) AS n_outliers
FROM (
    SELECT isfraud, amount, quantile_cont(amount, 0.25) OVER box AS p25,
        quantile_cont(amount, 0.5) OVER box AS p50, quantile_cont(amount, 0.75) OVER box AS p75,
        amount BETWEEN p25 - 1.5 * (p75 - p25) AND p75 + 1.5 * (p75 - p25) AS inside
    FROM txn_history WHERE {IS_SCORED_TYPE} AND amount NOTNULL AND isfraud NOTNULL
    WINDOW box AS (PARTITION BY isfraud))
GROUP BY ALL"""

ACCOUNT_TXN_COUNTS = """
SELECT side, account, count(*) AS n_rows
FROM (
    SELECT unnest(['origin', 'destination']) AS side, unnest([nameorig, namedest]) AS account
    FROM txn_history)
WHERE account NOTNULL GROUP BY ALL"""

ACCOUNT_ACTIVITY = f"""
SELECT side, count(*) AS n_accounts, count(*) FILTER (value = 1) AS n_single,
    count(*) FILTER (value >= 5) AS n_5_plus, count(*) FILTER (value >= 10) AS n_10_plus,
    {SUMMARY_STATS}
FROM (SELECT side, n_rows AS value FROM ({ACCOUNT_TXN_COUNTS})) GROUP BY side"""

TYPE_FILTER_EFFECT = f"""
SELECT count(*) AS n_rows, count(*) FILTER ({IS_SCORED_TYPE}) AS n_kept,
    count(*) FILTER (isfraud = 1) AS n_fraud,
    count(*) FILTER (isfraud = 1 AND {IS_SCORED_TYPE}) AS n_fraud_kept,
    (n_rows - n_kept) / nullif(n_rows, 0) AS volume_reduction,
    n_fraud_kept / nullif(n_fraud, 0) AS fraud_recall
FROM txn_history"""

HEAVY_DESTINATIONS = """
SELECT namedest, count(*) AS estimated_count, (sum(count(*)) OVER ())::BIGINT AS total_rows
FROM txn_history WHERE namedest NOTNULL GROUP BY namedest
QUALIFY estimated_count * 1000 >= total_rows"""
