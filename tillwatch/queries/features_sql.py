"""DuckDB SQL equivalents of the ``features`` queries."""

from tillwatch.queries.shared_sql import (
    DEST_COUNTS,
    ERROR_FLAGS,
    MODEL_ROWS,
    STUDY_ROWS,
)

BATCH_FEATURE_TABLE = f"""
SELECT row_id, txn_key, step, namedest, is_transfer_type, amount_to_balance_ratio,
    dest_txn_count_so_far, amount, isfraud
FROM {MODEL_ROWS}"""

STUDY_FEATURE_TABLE = f"""
SELECT row_id, step, isfraud, dest_balance_error, dest_error_flag, orig_balance_error,
    is_transfer_type, amount_to_balance_ratio, dest_txn_count_so_far, amount
FROM {STUDY_ROWS}"""

BALANCE_ERROR_FLAGS = f"""
SELECT row_id, is_transfer_type, orig_balance_error, dest_balance_error, threshold, dest_error_flag
FROM {ERROR_FLAGS}"""

DEST_COUNT_VARIANTS = f"""
SELECT row_id, namedest, step, dest_txn_count, dest_txn_count_so_far FROM {DEST_COUNTS}"""

ROLLING_TXN_COUNT = """
SELECT row_id, nameorig, step,
    count(*) OVER (
        PARTITION BY nameorig ORDER BY step::BIGINT RANGE BETWEEN 24 PRECEDING AND 1 PRECEDING
    ) AS recent_count
FROM txn_history WHERE nameorig NOTNULL AND step NOTNULL"""

ROLLING_AMOUNT_DEVIATION = """
SELECT row_id, nameorig, amount, count(*) OVER ten AS prior_count,
    avg(amount) OVER ten AS prior_mean, stddev_samp(amount) OVER ten AS prior_std,
    amount - prior_mean AS amount_deviation
FROM txn_history WHERE nameorig NOTNULL AND step NOTNULL AND amount NOTNULL
WINDOW ten AS (
    PARTITION BY nameorig ORDER BY step, row_id ROWS BETWEEN 10 PRECEDING AND 1 PRECEDING)"""

TIME_SINCE_LAST_TXN = """
SELECT row_id, nameorig, step,
    lag(step) OVER (PARTITION BY nameorig ORDER BY step, row_id) AS previous_step,
    step::BIGINT - previous_step AS steps_since_last
FROM txn_history WHERE nameorig NOTNULL AND step NOTNULL"""

_RISK_ENCODING = """
SELECT row_id, {key}, step, count(isfraud) OVER earlier AS prior_labelled,
    count(*) FILTER (isfraud = 1) OVER earlier AS prior_frauds,
    prior_frauds / nullif(prior_labelled, 0) AS {name}
FROM txn_history WHERE {key} NOTNULL AND step NOTNULL
WINDOW earlier AS (
    PARTITION BY {key} ORDER BY step::BIGINT RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING)"""

TYPE_RISK_ENCODING = _RISK_ENCODING.format(key="txn_type", name="type_risk")

MERCHANT_RISK_ENCODING = _RISK_ENCODING.format(key="namedest", name="dest_risk")
