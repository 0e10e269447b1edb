"""DuckDB SQL equivalents of the ``streams`` queries, computed over the whole topic in one batch."""

from tillwatch.queries.shared_sql import (
    DEDUPED_MESSAGES,
    LATEST_VERDICTS,
    MESSAGE_FIELDS,
    MESSAGES,
    MODEL_ROWS,
    IS_SCORED_TYPE,
    TRANSACTION_COLUMNS,
    json_field,
    parse_json_objects,
    with_probability,
)

_MINUTE = 60_000_000
_HOUR = 60 * _MINUTE
_ON_TIME = f"abs(epoch_us(event_timestamp) - epoch_us(received_at)) <= {_HOUR}"
_SCORE = "round(probability, 6) AS fraud_probability, (probability >= 0.5)::INT AS is_flagged"


def _window_start_sql(time_column: str, slide_micros: int, back: str = "0") -> str:
    return f"make_timestamptz((epoch_us({time_column}) // {slide_micros} - {back}) * {slide_micros})"


SCORE_MESSAGE_STREAM = f"""
SELECT msg_id, transaction_id, {TRANSACTION_COLUMNS}, event_timestamp, txn_key, dest_txn_count_so_far,
    is_transfer_type, amount_to_balance_ratio, {_SCORE}
FROM {with_probability(DEDUPED_MESSAGES, "msg_id", 1)}"""

RESTART_SCORER_WITH_NEW_MODEL = f"""
SELECT msg_id, transaction_id, namedest, dest_txn_count_so_far, model_no, {_SCORE}
FROM (
    SELECT *, 1 AS model_no FROM {with_probability(DEDUPED_MESSAGES, "msg_id", 1)}
    UNION ALL
    SELECT *, 2 AS model_no FROM {with_probability(DEDUPED_MESSAGES, "msg_id", 2)})
WHERE model_no = if(received_at < TIMESTAMPTZ '2024-02-04 00:00:00+00', 1, 2)"""

STREAM_ALERTS = f"""
SELECT msg_id, transaction_id, step, nameorig, namedest, amount, dest_txn_count_so_far,
    fraud_probability
FROM ({SCORE_MESSAGE_STREAM}) WHERE is_flagged = 1"""

STREAM_COUNTS_FROM_HISTORY = f"""
SELECT msg_id, transaction_id, namedest, coalesce(n, 0) AS history_count,
    m.dest_txn_count_so_far AS stream_count, history_count + stream_count AS dest_txn_count_so_far
FROM {DEDUPED_MESSAGES} m
LEFT JOIN (SELECT namedest, count(*) AS n FROM {MODEL_ROWS} GROUP BY ALL) USING (namedest)"""

STREAM_BATCH_COUNT_PARITY = f"""
SELECT transaction_id, msg_id, namedest, dest_txn_count_so_far AS stream_count,
    row_number() OVER (PARTITION BY namedest ORDER BY step, nameorig, msg_id) - 1 AS batch_count,
    batch_count - stream_count AS count_gap
FROM {DEDUPED_MESSAGES} WHERE is_first"""

STREAM_COUNTS_WITH_EXPIRY = f"""
WITH pauses AS (
    SELECT msg_id, namedest, received_at,
        epoch_us(received_at)
            - lag(epoch_us(received_at)) OVER (PARTITION BY namedest ORDER BY received_at, msg_id)
            AS pause
    FROM {DEDUPED_MESSAGES}),
runs AS (
    SELECT *, max(received_at) FILTER (pause ISNULL OR pause > {24 * _HOUR})
        OVER (PARTITION BY namedest ORDER BY received_at, msg_id) AS run_started_at
    FROM pauses)
SELECT msg_id, namedest,
    row_number() OVER (PARTITION BY namedest, run_started_at ORDER BY received_at, msg_id) - 1
        AS dest_txn_count_so_far,
    run_started_at
FROM runs"""

STREAM_ORIGIN_VELOCITY = f"""
WITH sent AS (
    SELECT msg_id, nameorig, amount, epoch_us(received_at) AS micros,
        row_number() OVER arrivals AS place,
        (micros - lag(micros) OVER arrivals) / 1e6 AS seconds_since_last
    FROM {MESSAGES} WHERE well_formed
    WINDOW arrivals AS (PARTITION BY nameorig ORDER BY received_at, msg_id))
SELECT m.msg_id, m.nameorig, m.amount, count(r.msg_id) AS recent_count,
    avg(r.amount) AS recent_mean_amount, m.amount - recent_mean_amount AS amount_deviation,
    m.seconds_since_last
FROM sent m LEFT JOIN sent r
    ON r.nameorig = m.nameorig AND r.place < m.place AND m.micros - r.micros <= {_HOUR}
GROUP BY m.msg_id, m.nameorig, m.amount, m.seconds_since_last"""

MESSAGE_SCHEMA_REPORT = " UNION ALL ".join(
    f"""
    SELECT '{name}' AS field_name, {required} AS is_required,
        count(*) FILTER (doc ISNULL) AS n_unreadable,
        count(doc) FILTER (held ISNULL) AS n_absent, count(*) FILTER (held = 'NULL') AS n_null,
        count(*) FILTER (held <> 'NULL' AND value ISNULL) AS n_wrong_type, count(value) AS n_ok
    FROM (
        SELECT doc, json_type(doc, '$.{name}') AS held, {json_field(name, sql_type)} AS value
        FROM {parse_json_objects("txn_messages", "payload")})"""
    for name, _, sql_type, required in MESSAGE_FIELDS
)

_MISSING_REQUIRED_FIELD = " OR ".join(
    f"json_extract_string(doc, '$.{name}') ISNULL"
    for name, _, _, required in MESSAGE_FIELDS
    if required
)

STREAM_DEAD_LETTERS = f"""
SELECT msg_id, msg_key, received_at, payload,
    CASE WHEN doc ISNULL THEN 'not_json_object' WHEN {_MISSING_REQUIRED_FIELD} THEN 'missing_field'
        ELSE 'wrong_type' END AS reason
FROM {MESSAGES} WHERE NOT well_formed"""

STREAM_DEDUPE_MESSAGES = f"""
SELECT transaction_id, msg_id, {TRANSACTION_COLUMNS}, event_timestamp FROM {MESSAGES} WHERE well_formed
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, msg_id) = 1"""

STREAM_MESSAGE_RATE = f"""
SELECT {_window_start_sql("received_at", _MINUTE)} AS minute_start, count(*) AS n_messages,
    count(*) FILTER (NOT well_formed) AS n_malformed,
    count(*) FILTER (well_formed AND {IS_SCORED_TYPE}) AS n_scorable, count(*) / 60 AS messages_per_second
FROM {MESSAGES} GROUP BY ALL"""

STREAM_HOURLY_VOLUME = f"""
SELECT {_window_start_sql("event_timestamp", _HOUR)} AS hour_start, txn_type, count(*) AS n_messages,
    sum(amount) AS total_amount, max(amount) AS max_amount
FROM {MESSAGES} WHERE well_formed AND {_ON_TIME} GROUP BY ALL"""

STREAM_OFF_TIME_MESSAGES = f"""
SELECT received_at, msg_id, transaction_id, {TRANSACTION_COLUMNS}, event_timestamp
FROM {MESSAGES} WHERE well_formed AND NOT {_ON_TIME}"""

STREAM_SLIDING_DEST_VOLUME = f"""
SELECT {_window_start_sql("event_timestamp", 15 * _MINUTE, back="quarters")} AS window_start, namedest,
    count(*) AS n_messages, sum(amount) AS total_amount
FROM (SELECT *, unnest([0, 1, 2, 3]) AS quarters FROM {DEDUPED_MESSAGES} WHERE {_ON_TIME})
GROUP BY ALL"""

STREAM_JOIN_VERDICTS = f"""
SELECT msg_id, verdict_id, m.transaction_id, event_timestamp, isfraud, decided_at
FROM {DEDUPED_MESSAGES} m LEFT JOIN (SELECT DISTINCT * FROM fraud_verdicts) v
    ON v.transaction_id = m.transaction_id
    AND epoch_us(decided_at) - epoch_us(event_timestamp) BETWEEN 0 AND {168 * _HOUR}"""

MAINTAIN_GROUND_TRUTH_TABLE = f"""
SELECT 'history' AS source, row_id AS source_id, NULL AS transaction_id, {TRANSACTION_COLUMNS}, isfraud,
    NULL AS decided_at
FROM txn_history
UNION ALL
SELECT 'live', msg_id, transaction_id, {TRANSACTION_COLUMNS}, isfraud, decided_at
FROM {MESSAGES} LEFT JOIN {LATEST_VERDICTS} USING (transaction_id)
WHERE well_formed
QUALIFY row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, msg_id) = 1"""
