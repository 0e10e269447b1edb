"""DuckDB SQL equivalents of the ``monitoring`` queries."""

from tillwatch.queries.shared_sql import (
    LATEST_VERDICTS,
    PAIRS,
    PAIRS_BY_LAYER,
    ranking_metrics,
)

_SPEED = """(
    SELECT *, floor(step / 24)::INT AS day_no,
        (epoch_us(scored_at) - epoch_us(event_timestamp)) / 1000 AS latency
    FROM speed_scores)"""

_LATENCY = (
    "quantile_cont(latency, 0.5) AS p50_ms, quantile_cont(latency, 0.99) AS p99_ms"
)

DASHBOARD_KPIS = f"""
WITH quality AS {ranking_metrics(PAIRS_BY_LAYER, "layer")}
SELECT count(DISTINCT transaction_id) AS n_transactions,
    count(DISTINCT transaction_id) FILTER (is_flagged = 1) AS n_alerts, {_LATENCY},
    (SELECT avg((speed_flagged = batch_flagged)::INT) FROM {PAIRS}) AS agreement_rate,
    (SELECT auc FROM quality WHERE layer = 'speed') AS speed_auc,
    (SELECT auc FROM quality WHERE layer = 'batch') AS batch_auc
FROM {_SPEED}"""

PRECISION_RECALL_DRIFT = f"""
SELECT *, flag_precision - lag(flag_precision) OVER by_day AS precision_change,
    flag_recall - lag(flag_recall) OVER by_day AS recall_change
FROM (
    SELECT layer, batch_day AS day_no, count(*) AS n_pairs,
        count(*) FILTER (flagged = 1 AND isfraud = 1) AS tp,
        count(*) FILTER (flagged = 1 AND isfraud = 0) AS fp,
        count(*) FILTER (flagged = 0 AND isfraud = 1) AS fn,
        tp / nullif(tp + fp, 0) AS flag_precision, tp / nullif(tp + fn, 0) AS flag_recall
    FROM {PAIRS_BY_LAYER} WHERE isfraud NOTNULL GROUP BY layer, day_no)
WINDOW by_day AS (PARTITION BY layer ORDER BY day_no)"""

SCORE_DISTRIBUTION_DRIFT = f"""
WITH shares AS (
    SELECT day_no, bin_no, count(step) AS n_rows,
        n_rows / sum(n_rows) OVER (PARTITION BY day_no) AS bin_share
    FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM (SELECT DISTINCT day_no FROM {_SPEED}))
    LEFT JOIN (SELECT *, least(49, floor(fraud_probability * 50))::INT AS bin_no FROM {_SPEED})
        USING (day_no, bin_no)
    GROUP BY day_no, bin_no)
SELECT day_no, bin_no, n_rows, bin_share, sum((a - b) * ln(a / b)) OVER (PARTITION BY day_no) AS psi
FROM (
    SELECT *, greatest(bin_share, 0.000001) AS a,
        first_value(a) OVER (PARTITION BY bin_no ORDER BY day_no) AS b
    FROM shares)"""

LATENCY_VS_ACCURACY = f"""
SELECT *, batch_auc - speed_auc AS auc_gap
FROM (SELECT day_no, count(latency) AS n_timed, {_LATENCY} FROM {_SPEED} GROUP BY ALL)
LEFT JOIN (
    SELECT speed_day AS day_no, max(auc) FILTER (layer = 'speed') AS speed_auc,
        max(auc) FILTER (layer = 'batch') AS batch_auc
    FROM {ranking_metrics(PAIRS_BY_LAYER, "layer, speed_day")} GROUP BY ALL) USING (day_no)"""

ATTACH_DELAYED_LABELS = f"""
SELECT transaction_id, fraud_probability, is_flagged, isfraud, decided_at,
    (epoch_us(decided_at) - epoch_us(event_timestamp)) / 3.6e9 AS label_delay_hours,
    CASE WHEN verdict_id ISNULL THEN 'pending' WHEN isfraud ISNULL THEN 'open' ELSE 'labelled' END
        AS label_status
FROM speed_scores LEFT JOIN {LATEST_VERDICTS} USING (transaction_id)"""

ALERT_TIMELINE = f"""
SELECT step, count(*) AS n_transactions, count(*) FILTER (alert) AS n_alerts,
    count(*) FILTER (alert AND isfraud = 1) AS alerts_confirmed,
    count(*) FILTER (alert AND isfraud = 0) AS alerts_cleared,
    count(*) FILTER (alert AND isfraud ISNULL) AS alerts_pending,
    count(*) FILTER (NOT alert AND isfraud = 1) AS frauds_missed
FROM (
    SELECT transaction_id, min(step) AS step, bool_or(is_flagged = 1) AS alert
    FROM speed_scores GROUP BY ALL)
LEFT JOIN {LATEST_VERDICTS} USING (transaction_id)
GROUP BY ALL"""

TOP_RISK_ALERTS = f"""
SELECT day_no,
    row_number() OVER (
        PARTITION BY day_no ORDER BY fraud_probability DESC, amount DESC, transaction_id
    )::INT AS rank_no,
    transaction_id, txn_key, amount, fraud_probability
FROM (
    SELECT * FROM {_SPEED} WHERE is_flagged = 1
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id
        ORDER BY fraud_probability DESC, amount DESC, step, txn_key) = 1)
QUALIFY rank_no <= 20"""
