"""DuckDB SQL equivalents of the ``reconciliation`` queries, materializing every matching pair."""

from tillwatch.queries.shared_sql import (
    MODEL_ROWS,
    PAIRS,
    PAIRS_BY_LAYER,
    ranking_metrics,
    with_probability,
)

RECONCILE_LAYERS = f"""
SELECT * EXCLUDE (speed_day, batch_day), (speed_flagged = batch_flagged)::INT AS agree,
    batch_dest_count - speed_dest_count AS dest_count_gap,
    CASE WHEN true_label = 1 THEN 'fraud' WHEN agree = 0 THEN 'disagree' ELSE 'agree' END AS outcome
FROM {PAIRS}"""

RECONCILIATION_REPORT = f"""
WITH quality AS {ranking_metrics(PAIRS_BY_LAYER, "layer")}
SELECT (SELECT count(*) FROM speed_scores) AS speed_rows,
    (SELECT count(*) FROM batch_scores) AS batch_rows,
    count(*) AS matched_rows, count(*) FILTER (true_label = 1) AS fraud_rows,
    avg((speed_flagged = batch_flagged)::INT) AS agreement_rate,
    count(*) FILTER (true_label = 1 AND speed_flagged = 0) AS speed_missed,
    count(*) FILTER (true_label = 1 AND batch_flagged = 0) AS batch_missed,
    (SELECT auc FROM quality WHERE layer = 'speed') AS speed_auc,
    (SELECT pr_auc FROM quality WHERE layer = 'speed') AS speed_ap,
    (SELECT auc FROM quality WHERE layer = 'batch') AS batch_auc,
    (SELECT pr_auc FROM quality WHERE layer = 'batch') AS batch_ap
FROM {PAIRS}"""

_REPAIRED_KEY = """
    coalesce(regexp_replace(txn_key, '[^|]*$', '') || amount::DECIMAL(38, 2), txn_key)
        AS repaired_key"""

RECONCILE_ONE_TO_ONE = f"""
SELECT repaired_key AS txn_key, occurrence, b.isfraud AS true_label,
    s.fraud_probability AS speed_probability, s.is_flagged AS speed_flagged,
    b.batch_fraud_probability AS batch_probability, b.batch_is_flagged AS batch_flagged,
    s.dest_txn_count_so_far AS speed_dest_count, b.dest_txn_count_so_far AS batch_dest_count
FROM (
    SELECT *, {_REPAIRED_KEY}, row_number() OVER (
        PARTITION BY repaired_key
        ORDER BY dest_txn_count_so_far, transaction_id, fraud_probability, is_flagged) AS occurrence
    FROM speed_scores) s
JOIN (
    SELECT *, {_REPAIRED_KEY}, row_number() OVER (
        PARTITION BY repaired_key
        ORDER BY dest_txn_count_so_far, batch_fraud_probability, batch_is_flagged,
            isfraud NULLS LAST) AS occurrence
    FROM batch_scores) b USING (repaired_key, occurrence)"""

_COMPLETE_ROWS = f"""(
    SELECT * EXCLUDE (dest_txn_count_so_far) FROM {MODEL_ROWS}
    WHERE (oldbalanceorg + newbalanceorig + oldbalancedest + newbalancedest) NOTNULL)"""

_REPLAYED = f"""(
    SELECT *, row_number() OVER (PARTITION BY namedest ORDER BY row_id) - 1 AS dest_txn_count_so_far
    FROM {_COMPLETE_ROWS} WHERE step >= 355)"""

_HOLDOUT = f"""(
    SELECT *, row_number() OVER (PARTITION BY namedest ORDER BY step, nameorig, row_id) - 1
        AS dest_txn_count_so_far
    FROM {_COMPLETE_ROWS} QUALIFY step > quantile_cont(step, 0.8) OVER ())"""

REPLAY_TO_RECONCILIATION = f"""
SELECT txn_key, b.isfraud AS true_label,
    round(s.probability, 6) AS speed_probability, (s.probability >= 0.5)::INT AS speed_flagged,
    b.probability AS batch_probability, (b.probability >= 0.5)::INT AS batch_flagged,
    s.dest_txn_count_so_far AS speed_dest_count, b.dest_txn_count_so_far AS batch_dest_count
FROM {with_probability(_REPLAYED, "row_id", 1)} s
JOIN {with_probability(_HOLDOUT, "row_id", 2)} b USING (txn_key)"""

BATCH_TABLE_SUMMARY = """
SELECT count(*) AS n_rows, count(*) FILTER (isfraud = 1) AS n_fraud FROM batch_scores"""

RECONCILE_COVERAGE = """
SELECT CASE WHEN b ISNULL THEN 'speed_only' WHEN s ISNULL THEN 'batch_only' ELSE 'both' END
        AS coverage,
    count(*) AS n_keys,
    coalesce(sum(s), 0)::BIGINT AS speed_rows, coalesce(sum(b), 0)::BIGINT AS batch_rows,
    count(*) FILTER (s > 1) AS speed_repeated_keys, count(*) FILTER (b > 1) AS batch_repeated_keys,
    coalesce(sum(s * b), 0)::BIGINT AS joined_rows
FROM (SELECT txn_key, count(*) AS s FROM speed_scores GROUP BY ALL)
FULL JOIN (SELECT txn_key, count(*) AS b FROM batch_scores GROUP BY ALL) USING (txn_key)
GROUP BY ALL"""

KEY_FORMAT_MISMATCHES = f"""
SELECT repaired_key, s.txn_key AS speed_key, b.txn_key AS batch_key, speed_rows, batch_rows
FROM (SELECT txn_key, {_REPAIRED_KEY}, count(*) AS speed_rows FROM speed_scores GROUP BY ALL) s
JOIN (SELECT txn_key, {_REPAIRED_KEY}, count(*) AS batch_rows FROM batch_scores GROUP BY ALL) b
    USING (repaired_key)
WHERE s.txn_key <> b.txn_key"""

FLAG_CROSSTAB = f"""
SELECT speed_flagged, batch_flagged, count(*) AS n_pairs,
    count(*) FILTER (true_label = 1) AS n_fraud
FROM {PAIRS} GROUP BY ALL"""

LAYER_DISAGREEMENTS = f"""
SELECT if(speed_flagged = 1, 'speed', 'batch') AS flagged_by, * EXCLUDE (speed_day, batch_day)
FROM {PAIRS} WHERE speed_flagged <> batch_flagged"""

MISSED_FRAUD = f"""
SELECT CASE WHEN batch_flagged = 1 THEN 'speed' WHEN speed_flagged = 1 THEN 'batch' ELSE 'both' END
        AS missed_by,
    txn_key, speed_probability, batch_probability, speed_dest_count, batch_dest_count
FROM {PAIRS} WHERE true_label = 1 AND 0 IN (speed_flagged, batch_flagged)"""

COUNT_GAP_VS_DISAGREEMENT = f"""
SELECT batch_dest_count - speed_dest_count AS dest_count_gap, count(*) AS n_pairs,
    count(*) FILTER (speed_flagged <> batch_flagged) AS n_disagree,
    n_disagree / n_pairs AS disagreement_rate
FROM {PAIRS} GROUP BY dest_count_gap"""

SCORE_HISTOGRAMS = f"""
WITH ranges AS (
    SELECT layer, if(min(score) = max(score), 0.5, 0) AS margin,
        min(score) - margin AS lo, max(score) + margin AS hi
    FROM {PAIRS_BY_LAYER} GROUP BY layer)
SELECT layer, bin_no, lo + bin_no * (hi - lo) / 50 AS bin_start, count(score) AS n_pairs
FROM (SELECT *, unnest(range(50))::INT AS bin_no FROM ranges)
LEFT JOIN (
    SELECT layer, score, least(49, floor((score - lo) / (hi - lo) * 50))::INT AS bin_no
    FROM {PAIRS_BY_LAYER} JOIN ranges USING (layer)) USING (layer, bin_no)
GROUP BY ALL"""

CONFUSION_METRICS = f"""
SELECT layer, count(*) FILTER (flagged = 1 AND isfraud = 1) AS tp,
    count(*) FILTER (flagged = 1 AND isfraud = 0) AS fp,
    count(*) FILTER (flagged = 0 AND isfraud = 1) AS fn,
    count(*) FILTER (flagged = 0 AND isfraud = 0) AS tn,
    tp / nullif(tp + fp, 0) AS flag_precision, tp / nullif(tp + fn, 0) AS flag_recall,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1
FROM (SELECT unnest(['speed', 'batch']) AS layer) LEFT JOIN {PAIRS_BY_LAYER} USING (layer)
GROUP BY layer"""

PRECISION_RECALL_CURVES = f"""
SELECT DISTINCT layer, score AS threshold, (sum(isfraud) OVER falling)::BIGINT AS tp,
    (sum(1 - isfraud) OVER falling)::BIGINT AS fp, tp / (tp + fp) AS flag_precision,
    tp / nullif(sum(isfraud) OVER (PARTITION BY layer), 0) AS flag_recall
FROM {PAIRS_BY_LAYER} WHERE isfraud NOTNULL
WINDOW falling AS (PARTITION BY layer ORDER BY score DESC)"""

THREE_WAY_COMPARISON = """
WITH speed AS (
    SELECT txn_key, max(fraud_probability) AS speed_probability, max(is_flagged) AS speed_flagged
    FROM speed_scores GROUP BY ALL),
batch AS (
    SELECT txn_key, max(batch_fraud_probability) AS batch_probability,
        max(batch_is_flagged) AS batch_flagged, max(isfraud) AS batch_label
    FROM batch_scores GROUP BY ALL),
verdicts AS (
    SELECT txn_key, isfraud AS verdict
    FROM speed_scores JOIN fraud_verdicts USING (transaction_id)
    QUALIFY row_number() OVER (PARTITION BY txn_key ORDER BY decided_at DESC, verdict_id DESC) = 1)
SELECT txn_key, speed_probability, speed_flagged, batch_probability, batch_flagged,
    coalesce(verdict, batch_label) AS true_label,
    CASE WHEN verdict NOTNULL THEN 'verdict' WHEN batch_label NOTNULL THEN 'batch' END
        AS label_source
FROM speed FULL JOIN batch USING (txn_key) LEFT JOIN verdicts USING (txn_key)"""

SCORE_AGREEMENT_GRID = f"""
SELECT least(floor(speed_probability * 20), 19)::INT AS speed_bin,
    least(floor(batch_probability * 20), 19)::INT AS batch_bin, count(*) AS n_pairs,
    count(*) FILTER (speed_flagged <> batch_flagged) AS n_disagree,
    count(*) FILTER (true_label = 1) AS n_fraud
FROM {PAIRS} GROUP BY ALL"""

BEST_FLAG_THRESHOLDS = f"""
SELECT layer, threshold, flag_precision, flag_recall, f1
FROM (
    SELECT *, 2 * tp / (tp + fp + max(tp) OVER (PARTITION BY layer)) AS f1
    FROM ({PRECISION_RECALL_CURVES}))
QUALIFY row_number() OVER (PARTITION BY layer ORDER BY f1 DESC, threshold DESC) = 1"""
