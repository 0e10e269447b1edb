"""DuckDB SQL equivalents of the ``leakage`` queries."""

from tillwatch.queries.shared_sql import (
    SUMMARY_STATS,
    ERROR_FLAGS,
    LEDGER,
    STUDY_ROWS,
    melt,
    ranking_metrics,
)

BALANCE_ERROR_HISTOGRAMS = f"""
WITH ranges(measure_name, width) AS (
    VALUES ('dest_balance_error', 110000::DOUBLE), ('orig_balance_error', 20000::DOUBLE)),
bins AS (
    SELECT *, unnest(range(100))::INT AS bin_no
    FROM (SELECT *, unnest([0, 1]) AS isfraud FROM ranges)),
binned AS (
    SELECT measure_name, isfraud, value, least(99, floor((value + 1000000) / width)) AS bin_no
    FROM {melt(LEDGER, "measure_name", "dest_balance_error", "orig_balance_error")}
    JOIN ranges USING (measure_name)
    WHERE value BETWEEN -1000000 AND -1000000 + 100 * width)
SELECT measure_name, isfraud, bins.bin_no, -1000000 + bins.bin_no * width AS bin_start,
    count(value) AS n_values,
    n_values / nullif(width * sum(n_values) OVER (PARTITION BY measure_name, isfraud), 0) AS density
FROM bins LEFT JOIN binned USING (measure_name, isfraud, bin_no)
GROUP BY measure_name, isfraud, bins.bin_no, width"""

LEGIT_ERROR_QUANTILES = f"""
SELECT unnest([1, 10, 900, 950, 970, 990, 995, 999]) AS per_mille,
    unnest(quantile_cont(dest_balance_error, [0.001, 0.01, 0.9, 0.95, 0.97, 0.99, 0.995, 0.999]))
        AS error_value
FROM {LEDGER} WHERE isfraud = 0"""

ERROR_FLAG_RATES = f"""
SELECT *, flag_rate / nullif(max(flag_rate) FILTER (isfraud = 0) OVER (), 0) AS flag_rate_ratio
FROM (
    SELECT isfraud, threshold, sum(dest_error_flag)::BIGINT AS flagged_count,
        count(*) AS total_count, avg(dest_error_flag) AS flag_rate
    FROM {ERROR_FLAGS} WHERE isfraud NOTNULL GROUP BY ALL)"""

BALANCE_ARTIFACT_CHECKS = f"""
SELECT isfraud, check_name, count(*) FILTER (hit) AS n_hits, count(*) AS n_rows,
    n_hits / n_rows AS hit_share
FROM (
    SELECT isfraud,
        unnest(['dest_unchanged', 'orig_both_zero', 'orig_reconciles', 'dest_error_over_1m'])
            AS check_name,
        unnest([newbalancedest = oldbalancedest, oldbalanceorg = 0 AND newbalanceorig = 0,
            abs(orig_balance_error) < 0.01, dest_balance_error > 1000000]) AS hit
    FROM {LEDGER} WHERE isfraud NOTNULL)
GROUP BY isfraud, check_name"""

_SUSPECTS = [
    "orig_balance_error",
    "dest_balance_error",
    "dest_error_flag",
    "amount_to_balance_ratio",
]
_FEATURES = [*_SUSPECTS, "is_transfer_type", "dest_txn_count_so_far", "amount"]
_FEATURE_SCORES = f"""(
    SELECT *, value AS score FROM {melt(STUDY_ROWS, "feature_name", *_FEATURES)})"""

SINGLE_FEATURE_AUC = f"""
SELECT feature_name, coalesce(frauds + legits, 0)::BIGINT AS n_values, auc
FROM (SELECT unnest({_FEATURES}) AS feature_name)
LEFT JOIN {ranking_metrics(_FEATURE_SCORES, "feature_name")} USING (feature_name)"""

LEAKAGE_REPORT = f"""
WITH filled AS (
    SELECT feature_name, isfraud, value FROM {melt(STUDY_ROWS, "feature_name", *_SUSPECTS)}
    WHERE value NOTNULL)
SELECT *, (
    SELECT avg((value BETWEEN own.min_value AND own.max_value)::INT) FROM filled other
    WHERE other.feature_name = own.feature_name AND other.isfraud = 1 - own.isfraud
) AS other_class_share
FROM (
    SELECT feature_name, isfraud, count(*) AS n_values, {SUMMARY_STATS} FROM filled GROUP BY ALL
) own"""
