"""DuckDB SQL equivalents of the ``modelling`` queries that do not train a model."""

from tillwatch.queries.shared_sql import (
    LEDGER,
    MODEL_ROWS,
    IS_SCORED_TYPE,
    STUDY_ROWS,
    ranking_metrics,
    with_probability,
)

TIME_SPLIT_SUMMARY = f"""
SELECT if(step <= split_step, 'train', 'test') AS side, split_step, min(step) AS first_step,
    max(step) AS last_step, count(*) AS n_rows, sum(isfraud)::BIGINT AS n_fraud,
    avg(isfraud) AS fraud_rate, (n_rows - n_fraud) / greatest(n_fraud, 1) AS class_weight
FROM (SELECT *, quantile_cont(step, 0.8) OVER () AS split_step FROM {STUDY_ROWS})
GROUP BY side, split_step"""

WALK_FORWARD_FOLDS = f"""
SELECT fold, train_end, test_end, count(*) FILTER (trains) AS train_size,
    count(*) FILTER (tests) AS test_size, count(*) FILTER (tests AND isfraud = 1) AS test_frauds,
    avg(isfraud) FILTER (trains) AS train_fraud_rate,
    avg(isfraud) FILTER (tests) AS test_fraud_rate, test_frauds < 5 AS skipped
FROM (
    SELECT fold, isfraud, lo + fold * (hi - lo) / 6 AS train_end,
        lo + (fold + 1) * (hi - lo) / 6 AS test_end,
        step <= train_end AS trains, step > train_end AND step <= test_end AS tests
    FROM (
        SELECT step, isfraud, min(step::BIGINT) OVER () AS lo, max(step::BIGINT) OVER () AS hi,
            unnest([1, 2, 3, 4, 5]) AS fold
        FROM {STUDY_ROWS}))
GROUP BY fold, train_end, test_end"""

BACKFILL_HISTORY_SCORES = f"""
SELECT row_id, txn_key, dest_txn_count_so_far, probability AS batch_fraud_probability,
    (probability >= 0.5)::INT AS batch_is_flagged
FROM {with_probability(MODEL_ROWS, "row_id", 2)}"""

_HOLDOUT = f"""(
    SELECT * FROM {MODEL_ROWS}
    QUALIFY step > quantile_cont(step, 0.8) OVER () AND isfraud NOTNULL)"""

COMPARE_STORED_MODELS = f"""
WITH scores AS (
    SELECT 1 AS model_no, isfraud, probability AS score
    FROM {with_probability(_HOLDOUT, "row_id", 1)}
    UNION ALL
    SELECT 2, isfraud, probability FROM {with_probability(_HOLDOUT, "row_id", 2)})
SELECT model_no, count(score) AS n_rows, count(*) FILTER (isfraud = 1) AS n_fraud,
    count(*) FILTER (score >= 0.5) AS n_flagged,
    count(*) FILTER (score >= 0.5 AND isfraud = 1) AS true_positives, auc, pr_auc
FROM (SELECT unnest([1, 2]) AS model_no)
LEFT JOIN scores USING (model_no)
LEFT JOIN {ranking_metrics("scores", "model_no")} USING (model_no)
GROUP BY ALL"""

_SERVED = f"{IS_SCORED_TYPE} AND amount NOTNULL"


def _served_rows_sql(count_predicate: str) -> str:
    """Build SQL to score served rows, counting only prior rows that match ``count_predicate``."""
    dest_counts_sql = f"""(
        SELECT *, row_number() OVER (PARTITION BY namedest ORDER BY step, row_id) - 1
            AS dest_txn_count_so_far
        FROM {LEDGER} WHERE step NOTNULL AND namedest NOTNULL AND {count_predicate})"""
    return with_probability(
        f"(SELECT * FROM {dest_counts_sql} WHERE {_SERVED})", "row_id", 1
    )


TRAIN_SERVE_SKEW = f"""
SELECT (t.probability >= 0.5)::INT AS training_flag, (s.probability >= 0.5)::INT AS serving_flag,
    count(*) AS n_rows,
    count(*) FILTER (t.dest_txn_count_so_far <> s.dest_txn_count_so_far) AS n_count_differs,
    avg(t.dest_txn_count_so_far - s.dest_txn_count_so_far) AS mean_count_gap,
    avg(abs(t.probability - s.probability)) AS mean_probability_shift
FROM {_served_rows_sql("true")} t JOIN {_served_rows_sql(_SERVED)} s USING (row_id)
GROUP BY ALL"""
