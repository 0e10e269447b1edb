"""DuckDB SQL equivalents of the ``loading`` queries."""

from tillwatch.queries.shared_sql import (
    DEDUPED_MESSAGES,
    LATEST_VERDICTS,
    MODEL_ROWS,
    STAGED_LINES,
    STAGED_RECORDS,
)

_CSV_FIELDS = r"""(
    SELECT *,
        CASE
            WHEN array_to_string(raw, '') <> line_text || ',' THEN 'bad_quoting'
            WHEN len(f) <> 10 THEN 'wrong_field_count'
            WHEN NOT regexp_full_match(f[1], '[+-]?\d+')
                OR (f[1] NOTNULL AND try_cast(f[1] AS INT) ISNULL)
                OR f[10] NOT IN ('0', '1')
                OR list_bool_or([NOT regexp_full_match(x, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
                    FOR x IN [f[3], f[5], f[6], f[8], f[9]]])
            THEN 'wrong_type'
        END AS reason
    FROM (
        SELECT *,
            [nullif(if(x[1] = '"', replace(x[2:-3], '""', '"'), x[:-2]), '') FOR x IN raw] AS f
        FROM (
            SELECT *, regexp_extract_all(line_text || ',', '("([^"]|"")*"|[^",]*),') AS raw
            FROM csv_lines WHERE line_no > 1 AND line_text <> '')))"""

_CSV_VALUES = """f[1]::INT AS step, f[2] AS txn_type, f[3]::DOUBLE AS amount, f[4] AS nameorig,
    f[5]::DOUBLE AS oldbalanceorg, f[6]::DOUBLE AS newbalanceorig, f[7] AS namedest,
    f[8]::DOUBLE AS oldbalancedest, f[9]::DOUBLE AS newbalancedest, f[10]::INT AS isfraud"""

INGEST_HISTORY_FILES = (
    f"SELECT file_name, {_CSV_VALUES} FROM {_CSV_FIELDS} WHERE reason ISNULL"
)

LEDGER_FROM_FILES = f"""
SELECT row_number() OVER (ORDER BY file_name, line_no) AS row_id, {_CSV_VALUES}
FROM {_CSV_FIELDS} WHERE reason ISNULL"""

QUARANTINED_HISTORY_LINES = f"""
SELECT file_name, line_no, line_text, reason FROM {_CSV_FIELDS} WHERE reason NOTNULL"""

STAGING_FOLDER_REPORT = f"""
SELECT folder, count(*) AS n_lines, count(*) FILTER (file_name LIKE '.%') AS n_unfinished,
    count(*) FILTER (file_name NOT LIKE '.%' AND NOT well_formed) AS n_malformed,
    n_lines - n_unfinished - n_malformed AS n_records
FROM {STAGED_LINES} GROUP BY folder"""

STREAM_LAND_SCORES = (
    f"SELECT * EXCLUDE (folder, is_first) FROM {STAGED_RECORDS} WHERE is_first"
)

_IS_NEW = "transaction_id NOT IN (SELECT transaction_id FROM speed_scores)"

LAND_STAGED_SCORES = f"""
SELECT * FROM speed_scores UNION ALL BY NAME {STREAM_LAND_SCORES} AND {_IS_NEW}"""

LANDING_SCHEMA_EVOLUTION = f"""
SELECT model_version, count(*) AS n_rows, sum(is_flagged)::BIGINT AS n_flagged,
    avg(fraud_probability) AS mean_probability, min(step) AS first_step, max(step) AS last_step
FROM ({LAND_STAGED_SCORES}) GROUP BY ALL"""

LANDING_HISTORY = f"""
SELECT (row_number() OVER versions - 1)::INT AS version_no, *,
    records_read - rows_inserted AS rows_skipped,
    (sum(rows_inserted) OVER versions)::BIGINT AS total_rows
FROM (
    SELECT NULL AS load_day, count(*) AS records_read, count(*) AS rows_inserted FROM speed_scores
    UNION ALL
    SELECT folder[:10], count(*), count(*) FILTER (is_first AND {_IS_NEW})
    FROM {STAGED_RECORDS} GROUP BY ALL)
WINDOW versions AS (ORDER BY load_day NULLS FIRST)"""

DEDUPE_SPEED_TABLE = """
SELECT transaction_id, txn_key, dest_txn_count_so_far, fraud_probability, is_flagged,
    count(*) OVER (PARTITION BY transaction_id) AS copies
FROM speed_scores
QUALIFY row_number() OVER (
    PARTITION BY transaction_id
    ORDER BY dest_txn_count_so_far, txn_key, fraud_probability, is_flagged) = 1"""

UPSERT_LATEST_VERDICTS = f"SELECT * FROM {LATEST_VERDICTS}"

UPSERT_DESTINATION_COUNTS = f"""
SELECT namedest, count(*) AS txn_count, max(step) AS last_step
FROM (
    SELECT namedest, step FROM {MODEL_ROWS}
    UNION ALL
    SELECT namedest, step FROM {DEDUPED_MESSAGES} WHERE is_first)
GROUP BY ALL"""
