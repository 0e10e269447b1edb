"""Shared SQL fragments for the DuckDB queries. They favour readability over performance."""

IS_SCORED_TYPE = "txn_type IN ('TRANSFER', 'CASH_OUT')"

TRANSACTION_COLUMNS = """step, txn_type, amount, nameorig, oldbalanceorg, newbalanceorig,
    namedest, oldbalancedest, newbalancedest"""

TXN_KEY = "nameorig || '|' || namedest || '|' || step || '|' || amount::DECIMAL(38, 2) AS txn_key"

ROW_FEATURES = f"""coalesce({IS_SCORED_TYPE}, false)::INT AS is_transfer_type,
    amount / nullif(oldbalanceorg + 1, 0) AS amount_to_balance_ratio"""

LEDGER = f"""(
    SELECT *, {ROW_FEATURES},
        oldbalanceorg - amount - newbalanceorig AS orig_balance_error,
        oldbalancedest + amount - newbalancedest AS dest_balance_error,
        coalesce(abs(dest_balance_error) > 788640.33, false)::INT AS dest_error_flag
    FROM txn_history)"""

MODEL_ROWS = f"""(
    SELECT *, {TXN_KEY},
        row_number() OVER (PARTITION BY namedest ORDER BY step, nameorig, row_id) - 1
            AS dest_txn_count_so_far
    FROM {LEDGER}
    WHERE {IS_SCORED_TYPE} AND step NOTNULL AND amount NOTNULL AND nameorig NOTNULL AND namedest NOTNULL)"""

DEST_COUNTS = f"""(
    SELECT *, count(*) OVER (PARTITION BY namedest) AS dest_txn_count,
        CASE WHEN step NOTNULL THEN
            row_number() OVER (PARTITION BY namedest ORDER BY step NULLS LAST, row_id) - 1
        END AS dest_txn_count_so_far
    FROM {LEDGER} WHERE namedest NOTNULL)"""

STUDY_ROWS = f"""(
    SELECT * FROM {DEST_COUNTS}
    WHERE {IS_SCORED_TYPE} AND step NOTNULL AND amount NOTNULL AND isfraud NOTNULL)"""

ERROR_FLAGS = f"""(
    SELECT * REPLACE (coalesce(abs(dest_balance_error) > threshold, false)::INT AS dest_error_flag)
    FROM (
        SELECT *, quantile_cont(dest_balance_error, 0.99) FILTER (isfraud = 0) OVER () AS threshold
        FROM {LEDGER}))"""

SUMMARY_STATS = """avg(value) AS mean_value, stddev_samp(value) AS std_value,
    min(value)::DOUBLE AS min_value, quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
    max(value)::DOUBLE AS max_value"""

PAIRS = """(
    SELECT txn_key, b.isfraud AS true_label,
        s.fraud_probability AS speed_probability, s.is_flagged AS speed_flagged,
        b.batch_fraud_probability AS batch_probability, b.batch_is_flagged AS batch_flagged,
        s.dest_txn_count_so_far AS speed_dest_count, b.dest_txn_count_so_far AS batch_dest_count,
        floor(s.step / 24)::INT AS speed_day, floor(b.step / 24)::INT AS batch_day
    FROM speed_scores s JOIN batch_scores b USING (txn_key))"""

PAIRS_BY_LAYER = f"""(
    SELECT unnest(['speed', 'batch']) AS layer,
        unnest([speed_probability, batch_probability]) AS score,
        unnest([speed_flagged, batch_flagged]) AS flagged,
        true_label AS isfraud, speed_day, batch_day
    FROM {PAIRS})"""

LATEST_VERDICTS = """(
    SELECT transaction_id, verdict_id, isfraud, decided_at
    FROM fraud_verdicts WHERE transaction_id NOTNULL
    QUALIFY row_number() OVER (
        PARTITION BY transaction_id ORDER BY decided_at DESC, verdict_id DESC) = 1)"""

# JSON name, column, SQL type and whether the field is required.
MESSAGE_FIELDS = (
    ("transaction_id", "transaction_id", "VARCHAR", True),
    ("step", "step", "INT", True),
    ("type", "txn_type", "VARCHAR", True),
    ("amount", "amount", "DOUBLE", True),
    ("nameOrig", "nameorig", "VARCHAR", True),
    ("oldbalanceOrg", "oldbalanceorg", "DOUBLE", True),
    ("newbalanceOrig", "newbalanceorig", "DOUBLE", False),
    ("nameDest", "namedest", "VARCHAR", True),
    ("oldbalanceDest", "oldbalancedest", "DOUBLE", False),
    ("newbalanceDest", "newbalancedest", "DOUBLE", False),
    ("event_timestamp", "event_timestamp", "TIMESTAMPTZ", True),
)
_SCORE_FIELDS = (
    ("txn_key", "txn_key", "VARCHAR", True),
    ("dest_txn_count_so_far", "dest_txn_count_so_far", "BIGINT", True),
    ("is_transfer_type", "is_transfer_type", "INT", True),
    ("amount_to_balance_ratio", "amount_to_balance_ratio", "DOUBLE", False),
    ("fraud_probability", "fraud_probability", "DOUBLE", True),
    ("is_flagged", "is_flagged", "INT", True),
    ("scored_at", "scored_at", "TIMESTAMPTZ", False),
    ("model_version", "model_version", "VARCHAR", False),
)
_TIMESTAMP_PATTERN = (
    r"\d{4}-\d\d-\d\dT([01]\d|2[0-3]):\d\d:[0-5]\d(\.\d{1,6})?(Z|[+-]\d\d:\d\d)"
)


def parse_json_objects(table: str, json_column: str) -> str:
    """Return a subquery adding ``doc``: ``json_column`` if it is a JSON object, otherwise null."""
    return f"""(
        SELECT *, CASE WHEN json_valid({json_column}) THEN
            CASE WHEN json_type({json_column}) = 'OBJECT' THEN {json_column} END END AS doc
        FROM {table})"""


def json_field(name: str, sql_type: str) -> str:
    """Return SQL that extracts a field of ``doc`` as ``sql_type``, or null on a type mismatch."""
    type_expr = f"json_type(doc, '$.{name}')"
    value_expr = f"json_extract_string(doc, '$.{name}')"
    type_check = {
        "VARCHAR": f"{type_expr} = 'VARCHAR'",
        "TIMESTAMPTZ": f"regexp_full_match({value_expr}, '{_TIMESTAMP_PATTERN}')",
        "DOUBLE": f"{type_expr} IN ('BIGINT', 'UBIGINT', 'DOUBLE')",
    }.get(sql_type, f"{type_expr} IN ('BIGINT', 'UBIGINT')")
    return f"CASE WHEN {type_check} THEN try_cast({value_expr} AS {sql_type}) END"


def _parse_records(table: str, json_column: str, fields: tuple) -> str:
    projections = ", ".join(
        f"{json_field(name, sql_type)} AS {column}"
        for name, column, sql_type, _ in fields
    )
    checks = " AND ".join(
        (
            f"{column} NOTNULL"
            if required
            else f"({column} NOTNULL OR json_extract_string(doc, '$.{name}') ISNULL)"
        )
        for name, column, _, required in fields
    )
    parsed_sql = (
        f"(SELECT *, {projections} FROM {parse_json_objects(table, json_column)})"
    )
    return f"(SELECT *, {checks} AS well_formed FROM {parsed_sql})"


MESSAGES = _parse_records("txn_messages", "payload", MESSAGE_FIELDS)
STAGED_LINES = _parse_records(
    "staged_lines", "line_text", MESSAGE_FIELDS + _SCORE_FIELDS
)

DEDUPED_MESSAGES = f"""(
    SELECT *, {TXN_KEY}, {ROW_FEATURES},
        row_number() OVER (PARTITION BY namedest ORDER BY received_at, msg_id) - 1
            AS dest_txn_count_so_far,
        row_number() OVER (PARTITION BY transaction_id ORDER BY received_at, msg_id) = 1 AS is_first
    FROM {MESSAGES} WHERE well_formed AND {IS_SCORED_TYPE})"""

STAGED_RECORDS = f"""(
    SELECT folder, {", ".join(column for _, column, _, _ in MESSAGE_FIELDS + _SCORE_FIELDS)},
        row_number() OVER (
            PARTITION BY transaction_id ORDER BY folder, dest_txn_count_so_far, line_text
        ) = 1 AS is_first
    FROM {STAGED_LINES}
    WHERE well_formed AND NOT starts_with(file_name, '.'))"""


def melt(relation: str, name_column: str, *measures: str) -> str:
    """Return a subquery unpivoting measures into ``name_column`` and ``value``, keeping nulls."""
    values = ", ".join(f"{measure}::DOUBLE" for measure in measures)
    return f"""(
        SELECT *, unnest({list(measures)}) AS {name_column}, unnest([{values}]) AS value FROM {relation})"""


def with_probability(relation: str, id_column: str, model_no: int) -> str:
    """Return a subquery adding a stored model's ``probability`` by traversing every tree."""
    return f"""(
        WITH RECURSIVE inputs AS MATERIALIZED (SELECT * FROM {relation}),
        nodes AS (SELECT * FROM model_nodes WHERE model_no = {model_no}),
        walk AS (
            SELECT {id_column}, unnest((SELECT list(DISTINCT tree_no) FROM nodes)) AS tree_no,
                0 AS node_no
            FROM inputs
            UNION ALL
            SELECT {id_column}, tree_no,
                CASE WHEN coalesce(
                    CASE feature
                        WHEN 'is_transfer_type' THEN is_transfer_type
                        WHEN 'amount_to_balance_ratio' THEN amount_to_balance_ratio
                        WHEN 'dest_txn_count_so_far' THEN dest_txn_count_so_far
                        WHEN 'amount' THEN amount
                    END < split_value, null_goes_left) THEN left_no ELSE right_no END
            FROM walk JOIN nodes USING (tree_no, node_no) JOIN inputs USING ({id_column})
            WHERE NOT is_leaf)
        SELECT * FROM inputs JOIN (
            SELECT {id_column}, 1 / (1 + exp(-sum(leaf_value ORDER BY tree_no))) AS probability
            FROM walk JOIN nodes USING (tree_no, node_no) WHERE is_leaf GROUP BY ALL
        ) USING ({id_column}))"""


def ranking_metrics(relation: str, keys: str) -> str:
    """Return a subquery with per-group ``auc`` and ``pr_auc`` of ``score`` against ``isfraud``.

    ``auc`` is computed from mean ranks.
    """
    return f"""(
        SELECT {keys}, sum(isfraud) AS frauds, sum(1 - isfraud) AS legits,
            (sum(isfraud * mean_rank) - frauds * (frauds + 1) / 2) / nullif(frauds * legits, 0)
                AS auc,
            CASE WHEN legits > 0 THEN avg(hit_rate) FILTER (isfraud = 1) END AS pr_auc
        FROM (
            SELECT *, (rank() OVER rising + count(*) OVER rising) / 2 AS mean_rank,
                avg(isfraud) OVER (PARTITION BY {keys} ORDER BY score DESC) AS hit_rate
            FROM {relation} WHERE isfraud NOTNULL AND score NOTNULL
            WINDOW rising AS (PARTITION BY {keys} ORDER BY score))
        GROUP BY {keys})"""
