"""DuckDB SQL equivalents of the ``investigation`` queries."""

DRAIN_THEN_CASH_OUT = """
SELECT d.row_id AS drain_row_id, c.row_id AS cash_out_row_id, d.nameorig AS victim,
    d.namedest AS mule, d.amount, c.step - d.step AS steps_between
FROM txn_history d JOIN txn_history c ON c.nameorig = d.namedest AND c.amount = d.amount
WHERE d.txn_type = 'TRANSFER' AND d.amount > 0
    AND d.amount / nullif(d.oldbalanceorg + 1, 0) BETWEEN 0.9999 AND 1
    AND c.txn_type = 'CASH_OUT' AND c.step::BIGINT - d.step BETWEEN 0 AND 24"""

_TRANSFERS = """(
    SELECT * FROM txn_history
    WHERE txn_type = 'TRANSFER' AND nameorig NOTNULL AND namedest NOTNULL)"""

TRACE_DRAINED_FUNDS = f"""
WITH RECURSIVE trails AS (
    SELECT namedest AS account, step, true AS is_direct
    FROM {_TRANSFERS} WHERE isfraud = 1 AND step NOTNULL
    UNION
    SELECT t.namedest, t.step, false
    FROM trails JOIN {_TRANSFERS} t ON t.nameorig = trails.account AND t.step >= trails.step)
SELECT account, min(step) AS first_step, bool_or(is_direct) AS is_direct FROM trails GROUP BY ALL"""

FRAUD_ACCOUNT_GROUPS = f"""
WITH RECURSIVE links AS (
    SELECT unnest([nameorig, namedest]) AS account, unnest([namedest, nameorig]) AS other
    FROM {_TRANSFERS} WHERE isfraud = 1),
reach AS (
    SELECT account, account AS member FROM links
    UNION
    SELECT reach.account, links.other FROM reach JOIN links ON links.account = reach.member)
SELECT account, min(member) AS group_id, count(*) AS group_size FROM reach GROUP BY ALL"""
