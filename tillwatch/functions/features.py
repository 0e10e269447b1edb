"""Per-transaction features and keys shared by the streaming and batch layers."""

from tillwatch.functions.sql import as_flag, comma_separated, literal

# Transaction types to score, minimum probability for flagging a transaction, decimal places in a
# streaming score, and the destination balance error above which a transaction is anomalous.
SCORED_TYPES = ("TRANSFER", "CASH_OUT")
FLAG_THRESHOLD = 0.5
SCORE_PLACES = 6
DEST_ERROR_THRESHOLD = 788640.33

# The production model's inputs, in order, and the balance features that leak the label.
MODEL_FEATURES = (
    "is_transfer_type",
    "amount_to_balance_ratio",
    "dest_txn_count_so_far",
    "amount",
)
LEAKY_FEATURES = ("orig_balance_error", "dest_balance_error", "dest_error_flag")

IS_SCORED_TYPE = f"txn_type IN ({comma_separated(map(literal, SCORED_TYPES))})"

# Close to 1 when a transaction empties the sender's account; null for a balance of -1.
AMOUNT_TO_BALANCE_RATIO = "try_divide(amount, oldbalanceorg + 1)"

# Difference between the balance implied by the amount and the recorded balance.
ORIG_BALANCE_ERROR = "(oldbalanceorg - amount - newbalanceorig)"
DEST_BALANCE_ERROR = "(oldbalancedest + amount - newbalancedest)"

# Cast to decimal because doubles of ten million or more use scientific notation (e.g. 1.25E7).
_AMOUNT_TEXT = "string(try_cast(amount AS decimal(38, 2)))"

# The natural key that both layers can derive, and a stored key with its amount normalized to match.
TXN_KEY = f"concat_ws('|', nameorig, namedest, string(step), {_AMOUNT_TEXT})"
REPAIRED_TXN_KEY = f"""coalesce(
    left(txn_key, length(txn_key) - length(substring_index(txn_key, '|', -1))) || {_AMOUNT_TEXT},
    txn_key)"""


def risk_flag(probability: str) -> str:
    return as_flag(f"{probability} >= {FLAG_THRESHOLD}")


def dest_error_flag(threshold: float | None) -> str:
    return as_flag(f"abs({DEST_BALANCE_ERROR}) > {literal(threshold)}")


# Stateless model features, computed from a single transaction.
ROW_FEATURES = {
    "is_transfer_type": as_flag(IS_SCORED_TYPE),
    "amount_to_balance_ratio": AMOUNT_TO_BALANCE_RATIO,
}

BALANCE_FEATURES = {
    "orig_balance_error": ORIG_BALANCE_ERROR,
    "dest_balance_error": DEST_BALANCE_ERROR,
    "dest_error_flag": dest_error_flag(DEST_ERROR_THRESHOLD),
}
