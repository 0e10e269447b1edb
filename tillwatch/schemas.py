"""Explicit schemas for every record and table. The library never uses schema inference."""

from collections.abc import Iterable
from typing import NamedTuple


class Field(NamedTuple):
    """A CSV or JSON source field and the table column it maps to."""

    name: str
    column: str
    type: str
    required: bool = True


def get_column_names(fields: Iterable[Field]) -> list[str]:
    return [field.column for field in fields]


def to_ddl_schema(fields: Iterable[Field]) -> str:
    return ", ".join(f"{field.column} {field.type}" for field in fields)


# Transaction fields, named as they appear in the input CSV files and JSON messages.
TRANSACTION_FIELDS = (
    Field("step", "step", "int"),
    Field("type", "txn_type", "string"),
    Field("amount", "amount", "double"),
    Field("nameOrig", "nameorig", "string"),
    Field("oldbalanceOrg", "oldbalanceorg", "double"),
    Field("newbalanceOrig", "newbalanceorig", "double", required=False),
    Field("nameDest", "namedest", "string"),
    Field("oldbalanceDest", "oldbalancedest", "double", required=False),
    Field("newbalanceDest", "newbalancedest", "double", required=False),
)

CSV_FIELDS = (*TRANSACTION_FIELDS, Field("isFraud", "isfraud", "int", required=False))

# Ledger exports preserve row IDs.
EXPORT_FIELDS = (Field("row_id", "row_id", "bigint"), *CSV_FIELDS)

MESSAGE_FIELDS = (
    Field("transaction_id", "transaction_id", "string"),
    *TRANSACTION_FIELDS,
    Field("event_timestamp", "event_timestamp", "timestamp"),
)

# Fields that the scorer adds to a message.
SCORE_FIELDS = (
    Field("txn_key", "txn_key", "string"),
    Field("dest_txn_count_so_far", "dest_txn_count_so_far", "bigint"),
    Field("is_transfer_type", "is_transfer_type", "int"),
    Field(
        "amount_to_balance_ratio", "amount_to_balance_ratio", "double", required=False
    ),
    Field("fraud_probability", "fraud_probability", "double"),
    Field("is_flagged", "is_flagged", "int"),
    Field("scored_at", "scored_at", "timestamp", required=False),
)

STAGED_FIELDS = (
    *MESSAGE_FIELDS,
    *SCORE_FIELDS,
    Field("model_version", "model_version", "string", required=False),
)

TXN_HISTORY = f"row_id bigint, {to_ddl_schema(CSV_FIELDS)}"
CSV_LINES = "file_name string, line_no bigint, line_text string"
TOPIC_MESSAGES = "msg_id bigint, received_at timestamp, msg_key string, payload string"
STAGED_LINES = "folder string, file_name string, line_text string"
SPEED_SCORES = to_ddl_schema((*MESSAGE_FIELDS, *SCORE_FIELDS))
BATCH_SCORES = (
    "txn_key string, step int, namedest string, is_transfer_type int, "
    "amount_to_balance_ratio double, dest_txn_count_so_far bigint, amount double, isfraud int, "
    "batch_fraud_probability double, batch_is_flagged int"
)
VERDICTS = "verdict_id bigint, transaction_id string, isfraud int, decided_at timestamp"
MODEL_NODES = (
    "model_no int, features array<string>, tree_no int, node_no int, is_leaf boolean, "
    "feature string, split_value double, left_no int, right_no int, null_goes_left boolean, "
    "leaf_value double"
)

# Sort keys for message arrival and verdict precedence (later verdicts supersede earlier ones).
ARRIVAL_ORDER = ("received_at", "msg_id")
VERDICT_ORDER = ("decided_at", "verdict_id")
