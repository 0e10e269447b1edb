"""Generate a small dataset with far more edge cases than real data.

All data is synthetic, including the deliberately malformed lines and payloads. Low cardinality
makes ties and duplicates common, one hot key of each kind holds about a third of the rows, and
timestamps fall on a coarse grid so that they land exactly on window boundaries.
"""

import random
from datetime import timedelta

import pyarrow as pa
import pyarrow.parquet as pq

from tests.helpers import START, payload, make_staged_record

HEADER = (
    "step,type,amount,nameOrig,oldbalanceOrg,newbalanceOrig,"
    "nameDest,oldbalanceDest,newbalanceDest,isFraud"
)
EDGE_CASE_NAMES = [
    "",
    "c1",
    "C1 ",
    "Ｃ1",
    "C|1",
    'C, "x"',
    "it's",
    "${env:HOME}",
    "\U0001f600",
    "￮",
]
NAMES = (
    ["C1"] * 20
    + EDGE_CASE_NAMES
    + ["C" + "long" * 400]
    + [f"C{i}" for i in range(2, 31)]
)
TYPES = (
    ["TRANSFER"] * 6
    + ["CASH_OUT"] * 5
    + ["PAYMENT", "CASH_IN", " TRANSFER", "transfer"]
)
AMOUNTS = [
    0.0,
    -1.0,
    -250.75,
    0.01,
    99_999.99,
    99_999.99,
    1e6,
    1e7,
    12_345_678.91,
    9_999_999_999.99,
]
STEPS = [-25, 0, 1, 23, 24, 25, 48, 354, 355, 379, 380, 400, 401, *range(500, 744, 20)]
SCORES = [0.0, 0.02, 0.3, 0.5, 0.5, 0.98, 1.0]
MALFORMED_CSV_VALUES = [
    "NaN",
    "1f",
    " 1",
    "+1",
    "1.",
    ".5",
    "1E3",
    "2147483648",
    'a"b',
    '"a"b',
    '"',
    "1,2",
]
MALFORMED_JSON = [
    "",
    "  ",
    "[]",
    "null",
    "7",
    "heartbeat",
    "{}",
    make_staged_record()[:60],
    make_staged_record() + " x",
    make_staged_record() + make_staged_record(),
    f"[{make_staged_record()}]",
    make_staged_record().replace('"', "'"),
]
INVALID_FIELD_OVERRIDES = [
    {"step": 744.0},
    {"step": "744"},
    {"step": 2**31},
    {"amount": "100.0"},
    {"amount": True},
    {"amount": ...},
    {"nameDest": None},
    {"nameDest": 7},
    {"nameOrig": ["C1"]},
    {"type": ..., "Type": "TRANSFER"},
    {"newbalanceOrig": "n/a"},
    {"newbalanceOrig": None, "oldbalanceDest": ...},
    {"amount": 100, "memo": {"note": "}", "tags": [1, None]}},
    {"event_timestamp": "2024-02-30T00:00:00Z"},
    {"event_timestamp": "2024-02-01T00:00:00"},
    {"event_timestamp": "2024-02-01T05:30:00.25+05:30"},
    {"event_timestamp": "2024-02-01T00:00:00.1234567Z"},
]


def write(output_dir, like, size=600, seed=7):
    """Write tables of about ``size`` rows to ``output_dir``, using the schemas in directory ``like``."""
    draw = random.Random(seed)
    row_builders = {
        "txn_history": _random_ledger_row,
        "csv_lines": _random_csv_line,
        "txn_messages": _random_message,
        "speed_scores": _random_speed_score,
        "staged_lines": _random_staged_line,
        "batch_scores": _random_batch_score,
        "fraud_verdicts": _random_verdict,
    }
    for name, build_row in row_builders.items():
        rows = [build_row(draw, number) for number in range(size)]
        if name in ("speed_scores", "fraud_verdicts"):
            rows += rows[:1] * 40 + rows[: size // 10]
        draw.shuffle(rows)
        table = pa.Table.from_pylist(rows, pq.read_schema(f"{like}/{name}.parquet"))
        pq.write_table(table, output_dir / f"{name}.parquet")
    pq.write_table(
        pq.read_table(f"{like}/model_nodes.parquet"), output_dir / "model_nodes.parquet"
    )
    return str(output_dir)


def _maybe_null(draw, value):
    return None if draw.random() < 0.05 else value


def _random_amount(draw):
    return draw.choice(AMOUNTS) if draw.random() < 0.7 else draw.randrange(10**8) / 100


def _random_timestamp(draw, days=7):
    return START + timedelta(minutes=30 * draw.randrange(48 * days))


def _random_transaction_id(draw):
    return "hot" if draw.random() < 0.3 else f"t{draw.randrange(400)}"


def _random_score(draw):
    return draw.choice(SCORES) if draw.random() < 0.6 else round(draw.random(), 6)


def _random_transaction(draw):
    amount = _random_amount(draw)
    return {
        "step": draw.choice(STEPS),
        "txn_type": draw.choice(TYPES),
        "amount": amount,
        "nameorig": draw.choice(NAMES),
        "oldbalanceorg": draw.choice([amount, _random_amount(draw)]),
        "newbalanceorig": _random_amount(draw),
        "namedest": draw.choice(NAMES),
        "oldbalancedest": _random_amount(draw),
        "newbalancedest": _random_amount(draw),
    }


def _random_ledger_row(draw, number):
    row = {**_random_transaction(draw), "isfraud": int(draw.random() < 0.15)}
    return {
        "row_id": 3 * number,
        **{name: _maybe_null(draw, row[name]) for name in row},
    }


def _random_csv_line(draw, number):
    def format_field(value):
        text = "" if value is None else str(value)
        needs_quotes = "," in text or '"' in text or draw.random() < 0.2
        return '"' + text.replace('"', '""') + '"' if needs_quotes else text

    fields = [
        format_field(value)
        for value in list(_random_ledger_row(draw, number).values())[1:]
    ]
    if draw.random() < 0.4:
        fields[draw.randrange(len(fields))] = draw.choice(MALFORMED_CSV_VALUES)
    text = draw.choice(["", " ", HEADER]) if draw.random() < 0.05 else ",".join(fields)
    line_no = number // 3 + 1
    return {
        "line_id": number,
        "file_name": f"ledger-{number % 3}.csv",
        "line_no": line_no,
        "line_text": HEADER if line_no == 1 else text,
    }


def _random_message_fields(draw, sent_at):
    transaction = _random_transaction(draw)
    fields = {
        "transaction_id": _random_transaction_id(draw),
        "step": transaction["step"],
        "type": transaction["txn_type"],
        "amount": transaction["amount"],
        "nameOrig": transaction["nameorig"],
        "oldbalanceOrg": transaction["oldbalanceorg"],
        "nameDest": transaction["namedest"],
        "event_timestamp": sent_at.isoformat(),
    }
    return fields | (
        draw.choice(INVALID_FIELD_OVERRIDES) if draw.random() < 0.15 else {}
    )


def _random_message(draw, number):
    received_at = _random_timestamp(draw)
    lag = timedelta(
        seconds=draw.choice([0, 0, 0, 3600, -3600, 3600.000001, -7200, 400_000])
    )
    text = payload(**_random_message_fields(draw, received_at - lag))
    return {
        "msg_id": 5 * number,
        "topic_partition": number % 3,
        "received_at": received_at,
        "msg_key": _maybe_null(draw, draw.choice(NAMES)),
        "payload": (
            draw.choice([None, *MALFORMED_JSON]) if draw.random() < 0.1 else text
        ),
    }


def _random_key_fields(draw, large_amount_str):
    """Sample low-cardinality natural-key fields, with layer-specific formatting of large amounts."""
    if draw.random() < 0.25:
        return {"txn_key": "C1|C2|400|5.5", "amount": 5.5}
    amount = draw.choice([5.5, 12_500_000.0])
    key_prefix = draw.choice(
        ["", *(f"{name}|C2|{step}|" for name in NAMES[20:] for step in (1, 2))]
    )
    return {
        "txn_key": key_prefix + (large_amount_str if amount > 1e7 else "5.5"),
        "amount": amount,
    }


def _random_speed_score(draw, number):
    sent_at = _random_timestamp(draw)
    latency = timedelta(microseconds=draw.choice([-5, 0, 1500, draw.randrange(10**10)]))
    return {
        **_random_transaction(draw),
        **_random_key_fields(draw, "12500000.0"),
        "transaction_id": _random_transaction_id(draw),
        "event_timestamp": sent_at,
        "dest_txn_count_so_far": draw.randrange(30),
        "is_transfer_type": 1,
        "fraud_probability": _random_score(draw),
        "is_flagged": draw.randrange(2),
        "scored_at": _maybe_null(draw, sent_at + latency),
    }


def _random_staged_line(draw, number):
    score_fields = {
        "dest_txn_count_so_far": draw.choice([0, 1, 2**40, 2**40, 1.5]),
        "fraud_probability": _random_score(draw),
        "is_flagged": draw.randrange(2),
        "scored_at": draw.choice(
            [..., None, START.isoformat(), START.isoformat(), "unknown"]
        ),
        "model_version": draw.choice([..., None, "", "r2", "r2", 2]),
    }
    text = make_staged_record(
        **_random_message_fields(draw, _random_timestamp(draw)), **score_fields
    )
    return {
        "line_id": number,
        "folder": f"2024-01-{draw.choice([28, 29, 31])}--{draw.randrange(3):02d}",
        "file_name": draw.choice(["a.json", "b.json", "_c.json", ".d.json.inprogress"]),
        "line_text": draw.choice(MALFORMED_JSON) if draw.random() < 0.1 else text,
    }


def _random_batch_score(draw, number):
    key_fields = _random_key_fields(draw, "1.25E7")
    return {
        "txn_key": key_fields["txn_key"],
        "amount": _maybe_null(draw, key_fields["amount"]),
        "step": draw.choice(STEPS),
        "is_transfer_type": 1,
        "amount_to_balance_ratio": float(number),
        "dest_txn_count_so_far": draw.randrange(30),
        "isfraud": draw.choice([0, 0, 0, 1, None]),
        "batch_fraud_probability": _random_score(draw),
        "batch_is_flagged": draw.randrange(2),
    }


def _random_verdict(draw, number):
    return {
        "verdict_id": 2 * number,
        "transaction_id": _maybe_null(draw, _random_transaction_id(draw)),
        "isfraud": draw.choice([0, 0, 1, None]),
        "decided_at": _random_timestamp(draw, days=16) - timedelta(days=2),
    }
