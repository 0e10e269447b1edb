"""Test JSON message validation. All payloads are synthetic and many are intentionally malformed."""

from datetime import timedelta

import pytest

from tests.helpers import START, create_df, payload, collect_records, values
from tillwatch.schemas import MESSAGE_FIELDS
from tillwatch.sources import json_records

NOT_AN_OBJECT = "not_json_object"
MISSING = "missing_field"
WRONG_TYPE = "wrong_type"

CASES = {
    "plain": (payload(), None),
    "padded": (f" \n{payload()}\t", None),
    "whole amount": (payload(amount=100), None),
    "exponent": (payload(amount=1e22), None),
    "optional fields left out": (
        payload(newbalanceOrig=None, oldbalanceDest=...),
        None,
    ),
    "nested extra field": (payload(memo={"note": "}", "tags": [1, None]}), None),
    "extra field named like Spark's": (
        payload(_corrupt="x", _corrupt_record="y"),
        None,
    ),
    "name that looks like a number": (payload(nameDest="1234"), None),
    "name that looks like an object": (payload(nameDest='{"a":1}'), None),
    "empty name": (payload(nameDest=""), None),
    "null": (None, NOT_AN_OBJECT),
    "blank": (" ", NOT_AN_OBJECT),
    "cut off": (payload()[:-1], NOT_AN_OBJECT),
    "array": (f"[{payload()}]", NOT_AN_OBJECT),
    "two objects": (payload() * 2, NOT_AN_OBJECT),
    "trailing text": (payload() + ",1", NOT_AN_OBJECT),
    "single quotes": (payload().replace('"', "'"), NOT_AN_OBJECT),
    "not a number": (payload(amount=float("nan")), NOT_AN_OBJECT),
    "empty object": ("{}", MISSING),
    "null id": (payload(transaction_id=None), MISSING),
    "name in another case": (payload(type=..., Type="TRANSFER"), MISSING),
    "missing outranks wrong": (payload(amount=..., step="x"), MISSING),
    "quoted number": (payload(amount="100.0"), WRONG_TYPE),
    "quoted NaN": (payload(amount="NaN"), WRONG_TYPE),
    "empty optional number": (payload(newbalanceDest=""), WRONG_TYPE),
    "fractional step": (payload(step=744.0), WRONG_TYPE),
    "step beyond 32 bits": (payload(step=2**31), WRONG_TYPE),
    "number for a name": (payload(nameDest=1234), WRONG_TYPE),
    "boolean for a name": (payload(nameOrig=True), WRONG_TYPE),
    "time without zone": (payload(event_timestamp="2024-02-01T00:00:00"), WRONG_TYPE),
    "day that never was": (payload(event_timestamp="2023-02-29T00:00:00Z"), WRONG_TYPE),
    "hour 24": (payload(event_timestamp="2024-02-01T24:00:00Z"), WRONG_TYPE),
}


@pytest.fixture(scope="module")
def reasons(spark):
    raw_df = create_df(
        spark, "name string, text string", [(name, c[0]) for name, c in CASES.items()]
    )
    malformed_df = json_records.parse_records(raw_df, "text", MESSAGE_FIELDS).filter(
        "NOT well_formed"
    )
    rejected_df = json_records.with_rejection_reason(
        malformed_df, "text", MESSAGE_FIELDS
    )
    valid_df = json_records.parse_well_formed(raw_df, "text", MESSAGE_FIELDS)
    return dict(
        values(rejected_df, "name", "reason")
        + values(valid_df.selectExpr("name", "NULL"))
    )


@pytest.mark.parametrize("name", CASES)
def test_payload_rejection_reason(reasons, name):
    assert reasons[name] == CASES[name][1]


def test_json_round_trip_preserves_values_in_non_utc_time_zone(spark, configure):
    configure({"spark.sql.session.timeZone": "America/St_Johns"})
    name = ' "Ｃ1",\\\n\U0001f600'
    text = payload(
        nameOrig=name, amount=0.1 + 0.2, event_timestamp="2024-02-01T05:30:00.25+05:30"
    )

    def decode(raw_df):
        return json_records.parse_well_formed(raw_df, "text", MESSAGE_FIELDS).drop(
            "text"
        )

    decoded_df = decode(create_df(spark, "text string", [(text,)]))
    round_trip_df = decode(
        decoded_df.select(json_records.encode(MESSAGE_FIELDS).alias("text"))
    )
    assert collect_records(round_trip_df) == collect_records(decoded_df)
    assert values(decoded_df, "nameorig", "amount", "event_timestamp") == [
        (name, 0.1 + 0.2, START + timedelta(seconds=0.25))
    ]
