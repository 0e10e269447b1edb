"""Tests for ingesting files into a ledger and replaying it to a topic. All data is synthetic."""

import json
import uuid
from itertools import product

import pytest

from tests.awkward_data import HEADER
from tests.helpers import (
    START,
    assert_same_rows,
    create_df,
    create_ledger_df,
    collect_records,
    run_sql,
    values,
)
from tillwatch.jobs.ingest import (
    IngestReport,
    build_ledger,
    ingest_exports,
    ingest_files,
)
from tillwatch.jobs.replay import ReplayReport, replay_ledger, send_rows
from tillwatch.queries.loading import replay_history_to_topic
from tillwatch.queries.shared_sql import TRANSACTION_COLUMNS
from tillwatch.schemas import CSV_LINES, MESSAGE_FIELDS
from tillwatch.sources import topic as topics
from tillwatch.sources.catalog import read_table
from tillwatch.sources.deliveries import parse_csv_lines

KAFKA_RECORD_SCHEMA = (
    "key binary, value binary, partition int, offset long, timestamp timestamp"
)


def write_input_file(input_dir, filename, *lines):
    input_dir.mkdir(exist_ok=True)
    (input_dir / filename).write_text("\r\n".join([HEADER, *lines]), encoding="utf-8")
    return str(input_dir)


def test_ingest_accepts_or_quarantines_every_line_and_is_idempotent(
    spark, tmp_path, at
):
    source = write_input_file(
        tmp_path / "in",
        "day 1+2.csv",
        '1,TRANSFER,1.5E3," Ç, ""x""",,"",C2,-.5,+2.,1',
        "",
        HEADER,
        '1,TRANSFER,1,C"1,0,0,C2,0,0,0',
        "1,TRANSFER,1,C1,0,0,C2,0,0",
        "1,TRANSFER,NaN,C1,0,0,C2,0,0,0",
        "1,TRANSFER,1,C1,0,0,C2,0,0,yes",
    )
    for _ in range(2):
        assert ingest_files(spark, source, at("table"), at("bad")) == IngestReport(1, 5)
    assert values(read_table(spark, at("table"))) == [
        (
            "day 1+2.csv",
            2,
            1,
            "TRANSFER",
            1500.0,
            ' Ç, "x"',
            None,
            None,
            "C2",
            -0.5,
            2.0,
            1,
        )
    ]
    assert values(read_table(spark, at("bad")), "line_no", "reason") == [
        (4, "wrong_type"),
        (5, "bad_quoting"),
        (6, "wrong_field_count"),
        (7, "wrong_type"),
        (8, "wrong_type"),
    ]


def test_special_characters_round_trip_in_quoted_and_unquoted_fields(spark):
    alphabet = ['"', ",", " ", "\t", "\r", "\\", "#", "\0", "\ufeff", "é"]
    texts = [
        "".join(chars)
        for length in (1, 2, 3)
        for chars in product(alphabet, repeat=length)
    ]
    cases = [(text, '"' + text.replace('"', '""') + '"') for text in texts]
    cases += [(text, text) for text in texts if not {'"', ","} & set(text)]
    lines = [
        ("f.csv", line_no, f"1,{field},1,{field},0,0,{field},0,0,1")
        for line_no, (_, field) in enumerate(cases, start=2)
    ]
    accepted_df, _ = parse_csv_lines(create_df(spark, CSV_LINES, lines))
    assert values(
        accepted_df, "line_no", "txn_type", "nameorig", "namedest", "isfraud"
    ) == [
        (line_no, text, text, text, 1)
        for line_no, (text, _) in enumerate(cases, start=2)
    ]


def test_line_order_is_preserved_across_input_partitions(
    spark, tmp_path, at, configure
):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": 2000,
            "spark.sql.files.openCostInBytes": 0,
        }
    )
    for filename, steps in (("b.csv", range(301, 401)), ("a.csv", range(1, 301))):
        lines = (f"{step},PAYMENT,1,C1,0,0,M2,0,0,0,ignored" for step in steps)
        source = write_input_file(tmp_path / "in", filename, *lines)
    ingest_files(spark, source, at("table"), at("bad"), extra_fields=1)
    build_ledger(spark, at("table"), at("ledger"))
    ids_and_steps = values(read_table(spark, at("ledger")), "row_id", "step")
    assert ids_and_steps == [(n, n) for n in range(1, 401)]


@pytest.mark.parametrize("data", ["sample_dir", "awkward_dir", "empty_dir"])
def test_replayed_rows_round_trip_unchanged(spark, request, data):
    data_dir = request.getfixturevalue(data)
    sent_rows = collect_records(replay_history_to_topic(spark, data_dir))
    assert len({uuid.UUID(row.pop("transaction_id")) for row in sent_rows}) == len(
        sent_rows
    )
    assert all([row.pop("event_timestamp") for row in sent_rows])
    expected = run_sql(
        data_dir,
        f"""SELECT row_id, nullif(namedest, '') AS msg_key, {TRANSACTION_COLUMNS} FROM txn_history
        WHERE step >= 355
            AND amount + oldbalanceorg + newbalanceorig + oldbalancedest + newbalancedest NOTNULL
        ORDER BY row_id""",
    )
    assert sorted(sent_rows, key=lambda row: row["row_id"]) == expected.to_pylist()


def test_messages_match_schema_fields_and_have_unique_ids(spark, at):
    ledger_df = create_ledger_df(spark, {"nameorig": None, "isfraud": 1})
    for _ in range(2):
        send_rows(ledger_df, at("topic"))
    first, second = (
        json.loads(row["payload"])
        for row in collect_records(topics.read(spark, at("topic")))
    )
    assert list(first) == [field.name for field in MESSAGE_FIELDS]
    assert first["nameOrig"] is None
    assert first["transaction_id"] != second["transaction_id"]


@pytest.mark.parametrize(("limit", "sent"), [(None, [2, 3, 4]), (2, [2, 3]), (0, [])])
def test_start_step_is_inclusive_and_limit_counts_sent_rows(spark, at, limit, sent):
    ledger_df = create_ledger_df(
        spark, {"step": 354}, {"amount": None}, {"step": 355}, {}, {}
    )
    ledger_df.write.parquet(at("ledger"))
    report = replay_ledger(
        spark, at("ledger"), at("topic"), start_step=355, limit=limit
    )
    assert report == ReplayReport(sent=len(sent), unsendable=1)
    assert values(topics.read(spark, at("topic")), "msg_id") == [(n,) for n in sent]


def test_kafka_uri_is_parsed_into_connector_options():
    assert topics.get_kafka_options("/a/folder") == {}
    assert topics.get_kafka_options(
        "kafka://a:9092,b:9092/payments?maxOffsetsPerTrigger=500"
    ) == {
        "kafka.bootstrap.servers": "a:9092,b:9092",
        "subscribe": "payments",
        "topic": "payments",
        "startingOffsets": "earliest",
        "maxOffsetsPerTrigger": "500",
    }


def test_kafka_records_preserve_per_key_order(spark):
    offsets = [(b"a", 0, 7), (b"b", 1, 7), (b"a", 0, 2**40), (None, 2, 0), (b"a", 0, 3)]
    input_records = [
        (key, b"%d" % offset, partition, offset, START)
        for key, partition, offset in offsets
    ]
    messages_df = topics.from_kafka_records(
        create_df(spark, KAFKA_RECORD_SCHEMA, input_records)
    )
    assert messages_df.select("msg_id").distinct().count() == len(offsets)
    output_records = [
        tuple(record.values())
        for record in collect_records(topics.to_kafka_records(messages_df))
    ]
    assert [value for key, value in output_records if key == "a"] == [
        "3",
        "7",
        str(2**40),
    ]
    assert_same_rows(
        output_records,
        [(key and key.decode(), str(offset)) for key, _, offset in offsets],
    )


def test_each_export_is_parsed_using_its_own_header(spark, tmp_path, at):
    files = {
        "one/a.csv": 'row_id,amount,nameDest,isFraud\n1,2.5e1," a,""b"" ",1\n2,,"",\n3,x,C1,0\n',
        "two/a.csv": '"nameDest",note,row_id\nÉ,ignored,4\n\nC1,5\nC"1,x,6\n',
    }
    for filename, text in files.items():
        (tmp_path / "exports" / filename).parent.mkdir(parents=True)
        (tmp_path / "exports" / filename).write_text(text, encoding="utf-8")
    assert ingest_exports(spark, at("exports"), at("table"), at("bad")) == IngestReport(
        3, 3
    )
    columns = ["row_id", "amount", "namedest", "isfraud", "source_columns"]
    assert sorted(values(read_table(spark, at("table")), *columns)) == [
        (1, 25.0, ' a,"b" ', 1, "row_id,amount,nameDest,isFraud"),
        (2, None, None, None, "row_id,amount,nameDest,isFraud"),
        (4, None, "É", None, "nameDest,note,row_id"),
    ]
    reasons = values(read_table(spark, at("bad")), "line_no", "reason")
    assert reasons == [(4, "wrong_field_count"), (4, "wrong_type"), (5, "bad_quoting")]


def test_export_ingest_handles_irregular_headers_and_duplicate_or_empty_lines(
    spark, tmp_path, at, either_way
):
    files = {
        "empty.csv": "",
        "header only.csv": "row_id,amount\n",
        "blank header.csv": "\n7\n8,9\n",
        "repeats.csv": "amount,row_id,amount\n1,5,2\n1,5,2\n\n,,\nx,6,\nx,6,\n",
    }
    (tmp_path / "exports").mkdir()
    for filename, text in files.items():
        (tmp_path / "exports" / filename).write_text(text, encoding="utf-8")
    assert ingest_exports(spark, at("exports"), at("table"), at("bad")) == IngestReport(
        4, 3
    )
    assert values(
        read_table(spark, at("table")), "row_id", "amount", "source_columns"
    ) == [
        (5, 1.0, "amount,row_id,amount"),
        (5, 1.0, "amount,row_id,amount"),
        (None, None, ""),
        (None, None, "amount,row_id,amount"),
    ]
    assert values(read_table(spark, at("bad"))) == [
        ("blank header.csv", 3, "8,9", "wrong_field_count"),
        ("repeats.csv", 6, "x,6,", "wrong_type"),
        ("repeats.csv", 7, "x,6,", "wrong_type"),
    ]
