"""Test that invalid UTF-8 gives the same results as text decoded with replacement characters."""

import pytest
from pyspark.sql.functions import col, lit

from tests.llm.support import collect_by_key, create_df
from tillwatch.llm.chat import format_conversations
from tillwatch.llm.queries import packing_manifest
from tillwatch.llm.text_cnn import Architecture
from tillwatch.llm.toxicity import classify_toxicity

# Synthetic corruption: an invalid byte and a truncated multi-byte character.
INVALID_UTF8 = b"caf\xff au lait \xe2\x82"


@pytest.fixture
def texts(spark):
    rows = [
        (1, INVALID_UTF8),
        (2, INVALID_UTF8.decode(errors="replace").encode()),
        (3, None),
    ]
    raw_df = create_df(spark, rows, "doc_id bigint, text binary")
    return raw_df.withColumn("text", col("text").cast("string"))


def test_toxicity_handles_invalid_utf8(spark, texts):
    labels_df = create_df(spark, [(1, 1), (3, 0)], "doc_id bigint, toxic int")
    docs = texts.withColumn("lang", lit("fr"))
    predictions = collect_by_key(
        "doc_id",
        classify_toxicity(docs, labels_df, architecture=Architecture(hash_bits=8)),
    )
    assert predictions[1].score == predictions[2].score


def test_packing_handles_invalid_utf8(texts):
    pieces = collect_by_key("doc_id", packing_manifest(texts))
    assert pieces[1].ids_crc32 == pieces[2].ids_crc32 != pieces[3].ids_crc32


def test_chat_formatting_handles_invalid_utf8(texts):
    turns_df = texts.selectExpr(
        "doc_id AS conv_id", "0 AS turn", "'user' AS role", "text"
    )
    rendered = collect_by_key("conv_id", format_conversations(turns_df))
    assert rendered[1].text == rendered[2].text != rendered[3].text
