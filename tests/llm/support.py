"""Synthetic documents and helpers for testing the corpus operators."""

import random

import pyarrow as pa
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Column names that the operators use internally.
CONFLICTING_COLUMNS = (
    "score",
    "row",
    "name",
    "term",
    "value",
    "length",
    "rule",
    "part",
    "kept",
    "shard",
)


def create_df(spark, rows, schema_ddl):
    """Create a DataFrame of up to three partitions, with extra columns to expose name collisions."""
    schema = to_arrow_schema(StructType.fromDDL(schema_ddl))
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    extra_columns = {
        name: lit("clash") for name in CONFLICTING_COLUMNS if name not in schema.names
    }
    return spark.createDataFrame(table).withColumns(extra_columns).coalesce(3)


def documents(spark, texts):
    """Create documents from texts by ID, adding duplicate and null-ID rows that must be ignored."""
    rows = list(texts.items())
    invalid_rows = [rows[0], (None, rows[0][1])] if rows else []
    return create_df(spark, rows + invalid_rows, "doc_id bigint, text string")


def random_words(seed, count, vocabulary=10**6):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(seed, count, vocabulary=10**6):
    return " ".join(random_words(seed, count, vocabulary))


def collect_by_key(key, df):
    rows = df.collect()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
