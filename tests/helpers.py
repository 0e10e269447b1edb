"""Shared test helpers for comparing results and building small inputs."""

import json
import math
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from pathlib import Path
from threading import Event

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillwatch import schemas, settings

START = datetime(2024, 2, 1, tzinfo=UTC)

# Forces a few hundred rows through the code paths intended for billions of rows.
LARGE_INPUT_CONFIG = {
    settings.SMALL_INPUT_BYTES: 0,
    settings.MIN_SLICE_ROWS: 1,
    settings.REPLAY_BATCH_BYTES: 16_000,
    "spark.sql.autoBroadcastJoinThreshold": -1,
}


def create_df(spark, schema, rows):
    """Create a DataFrame from tuples or dicts; columns missing from a dict are null."""
    struct = StructType.fromDDL(schema)
    records = [
        row if isinstance(row, dict) else dict(zip(struct.names, row)) for row in rows
    ]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    )


def collect_records(df):
    """Collect a DataFrame's rows as dicts with timezone-aware timestamps."""
    return df.toArrow().to_pylist()


def values(df, *columns):
    """Collect a DataFrame's rows as tuples in a deterministic order."""
    selected_df = df.select(*columns) if columns else df
    return sorted(
        (tuple(record.values()) for record in collect_records(selected_df)),
        key=_sort_key,
    )


def run_sql(data_dir, statement):
    """Run a DuckDB statement against the tables in ``data_dir`` and return an Arrow table."""
    with duckdb.connect() as connection:
        for path in Path(data_dir).glob("*.parquet"):
            connection.read_parquet(str(path)).create_view(path.stem)
        return connection.sql(statement).to_arrow_table()


def assert_same_rows(actual, expected, absolute=1e-9):
    """Assert that rows and their counts match, ignoring order and float rounding error."""
    actual, expected = (sorted(rows, key=_sort_key) for rows in (actual, expected))
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert len(actual_row) == len(expected_row)
        for a, b in zip(actual_row, expected_row):
            if isinstance(a, float) and b is not None:
                assert math.isclose(
                    a, b, rel_tol=1e-9, abs_tol=absolute
                ), f"{actual_row} != {expected_row}"
            else:
                assert a == b, f"{actual_row} != {expected_row}"


def _sort_key(row):
    exact = [
        (v is not None, v) for v in row if not isinstance(v, float) and v is not None
    ]
    rounded = [float(f"{v:.8g}") for v in row if isinstance(v, float)]
    return [v is None for v in row], exact, rounded


def roc_auc(labels, scores):
    """Compute ROC AUC by brute force over all (fraud, legitimate) pairs."""
    labels = np.asarray(labels, dtype=float)
    scores = np.asarray(scores, dtype=float)
    margins = np.subtract.outer(scores[labels == 1], scores[labels == 0])
    return (np.sign(margins).mean() + 1) / 2


def largest_task_share(df):
    """Return the fraction of rows in the largest partition, as a measure of skew."""
    partition_sizes = [n for _, n in values(df.groupBy(spark_partition_id()).count())]
    return max(partition_sizes) / sum(partition_sizes)


def create_session(spark, config):
    """Create a session on the same SparkContext, with its config isolated from other tests."""
    session = spark.newSession()
    for key, value in config.items():
        session.conf.set(key, str(value))
    return session


@contextmanager
def running_ahead(calls):
    """Yield futures for a dict of callables, run concurrently as small queries are latency-bound."""
    pool = ThreadPoolExecutor(8)
    try:
        yield {key: pool.submit(call) for key, call in calls.items()}
    finally:
        pool.shutdown(cancel_futures=True)


@contextmanager
def losing_executors(spark):
    """Simulate executor loss by repeatedly dropping all shuffle output and cached blocks."""
    jsc, stop_event = spark.sparkContext._jsc, Event()
    scheduler = jsc.sc().dagScheduler()
    block_manager = jsc.sc().env().blockManager()

    def inject_failures():
        # Back off exponentially so that even a slow machine can finish between two failures.
        delay = 0.3
        while not stop_event.wait(delay := delay * 1.05):
            scheduler.workerRemoved(
                "worker", block_manager.blockManagerId().host(), "made-up loss"
            )
            for rdd_id in list(jsc.getPersistentRDDs()):
                block_manager.master().removeRdd(rdd_id, False)

    with ThreadPoolExecutor(1) as pool:
        future = pool.submit(inject_failures)
        try:
            yield
        finally:
            stop_event.set()
        future.result()


def make_transaction(row_id, **overrides):
    """Build a fully populated synthetic ledger row."""
    return {
        "row_id": row_id,
        "step": 400,
        "txn_type": "TRANSFER",
        "amount": 100.0,
        "nameorig": "C1",
        "oldbalanceorg": 250.0,
        "newbalanceorig": 150.0,
        "namedest": "C2",
        "oldbalancedest": 0.0,
        "newbalancedest": 100.0,
        "isfraud": 0,
        **overrides,
    }


def create_ledger_df(spark, *overrides):
    """Create a ledger with one ``make_transaction`` row per dict of overrides, numbered from 0."""
    return create_df(
        spark,
        schemas.TXN_HISTORY,
        [make_transaction(i, **row) for i, row in enumerate(overrides)],
    )


def payload(**overrides):
    """Build a well-formed synthetic JSON payload; fields set to ``...`` are omitted."""
    fields = {
        "transaction_id": "t1",
        "step": 744,
        "type": "TRANSFER",
        "amount": 100.0,
        "nameOrig": "C1",
        "oldbalanceOrg": 250.0,
        "newbalanceOrig": 150.0,
        "nameDest": "C2",
        "oldbalanceDest": 0.0,
        "newbalanceDest": 100.0,
        "event_timestamp": START.isoformat(),
        **overrides,
    }
    return json.dumps(
        {name: value for name, value in fields.items() if value is not ...}
    )


def make_staged_record(**overrides):
    """Build a well-formed synthetic scored record as JSON."""
    score_fields = {
        "txn_key": "C1|C2|744|100.00",
        "dest_txn_count_so_far": 0,
        "is_transfer_type": 1,
        "fraud_probability": 0.25,
        "is_flagged": 0,
    }
    return payload(**{**score_fields, **overrides})


def message(msg_id, after=None, **fields):
    """Build a topic row received at ``START + after``; ``after`` defaults to ``msg_id`` seconds."""
    received_at = START + (timedelta(seconds=msg_id) if after is None else after)
    defaults = {
        "transaction_id": f"t{msg_id}",
        "event_timestamp": received_at.isoformat(),
    }
    return {
        "msg_id": msg_id,
        "received_at": received_at,
        "payload": payload(**defaults | fields),
    }


def create_topic_df(spark, messages):
    return create_df(spark, schemas.TOPIC_MESSAGES, messages)
