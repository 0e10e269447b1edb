"""Running counts per destination, kept in Spark's state store.

A per-key stateful function would send all of a hot account's messages to a single task. To avoid
that skew, the state is a regular streaming aggregation, partially aggregated before the shuffle
and unioned with the messages. Each micro-batch then contains its messages plus one row per updated
key with that key's new total, from which each message's running count is derived.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.sql import as_flag, aliased_columns, parse_expressions
from tillwatch.operators.reshape import first_per_key, union_by_name
from tillwatch.operators.sizing import materialize_if_large
from tillwatch.operators.skew import find_hot_groups
from tillwatch.operators.windows import with_running_aggregates, count_earlier_rows
from tillwatch.schemas import ARRIVAL_ORDER
from tillwatch.sources import topic as topics
from tillwatch.sources.folders import Folder
from tillwatch.sources.tables import Table
from tillwatch.streaming.runner import with_shared_shuffle, for_each_load

_HISTORY_SEED_NAME = "history-counts"


def with_destination_totals(
    transactions: DataFrame, checkpoint: str, history: DataFrame | None = None
) -> DataFrame:
    """Union the streaming transactions with the running totals per destination.

    ``history`` (``namedest``, ``txn_count``) seeds the counts. It is copied to the checkpoint
    directory and loaded into the state as a second source, which Spark reads exactly once.
    """
    transactions = with_shared_shuffle(transactions)
    increments = transactions.selectExpr(
        "namedest", "0 AS history_total", "1 AS stream_total"
    )
    checkpoint_dir = Folder(transactions.sparkSession, checkpoint)
    if history is not None and not checkpoint_dir.exists(_HISTORY_SEED_NAME):
        if checkpoint_dir.names("offsets/[0-9]*"):
            raise ValueError(f"the counts in {checkpoint} have started without history")
        seed = history.selectExpr("namedest", "bigint(txn_count) AS history_total")
        with checkpoint_dir.committing(_HISTORY_SEED_NAME) as pending:
            seed.write.parquet(pending.location)
    if checkpoint_dir.exists(_HISTORY_SEED_NAME):
        reader = transactions.sparkSession.readStream.schema(
            "namedest string, history_total long"
        )
        increments = union_by_name(
            [increments, reader.parquet(checkpoint_dir.path(_HISTORY_SEED_NAME))]
        )

    sums = aliased_columns(
        history_total="sum(history_total)", stream_total="sum(stream_total)"
    )
    totals = increments.groupBy("namedest").agg(*sums)
    return union_by_name([transactions, totals.filter("stream_total > 0")])


def get_transactions_with_counts(batch: DataFrame) -> DataFrame:
    """Return the transactions in a ``with_destination_totals`` micro-batch, with running counts.

    ``dest_txn_count_so_far`` is ``history_count`` plus ``stream_count``, the number of earlier
    streamed transactions to the same destination.
    """
    is_transaction = "stream_total IS NULL"
    with_counts = with_running_aggregates(
        batch,
        find_hot_groups(batch, ["namedest"], ARRIVAL_ORDER),
        sums={"earlier_in_batch": as_flag(is_transaction)},
        totals={
            "before_batch": "coalesce(stream_total, -1)",
            "history_count": "history_total",
        },
    )
    count_cols = parse_expressions(
        stream_count="before_batch + earlier_in_batch",
        dest_txn_count_so_far="history_count + before_batch + earlier_in_batch",
    )
    temp_cols = ["history_total", "stream_total", "before_batch", "earlier_in_batch"]
    return with_counts.filter(is_transaction).withColumns(count_cols).drop(*temp_cols)


def destination_counter(
    spark: SparkSession,
    topic: str,
    output: str,
    checkpoint: str,
    history: DataFrame | None = None,
) -> DataStreamWriter:
    """Write the topic's scorable transactions, with their destination counts, to a table."""
    table = Table(spark, output)
    transactions = topics.get_scorable_transactions(
        topics.read_stream(spark, topic)
    ).select(*ARRIVAL_ORDER, "transaction_id", "step", "nameorig", "namedest")
    return for_each_load(
        with_destination_totals(transactions, checkpoint, history),
        checkpoint,
        lambda batch, load_id: table.append(
            get_transactions_with_counts(batch), load_id
        ),
    )


def compare_stream_and_batch_counts(stream_counts: DataFrame) -> DataFrame:
    """Compare each transaction's count from ``destination_counter`` with a batch recount.

    The recount excludes redeliveries and orders by step and sender instead of by arrival.
    """
    deduplicated = materialize_if_large(
        first_per_key(stream_counts, ["transaction_id"], ARRIVAL_ORDER)
    )
    order_by = ["step", "nameorig", "msg_id"]
    recounted = count_earlier_rows(deduplicated, ["namedest"], order_by, "batch_count")
    count_exprs = [
        "stream_count",
        "batch_count",
        "batch_count - stream_count AS count_gap",
    ]
    return recounted.selectExpr("transaction_id", "msg_id", "namedest", *count_exprs)
