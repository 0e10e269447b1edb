"""Maintain the per-destination counts used to bootstrap a new streaming scorer."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from tillwatch.functions.clock import utc_date
from tillwatch.functions.sql import aliased_columns, parse_expressions
from tillwatch.operators.joins import drop_existing_keys
from tillwatch.operators.reshape import first_per_key
from tillwatch.plans.features import filter_model_rows
from tillwatch.schemas import ARRIVAL_ORDER
from tillwatch.sources import topic as topics
from tillwatch.sources.catalog import read_table
from tillwatch.sources.tables import Table, UpsertTable


def get_counts_table(spark: SparkSession, location: str) -> UpsertTable:
    """Return the counts table, with columns ``namedest``, ``txn_count`` and ``last_step``."""
    return UpsertTable(spark, f"{location}/counts", _aggregate_counts)


def compute_ledger_counts(ledger: DataFrame) -> DataFrame:
    """Compute the per-destination counts as of the end of the ledger."""
    return _aggregate_counts(_to_count_increments(filter_model_rows(ledger)))


def refresh_counts(
    spark: SparkSession, ledger: str, topic: str, location: str
) -> DataFrame:
    """Initialize the counts from the ledger if needed, then merge in new messages by day.

    A second table tracks processed transactions, so redeliveries and reruns are not
    double-counted.
    """
    counts_table = get_counts_table(spark, location)
    processed_table = Table(spark, f"{location}/transactions")
    if not counts_table.stored.exists:
        counts_table.stored.replace(
            compute_ledger_counts(read_table(spark, ledger)), "ledger"
        )

    messages_df = topics.get_scorable_transactions(topics.read(spark, topic))
    projected_df = messages_df.select(
        *ARRIVAL_ORDER, "transaction_id", "namedest", "step"
    )
    new_df = first_per_key(projected_df, ["transaction_id"], ARRIVAL_ORDER)
    if processed_table.exists:
        # The previous run may have failed after recording transactions but before counting them.
        _merge_last_load(processed_table, counts_table)
        new_df = drop_existing_keys(new_df, processed_table.read(), "transaction_id")
    processed_table.append(
        new_df.withColumns(
            parse_expressions(day=utc_date("received_at"))
        ).sortWithinPartitions("day")
    )
    _merge_last_load(processed_table, counts_table)
    return counts_table.read()


def _merge_last_load(processed_table: Table, counts_table: UpsertTable) -> None:
    load = processed_table.last_load
    load_df = processed_table.rows_of(load)
    for (day,) in sorted(load_df.select("day").distinct().collect()):
        counts_table.upsert(
            _to_count_increments(load_df.filter(col("day") == day)),
            f"{day} {load.load_id}",
        )


def _to_count_increments(transactions_df: DataFrame) -> DataFrame:
    return transactions_df.selectExpr(
        "namedest", "1L AS txn_count", "step AS last_step"
    )


def _aggregate_counts(rows: DataFrame) -> DataFrame:
    aggregations = aliased_columns(
        txn_count="sum(txn_count)", last_step="max(last_step)"
    )
    return rows.groupBy("namedest").agg(*aggregations)
