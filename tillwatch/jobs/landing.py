"""Merge staged scores into the speed table and run maintenance on it."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, substring

from tillwatch.operators.joins import drop_existing_keys
from tillwatch.operators.reshape import first_per_key
from tillwatch.sources.catalog import read_table
from tillwatch.sources.scratch import cached, materialize
from tillwatch.sources.staging import parse_committed_records, read_lines
from tillwatch.sources.tables import Load, Table

# Sort orders that decide which duplicate of a transaction is kept during landing and repair.
_STAGED_DEDUP_ORDER = ("folder", "dest_txn_count_so_far", "line_text")
_REPAIR_DEDUP_ORDER = (
    "dest_txn_count_so_far",
    "txn_key",
    "fraud_probability",
    "is_flagged",
)

log = logging.getLogger(__name__)


def import_scores(spark: SparkSession, source: str, table: str) -> Load:
    """Bootstrap a speed table from an existing table of scores."""
    return Table(spark, table).append(
        read_table(spark, source), load_id=f"import {source}"
    )


def land(spark: SparkSession, staging: str, table: str) -> Load:
    """Idempotently insert the staged transactions that are not yet in the table.

    Existing rows are never updated. New columns are added to the table schema.
    """
    with cached(
        deduplicate_staged_records(parse_committed_records(read_lines(spark, staging)))
    ) as deduped_df:
        records_read = deduped_df.agg(F.sum("copies")).first()[0] or 0
        return insert(Table(spark, table), deduped_df, None, records_read)


def land_by_day(spark: SparkSession, staging: str, table: str) -> list[Load]:
    """Land each day's staging folders as a separate load, oldest first.

    The load ID combines the day and its record count, e.g. ``2024-01-28/1500``, so a rerun
    skips days with no new records.
    """
    target = Table(spark, table)
    staged_df = parse_committed_records(read_lines(spark, staging))
    dated_df = staged_df.withColumn("day", substring("folder", 1, len("YYYY-MM-DD")))
    deduped_df = materialize(
        deduplicate_staged_records(dated_df, "day").sortWithinPartitions("day")
    )
    daily_counts = deduped_df.groupBy("day").agg(F.sum("copies")).collect()
    return [
        insert(
            target,
            deduped_df.filter(col("day") == day).drop("day"),
            f"{day}/{n_records}",
            n_records,
        )
        for day, n_records in sorted(daily_counts)
    ]


def repair(spark: SparkSession, source: str, table: str) -> Load:
    """Deduplicate ``source`` by transaction ID into ``table``, adding a ``copies`` count.

    The source and target may be the same table; its earlier versions remain readable.
    """
    source_df = read_table(spark, source).drop("copies")
    deduped_df = first_per_key(
        source_df, ["transaction_id"], _REPAIR_DEDUP_ORDER, copies="count(*)"
    )
    return Table(spark, table).replace(deduped_df)


def compact(spark: SparkSession, table: str) -> Load:
    """Compact a table's small loads into one load of well-sized files. Stop its writer first."""
    target = Table(spark, table)
    return target.replace(target.read().hint("rebalance"))


def load_history(spark: SparkSession, table: str) -> DataFrame:
    """List a table's loads with their commit time, rows read and written, and total row count."""
    return Table(spark, table).history()


def deduplicate_staged_records(staged_df: DataFrame, *partition_cols: str) -> DataFrame:
    """Keep the first record per ``partition_cols`` and transaction ID, with a ``copies`` count."""
    keys = [*partition_cols, "transaction_id"]
    deduped_df = first_per_key(staged_df, keys, _STAGED_DEDUP_ORDER, copies="count(*)")
    return deduped_df.drop("folder", "line_text")


def insert(
    table: Table,
    deduped_df: DataFrame,
    load_id: str | None,
    records_read: int,
    known_to_be_new: bool = False,
) -> Load:
    """Append the output of ``deduplicate_staged_records``, skipping existing transaction IDs."""
    new_df = deduped_df.drop("copies")
    if table.exists and not known_to_be_new:
        new_df = drop_existing_keys(new_df, table.read(), "transaction_id")
    load = table.append(new_df, load_id, records_read)
    log.info(
        "landed version %d: %d records read, %d inserted, %d rows in all",
        load.version_no,
        load.records_read,
        load.rows_written,
        load.total_rows,
    )
    return load
