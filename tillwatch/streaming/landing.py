"""Streaming ingestion of staged scores into the speed table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.sql import aliased_columns
from tillwatch.jobs.landing import deduplicate_staged_records, insert
from tillwatch.operators.reshape import union_by_name
from tillwatch.sources.folders import Folder
from tillwatch.sources.staging import parse_committed_records, stream_lines
from tillwatch.sources.tables import Table
from tillwatch.streaming.runner import with_shared_shuffle, for_each_load, is_own_load


def lander(
    spark: SparkSession, staging: str, table: str, checkpoint: str
) -> DataStreamWriter:
    """Insert each staged transaction into the speed table once, creating the table if needed.

    The state store counts occurrences of each ID, and an ID is new if they all fall in the current
    micro-batch. The table is read only if another job or checkpoint wrote to it last, in which
    case its IDs seed the state. This prevents duplicates even if the checkpoint is lost.
    """
    target = Table(spark, table)

    def is_last_writer() -> bool:
        return not target.exists or is_own_load(
            spark, checkpoint, target.last_load.load_id
        )

    seed_folder = Folder(spark, f"{checkpoint}/landed-ids")
    seed_folder.create()
    if not is_last_writer() and not seed_folder.exists(
        seed_name := f"after-{target.n_loads}-loads"
    ):
        with seed_folder.committing(seed_name) as pending:
            target.read().select("transaction_id").write.parquet(pending.location)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        staged_df = batch_df.filter("n_seen IS NULL").drop("n_seen")
        seen_counts_df = batch_df.selectExpr("transaction_id", "n_seen AS copies")
        new_df = deduplicate_staged_records(staged_df).join(
            seen_counts_df, seen_counts_df.columns, "left_semi"
        )
        insert(
            target, new_df, load_id, staged_df.count(), known_to_be_new=is_last_writer()
        )

    records_df = with_shared_shuffle(
        parse_committed_records(stream_lines(spark, staging))
    )
    reader = spark.readStream.schema("transaction_id string")
    seeded_df = union_by_name(
        [records_df, reader.parquet(seed_folder.location, recursiveFileLookup=True)]
    )
    aggregations = aliased_columns(n_seen="count(*)", n_staged="count(txn_key)")
    counts_df = (
        seeded_df.groupBy("transaction_id").agg(*aggregations).filter("n_staged > 0")
    )
    return for_each_load(
        union_by_name([records_df, counts_df.drop("n_staged")]), checkpoint, write_batch
    )
