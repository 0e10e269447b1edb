"""Reconcile the speed table with the batch table."""

import logging

from pyspark.sql import DataFrame, Row, SparkSession

from tillwatch.plans import comparison, matching
from tillwatch.sources.catalog import read_table
from tillwatch.sources.scratch import materialize

log = logging.getLogger(__name__)


def reconcile(spark: SparkSession, speed_table: str, batch_table: str) -> DataFrame:
    """Join speed and batch rows on the transaction key and flag whether each pair agrees."""
    speed_df = read_table(spark, speed_table)
    batch_df = read_table(spark, batch_table)
    _log_matches(
        comparison.count_matches(comparison.count_by_key(speed_df, batch_df)).first()
    )
    return matching.with_agreement(matching.join_layers(speed_df, batch_df))


def summarize(spark: SparkSession, speed_table: str, batch_table: str) -> DataFrame:
    """Summarize matches, agreement, missed frauds and per-layer ranking metrics in one row."""
    speed_df = read_table(spark, speed_table)
    batch_df = read_table(spark, batch_table)
    summary_df = materialize(
        comparison.build_reconciliation_summary(speed_df, batch_df)
    )
    _log_matches(summary_df.first())
    return summary_df


def reconcile_one_to_one(
    spark: SparkSession, speed_table: str, batch_table: str
) -> DataFrame:
    """Match rows one-to-one on the repaired join key, so large amounts match and replays do not."""
    speed_df = matching.with_repaired_key(read_table(spark, speed_table))
    batch_df = matching.with_repaired_key(read_table(spark, batch_table))
    match_summary = comparison.summarize_one_to_one_matches(
        comparison.count_by_key(speed_df, batch_df)
    ).first()
    log.info("matched one to one: %s", match_summary.asDict())
    return matching.match_one_to_one(speed_df, batch_df)


def _log_matches(counts: Row) -> None:
    log.info(
        "%d speed rows and %d batch rows make %d pairs",
        counts.speed_rows,
        counts.batch_rows,
        counts.matched_rows,
    )
    if counts.matched_rows == 0:
        log.warning(
            "the layers share no txn_key: do they cover the same steps and spell it alike?"
        )
