"""Windowed aggregations over streams.

Each monitor is a streaming aggregation in update mode that upserts changed windows into a table,
so open windows are visible too. Aggregations that also group by a key use a watermark to evict
the state of closed windows.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import lit
from pyspark.sql.streaming import DataStreamWriter

from tillwatch.functions.clock import HOUR, LATENCY_MS, SECOND, elapsed
from tillwatch.functions.features import IS_SCORED_TYPE
from tillwatch.functions.sql import comma_separated, literal, aliased_columns
from tillwatch.operators.reshape import last_per_key, union_by_name
from tillwatch.plans.monitoring import LATENCY_LEVELS
from tillwatch.schemas import MESSAGE_FIELDS
from tillwatch.sources import json_records
from tillwatch.sources import topic as topics
from tillwatch.sources.tables import Table, UpsertTable
from tillwatch.streaming.runner import with_shared_shuffle, for_each_load

CLOCK_SKEW_TOLERANCE = HOUR

# Twice the tolerance: a message timestamped that far ahead may be followed by one as far behind.
_WATERMARK_DELAY = f"{2 * CLOCK_SKEW_TOLERANCE // SECOND} seconds"
_IS_ON_TIME = (
    f"abs({elapsed('event_timestamp', 'received_at', CLOCK_SKEW_TOLERANCE)}) <= 1"
)
_VOLUME_AGGREGATIONS = {"n_messages": "count(*)", "total_amount": "sum(amount)"}
_LATENCY_SKETCH_ACCURACY = 2_000


def read_windows(spark: SparkSession, output: str) -> DataFrame:
    """Read the latest metrics for every window that a monitor has written to ``output``."""
    return _open_window_table(spark, output).read().select("key.*", "figures.*")


def message_rate_monitor(
    spark: SparkSession, topic: str, output: str, checkpoint: str
) -> DataStreamWriter:
    """Count total, malformed and scorable messages per minute of arrival time."""
    aggregations = aliased_columns(
        n_messages="count(*)",
        n_malformed="count_if(NOT well_formed)",
        n_scorable=f"count_if(well_formed AND {IS_SCORED_TYPE})",
        messages_per_second="count(*) / 60",
    )
    messages_df = json_records.parse_records(
        topics.read_stream(spark, topic), "payload", MESSAGE_FIELDS
    )
    per_minute_df = messages_df.groupBy(F.window("received_at", "1 minute")).agg(
        *aggregations
    )
    return _upsert_windows(
        _to_keyed_windows(per_minute_df, "minute_start"), output, checkpoint
    )


def hourly_volume_monitor(
    spark: SparkSession, topic: str, output: str, off_time: str, checkpoint: str
) -> DataStreamWriter:
    """Aggregate message counts and amounts by event-time hour and transaction type.

    Messages whose event time is too far from their arrival time bypass the aggregation and its
    state, and are written to ``off_time`` instead.
    """
    window_table = _open_window_table(spark, output)
    off_time_table = Table(spark, off_time)

    def write_batch(batch_df: DataFrame, load_id: str) -> None:
        _upsert_with_revision(
            window_table, batch_df.filter("stray IS NULL").drop("stray"), load_id
        )
        off_time_table.append(
            batch_df.filter("stray IS NOT NULL").select("stray.*"), load_id
        )

    transactions_df = with_shared_shuffle(
        topics.transactions(topics.read_stream(spark, topic))
    )
    hourly_df = (
        transactions_df.filter(_IS_ON_TIME)
        .withWatermark("event_timestamp", _WATERMARK_DELAY)
        .groupBy(F.window("event_timestamp", "1 hour"), "txn_type")
        .agg(*aliased_columns(**_VOLUME_AGGREGATIONS, max_amount="max(amount)"))
    )
    off_time_df = transactions_df.filter(f"NOT {_IS_ON_TIME}").selectExpr(
        "struct(*) AS stray"
    )
    combined_df = union_by_name(
        [_to_keyed_windows(hourly_df, "hour_start", ["txn_type"]), off_time_df]
    )
    return for_each_load(combined_df, checkpoint, write_batch)


def destination_volume_monitor(
    spark: SparkSession, topic: str, output: str, checkpoint: str
) -> DataStreamWriter:
    """Aggregate scorable volume per destination over one-hour windows sliding by 15 minutes."""
    transactions_df = topics.get_scorable_transactions(topics.read_stream(spark, topic))
    on_time_df = transactions_df.filter(_IS_ON_TIME).withWatermark(
        "event_timestamp", _WATERMARK_DELAY
    )
    window = F.window("event_timestamp", "1 hour", "15 minutes")
    inflows_df = on_time_df.groupBy(window, "namedest").agg(
        *aliased_columns(**_VOLUME_AGGREGATIONS)
    )
    return _upsert_windows(
        _to_keyed_windows(inflows_df, "window_start", ["namedest"]), output, checkpoint
    )


def latency_monitor(
    scores: DataFrame, output: str, checkpoint: str
) -> DataStreamWriter:
    """Estimate p50 and p99 latency per hour of scoring, over a stream of scored records.

    Records may arrive in any order, so each hour's small percentile sketch is never evicted.
    """
    percentiles = literal(LATENCY_LEVELS.values())
    percentile_expr = (
        f"percentile_approx({LATENCY_MS}, {percentiles}, {_LATENCY_SKETCH_ACCURACY})"
    )
    estimates = {
        name: f"{percentile_expr}[{i}]" for i, name in enumerate(LATENCY_LEVELS)
    }
    aggregations = aliased_columns(n_timed=f"count({LATENCY_MS})", **estimates)
    hourly_df = scores.groupBy(F.window("scored_at", "1 hour")).agg(*aggregations)
    return _upsert_windows(
        _to_keyed_windows(hourly_df, "hour_start"), output, checkpoint
    )


def _to_keyed_windows(
    windows_df: DataFrame, start_alias: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Pack each aggregated row into a ``key`` struct and a ``figures`` struct of metrics."""
    key_fields = comma_separated([f"window.start AS {start_alias}", *keys])
    metric_fields = comma_separated(windows_df.drop("window", *keys).columns)
    return windows_df.selectExpr(
        f"struct({key_fields}) AS key", f"struct({metric_fields}) AS figures"
    )


def _open_window_table(spark: SparkSession, output: str) -> UpsertTable:
    return UpsertTable(
        spark, output, partial(last_per_key, keys=["key"], order=["revision"])
    )


def _upsert_with_revision(table: UpsertTable, changed: DataFrame, load_id: str) -> None:
    table.upsert(changed.withColumn("revision", lit(table.stored.n_loads)), load_id)


def _upsert_windows(
    windows_df: DataFrame, output: str, checkpoint: str
) -> DataStreamWriter:
    table = _open_window_table(windows_df.sparkSession, output)
    return for_each_load(windows_df, checkpoint, partial(_upsert_with_revision, table))
