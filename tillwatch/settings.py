"""Performance settings read from the Spark session. None of them affects results."""

from pyspark.sql import SparkSession

SMALL_INPUT_BYTES = "spark.tillwatch.smallInputBytes"
MIN_SLICE_ROWS = "spark.tillwatch.minSliceRows"
BROADCAST_BYTES = "spark.tillwatch.broadcastBytes"
REPLAY_BATCH_BYTES = "spark.tillwatch.replayBatchBytes"
SHUFFLE_PARTITIONS = "spark.sql.shuffle.partitions"

_MIB = 1 << 20


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the shuffle partition count or the default parallelism, whichever is larger."""
    partitions = int(spark.conf.get(SHUFFLE_PARTITIONS))
    return max(partitions, spark.sparkContext.defaultParallelism)


def get_small_input_bytes(spark: SparkSession) -> int:
    """Return the size below which an input easily fits one task and needs no skew handling."""
    return int(spark.conf.get(SMALL_INPUT_BYTES, str(4 * _MIB)))


def get_min_slice_rows(spark: SparkSession) -> int:
    """Return the minimum number of rows per slice when splitting a skewed group."""
    return int(spark.conf.get(MIN_SLICE_ROWS, "5000"))


def broadcast_bytes(spark: SparkSession) -> int:
    """Return the size limit for broadcasting a load's keys to avoid shuffling the merge target."""
    return int(spark.conf.get(BROADCAST_BYTES, str(128 * _MIB)))


def get_replay_batch_bytes(spark: SparkSession) -> int:
    """Return the approximate bytes read per micro-batch from an archive or a file backlog."""
    return int(
        spark.conf.get(
            REPLAY_BATCH_BYTES, str(128 * _MIB * get_shuffle_partitions(spark))
        )
    )
