"""Replay an archived table as a stream to reprocess it with a streaming job."""

import math
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from tillwatch import settings
from tillwatch.operators.sizing import estimate_size_bytes
from tillwatch.operators.skew import compute_range_bounds
from tillwatch.sources.datasets import Dataset
from tillwatch.sources.folders import Folder
from tillwatch.sources.scratch import scratch_location
from tillwatch.streaming.runner import run_available_now

# Builds a streaming job from a session and an input path.
JobFactory = Callable[[SparkSession, str], DataStreamWriter]

_DELIVERED_FILE = "delivered.parquet"


def replay_archive(
    spark: SparkSession,
    dataset: Dataset,
    archive_path: str,
    order: Sequence[str],
    job_factory: JobFactory,
) -> None:
    """Run a job over a whole archive, streaming it in place if it fits in one micro-batch."""
    archive_df = dataset.read_at(spark, archive_path)
    if _estimate_batch_count(archive_df) > 1:
        ArchiveReplayer(archive_df, order).play(job_factory)
    else:
        run_available_now(job_factory(get_replay_session(archive_df), archive_path))


class ArchiveReplayer:
    """Replays an archive to streaming jobs, one range partition of ``order`` per micro-batch."""

    def __init__(self, archive_df: DataFrame, order: Sequence[str]):
        self._archive, self._order = archive_df, order
        self._spark = get_replay_session(archive_df)
        self._area = Folder(self._spark, scratch_location(self._spark, "playback"))
        Folder(self._spark, self._area.path(_DELIVERED_FILE)).create()

    def play(self, job_factory: JobFactory, where: str = "true") -> None:
        """Run the job on the rows matching ``where``, appended after any previously replayed rows.

        The job stops after every batch and resumes from its checkpoint, so it never lists the
        files of a partially delivered batch.
        """
        filtered_df = self._archive.filter(where)
        replay_id = uuid.uuid4().hex
        writer = job_factory(self._spark, self._area.path(_DELIVERED_FILE))
        for range_no in write_range_partitions(
            filtered_df,
            self._order,
            _estimate_batch_count(filtered_df),
            self._area.path(replay_id),
        ):
            self._area.move(
                f"{replay_id}/range_no={range_no}",
                f"{_DELIVERED_FILE}/{replay_id}-{range_no}",
            )
            run_available_now(writer)


def get_replay_session(archive_df: DataFrame) -> SparkSession:
    """Return the archive's session, or a copy with fewer shuffle partitions if it has too many.

    A stream opens one state store per partition, and AQE does not coalesce them.
    """
    spark = archive_df.sparkSession
    partitions_by_size = estimate_size_bytes(archive_df) // max(
        settings.get_small_input_bytes(spark), 1
    )
    n_partitions = max(partitions_by_size, spark.sparkContext.defaultParallelism)
    if n_partitions >= int(spark.conf.get(settings.SHUFFLE_PARTITIONS)):
        return spark
    replay_session = spark.newSession()
    for key, value in spark.conf.getAll.items() - replay_session.conf.getAll.items():
        replay_session.conf.set(key, value)
    replay_session.conf.set(settings.SHUFFLE_PARTITIONS, n_partitions)
    return replay_session


def write_range_partitions(
    df: DataFrame, order: Sequence[str], n_ranges: int, output_path: str
) -> list[int]:
    """Write rows range-partitioned by ``order`` and return the sorted ``range_no`` values.

    Writes between one and ``n_ranges`` partitions of similar size, numbered in sort order. Rows
    with equal sort keys share a partition.
    """
    ranged_df = compute_range_bounds(df, order, n_ranges).with_range(
        df, "range_no", order
    )
    if n_ranges > 1:
        # Rebalance so that each task does not write a small file to every partition.
        ranged_df = ranged_df.hint("rebalance", "range_no")
    ranged_df.write.partitionBy("range_no").parquet(output_path)
    partition_dirs = Folder(df.sparkSession, output_path).names("range_no=*")
    if not partition_dirs:
        df.write.parquet(f"{output_path}/range_no=0")
    return sorted(int(name.removeprefix("range_no=")) for name in partition_dirs) or [0]


def _estimate_batch_count(df: DataFrame) -> int:
    return math.ceil(
        estimate_size_bytes(df) / settings.get_replay_batch_bytes(df.sparkSession)
    )
