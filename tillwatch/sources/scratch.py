"""Scratch storage for intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from tillwatch.sources.folders import Folder

CHECKPOINT_DIR = "spark.checkpoint.dir"

# Trial runs publish to this database so that they never overwrite a production table.
SCRATCH_DATABASE = "tillwatch_scratch"

_scratch_roots: dict[tuple[str, str], str] = {}


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the shared checkpoint directory, which must be configured except in local mode."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR, None) or sc.getCheckpointDir()
    if checkpoint_dir is None:
        if sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR} to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="tillwatch-"))
        return sc.getCheckpointDir()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(checkpoint_dir)
    return checkpoint_dir


def scratch_location(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the checkpoint directory that is deleted on application exit."""
    checkpoint_dir = get_checkpoint_dir(spark)
    cache_key = (spark.sparkContext.applicationId, checkpoint_dir)
    if cache_key not in _scratch_roots:
        _scratch_roots[cache_key] = Folder(spark, checkpoint_dir).create_temporary(
            "tillwatch"
        )
    return f"{_scratch_roots[cache_key]}/{prefix}-{uuid.uuid4().hex}"


def get_scratch_locations(spark: SparkSession, *prefixes: str) -> list[str]:
    return [scratch_location(spark, prefix) for prefix in prefixes]


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and truncate the lineage.

    The result is backed by Parquet, so downstream plans get column pruning and accurate size
    statistics for choosing a join strategy.
    """
    location = scratch_location(rows.sparkSession, "rows")
    rows.write.parquet(location)
    return rows.sparkSession.read.schema(rows.schema).parquet(location)


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist ``rows`` for the duration of a ``with`` block. Lost partitions are recomputed."""
    rows.persist()
    try:
        yield rows
    finally:
        rows.unpersist()
