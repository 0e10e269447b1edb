"""DataFrame size checks for choosing an execution strategy."""

from pyspark.sql import DataFrame

from tillwatch import settings
from tillwatch.functions.sql import aliased_columns
from tillwatch.sources.scratch import cached, materialize

_ROW_OVERHEAD_BYTES = 48
_MIN_FILE_BYTES = 4 << 20


def estimate_size_bytes(df: DataFrame) -> int:
    """Return Catalyst's size estimate: measured for files and caches, very large if unknown."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def is_small(df: DataFrame) -> bool:
    """Return whether ``df`` is below the small-input threshold, a fraction of a typical task."""
    return estimate_size_bytes(df) < settings.get_small_input_bytes(df.sparkSession)


def materialize_if_large(df: DataFrame) -> DataFrame:
    """Materialize ``df`` so it is cheap to reuse, or return it unchanged if it is small."""
    return df if is_small(df) else materialize(df)


def materialize_compacted(df: DataFrame) -> DataFrame:
    """Compute ``df`` at full parallelism, then coalesce and materialize it to avoid small files."""
    with cached(df):
        df.write.format("noop").mode("overwrite").save()
        n_files = estimate_size_bytes(df.select("*")) // _MIN_FILE_BYTES + 1
        return materialize(
            df.coalesce(min(n_files, settings.get_shuffle_partitions(df.sparkSession)))
        )


def build_partial_sketches(df: DataFrame, *keys: str, **sketches: str) -> DataFrame:
    """Build mergeable partial ``sketches``, capping rows per key at the shuffle partition count.

    A single task merges a key's partial sketches, so their number must not grow with the number
    of input splits.
    """
    bucket = aliased_columns(
        _lot=f"spark_partition_id() % {settings.get_shuffle_partitions(df.sparkSession)}"
    )
    return (
        df.select("*", *bucket)
        .groupBy(*keys, "_lot")
        .agg(*aliased_columns(**sketches))
        .drop("_lot")
    )


def coalesce_to_parallelism(df: DataFrame) -> DataFrame:
    """Coalesce ``df`` to at most the shuffle partition count.

    Use this instead of ``build_partial_sketches`` when Spark does not expose a sketch's state.
    """
    return df.coalesce(settings.get_shuffle_partitions(df.sparkSession))


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` can be broadcast. Runs a job to measure it unless it is small."""
    if is_small(df):
        return True
    size_expr = f"sum(octet_length(string(struct(*))) + {_ROW_OVERHEAD_BYTES})"
    return (df.selectExpr(size_expr).first()[0] or 0) <= settings.broadcast_bytes(
        df.sparkSession
    )
