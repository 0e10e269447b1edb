"""Helpers for processing text in Arrow batches and converting between Arrow and NumPy arrays."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StructType
from xxhash import xxh3_64_intdigest

# 2^64 divided by the golden ratio, the standard odd multiplier for hash mixing.
HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)

_BATCH_BYTES_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 2 << 20


def map_texts(df: DataFrame, func: Callable, schema: StructType | str) -> DataFrame:
    """Apply ``mapInArrow`` to large rows, setting a small session-wide batch size if none is set.

    Each batch is copied off-heap several times, and both the JVM and Python retain that memory,
    so Spark's default batch size costs hundreds of megabytes per executor.
    """
    if df.sparkSession.conf.get(_BATCH_BYTES_SETTING, None) is None:
        df.sparkSession.conf.set(_BATCH_BYTES_SETTING, _BATCH_BYTES)
    return df.mapInArrow(func, schema)


def coalesce_batches(
    batches: Iterator[pa.RecordBatch], min_bytes: int
) -> Iterator[pa.RecordBatch]:
    """Merge consecutive batches so that all but the last contain at least ``min_bytes`` bytes."""
    buffer = []
    for batch in batches:
        buffer.append(batch)
        if sum(buffered.nbytes for buffered in buffer) >= min_bytes:
            yield _flush_batches(buffer)
    if buffer:
        yield _flush_batches(buffer)


def _flush_batches(buffer: list[pa.RecordBatch]) -> pa.RecordBatch:
    """Concatenate the buffered batches and release them before the result is processed."""
    combined = pa.concat_batches(buffer)
    buffer.clear()
    return combined


def iter_utf8_texts(column: pa.Array | pa.ChunkedArray) -> Iterator[bytes]:
    """Iterate over the values of a string column as bytes, treating nulls as empty."""
    return (text.as_py() or b"" for text in column.cast(pa.large_binary()))


def sanitize_texts(column: pa.Array) -> pa.Array:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD.

    Spark passes invalid bytes through, but Python fails to decode them.
    """
    try:
        column.validate(full=True)
    except pa.ArrowInvalid:
        return pa.array(
            [text.decode(errors="replace") for text in iter_utf8_texts(column)],
            column.type,
        )
    return column.fill_null("")


def hash_words(words: Sequence[bytes]) -> np.ndarray:
    return np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))


def to_list_array(arrays: Sequence[np.ndarray], dtype: type) -> pa.ListArray:
    offsets = np.cumsum([0, *map(len, arrays)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        offsets, np.concatenate([np.empty(0, dtype), *arrays])
    )


def to_numpy_arrays(column: pa.Array | pa.ChunkedArray) -> list[np.ndarray]:
    """Convert each entry of a list column to a NumPy array. The column must not contain nulls."""
    return [entry.values.to_numpy() for entry in column]


def ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Return the concatenated indices of the ranges defined by ``starts`` and ``lengths``."""
    return np.repeat(starts - (np.cumsum(lengths) - lengths), lengths) + np.arange(
        lengths.sum()
    )
