"""Count joined pairs by integer difference, without enumerating the pairs for hot keys."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillwatch.functions.sql import aliased_columns
from tillwatch.operators.joins import salted_join
from tillwatch.operators.sizing import materialize_if_large
from tillwatch.operators.skew import find_skewed_keys

BLOCK_WIDTH = 8192

# While the product of the input norms is below this, FFT error is far below 0.5 and rounds away.
_EXACT_IN_DOUBLES = 2.0**44


def count_pairs_by_difference(
    left: DataFrame, right: DataFrame, key: str, left_value: str, right_value: str
) -> DataFrame:
    """Count ``n_pairs`` matching on ``key``, by ``difference`` (right - left) and other columns.

    Identical rows are pre-aggregated before the join. Keys that remain skewed on both sides are
    split into blocks by value range. Cross-correlating two blocks gives their pair counts per
    difference, which is much cheaper than enumerating the pairs.
    """
    labels = [
        c
        for c in (*left.columns, *right.columns)
        if c not in (key, left_value, right_value)
    ]
    aggregated_dfs = [
        _pre_aggregate(left, left_value, "left"),
        _pre_aggregate(right, right_value, "right"),
    ]
    skewed_keys = find_skewed_keys(*aggregated_dfs, [key])

    sparse_dfs = (
        df.where(f"NOT {skewed_keys.is_on_both_sides}") for df in aggregated_dfs
    )
    counts_df = salted_join(*sparse_dfs, [key], skewed_keys).selectExpr(
        *labels,
        "bigint(right_value) - left_value AS difference",
        "left_n * right_n AS n_pairs",
    )
    if skewed_keys.on_both_sides:
        dense_dfs = (df.where(skewed_keys.is_on_both_sides) for df in aggregated_dfs)
        block_pairs_df = salted_join(
            *map(_blocks, dense_dfs, ("left", "right")), [key], skewed_keys
        )
        counts_df = counts_df.union(
            block_pairs_df.mapInPandas(_make_correlation_udf(labels), counts_df.schema)
        )
    return counts_df.groupBy(*labels, "difference").agg(
        *aliased_columns(n_pairs="sum(n_pairs)")
    )


def _pre_aggregate(df: DataFrame, value: str, side: str) -> DataFrame:
    group_cols = df.drop(value).columns
    counts_df = (
        df.groupBy(*group_cols, value)
        .count()
        .toDF(*group_cols, f"{side}_value", f"{side}_n")
    )
    return materialize_if_large(counts_df)


def _blocks(tallies: DataFrame, side: str) -> DataFrame:
    """Return one row per block, with arrays of up to ``BLOCK_WIDTH`` values and their counts."""
    value_col = f"{side}_value"
    count_col = f"{side}_n"
    group_cols = tallies.drop(value_col, count_col).columns
    return (
        tallies.groupBy(
            *group_cols, *aliased_columns(_block=f"floor({value_col} / {BLOCK_WIDTH})")
        )
        .agg(
            *aliased_columns(
                _cells=f"sort_array(collect_list(struct({value_col}, {count_col})))"
            )
        )
        .select(*group_cols, f"_cells.{value_col}", f"_cells.{count_col}")
    )


def _make_correlation_udf(labels: Sequence[str]) -> Callable:
    """Build the ``mapInPandas`` function as a closure, so executors do not need this package."""

    def convolve(a: np.ndarray, b: np.ndarray) -> np.ndarray:
        if np.linalg.norm(a) * np.linalg.norm(b) >= _EXACT_IN_DOUBLES:
            return np.convolve(a.astype(np.int64), b.astype(np.int64))
        fft_size = 1 << (len(a) + len(b) - 1).bit_length()
        spectrum = np.fft.rfft(a, fft_size) * np.fft.rfft(b, fft_size)
        return np.rint(np.fft.irfft(spectrum, fft_size)).astype(np.int64)

    def correlate(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for pair in (row for batch in batches for row in batch.itertuples()):
            max_left = pair.left_value.max()
            min_right = pair.right_value.min()
            n_pairs = convolve(
                np.bincount(max_left - pair.left_value, pair.left_n),
                np.bincount(pair.right_value - min_right, pair.right_n),
            )
            nonzero = np.flatnonzero(n_pairs)
            counts = {
                "difference": nonzero + min_right - max_left,
                "n_pairs": n_pairs[nonzero],
            }
            yield pd.DataFrame(
                {**{name: getattr(pair, name) for name in labels}, **counts}
            )

    return correlate
