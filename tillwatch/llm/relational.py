"""Relational helpers shared by the corpus operators. All of them execute in the JVM."""

from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, expr, struct
from pyspark.sql.types import StructField

from tillwatch import settings
from tillwatch.functions.sql import all_not_null, aliased_columns
from tillwatch.operators.joins import lookup
from tillwatch.operators.sizing import materialize_compacted, fits_broadcast
from tillwatch.operators.skew import compute_range_bounds
from tillwatch.operators.windows import over

PRECEDING_ROWS_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"

_SLICES_PER_TASK = 4
_UNORDERED_TYPES = ("map<", "variant")


def ascii_lower(text_expr: str) -> str:
    """Return SQL that lowercases A-Z and leaves all other characters unchanged."""
    return f"translate({text_expr}, '{ascii_uppercase}', '{ascii_lowercase}')"


def deduplicate_by_key(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows with a null key and keep the greatest row per key, comparing all columns.

    Maps and variants are not orderable, so they are compared as strings. In the common case of no
    duplicates, only the keys are shuffled.
    """
    df = df.filter(all_not_null(*keys))
    duplicate_keys = (
        df.groupBy(*keys)
        .agg(*aliased_columns(_n_rows="count(*)"))
        .filter("_n_rows > 1")
    )
    if duplicate_keys.count() == 0:
        return df
    sort_key = struct(*map(_to_orderable_column, df.schema)).alias("_rank")
    with_counts = join_lookup(
        df.select(*keys, *aliased_columns(_whole="struct(*)"), sort_key),
        duplicate_keys,
        keys,
    )
    max_row = aliased_columns(_whole="max_by(_whole, _rank)")
    deduplicated = (
        with_counts.filter("_n_rows IS NOT NULL").groupBy(*keys).agg(*max_row)
    )
    return (
        with_counts.filter("_n_rows IS NULL")
        .select("_whole.*")
        .union(deduplicated.select("_whole.*"))
    )


def _to_orderable_column(field: StructField) -> Column:
    column = col(f"`{field.name.replace('`', '``')}`")
    dtype = field.dataType.simpleString()
    return (
        column.cast("string")
        if any(name in dtype for name in _UNORDERED_TYPES)
        else column
    )


def join_lookup(
    df: DataFrame, table: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join to a lookup table that has at most one row per key.

    The table is materialized to measure its size. If small enough, it is broadcast to avoid
    shuffling ``df``; otherwise ``df`` is shuffled, except for rows with hot keys.
    """
    table = materialize_compacted(table)
    if fits_broadcast(table):
        return df.join(broadcast(table), list(keys), how)
    return lookup(df, table, keys, how)


def running_total(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    value_expr: str,
    output_col: str,
) -> DataFrame:
    """Add ``output_col``, the sum of ``value_expr`` over the preceding rows in each row's group.

    Intended for a few large groups with non-null keys. Rows are range-partitioned into even slices
    that are summed in parallel. At most one group carries over into any slice, so at most one
    offset row per slice is broadcast. ``df`` is evaluated several times.
    """
    sort_keys = [*keys, *order]
    bounds = compute_range_bounds(
        df,
        sort_keys,
        _SLICES_PER_TASK * settings.get_shuffle_partitions(df.sparkSession),
    )
    sliced = bounds.with_range(df, "_slice", sort_keys)
    slice_keys = [*keys, "_slice"]
    preceding_slices = over(keys, ["_slice"], PRECEDING_ROWS_FRAME)
    slice_offsets = (
        sliced.groupBy(*slice_keys)
        .agg(*aliased_columns(_weight=f"sum({value_expr})"))
        .select(
            *slice_keys, *aliased_columns(_carried=f"sum(_weight) {preceding_slices}")
        )
        .filter("_carried IS NOT NULL")
    )
    return (
        sliced.withColumn(
            output_col,
            expr(f"sum({value_expr}) {over(slice_keys, order, PRECEDING_ROWS_FRAME)}"),
        )
        .join(broadcast(slice_offsets), slice_keys, "left")
        .withColumn(
            output_col, expr(f"coalesce({output_col}, 0) + coalesce(_carried, 0)")
        )
        .drop("_slice", "_carried")
    )
