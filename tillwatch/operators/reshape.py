"""Helpers to deduplicate, union, concatenate, unpivot and explode DataFrames."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwatch.functions.sql import comma_separated, literal, aliased_columns


def first_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Return the first row per key by ``order``, with any ``extra_aggs`` over the key's rows.

    The remaining columns break ties, so the result is deterministic across task retries. Partial
    aggregation reduces hot keys before the shuffle.
    """
    return _select_row_per_key("min", rows, keys, order, extra_aggs)


def last_per_key(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str]
) -> DataFrame:
    """Return the last row per key by ``order``; see ``first_per_key``."""
    return _select_row_per_key("max", rows, keys, order, {})


def _select_row_per_key(
    agg_func: str,
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    extra_aggs: dict[str, str],
) -> DataFrame:
    sort_cols = [
        *order,
        *(name for name in rows.columns if name not in (*keys, *order)),
    ]
    deduped_df = rows.groupBy(*keys).agg(
        *aliased_columns(
            _row=f"{agg_func}(struct({comma_separated(sort_cols)}))", **extra_aggs
        )
    )
    return deduped_df.selectExpr(
        *(n if n in keys else f"_row.{n}" for n in rows.columns), *extra_aggs
    )


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def concat_columns(*dfs: DataFrame) -> DataFrame:
    """Combine the columns of several DataFrames, each with at most one row, into a single row."""
    union_df = union_by_name(dfs)
    return union_df.agg(
        *aliased_columns(**{name: f"max({name})" for name in union_df.columns})
    )


def melt(
    rows: DataFrame, id_cols: Sequence[str], value_cols: Sequence[str], var_name: str
) -> DataFrame:
    """Unpivot ``value_cols`` into a name column ``var_name`` and a ``value``, dropping nulls."""
    cases = {column: {"value": f"double({column})"} for column in value_cols}
    return rows.select(*id_cols, explode_cases(var_name, cases)).filter(
        "value IS NOT NULL"
    )


def explode_cases(key_col: str, cases: Mapping[object, Mapping[str, str]]) -> Column:
    """Build an expression that emits a row per case, with its key in ``key_col`` and its columns."""
    row_exprs = (
        comma_separated(
            f"{expr} AS {column}"
            for column, expr in {key_col: literal(key), **case}.items()
        )
        for key, case in cases.items()
    )
    return F.expr(
        f"inline(array({comma_separated(f'struct({row})' for row in row_exprs)}))"
    )


def with_columns_no_inline(rows: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns via a generator, so Catalyst cannot inline them into later filters."""
    struct_fields = comma_separated(
        f"{expr} AS {name}" for name, expr in columns.items()
    )
    return rows.selectExpr("*", f"inline(array(struct({struct_fields})))")


def build_cartesian_product(spark: SparkSession, **dimensions: Iterable) -> DataFrame:
    """Return every combination of dimension values, so reports can include groups with no data."""
    df = spark.range(1, numPartitions=1).drop("id")
    for name, values in dimensions.items():
        df = df.selectExpr("*", f"explode({literal(values)}) AS {name}")
    return df
