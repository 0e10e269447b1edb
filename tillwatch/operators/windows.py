"""Skew-aware window functions that never process a hot group in a single task.

Without hot groups, each is a plain Spark window with a single shuffle.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, monotonically_increasing_id, struct

from tillwatch.functions.sql import comma_separated, aliased_columns, parse_expressions
from tillwatch.operators.skew import SLICE, GroupSpec, find_hot_groups
from tillwatch.sources.scratch import materialize

# Maps output column names to the SQL expressions they are computed from.
Measures = Mapping[str, str]

_PRECEDING_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
_UNBOUNDED_FRAME = "ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"


def over(keys: Sequence[str], order: Sequence[str] = (), frame: str = "") -> str:
    """Build a SQL ``OVER`` clause."""
    partition_by = f"PARTITION BY {comma_separated(keys)}" if keys else ""
    order_by = f"ORDER BY {comma_separated(order)}" if order else ""
    return f"OVER ({partition_by} {order_by} {frame})"


def with_running_aggregates(
    df: DataFrame,
    groups: GroupSpec,
    *,
    sums: Measures | None = None,
    maxima: Measures | None = None,
    totals: Measures | None = None,
) -> DataFrame:
    """Add running aggregates within ordered groups.

    ``sums`` (initially 0) and ``maxima`` (initially null) cover the rows before the
    current row; ``totals`` sum the whole group.

    Each slice of a hot group is windowed separately, then combined with the carry-over from
    earlier slices. The carry-over is one pre-aggregated row per slice, so it is safe to broadcast.
    """
    sums, maxima, totals = sums or {}, maxima or {}, totals or {}
    inputs = {**sums, **maxima, **totals}

    def build_window_exprs(
        measures: Measures, keys: Sequence[str], order: Sequence[str]
    ) -> dict[str, str]:
        preceding_window = over(keys, order, _PRECEDING_FRAME)
        full_window = over(keys, order, _UNBOUNDED_FRAME)
        return {
            **{
                name: f"coalesce(sum({measures[name]}) {preceding_window}, 0)"
                for name in sums
            },
            **{name: f"max({measures[name]}) {preceding_window}" for name in maxima},
            **{name: f"sum({measures[name]}) {full_window}" for name in totals},
        }

    if not groups.hot:
        return df.withColumns(
            parse_expressions(**build_window_exprs(inputs, groups.keys, groups.order))
        )

    carry_cols = {name: f"_carried_{name}" for name in inputs}
    slice_aggs = {
        carry_cols[n]: f"{'max' if n in maxima else 'sum'}({inputs[n]})" for n in inputs
    }
    carry_exprs = build_window_exprs(carry_cols, ["_id.key"], ["_id.slice"])
    carry_df = (
        groups.with_slice(df.filter(groups.is_hot))
        .groupBy(*aliased_columns(_id=_slice_id_expr(groups)))
        .agg(*aliased_columns(**slice_aggs))
        .withColumns(
            parse_expressions(
                **{carry_cols[name]: carry_exprs[name] for name in inputs}
            )
        )
    )
    combined_exprs = {
        **{name: f"{name} + coalesce({carry_cols[name]}, 0)" for name in sums},
        **{name: f"greatest({carry_cols[name]}, {name})" for name in maxima},
        **{name: f"coalesce({carry_cols[name]}, {name})" for name in totals},
    }
    return (
        groups.with_slice(df)
        .withColumns(
            parse_expressions(
                **build_window_exprs(inputs, [*groups.keys, SLICE], groups.order)
            )
        )
        .join(broadcast(carry_df), F.expr(f"{_slice_id_expr(groups)} = _id"), "left")
        .withColumns(parse_expressions(**combined_exprs))
        .drop(SLICE, "_id", *carry_cols.values())
    )


def _slice_id_expr(groups: GroupSpec) -> str:
    """Build a slice ID expression from the group key and ``SLICE``; null outside hot groups."""
    key = f"struct({comma_separated(groups.keys)})" if groups.keys else "0"
    return f"if({SLICE} IS NULL, NULL, struct({key} AS key, {SLICE} AS slice))"


def count_earlier_rows(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 0. ``order`` must be unique within each group."""
    return with_running_aggregates(
        df, find_hot_groups(df, keys, order), sums={output_col: "1"}
    )


def with_row_number(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], output_col: str
) -> DataFrame:
    """Number each group's rows from 1, allowing any number of exact duplicates."""
    groups = find_hot_groups(df, keys, order)
    if groups.hot:
        # Duplicates would all land in one slice, so materialize a unique ID as a tiebreaker.
        df = materialize(df.withColumn("_serial", monotonically_increasing_id()))
        groups = find_hot_groups(df, keys, [*order, "_serial"])
    numbered_df = with_running_aggregates(df, groups, sums={output_col: "1"})
    return numbered_df.withColumn(output_col, F.expr(f"{output_col} + 1")).drop(
        "_serial"
    )


def with_group_totals(
    df: DataFrame, keys: Sequence[str], totals: Measures
) -> DataFrame:
    """Add group-level sums to every row.

    Rows in hot groups are not shuffled: their sums, one row per group, are broadcast instead.
    """
    sums = {name: f"sum({expr})" for name, expr in totals.items()}
    window_cols = parse_expressions(
        **{name: f"{total} {over(keys)}" for name, total in sums.items()}
    )
    groups = find_hot_groups(df, keys)
    if not groups.hot:
        return df.withColumns(window_cols)

    hot_df = df.filter(groups.is_hot).withColumn("_key", struct(*keys))
    hot_df = hot_df.join(
        broadcast(hot_df.groupBy("_key").agg(*aliased_columns(**sums))), "_key"
    ).drop("_key")
    return (
        df.filter(f"NOT {groups.is_hot}").withColumns(window_cols).unionByName(hot_df)
    )


def sum_preceding_steps(
    df: DataFrame, key: str, sums: Measures, span: int | None = None
) -> DataFrame:
    """Add per-key sums over the preceding ``span`` steps, or all earlier steps if it is None.

    ``key`` and ``step`` must not be null. Hot keys are pre-aggregated to one row per step before
    the window runs. The result is materialized, so Spark broadcasts it if it is small enough and
    otherwise splits the skewed join.
    """
    start = "UNBOUNDED" if span is None else span
    preceding_window = over(
        [key], ["bigint(step)"], f"RANGE BETWEEN {start} PRECEDING AND 1 PRECEDING"
    )

    def apply_window(input_df: DataFrame, measures: Measures) -> DataFrame:
        window_exprs = {
            name: f"coalesce(sum({measures[name]}) {preceding_window}, 0)"
            for name in measures
        }
        return input_df.withColumns(parse_expressions(**window_exprs))

    groups = find_hot_groups(df, [key])
    if not groups.hot:
        return apply_window(df, sums)

    hot_df = df.filter(groups.is_hot)
    non_hot_df = df.filter(f"NOT {groups.is_hot}")
    step_sums_df = hot_df.groupBy(key, "step").agg(
        *aliased_columns(**{n: f"sum({sums[n]})" for n in sums})
    )
    step_sums_df = materialize(
        apply_window(step_sums_df, {name: name for name in sums})
    )
    return apply_window(non_hot_df, sums).unionByName(
        hot_df.join(step_sums_df, [key, "step"])
    )


def aggregate_preceding_rows(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    window_size: int,
    aggregates: Measures,
) -> DataFrame:
    """Evaluate ``aggregates`` over up to ``window_size`` rows immediately preceding each row.

    ``order`` must be unique within each group. Each slice of a hot group is padded with the
    preceding ``window_size`` rows, which are dropped after the window is evaluated.
    """
    frame = f"ROWS BETWEEN {window_size} PRECEDING AND 1 PRECEDING"

    def apply_window(input_df: DataFrame, *partition_cols: str) -> DataFrame:
        window = over(partition_cols, order, frame)
        return input_df.withColumns(
            parse_expressions(**{n: f"{aggregates[n]} {window}" for n in aggregates})
        )

    groups = find_hot_groups(df, keys, order)
    if not groups.hot:
        return apply_window(df, *keys)

    sliced_df = groups.with_slice(df)
    descending_window = over([*keys, SLICE], [f"{column} DESC" for column in order])
    slice_tails_df = (
        sliced_df.filter(groups.is_hot)
        .withColumn("_from_end", F.expr(f"row_number() {descending_window}"))
        .filter(f"_from_end <= {window_size}")
    )
    overlap_expr = f"""if(
        lag({SLICE}) {over(keys, order)} != {SLICE},
        collect_list(struct({comma_separated(df.columns)})) {over(keys, order, frame)},
        NULL)"""
    overlap_arrays_df = slice_tails_df.select(
        SLICE, *aliased_columns(_rows=overlap_expr)
    )
    overlap_df = overlap_arrays_df.selectExpr(
        SLICE, "inline(_rows)", "true AS _borrowed"
    )
    padded_df = sliced_df.unionByName(overlap_df, allowMissingColumns=True)
    return (
        apply_window(padded_df, *keys, SLICE)
        .filter("_borrowed IS NULL")
        .drop(SLICE, "_borrowed")
    )
