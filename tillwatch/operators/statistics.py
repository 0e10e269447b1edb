"""Exact quantiles, descriptive statistics and histograms for groups of any size.

Spark's exact ``percentile`` keeps all distinct values of a group in one task's memory, so it is
only used for small inputs. Large inputs are never sorted or shuffled. The first scan aggregates
each group into *buckets*: ``n`` consecutive values in sort order, from ``low`` to ``high``, with
their ``mean`` and sum of squared deviations (``squares``). Later scans split only the buckets that
contain a target rank, until each holds one distinct value. Billions of rows take three scans.
"""

from collections.abc import Callable, Iterable, Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillwatch import settings
from tillwatch.functions.sql import literal, aliased_columns, parse_expressions
from tillwatch.operators.reshape import union_by_name
from tillwatch.operators.sizing import is_small
from tillwatch.operators.skew import GroupSpec
from tillwatch.operators.windows import with_running_aggregates
from tillwatch.sources.scratch import materialize

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}

# The first scan uses log-scale buckets 1.6 percent wide: a few thousand cover any monetary amount.
_LOG_BUCKET_EXPR = "bigint(signum(value) * ceil(log1p(abs(value)) * 64))"
_MAX_BROADCAST_BUCKETS = 100_000
# Each period has its own buckets, and ranking too many of them costs more than another pass.
_MAX_SPLITS_PER_PERIOD = 1000

_BUCKET_AGGS = {"n": "count(*)", "low": "min(value)", "high": "max(value)"}
_MOMENT_AGGS = {"mean": "avg(value)", "squares": "var_pop(value) * count(*)"}


def quantiles(
    df: DataFrame, keys: Sequence[str], value_expr: str, levels: Mapping[str, float]
) -> DataFrame:
    """Compute ``n_values`` and the linearly interpolated quantiles at ``levels`` per group."""
    return describe(df, keys, value_expr, levels).select(*keys, "n_values", *levels)


def expanding_quantiles(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    levels: Mapping[str, float],
    periods: Sequence[int],
) -> DataFrame:
    """Compute ``quantiles`` over the rows up to and including each of one or more ``periods``.

    Rows with a null ``period`` are ignored. A large ``df`` is scanned twice for all periods
    together: once to build log-scale buckets, and once to count values in those with a target rank.
    """
    values_df = df.selectExpr("period", *keys, f"double({value_expr}) AS value")
    values_df = values_df.filter(f"value IS NOT NULL AND period <= {max(periods)}")
    group_keys = ["period", *keys]
    if is_small(values_df.drop("period")):
        period_dfs = (
            quantiles(values_df.filter(f"period <= {p}"), keys, "value", levels)
            for p in periods
        )
        return union_by_name(
            period_df.selectExpr(f"{p} AS period", "*")
            for p, period_df in zip(periods, period_dfs)
        )

    num_splits = min(_choose_num_splits(values_df), _MAX_SPLITS_PER_PERIOD)
    values_df = values_df.withColumnRenamed("period", "since").withColumns(
        parse_expressions(band=_LOG_BUCKET_EXPR, copies="1")
    )
    log_buckets_df = (
        _aggregate_buckets(values_df, ["since", *keys, "band"])
        .selectExpr("*", f"explode({literal(periods)}) AS period")
        .filter("since <= period")
        .groupBy(*group_keys, "band")
        .agg(*aliased_columns(n="sum(n)", low="min(low)", high="max(high)"))
    )

    def split_unresolved(buckets_df: DataFrame) -> DataFrame:
        # Resolved buckets are never split again, so values outside these buckets can be dropped.
        nonlocal values_df
        candidates_df = _join_values_to_buckets(
            buckets_df, values_df, [*keys, "band"], "semi"
        )
        value_counts_df = candidates_df.groupBy("since", *keys, "band", "value").agg(
            *aliased_columns(copies="sum(copies)")
        )
        values_df = materialize(value_counts_df)
        joined_df = _join_values_to_buckets(
            buckets_df, values_df, [*keys, "band"]
        ).filter("since <= period")
        return _split_buckets(
            joined_df, [*keys, "band"], num_splits, "period", n="sum(copies)"
        )

    buckets_df = _refine_quantile_buckets(
        log_buckets_df, group_keys, levels.values(), split_unresolved, num_splits
    )
    aggs = {name: _quantile_expr(level) for name, level in levels.items()}
    return buckets_df.groupBy(*group_keys).agg(
        *aliased_columns(n_values="sum(n)", **aggs)
    )


def describe(
    df: DataFrame,
    keys: Sequence[str],
    value_expr: str,
    levels: Mapping[str, float] = QUARTILES,
) -> DataFrame:
    """Compute count, mean, sample standard deviation, min, exact quantiles and max per group.

    Null values are ignored. Without keys the result is always one row. A large ``df`` is scanned
    several times, so materialize expensive inputs first.
    """
    values_df = df.selectExpr(*keys, f"double({value_expr}) AS value").filter(
        "value IS NOT NULL"
    )
    if is_small(values_df):
        aggs = aliased_columns(n_values="count(*)", **describe_exprs("value", levels))
        return values_df.groupBy(*keys).agg(*aggs)

    num_splits = _choose_num_splits(values_df)
    values_df = values_df.withColumns(parse_expressions(band=_LOG_BUCKET_EXPR))
    log_buckets_df = _aggregate_buckets(values_df, [*keys, "band"], **_MOMENT_AGGS)

    def split_unresolved(buckets_df: DataFrame) -> DataFrame:
        return _split_buckets(
            _join_values_to_buckets(buckets_df, values_df, [*keys, "band"]),
            [*keys, "band"],
            num_splits,
            **_MOMENT_AGGS,
        )

    buckets_df = _refine_quantile_buckets(
        log_buckets_df,
        keys,
        levels.values(),
        split_unresolved,
        num_splits,
        sum="n * mean",
    )
    is_constant = "min(low) = max(high)"
    sum_of_squares = (
        f"if({is_constant}, 0, sum(squares + n * pow(mean - sum / total, 2)))"
    )
    aggs = aliased_columns(
        n_values="coalesce(sum(n), 0)",
        mean_value=f"if({is_constant}, min(low), max(sum) / sum(n))",
        std_value=f"sqrt(try_divide({sum_of_squares}, sum(n) - 1))",
        min_value="min(low)",
        **{name: _quantile_expr(level) for name, level in levels.items()},
        max_value="max(high)",
    )
    return buckets_df.groupBy(*keys).agg(*aggs)


def describe_exprs(
    value_expr: str, levels: Mapping[str, float] = QUARTILES
) -> dict[str, str]:
    """Return the ``describe`` statistics as SQL aggregates, for low-cardinality groups."""
    percentile_expr = f"percentile({value_expr}, {literal(levels.values())})"
    return {
        "mean_value": f"avg({value_expr})",
        "std_value": f"stddev_samp({value_expr})",
        "min_value": f"double(min({value_expr}))",
        **{name: f"{percentile_expr}[{i}]" for i, name in enumerate(levels)},
        "max_value": f"double(max({value_expr}))",
    }


def _choose_num_splits(values_df: DataFrame) -> int:
    """Return the number of sub-buckets that one scan may split a bucket into."""
    return 20 * settings.get_min_slice_rows(values_df.sparkSession)


def _refine_quantile_buckets(
    log_buckets_df: DataFrame,
    keys: Sequence[str],
    levels: Iterable[float],
    split_fn: Callable[[DataFrame], DataFrame],
    num_splits: int,
    **totals: str,
) -> DataFrame:
    """Split buckets at quantile ranks down to one distinct value; return all buckets, ranked."""
    contains_target_rank = " OR ".join(
        f"(ceil({position}) >= below AND floor({position}) < below + n)"
        for position in map(_quantile_position_expr, levels)
    )
    unresolved_flag = parse_expressions(
        is_open=f"low < high AND ({contains_target_rank})"
    )

    buckets_df = _rank_buckets(log_buckets_df, keys, totals)
    while True:
        buckets_df = materialize(buckets_df.withColumns(unresolved_flag))
        unresolved_df = buckets_df.filter("is_open")
        num_unresolved, max_bucket_size = unresolved_df.selectExpr(
            "count(*)", "max(n)"
        ).first()
        if num_unresolved == 0:
            return buckets_df
        if num_unresolved <= _MAX_BROADCAST_BUCKETS:
            unresolved_df = broadcast(unresolved_df)
        refined_df = split_fn(unresolved_df)
        resolved_df = buckets_df.filter("NOT is_open").select(*refined_df.columns)
        buckets_df = _rank_buckets(resolved_df.union(refined_df), keys, totals)
        if max_bucket_size <= num_splits:
            return buckets_df


def _join_values_to_buckets(
    buckets_df: DataFrame, values_df: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join each value (aliased ``item``) to the bucket that contains it (aliased ``run``)."""
    key_condition = " AND ".join(f"item.{key} <=> run.{key}" for key in keys)
    return values_df.alias("item").join(
        buckets_df.alias("run"),
        expr(f"{key_condition} AND value BETWEEN low AND high"),
        how,
    )


def _split_buckets(
    joined_df: DataFrame,
    keys: Sequence[str],
    num_splits: int,
    *bucket_keys: str,
    **aggs: str,
) -> DataFrame:
    """Split small buckets by distinct value and large ones into ``num_splits`` equal-width bins."""
    binned_df = joined_df.selectExpr(
        "item.*",
        *bucket_keys,
        "low AS parent",
        f"if(n <= {num_splits}, value, floor((value - low) / (high - low) * {num_splits})) AS part",
    )
    refined_df = _aggregate_buckets(
        binned_df, [*bucket_keys, *keys, "parent", "part"], **aggs
    )
    return refined_df.drop("parent", "part")


def _aggregate_buckets(
    values_df: DataFrame, keys: Sequence[str], **aggs: str
) -> DataFrame:
    return values_df.groupBy(*keys).agg(*aliased_columns(**_BUCKET_AGGS | aggs))


def _rank_buckets(
    buckets_df: DataFrame, keys: Sequence[str], extra_totals: Mapping[str, str]
) -> DataFrame:
    """Add the value count ``below`` each bucket, its group's ``total`` and any ``extra_totals``."""
    totals = {"total": "n", **extra_totals}
    return with_running_aggregates(
        buckets_df, GroupSpec(keys, ["low"]), sums={"below": "n"}, totals=totals
    )


def _quantile_position_expr(level: float) -> str:
    """Return a SQL expression for a quantile's zero-based position in the group's sorted values."""
    return f"((total - 1) * {literal(level)})"


def _quantile_expr(level: float) -> str:
    position = _quantile_position_expr(level)
    lower = f"max(if(below <= floor({position}), low, NULL))"
    upper = f"max(if(below <= ceil({position}), low, NULL))"
    return f"{lower} + max({position} - floor({position})) * ({upper} - {lower})"


def bin_counts(
    df: DataFrame, keys: Sequence[str], position: str, bins: int, weight: str = "1"
) -> DataFrame:
    """Compute each group's weighted histogram: ``counts`` for ``bins`` bins, and their ``total``.

    A row falls into bin ``floor(position)``; the last bin includes its upper edge.
    """
    bin_no = aliased_columns(bin_no=f"int(least(floor({position}), {bins - 1}))")
    counts_expr = f"transform(sequence(0, {bins - 1}), i -> coalesce(try_element_at(filled, i), 0))"
    return (
        df.groupBy(*keys, *bin_no)
        .agg(*aliased_columns(n=f"sum({weight})"))
        .groupBy(*keys)
        .agg(
            *aliased_columns(
                filled="map_from_entries(collect_list(struct(bin_no, n)))",
                total="sum(n)",
            )
        )
        .select(*keys, *aliased_columns(counts=counts_expr), "total")
    )
