"""Skew-aware equi-joins that distribute hot keys across tasks.

Adaptive query execution (AQE) splits a skewed join only when both inputs come directly from a
shuffle, and it considers only input size. These joins also handle aggregated inputs and
many-to-many fan-out.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillwatch import settings
from tillwatch.operators.sizing import fits_broadcast, is_small
from tillwatch.operators.skew import (
    GroupSpec,
    SkewedKeys,
    find_hot_groups,
    find_skewed_keys,
)
from tillwatch.sources.scratch import materialize


def lookup(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    groups: GroupSpec | None = None,
) -> DataFrame:
    """Join (``left`` or ``inner``) to a lookup table with unique join keys.

    The table's entries for hot keys, one row each, are broadcast, so rows with a hot key are
    never shuffled. Pass ``groups`` if the hot keys of ``rows`` are already known.
    """
    keys = list(keys)
    groups = groups or find_hot_groups(rows, keys)
    if not groups.hot:
        return rows.join(table, keys, how)
    hot_lookup_df = broadcast(materialize(table.filter(groups.is_hot)))
    hot_joined_df = rows.filter(groups.is_hot).join(hot_lookup_df, keys, how)
    return (
        rows.filter(f"NOT {groups.is_hot}")
        .join(table, keys, how)
        .unionByName(hot_joined_df)
    )


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    skewed_keys: SkewedKeys | None = None,
) -> DataFrame:
    """Perform a many-to-many inner join, salting skewed keys.

    On each side, a skewed key's rows are distributed over a number of salts based on their row
    count. The other side's rows for that key are replicated to every salt.
    """
    skewed_keys = skewed_keys or find_skewed_keys(left, right, keys)
    # Unlike a random salt, this is stable on retry. It still spreads duplicates by partition ID.
    hash_expr = "xxhash64(spark_partition_id(), *)"
    sides, salted_keys = [left, right], list(keys)
    for side in skewed_keys.salted_sides:
        salt_col = f"_salt_{side}"
        n_salts = skewed_keys.n_salts(side)
        other_side = 1 - side
        sides[side] = sides[side].withColumn(
            salt_col, expr(f"pmod({hash_expr}, {n_salts})")
        )
        all_salts = expr(f"explode(sequence(0L, {n_salts} - 1))")
        sides[other_side] = sides[other_side].withColumn(salt_col, all_salts)
        salted_keys.append(salt_col)
    if skewed_keys.on_both_sides:
        # Repartition explicitly, or AQE would coalesce these partitions because the input is small.
        n_partitions = settings.get_shuffle_partitions(left.sparkSession)
        sides = [df.repartition(n_partitions, *salted_keys) for df in sides]
    return sides[0].join(sides[1], salted_keys).drop(*salted_keys[len(keys) :])


def interval_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    start: str,
    end: str,
    max_gap: int,
) -> DataFrame:
    """Apply ``salted_join`` where the right ``end`` is 0 to ``max_gap`` after the left ``start``.

    Times are integers. A time bucket is added to the join key, so each left row is compared only
    with the one or two buckets its interval overlaps, regardless of how much history the key has.
    """
    upper_bound = f"(bigint({start}) + {max_gap})"
    first_bucket, last_bucket, right_bucket = (
        f"floor({time} / {max_gap + 1})" for time in (start, upper_bound, end)
    )
    bucketed_df = left.withColumn(
        "_period", expr(f"explode(sequence({first_bucket}, {last_bucket}))")
    )
    joined_df = salted_join(
        bucketed_df, right.withColumn("_period", expr(right_bucket)), [*keys, "_period"]
    )
    return joined_df.filter(f"{end} BETWEEN {start} AND {upper_bound}").drop("_period")


def drop_existing_keys(batch: DataFrame, table: DataFrame, key: str) -> DataFrame:
    """Anti-join ``batch``, whose keys must be unique, against a large ``table``.

    If the batch's keys can be broadcast, the table is scanned without shuffling all its keys.
    """
    existing_keys = table.select(key)
    batch_keys = batch.select(key)
    if not is_small(existing_keys) and fits_broadcast(batch_keys):
        existing_keys = existing_keys.join(broadcast(batch_keys), key, "left_semi")
    return batch.join(existing_keys.distinct(), key, "left_anti")
