"""Partition a table into shards of equal byte size, each a bounding box in its metadata space.

The shards are the leaves of a k-d tree. The tree is built one level at a time from the metadata
alone, so texts are shuffled only when the shards are written. This module uses only the
DataFrame API.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from tillwatch import settings
from tillwatch.functions.sql import (
    comma_separated,
    literal,
    aliased_columns,
    parse_expressions,
)
from tillwatch.llm.relational import join_lookup, deduplicate_by_key, running_total
from tillwatch.operators.sizing import materialize_compacted
from tillwatch.sources.scratch import materialize


def assign_shards(
    df: DataFrame,
    key: str,
    size: str,
    dimensions: Sequence[str],
    *,
    target_bytes: int | None = None,
    n_shards: int | None = None,
) -> DataFrame:
    """Assign each ``key`` a zero-based ``shard`` and ``slot``. Slots are consecutive in key order.

    ``size`` is a SQL expression for a row's bytes and ``dimensions`` are numeric SQL expressions.
    Pass either ``target_bytes`` per shard or ``n_shards``, which divides the total size evenly.
    A node that spans several shards is split along its widest dimension, normalized by the whole
    table's range. The split point is the byte-weighted median, shifted by half a shard when the
    node's shard count is odd.

    Rows that are equal in all dimensions stay together, unless their combined size exceeds that of
    the largest row. No shard therefore deviates from the mean size by more than that row's size;
    with fewer rows than shards, some stay empty. Null and non-finite values sort first and do not
    affect widths. Null and non-positive sizes count as one byte, and keys are deduplicated by
    ``deduplicate_by_key``.
    """
    if (target_bytes is None) == (n_shards is None) or (
        target_bytes or n_shards or 0
    ) < 1:
        raise ValueError("give a positive value for either target_bytes or n_shards")
    if not dimensions:
        raise ValueError("a k-d tree needs at least one dimension")
    axes = {
        f"axis{i}": _finite_coordinate_expr(dimension)
        for i, dimension in enumerate(dimensions)
    }
    metadata = df.select(
        *aliased_columns(id=key, bytes=f"greatest(bigint({size}), 1)", **axes)
    )
    metadata = deduplicate_by_key(materialize(metadata), "id")

    stats = metadata.agg(
        *aliased_columns(
            total="sum(bytes)", largest="max(bytes)", **_axis_width_exprs(axes)
        )
    ).first()
    total_bytes = stats.total or 0
    n_shards = n_shards or max(-(-total_bytes // target_bytes), 1)

    metadata = _with_point_key(metadata, list(axes), stats.largest or 0)
    points = metadata.groupBy("point").agg(*aliased_columns(bytes="sum(bytes)"))
    nodes = materialize_compacted(
        points.withColumns(parse_expressions(shard="0", n_shards=str(n_shards)))
    )
    for _ in range((n_shards - 1).bit_length()):
        nodes = materialize_compacted(
            _split_nodes(
                nodes,
                {axis: stats[axis] or 1.0 for axis in axes},
                total_bytes / n_shards,
            )
        )

    assignments = materialize_compacted(
        metadata.join(nodes, "point").select("id", "shard")
    )
    with_slots = running_total(assignments, ["shard"], ["id"], "1", "slot")
    return with_slots.select(col("id").alias(key), "shard", "slot")


def write_shards(
    df: DataFrame, key: str, assignments: DataFrame, location: str
) -> None:
    """Write ``df`` to a new location, as one Parquet file per ``shard=N`` partition in slot order.

    ``assignments`` is the result of ``assign_shards``, and keys are deduplicated in the same way.
    An existing ``shard`` column in ``df`` is replaced.
    """
    keyed_rows = deduplicate_by_key(df.drop("shard"), key).select(
        key, *aliased_columns(_row="struct(*)")
    )
    (
        join_lookup(keyed_rows, assignments.select(key, "shard"), [key], "inner")
        .select("_row.*", "shard")
        .repartitionById(settings.get_shuffle_partitions(df.sparkSession), "shard")
        .sortWithinPartitions("shard", key)
        .write.parquet(location, partitionBy="shard")
    )


def _finite_coordinate_expr(dimension: str) -> str:
    # Halving keeps the difference of any two values finite; adding 0 turns -0.0 into 0.0.
    return f"if(abs(double({dimension})) < double('inf'), double({dimension}) / 2 + 0D, NULL)"


def _axis_width_exprs(axes: Sequence[str], prefix: str = "") -> dict[str, str]:
    return {
        axis: f"coalesce(max({prefix}{axis}) - min({prefix}{axis}), 0)" for axis in axes
    }


def _with_point_key(
    metadata: DataFrame, axes: Sequence[str], max_bytes: int
) -> DataFrame:
    """Add a ``point`` key from the coordinates, using row IDs to split groups over ``max_bytes``."""
    metadata = metadata.withColumn("place", struct(*axes))
    coordinate_groups = metadata.groupBy("place").agg(
        *aliased_columns(crowded=f"sum(bytes) > {max_bytes}")
    )
    point_expr = f"struct({comma_separated(axes)}, if(crowded, id, NULL) AS id)"
    flagged = join_lookup(metadata, coordinate_groups.filter("crowded"), ["place"])
    return flagged.select("id", "bytes", *aliased_columns(point=point_expr))


def _split_nodes(
    nodes: DataFrame, ranges: Mapping[str, float], shard_bytes: float
) -> DataFrame:
    """Assign each point to a child node. A node is defined by its first ``shard`` and ``n_shards``.

    Byte offsets are measured from the start of the whole tree, so rounding errors do not
    accumulate across splits.
    """
    widths = _axis_width_exprs(list(ranges), "point.")
    relative_widths = f"array({comma_separated(f'{widths[axis]} / {literal(ranges[axis])}' for axis in ranges)})"
    widest_axis = aliased_columns(
        widest=f"int(array_position({relative_widths}, array_max({relative_widths})))"
    )
    coordinate_expr = f"element_at(array({comma_separated(f'point.{axis}' for axis in ranges)}), widest)"
    with_split_axis = join_lookup(
        nodes, nodes.groupBy("shard").agg(*widest_axis), ["shard"]
    )
    with_split_axis = with_split_axis.withColumn("value", expr(coordinate_expr))

    n_left = "int(n_shards DIV 2)"
    split_offset = f"(shard + {n_left}) * {literal(shard_bytes)}"
    in_left_child = f"n_shards > 1 AND bytes_before + bytes / 2 < {split_offset}"
    return running_total(
        with_split_axis, [], ["shard", "value", "point"], "bytes", "bytes_before"
    ).select(
        "point",
        "bytes",
        *aliased_columns(
            shard=f"if({in_left_child}, shard, shard + {n_left})",
            n_shards=f"if({in_left_child}, {n_left}, n_shards - {n_left})",
        ),
    )
