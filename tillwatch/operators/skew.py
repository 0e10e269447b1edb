"""Finding hot groups and cutting them into ordered slices.

A group is hot when it alone would fill about half a task or more. A small sample shows which
groups are hot and where to cut them. The sample only decides how work is spread: every operator
built on it returns the same rows whatever the sample holds.
"""

import json
from collections import Counter, defaultdict
from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, from_json, lit, to_json

from tillwatch import settings
from tillwatch.functions.clock import JSON_TIME_OPTIONS
from tillwatch.functions.sql import (
    as_flag,
    comma_separated,
    literal,
    aliased_columns,
    parse_expressions,
)
from tillwatch.operators.reshape import union_by_name, with_columns_no_inline
from tillwatch.operators.sizing import is_small

SLICE = "_slice"

SLICES_PER_TASK = 16
MAX_SLICES = 32_768
SAMPLES_PER_SLICE = 8
MAX_SALTED_KEYS = 4096


@dataclass(frozen=True)
class RangeBounds:
    """Ascending points, as JSON, that divide the values of some columns into ranges."""

    points: Sequence[str]
    point_type: str

    def with_range(
        self, rows: DataFrame, name: str, values: Sequence[str], where: str = "true"
    ) -> DataFrame:
        """Add how many points lie at or below a row's ``values``; null unless ``where`` holds.

        This is a binary search with one column per halving, so it compiles into the scan's stage.
        """
        depth = len(self.points).bit_length()
        point = f"cast({_sort_key_expr(values)} AS {self.point_type})"
        search = parse_expressions(
            _point=f"if({where}, {point}, NULL)", _node0="if(_point IS NULL, NULL, 0)"
        )
        for level in range(depth):
            stride = 1 << (depth - level - 1)
            pivots = lit(f"[{comma_separated(self.points[stride - 1 :: 2 * stride])}]")
            search[f"_pivots{level}"] = from_json(
                pivots, f"array<{self.point_type}>", JSON_TIME_OPTIONS
            )
            goes_right = as_flag(f"get(_pivots{level}, _node{level}) <= _point")
            search[f"_node{level + 1}"] = expr(f"2 * _node{level} + {goes_right}")
        found = with_columns_no_inline(
            rows.withColumns(search), **{name: f"_node{depth}"}
        )
        return found.drop(*search)


@dataclass(frozen=True)
class GroupSpec:
    """How rows are grouped and ordered, and which groups are too big for one task.

    ``Groups(keys, order)`` states that every group is known to be small; ``find_hot_groups``
    looks at the data. ``hot`` gives the number of cuts in each hot group, by the hash of its key.
    """

    keys: Sequence[str]
    order: Sequence[str] = ()
    hot: Mapping[int, int] = field(default_factory=dict)
    cuts: RangeBounds | None = None

    @property
    def is_hot(self) -> str:
        """The condition that a row is in a hot group."""
        return _key_in_hashes_expr(self.keys, self.hot)

    def with_slice(self, rows: DataFrame) -> DataFrame:
        """Add ``SLICE``, which rises with the order in hot groups and is null in the others.

        Rows that tie in the order share a slice.
        """
        return self.cuts.with_range(
            rows, SLICE, [_key_hash_expr(self.keys), *self.order], self.is_hot
        )


@dataclass(frozen=True)
class SkewedKeys:
    """The keys of a join that have more rows on a side than one task should pair up.

    ``salts`` says, by the hash of a key, into how many parts its left and its right rows go.
    """

    keys: Sequence[str]
    salts: Mapping[int, tuple[int, int]] = field(default_factory=dict)

    @property
    def salted_sides(self) -> list[int]:
        return [
            side
            for side in (0, 1)
            if any(salts[side] > 1 for salts in self.salts.values())
        ]

    @property
    def on_both_sides(self) -> list[int]:
        return [key_hash for key_hash, salts in self.salts.items() if min(salts) > 1]

    @property
    def is_on_both_sides(self) -> str:
        return _key_in_hashes_expr(self.keys, self.on_both_sides)

    def n_salts(self, side: int) -> str:
        """The number of parts for a row's key on one of the ``salted_sides``."""
        by_number = defaultdict(list)
        for key_hash, salts in self.salts.items():
            by_number[salts[side]].append(key_hash)
        cases = (
            f"WHEN {_key_in_hashes_expr(self.keys, by_number[n])} THEN {n}"
            for n in by_number
            if n > 1
        )
        return f"CASE {' '.join(cases)} ELSE 1 END"


def find_hot_groups(
    rows: DataFrame, keys: Sequence[str], order: Sequence[str] = ()
) -> GroupSpec:
    """Sample ``rows`` for hot groups. All of them together get at most ``MAX_SLICES`` cuts.

    Unless ``rows`` are small this runs a job, so materialize them first if they are costly.
    """
    if is_small(rows):
        return GroupSpec(keys, order)
    tasks = settings.get_shuffle_partitions(rows.sparkSession)
    slices = min(SLICES_PER_TASK * tasks, MAX_SLICES)
    slice_rows = settings.get_min_slice_rows(rows.sparkSession)
    per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    values = [_key_hash_expr(keys), *order]
    sample = _sample_sorted_points(
        rows, values, per_slice / slice_rows, per_slice * slices
    )

    cuts = [
        (json.loads(point)["c0"], point)
        for point in sample.points[per_slice::per_slice]
    ]
    half_a_task = max(2, slices // tasks // 2)
    hot = {
        key: n for key, n in Counter(key for key, _ in cuts).items() if n >= half_a_task
    }
    points = [point for key, point in cuts if key in hot]
    return GroupSpec(keys, order, hot, RangeBounds(points, sample.point_type))


def find_skewed_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> SkewedKeys:
    """Sample both sides of a join for the keys that make the most pairs.

    Pairs grow with the product of a key's rows on the two sides, so small inputs are sampled too.
    Keys beyond the ``MAX_SALTED_KEYS`` heaviest each make a sliver of the pairs and stay whole.
    """
    most = min(
        SLICES_PER_TASK * settings.get_shuffle_partitions(left.sparkSession), MAX_SLICES
    )
    slice_rows = settings.get_min_slice_rows(left.sparkSession)
    per_slice = min(SAMPLES_PER_SLICE, slice_rows)
    drawn = union_by_name(
        rows.sample(per_slice / slice_rows, seed=0).select(
            *aliased_columns(key=_key_hash_expr(keys), side=side)
        )
        for side, rows in (("0", left), ("1", right))
    )
    slices = {
        f"n{i}": f"greatest(count_if(side = {i}) DIV {per_slice}, 1)" for i in (0, 1)
    }
    sized = drawn.groupBy("key").agg(*aliased_columns(**slices)).filter("n0 * n1 > 1")
    heaviest = sized.orderBy(expr("-n0 * n1")).limit(MAX_SALTED_KEYS).collect()

    def salts(n_slices: int) -> int:
        # Powers of two, so that a few conditions tell all keys' numbers apart.
        return 1 << (min(n_slices, most).bit_length() - 1)

    return SkewedKeys(keys, {key: (salts(n0), salts(n1)) for key, n0, n1 in heaviest})


def compute_range_bounds(
    rows: DataFrame, order: Sequence[str], ranges: int
) -> RangeBounds:
    """Cuts that divide the rows into at most ``ranges`` ranges of similar size."""
    if ranges <= 1:
        return RangeBounds([], _sort_key_type(rows, order))
    ranges = min(ranges, MAX_SLICES)
    size = SAMPLES_PER_SLICE * max(ranges, 1024)
    sample = _sample_sorted_points(rows, order, size / max(rows.count(), size), size)
    places = {len(sample.points) * i // ranges for i in range(ranges)} - {0}
    return RangeBounds(
        [sample.points[place] for place in sorted(places)], sample.point_type
    )


def _sample_sorted_points(
    rows: DataFrame, values: Sequence[str], fraction: float, size: int
) -> RangeBounds:
    """A uniform sample of at most ``size`` points: drawn rows compete for that many seats."""
    drawn = rows.sample(fraction, seed=0).select(
        *aliased_columns(point=_sort_key_expr(values), ticket="rand(1)")
    )
    seats = drawn.groupBy(*aliased_columns(seat=f"floor(ticket * {size})"))
    sample = (
        seats.agg(*aliased_columns(point="min_by(point, ticket)"))
        .orderBy("point")
        .limit(size)
    )
    points = sample.select(to_json("point", JSON_TIME_OPTIONS)).collect()
    return RangeBounds([point for (point,) in points], _sort_key_type(rows, values))


def _sort_key_expr(values: Sequence[str]) -> str:
    return f"struct({comma_separated(f'{value} AS c{i}' for i, value in enumerate(values))})"


def _sort_key_type(rows: DataFrame, values: Sequence[str]) -> str:
    return rows.selectExpr(_sort_key_expr(values)).schema[0].dataType.simpleString()


def _key_in_hashes_expr(keys: Sequence[str], hashes: Collection[int]) -> str:
    return (
        f"({_key_hash_expr(keys)} IN ({comma_separated(map(literal, hashes))}))"
        if hashes
        else "false"
    )


def _key_hash_expr(keys: Sequence[str]) -> str:
    # A collision only makes a small group be treated as hot, which is harmless.
    return f"xxhash64({comma_separated(keys)})" if keys else "0"
