"""Tests for window operators against a Python reference, with and without hot-key splitting."""

import random

import pytest

from tests.helpers import (
    LARGE_INPUT_CONFIG,
    assert_same_rows,
    create_df,
    largest_task_share,
    values,
)
from tillwatch.operators import windows
from tillwatch.operators.skew import compute_range_bounds, find_hot_groups

SCHEMA = "row_id long, account string, step int, amount long"


def _generate_rows():
    rng = random.Random(1)
    accounts = ["hot"] * 12 + [None] * 6 + ["", "Hot", "hot ", *"abcdefghijklmno"]
    return [
        (
            row_id,
            rng.choice(accounts),
            rng.randrange(-5, 60),
            rng.choice([None, *range(9)]),
        )
        for row_id in range(900)
    ]


ROWS = _generate_rows()


@pytest.fixture
def rows(spark):
    return create_df(spark, SCHEMA, ROWS)


def get_partition_rows(row):
    return sorted(
        (other for other in ROWS if other[1] == row[1]), key=lambda r: (r[2], r[0])
    )


def get_preceding_rows(row):
    partition_rows = get_partition_rows(row)
    return partition_rows[: partition_rows.index(row)]


def non_null_amounts(records):
    return [amount for *_, amount in records if amount is not None]


def test_running_sums_maxima_and_totals(rows, either_way):
    result_df = windows.with_running_aggregates(
        rows,
        find_hot_groups(rows, ["account"], ["step", "row_id"]),
        sums={"so_far": "amount"},
        maxima={"last_step": "step"},
        totals={"size": "1"},
    )
    expected = [
        (
            row[0],
            sum(non_null_amounts(get_preceding_rows(row))),
            max((other[2] for other in get_preceding_rows(row)), default=None),
            len(get_partition_rows(row)),
        )
        for row in ROWS
    ]
    assert_same_rows(
        values(result_df, "row_id", "so_far", "last_step", "size"), expected
    )


def test_duplicate_rows_get_distinct_row_numbers(spark, either_way):
    duplicates_df = create_df(
        spark, "account string, step int", [("hot", 1)] * 300 + [("hot", 0), ("a", 1)]
    )
    numbered_df = windows.with_row_number(duplicates_df, ["account"], ["step"], "n")
    expected = [("a", 1, 1), ("hot", 0, 1), *(("hot", 1, n) for n in range(2, 302))]
    assert values(numbered_df) == expected


def test_group_totals(rows, either_way):
    result_df = windows.with_group_totals(rows, ["account"], {"total": "amount"})
    expected = [
        (row[0], sum(non_null_amounts(get_partition_rows(row)))) for row in ROWS
    ]
    assert values(result_df, "row_id", "total") == expected


@pytest.mark.parametrize("span", [None, 24])
def test_sum_preceding_steps_excludes_current_step(rows, either_way, span):
    result_df = windows.sum_preceding_steps(
        rows.dropna(subset="account"), "account", {"n": "1"}, span
    )
    expected = [
        (
            row[0],
            sum(
                0 < row[2] - other[2] <= (span or 1000)
                for other in get_partition_rows(row)
            ),
        )
        for row in ROWS
        if row[1] is not None
    ]
    assert values(result_df, "row_id", "n") == expected


def test_window_frames_span_multiple_slices(rows, either_way):
    aggregations = {"recent": "collect_list(amount)"}
    result_df = windows.aggregate_preceding_rows(
        rows, ["account"], ["step", "row_id"], 25, aggregations
    )
    expected = [
        (row[0], non_null_amounts(get_preceding_rows(row)[-25:])) for row in ROWS
    ]
    assert values(result_df, "row_id", "recent") == expected


def test_hot_key_is_distributed_across_tasks(spark, configure):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": False})
    skewed_df = spark.range(900_000).selectExpr(
        "id", "if(id % 3 = 0, -1, id) AS account"
    )
    counts_df = windows.count_earlier_rows(skewed_df, ["account"], ["id"], "n")
    correct_df = counts_df.filter("n = if(account = -1, id / 3, 0)")
    assert correct_df.count() == 900_000
    assert largest_task_share(correct_df) < 0.2


@pytest.mark.parametrize("ranges", [1, 2, 7])
def test_range_bounds_produce_ordered_balanced_ranges(rows, configure, ranges):
    configure(LARGE_INPUT_CONFIG)
    bucketed_df = compute_range_bounds(rows, ["row_id"], ranges).with_range(
        rows, "range_no", ["row_id"]
    )
    range_ids = [range_id for _, range_id in values(bucketed_df, "row_id", "range_no")]
    assert range_ids == sorted(range_ids)
    assert [range_ids.count(n) for n in range(ranges)] == pytest.approx(
        [900 / ranges] * ranges, 0.2
    )
