"""Test the skew-resistant joins against nested-loop reference results."""

import random
from collections import Counter

import pytest
from pyspark.sql.types import StructType

from tests.helpers import (
    LARGE_INPUT_CONFIG,
    assert_same_rows,
    create_df,
    largest_task_share,
    values,
)
from tillwatch import schemas, settings
from tillwatch.operators import differences, joins
from tillwatch.operators.differences import BLOCK_WIDTH, count_pairs_by_difference
from tillwatch.operators.sizing import fits_broadcast, is_small
from tillwatch.plans.matching import compute_disagreement_by_count_gap

COLD_KEY_ROWS = [(key, 0) for key in ("a", "b", "", "Both")]
LEFT = (
    [("both", n % 20) for n in range(60)]
    + [("left", 1), (None, 2)] * 40
    + [("right", 3)]
    + COLD_KEY_ROWS
)
RIGHT_ROWS = (
    [("both", n) for n in range(30)]
    + [("right", 4)] * 50
    + [("left", 5), (None, 6), ("a", 7)]
)
LOOKUP_TABLE = {"both": 10, "left": 11, "a": 12, "unused": 13, None: 14}


@pytest.fixture
def left(spark):
    return create_df(spark, "key string, x long", LEFT)


@pytest.fixture
def table(spark):
    return create_df(spark, "key string, y long", LOOKUP_TABLE.items())


@pytest.mark.parametrize("how", ["left", "inner"])
def test_lookup_does_not_match_null_keys_or_duplicate_rows(
    left, table, either_way, how
):
    expected = [
        (key, x, None if key is None else LOOKUP_TABLE.get(key)) for key, x in LEFT
    ]
    expected = [row for row in expected if how == "left" or row[2] is not None]
    assert_same_rows(values(joins.lookup(left, table, ["key"], how)), expected)


def test_salted_join_returns_each_pair_once(spark, left, either_way):
    joined_df = joins.salted_join(
        left, create_df(spark, "key string, y long", RIGHT_ROWS), ["key"]
    )
    expected = [
        (a, x, y) for a, x in LEFT for b, y in RIGHT_ROWS if a == b and a is not None
    ]
    assert_same_rows(values(joined_df), expected)


def test_interval_join_bounds_are_inclusive(spark, left, either_way):
    right = create_df(
        spark, "key string, y long", [(key, y - 8) for key, y in RIGHT_ROWS]
    )
    joined_df = joins.interval_join(
        left.selectExpr("key", "x - 8 AS x"), right, ["key"], "x", "y", 4
    )
    expected = [
        (a, x - 8, y - 8)
        for a, x in LEFT
        for b, y in RIGHT_ROWS
        if a == b and a is not None and 0 <= y - x <= 4
    ]
    assert_same_rows(values(joined_df), expected)


def test_salted_join_distributes_output_skew_without_hot_input_keys(spark, configure):
    configure({settings.SMALL_INPUT_BYTES: 0, settings.MIN_SLICE_ROWS: 100})
    df = spark.range(100_000).selectExpr("if(id < 2000, -1, id) AS key", "id")
    joined_df = joins.salted_join(df.toDF("key", "x"), df.toDF("key", "y"), ["key"])
    assert joined_df.count() == 2000 * 2000 + 98_000
    assert largest_task_share(joined_df) < 0.25


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 20])
def test_drop_existing_keys(left, table, configure, broadcast_bytes):
    configure({**LARGE_INPUT_CONFIG, settings.BROADCAST_BYTES: broadcast_bytes})
    expected = [("unused", 13), (None, 14)]
    assert_same_rows(values(joins.drop_existing_keys(table, left, "key")), expected)


def test_fits_broadcast_accounts_for_key_length(spark, configure):
    configure({settings.SMALL_INPUT_BYTES: 0, settings.BROADCAST_BYTES: 100_000})
    assert fits_broadcast(spark.range(1000).selectExpr("string(id)"))
    assert not fits_broadcast(spark.range(1000).selectExpr("repeat(string(id), 100)"))


def test_count_pairs_by_difference(spark, either_way):
    rng = random.Random(2)
    counts = [-1, 0, 1, 2, 50, BLOCK_WIDTH - 1, BLOCK_WIDTH, 3 * BLOCK_WIDTH + 5, 2**40]
    keys = ["hot"] * 30 + list("abcdefghijklmnopqrstuvwxyz")
    inputs = [
        [(rng.choice(keys), rng.choice(counts), rng.randrange(2)) for _ in range(size)]
        for size in (90, 40)
    ]
    result_df = count_pairs_by_difference(
        create_df(spark, "key string, x long, p int", inputs[0]),
        create_df(spark, "key string, y long, q int", inputs[1]),
        "key",
        "x",
        "y",
    )
    expected = Counter(
        (p, q, y - x) for a, x, p in inputs[0] for b, y, q in inputs[1] if a == b
    )
    assert_same_rows(
        values(result_df), [(*group_key, n) for group_key, n in expected.items()]
    )


def test_counts_beyond_double_precision_use_integer_correlation(
    spark, configure, monkeypatch
):
    configure({settings.SMALL_INPUT_BYTES: 0, settings.MIN_SLICE_ROWS: 8})
    monkeypatch.setattr(differences, "_EXACT_IN_DOUBLES", 0)
    df = spark.range(60).selectExpr("'hot'", "id % 20")
    result_df = count_pairs_by_difference(
        df.toDF("key", "x"), df.toDF("key", "y"), "key", "x", "y"
    )
    assert values(result_df) == [(gap, 9 * (20 - abs(gap))) for gap in range(-19, 20)]


def test_counts_ten_billion_pairs_without_materializing_them(spark, configure):
    configure({settings.SMALL_INPUT_BYTES: 0})
    df = spark.range(100_000).selectExpr("'hot'", "id")
    result_df = count_pairs_by_difference(
        df.toDF("key", "x"), df.toDF("key", "y"), "key", "x", "y"
    )
    assert values(result_df) == [
        (gap, 100_000 - abs(gap)) for gap in range(-99_999, 100_000)
    ]


def test_salted_join_distributes_small_high_fanout_input_by_default(spark):
    df = spark.range(30_000).selectExpr("id DIV 30000", "id")
    joined_df = joins.salted_join(df.toDF("key", "x"), df.toDF("key", "y"), ["key"])
    assert is_small(df) and largest_task_share(joined_df.filter("x % 1000 = 0")) < 0.5


def test_count_gaps_scale_to_900_million_pairs_with_default_settings(spark):
    df = spark.range(30_000).selectExpr(
        "'k' AS txn_key",
        "id AS dest_txn_count_so_far",
        "1 AS is_flagged",
        "0 AS batch_is_flagged",
    )
    layer_dfs = (
        df.to(StructType.fromDDL(s))
        for s in (schemas.SPEED_SCORES, schemas.BATCH_SCORES)
    )
    gaps = values(
        compute_disagreement_by_count_gap(*layer_dfs), "dest_count_gap", "n_disagree"
    )
    assert gaps == [(gap, 30_000 - abs(gap)) for gap in range(-29_999, 30_000)]
