import random
from collections import defaultdict

import pyarrow.parquet as pq
import pytest

from tests.llm.support import collect_by_key, documents, create_df
from tillwatch.llm.sharding import assign_shards, write_shards

ROWS = "doc_id bigint, size bigint, x double, y double"


def compute_shards(spark, rows, **shard_options):
    rows = create_df(spark, rows, ROWS)
    assignments = collect_by_key(
        "doc_id", assign_shards(rows, "doc_id", "size", ["x", "y"], **shard_options)
    )
    shards = defaultdict(list)
    for doc_id, row in sorted(assignments.items()):
        assert row.slot == len(shards[row.shard])
        shards[row.shard].append(doc_id)
    return shards


def test_shards_are_balanced_with_skewed_coordinates(spark):
    rng = random.Random(0)
    rows = [(n, rng.randint(1, 200), rng.random(), rng.random()) for n in range(600)]
    rows += [(n, 100, 0.5, 0.5) for n in range(600, 900)]
    rows += [(n, 1, n // 10 / 100, 0.25) for n in range(900, 1000)]
    rows += [(1000, None, None, float("nan")), (1001, -5, float("inf"), -1e308)]
    sizes = {doc_id: max(size or 0, 1) for doc_id, size, *_ in rows}
    shards = compute_shards(spark, [*rows, rows[0], (None, 9, 0.0, 0.0)], n_shards=7)

    assert sorted(shards) == list(range(7))
    assert sorted(doc_id for shard in shards.values() for doc_id in shard) == sorted(
        sizes
    )
    for shard in shards.values():
        assert sum(map(sizes.get, shard)) == pytest.approx(
            sum(sizes.values()) / 7, abs=200
        )
        assert sum(900 <= doc_id < 1000 for doc_id in shard) % 10 == 0


def test_grid_is_partitioned_into_quadrants(spark):
    rows = [
        (10 * x + y, 10, 1000.0 * x, float(y)) for x in range(10) for y in range(10)
    ]
    shards = compute_shards(spark, rows, target_bytes=250)
    quadrants = [{(n // 50, n % 10 // 5) for n in shards[shard]} for shard in range(4)]
    assert quadrants == [{(0, 0)}, {(0, 1)}, {(1, 0)}, {(1, 1)}]


def test_each_shard_is_written_as_one_file_in_slot_order(spark, tmp_path):
    texts = {n: "word " * (n % 9) if n % 10 else None for n in range(60, 0, -1)}
    documents_df = documents(spark, texts)
    shards_df = assign_shards(
        documents_df, "doc_id", "octet_length(text)", ["length(text)"], n_shards=3
    )
    write_shards(documents_df, "doc_id", shards_df, str(tmp_path / "shards"))

    written = {}
    for shard in range(3):
        [file] = (tmp_path / "shards" / f"shard={shard}").glob("*.parquet")
        for slot, row in enumerate(pq.ParquetFile(file).read().to_pylist()):
            written[row["doc_id"]] = (row["text"], row["name"], shard, slot)
    assignments = collect_by_key("doc_id", shards_df)
    assert written == {
        n: (texts[n], "clash", assignments[n].shard, assignments[n].slot) for n in texts
    }


def test_empty_input_returns_no_rows(spark):
    assert not compute_shards(spark, [], n_shards=2)
