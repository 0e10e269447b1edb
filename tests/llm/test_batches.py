import pyarrow as pa

from tillwatch.llm.batches import coalesce_batches, map_texts


def test_map_texts_uses_small_batches_for_long_texts(spark):
    def count_batch_rows(batches):
        return (pa.record_batch({"n": [len(batch)]}) for batch in batches)

    texts_df = spark.range(100, numPartitions=1).selectExpr(
        "repeat('word ', 20000) AS text"
    )
    batch_sizes = [
        row.n for row in map_texts(texts_df, count_batch_rows, "n bigint").collect()
    ]
    assert sum(batch_sizes) == 100 and max(batch_sizes) < 25


def test_coalesce_batches_preserves_rows_and_order():
    batches = (pa.record_batch({"n": [n]}) for n in range(5))
    assert [batch["n"].to_pylist() for batch in coalesce_batches(batches, 16)] == [
        [0, 1],
        [2, 3],
        [4],
    ]
    assert not list(coalesce_batches(iter([]), 16))
