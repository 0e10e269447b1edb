"""Exact top-k inner-product search by exhaustive term-at-a-time accumulation.

Queries are hash-partitioned into blocks and the corpus into shards. Each block-shard pair runs in
a task of bounded size, which builds an inverted index of the shard. Each query accumulates its
terms' weighted postings into a dense score array, and a partial sort selects the top k. Per-shard
results are merged by a top-k window, whose limit Spark also applies before the shuffle.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from tillwatch import settings
from tillwatch.functions.sql import aliased_columns
from tillwatch.llm.relational import deduplicate_by_key
from tillwatch.sources.scratch import materialize

_INT64_LIMITS = np.iinfo(np.int64)


def quantize(embeddings: DataFrame, scale: int) -> DataFrame:
    """Convert ``vec_id``, ``embedding`` rows to sparse ``weights`` maps of index to floor(scale * x).

    Null vectors and vectors with a null or non-finite component are dropped. Dimensions past the
    end of a vector count as 0. Ids are deduplicated with ``deduplicate_by_key``.
    """
    vectors = deduplicate_by_key(
        embeddings.selectExpr("bigint(vec_id) AS vec_id", "embedding"), "vec_id"
    )
    is_finite = (
        "forall(embedding, x -> coalesce(abs(double(x)) < double('inf'), false))"
    )
    entry_expr = f"(bigint(i) AS term, floor({scale} * double(x)) AS n)"
    weights_expr = f"map_from_entries(filter(transform(embedding, (x, i) -> {entry_expr}), e -> e.n != 0))"
    return vectors.filter(is_finite).select(
        "vec_id", *aliased_columns(weights=weights_expr)
    )


def top_k(
    queries: DataFrame,
    corpus: DataFrame,
    k: int,
    block_postings: int = 500_000,
    shard_postings: int = 500_000,
) -> DataFrame:
    """Return each query's top ``k`` matches: ``query_id``, 1-based ``rank``, ``vec_id``, ``score``.

    Both inputs need a unique ``vec_id`` and ``weights``, a map from terms to integers. A query
    never matches its own id. Ties go to the smaller id, rows that share no term with the query
    score 0, and scores are clamped to the int64 range. Rows with a null id or map are ignored.
    ``block_postings`` and ``shard_postings`` control task size and do not affect the result.
    """
    valid_inputs = (df.select("vec_id", "weights").dropna() for df in (queries, corpus))
    queries, corpus = map(materialize, valid_inputs)
    n_blocks = _compute_num_partitions(queries, block_postings)
    n_shards = _compute_num_partitions(corpus, shard_postings)
    n_partitions = settings.get_shuffle_partitions(corpus.sparkSession)

    def group_by_tile(
        df: DataFrame,
        bucket_column: str,
        n_buckets: int,
        replica_column: str,
        n_replicas: int,
    ):
        tile_exprs = {
            bucket_column: f"pmod(xxhash64(vec_id), {n_buckets})",
            replica_column: f"explode(sequence(0L, {n_replicas - 1}))",
        }
        tiled = df.select("*", *aliased_columns(**tile_exprs)).repartition(
            n_partitions, "block", "shard"
        )
        return tiled.groupBy("block", "shard")

    blocks = group_by_tile(queries, "block", n_blocks, "shard", n_shards)
    shards = group_by_tile(corpus, "shard", n_shards, "block", n_blocks)
    candidates = blocks.cogroup(shards).applyInArrow(
        lambda block, shard: _search_shard(block, shard, k),
        "query_id bigint, vec_id bigint, score bigint",
    )
    rank = aliased_columns(
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)"
    )
    return candidates.select("query_id", *rank, "vec_id", "score").filter(
        f"rank <= {k}"
    )


def _compute_num_partitions(df: DataFrame, postings_per_partition: int) -> int:
    return (
        df.selectExpr("sum(size(weights) + 1)").first()[0] or 0
    ) // postings_per_partition + 1


def _search_shard(block: pa.Table, shard: pa.Table, k: int) -> pa.Table:
    shard = shard.sort_by("vec_id")
    ids = shard["vec_id"].to_numpy()
    postings = _build_inverted_index(shard["weights"].combine_chunks())
    max_abs_weight = max(
        (max(int(w.max()), -int(w.min())) for _, w in postings.values()), default=0
    )
    results = [np.empty((3, 0), np.int64)]
    for query_id, query in zip(block["vec_id"].to_pylist(), block["weights"]):
        terms = [
            (term, weight)
            for term, weight in query.as_py()
            if weight and term in postings
        ]
        may_overflow = (
            max_abs_weight * sum(abs(weight) for _, weight in terms) > _INT64_LIMITS.max
        )
        scores = np.zeros(len(ids), object if may_overflow else np.int64)
        for term, weight in terms:
            row_indices, weights = postings[term]
            np.add.at(
                scores, row_indices, weight * weights.astype(scores.dtype, copy=False)
            )
        not_self = ids != query_id
        scores = np.clip(scores[not_self], _INT64_LIMITS.min, _INT64_LIMITS.max).astype(
            np.int64
        )
        top_indices = _top_k_indices(scores, k)
        results.append(
            np.stack(
                [
                    np.full(len(top_indices), query_id),
                    ids[not_self][top_indices],
                    scores[top_indices],
                ]
            )
        )
    return pa.table(
        list(np.concatenate(results, axis=1)), ["query_id", "vec_id", "score"]
    )


def _build_inverted_index(
    vectors: pa.MapArray,
) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """Map each term to its posting list of row indices and weights."""
    entries = vectors.cast(
        pa.list_(pa.struct([vectors.type.key_field, vectors.type.item_field]))
    )
    terms, weights = (
        field.fill_null(0).to_numpy() for field in entries.flatten().flatten()
    )
    order = np.argsort(terms, kind="stable")
    unique_terms, starts = np.unique(terms[order], return_index=True)
    row_indices = np.split(
        pc.list_parent_indices(entries).to_numpy()[order], starts[1:]
    )
    return dict(
        zip(
            unique_terms.tolist(),
            zip(row_indices, np.split(weights[order], starts[1:])),
        )
    )


def _top_k_indices(scores: np.ndarray, k: int) -> np.ndarray:
    """Return the indices of the ``k`` highest scores, breaking ties by lowest index."""
    if len(scores) <= k:
        return np.arange(len(scores))
    threshold = np.partition(scores, -k)[-k]
    return np.concatenate(
        [np.flatnonzero(scores > threshold), np.flatnonzero(scores == threshold)]
    )[:k]
