"""Cluster near-duplicate documents using bottom-k MinHash sketches.

Each document is represented as a set of word shingles, and its sketch is the k smallest values of
one hash function over that set. Documents in the same posting list of a sketch value are
candidates. Similarity is estimated from the union of their sketches and verified on the full sets.

Posting lists are never expanded into pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. Prefix filtering indexes each document under only its rarest values, which still finds every
   pair the estimate would accept. Boilerplate thus does not make unrelated documents candidates.
3. Each list's members are compared with its most representative member, the pivot. This resolves
   a cluster of near-duplicates in linear time, regardless of its size.
4. If many members do not match their pivot, as with pages built from one template, those with too
   many unique shingles to match any other are pruned. This bound never discards a true match.
5. The rest are compared with all other members in tiles of bounded size, so no edge is missed. This
   step is quadratic in the documents that consist of shared passages but do not match their pivot.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, expr
from xxhash import xxh3_128_digest

from tillwatch import settings
from tillwatch.functions.sql import aliased_columns
from tillwatch.llm.batches import (
    HASH_MULTIPLIER,
    hash_words,
    to_list_array,
    map_texts,
    ranges,
    iter_utf8_texts,
)
from tillwatch.llm.relational import join_lookup, deduplicate_by_key
from tillwatch.operators.graph import connected_components
from tillwatch.operators.sizing import materialize_compacted
from tillwatch.operators.windows import over, with_group_totals
from tillwatch.sources.scratch import materialize

# A tile holds two blocks of about this many shingles. Each document adds a fixed overhead to its
# shingle count, which limits the number of short documents per block.
BLOCK_SHINGLES = 500_000
_SHINGLES_PER_DOCUMENT = 1_000
# With at least this many probe blocks, counting a hub's shingles is cheaper than comparing its tiles.
_CROWDED_BLOCKS = 4

_SKETCHES = "doc_id bigint, n_shingles bigint, set_digest binary, sketch array<bigint>"
_HOLDERS = "shingle bigint, doc_id bigint, n_holders bigint"
_TILE = ("hub", "probe_block", "block")


@dataclass(frozen=True)
class SimilarityConfig:
    """Settings for matching documents whose Jaccard similarity is at least ``percent``.

    ``miss_rate`` bounds the probability that the sketches give a false negative for such a pair.
    """

    percent: int = 75
    shingle_words: int = 5
    sketch_size: int = 128
    miss_rate: float = 1e-9

    @property
    def least_overlap(self) -> int:
        """Minimum shared values among ``sketch_size`` samples from a matching pair's union."""
        size = self.sketch_size
        jaccard = self.percent / 100
        pmf = (
            math.comb(size, n) * jaccard**n * (1 - jaccard) ** (size - n)
            for n in range(size)
        )
        return max(sum(cdf <= self.miss_rate for cdf in accumulate(pmf)), 1)

    def shingles(self, text: bytes) -> np.ndarray:
        """Return the sorted 64-bit hashes of the text's distinct shingles."""
        word_hashes = hash_words(text.lower().split())
        width = min(self.shingle_words, len(word_hashes))
        hashes = np.zeros(len(word_hashes) - width + 1 if width else 0, np.uint64)
        for offset in range(width):
            hashes = (hashes ^ (hashes >> np.uint64(29))) + word_hashes[
                offset : offset + len(hashes)
            ]
            hashes *= HASH_MULTIPLIER
        hashes = np.sort(hashes.view(np.int64))
        return np.concatenate([hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]])


def group_near_duplicates(
    documents: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    block_shingles: int = BLOCK_SHINGLES,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for ``doc_id``, ``text`` rows.

    Each connected component is identified by its smallest id, and that document is kept. Words
    are split on ASCII whitespace, with A to Z lowercased. Text shorter than a shingle forms a
    single shingle. Text that is null or has no words has no shingles and matches nothing. Ids are
    deduplicated with ``deduplicate_by_key``. ``block_shingles`` controls task size and does not
    affect the result.
    """
    texts = deduplicate_by_key(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text"), "doc_id"
    )
    sketches = materialize(
        map_texts(
            texts, lambda batches: _compute_sketches(batches, similarity), _SKETCHES
        )
    )

    by_digest = sketches.filter("n_shingles > 0").groupBy("set_digest")
    duplicate_sets = (
        by_digest.agg(*aliased_columns(original="min(doc_id)", n="count(*)"))
        .filter("n > 1")
        .drop("n")
    )
    sketches = join_lookup(sketches, duplicate_sets, ["set_digest"])
    sketches = sketches.withColumn("node", coalesce("original", "doc_id"))

    stars = materialize_compacted(
        _build_candidate_stars(sketches.filter("doc_id = node"), similarity)
    )
    members = _find_verified_components(stars, texts, similarity, block_shingles)
    component_ids = members.groupBy("component").agg(
        *aliased_columns(least="min(node)")
    )
    clustered = join_lookup(
        sketches.drop("sketch"),
        join_lookup(members, component_ids, ["component"]),
        ["node"],
    )
    component_expr = "coalesce(least, node)"
    return clustered.select(
        "doc_id",
        "n_shingles",
        *aliased_columns(
            component_id=component_expr, kept=f"doc_id = {component_expr}"
        ),
    )


def _compute_sketches(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes, digests, sketches = [], [], []
        for shingles in map(similarity.shingles, iter_utf8_texts(batch["text"])):
            sizes.append(len(shingles))
            digests.append(xxh3_128_digest(shingles))
            sketches.append(shingles[: similarity.sketch_size].copy())
        yield pa.record_batch(
            {
                "doc_id": batch["doc_id"],
                "n_shingles": pa.array(sizes, pa.int64()),
                "set_digest": pa.array(digests, pa.binary()),
                "sketch": to_list_array(sketches, np.int64),
            }
        )


def _build_candidate_stars(
    sketches: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Merge posting lists by ``pivot`` into star graphs, so every candidate pair shares a star.

    If two sketches share n values, the rarest of these is not among the n - 1 most frequent in
    either sketch, so those values need not be indexed.
    """
    postings = sketches.selectExpr("doc_id", "n_shingles", "explode(sketch) AS value")
    shared_postings = with_group_totals(postings, ["value"], {"n_holders": "1"}).filter(
        "n_holders > 1"
    )
    min_overlap = f"least(ceil(n_shingles * {similarity.percent} / 100), {similarity.least_overlap})"
    ranked = shared_postings.select(
        "value",
        "doc_id",
        "n_shingles",
        *aliased_columns(
            commonness=f"row_number() {over(['doc_id'], ['n_holders DESC', 'value DESC'])}",
            typicality=f"avg(n_holders) {over(['doc_id'])} * count(*) {over(['doc_id'])}"
            f" / least(n_shingles, {similarity.sketch_size})",
        ),
    )
    prefix_postings = materialize_compacted(
        ranked.filter(f"commonness >= {min_overlap}").drop("commonness")
    )
    pivot_expr = "max(struct(typicality AS pull, doc_id AS pivot))"
    posting_stats = prefix_postings.groupBy("value").agg(
        *aliased_columns(top=pivot_expr, n_members="count(*)")
    )
    pivots = posting_stats.filter("n_members > 1").select("value", "top.*")
    members = join_lookup(prefix_postings, pivots, ["value"], "inner")
    return members.select("pivot", "pull", "doc_id", "n_shingles").distinct()


def _find_verified_components(
    stars: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Return ``node`` and ``component`` for the documents in ``stars``, using verified edges."""
    texts = materialize(
        join_lookup(texts, stars.select("doc_id").distinct(), ["doc_id"], "left_semi")
    )

    def find_edges(members: DataFrame) -> DataFrame:
        return materialize_compacted(
            _compare_in_tiles(members, texts, similarity, block_shingles)
        )

    pivot_columns = aliased_columns(
        hub="pivot", label="doc_id", probes="doc_id = pivot"
    )
    pivot_edges = find_edges(stars.select("doc_id", "n_shingles", *pivot_columns))

    # Label each document with the most representative pivot it equals or matches, falling back to
    # its own id. Documents with the same label are already connected.
    pivot_matches = pivot_edges.selectExpr(
        "source AS pivot", "target AS doc_id", "true AS linked"
    )
    best_pivot_expr = "max(struct(pull, pivot)) FILTER (WHERE linked OR doc_id = pivot)"
    labels = materialize_compacted(
        stars.join(pivot_matches, ["pivot", "doc_id"], "left")
        .groupBy("doc_id")
        .agg(*aliased_columns(label=f"coalesce(({best_pivot_expr}).pivot, doc_id)"))
    )
    hubs = join_lookup(
        stars, labels.selectExpr("doc_id AS pivot", "label AS hub"), ["pivot"]
    )
    members = (
        hubs.join(labels, "doc_id")
        .select("hub", "doc_id", "n_shingles", "label")
        .distinct()
    )
    members = materialize_compacted(members.withColumn("probes", expr("label != hub")))
    edges = find_edges(_prune_candidates(members, texts, similarity, block_shingles))
    components = connected_components(edges).withColumnRenamed("node", "label")
    joined = join_lookup(labels, components, ["label"])
    return joined.selectExpr(
        "doc_id AS node", "coalesce(component, label) AS component"
    )


def _prune_candidates(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Drop members of large hubs that cannot reach the similarity threshold with any other member.

    A shingle unique to one document adds to the union of each of its pairs, never the intersection.
    A pair's union is therefore at least either document's size plus the other's unique shingles.
    """
    large_hubs = _count_blocks_per_hub(members, block_shingles).filter(
        f"n_probe_blocks >= {_CROWDED_BLOCKS}"
    )
    if large_hubs.isEmpty():
        return members
    large_hub_members = join_lookup(
        members, large_hubs.select("hub"), ["hub"], "left_semi"
    )
    texts = join_lookup(
        texts, large_hub_members.select("doc_id").distinct(), ["doc_id"], "left_semi"
    )
    unique_counts = (
        map_texts(
            texts,
            lambda batches: _count_document_frequencies(batches, similarity),
            _HOLDERS,
        )
        .groupBy("shingle")
        .agg(*aliased_columns(doc_id="min(doc_id)", n_holders="sum(n_holders)"))
        .filter("n_holders = 1")
        .groupBy("doc_id")
        .agg(*aliased_columns(n_own="count(*)"))
    )
    with_counts = join_lookup(members, unique_counts, ["doc_id"]).fillna(0, ["n_own"])
    hub_minimums = with_counts.groupBy("hub").agg(
        *aliased_columns(fewest="min(n_shingles)", fewest_own="min(n_own)")
    )
    min_union_size = "greatest(n_shingles + fewest_own, fewest + n_own)"
    can_match = f"100 * (n_shingles - n_own) >= {similarity.percent} * {min_union_size}"
    with_bounds = join_lookup(
        with_counts, hub_minimums.join(large_hubs, "hub", "left_semi"), ["hub"]
    )
    return materialize_compacted(
        with_bounds.filter(f"fewest IS NULL OR {can_match}").select(members.columns)
    )


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch], similarity: SimilarityConfig
) -> Iterator[pa.RecordBatch]:
    """Yield each batch's distinct shingles with their document frequency and one source ``doc_id``."""
    for batch in filter(len, batches):
        shingle_sets = [
            similarity.shingles(text) for text in iter_utf8_texts(batch["text"])
        ]
        doc_ids = np.repeat(
            batch["doc_id"].to_numpy(), [len(shingles) for shingles in shingle_sets]
        )
        unique_result = np.unique(
            np.concatenate(shingle_sets), return_index=True, return_counts=True
        )
        shingles, first_indices, counts = unique_result
        yield pa.record_batch(
            {"shingle": shingles, "doc_id": doc_ids[first_indices], "n_holders": counts}
        )


def _count_blocks_per_hub(members: DataFrame, block_shingles: int) -> DataFrame:
    """Count the blocks each hub needs for its probes and for all of its members."""
    block_fraction = f"least(n_shingles + {_SHINGLES_PER_DOCUMENT}, {block_shingles}) / {block_shingles}"
    return members.groupBy("hub").agg(
        *aliased_columns(
            n_probe_blocks=f"ceil(sum({block_fraction}) FILTER (WHERE probes))",
            n_blocks=f"ceil(sum({block_fraction}))",
        )
    )


def _compare_in_tiles(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    block_shingles: int,
) -> DataFrame:
    """Compare members flagged as ``probes`` with all members of their hub and return label edges."""
    block_counts = _count_blocks_per_hub(members, block_shingles)

    def build_tiles_expr(
        count_column: str, probe_block: str, block: str, as_probe: bool
    ) -> str:
        tile_expr = f"struct({probe_block} AS probe_block, {block} AS block, {as_probe} AS as_probe)"
        return f"transform(sequence(0L, {count_column} - 1), i -> {tile_expr})"

    member_tiles = build_tiles_expr(
        "n_probe_blocks", "i", "pmod(xxhash64(doc_id), n_blocks)", False
    )
    probe_tiles = build_tiles_expr(
        "n_blocks", "pmod(xxhash64(doc_id), n_probe_blocks)", "i", True
    )
    explode_expr = (
        f"inline(if(probes, concat({member_tiles}, {probe_tiles}), {member_tiles}))"
    )
    return (
        join_lookup(
            members, block_counts.filter("n_probe_blocks > 0"), ["hub"], "inner"
        )
        .join(texts, "doc_id")
        .selectExpr("hub", "label", "text", explode_expr)
        .repartition(settings.get_shuffle_partitions(members.sparkSession), *_TILE)
        .groupBy(*_TILE)
        .applyInArrow(
            lambda tile: _link_tile(tile, similarity), "source bigint, target bigint"
        )
    )


def _link_tile(tile: pa.Table, similarity: SimilarityConfig) -> pa.Table:
    """Link each probe to one similar member of every component it is not yet connected to."""
    labels = tile["label"].to_numpy()
    is_probe = tile["as_probe"].to_numpy()
    components = labels.copy()
    shingle_sets = [similarity.shingles(text) for text in iter_utf8_texts(tile["text"])]
    members = np.flatnonzero(~is_probe)
    sources, targets = [], []
    if len(members):
        block = _ShingleBlock([shingle_sets[member] for member in members], similarity)
        for probe in np.flatnonzero(is_probe):
            matches = members[
                block.similar_to(
                    shingle_sets[probe], components[members] != components[probe]
                )
            ]
            matched_components, first_indices = np.unique(
                components[matches], return_index=True
            )
            sources += [labels[probe]] * len(matched_components)
            targets += labels[matches[first_indices]].tolist()
            components[np.isin(components, matched_components)] = components[probe]
    return pa.table(
        [pa.array(endpoints, pa.int64()) for endpoints in (sources, targets)],
        ["source", "target"],
    )


class _ShingleBlock:
    """The shingle sets of a tile's members, with an inverted index of their sketches."""

    def __init__(
        self, shingle_sets: Sequence[np.ndarray], similarity: SimilarityConfig
    ):
        self._sets = shingle_sets
        self._sizes = np.array([len(shingles) for shingles in shingle_sets])
        self._percent = similarity.percent
        self._k = similarity.sketch_size
        self._least_overlap = similarity.least_overlap
        self._horizons = np.array(
            [self._horizon(shingles) for shingles in shingle_sets]
        )
        values = np.concatenate([shingles[: self._k] for shingles in shingle_sets])
        order = np.argsort(values)
        self._values = values[order]
        self._holders = np.repeat(
            np.arange(len(shingle_sets)), np.minimum(self._sizes, self._k)
        )[order]

    def similar_to(self, probe: np.ndarray, mask: np.ndarray) -> np.ndarray:
        """Return the indices of members in ``mask`` whose full shingle sets match the probe's."""
        smaller = np.minimum(self._sizes, len(probe))
        larger = np.maximum(self._sizes, len(probe))
        mask = mask & (100 * smaller >= self._percent * larger)
        candidates = np.flatnonzero(mask & self._likely(probe) if mask.any() else mask)
        if not len(candidates):
            return candidates
        sizes = self._sizes[candidates]
        shingles = np.concatenate([self._sets[candidate] for candidate in candidates])
        in_probe = probe.take(np.searchsorted(probe, shingles), mode="clip") == shingles
        overlap = np.add.reduceat(in_probe, np.cumsum(sizes) - sizes, dtype=np.int64)
        return candidates[
            100 * overlap >= self._percent * (sizes + len(probe) - overlap)
        ]

    def _likely(self, probe: np.ndarray) -> np.ndarray:
        """Flag likely matches. Up to the lower cutoff, two sketches sample the union without bias."""
        sketch = probe[: self._k]
        starts, ends = (
            np.searchsorted(self._values, sketch, side) for side in ("left", "right")
        )
        overlap = self._count(ranges(starts, ends - starts))
        member_counts = self._count(
            slice(np.searchsorted(self._values, self._horizon(probe), "right"))
        )
        union_sizes = (
            np.searchsorted(sketch, self._horizons, "right") + member_counts - overlap
        )
        return self._k * overlap >= self._least_overlap * union_sizes

    def _count(self, postings: np.ndarray | slice) -> np.ndarray:
        return np.bincount(self._holders[postings], minlength=len(self._sets))

    def _horizon(self, shingles: np.ndarray) -> int:
        """Return the hash cutoff up to which the sketch contains every value in the set."""
        return (
            shingles[self._k - 1] if len(shingles) > self._k else np.iinfo(np.int64).max
        )
