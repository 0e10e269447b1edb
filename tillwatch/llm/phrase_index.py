"""A positional inverted index over a corpus, with phrase and proximity search.

As in a search engine, the index is partitioned by document: each task sorts the postings of its
own documents by term and writes them as one Parquet segment. Postings are never shuffled by term,
so the posting list of a very frequent word is spread across all segments. A term is the 64-bit
hash of a word. This module uses only the DataFrame API.
"""

from dataclasses import dataclass
from string import ascii_lowercase, digits

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr

from tillwatch import settings
from tillwatch.functions.sql import aliased_columns
from tillwatch.llm.relational import ascii_lower, join_lookup, deduplicate_by_key
from tillwatch.operators.joins import salted_join
from tillwatch.operators.sizing import materialize_compacted, fits_broadcast

# A word is a run of digits, lowercase letters and non-ASCII characters. Separators are listed
# individually because Java matches a list using a bit set, which is much faster than several ranges.
_SEPARATORS = [code for code in range(128) if chr(code) not in digits + ascii_lowercase]
WORD_PATTERN = "[^" + "".join(rf"\x{code:02X}" for code in _SEPARATORS) + "]+"

_SEGMENT_SCHEMA = "term bigint, doc_id bigint, position int"
_CANDIDATE_KEYS = ("doc_id", "phrase_id", "anchor")
_TERM_PAIR_KEYS = ["term", "second", "distance"]

# Larger blocks duplicate fewer postings in their overlaps, but join more postings per candidate.
_SPANS_PER_BLOCK = 4


def words(text_expr: str) -> str:
    """Return SQL that lowercases A-Z and splits text into words. Null gives an empty array."""
    return f"""regexp_extract_all({ascii_lower(f"coalesce({text_expr}, '')")}, r'{WORD_PATTERN}', 0)"""


@dataclass(frozen=True)
class PhraseIndex:
    """Persisted postings. Each document ends with a null-term sentinel that records its length."""

    segments: DataFrame

    @property
    def postings(self) -> DataFrame:
        return self.segments.filter("term IS NOT NULL")

    @property
    def lengths(self) -> DataFrame:
        """``doc_id`` and ``n_words`` of every indexed document."""
        sentinels = self.segments.filter("term IS NULL")
        return sentinels.select("doc_id", *aliased_columns(n_words="bigint(position)"))

    def lists_of(self, terms: DataFrame) -> DataFrame:
        """Return the postings for the values in the ``term`` column."""
        return join_lookup(
            self.postings, terms.select("term").distinct(), ["term"], "left_semi"
        )


def build_index(documents: DataFrame, location: str) -> PhraseIndex:
    """Index every word of the documents (``doc_id``, ``text``) and write to a new location.

    Null and empty texts are indexed with zero words. IDs are deduplicated by ``deduplicate_by_key``.
    """
    texts = deduplicate_by_key(documents.select("doc_id", "text"), "doc_id")
    # Postings are ten times the size of their text, so sorting a whole input split would spill.
    tokens = texts.hint("rebalance", "doc_id").selectExpr(
        "bigint(doc_id) AS doc_id",
        f"posexplode(concat({words('text')}, array(NULL))) AS (position, word)",
    )
    term = aliased_columns(term="if(word IS NULL, NULL, xxhash64(word))")
    segments = tokens.select(*term, "doc_id", "position").sortWithinPartitions("term")
    segments.write.parquet(location, compression="zstd")
    return open_index(documents.sparkSession, location)


def open_index(spark: SparkSession, *locations: str) -> PhraseIndex:
    """Load the segments at these locations as one index. They must cover disjoint documents."""
    return PhraseIndex(spark.read.schema(_SEGMENT_SCHEMA).parquet(*locations))


def find_phrases(index: PhraseIndex, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find occurrences of the phrases (a unique ``phrase_id`` and its ``words``) in the documents.

    A match contains all words of a phrase in order, with at most ``slop`` other words among them.
    The result has ``doc_id``, ``phrase_id``, the word positions ``start`` and ``end`` (exclusive)
    and ``n_gaps``, which is 0 for an exact match. The shortest match around each occurrence of a
    phrase's rarest word is returned. Empty phrases never match.

    The posting lists of each phrase's two rarest terms are intersected first, so the longer lists
    of its other terms are needed only for the remaining candidates.
    """
    if slop < 0:
        raise ValueError("slop cannot be negative")
    plans = materialize_compacted(_plan_phrase_queries(index, phrases))
    candidates = materialize_compacted(_intersect_rarest(index, plans, slop))
    return _intersect_all(index, plans, candidates, slop)


def _plan_phrase_queries(index: PhraseIndex, phrases: DataFrame) -> DataFrame:
    """Return ``terms``, ``rarest`` and ``second`` for each phrase whose words are all indexed."""
    phrase_terms = phrases.selectExpr(
        "phrase_id",
        "size(words) AS n_terms",
        "posexplode(transform(words, word -> xxhash64(word))) AS (place, term)",
    )
    frequencies = (
        index.lists_of(phrase_terms)
        .groupBy("term")
        .agg(*aliased_columns(frequency="count(*)"))
    )
    return (
        join_lookup(phrase_terms, frequencies, ["term"], "inner")
        .groupBy("phrase_id", "n_terms")
        .agg(
            *aliased_columns(
                terms="sort_array(collect_list(struct(place, term))).term",
                ranked="sort_array(collect_list(struct(frequency, place, term)))",
            )
        )
        .filter("size(terms) = n_terms")
        .select(
            "phrase_id",
            "terms",
            *aliased_columns(rarest="ranked[0]", second="ranked[int(n_terms > 1)]"),
        )
    )


def _intersect_rarest(index: PhraseIndex, plans: DataFrame, slop: int) -> DataFrame:
    """Find the positions of each phrase's rarest term that have its second-rarest term in range.

    Overlapping phrases often share these two terms, so each pair is searched for only once.
    """
    probes = plans.select(
        "phrase_id",
        *aliased_columns(
            term="rarest.term",
            second="second.term",
            distance="second.place - rarest.place",
        ),
    )
    term_pairs = probes.select(*_TERM_PAIR_KEYS).distinct()
    can_broadcast = fits_broadcast(probes)
    if can_broadcast:
        anchors = index.postings.join(broadcast(term_pairs), "term")
    else:
        anchors = salted_join(index.lists_of(probes), term_pairs, ["term"])
    expected_terms = anchors.selectExpr(
        "doc_id", "position AS anchor", "term AS rarest", "second AS term", "distance"
    )
    second_postings = index.lists_of(plans.select("second.term"))
    matches = (
        _match_terms_by_position(expected_terms, second_postings, slop)
        .selectExpr("doc_id", "anchor", "rarest AS term", "term AS second", "distance")
        .distinct()
    )
    if can_broadcast:
        return matches.join(broadcast(probes), _TERM_PAIR_KEYS).select(*_CANDIDATE_KEYS)
    return salted_join(materialize_compacted(matches), probes, _TERM_PAIR_KEYS).select(
        *_CANDIDATE_KEYS
    )


def _intersect_all(
    index: PhraseIndex, plans: DataFrame, candidates: DataFrame, slop: int
) -> DataFrame:
    phrase_terms = plans.select(
        "phrase_id", "terms", *aliased_columns(n_before="rarest.place")
    )
    candidate_spans = join_lookup(candidates, phrase_terms, ["phrase_id"], "inner")
    candidate_spans = candidate_spans.withColumn(
        "n_after", expr("size(terms) - n_before - 1")
    )
    low, high = _match_bounds(slop)
    doc_bounds = candidate_spans.groupBy("doc_id").agg(
        *aliased_columns(low=f"min({low})", high=f"max({high})")
    )
    postings = index.lists_of(plans.selectExpr("explode(terms) AS term"))
    postings = join_lookup(postings, doc_bounds, ["doc_id"], "inner").filter(
        "position BETWEEN low AND high"
    )
    max_terms = plans.selectExpr("max(size(terms))").first()[0] or 1
    return (
        _match_terms_by_block(
            candidate_spans,
            postings.drop("low", "high"),
            slop,
            span=max_terms + 2 * slop,
        )
        .groupBy(*_CANDIDATE_KEYS, "block", "n_before", "n_after")
        .agg(
            *aliased_columns(
                back=_greedy_match_expr("-distance"),
                ahead=_greedy_match_expr("distance"),
            )
        )
        .filter("back.steps = n_before AND ahead.steps = n_after")
        .select(
            "doc_id",
            "phrase_id",
            *aliased_columns(
                start="anchor - n_before - back.gaps",
                end="anchor + n_after + ahead.gaps + 1",
                n_gaps="back.gaps + ahead.gaps",
            ),
        )
        .filter(f"n_gaps <= {slop}")
        .distinct()
    )


def _match_bounds(slop: int) -> tuple[str, str]:
    """Return SQL for the first and last positions a match around a candidate's anchor can cover."""
    return f"(anchor - n_before - {slop})", f"(anchor + n_after + {slop})"


def _match_terms_by_block(
    candidates: DataFrame, postings: DataFrame, slop: int, span: int
) -> DataFrame:
    """Match each candidate's ``terms`` at their ``distance`` from the anchor, or ``gaps`` further out.

    The join key is the document ``block`` in which a candidate's match range starts. Blocks overlap
    by ``span``, the longest range, so a candidate is shuffled once and one block has all its words.
    """
    low, high = _match_bounds(slop)
    block_size = _SPANS_PER_BLOCK * span
    join_keys = ["doc_id", "block"]
    blocks_expr = f"explode(sequence((position - {span}) DIV {block_size}, position DIV {block_size}))"
    candidates = candidates.withColumn("block", expr(f"{low} DIV {block_size}"))
    postings = postings.withColumn("block", expr(blocks_expr))
    # Repartition explicitly: the join fans out to a row per word, but AQE sizes tasks by their input.
    n_partitions = settings.get_shuffle_partitions(candidates.sparkSession)
    return (
        candidates.repartition(n_partitions, *join_keys)
        .join(postings.repartition(n_partitions, *join_keys), join_keys)
        .filter(f"position BETWEEN {low} AND {high}")
        .withColumn("gaps", expr(f"explode(sequence(0, {slop}))"))
        .filter("gaps <= abs(position - anchor)")
        .withColumn(
            "distance", expr("position - anchor + if(position < anchor, gaps, -gaps)")
        )
        .filter("get(terms, n_before + distance) = term")
    )


def _match_terms_by_position(
    expected_terms: DataFrame, postings: DataFrame, slop: int
) -> DataFrame:
    """Keep the expected terms found ``distance`` words from their anchor, or ``gaps`` further out.

    The join key includes the document and position, so frequent terms and phrases cause no skew.
    """
    with_gaps = expected_terms.withColumn("gaps", expr(f"explode(sequence(0, {slop}))"))
    position = expr("anchor + distance + if(distance < 0, -gaps, gaps)")
    expected_positions = with_gaps.withColumn("position", position)
    return expected_positions.join(
        postings, ["doc_id", "position", "term"], "left_semi"
    )


def _greedy_match_expr(offset_expr: str) -> str:
    """Return a SQL aggregate that picks each word's nearest position on one side of the anchor."""
    matches_expr = f"collect_list(struct({offset_expr} AS steps, gaps)) FILTER (WHERE {offset_expr} > 0)"
    return f"""aggregate(
        sort_array({matches_expr}),
        struct(0 AS steps, 0 AS gaps),
        (here, next) -> if(next.steps = here.steps + 1 AND next.gaps >= here.gaps, next, here))"""
