"""Detect benchmark contamination in an indexed training corpus."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from tillwatch.functions.sql import aliased_columns
from tillwatch.llm.phrase_index import PhraseIndex, find_phrases, words
from tillwatch.llm.relational import PRECEDING_ROWS_FRAME
from tillwatch.operators.joins import salted_join
from tillwatch.operators.reshape import union_by_name
from tillwatch.operators.sizing import materialize_compacted
from tillwatch.operators.windows import over


def build_benchmark_ngrams(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return ``item_id``, ``phrase_id`` and ``words`` for every word n-gram of each item."""
    items = benchmark.filter("item_id IS NOT NULL").select(
        "item_id", *aliased_columns(whole=words("text"))
    )
    starts_expr = (
        f"explode(sequence(1, greatest(size(whole) - {ngram_size} + 1, 1))) AS start"
    )
    return (
        items.filter("size(whole) > 0")
        .selectExpr("*", starts_expr)
        .select("item_id", *aliased_columns(words=f"slice(whole, start, {ngram_size})"))
        .withColumn("phrase_id", expr("xxhash64(array_join(words, ' '))"))
    )


def find_contamination(
    index: PhraseIndex, benchmark: DataFrame, ngram_size: int = 10, slop: int = 0
) -> DataFrame:
    """Measure each indexed document's overlap with ``benchmark`` (``item_id``, ``text``).

    Each n-gram of ``ngram_size`` words is searched as a phrase, allowing up to ``slop``
    intervening words. Shorter items are searched as a single phrase. Items with a null id or no
    words match nothing, and rows that share an id are treated as texts of the same item.

    Returns one row per document: ``doc_id``, ``n_words``, ``n_hit`` (number of words inside any
    match), ``item_ids`` (sorted), ``spans`` (matched word ranges, merged and sorted) and
    ``contaminated``.
    """
    ngrams = materialize_compacted(build_benchmark_ngrams(benchmark, ngram_size))
    phrases = ngrams.select("phrase_id", "words").distinct()
    matches = materialize_compacted(find_phrases(index, phrases, slop))

    phrase_items = ngrams.select("phrase_id", "item_id").distinct()
    matched_items = salted_join(
        matches.select("doc_id", "phrase_id"), phrase_items, ["phrase_id"]
    )
    combined = union_by_name(
        [index.lengths, _merge_match_spans(matches), matched_items.drop("phrase_id")]
    )
    return combined.groupBy("doc_id").agg(
        *aliased_columns(
            n_words="max(n_words)",
            n_hit="coalesce(sum(span.end - span.start), 0)",
            item_ids="sort_array(collect_set(item_id))",
            spans="sort_array(collect_list(span))",
            contaminated="count(span) > 0",
        )
    )


def _merge_match_spans(matches: DataFrame) -> DataFrame:
    """Merge each document's overlapping or adjacent matches into disjoint spans."""
    order_by = ["start", "end"]
    max_prior_end = f"max(end) {over(['doc_id'], order_by, PRECEDING_ROWS_FRAME)}"
    return (
        matches.select(
            "doc_id",
            *order_by,
            *aliased_columns(opens=f"coalesce(start > {max_prior_end}, true)"),
        )
        .withColumn("span_no", expr(f"count_if(opens) {over(['doc_id'], order_by)}"))
        .groupBy("doc_id", "span_no")
        .agg(*aliased_columns(span="struct(min(start) AS start, max(end) AS end)"))
        .drop("span_no")
    )
