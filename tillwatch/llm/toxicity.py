"""Classify toxic documents using a CNN and per-language thresholds.

The network is trained on a bounded sample of the labelled documents, with text as its only input.
Every document is scored without truncation. All labelled documents outside the sample are then
used to calibrate the rejection threshold for each language.
"""

import math
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from tillwatch.functions.sql import aliased_columns, parse_expressions
from tillwatch.llm.batches import map_texts, sanitize_texts
from tillwatch.llm.relational import join_lookup, deduplicate_by_key
from tillwatch.llm.text_cnn import Architecture, TextCnn, train_cnn
from tillwatch.sources.scratch import materialize

DEFAULT_THRESHOLD = 0.5

_THRESHOLD_STEPS = 100
# Regularization penalty, in errors per unit of distance from the default threshold.
_ERRORS_PER_UNIT = 10


@dataclass(frozen=True)
class SampleLimits:
    """Per-class limits on the training sample, which bound the data loaded into a single task.

    One in ``calibration_folds`` distinct texts is always held out, so calibration data remains
    even if all other texts fit in the sample.
    """

    rows_per_class: int = 6_000
    bytes_per_class: int = 32 << 20
    calibration_folds: int = 10


def classify_toxicity(
    documents: DataFrame,
    labels: DataFrame,
    limits: SampleLimits = SampleLimits(),
    architecture: Architecture = Architecture(),
) -> DataFrame:
    """Train on ``labels`` (``doc_id``, ``toxic``) and classify ``documents``.

    ``documents`` needs ``doc_id``, ``text`` and ``lang``. Returns one row per document:
    ``doc_id``, ``lang``, ``score`` from 0 to 1, the language's ``threshold``, and ``rejected``
    (``score >= threshold``).

    Null texts are scored as empty strings. Null languages and languages without labels use
    ``DEFAULT_THRESHOLD``. Null labels and labels for unknown documents are ignored. Unless both
    classes remain, all scores are equal, and without toxic examples they are low. Invalid UTF-8
    is replaced with U+FFFD. Both inputs are deduplicated on ``doc_id`` by ``deduplicate_by_key``.
    """
    texts = deduplicate_by_key(
        documents.selectExpr("bigint(doc_id) AS doc_id", "text", "lang"), "doc_id"
    )
    valid_labels = labels.filter("toxic IS NOT NULL").selectExpr(
        "doc_id", "boolean(toxic) AS toxic"
    )
    labelled = join_lookup(
        texts, deduplicate_by_key(valid_labels, "doc_id"), ["doc_id"], "inner"
    )
    sampling_cols = aliased_columns(
        ticket="xxhash64(text)", n_bytes="coalesce(octet_length(text), 0)"
    )
    labelled = materialize(labelled.select("doc_id", "toxic", *sampling_cols))

    sample = materialize(_sample_training_texts(labelled, limits))
    network = _fit_network(texts.join(broadcast(sample), "doc_id"), architecture)
    network.intercept += _log_odds(labelled) - _log_odds(sample)
    scores = materialize(score_texts(texts, network))

    holdout = labelled.join(broadcast(sample), "ticket", "left_anti")
    with_thresholds = join_lookup(
        scores, calibrate_thresholds(scores.join(holdout, "doc_id")), ["lang"]
    )
    threshold = f"coalesce(threshold, {DEFAULT_THRESHOLD}D)"
    decision_cols = aliased_columns(
        threshold=threshold, rejected=f"score >= {threshold}"
    )
    return with_thresholds.select("doc_id", "lang", "score", *decision_cols)


def score_texts(df: DataFrame, network: TextCnn) -> DataFrame:
    """Replace the ``text`` column with the network's ``score``.

    The network is sent to every executor. Its architecture bounds its size (34 MiB by default).
    """

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scores = [
                network.probability(words)
                for words in _encode_batch(batch, network.architecture)
            ]
            yield batch.drop_columns("text").append_column(
                "score", pa.array(scores, pa.float64())
            )

    df = df.drop("score")
    return map_texts(
        df,
        score_batches,
        df.drop("text").withColumns(parse_expressions(score="0D")).schema,
    )


def calibrate_thresholds(scored: DataFrame) -> DataFrame:
    """Return the ``threshold`` on ``score`` per ``lang`` that minimizes errors against ``toxic``.

    Distance from the default is penalized, so languages with few labels stay close to it.
    """
    histogram = scored.groupBy(
        "lang", "toxic", *aliased_columns(bin=f"floor(score * {_THRESHOLD_STEPS})")
    )
    steps = expr(f"explode(sequence(1, {_THRESHOLD_STEPS - 1}))")
    threshold = f"step / {_THRESHOLD_STEPS}"
    cost = f"n_errors + {_ERRORS_PER_UNIT} * abs({threshold} - {DEFAULT_THRESHOLD})"
    return (
        histogram.count()
        .withColumn("step", steps)
        .groupBy("lang", "step")
        .agg(*aliased_columns(n_errors="sum(if(toxic = (bin >= step), 0, `count`))"))
        .groupBy("lang")
        .agg(
            *aliased_columns(
                threshold=f"min(struct({cost}, {threshold} AS threshold)).threshold"
            )
        )
    )


def _sample_training_texts(labelled: DataFrame, limits: SampleLimits) -> DataFrame:
    """Sample distinct texts from each class in hash order, up to the row and byte limits."""
    is_eligible = f"pmod(ticket, {limits.calibration_folds}) > 0 AND n_bytes <= {limits.bytes_per_class}"
    deduplicated = labelled.filter(is_eligible).groupBy("toxic", "ticket", "n_bytes")
    deduplicated = deduplicated.agg(*aliased_columns(doc_id="min(doc_id)"))
    toxic, non_toxic = (
        deduplicated.filter(predicate).orderBy("ticket").limit(limits.rows_per_class)
        for predicate in ("toxic", "NOT toxic")
    )
    cumulative_bytes = expr("sum(n_bytes) OVER (PARTITION BY toxic ORDER BY ticket)")
    candidates = toxic.unionByName(non_toxic).withColumn(
        "drawn_bytes", cumulative_bytes
    )
    sample = candidates.filter(f"drawn_bytes <= {limits.bytes_per_class}")
    return sample.select("doc_id", "toxic", "ticket")


def _fit_network(sample: DataFrame, architecture: Architecture) -> TextCnn:
    """Train in a single executor task, so the driver collects only the weights, not the texts."""

    def train(batches: Iterable[pa.RecordBatch]) -> TextCnn:
        texts, labels_by_id = {}, {}
        for batch in batches:
            ids = batch["doc_id"].to_pylist()
            texts.update(zip(ids, _encode_batch(batch, architecture)))
            labels_by_id.update(zip(ids, batch["toxic"].to_pylist()))
        sorted_ids = sorted(texts)
        labels = np.array([labels_by_id[doc_id] for doc_id in sorted_ids], bool)
        return train_cnn(
            [texts[doc_id] for doc_id in sorted_ids], labels, architecture
        ).pruned()

    def train_and_serialize(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        yield pa.record_batch({"weights": [train(batches).to_bytes()]})

    single_partition = sample.select("doc_id", "text", "toxic").repartition(1)
    model_rows = map_texts(
        single_partition, train_and_serialize, "weights binary"
    ).collect()
    return (
        TextCnn.from_bytes(model_rows[0].weights, architecture)
        if model_rows
        else train([])
    )


def _encode_batch(
    batch: pa.RecordBatch, architecture: Architecture
) -> Iterator[np.ndarray]:
    return (architecture.encode(text.as_py()) for text in sanitize_texts(batch["text"]))


def _log_odds(labelled: DataFrame) -> float:
    n_toxic, n_non_toxic = labelled.selectExpr(
        "count_if(toxic)", "count_if(NOT toxic)"
    ).first()
    return math.log((n_toxic + 1) / (n_non_toxic + 1))
