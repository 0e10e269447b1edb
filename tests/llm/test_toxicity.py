import random

import numpy as np
import pytest

from tests.llm.support import collect_by_key, create_df, random_words, random_text
from tillwatch.llm.text_cnn import Architecture, TrainingConfig, TextCnn, train_cnn
from tillwatch.llm.toxicity import SampleLimits, calibrate_thresholds, classify_toxicity

DOCUMENTS = "doc_id bigint, text string, lang string"
LABELS = "doc_id bigint, toxic int"
SMALL_ARCHITECTURE = Architecture(hash_bits=14)
# Made-up words that stand in for real insults.
TOXIC_WORDS = ["blarg", "Snerk", "zorpling", "quux!"]


def text_of(doc_id):
    words = random_words(doc_id, 20 + doc_id % 90, vocabulary=500)
    if doc_id % 5 == 0:
        words[3], words[-2] = random.Random(doc_id).sample(TOXIC_WORDS, 2)
    return " ".join(words)


def test_classifies_holdout_and_edge_case_documents_on_full_text(spark):
    rows = [(n, text_of(n), ["en", "fr", None][n % 3]) for n in range(900)]
    long_text = random_text(0, 100_000, vocabulary=500)
    rows += [(900, None, None), (901, "", "en"), (902, long_text, "en")]
    rows += [(903, f"{long_text} BLARG snerk", "xx")]
    labels = [(n, int(n % 5 == 0)) for n in range(600)]
    labels += [(0, 1), (700, None), (5000, 1), (None, 1)]
    documents_df = create_df(spark, [*rows, rows[0], (None, "blarg", "en")], DOCUMENTS)
    limits = SampleLimits(rows_per_class=300)
    predictions = collect_by_key(
        "doc_id",
        classify_toxicity(
            documents_df, create_df(spark, labels, LABELS), limits, SMALL_ARCHITECTURE
        ),
    )

    assert len(predictions) == 904 and all(
        0 <= row.score <= 1 for row in predictions.values()
    )
    assert {n for n in range(600, 904) if predictions[n].rejected} == {
        *range(600, 900, 5),
        903,
    }
    assert (
        predictions[900].score == predictions[901].score
        and predictions[903].threshold == 0.5
    )


@pytest.mark.parametrize("rows", [[], [(1, "blarg", "en"), (2, None, None)]])
def test_rejects_no_documents_without_labels(spark, rows):
    documents_df = create_df(spark, rows, DOCUMENTS)
    labels_df = create_df(spark, [], LABELS)
    predictions_df = classify_toxicity(
        documents_df, labels_df, architecture=SMALL_ARCHITECTURE
    )
    assert [row.rejected for row in predictions_df.collect()] == [False] * len(rows)


def test_per_language_thresholds_separate_classes(spark):
    scores = {"en": (0.1, 0.9), "fr": (0.705, 0.9), "de": (0.1, 0.205)}
    rows = [
        (lang, scores[lang][toxic], toxic) for lang in scores for toxic in (False, True)
    ] * 20
    scored_df = create_df(
        spark, [*rows, ("rare", 0.9, False)], "lang string, score double, toxic boolean"
    )
    thresholds = dict(calibrate_thresholds(scored_df).collect())
    assert thresholds == {"en": 0.5, "fr": 0.71, "de": 0.2, "rare": 0.5}


def test_pruning_and_serialization_preserve_scores():
    encoded_texts = [
        SMALL_ARCHITECTURE.encode(text)
        for text in (*map(text_of, range(200)), random_text(1, 50), None)
    ]
    model = train_cnn(encoded_texts[:100], np.arange(100) % 5 == 0, SMALL_ARCHITECTURE)
    loaded_model = TextCnn.from_bytes(model.pruned().to_bytes(), SMALL_ARCHITECTURE)
    assert len(loaded_model.embeddings) < len(model.embeddings) / 10
    assert list(map(loaded_model.probability, encoded_texts)) == list(
        map(model.probability, encoded_texts)
    )


def test_training_step_matches_numerical_gradient():
    encoded_texts = [SMALL_ARCHITECTURE.encode(text_of(n)) for n in range(50)]
    model = train_cnn(
        encoded_texts,
        np.arange(50) % 5 == 0,
        SMALL_ARCHITECTURE,
        TrainingConfig(epochs=0),
    )
    model.embeddings = np.random.default_rng(0).normal(0, 0.02, model.embeddings.shape)
    model.kernels = [kernel.astype(float) for kernel in model.kernels]
    token_ids = encoded_texts[1]
    weights = [model.embeddings, *model.kernels, model.biases, model.output]
    directions = [
        np.random.default_rng(1).normal(size=array.shape) for array in weights
    ]

    def perturb_and_compute_loss(step):
        for array, direction in zip(weights, directions):
            array += step * direction
        return -np.log(model.probability(token_ids))

    numerical_derivative = (
        perturb_and_compute_loss(1e-8) - perturb_and_compute_loss(-1e-8)
    ) / 1e-8
    initial_weights = [array.copy() for array in weights]
    model.learn(token_ids, True, TrainingConfig(embedding_rate=1, filter_rate=1))
    analytic_derivative = sum(
        np.vdot(old - new, d)
        for old, new, d in zip(initial_weights, weights, directions)
    )
    assert analytic_derivative == pytest.approx(numerical_derivative, rel=1e-3)
