"""Test the language and quality models: numerical correctness, held-out accuracy, edge cases."""

import math

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    create_df,
    junk,
    prose,
    load_test_table,
    with_conflicting_columns,
)
from tests.support import data_folder
from wardline.llm import quality, queries
from wardline.llm.language import Landmarks, fit_language_model, ngram_bitmaps
from wardline.llm.passages import FEATURE_COUNT, passage_features

LANGUAGE_SCHEMA = "doc_id long, text string, lang string"
LABEL_SCHEMA = "doc_id long, label int"


def test_kernel_matches_cosine_similarity_of_ngram_sets():
    texts = ["banana", "Bandana", "é", "", "a", "nab"]
    encoded = [text.lower().encode() for text in texts]
    ngrams = [
        {b[i : i + n] for n in (1, 2, 3) for i in range(len(b) - n + 1)}
        for b in encoded
    ]
    expected = [
        [len(a & b) / math.sqrt(len(a) * len(b) or 1) for b in ngrams] for a in ngrams
    ]
    landmarks = Landmarks.of(ngram_bitmaps(pa.array(texts), 3), 3)
    kernel = landmarks.products(pa.array(texts), landmarks.matrix().T)
    assert kernel == pytest.approx(np.array(expected), abs=1e-6)


def test_language_model_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["lang"] for row in load_test_table("documents")}
    rows = queries.predicted_languages(spark, data_folder("sf0.01")).collect()
    is_correct = [row.lang_pred == labels[row.doc_id] for row in rows if row.held_out]
    assert len(rows) == len(labels) and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > 200 and np.mean(is_correct) >= 0.97


def test_language_model_handles_edge_case_rows(spark):
    rows = [(i, prose(i, 5 + i, lang), lang) for i in range(40) for lang in SYLLABLES]
    rows += [(None, text, None) for text in EDGE_CASE_TEXTS] + [
        (1, "123", "digits"),
        rows[0],
    ]
    model = fit_language_model(
        with_conflicting_columns(create_df(spark, rows, LANGUAGE_SCHEMA)), 30
    )
    assert model.languages == sorted(SYLLABLES) and len(model.coefficients) <= 90

    test_rows = [
        (prose(99, size, lang), lang) for lang in SYLLABLES for size in (8, 50_000)
    ]
    test_rows += [(text, "und") for text in (None, "", "12 + 3 😀")]
    predictions = create_df(spark, test_rows, "text string, lang string").select(
        model.predict(F.col("text"))
    )
    predictions = [row[0] for row in predictions.collect()]
    assert [prediction.lang for prediction in predictions] == [
        lang for _, lang in test_rows
    ]
    assert [prediction.score for prediction in predictions[-3:]] == [0, 0, 0]


def test_models_fit_on_empty_input_return_defaults(spark):
    empty_df = create_df(spark, [], LANGUAGE_SCHEMA)
    language = fit_language_model(empty_df).predict(F.col("text"))
    score = quality.fit_quality_model(
        empty_df, create_df(spark, [], LABEL_SCHEMA)
    ).score(F.col("text"))
    assert tuple(
        create_df(spark, [(1, "word")]).select(language.lang, score).first()
    ) == ("und", 0.5)
    assert empty_df.select(language, score).collect() == []


def test_quality_model_held_out_accuracy(spark):
    labels = {row["doc_id"]: row["quality"] for row in load_test_table("labels")}
    rows = queries.quality_scores(spark, data_folder("sf0.01")).collect()
    held_out = [
        (labels[r.doc_id], r.predicted)
        for r in rows
        if r.held_out and r.doc_id in labels
    ]
    assert len(rows) == len(load_test_table("documents"))
    assert np.mean([predicted for label, predicted in held_out if label == 1]) >= 0.98
    assert np.mean([predicted for label, predicted in held_out if label == 0]) <= 0.1


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(1)
    weights = quality.initial_weights(rng) | {
        "head": rng.normal(size=quality.ENCODING_SIZE)
    }
    features = rng.normal(size=(9, FEATURE_COUNT))
    bag_sizes = np.array([1, 5, 3])
    labels = np.array([1.0, 0.0, 1.0])

    def loss(overrides: dict) -> float:
        score = quality.forward(weights | overrides, features, bag_sizes).score
        return -np.mean(np.log(np.where(labels == 1, score, 1 - score)))

    for name, gradient in quality.gradients(
        weights, features, bag_sizes, labels
    ).items():
        step = 1e-6 * rng.normal(size=gradient.shape)
        loss_delta = loss({name: weights[name] + step}) - loss(
            {name: weights[name] - step}
        )
        assert loss_delta == pytest.approx(2 * (gradient * step).sum(), rel=1e-4), name


def test_attention_focuses_on_low_quality_passage():
    texts = [prose(i, 600) + (f" {junk(i, 30)}" if i % 2 else "") for i in range(122)]
    labels = np.array([1.0, 0.0] * 60)
    weights = quality.train_bags(
        *passage_features(pa.array(texts[:120])), labels, 300, seed=0
    )
    output = quality.forward(weights, *passage_features(pa.array(texts[120:])))
    assert (
        output.score[0] > 0.9 and output.score[1] < 0.1 and output.attention[-1] > 0.5
    )


def test_passage_features_are_independent_of_batching():
    texts = [prose(1, 200), *EDGE_CASE_TEXTS, prose(1, 200), junk(2, 9)]
    unbatched = [passage_features(pa.array([text], pa.string()))[0] for text in texts]
    assert np.array_equal(passage_features(pa.array(texts))[0], np.vstack(unbatched))


def test_quality_model_handles_edge_case_rows(spark):
    rows = [(i, (junk if i % 3 == 0 else prose)(i, 80)) for i in range(60)]
    labels = [(i, int(i % 3 > 0)) for i in range(60)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, 100),
        (200, prose(7, 50_000)),
        (None, junk(8, 70)),
        rows[1],
    ]
    labels += [
        (None, 1),
        (100, 0),
        (101, None),
        (102, 7),
        (200, 1),
        (999, 0),
        labels[1],
    ]
    docs = with_conflicting_columns(create_df(spark, rows))
    model = quality.fit_quality_model(
        docs, create_df(spark, labels, LABEL_SCHEMA), max_passages=500
    )
    scored_rows = docs.select("doc_id", model.score(F.col("text"))).collect()
    scores = dict(scored_rows)
    assert len(scored_rows) == len(rows) and all(
        0 <= score <= 1 for score in scores.values()
    )
    assert scores[100] == scores[101] and scores[200] > 0.7 and scores[None] < 0.3
