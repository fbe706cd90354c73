from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from playcounts.llm import quality_classifier
from playcounts.llm.additive_model import BoostingParams, fit_additive_model
from playcounts.llm.quality_classifier import (
    fit_quality_model,
    keep_quality_documents,
    score_quality,
)
from playcounts.llm.tasks.features import FEATURES, text_features
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    make_document_rows,
    generate_prose,
    with_conflicting_columns,
    with_edge_case_rows,
)
from tests.support import collect_multiset, create_df, collect_rows


def example(number):
    """Return a synthetic (text, label) pair. Every fourth text has one of three quality defects."""
    text = generate_prose(40 + number * 13 % 200, number)
    if number % 4:
        return text, 1
    return [text.upper(), text.replace(" ", "$$$ "), f"{text[:20]} " * 30][
        number % 3
    ], 0


def make_labels_df(spark, rows):
    return create_df(spark, rows, "doc_id BIGINT, quality INT")


def test_text_features_match_expected_values():
    features = text_features(pa.array(["The cat cat!\n1 # b\n1 # b"]))
    assert dict(zip(FEATURES, features[0])) == pytest.approx(
        {
            "log_words": np.log(10),
            "mean_word_length": 16 / 9,
            "log_words_per_line": np.log(4),
            "stop_word_share": 1 / 9,
            "repeated_word_share": 3 / 9,
            "stutter_share": 0,
            "repeated_trigram_share": 1 / 9,
            "repeated_line_share": 1 / 3,
            "capital_share": 1 / 24,
            "digit_share": 2 / 24,
            "symbol_share": 2 / 24,
            "punctuation_share": 0,
            "exclamation_share": 1 / 24,
        }
    )


def test_text_features_are_independent_of_other_rows_in_batch():
    texts = [
        *EDGE_CASE_TEXTS,
        "a a",
        "a b a",
        "b a b",
        generate_prose(300_000, "long"),
        "a a",
    ]
    unbatched = [text_features(pa.array([text], pa.string()))[0] for text in texts]
    assert np.array_equal(text_features(pa.array(texts)), unbatched)
    assert not np.any(unbatched[:2])


def test_learning_an_interaction_requires_a_pairwise_term():
    features = np.random.default_rng(6).uniform(-1, 1, (6_000, 4))
    labels = ((features[:, 1] > 0.25) ^ (features[:, 3] > 0)).astype(float)

    def fit_and_evaluate(pairs):
        model = fit_additive_model(
            features[:4_000], labels[:4_000], BoostingParams(pairs=pairs)
        )
        return model, np.mean(
            (model.probabilities(features[4_000:]) > 0.5) == labels[4_000:]
        )

    model, accuracy = fit_and_evaluate(pairs=1)
    assert model.terms[-1].features == (1, 3)
    assert accuracy > 0.97
    assert fit_and_evaluate(pairs=0)[1] < 0.7


def test_additive_model_learns_non_monotonic_shape_function():
    rng = np.random.default_rng(7)
    features = rng.uniform(0, 3, (20_000, 1))
    labels = rng.random(20_000) < np.where(np.floor(features[:, 0]) == 1, 0.9, 0.2)
    model = fit_additive_model(
        features, labels.astype(float), BoostingParams(cycles=300)
    )
    probabilities = model.probabilities(np.array([[0.5], [1.5], [2.5]]))
    assert probabilities == pytest.approx([0.2, 0.9, 0.2], abs=0.03)


def test_drops_unlabelled_low_quality_rows_and_preserves_clean_rows(spark):
    texts, true_labels = zip(*map(example, range(400)))
    rows = with_edge_case_rows(make_document_rows(texts))
    edge_case_labels = [(None, 0), (1, None), (2, 7), (3, 1), (5, 0), (999, 0)]
    labels = make_labels_df(spark, [*enumerate(true_labels[:200]), *edge_case_labels])
    documents = with_conflicting_columns(make_documents_df(spark, rows))
    model = fit_quality_model(documents, labels)

    scores = collect_rows(score_quality(documents, model), "text", "score")
    assert len(scores) == len(rows)
    assert all(0 <= score <= 1 for _, score in scores)
    assert dict(scores)[None] == dict(scores)[""]

    filtered_df = keep_quality_documents(documents, model)
    assert filtered_df.dtypes == documents.dtypes
    assert collect_multiset(
        filtered_df.filter("doc_id BETWEEN 200 AND 399"), "doc_id", "score"
    ) == Counter((doc_id, "score") for doc_id in range(200, 400) if true_labels[doc_id])


def test_max_examples_limits_collected_training_rows(spark, monkeypatch):
    monkeypatch.setattr(
        quality_classifier, "fit_additive_model", lambda features, *_: features
    )
    documents = make_documents_df(spark, make_document_rows(["some text"] * 500) * 3)
    labels = make_labels_df(spark, [(doc_id, 1) for doc_id in range(500)])
    assert fit_quality_model(documents, labels, max_examples=50).shape == (
        50,
        len(FEATURES),
    )


def test_handles_empty_labels_or_documents(spark):
    empty_df = make_documents_df(spark, [])
    documents = make_documents_df(spark, make_document_rows(["a", None]))
    untrained_model = fit_quality_model(documents, make_labels_df(spark, []))
    assert collect_rows(score_quality(documents, untrained_model), "score") == [
        (0.5,),
        (0.5,),
    ]
    model = fit_quality_model(empty_df, make_labels_df(spark, [(1, 1)]))
    assert keep_quality_documents(empty_df, model).count() == 0
