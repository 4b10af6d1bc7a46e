from __future__ import annotations

import numpy as np
import pytest

from roamlake.llm import language
from roamlake.llm.ftrl import Ftrl, fit_temperature, softmax
from tests.llm.corpus import (
    SYLLABLES,
    documents,
    make_edge_case_rows,
    check_and_collect,
    generate_text,
    assert_same_rows,
)

RESULT_COLUMNS = ("lang_pred", "score")


def make_labelled_rows(rows_per_language, words, seed):
    return [
        (doc_id, generate_text(words, (seed, doc_id), lang), lang)
        for doc_id in range(rows_per_language)
        for lang in SYLLABLES
    ]


@pytest.fixture(scope="module")
def model(spark):
    rows = [
        *make_labelled_rows(200, 30, "training"),
        *make_edge_case_rows(),
        (1, "1234 !", "digits"),
    ]
    return language.train(documents(spark, rows), examples_per_language=120)


def test_classifies_unseen_texts(spark, model):
    predictions = check_and_collect(
        language.identify_language(
            documents(spark, make_labelled_rows(100, 6, "unseen")), model
        ),
        "lang",
        *RESULT_COLUMNS,
    )
    assert np.mean([lang == lang_pred for lang, lang_pred, _ in predictions]) >= 0.99
    assert 0.85 < np.mean([score for *_, score in predictions]) < 1


def test_model_is_sparse_and_calibrated(model):
    assert model.languages == ["de", "en", "fi"] and model.temperature != 1
    seen_mask = model.idf < model.idf.max()
    assert (
        not model.weights[~seen_mask].any()
        and 0 < np.count_nonzero(model.weights) < model.weights[seen_mask].size
    )


def test_edge_case_rows(spark, model):
    rows = [*make_edge_case_rows(), (1, "12 + 3 = ²"), (2, "Всё это кириллица")]
    docs_df = documents(spark, rows, *RESULT_COLUMNS)
    predictions = check_and_collect(
        language.identify_language(docs_df, model),
        "doc_id",
        "text",
        "lang",
        *RESULT_COLUMNS,
    )
    assert_same_rows([row[:2] for row in predictions], [row[:2] for row in rows])
    for _, text, lang, lang_pred, score in predictions:
        if any(map(str.isalpha, text or "")):
            assert lang_pred in ([lang] if lang else SYLLABLES) and 1 / 3 <= score <= 1
        else:
            assert (lang_pred, score) == ("und", 0)
    identified = check_and_collect(
        language.drop_unidentified(docs_df, model, 0.65), "doc_id", "text"
    )
    assert_same_rows(identified, [row[:2] for row in predictions if row[-1] >= 0.65])
    assert 2 not in dict(identified) and 903 in dict(identified)


def test_insufficient_training_data(spark):
    docs_df = documents(spark, [(1, "word"), (2, "?")])
    empty_model, single_lang_model = (
        language.train(documents(spark, rows)) for rows in ([], [(1, "hello", "en")])
    )
    assert check_and_collect(
        language.identify_language(docs_df, empty_model), *RESULT_COLUMNS
    ) == [("und", 0), ("und", 0)]
    assert check_and_collect(
        language.drop_unidentified(docs_df, empty_model, 0.5), "doc_id"
    ) == [(1,)]
    assert check_and_collect(
        language.identify_language(docs_df, single_lang_model), *RESULT_COLUMNS
    ) == [("en", 1), ("und", 0)]
    assert (
        check_and_collect(
            language.identify_language(documents(spark, []), single_lang_model),
            *RESULT_COLUMNS,
        )
        == []
    )


def test_chunking_preserves_ngram_counts(monkeypatch):
    text = generate_text(60, "chunks", "de")
    features, counts = language.gram_counts(text)
    assert counts.sum() == 3 * len(text) + 3
    monkeypatch.setattr(language, "CHUNK_CHARS", 50)
    np.testing.assert_equal(language.gram_counts(text), (features, counts))


def test_unregularized_ftrl_matches_adagrad():
    rng = np.random.default_rng(0)
    learner = Ftrl(alpha=0.5, beta=1, l1=0, l2=0)
    state = np.zeros((4, 2, 3))
    weights = np.zeros((4, 3))
    squared_grad_sum = np.zeros((4, 3))
    for values, label in zip(rng.normal(size=(50, 4)), rng.integers(3, size=50)):
        learner.learn(state, np.arange(4), values, label)
        gradient = np.outer(values, softmax(values @ weights) - np.eye(3)[label])
        squared_grad_sum += gradient**2
        weights -= 0.5 / (1 + np.sqrt(squared_grad_sum)) * gradient
    np.testing.assert_allclose(learner.weights(state), weights)


def test_temperature_scaling_corrects_overconfidence():
    rng = np.random.default_rng(0)
    logits = 2 * rng.normal(size=(4_000, 3))
    labels = (logits + rng.gumbel(size=logits.shape)).argmax(axis=1)
    assert fit_temperature(3 * logits, labels) == pytest.approx(3, rel=0.1)
