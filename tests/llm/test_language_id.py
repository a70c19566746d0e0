"""Tests for the spectrum kernel and the language classifier."""

import numpy as np
import pyarrow as pa
import pytest

from candlewick.llm.batches import BATCH_BYTES, BATCH_BYTES_CONF_KEY
from candlewick.llm.language_id import (
    SpectrumKernel,
    fit_language_classifier,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.corpora import (
    SYLLABLES,
    documents,
    collect_sorted,
    generate_text,
    with_conflicting_columns,
)


def make_labelled_documents(seeds):
    return [
        (seed, generate_text(3 + seed % 40, seed, lang), lang)
        for lang in SYLLABLES
        for seed in seeds
    ]


@pytest.fixture(scope="module")
def classifier(spark):
    invalid_rows = [(1, None, "null"), (2, "123 !", "digits"), (3, "unlabelled", None)]
    train_df = with_conflicting_columns(
        documents(spark, make_labelled_documents(range(80)) + invalid_rows)
    )
    return fit_language_classifier(train_df, rows_per_language=50, n_landmarks=30)


def test_kernel_matches_normalized_ngram_overlap():
    def extract_ngrams(text):
        encoded = f" {text} ".lower().encode()
        return {
            encoded[i : i + n] for n in (1, 2, 3) for i in range(len(encoded) - n + 1)
        }

    texts = ["banana", "Bandana band", "über", "x"]
    kernel = SpectrumKernel(3, hash_bits=22)
    ngram_sets = list(map(extract_ngrams, texts))
    expected = [
        [len(a & b) / np.sqrt(len(a) * len(b)) for a in ngram_sets] for b in ngram_sets
    ]
    actual = kernel.project(pa.array(texts), kernel.embed(pa.array(texts)))
    np.testing.assert_allclose(actual, expected, rtol=1e-5)


def test_matches_kernel_ridge_regression_when_all_texts_are_landmarks(spark):
    rows = make_labelled_documents(range(6))
    kernel = SpectrumKernel()
    model = fit_language_classifier(documents(spark, rows * 2), kernel, ridge=0.3)
    texts = pa.array([row[1] for row in rows])
    unseen = pa.array([generate_text(9, 99)])
    vectors = kernel.embed(texts)
    labels = [[row[2] == lang for lang in model.languages] for row in rows]
    dual_coefs = np.linalg.solve(
        kernel.project(texts, vectors) + 0.3 * np.eye(len(rows)), labels
    )
    expected = kernel.project(unseen, vectors) @ dual_coefs
    np.testing.assert_allclose(
        kernel.project(unseen, model.weights), expected, atol=1e-4
    )


def test_identifies_language_of_held_out_texts(spark, classifier):
    predictions = identify_languages(
        documents(spark, make_labelled_documents(range(100, 200))), classifier
    ).collect()
    assert classifier.languages == sorted(SYLLABLES)
    assert all(
        row.lang_pred == row.lang and 0.4 < row.score <= 1 for row in predictions
    )


def test_handles_edge_case_rows(spark, classifier):
    mixed_language_text = (
        generate_text(3_000, 1, "ka") + " " + generate_text(100_000, 1, "sch")
    )
    rows = [
        (None, "kami"),
        (1, None),
        (2, ""),
        (3, "12 😀 ?"),
        (4, mixed_language_text),
        *[(5, "да")] * 2,
    ]
    predictions_df = identify_languages(
        with_conflicting_columns(documents(spark, rows)), classifier
    )
    actual = collect_sorted(predictions_df, "doc_id", "lang_pred", "score")
    assert [lang for _, lang, _ in actual] == [
        "ka",
        "und",
        "und",
        "und",
        "sch",
        "жи",
        "жи",
    ]
    assert [score for _, lang, score in actual if lang == "und"] == [0, 0, 0]


def test_filter_drops_documents_with_no_known_language(spark, classifier):
    docs = with_conflicting_columns(
        documents(spark, [generate_text(30, 7), "漢字かな交じり文" * 9, "42", None])
    )
    filtered_df = filter_by_language_score(docs, classifier, min_score=0.35)
    assert filtered_df.dtypes == docs.dtypes and collect_sorted(
        filtered_df, "doc_id"
    ) == [(0,)]


def test_untrained_classifier_predicts_undetermined_and_keeps_prose(spark):
    empty_df = documents(spark, [])
    docs = documents(spark, ["some prose", "42"])
    untrained_model = fit_language_classifier(empty_df)
    assert (
        collect_sorted(identify_languages(docs, untrained_model), "lang_pred", "score")
        == [("und", 0)] * 2
    )
    assert collect_sorted(
        filter_by_language_score(docs, untrained_model, 0.35), "text"
    ) == [("some prose",)]
    assert identify_languages(empty_df, untrained_model).collect() == []


def test_sets_batch_size_limit_in_new_session(spark, classifier):
    session = spark.newSession()
    rows = make_labelled_documents([139])
    predictions_df = identify_languages(documents(session, rows), classifier)
    assert session.conf.get(BATCH_BYTES_CONF_KEY) == str(BATCH_BYTES)
    assert predictions_df.where("lang_pred = lang").count() == len(rows)
