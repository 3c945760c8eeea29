"""Tests for language identification on held-out texts. The languages are synthetic."""

import numpy as np
import pytest

from gaugeline.llm import jobs
from gaugeline.llm.language_id import (
    OneVsOneClassifier,
    extract_features,
    identify_languages,
    train_classifier,
)
from tests.llm.corpora import collect_by_id, documents, prose, with_dirty_data

# The first three languages differ by a single syllable.
SYLLABLES = {
    "es": "la de que ra to ción",
    "pt": "la de que ra to ção",
    "it": "la de que ra to zio",
    "de": "sch ein ung ver ge",
    "zz": "語 言 文 字",
}


def make_labelled_rows(seeds: range, num_words: int) -> list[tuple]:
    texts = [
        (prose(seed, num_words, syllables), lang)
        for seed in seeds
        for lang, syllables in SYLLABLES.items()
    ]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


@pytest.fixture(scope="module")
def classifier(spark):
    rows = [
        *make_labelled_rows(range(40), 60),
        (-1, "no label", None),
        (-2, None, "fr"),
        (-3, "1 + 1", "fr"),
    ]
    return train_classifier(
        with_dirty_data(documents(spark, rows)), sample_per_language=30
    )


def test_distinguishes_languages_within_a_family(spark, classifier):
    assert classifier.families.labels == ["germanic", "only zz", "romance"]
    assert classifier.languages["romance"].labels == ["es", "it", "pt"]
    assert len(classifier.languages["romance"].weights) == 3

    held_out = make_labelled_rows(range(100, 130), 12)
    mislabelled = documents(
        spark, [(doc_id, text, "de") for doc_id, text, _ in held_out]
    )
    predictions = collect_by_id(
        identify_languages(mislabelled, classifier), "lang_pred"
    )
    assert predictions == {doc_id: lang for doc_id, _, lang in held_out}


def test_texts_without_letters_are_undetermined_and_long_texts_are_not_truncated(
    spark, classifier
):
    long_text = (
        f"{prose(1, 5000, SYLLABLES['es'])} {prose(2, 150_000, SYLLABLES['de'])}"
    )
    docs = with_dirty_data(
        documents(spark, {1: None, 2: "", 3: "12 ½ … 😀", 4: long_text})
    )
    predictions = collect_by_id(
        identify_languages(docs, classifier), "lang_pred", "score"
    )
    assert predictions == {
        **dict.fromkeys([1, 2, 3], ("und", 0)),
        4: ("de", pytest.approx(1, abs=0.1)),
    }


def test_tie_resolves_to_first_label():
    indices, values = extract_features("anything")
    model = OneVsOneClassifier(["a", "b"], np.zeros((1, indices.max() + 1)))
    assert model.decide((indices, values)) == ("a", 0.5)


def test_job_is_accurate_on_held_out_documents(spark, data_dir, generated):
    rows = jobs.language_id(spark, data_dir).join(generated, "doc_id").collect()
    is_correct = [row.lang_pred == row.lang for row in rows if row.held_out]
    assert len(rows) == generated.count() and all(0 <= row.score <= 1 for row in rows)
    assert len(is_correct) > len(rows) / 5 and np.mean(is_correct) > 0.99


def test_classifier_trained_on_empty_input_predicts_undetermined(spark):
    empty_df = documents(spark, {})
    empty_model = train_classifier(empty_df)
    assert identify_languages(empty_df, empty_model).collect() == []
    assert empty_model.classify("some text") == ("und", 0)
