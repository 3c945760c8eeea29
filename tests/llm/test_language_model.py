"""Tests for the maximum-entropy model: exact counts, normalization and gains on held-out text."""

from random import Random

import numpy as np
import pytest

from gaugeline.llm import jobs
from gaugeline.llm.language_model import slot_bits, train_language_model
from gaugeline.llm.maxent import FactoredSoftmax, assign_frequency_bins, init_weights
from gaugeline.llm.statements import UNIGRAM_SCORES_SQL
from tests.llm.corpora import (
    assert_matches_duckdb,
    collect_by_id,
    documents,
    prose,
    with_dirty_data,
)


@pytest.fixture
def softmax() -> FactoredSoftmax:
    frequencies = 1e4 / np.arange(1, 701)
    shape = init_weights(4).shape
    weights = np.random.default_rng(0).normal(0, 0.3, shape).astype(np.float32)
    return FactoredSoftmax(frequencies, assign_frequency_bins(frequencies), weights)


def test_next_word_probabilities_sum_to_one(softmax):
    frequencies = 1e4 / np.arange(1, 701)
    token_ids = np.array([[5, 80, 2, word_id] for word_id in range(700)], np.uint32)
    lift = softmax.log10_lift(token_ids.reshape(-1), np.full(700, 4))[3::4]
    assert (10**lift * frequencies / frequencies.sum()).sum() == pytest.approx(
        1, abs=1e-5
    )


def test_gradient_equals_observed_minus_expected_counts(softmax):
    token_ids = np.random.default_rng(1).integers(0, 700, 60).astype(np.uint32)
    lengths = np.array([20, 40])
    counts = np.zeros((2, *softmax.weights.shape), np.float32)
    softmax.add_counts(token_ids, lengths, counts)
    gradient = counts[0] - counts[1]

    initial_lift = softmax.log10_lift(token_ids, lengths).sum()
    softmax.weights += 1e-3 * gradient
    gain = (softmax.log10_lift(token_ids, lengths).sum() - initial_lift) * np.log(10)
    assert gain == pytest.approx(1e-3 * (gradient**2).sum(), rel=0.01)


def test_job_matches_reference_sql_and_beats_unigram_baseline_on_held_out_text(
    spark, data_dir, generated
):
    scores = jobs.language_model_scores(spark, data_dir)
    held_out = scores.filter("held_out")
    assert_matches_duckdb(
        scores, UNIGRAM_SCORES_SQL, documents=generated, held_out=held_out
    )
    beats_baseline = [row.score > row.base_score for row in held_out.collect()]
    assert 100 < len(beats_baseline) < 200 and np.mean(beats_baseline) > 0.8


def test_learns_word_order_and_skip_grams_and_scores_edge_cases(large_spark):
    rng = Random(2)

    def generate_trigrams(last_words: str) -> str:
        """Generate trigrams whose last word depends only on the first; the middle one is random."""
        indices = rng.choices([0, 1], k=40)
        return " ".join(
            f"{'ab'[i]} w{rng.randrange(500)} {last_words[i]}" for i in indices
        )

    training = {doc_id: generate_trigrams("xy") for doc_id in range(150)} | {
        150: None,
        151: " A\tÉ ",
    }
    held_out = {
        200: generate_trigrams("xy"),
        201: generate_trigrams("yx"),
        202: "",
        203: None,
        204: prose(0, 80_000),
    }
    docs = documents(large_spark, training | held_out)
    model = train_language_model(
        with_dirty_data(documents(large_spark, training)), steps=3, head_words=300
    )
    scores = model.score(with_dirty_data(docs)).selectExpr(
        "*", "doc_id >= 200 AS held_out"
    )

    assert_matches_duckdb(
        scores, UNIGRAM_SCORES_SQL, documents=docs, held_out=scores.filter("held_out")
    )
    gains = collect_by_id(
        scores.selectExpr("doc_id", "score - base_score AS gain"), "gain"
    )
    assert (
        gains[200] > gains[201] + 10
        and gains[202] == gains[203]
        and np.isfinite(gains[204])
    )


def test_model_trained_on_empty_input_gives_zero_log_probability(spark):
    model = train_language_model(documents(spark, {}))
    assert model.score(documents(spark, {})).collect() == []
    scores = collect_by_id(
        model.score(documents(spark, {1: "a b"})), "n_tokens", "n_known", "score"
    )
    assert scores == {1: (3, 0, pytest.approx(0, abs=1e-4))}


def test_words_outside_head_vocabulary_are_distinguished_as_context(spark):
    training = {
        doc_id: f"rare{doc_id % 20} {'xy'[doc_id % 2]}" for doc_id in range(1000)
    }
    model = train_language_model(documents(spark, training), steps=2, head_words=3)
    assert set(model.head) == {b"", b"x", b"y"}
    texts = {0: "rare0 x", 1: "rare1 x", 2: "rare1 y", 3: "rare0 y"}
    scores = collect_by_id(model.score(documents(spark, texts)), "score")
    assert scores[0] > scores[1] + 0.1 and scores[2] > scores[3] + 0.1


def test_weight_table_scales_with_corpus_size():
    assert [slot_bits(1 << power) for power in (0, 28, 29, 32)] == [11, 16, 17, 20]
