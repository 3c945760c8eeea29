"""Tests for sketch estimates of Jaccard similarity and near-duplicate groups against brute force."""

import re
from itertools import combinations
from random import Random

import numpy as np
import pytest

from gaugeline.llm import jobs
from gaugeline.llm.near_dedup import SimilarityConfig, find_near_duplicates
from gaugeline.llm.sketching import compute_sketches, splitmix64
from tests.llm.corpora import (
    Texts,
    collect_by_id,
    documents,
    replace_words,
    prose,
    with_dirty_data,
)

COLUMNS = ("n_shingles", "component_id", "kept")


def brute_force(
    texts: Texts, threshold_percent: int
) -> dict[int, tuple[int, int, bool]]:
    shingles = {}
    for doc_id, text in texts.items():
        words = re.findall(rb"\S+", (text or "").encode().lower())
        shingles[doc_id] = {
            tuple(words[i : i + 5]) for i in range(max(len(words) - 4, bool(words)))
        }
    components = {doc_id: {doc_id} for doc_id in texts}
    for left_id, right_id in combinations(texts, 2):
        overlap = len(shingles[left_id] & shingles[right_id])
        if overlap and 100 * overlap >= threshold_percent * len(
            shingles[left_id] | shingles[right_id]
        ):
            merged = components[left_id] | components[right_id]
            components |= dict.fromkeys(merged, merged)
    return {
        doc_id: (len(shingles[doc_id]), min(members), doc_id == min(members))
        for doc_id, members in components.items()
    }


@pytest.mark.parametrize("size", [2, 20, 2000])
def test_sketches_have_no_empty_bins_and_are_as_accurate_as_minhash(size):
    elements = splitmix64(np.arange(200 * 2 * size, dtype=np.uint64)).reshape(200, -1)
    left_sketches = compute_sketches(list(elements[:, : 3 * size // 2]), 160)
    right_sketches = compute_sketches(list(elements[:, size // 2 :]), 160)
    estimates = (left_sketches == right_sketches).mean(axis=1)

    assert left_sketches.max() < np.iinfo(np.uint64).max
    assert estimates.mean() == pytest.approx(0.5, abs=0.01)
    assert estimates.std() < 1.15 * np.sqrt(0.25 / 160)


def test_handles_edge_case_texts_and_threshold_boundary(spark):
    base_words = prose("base", 104).split()
    long_text = prose("long", 30_000)
    texts = dict(
        enumerate(
            [None, None, "", " \n", "Two Words", "two\twords ", "two", "É", "é"], -4
        )
    )
    texts |= {
        10: " ".join(base_words),
        11: " ".join(base_words[:84]),
        12: " ".join(base_words[21:]),
    }
    texts |= {
        20: long_text,
        21: replace_words(long_text, 29_000),
        22: long_text[: len(long_text) // 2],
        23: "la " * 900,
    }

    expected = brute_force(texts, 80)
    assert (
        collect_by_id(
            find_near_duplicates(with_dirty_data(documents(spark, texts))), *COLUMNS
        )
        == expected
    )
    assert [doc_id for doc_id, (_, _, is_kept) in expected.items() if not is_kept] == [
        1,
        11,
        21,
    ]


def test_skewed_buckets_preserve_connected_components(large_spark):
    rng = Random(5)
    base_text = prose("crowd", 150)
    passage = prose("passage", 90)
    texts = [
        replace_words(base_text, *rng.sample(range(150), 1 + i % 4), tag=f"e{i}")
        for i in range(80)
    ]
    texts += [
        replace_words(text, rng.randrange(150), tag="again") for text in texts[::3]
    ]
    texts += [f"{passage} {prose(i // 2, 25)} end{i}" for i in range(40)]
    texts += [
        replace_words(prose("chain", 150), *range(0, 12 * step, 6))
        for step in range(12)
    ]
    texts = dict(enumerate(rng.sample(texts, len(texts)) + [passage] * 60))

    result = find_near_duplicates(
        documents(large_spark, texts), SimilarityConfig(85, tile_shingles=1500)
    )
    assert collect_by_id(result, *COLUMNS) == brute_force(texts, 85)


def test_job_matches_brute_force(spark, data_dir, generated):
    expected = brute_force(collect_by_id(generated, "text"), 85)
    assert collect_by_id(jobs.near_dedup(spark, data_dir), *COLUMNS) == expected


def test_empty_input_returns_no_rows(spark):
    assert find_near_duplicates(documents(spark, {})).collect() == []
