"""Tests for spaced-seed matching against brute-force alignment. Benchmark items are synthetic."""

from itertools import combinations
from random import Random

import pytest

from gaugeline.llm import jobs
from gaugeline.llm.corpus import read_table
from gaugeline.llm.decontamination import (
    SpacedSeeds,
    find_benchmark_overlaps,
    summarize_contamination,
)
from tests.compare import collect_tuples
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_words,
    prose,
    with_dirty_data,
)


def items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def test_rejects_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss a window"):
        SpacedSeeds(masks=("111111",))


def test_tolerates_any_two_substitutions_and_handles_edge_cases(spark):
    item = prose("item", 40)
    short_item = prose("short", 9)
    window = " ".join(item.split()[20:33])
    contaminated = [
        replace_words(window, *positions) for positions in combinations(range(13), 2)
    ]
    contaminated += [
        item.upper().replace(" ", ",\n"),
        f"{prose('long', 30_000)} {window}",
    ]
    clean = [
        None,
        "",
        replace_words(window, 1, 6, 11),
        replace_words(short_item, 8),
        "too short to tell",
        prose(1, 99),
    ]
    docs = documents(
        spark, list(enumerate([*contaminated, f"so {short_item} it is", *clean]))
    )
    benchmark = [
        (7, item),
        (7, item),
        (9, item),
        (None, short_item),
        (1, "too short to tell"),
        (2, None),
    ]

    report = summarize_contamination(with_dirty_data(docs), items(spark, benchmark))
    expected = (
        [(True, 1, "7")] * len(contaminated)
        + [(True, 1, "")]
        + [(False, 0, "")] * len(clean)
    )
    assert collect_by_id(report, "contaminated", "n_overlaps", "items") == dict(
        enumerate(expected)
    )


def test_overlaps_match_brute_force_on_small_vocabulary(large_spark):
    rng = Random(4)
    tokenized_docs, tokenized_items = (
        [rng.choices("ab", k=rng.randint(13, 30)) for _ in range(n)] for n in (25, 6)
    )
    expected = []
    for doc_id, words in enumerate(tokenized_docs):
        for item_id, item in enumerate(tokenized_items):
            for shift in range(-len(item), len(words)):
                positions = range(max(0, -shift), min(len(item), len(words) - shift))
                spans = [
                    (last - first + 1, first)
                    for first, last in combinations(positions, 2)
                    if sum(item[i] != words[i + shift] for i in range(first, last + 1))
                    <= 2
                ]
                length, first = max(spans, default=(0, 0))
                if length >= 13:
                    expected.append((doc_id, item_id, first + shift, first, length))

    docs, benchmark = (
        list(enumerate(map(" ".join, corpus)))
        for corpus in (tokenized_docs, tokenized_items)
    )
    overlaps_df = find_benchmark_overlaps(
        documents(large_spark, docs), items(large_spark, benchmark)
    )
    assert len(expected) > 50 and collect_tuples(overlaps_df) == sorted(expected)


def test_job_flags_documents_that_quote_a_benchmark_item(spark, data_dir, generated):
    tokenized_items = [
        row.text.split() for row in read_table(spark, data_dir, "benchmark").collect()
    ]
    ngrams = {
        " ".join(words[i : i + 11])
        for words in tokenized_items
        for i in range(len(words) - 10)
    }
    normalized = {
        doc_id: " ".join(text.split())
        for doc_id, text in collect_by_id(generated, "text").items()
    }
    expected = {
        doc_id: any(ngram in text for ngram in ngrams)
        for doc_id, text in normalized.items()
    }
    assert (
        collect_by_id(jobs.benchmark_decontamination(spark, data_dir), "contaminated")
        == expected
    )


def test_empty_inputs_report_no_contamination(spark):
    texts = {1: prose(1, 30)}
    assert (
        summarize_contamination(documents(spark, {}), items(spark, texts)).collect()
        == []
    )
    report = summarize_contamination(documents(spark, texts), items(spark, {}))
    assert collect_by_id(report, "contaminated") == {1: False}
