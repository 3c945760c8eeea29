"""Tests for suffix sorting via prefix-free parsing and byte deduplication, against brute force."""

from collections import Counter
from hashlib import sha256
from itertools import groupby
from random import Random

import pytest

from gaugeline.llm import jobs
from gaugeline.llm.prefix_free import SuffixOrder
from gaugeline.llm.suffix_dedup import remove_repeated_bytes
from tests.llm.corpora import Texts, collect_by_id, documents, prose, with_dirty_data


def windows(data: bytes, width: int) -> list[bytes]:
    return [data[offset : offset + width] for offset in range(len(data) - width + 1)]


def brute_force(texts: Texts, width: int) -> dict[int, tuple[int, list, bytes]]:
    encoded = {doc_id: (text or "").encode() for doc_id, text in texts.items()}
    window_counts = Counter(
        hash(window) for data in encoded.values() for window in windows(data, width)
    )
    results = {}
    for doc_id, data in encoded.items():
        duplicate_mask = bytearray(len(data))
        for offset, window in enumerate(windows(data, width)):
            if window_counts[hash(window)] > 1:
                duplicate_mask[offset : offset + width] = b"\1" * width
        runs = [
            list(run)
            for is_duplicate, run in groupby(
                range(len(data)), duplicate_mask.__getitem__
            )
            if is_duplicate
        ]
        kept_bytes = bytes(
            byte
            for byte, is_duplicate in zip(data, duplicate_mask, strict=True)
            if not is_duplicate
        )
        results[doc_id] = (
            len(data),
            [(run[0], run[-1] + 1) for run in runs],
            kept_bytes,
        )
    return results


@pytest.mark.parametrize("depth", [1, 7, 8, 9, 40, 150])
@pytest.mark.parametrize(
    "alphabet", [b"a", b"\0\1", b"ab\xff", bytes(range(256))], ids=len
)
def test_suffix_order_and_duplicate_flags_match_brute_force(alphabet, depth):
    rng = Random(depth)
    patterns = [
        bytes(rng.choices(alphabet, k=size)) for size in (1, 3, 20, 90, depth, 400)
    ]
    texts = [
        b"".join([patterns[4], *rng.choices(patterns, k=i % 9)]) for i in range(25)
    ]
    suffixes = [window for text in texts for window in windows(text, depth)]
    suffix_counts = Counter(suffixes)

    result = SuffixOrder(texts, depth)
    assert [suffixes[i] for i in result.order] == sorted(suffixes)
    assert result.repeated().tolist() == [
        suffix_counts[suffix] > 1 for suffix in suffixes
    ]


def test_removes_exactly_the_duplicate_bytes_in_edge_cases(spark):
    passage = prose("passage", 200, "ba ke mi lo tu")
    split_passage = prose("halves", 70)
    texts = {
        1: f"<{passage[:400]}>",
        2: f"({passage[:400]})",
        3: f"<{passage[500:899]}>",
        4: f"({passage[500:899]})",
        5: "a" * 400,
        6: "b" * 401,
        7: split_passage[:250],
        8: split_passage[250:],
        9: split_passage,
        10: f"é{prose('cut', 90)}é",
        11: f"©{prose('cut', 90)}è",
        12: prose("long", 40_000)
        + prose("tail", 80)
        + " and again "
        + prose("tail", 80),
        13: "\0xy" * 5000,
        14: "",
        -15: None,
    }
    result = remove_repeated_bytes(with_dirty_data(documents(spark, texts)))

    expected = brute_force(texts, 400)
    assert collect_by_id(result, "n_bytes", "spans", "kept") == expected
    assert [doc_id for doc_id, (_, spans, _) in expected.items() if spans] == [
        1,
        2,
        6,
        10,
        11,
        12,
        13,
    ]


def test_skewed_anchors_are_split_across_shards_without_missing_duplicates(large_spark):
    shared_text, rng = prose("shared", 12), Random(1)
    texts = {
        doc_id: prose(doc_id % 40, 8)
        + shared_text[rng.randrange(30) :]
        + prose(-doc_id % 25, 8)
        + "z" * doc_id
        for doc_id in range(90)
    }
    result = remove_repeated_bytes(
        documents(large_spark, texts), min_bytes=60, shard_bytes=100
    )
    assert collect_by_id(result, "n_bytes", "spans", "kept") == brute_force(texts, 60)


def test_job_reports_sizes_and_digests(spark, data_dir, generated):
    expected = {
        doc_id: (
            size,
            size - len(kept_bytes),
            len(spans),
            sha256(kept_bytes).hexdigest(),
        )
        for doc_id, (size, spans, kept_bytes) in brute_force(
            collect_by_id(generated, "text"), 400
        ).items()
    }
    result = jobs.suffix_array_dedup(spark, data_dir)
    assert (
        collect_by_id(result, "n_bytes", "n_removed", "n_spans", "kept_sha256")
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_bytes(documents(spark, {})).collect() == []
