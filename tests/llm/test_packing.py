"""Tests for tokenization and sequence packing: round trips and first-fit against a linear scan."""

import os
from collections import defaultdict
from pathlib import Path
from random import Random
from zlib import crc32

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from gaugeline.llm import jobs
from gaugeline.llm.packing import (
    DEFAULT_TOKENIZER,
    assemble_sequences,
    first_fit,
    pack_documents,
)
from gaugeline.llm.tokenizing import WordwiseTokenizer
from tests.llm.corpora import Texts, collect_by_id, documents, prose, with_dirty_data


def read_tokenizer_file(name: str = DEFAULT_TOKENIZER) -> str:
    return Path(os.environ["TOKENIZER_DIR"], name).read_text("utf-8")


def reference_token_ids(texts: Texts) -> dict[int, list[int]]:
    encode = Tokenizer.from_str(read_tokenizer_file()).encode
    return {
        doc_id: [*encode(text or "", add_special_tokens=False).ids, 0]
        for doc_id, text in texts.items()
    }


def sequence_lengths(chunks: list) -> list[int]:
    """Return the length of each packed sequence, asserting that its chunks are contiguous."""
    lengths = defaultdict(int)
    for chunk in sorted(chunks, key=lambda chunk: chunk.offset):
        assert chunk.offset == lengths[chunk.sequence_id]
        lengths[chunk.sequence_id] += chunk.length
    return list(lengths.values())


@pytest.mark.parametrize("name", [DEFAULT_TOKENIZER, "word_bpe_49k.json"])
def test_wordwise_encoding_matches_reference_tokenizer(name):
    fragments = [
        *"  \n\t\r\0.'<é語😀\x85\xa0 　\x1c",
        " the",
        "'s",
        "12",
        "<|endoftext|>",
        " ©",
    ]
    reference = Tokenizer.from_str(read_tokenizer_file(name))
    wordwise = WordwiseTokenizer(read_tokenizer_file(name))
    rng = Random(0)
    random_batches = [
        ["".join(rng.choices(fragments, k=i % 12)) for i in range(300)]
        for _ in range(3)
    ]
    for batches in ([[""]], [["a "], ["", ""], *random_batches, [" "]]):
        for texts, encoded_batch in zip(
            batches, wordwise.encode([*map(pa.array, batches)]), strict=True
        ):
            expected = [
                reference.encode(text, add_special_tokens=False).ids for text in texts
            ]
            assert [token_ids.tolist() for token_ids in encoded_batch] == expected


@pytest.mark.parametrize("count", [1, 2, 3, 64, 300])
def test_tournament_tree_first_fit_matches_linear_scan(count):
    lengths = sorted(Random(count).choices(range(1, 51), k=count), reverse=True)
    bin_loads, expected = [0] * count, []
    for length in lengths:
        bin_index = next(i for i, load in enumerate(bin_loads) if load + length <= 50)
        expected.append((bin_index, bin_loads[bin_index]))
        bin_loads[bin_index] += length
    assert first_fit(lengths, 50) == expected


def test_packs_every_token_of_edge_case_texts_exactly_once(spark):
    texts = {doc_id: prose(doc_id, doc_id) for doc_id in range(60)}
    texts |= {60: None, 61: prose("long", 20_000), 62: "tie", 63: "tie"}
    options = {"capacity": 64, "group_pieces": 500}
    chunks = sorted(
        pack_documents(with_dirty_data(documents(spark, texts)), **options).collect()
    )

    reconstructed = defaultdict(list)
    expected = reference_token_ids(texts)
    for chunk in chunks:
        assert (chunk.start, chunk.length) == (
            len(reconstructed[chunk.doc_id]),
            len(chunk.ids) // 4,
        )
        assert chunk.doc_tokens == len(expected[chunk.doc_id])
        reconstructed[chunk.doc_id] += np.frombuffer(chunk.ids, "<u4").tolist()
    assert reconstructed == expected and max(sequence_lengths(chunks)) == 64
    repartitioned_result = pack_documents(
        documents(spark, texts).repartition(3), **options
    )
    assert sorted(repartitioned_result.collect()) == chunks


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    rows = [(1, 2, 7, [3]), (1, 0, 8, [1, 2]), (2, 0, 9, [4, 5, 6, 7])]
    chunks_df = spark.createDataFrame(
        [(*row[:3], len(row[3]), np.array(row[3], "<u4").tobytes()) for row in rows],
        "sequence_id long, offset long, doc_id long, length long, ids binary",
    )
    sequences = collect_by_id(
        assemble_sequences(chunks_df, capacity=8, pad_id=300), "ids", "doc_ids"
    )
    actual = {
        seq_id: (np.frombuffer(ids, "<u4").tolist(), doc_ids)
        for seq_id, (ids, doc_ids) in sequences.items()
    }
    assert actual == {
        1: ([1, 2, 3, *[300] * 5], [8, 7]),
        2: ([4, 5, 6, 7], [9]),
    }


def test_job_packs_efficiently_and_reports_checksums(spark, data_dir, generated):
    token_ids = reference_token_ids(collect_by_id(generated, "text"))
    chunks = jobs.sequence_packing(spark, data_dir).collect()
    for chunk in chunks:
        expected_ids = token_ids[chunk.doc_id][chunk.start : chunk.start + chunk.length]
        assert chunk.ids_crc32 == crc32(np.array(expected_ids, "<u4"))
    lengths = sequence_lengths(chunks)
    assert (
        sum(lengths) == sum(map(len, token_ids.values())) > 0.99 * 1024 * len(lengths)
    )


def test_empty_input_returns_no_rows(spark):
    assert pack_documents(documents(spark, {})).collect() == []
