"""Tests for ingesting landed calls and fetches into typed rows. Invalid documents are synthetic."""

import gzip
import hashlib
import json
from collections import Counter

import pytest

from gaugeline.plans import ingest
from gaugeline.sources.ingested import IngestedDocuments
from gaugeline.topics import INDEXER, QUERY
from tests.compare import collect_single_row, collect_dicts, collect_tuples
from tests.folders import (
    FEED,
    OTHER_FEED,
    START_BLOCK,
    attempt,
    bucket,
    calldata,
    document_text,
    posting,
)

VALIDATION_CASES = {
    "[]": None,
    ' [ {"chain": null, "query_count": 1e2, "extra": {"query_count": "x"}},\n{} ]\n': None,
    json.dumps([{"start_epoch": 2**63 - 1, "indexer_wallet": 5}]): None,
    json.dumps([{}] * QUERY.max_rows): None,
    '[{"start_epoch":0},{"start_epoch":1741651200,"extra":{"end_epoch":-0.5}}]': None,
    r'[{"start\u005fepoch": -0}]': "bad_element",
    json.dumps([{}] * QUERY.max_rows + [7]): "too_many_rows",
    **dict.fromkeys(
        ["", "{}", "null", "[{}", "[{}] x", "[{'chain': 'a'}]", "<html>"], "not_array"
    ),
    **dict.fromkeys(["[{}, null]", "[5]", "[[]]", '["{}"]'], "bad_element"),
    **{
        f'[{{}}, {{"{field}": {value}}}]': "bad_element"
        for field, values in {
            "chain": ["7", "true", '["a"]', "{}"],
            "query_count": ['"12"', '"NaN"', '""', "true", "[1]"],
            "start_epoch": ["1.0", "1e3", "-300", "-0", str(2**63), '"1"'],
        }.items()
        for value in values
    },
}


def test_invalid_document_is_rejected_entirely(spark, folder, output_dir):
    text_by_cid = {folder.land(text, topic=QUERY): text for text in VALIDATION_CASES}
    data_dir = folder.write()

    rejections = collect_tuples(
        ingest.refused_documents(spark, data_dir, output_dir=output_dir),
        "cid",
        "reason",
    )
    assert {text_by_cid[cid]: reason for cid, reason in rejections} == {
        text: reason for text, reason in VALIDATION_CASES.items() if reason
    }
    counts_df = spark.read.parquet(f"{output_dir}/refused_document_counts")
    assert collect_tuples(counts_df) == [("query", len(rejections))]

    ingested_df = ingest.ingest_result_documents(spark, data_dir, output_dir=output_dir)
    assert ingested_df.count() == 2 + 1 + QUERY.max_rows + 2
    reason_counts_df = IngestedDocuments(
        spark, f"{output_dir}/ingested_documents"
    ).refusal_counts()
    assert dict(collect_tuples(reason_counts_df, "reason", "documents")) == Counter(
        filter(None, VALIDATION_CASES.values())
    )


def test_one_valid_fetch_verifies_document_regardless_of_other_fetches(spark, folder):
    for cid in ("unfetched", "no_digest", "mismatch", "verified"):
        folder.land_call(calldata(posting(cid)))
        folder.fetch(cid, None)
        folder.fetch(cid, '["é"]', suffix=".tmp")
        if cid != "unfetched":
            folder.fetch(cid, '["é"] ')
        if cid != "no_digest":
            folder.declare(cid, '["é"]')
    first_valid_fetch, _ = (
        folder.fetch("verified", '["é"]', QUERY, ".json.gz") for _ in range(2)
    )

    rows = {
        row["cid"]: row
        for row in collect_dicts(ingest.verified_documents(spark, folder.write()))
    }
    assert {cid: row["status"] for cid, row in rows.items()} == {
        cid: cid for cid in rows
    }
    assert len(rows) == 4
    assert rows["verified"]["verified_at"] == first_valid_fetch["fetched_at"]
    assert rows["verified"]["content_bytes"] == 6


def test_rerunning_call_ingestion_appends_only_new_calls(spark, folder, output_dir):
    uppercase_input = calldata(b"\x01").upper()
    valid_call = folder.land_call(
        uppercase_input, block_number=START_BLOCK, address=FEED.upper()
    )
    folder.rows["landed_transactions"].append(valid_call)
    folder.land_call("0x12345678")
    for columns in (
        {"block_number": START_BLOCK - 1},
        {"call_depth": 1},
        {"address": None},
    ):
        folder.land_call(calldata(b"\xff"), **columns)
    ingest.ingest_calls(spark, folder.write(), output_dir=output_dir)
    folder.land_call(calldata(b""))

    calls_df = ingest.ingest_calls(spark, folder.write(), output_dir=output_dir)
    assert collect_tuples(calls_df, "payload") == [("0x",), ("0x01",)]
    assert spark.read.parquet(f"{output_dir}/ingested_calls/*/raw_calls").count() == 3


def test_rerun_uses_late_arriving_earlier_call_without_duplicating_rows(
    spark, folder, output_dir
):
    cid = folder.land(
        document_text(bucket(0), [attempt('a"é')]), block_number=50, log_index=7
    )
    ingest.ingest_attempt_documents(spark, folder.write(), output_dir=output_dir)
    folder.land_call(
        calldata(posting(cid)), block_number=50, log_index=2, address=OTHER_FEED
    )

    row = collect_single_row(
        ingest.ingest_attempt_documents(spark, folder.write(), output_dir=output_dir)
    )
    assert (row["feed"], row["source_log_index"], row["indexer_wallet"]) == (
        OTHER_FEED,
        2,
        'a"é',
    )


def test_cid_referenced_in_multiple_blocks_produces_rows_per_block(large_spark, folder):
    cid = folder.land(
        document_text(bucket(0), [attempt("a"), attempt("b")]), block_number=100
    )
    for block in range(101, 150):
        folder.land_call(calldata(posting(cid)), block_number=block)

    ingested_df = ingest.ingest_attempt_documents(large_spark, folder.write())
    expected = [(block, element) for block in range(100, 150) for element in (0, 1)]
    assert collect_tuples(ingested_df, "block_number", "element") == expected


@pytest.fixture
def documents_dir(tmp_path):
    path = tmp_path / "documents" / INDEXER.label
    path.mkdir(parents=True)
    return path


def test_scan_reads_whole_files_and_reports_unreadable_files(
    spark, documents_dir, output_dir
):
    json_bytes = '[\r\n {"chain": "é"},\n {}\n]\n'.encode()
    for name, content in {
        "300_QmPlain.json": json_bytes,
        "600_QmPacked.json.gz": gzip.compress(json_bytes),
        f"{2**63}_QmCut.json": json_bytes[:5],
        "900_QmDamaged.json.gz": gzip.compress(json_bytes)[:20],
        "900_QmEmpty.json": b"",
        "900_QmEmpty.json.gz": gzip.compress(b""),
        "900_QmPartial.tmp": json_bytes,
        "notes.json": json_bytes,
    }.items():
        (documents_dir / name).write_bytes(content)

    inventory_df = ingest.scan_documents(
        spark, str(documents_dir.parent), output_dir=output_dir
    )
    skipped = collect_single_row(
        spark.read.parquet(f"{output_dir}/unreadable_documents")
    )
    assert (
        skipped["path"].endswith("900_QmDamaged.json.gz")
        and skipped["file_bytes"] == 20
    )
    valid_file_stats = (len(json_bytes), hashlib.sha256(json_bytes).hexdigest(), 2)
    assert [row[:1] + row[2:] for row in collect_tuples(inventory_df)] == [
        ("indexer", 300, "QmPlain", *valid_file_stats),
        ("indexer", 600, "QmPacked", *valid_file_stats),
        ("indexer", None, "QmCut", 5, hashlib.sha256(json_bytes[:5]).hexdigest(), None),
    ]


def test_documents_can_be_ingested_directly_from_files(spark, folder, documents_dir):
    text = document_text(bucket(0), [attempt("a", 80, 60)])
    cid = folder.land(text)
    folder.rows["fetched_documents"].clear()
    (documents_dir / f"{bucket(1)}_{cid}.json.gz").write_bytes(
        gzip.compress(text.encode())
    )

    root = str(documents_dir.parent)
    daily_df = ingest.landed_indexer_daily(spark, folder.write(), documents_dir=root)
    assert collect_single_row(daily_df)["success_rate"] == 0.75
