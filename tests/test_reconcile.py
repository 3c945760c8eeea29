"""Tests that data quality checks pass on clean data and detect injected errors."""

import gzip
import json
from pathlib import Path

import pytest

from gaugeline.cli import main
from gaugeline.operators.checks import find_first_differences
from gaugeline.plans import reconcile
from gaugeline.topics import QUERY
from tests.compare import collect_single_row, collect_tuples
from tests.folders import DAY, STRANGER, attempt, bucket, document_text, posting, result


@pytest.fixture
def clean(folder):
    """Return a data folder with a complete stored day and one valid landing document."""
    for bucket_index in range(288):
        folder.post(bucket(bucket_index), attempt())
        folder.post(bucket(bucket_index), result(), topic=QUERY)
    folder.land(
        document_text(bucket(288), [attempt("a", 60, 30, latency=0.1), attempt(None)])
    )
    return folder


def test_check_suite_passes_on_clean_data(spark, clean, output_dir):
    assert main(["check_suite", clean.write(), "--output-dir", output_dir]) == 0
    assert (
        collect_tuples(spark.read.parquet(f"{output_dir}/check_summary"), "failures")
        == [(0,)] * 4
    )


def test_each_check_detects_injected_error(spark, clean, output_dir):
    clean.land(document_text(bucket(288), [attempt("a", 1)]))
    clean.call(posting("QmLost", bucket(5), QUERY))
    untrusted_call = clean.call(
        posting("QmTaken", bucket(290)), block_number=10, tx_from=STRANGER
    )
    clean.call(posting("QmTaken", bucket(290)), block_number=10)
    clean.store(untrusted_call, "QmTaken", bucket(290), [attempt()])

    assert main(["check_suite", clean.write(), "--output-dir", output_dir]) == 1

    def read_failing_row(check_name: str) -> dict:
        return collect_single_row(spark.read.parquet(f"{output_dir}/{check_name}"))

    assert read_failing_row("parity_check")["differs"] == "query_count"
    assert read_failing_row("freshness_check")["typed_newest_bucket_start"] == bucket(
        287
    )
    assert read_failing_row("day_resolution_check")["typed_buckets"] == 0
    assert read_failing_row("day_complete_check")["topic"] == "query"


def test_check_that_raises_fails_without_blocking_other_checks(spark, output_dir):
    suite = {
        "broken": lambda: spark.table("no_such_table"),
        "sound": lambda: spark.range(0),
    }
    summary_df = reconcile.run_checks(spark, suite, output_dir)
    assert collect_tuples(summary_df) == [("broken", None, False), ("sound", 0, True)]


def test_find_first_differences_reports_first_mismatch_per_key(spark):
    def create_df(values_sql: str):
        return spark.sql(
            f"SELECT key, n, double(rate) AS rate FROM VALUES {values_sql} t(key, n, rate)"
        )

    expected_df = create_df(
        "('close', 1, 1), ('far', 1, 1), ('lost', 1, 1), ('both', 1, 1), ('gone', 1, 1),"
        "(NULL, NULL, NULL)"
    )
    actual_df = create_df(
        "('close', 1, 1.0000000001), ('far', 1, 1.00000001), ('lost', 1, NULL), ('both', 2, 2),"
        "('extra', NULL, NULL), (NULL, NULL, NULL)"
    )
    assert dict(
        collect_tuples(
            find_first_differences(expected_df, actual_df, ["key"], ["n"], ["rate"])
        )
    ) == {
        "far": "rate",
        "lost": "rate",
        "both": "n",
        "gone": "not in result",
        "extra": "not in reference",
    }


def test_day_report_is_single_json_object_overwritten_on_rerun(
    spark, folder, output_dir
):
    folder.fetch(
        "QmOne", document_text(bucket(0), [attempt(None), attempt("B", 10, 5)])
    )
    reconcile.export_day_reports(spark, folder.write(), output_dir=output_dir)
    folder.fetch("QmTwo", document_text(bucket(1), [attempt('a"')]))
    reconcile.export_day_reports(spark, folder.write(), output_dir=output_dir, day=DAY)

    (path,) = Path(output_dir, "day_reports").glob("*/part-*")
    report = json.loads(path.read_text())
    assert (report["day"], report["documents"]) == ("2025-03-11", 2)
    assert [entry["indexer"] for entry in report["indexers"]] == ['a"', "b", None]
    assert report["indexers"][1]["success_rate"] == 0.5
    assert report["indexers"][1]["latency_ms"] is None


def test_day_report_is_removed_when_day_has_no_elements(spark, folder, output_dir):
    def export_and_collect_indexers(**options) -> list[tuple]:
        entries_df = reconcile.export_day_reports(
            spark, folder.write(), output_dir=output_dir, **options
        )
        return collect_tuples(entries_df, "indexer")

    folder.fetch("QmNext", document_text(bucket(288), [attempt("next")]))
    folder.fetch("QmGone", document_text(bucket(0), [attempt("gone")]))
    assert export_and_collect_indexers() == [("gone",), ("next",)]
    folder.rows["fetched_documents"].pop()
    assert export_and_collect_indexers(day=DAY) == []
    assert export_and_collect_indexers() == [("next",)]


def test_store_parity_check_detects_mismatch_with_archived_documents(
    spark, folder, tmp_path
):
    archive_dir = tmp_path / "archive" / "indexer"
    archive_dir.mkdir(parents=True)
    for bucket_index in (-1, 0, 287):
        elements = [attempt("a", latency=3), attempt("b", latency=3)]
        filename = f"1_{folder.post(bucket(bucket_index), *elements)}.json.gz"
        (archive_dir / filename).write_bytes(
            gzip.compress(document_text(bucket(bucket_index), elements).encode())
        )
    for row_index in (0, -1):
        folder.rows["attempt_rows"][row_index]["avg_indexer_latency_ms"] = "3.001"

    mismatches_df = reconcile.store_parity_check(
        spark, folder.write(), documents_dir=str(archive_dir.parent)
    )
    assert collect_tuples(mismatches_df) == [(DAY, "b", "latency_ms")]
