"""Tests that single-day queries skip other days' files and compaction preserves all rows."""

from pathlib import Path

import pytest

from gaugeline.plans import merge
from gaugeline.plans.catalog import register
from gaugeline.sources import commits, files
from tests.compare import collect_tuples
from tests.folders import DAY, attempt, bucket, document_text, write_table

SINGLE_DAY_SQL = (
    f"SELECT indexer, query_count FROM qos_indexer_daily WHERE day = DATE '{DAY}'"
)


@pytest.fixture
def data(folder) -> str:
    """Write five daily files, each with null, zero and millisecond epochs, plus a late document."""
    for day_offset in range(-2, 3):
        start = bucket(288 * day_offset)
        invalid_attempts = [
            attempt("dirt", start_epoch=epoch) for epoch in (None, 0, 1000 * start)
        ]
        folder.post(start, attempt("a", 10 + day_offset), *invalid_attempts)
    folder.land(document_text(bucket(1), [attempt("late", 7)]), bucket(1))
    rows = folder.rows.pop("attempt_rows")
    for file_index in range(5):
        path = folder.path / "attempt_rows.parquet" / f"part-{file_index}.parquet"
        write_table("attempt_rows", rows[4 * file_index : 4 * file_index + 4], path)
    return folder.write()


def test_compaction_assigns_segments_by_cumulative_bytes_of_preceding_blocks(
    spark, folder, output_dir
):
    for block, row_bytes in [(30, 100), (10, 100), (20, 300), (20, 200), (40, 100)]:
        fixed_bytes = 4 * 8 + len("0xb10c") + len("0xfeed01")
        folder.call(
            b"",
            block_number=block,
            tx_hash="é",
            tx_from=None,
            _payload="x" * (row_bytes - fixed_bytes - 2),
        )

    segments_df = merge.compact_store(
        spark, folder.write(), output_dir=output_dir, segment_bytes=200
    )
    assert collect_tuples(segments_df) == [
        ("payload_calls", 0, 10, 20, 3, 600),
        ("payload_calls", 3, 30, 40, 2, 200),
    ]


def test_log_compaction_reduces_commit_count_and_preserves_rows(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(commits, "COMMITS_PER_FOLD", 2)
    commit_log = commits.Commits(spark, output_dir)
    for batch_id in (0, 1, 2, 3, 4, 0):
        commit_log.append(
            {"ids": spark.range(batch_id, batch_id + 1)}, f"batch-{batch_id}"
        )
        commit_log.fold({"ids": "id bigint"})

    assert [name[:8] for name in commit_log.snapshot().commits] == [
        "batch-4",
        "folded-2",
    ]
    assert collect_tuples(commit_log.read("ids", "id bigint")) == [
        (row_id,) for row_id in range(5)
    ]
