"""Tests for incremental merges into the store: crash recovery and backlog retries."""

import pytest
from gaugeline.plans import merge
from gaugeline.sources import files
from gaugeline.sources.schemas import STORE_TABLES
from gaugeline.sources.tables import Tables
from gaugeline.topics import QUERY
from tests.compare import collect_tuples
from tests.folders import attempt, bucket, calldata, document_text, posting, result


@pytest.fixture
def data(folder) -> str:
    """Create a store with one document and a landing area that replays it and adds four more."""
    stored_cid = folder.post(bucket(0), attempt("old", 1), block_number=50, log_index=0)
    replay_text = document_text(bucket(0), [attempt("replayed")])
    folder.land_call(calldata(posting(stored_cid)), block_number=50, log_index=0)
    folder.fetch(stored_cid, replay_text)
    folder.declare(stored_cid, replay_text)
    elements = [attempt("new", 2, latency=1e-7), attempt(None, None)]
    folder.land(
        document_text(bucket(1), elements), bucket(1), block_number=50, log_index=1
    )
    results_text = document_text(bucket(1), [result()])
    folder.land(results_text, bucket(1), QUERY, block_number=50, log_index=2)
    folder.land("[]", bucket(2), block_number=60)
    folder.land("[5]", bucket(3))
    folder.land_call(calldata(posting("QmNeverFetched", bucket(4))))
    return folder.write()


def store_row_counts(store: Tables) -> list[int]:
    return [store[name].count() for name in STORE_TABLES]


def count_by_outcome(report_df) -> dict[str, int]:
    return dict(collect_tuples(report_df.groupBy("fate").sum("documents")))


def test_merge_is_atomic_and_idempotent_after_crash_before_commit(
    spark, data, output_dir, monkeypatch
):
    def simulate_crash(*_):
        raise OSError("made-up loss of the machine")

    with monkeypatch.context() as patched, pytest.raises(OSError):
        patched.setattr(files, "touch", simulate_crash)
        merge.merge_landing(spark, data, output_dir=output_dir)
    assert store_row_counts(Tables(spark, data, output_dir)) == [1, 1, 0, 1, 0]

    for _ in range(2):
        merge.merge_landing(spark, data, output_dir=output_dir)
        assert store_row_counts(Tables(spark, data, output_dir)) == [6, 3, 1, 3, 1]
