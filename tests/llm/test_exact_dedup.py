"""Tests for streaming deduplication: reference SQL, state recovery and hash collisions."""

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from gaugeline.llm import jobs
from gaugeline.llm.exact_dedup import DedupStream, find_exact_duplicates
from gaugeline.llm.statements import EXACT_DUPLICATES_SQL
from tests.llm.corpora import (
    assert_matches_duckdb,
    collect_by_id,
    documents,
    prose,
    with_dirty_data,
)


def test_job_matches_reference_sql(spark, data_dir, generated):
    assert_matches_duckdb(
        jobs.exact_dedup(spark, data_dir), EXACT_DUPLICATES_SQL, documents=generated
    )


def test_only_ascii_whitespace_runs_are_normalized(spark):
    long_text = prose("long", 50_000)
    texts = [
        None,
        "",
        " ",
        "\t\n",
        "a b",
        "a \x0b\x0c\r b",
        "a\nb",
        "a b ",
        "a\xa0b",
        "A b",
    ]
    docs = documents(
        spark, list(enumerate([*texts, long_text, long_text, f"{long_text}!"], -3))
    )
    groups = find_exact_duplicates(with_dirty_data(docs)).withColumnRenamed(
        "digest", "text_sha256"
    )
    assert_matches_duckdb(groups, EXACT_DUPLICATES_SQL, documents=docs)


def test_state_persists_across_batches_and_crash_without_merging_hash_collisions(
    spark, tmp_path
):
    class FailingDedupStream(DedupStream):
        def _judge(self, batch_df, batch_id):
            super()._judge(batch_df, batch_id)
            raise RuntimeError("made-up crash")

    def make_stream(stream_cls=DedupStream) -> DedupStream:
        return stream_cls(
            spark, str(tmp_path), digest=lambda text: F.left(text, F.lit(1))
        )

    make_stream().add(documents(spark, {5: "apple", 6: "avocado", 7: "banana"}))
    with pytest.raises(StreamingQueryException, match="made-up crash"):
        make_stream(FailingDedupStream).add(
            documents(spark, {1: "avocado", 8: "apple"})
        )
    make_stream().add(documents(spark, {2: "banana", 5: "apple", 9: "apricot"}))

    assert collect_by_id(make_stream().groups(), "keep_id", "group_size") == {
        **dict.fromkeys([5, 8], (5, 2)),
        **dict.fromkeys([1, 6], (1, 2)),
        **dict.fromkeys([2, 7], (2, 2)),
        9: (9, 1),
    }
    state = spark.read.format("statestore").load(f"{tmp_path}/state")
    assert sorted(row.key.digest for row in state.collect()) == ["a", "b"]


def test_empty_input_returns_no_rows(spark):
    assert find_exact_duplicates(documents(spark, {})).collect() == []
