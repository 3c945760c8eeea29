"""Tests for the pipeline from raw documents to sequences. Languages and benchmark are synthetic."""

import re

import pytest
from pyspark.sql import DataFrameWriter

import corpus_pipeline
from gaugeline.llm import jobs
from gaugeline.sources import files
from gaugeline.workspace import materialize, shared_folder
from tests.llm.corpora import (
    collect_by_id,
    documents,
    replace_words,
    prose,
    with_dirty_data,
)

SYLLABLES = {"en": "th ing er an ou", "fr": "eau que ré ai on"}
ITEM = prose("item", 30, SYLLABLES["en"])
CLEAN = [
    (doc_id, prose(doc_id, 120, SYLLABLES[lang]), lang)
    for doc_id, lang in enumerate(["en", "fr"] * 10)
] + [(20, prose("long", 20_000, SYLLABLES["fr"]), None)]
DROPPED = {
    "language_id": [(30, None, "en"), (31, "", None), (32, "12 + 34", "fr")],
    "exact_dedup": [(40, CLEAN[0][1].replace(" ", "\n"), "en")],
    "near_dedup": [
        (50, replace_words(CLEAN[1][1], 60), "fr"),
        (51, replace_words(CLEAN[1][1], 60, 90), "fr"),
    ],
    "decontamination": [
        (60, f"{prose(60, 90, SYLLABLES['en'])} {replace_words(ITEM, 9, 19)}", "en")
    ],
}


@pytest.fixture
def benchmark_dir(spark, tmp_path) -> str:
    benchmark = documents(spark, {1: ITEM}).withColumnRenamed("doc_id", "item_id")
    benchmark.write.parquet(f"{tmp_path}/benchmark.parquet")
    return str(tmp_path)


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, benchmark_dir):
    rows = CLEAN + [row for stage_rows in DROPPED.values() for row in stage_rows]
    docs = with_dirty_data(documents(spark, rows))
    *filters, (_, pack) = corpus_pipeline.STAGES
    for name, stage in filters:
        filtered_docs = materialize(stage(spark, docs, benchmark_dir))
        rows = [row for row in rows if row not in DROPPED[name]]
        assert filtered_docs.dtypes == docs.dtypes
        assert collect_by_id(filtered_docs, "text", "lang") == {
            doc_id: (text, lang) for doc_id, text, lang in rows
        }
        docs = filtered_docs
    assert {row.doc_id for row in pack(spark, docs, benchmark_dir).collect()} == set(
        range(21)
    )


def test_empty_input_returns_no_rows_and_cleans_up_intermediate_output(
    spark, benchmark_dir
):
    documents(spark, {}).write.parquet(f"{benchmark_dir}/documents.parquet")
    existing_names = files.list_names(spark, shared_folder(spark))

    assert corpus_pipeline.run(spark, benchmark_dir).collect() == []
    new_names = files.list_names(spark, shared_folder(spark)) - existing_names
    assert all(name.startswith("result-") for name in new_names)


@pytest.mark.parametrize(
    "job", [jobs.license_scan, jobs.benchmark_decontamination, jobs.exact_dedup]
)
def test_job_avoids_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, test_data, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    materialize(job(spark, str(test_data / "sf0.001")))
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", "\n".join(plans))
