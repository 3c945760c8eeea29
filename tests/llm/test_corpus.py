"""Tests for input cleaning and the CLI. The invalid UTF-8 bytes are synthetic."""

from gaugeline.llm.__main__ import JOBS, main
from gaugeline.llm.corpus import deduplicate_by_key, prepare_texts
from tests.llm.corpora import collect_by_id


def test_deduplicate_keeps_max_row_per_key_regardless_of_other_columns(spark):
    docs = spark.sql(
        "SELECT * FROM VALUES (map('k', 1), 1, 'b'), (map('k', 2), 1, 'b'), (map('k', 3), 1, 'a'),"
        " (NULL, 2, NULL), (NULL, 2, NULL), (NULL, 3, 'c'), (NULL, NULL, 'd') t(row, doc_id, text)"
    )
    deduplicated_df = deduplicate_by_key(docs)
    assert deduplicated_df.columns == docs.columns
    assert collect_by_id(
        deduplicated_df.select("doc_id", "text", "row"), "text", "row"
    ) == {
        1: ("b", {"k": 2}),
        2: (None, None),
        3: ("c", None),
    }


def test_invalid_utf8_bytes_are_replaced(spark):
    docs = spark.sql("SELECT 1 AS doc_id, string(X'61FF62') AS text")
    assert prepare_texts(docs).toArrow().to_pylist() == [{"doc_id": 1, "text": "a�b"}]


def test_cli_writes_job_output(spark, test_data, output_dir):
    main(["sentence_span_dedup", str(test_data / "sf0.001"), output_dir])
    assert (
        len(JOBS) == 10
        and not spark.read.parquet(output_dir).filter("n_spans > 0").isEmpty()
    )
