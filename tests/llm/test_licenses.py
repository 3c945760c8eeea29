"""Tests for license phrase matching against SQL and the containment join against brute force."""

from random import Random

import pytest

from gaugeline.llm import jobs
from gaugeline.llm.licenses import scan_licenses
from gaugeline.llm.statements import LICENSE_PHRASES_SQL
from tests.llm.corpora import (
    assert_matches_duckdb,
    collect_by_id,
    documents,
    prose,
    with_dirty_data,
)

WRAPPED_BSD = """/* Redistribution and use in source and binary forms, with or
 * without change, are permitted provided that the following
 * conditions are met: */"""

LABELS = {
    None: "",
    "": "",
    "UNDER the\nMIT-license; under the mit license!": "mit",
    "Under the.\nMIT license": "mit",
    "cc cc by nc by nc": "cc-by-nc",
    "Licensed under CC BY-NC 4.0.\nLicensed under CC BY 4.0.": "cc-by,cc-by-nc",
    "under the mit licensé, under the\xa0mit license": "",
    "Released under the Apache License": "",
    "Version 3 of the GNU Lesser General Public License": "lgpl-3",
    "GNU General Public License, version 2 or 3": "gpl-2,gpl-3",
    "All is well.\nRights are\n\nreserved": "",
    WRAPPED_BSD: "bsd",
    f"{prose('long', 50_000)} Apache License, Version 2.0": "apache-2",
}


def test_job_phrase_labels_match_reference_sql(spark, data_dir, generated):
    licenses_df = jobs.license_scan(spark, data_dir)
    assert_matches_duckdb(licenses_df, LICENSE_PHRASES_SQL, documents=generated)
    for row in licenses_df.join(generated, "doc_id").collect():
        assert set(row.base_labels.split(",")) <= {"", *row.labels.split(",")}
        assert ("gpl-3" in row.labels) == (
            "GNU General Public License, version 3" in row.text
        )


def test_detects_license_notices_in_edge_case_texts(spark):
    docs = documents(spark, list(enumerate(LABELS)))
    licenses_df = scan_licenses(with_dirty_data(docs))

    assert_matches_duckdb(licenses_df, LICENSE_PHRASES_SQL, documents=docs)
    assert collect_by_id(licenses_df, "labels", "score") == {
        doc_id: (labels, 18 / 19 if text == WRAPPED_BSD else bool(labels))
        for doc_id, (text, labels) in enumerate(LABELS.items())
    }


@pytest.mark.parametrize("percent", [50, 75, 100])
def test_candidate_filters_drop_no_matching_blocks(large_spark, percent):
    rng = Random(percent)
    vocabulary = [f"w{i}" for i in range(30)]

    def sample_words(max_words: int) -> list[str]:
        return rng.choices(
            vocabulary, [1 / rank for rank in range(1, 31)], k=rng.randint(1, max_words)
        )

    templates = [sample_words(14) for _ in range(12)] + [["w0", "w1", "w2", "absent"]]
    blocks_by_doc = {
        doc_id: [sample_words(25) for _ in range(3)] for doc_id in range(60)
    }
    expected = {
        doc_id: [
            (block_index, template_id, f"t{template_id}", overlap / len(set(template)))
            for block_index, block in enumerate(blocks)
            for template_id, template in enumerate(templates)
            if 100 * (overlap := len(set(block) & set(template)))
            >= percent * len(set(template))
        ]
        for doc_id, blocks in blocks_by_doc.items()
    }
    docs = documents(
        large_spark,
        {
            doc_id: ".\n".join(map(" ".join, blocks))
            for doc_id, blocks in blocks_by_doc.items()
        },
    )
    labelled_templates = [
        (f"t{template_id}", " ".join(template))
        for template_id, template in enumerate(templates)
    ]
    assert (
        collect_by_id(
            scan_licenses(docs, labelled_templates, phrases=(), percent=percent),
            "matches",
        )
        == expected
    )


def test_empty_input_returns_no_rows(spark):
    assert scan_licenses(documents(spark, {})).collect() == []
