"""Transform a directory's raw ``documents`` into packed training sequences.

    python corpus_pipeline.py DATA OUTPUT

Each stage consumes the output of the previous one. All but the last are filters that return the
retained documents unchanged, with all their columns. Every stage drops rows with a null id,
deduplicates by id, treats null text as empty, processes text of any length without truncation, and
returns an empty result for empty input.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.corpus import read_table, filter_by_doc_ids
from gaugeline.llm.decontamination import summarize_contamination
from gaugeline.llm.exact_dedup import find_exact_duplicates
from gaugeline.llm.language_id import identify_languages, train_classifier
from gaugeline.llm.near_dedup import find_near_duplicates
from gaugeline.llm.packing import pack_documents
from gaugeline.llm.scratch import materialize_for_application, scratch_space
from gaugeline.session import build_session
from gaugeline.workspace import materialize

MIN_LANGUAGE_SCORE = 0.4


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents with no letters or no confident match to a language labelled in ``docs``.

    Rows with a null ``lang`` are excluded from training but still classified. If every ``lang`` is
    null, no language can be identified.
    """
    predictions = identify_languages(docs, train_classifier(docs))
    return filter_by_doc_ids(
        docs, predictions.filter(F.col("score") >= MIN_LANGUAGE_SCORE)
    )


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that are identical apart from whitespace, keeping the smallest id."""
    return filter_by_doc_ids(docs, find_exact_duplicates(docs).filter("kept"))


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Cluster texts at 80% five-word shingle similarity and keep the smallest id per cluster."""
    return filter_by_doc_ids(docs, find_near_duplicates(docs).filter("kept"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a passage from the directory's ``benchmark`` table."""
    contamination = summarize_contamination(
        docs, read_table(spark, sf_dir, "benchmark")
    )
    return filter_by_doc_ids(docs, contamination.filter("NOT contaminated"))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and pack their chunks into sequences of 1,024 token ids."""
    return pack_documents(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("exact_dedup", drop_exact_copies),
    ("near_dedup", drop_near_copies),
    ("decontamination", drop_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run the stages in order, materializing each result as Parquet for the next stage."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    with scratch_space(spark):
        for _, stage in filter_stages:
            docs = materialize(stage(spark, docs, sf_dir))
        return materialize_for_application(final_stage(spark, docs, sf_dir))


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "data_dir", help="the folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="a new folder for the pieces")
    arguments = parser.parse_args()
    run(build_session(), arguments.data_dir).write.parquet(arguments.output)
