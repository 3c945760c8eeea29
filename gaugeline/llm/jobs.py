"""Jobs that run each operator with production settings on a full table in a data directory.

Where an operator produces large content, its job returns a digest instead.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.llm.corpus import in_fold, read_table
from gaugeline.llm.decontamination import summarize_contamination
from gaugeline.llm.exact_dedup import find_exact_duplicates
from gaugeline.llm.language_id import identify_languages, train_classifier
from gaugeline.llm.language_model import train_language_model
from gaugeline.llm.licenses import scan_licenses
from gaugeline.llm.near_dedup import SimilarityConfig, find_near_duplicates
from gaugeline.llm.packing import pack_documents
from gaugeline.llm.page_diff import extract_main_text
from gaugeline.llm.sentence_dedup import remove_repeated_sentences
from gaugeline.llm.suffix_dedup import remove_repeated_bytes


def suffix_array_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove repeated substrings of at least 400 bytes and return per-document statistics."""
    cleaned = remove_repeated_bytes(
        read_table(spark, data_dir, "documents"), min_bytes=400
    )
    return cleaned.select(
        "doc_id",
        "n_bytes",
        (F.col("n_bytes") - F.length("kept")).alias("n_removed"),
        F.size("spans").cast("bigint").alias("n_spans"),
        F.sha2("kept", 256).alias("kept_sha256"),
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack documents into 1,024-token training sequences and return each chunk's position."""
    chunks = pack_documents(read_table(spark, data_dir, "documents"), capacity=1024)
    return chunks.withColumn("ids", F.crc32("ids")).withColumnRenamed(
        "ids", "ids_crc32"
    )


def sentence_span_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen sentence spans from each document."""
    return remove_repeated_sentences(read_table(spark, data_dir, "documents"))


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact duplicates and flag the document to keep in each group."""
    groups = find_exact_duplicates(read_table(spark, data_dir, "documents"))
    return groups.withColumnRenamed("digest", "text_sha256")


def near_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicates at 85% similarity and flag the document to keep in each group."""
    return find_near_duplicates(
        read_table(spark, data_dir, "documents"), SimilarityConfig(percent=85)
    )


def html_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages"))


def license_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect the licences that each document names or quotes."""
    return scan_licenses(read_table(spark, data_dir, "documents")).drop("matches")


def benchmark_decontamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain an exact or approximate match of a benchmark passage."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return summarize_contamination(docs, benchmark)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a language model trained on six of seven folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(folds=7, fold=2)
    return _with_held_out_flag(
        train_language_model(docs.filter(~held_out)).score(docs), held_out
    )


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict every document's language with a classifier trained on three of four folds."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(folds=4, fold=2)
    return _with_held_out_flag(
        identify_languages(docs, train_classifier(docs.filter(~held_out))), held_out
    )


def _with_held_out_flag(results: DataFrame, held_out: Column) -> DataFrame:
    return results.select("doc_id", held_out.alias("held_out"), *results.columns[1:])
