"""Corpus table access, plus the id and text handling shared by all operators."""

import json
from collections.abc import Sequence
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.llm.scratch import materialize_for_application
from gaugeline.sources.tables import table_path


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the ``documents``, ``pages`` or ``benchmark`` table from a data directory."""
    return spark.read.parquet(table_path(data_dir, name))


def literal_table(spark: SparkSession, rows: Sequence[tuple], schema: str) -> DataFrame:
    """Build a small broadcast table of operator settings without running a Python task."""
    column_names = StructType.fromDDL(schema).names
    rows_json = json.dumps([dict(zip(column_names, row, strict=True)) for row in rows])
    parsed = F.from_json(F.lit(rows_json), f"array<struct<{schema}>>")
    return F.broadcast(spark.range(1, numPartitions=1).select(F.inline(parsed)))


def deduplicate_by_key(
    df: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Drop rows with a null ``key`` and keep the row with the greatest ``order_by`` per key.

    Only the keys are counted at first, so full rows are never shuffled if there are no duplicates.
    """
    df = df.filter(F.col(key).isNotNull())
    duplicate_keys = df.groupBy(key).count().filter("count > 1").select(key)
    if duplicate_keys.isEmpty():
        return df
    duplicate_keys = materialize_for_application(duplicate_keys)
    # Break ties on the row's JSON, which is sortable regardless of the column types.
    sort_key = F.struct(F.col(order_by), F.to_json(F.struct("*")))
    duplicate_rows = df.join(duplicate_keys, key, "left_semi").select(
        key, F.struct("*"), sort_key
    )
    deduplicated = (
        duplicate_rows.toDF("key", "row", "rank")
        .groupBy("key")
        .agg(F.max_by("row", "rank").alias("row"))
    )
    unique_rows = df.join(duplicate_keys, df[key] == duplicate_keys[key], "left_anti")
    return unique_rows.unionByName(deduplicated.select("row.*"))


def sanitize_text(column: str) -> Column:
    """Replace nulls with empty strings and invalid UTF-8 with U+FFFD in the named column."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit("")).alias(
        column
    )


def prepare_texts(docs: DataFrame, *extra_columns: Column | str) -> DataFrame:
    """Return one row per ``doc_id`` with its :func:`sanitize_text` output and ``extra_columns``."""
    return deduplicate_by_key(
        docs.select(
            F.col("doc_id").cast("bigint"), sanitize_text("text"), *extra_columns
        )
    )


def hint_shuffle_hash(df: DataFrame) -> DataFrame:
    """Add a shuffle hash join hint to a narrow table that will be joined to the texts.

    The table grows with the corpus, so it is never broadcast. A hash join avoids sorting the texts.
    """
    return df.hint("shuffle_hash")


def filter_by_doc_ids(docs: DataFrame, selected_docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` and keep the rows whose id is in ``selected_docs``, with all columns."""
    docs = deduplicate_by_key(docs).alias("docs")
    selected_ids = selected_docs.select("doc_id").alias("wanted")
    join_condition = F.col("docs.doc_id") == F.col("wanted.doc_id")
    return docs.join(hint_shuffle_hash(selected_ids), join_condition, "left_semi")


def in_fold(folds: int, fold: int) -> Column:
    """Check whether a document belongs to ``fold``, by the CRC-32 of its id modulo ``folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % folds == fold


def ascii_lower(text: Column | str) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)
