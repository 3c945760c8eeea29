"""Read fetched documents stored as ``<topic>/<bucket_end>_<cid>.json``, optionally gzipped."""

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.strict_json import parse_array
from gaugeline.sources.parquet import publish
from gaugeline.workspace import output_folder

_log = logging.getLogger(__name__)

DOCUMENT_NAME = r"^([0-9]+)_([A-Za-z0-9]+)\.json(\.gz)?\z"


def _path_part(index: int) -> Column:
    """Return a URL-decoded segment of the file path, preserving literal plus signs."""
    segment = F.element_at(F.split("_metadata.file_path", "/"), index)
    return F.url_decode(F.replace(segment, F.lit("+"), F.lit("%2B")))


def read_document_files(spark: SparkSession, documents_dir: str) -> DataFrame:
    """Read each file under ``documents_dir`` as one row with the ``fetched_documents`` schema.

    Corrupt gzip files are skipped like failed fetches; see :func:`report_unreadable`.
    """
    raw_df = spark.read.option("ignoreCorruptFiles", True).text(
        documents_dir,
        wholetext=True,
        recursiveFileLookup=True,
        pathGlobFilter="*.{json,json.gz}",
    )
    return raw_df.select(
        _path_part(-1).alias("file_name"),
        _path_part(-2).alias("folder"),
        F.col("_metadata.file_modification_time").alias("fetched_at"),
        F.col("value").alias("content"),
    )


def report_unreadable(
    spark: SparkSession, documents_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish ``path`` and ``file_bytes`` of corrupt gzip files, and log a warning if any exist."""
    read_options = {"recursiveFileLookup": True, "pathGlobFilter": "*.json.gz"}
    gzip_files_df = spark.read.load(
        documents_dir, "binaryFile", **read_options
    ).selectExpr("_metadata.file_path AS path", "length AS file_bytes")
    raw_df = spark.read.option("ignoreCorruptFiles", True).text(
        documents_dir, wholetext=True, **read_options
    )
    readable_df = raw_df.filter("value IS NOT NULL").selectExpr(
        "_metadata.file_path AS path"
    )
    output_dir = output_folder(spark, output_dir)
    corrupt_df = publish(
        gzip_files_df.join(readable_df, "path", "anti"),
        output_dir,
        "unreadable_documents",
    )
    if corrupt_count := corrupt_df.count():
        _log.warning(
            "Skipping %d damaged files; see %s/unreadable_documents",
            corrupt_count,
            output_dir,
        )
    return corrupt_df


def document_inventory(fetched_df: DataFrame) -> DataFrame:
    """Return bucket, cid, size, digest and array length for non-empty, validly named documents."""
    content = F.col("content")
    return fetched_df.filter(
        F.col("file_name").rlike(DOCUMENT_NAME) & (content != "")
    ).select(
        "folder",
        "file_name",
        F.regexp_extract("file_name", DOCUMENT_NAME, 1)
        .try_cast("bigint")
        .alias("bucket_end"),
        F.regexp_extract("file_name", DOCUMENT_NAME, 2).alias("cid"),
        F.octet_length(content).cast("bigint").alias("content_bytes"),
        F.sha2(content, 256).alias("sha256"),
        F.array_size(parse_array(content, "string")).cast("bigint").alias("elements"),
    )
