"""A data-skipping index that locates each day's typed rows in the store.

Epochs are stored as strings, and nearly every file has an empty or out-of-range value, so Parquet
statistics cannot prune files by day. This index enables that pruning. It has one row per table,
commit and day, with the block range and file name range that contain the day's rows.
"""

from threading import Lock

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.buckets import is_valid_epoch, utc_day
from gaugeline.functions.numbers import to_integer
from gaugeline.sources import files
from gaugeline.sources.commits import Commits
from gaugeline.sources.parquet import read_parquet
from gaugeline.sources.schemas import SCHEMAS
from gaugeline.workspace import shared_folder

TABLE = "day_index"
SCHEMA = (
    "table_name string, commit string, day date, first_block bigint, last_block bigint, "
    "first_file string, last_file string"
)

# Sentinel commit name for the store's base files.
BASE_COMMIT = "given"

_index_lock = Lock()


def file_name(table: str) -> Column:
    """Return the table-relative file path. Filtering on it skips files without opening them."""
    return F.substring_index("_metadata.file_path", f"/{table}", -1)


def build_day_index(df: DataFrame, table: str, commit: str) -> DataFrame:
    """Build the day index for stored rows, reading only ``start_epoch`` and ``block_number``."""
    start_epoch = to_integer("start_epoch")
    return (
        df.filter(is_valid_epoch(start_epoch))
        .groupBy(utc_day(start_epoch).alias("day"), file_name(table).alias("file"))
        .agg(F.min("block_number").alias("first"), F.max("block_number").alias("last"))
        .groupBy(F.lit(table).alias("table_name"), F.lit(commit).alias("commit"), "day")
        .agg(
            F.min("first").alias("first_block"),
            F.max("last").alias("last_block"),
            F.min("file").alias("first_file"),
            F.max("file").alias("last_file"),
        )
    )


def get_or_create_index(spark: SparkSession, table: str, commit: str, path: str) -> str:
    """Return the index path for files that have no index of their own and may be read-only.

    The index is built on first use and cached in the cluster's shared directory. It is reused
    until the files change.
    """
    index_cache = Commits(
        spark, f"{shared_folder(spark)}/{TABLE}/{files.fingerprint(spark, path)}"
    )
    with _index_lock:
        if not (index_paths := index_cache.snapshot().parts(TABLE)):
            df = read_parquet(spark, SCHEMAS[table], [path])
            index_cache.append({TABLE: build_day_index(df, table, commit)})
            index_paths = index_cache.snapshot().parts(TABLE)
    return index_paths[0]
