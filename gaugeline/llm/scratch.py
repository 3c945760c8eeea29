"""Scratch storage helpers that limit a multi-step operator's disk usage to its largest step."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources import files
from gaugeline.workspace import new_folder, short_lived_copies

_LOW_DISK_CONF = {
    # A step's shuffle files are safe to delete once its output table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    "spark.sql.parquet.compression.codec": "zstd",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
}


@contextmanager
def scratch_space(spark: SparkSession) -> Iterator[None]:
    """Temporarily apply low-disk settings and delete tables materialized in this scope on exit.

    Tables written by :func:`materialize_for_application` are retained.
    """
    original_conf = {key: spark.conf.get(key) for key in _LOW_DISK_CONF}
    try:
        for key, value in _LOW_DISK_CONF.items():
            spark.conf.set(key, value)
        with short_lived_copies(spark):
            yield
    finally:
        for key, value in original_conf.items():
            spark.conf.set(key, value)


@contextmanager
def scratch_folder(spark: SparkSession, purpose: str) -> Iterator[str]:
    """Yield a temporary path in the cluster's shared folder and delete it on exit."""
    folder = new_folder(spark, purpose)
    try:
        yield folder
    finally:
        files.delete_scratch_folder(spark, folder)


def materialize_for_application(df: DataFrame) -> DataFrame:
    """Materialize ``df`` as Parquet in shared storage, retained until the application exits."""
    spark = df.sparkSession
    path = new_folder(spark, "result")
    df.write.parquet(path, compression="zstd")
    files.delete_on_exit(spark, path)
    return spark.read.schema(df.schema).parquet(path)
