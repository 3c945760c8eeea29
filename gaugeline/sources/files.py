"""Hadoop FileSystem helpers for operations that DataFrame readers and writers do not provide."""

import hashlib
from contextlib import closing

from pyspark.sql import SparkSession


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = spark._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified form of ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def list_names(spark: SparkSession, folder: str) -> set[str]:
    """Return the entry names in a directory, or an empty set if it does not exist."""
    fs, hadoop_path = _get_fs_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return set()
    return {status.getPath().getName() for status in fs.listStatus(hadoop_path)}


def fingerprint(spark: SparkSession, path: str) -> str:
    """Hash the path, modification time and size to detect rewritten, added or removed files."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    status = fs.getFileStatus(hadoop_path)
    summary = fs.getContentSummary(hadoop_path)
    metadata = (
        status.getPath().toString(),
        status.getModificationTime(),
        summary.getLength(),
    )
    return hashlib.sha256(repr(metadata).encode()).hexdigest()


def read_text(spark: SparkSession, path: str) -> str:
    """Read a small text file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.open(hadoop_path)) as stream:
        return stream.readAllBytes().decode()


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file, overwriting any existing file."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    with closing(fs.create(hadoop_path, True)) as stream:
        stream.write(text.encode())


def touch(spark: SparkSession, path: str) -> None:
    """Create an empty file, failing if it already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    fs.create(hadoop_path, False).close()


def rename(spark: SparkSession, path: str, target: str) -> None:
    """Rename a fully written file or directory, failing if ``target`` already exists."""
    fs, source_path = _get_fs_and_path(spark, path)
    target_path = _get_fs_and_path(spark, target)[1]
    fs.mkdirs(target_path.getParent())
    if fs.exists(target_path) or not fs.rename(source_path, target_path):
        raise OSError(f"Cannot rename {path} to {target}.")


def delete_scratch_folder(spark: SparkSession, scratch_folder: str) -> None:
    """Recursively delete a scratch directory created by this run."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_folder)
    fs.delete(hadoop_path, True)


def delete_on_exit(spark: SparkSession, scratch_folder: str) -> None:
    """Mark a scratch directory just created by this run for deletion on application exit."""
    fs, hadoop_path = _get_fs_and_path(spark, scratch_folder)
    fs.deleteOnExit(hadoop_path)
