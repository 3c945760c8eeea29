"""Materialization of intermediate tables to shared storage, and size checks for broadcast joins."""

import tempfile
import uuid
from collections.abc import Callable, Iterable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.sources import files

BROADCAST_LIMIT_BYTES = 64 * 1024 * 1024

Result = TypeVar("Result")

_scoped_temp_folders: ContextVar[list[str] | None] = ContextVar(
    "short_lived", default=None
)


def shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``, which every executor can reach.

    Only a session that runs on one machine may fall back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="gaugeline-"))
    return sc.getCheckpointDir()


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared folder."""
    return f"{shared_folder(spark)}/{prefix}-{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return ``output_dir`` if set, otherwise a unique output path in the shared folder."""
    return output_dir or new_folder(spark, "output")


def materialize(frame: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Compute ``frame`` once by writing it to Parquet in the shared folder and reading it back.

    This truncates the lineage, survives executor loss and gives the optimizer an accurate size. The
    copy is read with ``spark``, by default the DataFrame's own session, and is deleted when the
    application or the enclosing :func:`short_lived_copies` context exits.
    """
    spark = spark or frame.sparkSession
    path = new_folder(spark, "stage")
    frame.write.parquet(path)
    temp_folders = _scoped_temp_folders.get()
    if temp_folders is None:
        files.delete_on_exit(spark, path)
    else:
        temp_folders.append(path)
    return spark.read.schema(frame.schema).parquet(path)


@contextmanager
def short_lived_copies(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the temporary folders that :func:`materialize` created in this context.

    Streaming jobs need this so that temporary data does not accumulate.
    """
    temp_folders: list[str] = []
    token = _scoped_temp_folders.set(temp_folders)
    try:
        yield
    finally:
        _scoped_temp_folders.reset(token)
        for path in temp_folders:
            files.delete_scratch_folder(spark, path)


def fits_broadcast(frame: DataFrame) -> bool:
    """Measure a flat, materialized DataFrame and return whether it is small enough to broadcast."""
    string_columns = [name for name, dtype in frame.dtypes if dtype == "string"]
    string_bytes = [
        F.coalesce(F.octet_length(name), F.lit(0)) for name in string_columns
    ]
    row_bytes = sum(string_bytes, F.lit(8 * (len(frame.columns) + 1)))
    return (frame.agg(F.sum(row_bytes)).first()[0] or 0) <= BROADCAST_LIMIT_BYTES


def broadcast_if_small(frame: DataFrame) -> DataFrame:
    """Materialize one side of a join, and add a broadcast hint if it is within the size limit."""
    frame = materialize(frame)
    return F.broadcast(frame) if fits_broadcast(frame) else frame


def create_isolated_session(spark: SparkSession) -> SparkSession:
    """Create a session with its own temp views and a copy of the current configuration."""
    session = spark.newSession()
    inherited_conf = session.conf.getAll
    for key, value in spark.conf.getAll.items():
        if inherited_conf.get(key) != value and session.conf.isModifiable(key):
            session.conf.set(key, value)
    return session


def run_in_parallel(
    spark: SparkSession, actions: Iterable[Callable[[], Result]]
) -> list[Result]:
    """Run independent Spark actions concurrently, so that stragglers do not idle the cluster."""
    # Each action gets its own copy of the caller's job group and other thread-local properties.
    tasks = [inheritable_thread_target(spark)(action) for action in actions]
    with ThreadPoolExecutor() as pool:
        futures = [pool.submit(copy_context().run, task) for task in tasks]
        return [future.result() for future in futures]
