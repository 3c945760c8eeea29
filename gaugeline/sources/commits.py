"""Atomic appends across multiple tables."""

import uuid
from collections.abc import Collection, Iterable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial
from itertools import count

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources import files
from gaugeline.sources.parquet import Schema, bounded_writer, read_parquet
from gaugeline.workspace import run_in_parallel

COMMITS_PER_FOLD = 16

_MARKER = "_COMMITTED"
_REPLACED = "_REPLACED"


@dataclass(frozen=True)
class Snapshot:
    """A point-in-time view of the committed data.

    Attributes:
        commits: Table paths for each active commit, keyed by commit name and then table name.
        replaced: Names of the commits that have been superseded.
    """

    spark: SparkSession
    commits: Mapping[str, Mapping[str, str]]
    replaced: frozenset[str]

    def parts(
        self, table: str, commit_names: Collection[str] | None = None
    ) -> list[str]:
        """Return a table's paths across all active commits, or only those in ``commit_names``."""
        selected_commits = (
            paths
            for name, paths in self.commits.items()
            if commit_names is None or name in commit_names
        )
        return [paths[table] for paths in selected_commits if table in paths]

    def read(
        self, table: str, schema: Schema, commit_names: Collection[str] | None = None
    ) -> DataFrame:
        """Read a table from all active commits, or only those in ``commit_names``."""
        return read_parquet(
            self.spark,
            schema,
            self.parts(table, commit_names),
            recursiveFileLookup="true",
        )


def load_snapshot(spark: SparkSession, folders: Iterable[str]) -> Snapshot:
    """Load a combined snapshot of the commits in ``folders``.

    Compacted commits have names that sort last. They are read first, so the commits they
    supersede do not need to be listed.
    """
    candidates = [
        (name, folder) for folder in folders for name in files.list_names(spark, folder)
    ]
    commits, superseded = {}, set()
    for name, folder in sorted(candidates, reverse=True):
        entries = (
            set() if name in superseded else files.list_names(spark, f"{folder}/{name}")
        )
        if _MARKER in entries:
            tables = entries - {_MARKER, _REPLACED}
            commits[name] = {table: f"{folder}/{name}/{table}" for table in tables}
            if _REPLACED in entries:
                superseded.update(
                    files.read_text(spark, f"{folder}/{name}/{_REPLACED}").split()
                )
    active_commits = {
        name: commits[name] for name in sorted(commits.keys() - superseded)
    }
    return Snapshot(spark, active_commits, frozenset(superseded))


@dataclass(frozen=True)
class PendingCommit:
    """An in-progress commit that is not yet visible to readers."""

    spark: SparkSession
    name: str
    folder: str

    def write(self, table: str, df: DataFrame, *by: str) -> DataFrame:
        """Write one table, partitioned on the ``by`` columns, and read it back."""
        path = f"{self.folder}/{table}"
        bounded_writer(df).partitionBy(*by).parquet(path, mode="overwrite")
        return read_parquet(self.spark, df.schema, [path])

    def write_all(
        self, tables: Mapping[str, DataFrame], *by: str
    ) -> dict[str, DataFrame]:
        """Write multiple tables in parallel."""
        write_tasks = [
            partial(self.write, table, df, *by) for table, df in tables.items()
        ]
        return dict(zip(tables, run_in_parallel(self.spark, write_tasks), strict=True))


class Commits:
    """A single-writer commit log stored as ``<commit>/<table>`` Parquet directories.

    A marker file is created after all of a commit's tables are written, and readers skip commits
    without it. A failed job therefore exposes no partial writes, even on object stores without
    atomic renames. A commit can atomically supersede others. Their files are retained, since
    running queries may still be reading them.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = folder

    def has(self, name: str) -> bool:
        """Return whether the named commit completed, even if it has since been superseded."""
        return files.exists(self.spark, f"{self.folder}/{name}/{_MARKER}")

    def snapshot(self) -> Snapshot:
        """Load the current snapshot."""
        return load_snapshot(self.spark, [self.folder])

    def read(self, table: str, schema: Schema) -> DataFrame:
        """Read all committed rows of a table."""
        return self.snapshot().read(table, schema)

    @contextmanager
    def draft(
        self, name: str | None = None, replaces: Collection[str] = ()
    ) -> Iterator[PendingCommit]:
        """Yield a pending commit and finalize it if the block succeeds.

        ``replaces`` must also include every commit that the listed commits superseded.
        """
        name = name or uuid.uuid4().hex
        pending_commit = PendingCommit(self.spark, name, f"{self.folder}/{name}")
        yield pending_commit
        if replaces:
            files.write_text(
                self.spark,
                f"{pending_commit.folder}/{_REPLACED}",
                "\n".join(sorted(replaces)),
            )
        files.touch(self.spark, f"{pending_commit.folder}/{_MARKER}")

    def append(self, tables: Mapping[str, DataFrame], name: str | None = None) -> None:
        """Append to all ``tables`` atomically. Retrying a committed ``name`` is a no-op."""
        if not (name and self.has(name)):
            with self.draft(name) as pending_commit:
                pending_commit.write_all(tables)

    def fold(self, schemas: Mapping[str, Schema]) -> None:
        """Run tiered compaction, merging each full level into one commit at the next level.

        The active commit count and write amplification then grow only logarithmically over time.
        """
        for level in count():
            snapshot = self.snapshot()
            commit_names = {
                name for name in snapshot.commits if _compaction_level(name) == level
            }
            if len(commit_names) < COMMITS_PER_FOLD:
                return
            tables = {
                table: snapshot.read(table, schemas[table], commit_names)
                for table in schemas
            }
            name = f"folded-{level + 1}-{uuid.uuid4().hex}"
            with self.draft(name, commit_names | snapshot.replaced) as pending_commit:
                pending_commit.write_all(tables)


def _compaction_level(name: str) -> int:
    return int(name.split("-")[1]) if name.startswith("folded-") else 0
