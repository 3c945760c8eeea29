"""Batch and streaming access to the input tables in a data folder."""

import copy
from collections.abc import Collection, Iterator, Mapping, Sequence
from datetime import date
from functools import cached_property, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.sources import day_index, files
from gaugeline.sources.commits import Commits, Snapshot, load_snapshot
from gaugeline.sources.day_index import BASE_COMMIT
from gaugeline.sources.document_files import read_document_files, report_unreadable
from gaugeline.sources.parquet import Schema, read_parquet
from gaugeline.sources.schemas import SCHEMAS, SETTINGS_TABLES, STORE_TABLES
from gaugeline.topics import TOPICS

# Name prefix of a sealed commit, which holds the entire store and supersedes all earlier commits.
SEALED_PREFIX = "sealed-"

_FETCH_TABLES = ("fetched_documents", "archived_documents")


def table_path(folder: str, name: str) -> str:
    """Return a table's path, ``<folder>/<name>.parquet``, which may be a file or a folder."""
    return f"{folder}/{name}.parquet"


def store_additions(spark: SparkSession, folder: str) -> Commits:
    """Return the commits that merges have added to the store tables under ``folder``."""
    return Commits(spark, f"{folder}/store_additions")


class Tables(Mapping[str, DataFrame]):
    """A mapping of table names to DataFrames. Each table's file listing is fixed on first access.

    Store tables include the folder's :func:`store_additions`, all read from the same snapshot. A
    settings table may also be stored as ``<name>.csv``, so that it can be edited by hand.

    Args:
        spark: The Spark session used for reads.
        folder: The data folder.
        merged_dir: Another folder whose commits are included. If set, the store may start empty.
        documents_dir: A folder of JSON files to read instead of fetched or archived documents.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        merged_dir: str | None = None,
        documents_dir: str | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.merged_dir = merged_dir
        self.documents_dir = documents_dir
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self._open(name)
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SCHEMAS)

    def __len__(self) -> int:
        return len(SCHEMAS)

    @cached_property
    def snapshot(self) -> Snapshot:
        """A snapshot of the commits added to the store."""
        roots = {
            files.qualify_path(self.spark, path)
            for path in (self.folder, self.merged_dir)
            if path
        }
        return load_snapshot(
            self.spark, [store_additions(self.spark, root).folder for root in roots]
        )

    def with_table(self, name: str, frame: DataFrame) -> "Tables":
        """Return a copy with table ``name`` replaced by ``frame``."""
        clone = copy.copy(self)
        clone.snapshot, clone._opened = self.snapshot, {**self._opened, name: frame}
        return clone

    def last_seq(self) -> int:
        """Return the store's maximum ``_seq``. A full scan is only needed before its first commit."""
        seq_paths = self.snapshot.parts("last_seq")
        seq_dfs = [read_parquet(self.spark, "_seq bigint", seq_paths)]
        seq_dfs += (
            [] if seq_paths else [self[name].select("_seq") for name in STORE_TABLES]
        )
        return reduce(DataFrame.union, seq_dfs).agg(F.max("_seq")).first()[0] or 0

    def day_index(self, name: str, schema: Schema = day_index.SCHEMA) -> DataFrame:
        """Read the day index for a table of typed rows, building any missing index files.

        The result may also include entries for the other topic's table.
        """
        unindexed_parts = [(BASE_COMMIT, path) for path in self._given(name)] + [
            (commit, tables[name])
            for commit, tables in self.snapshot.commits.items()
            if name in tables and day_index.TABLE not in tables
        ]
        sidecars = [
            day_index.get_or_create_index(self.spark, name, *part)
            for part in unindexed_parts
        ]
        return read_parquet(
            self.spark, schema, sidecars + self.snapshot.parts(day_index.TABLE)
        )

    def rows_around(
        self, name: str, days: Collection[date]
    ) -> tuple[DataFrame, tuple[int, int]]:
        """Return typed rows from the files that may contain ``days``, and those days' block range.

        Commits without those days are skipped without listing their files. Base or sealed files
        outside the days' file name range are pruned without being opened.
        """
        base_commit = next(
            (c for c in self.snapshot.commits if c.startswith(SEALED_PREFIX)),
            BASE_COMMIT,
        )
        is_base = F.col("commit") == base_commit
        day_filter = F.col("day").isin(list(days))
        min_block, max_block, first_file, last_file, commits = (
            self.day_index(name)
            .filter((F.col("table_name") == name) & day_filter)
            .agg(
                F.coalesce(F.min("first_block"), F.lit(0)),
                F.coalesce(F.max("last_block"), F.lit(-1)),
                F.min(F.when(is_base, F.col("first_file"))),
                F.max(F.when(is_base, F.col("last_file"))),
                F.collect_set("commit"),
            )
            .first()
        )
        df = self.snapshot.read(name, SCHEMAS[name], set(commits) - {base_commit})
        if base_commit in commits:
            initial_df = read_parquet(self.spark, SCHEMAS[name], self._given(name))
            base_df = (
                initial_df
                if base_commit == BASE_COMMIT
                else self.snapshot.read(name, SCHEMAS[name], [base_commit])
            )
            df = base_df.filter(
                day_index.file_name(name).between(first_file, last_file)
            ).union(df)
        return df, (min_block, max_block)

    def _given(self, name: str) -> list[str]:
        """Return a store table's base paths, or none if sealed or the store started without any."""
        path = table_path(self.folder, name)
        is_optional = self.merged_dir or self.snapshot.commits
        is_missing = is_optional and not files.exists(self.spark, path)
        return [] if is_missing or BASE_COMMIT in self.snapshot.replaced else [path]

    def _open(self, name: str) -> DataFrame:
        schema = SCHEMAS[name]
        parquet_path = table_path(self.folder, name)
        if name in _FETCH_TABLES and self.documents_dir:
            report_unreadable(self.spark, self.documents_dir)
            return read_document_files(self.spark, self.documents_dir)
        if name in SETTINGS_TABLES and not files.exists(self.spark, parquet_path):
            csv_path = f"{self.folder}/{name}.csv"
            return self.spark.read.csv(
                csv_path, schema, header=True, comment="#", mode="FAILFAST"
            )
        if name not in STORE_TABLES:
            return read_parquet(self.spark, schema, [parquet_path])
        base_df = read_parquet(self.spark, schema, self._given(name))
        return (
            base_df.union(self.snapshot.read(name, schema))
            if self.snapshot.parts(name)
            else base_df
        )


def add_to_store(
    store: Tables,
    tables: Mapping[str, DataFrame],
    seq: int,
    name: str | None = None,
    replaces: Collection[str] = (),
    by: Sequence[str] = (),
) -> None:
    """Commit rows under the store's ``merged_dir``, with their day index and their last ``seq``."""
    replaced_commits = replaces and {*replaces, *store.snapshot.replaced}
    with store_additions(store.spark, store.merged_dir).draft(
        name, replaced_commits
    ) as draft:
        written = draft.write_all(tables, *by)
        metadata_tables = {"last_seq": store.spark.sql(f"SELECT bigint({seq}) AS _seq")}
        if row_tables := [
            topic.rows_table for topic in TOPICS if topic.rows_table in written
        ]:
            indexes = (
                day_index.build_day_index(written[table], table, draft.name)
                for table in row_tables
            )
            metadata_tables[day_index.TABLE] = reduce(DataFrame.union, indexes)
        draft.write_all(metadata_tables)


def read_stream(
    spark: SparkSession, folder: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read a table as a stream of the Parquet files that arrive in its folder."""
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(table_path(folder, name))
