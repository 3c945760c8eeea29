"""Read and write the unpartitioned and partitioned Parquet tables that jobs publish."""

from collections.abc import Collection, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.sources import files
from gaugeline.workspace import run_in_parallel, output_folder

MAX_ROWS_PER_FILE = 2_000_000

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"

Schema = StructType | str
PartitionValue = date | int | str


def read_parquet(
    spark: SparkSession, schema: Schema, paths: Sequence[str], **options: str
) -> DataFrame:
    """Read ``paths`` with columns in schema order, or return an empty DataFrame given no paths."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    if not paths:
        null_columns = [
            F.lit(None).cast(field.dataType).alias(field.name) for field in struct_type
        ]
        return spark.range(0).select(*null_columns).limit(0)
    df = spark.read.schema(struct_type).options(**options).parquet(*paths)
    return df if df.columns == struct_type.names else df.select(*struct_type.names)


def bounded_writer(frame: DataFrame) -> DataFrameWriter:
    """Return a writer that limits each file to :data:`MAX_ROWS_PER_FILE` rows."""
    return frame.write.option("maxRecordsPerFile", MAX_ROWS_PER_FILE)


class PartitionedTable:
    """A Parquet table with Hive-style partitioning, by day by default.

    Reading or overwriting selected partitions never opens files in the others. With multiple
    partition columns, ``values`` always refers to the first.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: Schema,
        by: Sequence[str] = ("day",),
    ):
        self.spark = spark
        self.path = path
        self.schema = schema
        self.by = by

    def read(self, values: Collection[PartitionValue] | None = None) -> DataFrame:
        """Read the given partitions, or all partitions by default."""
        folders = [self._folder(value) for value in sorted(self.partitions(values))]
        return read_parquet(self.spark, self.schema, folders, basePath=self.path)

    def write(
        self, frame: DataFrame, gather: bool = True, order: Sequence[str] = ()
    ) -> None:
        """Overwrite only the partitions present in ``frame`` (dynamic partition overwrite).

        With ``gather``, a rebalance shuffle coalesces each small partition into one file and splits
        large ones across tasks. Without it, each task writes a file per partition it has rows for.
        Sorting by the ``order`` columns improves compression of the files and of later shuffles.
        """
        df = frame.hint("rebalance", *self.by) if gather else frame
        df = df.sortWithinPartitions(*self.by, *order) if order else df
        writer = bounded_writer(df).partitionBy(*self.by)
        writer.option("partitionOverwriteMode", "dynamic").parquet(
            self.path, mode="overwrite"
        )

    def replace(
        self,
        frame: DataFrame,
        values: Collection[PartitionValue] | None = None,
        gather: bool = True,
    ) -> None:
        """Overwrite the given partitions, or all partitions by default, with ``frame``.

        Unlike :meth:`write`, this also truncates those with no rows in ``frame``. They are detected
        by their file listing being unchanged after the write.
        """
        old_files = {value: self._files(value) for value in self.partitions(values)}
        self.write(frame, gather=gather and (values is None or len(values) > 1))
        stale_values = [
            value for value, names in old_files.items() if self._files(value) == names
        ]
        run_in_parallel(
            self.spark, [partial(self._empty, value) for value in stale_values]
        )

    def partitions(self, values: Collection[PartitionValue] | None = None) -> set[str]:
        """Return the existing partition values as strings, optionally limited to ``values``."""
        prefix = f"{self.by[0]}="
        names = files.list_names(self.spark, self.path)
        existing = {
            name.removeprefix(prefix) for name in names if name.startswith(prefix)
        }
        return (
            existing if values is None else existing & {str(value) for value in values}
        )

    def partitions_for(self, frame: DataFrame) -> set[str]:
        """Return the distinct partition values in ``frame`` as strings."""
        partition_value = F.coalesce(
            F.col(self.by[0]).cast("string"), F.lit(_NULL_PARTITION)
        )
        return {row[0] for row in frame.select(partition_value).distinct().collect()}

    def _files(self, value: str) -> set[str]:
        return files.list_names(self.spark, self._folder(value))

    def _empty(self, value: str) -> None:
        self.read([]).drop(*self.by).write.parquet(
            self._folder(value), mode="overwrite"
        )

    def _folder(self, value: str) -> str:
        return f"{self.path}/{self.by[0]}={value}"


def publish(frame: DataFrame, output_dir: str | None, table: str) -> DataFrame:
    """Overwrite ``<output_dir>/<table>`` with ``frame`` and read it back."""
    spark = frame.sparkSession
    path = f"{output_folder(spark, output_dir)}/{table}"
    bounded_writer(frame).parquet(path, mode="overwrite")
    return read_parquet(spark, frame.schema, [path])


def publish_by_day(
    frame: DataFrame, output_dir: str | None, table: str, day: date | None = None
) -> DataFrame:
    """Overwrite one or all day partitions of ``<output_dir>/<table>`` and read them back."""
    spark = frame.sparkSession
    target = PartitionedTable(
        spark, f"{output_folder(spark, output_dir)}/{table}", frame.schema
    )
    days = None if day is None else [day]
    target.replace(frame, days)
    return target.read(days)
