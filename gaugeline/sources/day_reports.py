"""Read and write daily JSON reports: ``{"day": ..., "documents": ..., "indexers": [...]}``."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugeline.sources import files

_ENTRY = (
    "indexer string, query_count double, num_200 double, success_rate double, latency_ms double, "
    "blocks_behind double, total_query_fees double, buckets bigint, bad_buckets bigint, "
    "worst_bucket_start bigint"
)
REPORT_SCHEMA = f"day date, documents bigint, indexers array<struct<{_ENTRY}>>"


def _day_folders(spark: SparkSession, reports_dir: str, day: date | None) -> list[str]:
    names = files.list_names(spark, reports_dir)
    return [
        f"{reports_dir}/{name}"
        for name in sorted(names)
        if name.startswith(f"day={day or ''}")
    ]


def write_day_reports(
    entries_df: DataFrame, reports_dir: str, day: date | None = None
) -> None:
    """Overwrite the report for one day or all days, clearing it for days with no entries.

    ``entries_df`` has one row per indexer and day, with the day's ``documents`` count. Each report
    is one file written by a single task, but is streamed one line per indexer rather than built
    as a single value.
    """
    sort_order = F.asc_nulls_last("indexer")
    day_window = Window.partitionBy("day").orderBy(sort_order)
    entry_json = F.to_json(
        F.struct(*StructType.fromDDL(_ENTRY).names), {"ignoreNullFields": "false"}
    )
    header = F.format_string(
        '{"day":"%s","documents":%d,"indexers":[\n',
        F.col("day").cast("string"),
        "documents",
    )
    line = F.concat(
        F.when(F.lag("day").over(day_window).isNull(), header).otherwise(""),
        entry_json,
        F.when(F.lead("day").over(day_window).isNull(), "\n]}").otherwise(","),
    )
    lines_df = entries_df.withColumn("line", line).sortWithinPartitions(
        "day", sort_order
    )
    writer = lines_df.select("day", "line").write.mode("overwrite").partitionBy("day")
    spark = entries_df.sparkSession
    existing_files = {
        path: files.list_names(spark, path)
        for path in _day_folders(spark, reports_dir, day)
    }
    writer.options(partitionOverwriteMode="dynamic", maxRecordsPerFile=0).text(
        reports_dir
    )
    for path, file_names in existing_files.items():
        if files.list_names(spark, path) == file_names:
            lines_df.select("line").limit(0).write.mode("overwrite").text(path)


def read_day_reports(
    spark: SparkSession, reports_dir: str, day: date | None = None
) -> DataFrame:
    """Read reports for one day or all days, returning one row per entry with 1-based ``place``."""
    paths = _day_folders(spark, reports_dir, day)
    reports_df = spark.read.json(
        paths, REPORT_SCHEMA, multiLine=True, mode="FAILFAST", recursiveFileLookup=True
    )
    return reports_df.select(
        "day", "documents", F.posexplode("indexers").alias("position", "entry")
    ).selectExpr("day", "documents", "position + 1L AS place", "entry.*")
