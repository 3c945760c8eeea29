"""Schemas and readers for the published tables that later runs consume."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugeline.sources import files
from gaugeline.sources.parquet import PartitionedTable, read_parquet
from gaugeline.topics import INDEXER, QUERY, Topic

_SERIES_SCHEMA = "deployment string, chain string, gateway string"
_METRICS_SCHEMA = (
    "query_count double, num_200 double, success_rate double, latency_ms double, "
    "blocks_behind double, total_query_fees double, avg_query_fee double"
)
_BUCKET_METRICS_SCHEMA = (
    "buckets bigint, bad_buckets bigint, worst_bucket_start bigint, "
    "worst_bucket_success_rate double, worst_bucket_queries double"
)
_WEIGHTED_SUMS_SCHEMA = "latency_x_queries double, blocks_behind_x_queries double"
_BAD_BUCKET_SCHEMA = (
    "indexer string, day date, bucket_start bigint, query_count double, num_200 double, "
    "success_rate double"
)

DAY_TABLES = {
    "allocation_bucket": (
        f"indexer string, {_SERIES_SCHEMA}, day date, bucket_start bigint, query_count double, "
        f"num_200 double, {_WEIGHTED_SUMS_SCHEMA}, total_query_fees double"
    ),
    "allocation_daily": (
        f"indexer string, {_SERIES_SCHEMA}, day date, {_METRICS_SCHEMA}, {_BUCKET_METRICS_SCHEMA}, {_WEIGHTED_SUMS_SCHEMA}"
    ),
    "deployment_daily": f"{_SERIES_SCHEMA}, day date, query_count double, buckets bigint",
    "indexer_daily": f"indexer string, day date, {_METRICS_SCHEMA}, allocations bigint, {_BUCKET_METRICS_SCHEMA}",
    "indexer_seconds_behind": (
        "indexer string, day date, seconds_behind_peers double, "
        "share_queries_over_5min_behind double, share_with_block_time double"
    ),
    "bad_buckets": _BAD_BUCKET_SCHEMA,
    "alerts": f"{_BAD_BUCKET_SCHEMA}, streak bigint",
    "feed_days": (
        "feed string, day date, topic string, buckets_posted bigint, buckets_stored bigint, "
        "unresolved_documents bigint, closing_block bigint, newest_bucket_start bigint, "
        "last_post_time bigint, is_final boolean"
    ),
}

# Maps each daily table to its source topic.
DAILY_SOURCES = {
    "allocation_daily": INDEXER,
    "deployment_daily": QUERY,
    "indexer_daily": INDEXER,
    "indexer_seconds_behind": INDEXER,
}

UNPARTITIONED_TABLES = {
    "feed_freshness": (
        "feed string, topic string, newest_bucket_start bigint, newest_bucket_end bigint, "
        "buckets bigint, last_post_block bigint, last_post_time bigint, "
        "post_ahead_of_newest_bucket_secs bigint"
    ),
    "posting_gaps": (
        "feed string, topic string, gap_start bigint, gap_end bigint, missing_buckets bigint"
    ),
}


def read_unpartitioned_table(
    spark: SparkSession, output_dir: str, name: str
) -> DataFrame:
    """Read one of the :data:`UNPARTITIONED_TABLES`. The result is empty if not yet published."""
    path = f"{output_dir}/{name}"
    return read_parquet(
        spark, UNPARTITIONED_TABLES[name], [path] if files.exists(spark, path) else []
    )


def day_table(spark: SparkSession, output_dir: str, name: str) -> PartitionedTable:
    """Return one of the :data:`DAY_TABLES` under ``output_dir``."""
    return PartitionedTable(spark, f"{output_dir}/{name}", DAY_TABLES[name])


def fact_schema(topic: Topic) -> str:
    """Return the DDL schema of a topic's fact table of trusted rows."""
    fields = topic.columns().replace(
        "most_recent_query_ts double", "most_recent_query_ts bigint"
    )
    return (
        "feed string, cid string, block_number bigint, log_index bigint, "
        f"document_log_index bigint, element bigint, {fields}, day date"
    )


def fact_table(spark: SparkSession, facts_dir: str, topic: Topic) -> PartitionedTable:
    """Return a topic's fact table: natively typed trusted rows, partitioned by day."""
    return PartitionedTable(
        spark, f"{facts_dir}/trusted_{topic.rows_table}", fact_schema(topic)
    )


def read_facts(
    spark: SparkSession,
    facts_dir: str,
    topic: Topic,
    days: Collection[date] | None = None,
) -> DataFrame:
    """Read the given days of a fact table, or all days by default.

    A missing table raises ``FileNotFoundError`` so that it is not mistaken for zero traffic.
    """
    table = fact_table(spark, facts_dir, topic)
    if not files.exists(spark, table.path):
        raise FileNotFoundError(
            f"No fact table at {table.path}; write_facts makes one."
        )
    return table.read(days)
