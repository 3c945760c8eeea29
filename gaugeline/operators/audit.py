"""Audit reports on documents excluded from the metrics and rows that fail data quality rules."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.buckets import BUCKET_SECONDS, is_valid_epoch
from gaugeline.functions.measures import weight_by_queries, sum_columns
from gaugeline.operators.postings import DOCUMENT_KEY
from gaugeline.operators.relational import (
    join_matching_nulls,
    union_all,
    with_group_totals,
)
from gaugeline.operators.trust import (
    STORED_DOCUMENT_KEY,
    FEED_BUCKET_KEY,
    LINEAGE_COLUMNS,
    SOURCE_CALL_KEY,
    filter_by_source_calls,
    cast_numeric_columns,
)
from gaugeline.topics import INDEXER, Topic
from gaugeline.workspace import broadcast_if_small

_ALLOCATION_FIELDS = (
    "indexer_wallet",
    "subgraph_deployment_ipfs_hash",
    "chain",
    "gateway_id",
)


def _union_with_topic(
    rows_by_topic: Mapping[Topic, DataFrame], *columns: str
) -> DataFrame:
    return union_all(
        df.selectExpr(*columns).withColumn("topic", F.lit(topic.label))
        for topic, df in rows_by_topic.items()
    )


def rejected_documents(
    rows_by_topic: Mapping[Topic, DataFrame], published_calls: DataFrame
) -> DataFrame:
    """Return documents whose source call is not in ``published_calls``, with row counts."""
    documents = (
        _union_with_topic(rows_by_topic, *SOURCE_CALL_KEY, "cid")
        .groupBy("topic", *SOURCE_CALL_KEY, "cid")
        .agg(F.count("*").alias("row_count"))
    )
    rejected = filter_by_source_calls(documents, published_calls, "left_anti")
    return rejected.groupBy(*DOCUMENT_KEY).agg(*sum_columns("row_count"))


def compute_document_totals(rows: DataFrame) -> DataFrame:
    """Compute row and query counts per document and bucket."""
    grouped = rows.groupBy(*FEED_BUCKET_KEY, *LINEAGE_COLUMNS, "cid")
    return grouped.agg(F.count("*").alias("row_count"), *sum_columns("query_count"))


def find_superseded_documents(trusted_totals: Mapping[Topic, DataFrame]) -> DataFrame:
    """Return trusted documents superseded by an earlier document for the same bucket.

    ``trusted_totals`` holds the output of :func:`compute_document_totals` for each topic.
    """
    bucket_key = ["topic", "feed", "bucket_start"]
    totals = _union_with_topic(trusted_totals, "*").withColumnRenamed(
        "start_epoch", "bucket_start"
    )
    return (
        with_group_totals(
            totals, bucket_key, winner=F.min(F.struct(*STORED_DOCUMENT_KEY, "cid"))
        )
        .filter(F.struct(*STORED_DOCUMENT_KEY) != F.col("winner").dropFields("cid"))
        .groupBy(*bucket_key, *STORED_DOCUMENT_KEY)
        .agg(
            F.min("cid").alias("cid"),
            *sum_columns("row_count", "query_count"),
            F.min("winner.block_number").alias("winner_block_number"),
            F.min("winner.cid").alias("winner_cid"),
        )
    )


def find_front_run_documents(
    rejected: DataFrame, postings: DataFrame, counted_buckets: DataFrame
) -> DataFrame:
    """Return rejected documents that a publisher also posted, flagging permanently lost buckets."""
    undated = F.col("bucket_start").isNull()
    first_posting = F.min(
        F.struct("log_index", undated.alias("undated"), "bucket_start", "feed")
    )
    front_run = (
        rejected.join(postings, DOCUMENT_KEY)
        .groupBy(*DOCUMENT_KEY, "row_count")
        .agg(first_posting.alias("posting"))
        .selectExpr(
            *DOCUMENT_KEY,
            "posting.feed",
            "posting.log_index AS publisher_log_index",
            "posting.bucket_start",
            "row_count",
        )
    )
    bucket_key = ["topic", "feed", "bucket_start"]
    stored_buckets = counted_buckets.select(*bucket_key, F.lit(True).alias("held"))
    is_lost = F.when(~undated, F.col("held").isNull())
    return front_run.join(stored_buckets, bucket_key, "left").select(
        *front_run.columns, is_lost.alias("bucket_lost")
    )


def _rule_violation_conditions() -> dict[str, Column]:
    """Map each rule to its violation condition. A comparison with null is not a violation."""
    start = F.col("start_epoch")
    end = F.col("end_epoch")
    duration = end.cast("decimal(20)") - start
    fees = F.col("total_query_fees")
    implied_fees = weight_by_queries("avg_query_fee")
    larger_fees = F.greatest(F.abs(fees), F.abs(implied_fees))
    return {
        "bad_start": start.isNull() | ~is_valid_epoch(start),
        "missing_key": F.lit("").isin(
            [F.coalesce(name, F.lit("")) for name in _ALLOCATION_FIELDS]
        ),
        "repeated_element": F.col("element") > F.col("first_element"),
        "bad_length": duration != BUCKET_SECONDS,
        "excess_successes": F.col("num_indexer_200_responses") > F.col("query_count"),
        "max_below_mean": F.col("max_indexer_latency_ms")
        < F.col("avg_indexer_latency_ms"),
        "fee_mismatch": F.abs(fees - implied_fees) > 0.01 * larger_fees,
    }


def find_inconsistent_rows(attempt_rows: DataFrame) -> DataFrame:
    """Return each stored indexer row, with numeric columns cast, once per ``rule`` it violates."""
    normalized_keys = {
        "wallet_key": F.lower("indexer_wallet"),
        "chain_key": F.lower("chain"),
        "gateway_key": F.lower("gateway_id"),
    }
    key = [
        *STORED_DOCUMENT_KEY,
        "start_epoch",
        "subgraph_deployment_ipfs_hash",
        *normalized_keys,
    ]
    rows = cast_numeric_columns(attempt_rows, INDEXER).withColumns(normalized_keys)
    duplicates = (
        rows.groupBy(*key)
        .agg(F.min("element").alias("first_element"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    violations = [
        F.when(condition, name)
        for name, condition in _rule_violation_conditions().items()
    ]
    return (
        join_matching_nulls(rows, broadcast_if_small(duplicates), key)
        .withColumn("rule", F.explode(F.array(*violations)))
        .filter("rule IS NOT NULL")
        .drop("first_element", *normalized_keys)
    )
