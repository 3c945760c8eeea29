"""Sender activity reports per feed, used to detect a stale publisher list.

Both reports take calls from :func:`gaugeline.operators.postings.with_publisher_flag`.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.measures import sum_columns
from gaugeline.operators.postings import unpack_payloads
from gaugeline.operators.relational import left_join_aggregate
from gaugeline.workspace import materialize


def publisher_spans(calls: DataFrame) -> DataFrame:
    """Return each sender's active range per feed and how many other listed publishers overlap it."""
    spans = materialize(
        calls.groupBy("feed", "sender", "listed").agg(
            F.count("*").alias("calls"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            F.min("block_timestamp").alias("first_time"),
            F.max("block_timestamp").alias("last_time"),
        )
    )
    # Each array is bounded by the publisher list's size, however many unlisted senders a feed has.
    publishers_by_feed = (
        spans.filter("listed")
        .groupBy("feed")
        .agg(
            F.collect_list(F.struct("sender", "first_block", "last_block")).alias(
                "roster"
            )
        )
    )
    overlapping = F.filter(
        "roster",
        lambda other: (other["sender"] != F.col("sender"))
        & (other["first_block"] <= F.col("last_block"))
        & (other["last_block"] >= F.col("first_block")),
    )
    overlap_count = F.coalesce(F.array_size(overlapping), F.lit(0)).cast("bigint")
    joined = left_join_aggregate(spans, publishers_by_feed, ["feed"])
    return joined.withColumn("overlapping_publishers", overlap_count).drop("roster")


def unlisted_senders(calls: DataFrame) -> DataFrame:
    """Count unlisted senders' daily valid postings and their buckets no listed publisher covers."""
    bucket_key = ["feed", "topic", "bucket_start"]
    posting_counts = materialize(
        unpack_payloads(calls)
        .groupBy(*bucket_key, "day", "sender", "listed")
        .agg(
            F.count("*").alias("posting_count"),
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
        )
    )
    covered_buckets = (
        posting_counts.filter("listed")
        .select(*bucket_key, F.lit(True).alias("covered"))
        .distinct()
    )
    uncovered_start = F.when(F.col("covered").isNull(), F.col("bucket_start"))
    return (
        posting_counts.filter("NOT listed")
        .join(covered_buckets, bucket_key, "left")
        .groupBy("feed", "sender", "day")
        .agg(
            *sum_columns("posting_count"),
            F.count("bucket_start").alias("buckets_named"),
            F.count(uncovered_start).alias("buckets_uncovered"),
            F.min("first_block").alias("first_block"),
            F.max("last_block").alias("last_block"),
        )
    )
