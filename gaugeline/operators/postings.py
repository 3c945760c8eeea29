"""Extract postings from calls and resolve them against stored documents."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.buckets import BUCKET_SECONDS, utc_day
from gaugeline.functions.calldata import decode_payload, topic_label
from gaugeline.functions.numbers import round_to_integer, to_number
from gaugeline.functions.strict_json import json_type, parse_objects
from gaugeline.operators.relational import left_join_aggregate, union_all
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.topics import TOPICS

DOCUMENT_KEY = ["topic", "block_number", "cid"]

POSTING_COLUMNS = (
    "feed",
    "block_number",
    "log_index",
    "block_timestamp",
    "topic",
    "cid",
    "bucket_start",
    "day",
)


def _with_sender(calls: DataFrame) -> DataFrame:
    return calls.selectExpr("*", "address AS feed", "lower(tx_from) AS sender")


def _filter_by_publishers(calls: DataFrame, publishers: DataFrame) -> DataFrame:
    return _with_sender(calls).join(
        publishers.selectExpr("address AS sender"), "sender", "semi"
    )


def with_publisher_flag(calls: DataFrame, publishers: DataFrame) -> DataFrame:
    """Add ``feed``, the lowercase ``sender`` and a ``listed`` publisher flag to every call."""
    listed_senders = publishers.selectExpr("address AS sender", "true AS listed")
    return (
        _with_sender(calls)
        .join(listed_senders, "sender", "left")
        .fillna(False, "listed")
    )


def published_calls(calls: DataFrame, publishers: DataFrame) -> DataFrame:
    """Return calls sent by listed publishers. The list applies to every feed at all times."""
    publisher_calls = _filter_by_publishers(calls, publishers)
    return publisher_calls.selectExpr(
        "block_number", "log_index", "feed", "sender AS publisher"
    )


def unpack_payloads(calls: DataFrame, payload_col: str = "_payload") -> DataFrame:
    """Explode each call's payload into one row per posting of a known topic, regardless of sender.

    Adds ``topic``, ``cid``, ``cid_is_string``, ``bucket_start`` and ``day`` to the call's columns.
    A posting's timestamp is the end of its bucket, but its day is derived from the bucket start.
    Undecodable payloads and invalid array elements produce no rows.
    """
    parsed_postings = parse_objects(
        F.col("message"), "topic string, hash variant, timestamp string"
    )
    return (
        calls.withColumn("message", decode_payload(F.col(payload_col)))
        .select("*", F.inline(parsed_postings))
        .withColumns(
            {
                "topic": topic_label(F.col("topic")),
                "cid": F.try_variant_get("hash", "$", "string"),
                "cid_is_string": json_type(F.col("hash")) == "STRING",
                "bucket_start": round_to_integer(
                    to_number("timestamp") - BUCKET_SECONDS
                ),
            }
        )
        .filter("topic IS NOT NULL")
        .withColumn("day", utc_day(F.col("bucket_start")))
        .drop(payload_col, "message", "fault", "hash", "timestamp")
    )


def postings(calls: DataFrame, publishers: DataFrame) -> DataFrame:
    """Return the document references posted by listed publishers, with topic, bucket and day."""
    return unpack_payloads(_filter_by_publishers(calls, publishers)).select(
        *POSTING_COLUMNS
    )


def is_accepted(settings: Settings = DEFAULTS) -> Column:
    """Check whether a document record is verified. Always true if verification is disabled."""
    return (
        F.col("verified").cast("string") == "true"
        if settings.require_verified
        else F.lit(True)
    )


def document_records(store: Mapping[str, DataFrame]) -> DataFrame:
    """Union the document records of both topics, including unverified records."""
    return union_all(
        store[topic.documents_table].select(
            F.lit(topic.label).alias("topic"), "block_number", "cid", "verified"
        )
        for topic in TOPICS
    )


def stored_documents(records: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the keys (topic, block number and CID) that join accepted documents to postings."""
    return records.filter(is_accepted(settings)).select(*DOCUMENT_KEY)


def with_resolution(
    postings_df: DataFrame, records: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a ``reason`` explaining why a posting's document is unresolved, or null if resolved."""
    acceptance = records.groupBy(*DOCUMENT_KEY).agg(
        F.bool_or(is_accepted(settings)).alias("accepted")
    )
    reason = (
        F.when(F.col("cid").isNull(), "no_hash")
        .when(F.col("accepted").isNull(), "not_stored")
        .when(~F.col("accepted"), "unverified")
    )
    return (
        left_join_aggregate(postings_df, acceptance, DOCUMENT_KEY)
        .withColumn("reason", reason)
        .drop("accepted")
    )
