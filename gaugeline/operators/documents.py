"""Integrity checks, schema validation and parsing of fetched text into typed rows.

A document is *verified* if any fetch of it matches the digest in the manifest. A verified document
that fails its topic's schema validation is *refused* in full, so none is stored partially parsed.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.strict_json import json_type, parse_array
from gaugeline.operators.postings import DOCUMENT_KEY
from gaugeline.operators.relational import left_join_aggregate, union_all
from gaugeline.operators.sieve import bit_mask, has_bit, word_index
from gaugeline.topics import EPOCHS, TOPICS, Topic
from gaugeline.workspace import materialize

_FETCH_FILENAME_PATTERN = r"(?s)^[0-9]+_(.*)\.json(\.gz)?\z"

# A cid referenced by more blocks than this is salted to spread its requests over several tasks.
REQUESTS_PER_SALT = 32


def parse_fetches(fetched: DataFrame) -> DataFrame:
    """Return fetch attempts with content and a valid file name, adding ``cid`` and ``sha256``."""
    is_valid = F.col("content").isNotNull() & F.col("file_name").rlike(
        _FETCH_FILENAME_PATTERN
    )
    # The fallback makes the digest non-nullable; otherwise a join on it would hash each text twice.
    digest = F.coalesce(F.sha2("content", 256), F.lit(""))
    return fetched.filter(is_valid).withColumns(
        {
            "cid": F.regexp_extract("file_name", _FETCH_FILENAME_PATTERN, 1),
            "sha256": digest,
        }
    )


def get_expected_digests(manifest: DataFrame) -> DataFrame:
    """Return the expected digest of each cid, lower-cased and deduplicated."""
    return manifest.selectExpr("cid", "lower(sha256) AS sha256").distinct()


def with_digests(requests: DataFrame, manifest: DataFrame) -> DataFrame:
    """Add the expected ``sha256`` to requests and materialize them for :func:`resolve_requests`."""
    return materialize(requests.join(get_expected_digests(manifest), "cid", "left"))


def deduplicate_texts(fetch_attempts: DataFrame) -> DataFrame:
    """Deduplicate fetched texts by cid and digest. Duplicates are also dropped map-side."""
    return fetch_attempts.select("cid", "sha256", "content").dropDuplicates(
        ["cid", "sha256"]
    )


def _integrity_error(is_verified: Column) -> Column:
    return (
        F.when(F.col("seen").isNull(), "unfetched")
        .when(F.col("sha256").isNull(), "no_digest")
        .when(~is_verified, "mismatch")
    )


def verify(requests: DataFrame, fetched: DataFrame, manifest: DataFrame) -> DataFrame:
    """Return each request's integrity status and first verified time, without shuffling text."""
    digest_matches = F.col("found") == F.col("sha256")
    fetch_summary = (
        parse_fetches(fetched)
        .groupBy(
            "cid",
            F.col("sha256").alias("found"),
            F.octet_length("content").alias("bytes"),
        )
        .agg(F.min("fetched_at").alias("fetched_at"))
        .join(get_expected_digests(manifest), "cid", "left")
        .groupBy("cid", "sha256")
        .agg(
            F.lit(True).alias("seen"),
            F.min(F.when(digest_matches, F.col("fetched_at"))).alias("verified_at"),
            F.min(F.when(digest_matches, F.col("bytes")))
            .cast("bigint")
            .alias("content_bytes"),
        )
    )
    status = _integrity_error(F.col("content_bytes").isNotNull()).otherwise("verified")
    return left_join_aggregate(requests, fetch_summary, ["cid"]).select(
        *DOCUMENT_KEY, status.alias("status"), "verified_at", "content_bytes"
    )


def _parse_items(content: Column, topic: Topic) -> Column:
    # Read name fields as variants, because the parser would silently coerce numbers to strings.
    return parse_array(content, f"struct<{topic.columns(name='variant')}>")


def _has_bad_element(items: Column, content: Column, topic: Topic) -> Column:
    """Check whether parsing failed or any element has an error that the parser does not catch."""

    def min_epoch(item: Column) -> Column:
        return F.least(*(item[name] for name in EPOCHS))

    def is_invalid(item: Column) -> Column:
        type_errors = [
            ~json_type(item[name]).isin("STRING", "VOID") for name in topic.names
        ]
        return reduce(or_, type_errors, item.isNull() | (min_epoch(item) < 0))

    # Epochs must be unsigned, but the parser reads -0 as 0. Reparse it as -1 to detect the sign.
    reparsed = _parse_items(F.replace(content, F.lit("-0"), F.lit("-1")), topic)
    has_negative_zero = F.when(
        F.exists(items, lambda item: min_epoch(item) == 0) & content.rlike(r":\s*-0"),
        F.exists(reparsed, lambda item: min_epoch(item) < 0),
    )
    return items.isNull() | F.exists(items, is_invalid) | has_negative_zero


def _with_schema_validation(texts: DataFrame, topic: Topic) -> DataFrame:
    """Replace ``content`` with an ``elements`` count and a failure ``reason`` or the ``items``."""
    content = F.col("content")
    # A document is reparsed to get its length only if it fails to parse with the topic's schema.
    length = F.coalesce(
        F.array_size("items"), F.array_size(parse_array(content, "string"))
    )
    reason = (
        F.when(F.col("elements").isNull(), F.when(content.isNotNull(), "not_array"))
        .when(F.col("elements") > topic.max_rows, "too_many_rows")
        .when(_has_bad_element(F.col("items"), content, topic), "bad_element")
    )
    return (
        texts.withColumn("items", _parse_items(content, topic))
        .withColumn("elements", length.cast("bigint"))
        .withColumn("reason", reason)
        .withColumn("items", F.when(F.col("reason").isNull(), F.col("items")))
        .drop("content")
    )


def _explode_items(validated: DataFrame, topic: Topic) -> DataFrame:
    passthrough_columns = validated.drop("items").columns
    return validated.select(
        *passthrough_columns, F.posexplode_outer("items").alias("element", "item")
    ).selectExpr(
        *passthrough_columns,
        "cast(element AS bigint) AS element",
        *(f"cast(item.{name} AS string) AS {name}" for name in topic.names),
        *(f"item.{name}" for name in (*EPOCHS, *topic.measures)),
    )


def parse_documents(texts: DataFrame, topic: Topic) -> DataFrame:
    """Explode each ``content`` into the topic's typed fields, numbered by ``element``.

    An empty or refused document produces one row with a null ``element``. Every row also has
    the array's length as ``elements`` and a ``reason``, which is null unless refused.
    """
    return _explode_items(_with_schema_validation(texts, topic), topic)


def _join_texts(requests: DataFrame, fetched: DataFrame) -> DataFrame:
    """Group requests by document and salt, adding verified ``content`` and ``seen`` if fetched.

    A Bloom filter built from the requests drops unrequested cids before their text is hashed and
    nulls out texts with an unexpected digest, so the single text shuffle carries little unneeded
    data. Duplicates are dropped map-side.
    """
    bloom_filter = (
        requests.groupBy("cid", "sha256")
        .count()
        .groupBy(word_index("cid").alias("word"))
        .agg(
            F.bit_or(bit_mask("cid")).alias("named"),
            F.bit_or(bit_mask("sha256")).alias("expected"),
            F.ceil(F.max("count") / REQUESTS_PER_SALT).alias("lanes"),
        )
    )

    def apply_bloom_filter(df: DataFrame) -> DataFrame:
        join_condition = (word_index("cid") == F.col("word")) & has_bit("named", "cid")
        return df.join(F.broadcast(bloom_filter), join_condition)

    candidate_text = F.when(
        has_bit("expected", "sha256"), F.struct("sha256", "content")
    )
    salted_texts = (
        apply_bloom_filter(parse_fetches(fetched).drop("sha256"))
        .withColumn("sha256", F.sha2("content", 256))
        .withColumn("lane", F.explode(F.sequence(F.lit(0), F.col("lanes") - 1)))
        .groupBy("cid", "lane")
        .agg(F.collect_set(candidate_text).alias("texts"))
    )
    request_details = F.struct(*requests.drop("topic", "cid", "sha256").columns)
    request_groups = (
        apply_bloom_filter(requests)
        .groupBy(
            "topic",
            "cid",
            "sha256",
            F.pmod(F.hash("block_number"), "lanes").alias("lane"),
        )
        .agg(F.collect_list(request_details).alias("requests"))
    )
    verified_text = F.get(
        F.filter("texts", lambda x: x["sha256"] == F.col("sha256")), 0
    )
    return (
        request_groups.hint("shuffle_hash")
        .join(salted_texts, ["cid", "lane"], "left")
        .select(
            *request_groups.drop("lane").columns,
            F.when(F.col("texts").isNotNull(), True).alias("seen"),
            verified_text["content"].alias("content"),
        )
    )


def _validate_topic_requests(request_groups: DataFrame, topic: Topic) -> DataFrame:
    """Return a topic's requests with ``outcome`` and :func:`_with_schema_validation` columns."""
    topic_groups = request_groups.filter(F.col("topic") == topic.label)
    integrity_error = _integrity_error(F.col("content").isNotNull())
    schema_outcome = F.when(F.col("reason").isNull(), "resolved").otherwise("refused")
    return _with_schema_validation(
        topic_groups.withColumn("fault", integrity_error), topic
    ).select(
        "topic",
        "cid",
        F.inline("requests"),
        F.coalesce("fault", schema_outcome).alias("outcome"),
        "reason",
        "elements",
        "items",
    )


def validate_requests(requests: DataFrame, fetched: DataFrame) -> DataFrame:
    """Compute :attr:`Resolution.outcomes` for requests with digests, omitting the typed rows."""
    request_groups = _join_texts(requests, fetched)
    return materialize(
        union_all(
            _validate_topic_requests(request_groups, topic).drop("items")
            for topic in TOPICS
        )
    )


def parse_requested(
    requests: DataFrame, fetched: DataFrame, topics: Sequence[Topic] = TOPICS
) -> DataFrame:
    """Verify and parse requested documents. Requests must have digests and belong to ``topics``.

    Documents are joined to requests before being exploded, so no typed rows are shuffled. Write the
    result once, and read it through a :class:`Resolution`.
    """
    request_groups = _join_texts(requests, fetched)
    return union_all(
        _explode_items(_validate_topic_requests(request_groups, topic), topic)
        for topic in topics
    )


def refusals(outcomes: DataFrame) -> DataFrame:
    """Return verified documents that failed schema validation, with the reason."""
    return outcomes.filter("outcome = 'refused'").select(
        *DOCUMENT_KEY, "reason", "elements"
    )


@dataclass(frozen=True)
class Resolution:
    """The result of resolving a set of document requests.

    Attributes:
        parsed: A materialized table with one row per request and ``element``, or a single row for
            a request with no elements.
    """

    parsed: DataFrame

    @property
    def outcomes(self) -> DataFrame:
        """The requests with their ``outcome``, failure ``reason`` and number of ``elements``.

        The outcome is unfetched, no_digest, mismatch, refused or resolved.
        """
        fields = {field for topic in TOPICS for field in topic.fields}
        return self.parsed.filter("element IS NULL OR element = 0").drop(
            "element", *fields
        )

    @property
    def documents(self) -> DataFrame:
        """The resolved requests, with their ``row_count``."""
        resolved = self.outcomes.filter("outcome = 'resolved'")
        return resolved.withColumnRenamed("elements", "row_count").drop(
            "outcome", "reason"
        )

    @property
    def refusals(self) -> DataFrame:
        """The verified documents that failed schema validation, with the reason."""
        return refusals(self.outcomes)

    def rows(self, topic: Topic) -> DataFrame:
        """Return a topic's typed rows, each with the columns of its request."""
        return self.parsed.filter(
            (F.col("topic") == topic.label) & F.col("element").isNotNull()
        )


def resolve_requests(
    requests: DataFrame, fetched: DataFrame, topics: Sequence[Topic] = TOPICS
) -> Resolution:
    """Run :func:`parse_requested` and materialize the result as an intermediate table."""
    return Resolution(materialize(parse_requested(requests, fetched, topics)))
