"""Filter stored rows to trusted documents and deduplicate them per bucket.

A row is *trusted* if its document is verified and was referenced by an allowlisted publisher. Of
the trusted documents with rows in the same feed and bucket, only the first in block order is
*counted*, since a repost would double-count the bucket. The trust filter runs first, so an unlisted
sender can never displace a trusted document.

Both checks give the same result for all of a document's rows in a bucket. They therefore run on
*claims*, one per document and bucket, which are thousands of times fewer than the rows.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.buckets import is_valid_epoch, utc_day
from gaugeline.functions.numbers import round_to_integer, to_integer, to_number
from gaugeline.operators.postings import is_accepted
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.topics import EPOCHS, Topic
from gaugeline.workspace import broadcast_if_small, materialize

FEED_BUCKET_KEY = ("feed", "day", "start_epoch")
STORED_DOCUMENT_KEY = ("block_number", "document_log_index")
SOURCE_CALL_KEY = ("block_number", "source_log_index")
LINEAGE_COLUMNS = (*STORED_DOCUMENT_KEY, "source_log_index")


def _string_columns(rows: DataFrame) -> set[str]:
    return {name for name, dtype in rows.dtypes if dtype == "string"}


def with_epochs(rows: DataFrame) -> DataFrame:
    """Cast string epoch columns to integers and rename ``address`` to ``feed``."""
    casts = {
        name: to_integer(name) for name in _string_columns(rows).intersection(EPOCHS)
    }
    return rows.withColumns(casts).withColumnRenamed("address", "feed")


def with_measures(rows: DataFrame, topic: Topic) -> DataFrame:
    """Cast the topic's measure columns to numeric types."""
    casts = {
        name: to_number(name)
        for name in _string_columns(rows).intersection(topic.measures)
    }
    if "most_recent_query_ts" in topic.measures:
        timestamp_ms = casts.get("most_recent_query_ts", F.col("most_recent_query_ts"))
        casts["most_recent_query_ts"] = round_to_integer(timestamp_ms)
    return rows.withColumns(casts)


def cast_numeric_columns(rows: DataFrame, topic: Topic) -> DataFrame:
    """Cast epoch and measure columns to numeric types and rename ``address`` to ``feed``."""
    return with_measures(with_epochs(rows), topic)


def with_day(rows: DataFrame) -> DataFrame:
    """Filter typed rows to those with a valid ``start_epoch`` and add its UTC ``day``."""
    start_epoch = F.col("start_epoch")
    return rows.filter(is_valid_epoch(start_epoch)).withColumn(
        "day", utc_day(start_epoch)
    )


def block_range(rows: DataFrame) -> tuple[int, int]:
    """Return the minimum and maximum block number, or an empty range if there are no rows.

    The store is written roughly in block order, so filtering on this range lets Parquet
    statistics skip the remaining history in the row, document and call tables.
    """
    min_block, max_block = rows.agg(
        F.min("block_number"), F.max("block_number")
    ).first()
    return (0, -1) if min_block is None else (min_block, max_block)


def filter_by_source_calls(
    rows: DataFrame, calls: DataFrame, how: str = "left_semi"
) -> DataFrame:
    """Keep rows or claims whose source call is in ``calls``; ``left_anti`` inverts the filter."""
    call_keys = calls.selectExpr("block_number", "log_index AS source_log_index")
    return rows.join(call_keys, list(SOURCE_CALL_KEY), how)


def trusted_claims(
    claims: DataFrame,
    documents: DataFrame,
    published_calls: DataFrame,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the claims of accepted documents first referenced by one of ``published_calls``."""
    accepted = documents.filter(is_accepted(settings)).selectExpr(
        "block_number", "log_index AS document_log_index"
    )
    return filter_by_source_calls(
        claims.join(accepted, list(STORED_DOCUMENT_KEY), "left_semi"), published_calls
    )


def find_orphan_rows(
    rows: DataFrame, documents: DataFrame, calls: DataFrame
) -> DataFrame:
    """Return rows that cannot be validated yet because their document or source call is missing."""
    lineage = rows.select(*LINEAGE_COLUMNS).distinct()
    matched = trusted_claims(
        lineage, documents, calls, Settings(require_verified=False)
    )
    unmatched = materialize(lineage.join(matched, list(LINEAGE_COLUMNS), "left_anti"))
    return rows.join(unmatched, list(LINEAGE_COLUMNS), "left_semi")


def first_claims(
    claims: DataFrame, order: Sequence[str] = STORED_DOCUMENT_KEY
) -> DataFrame:
    """Return the claims of the first document in each bucket.

    Spark also applies the rank limit before the shuffle, so a skewed bucket with many documents
    shuffles only one of them per map task.
    """
    rank = F.rank().over(Window.partitionBy(*FEED_BUCKET_KEY).orderBy(*order))
    return claims.withColumn("place", rank).filter("place = 1").drop("place")


def bucket_claims(rows: DataFrame, lineage_columns: Sequence[str]) -> DataFrame:
    """Return one row per feed, bucket and document; ``lineage_columns`` identify the document."""
    return rows.select(*FEED_BUCKET_KEY, *lineage_columns).distinct()


def filter_by_claims(
    rows: DataFrame,
    lineage_columns: Sequence[str],
    claim_filter: Callable[[DataFrame], DataFrame],
    lazy: bool = False,
) -> DataFrame:
    """Keep the rows whose claims pass ``claim_filter``.

    Nearly all claims pass, so the few rejected ones are computed and sized first. If they are
    small enough to broadcast, the rows are filtered without a shuffle; otherwise the same
    anti-join runs as a shuffle join.

    Each row contains its claim columns, so ``claim_filter`` can also be applied to the rows
    directly. ``lazy`` does this without triggering a job, so that filters added later are still
    pushed down to the scan.
    """
    if lazy:
        return claim_filter(rows)
    claims = materialize(bucket_claims(rows, lineage_columns))
    rejected = broadcast_if_small(
        claims.join(claim_filter(claims), claims.columns, "left_anti")
    )
    return rows.join(rejected, claims.columns, "left_anti")


def keep_first_document_per_bucket(
    trusted_rows: DataFrame,
    lazy: bool = False,
    order: Sequence[str] = STORED_DOCUMENT_KEY,
) -> DataFrame:
    """Deduplicate trusted rows by keeping all rows of the first document in each bucket."""
    return filter_by_claims(
        trusted_rows, order, partial(first_claims, order=order), lazy
    )
