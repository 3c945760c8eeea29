"""Recompute daily indexer metrics directly from raw documents for the parity check.

The digest, sender and first-document rules are not applied here. The calculations are deliberately
reimplemented: sharing code with the served metrics would let the same bug pass on both sides.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.buckets import DAY_SECONDS, date_to_epoch
from gaugeline.operators.documents import (
    deduplicate_texts,
    parse_fetches,
    parse_documents,
)
from gaugeline.operators.trust import with_day
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.topics import INDEXER

_SUBTOTAL_COLUMNS = ("queries", "successes", "waited_ms", "blocks", "fees")


def parse_archived_elements(fetches: DataFrame, day: date | None = None) -> DataFrame:
    """Parse each distinct, valid document in the indexer folder into elements with a ``day``."""
    parsed_fetches = parse_fetches(
        prefilter_by_day(fetches.filter(F.col("folder") == INDEXER.label), day)
    )
    return parse_dated_elements(deduplicate_texts(parsed_fetches), day)


def prefilter_by_day(fetches: DataFrame, day: date | None) -> DataFrame:
    """Filter out documents containing none of the day's epoch prefixes, without parsing them."""
    if day is None:
        return fetches
    start_prefix, end_prefix = (
        str(date_to_epoch(day) + offset)[:5] for offset in (0, DAY_SECONDS - 1)
    )
    return fetches.filter(
        F.col("content").contains(start_prefix) | F.col("content").contains(end_prefix)
    )


def parse_dated_elements(texts: DataFrame, day: date | None = None) -> DataFrame:
    """Parse indexer documents into elements with a ``day``, optionally filtered to one day."""
    elements = with_day(parse_documents(texts, INDEXER))
    return elements if day is None else elements.filter(F.col("day") == day)


def compute_document_subtotals(elements: DataFrame) -> DataFrame:
    """Compute subtotals by document, indexer and bucket."""
    return elements.groupBy(
        "cid",
        "sha256",
        F.lower("indexer_wallet").alias("indexer"),
        "day",
        "start_epoch",
    ).agg(
        F.expr("sum(query_count) AS queries"),
        F.expr(
            "sum(ifnull(num_indexer_200_responses, query_count * proportion_indexer_200_responses))"
            " AS successes"
        ),
        F.expr("sum(query_count * avg_indexer_latency_ms) AS waited_ms"),
        F.expr("sum(query_count * avg_indexer_blocks_behind) AS blocks"),
        F.expr("sum(total_query_fees) AS fees"),
    )


def aggregate_indexer_days(
    subtotals: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each indexer's nine daily metrics from :func:`compute_document_subtotals` output."""
    sum_exprs = [F.sum(name).alias(name) for name in _SUBTOTAL_COLUMNS]
    is_eligible = f"queries >= {settings.min_bucket_queries}"
    is_failing = f"successes < {settings.min_success_rate}D * queries"
    sort_key = (
        "struct(ifnull(try_divide(successes, queries), double('inf')), start_epoch)"
    )
    return (
        subtotals.groupBy("indexer", "day", "start_epoch")
        .agg(*sum_exprs)
        .groupBy("indexer", "day")
        .agg(
            *sum_exprs,
            F.expr("count(*) AS buckets"),
            F.expr(f"count_if({is_eligible} AND {is_failing}) AS bad_buckets"),
            F.expr(
                f"min_by(start_epoch, {sort_key}) FILTER (WHERE {is_eligible}) AS worst_bucket_start"
            ),
        )
        .selectExpr(
            "indexer",
            "day",
            "queries AS query_count",
            "successes AS num_200",
            "try_divide(successes, queries) AS success_rate",
            "try_divide(waited_ms, queries) AS latency_ms",
            "try_divide(blocks, queries) AS blocks_behind",
            "fees AS total_query_fees",
            "buckets",
            "bad_buckets",
            "worst_bucket_start",
        )
    )


def count_documents_per_day(subtotals: DataFrame) -> DataFrame:
    """Count the distinct documents with at least one element on each day."""
    return subtotals.groupBy("day").agg(
        F.count_distinct("cid", "sha256").alias("documents")
    )
