"""Five-minute fact tables: accepted rows mapped to the column names used by all metrics.

Indexer, chain and gateway are lower-cased. A deployment is a case-sensitive content identifier,
so its case is preserved.
"""

from pyspark.sql import DataFrame

from gaugeline.topics import Topic

_BUCKET_COLUMNS = (
    "feed",
    "start_epoch AS bucket_start",
    "end_epoch AS bucket_end",
    "day",
)
_SERIES_COLUMNS = (
    "subgraph_deployment_ipfs_hash AS deployment",
    "lower(chain) AS chain",
    "lower(gateway_id) AS gateway",
)
_FEE_COLUMNS = ("avg_query_fee", "max_query_fee", "total_query_fees")
LINEAGE_COLUMNS = ("cid", "block_number", "log_index")


def trusted_columns(topic: Topic) -> tuple[str, ...]:
    """Return the column names of a topic's trusted rows."""
    return (
        "feed",
        *LINEAGE_COLUMNS,
        "document_log_index",
        "element",
        *topic.fields,
        "day",
    )


def indexer_attempts(
    rows: DataFrame, lineage: tuple[str, ...] = LINEAGE_COLUMNS
) -> DataFrame:
    """Select the service metrics for each allocation and bucket.

    The success count is the one observed by the gateway. It is derived from the success proportion
    only when that count is null.
    """
    return rows.selectExpr(
        *_BUCKET_COLUMNS,
        "lower(indexer_wallet) AS indexer",
        "indexer_url",
        *_SERIES_COLUMNS,
        "query_count",
        "coalesce(num_indexer_200_responses, proportion_indexer_200_responses * query_count)"
        " AS num_200",
        "avg_indexer_latency_ms AS avg_latency_ms",
        "max_indexer_latency_ms AS max_latency_ms",
        "stdev_indexer_latency_ms AS stdev_latency_ms",
        "avg_indexer_blocks_behind AS avg_blocks_behind",
        "max_indexer_blocks_behind AS max_blocks_behind",
        *_FEE_COLUMNS,
        *lineage,
    )


def query_results(
    rows: DataFrame, lineage: tuple[str, ...] = LINEAGE_COLUMNS
) -> DataFrame:
    """Select the user-facing query metrics for each gateway, deployment and bucket."""
    return rows.selectExpr(
        *_BUCKET_COLUMNS,
        *_SERIES_COLUMNS,
        "query_count",
        "gateway_query_success_rate",
        "user_attributed_error_rate",
        "avg_gateway_latency_ms",
        "max_gateway_latency_ms",
        "stdev_gateway_latency_ms",
        *_FEE_COLUMNS,
        "most_recent_query_ts",
        *lineage,
    )
