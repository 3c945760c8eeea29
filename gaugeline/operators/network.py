"""Network-wide metrics by day, chain and gateway."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.measures import success_rate, sum_columns, weighted_mean
from gaugeline.operators.relational import (
    join_matching_nulls,
    with_group_totals,
    with_offsets,
)
from gaugeline.operators.rollups import SUM_COLUMNS, sums_by, with_rates
from gaugeline.settings import DEFAULTS, Settings


def build_network_rollup(attempts: DataFrame) -> DataFrame:
    """Compute exact metrics by day and chain, with subtotals for each and a grand total.

    The cube and distinct counts multiply the input rows, so the facts are pre-aggregated.
    """
    grain = F.lit(["day_chain", "day", "chain", "all"])[F.grouping_id().cast("int")]
    cube = (
        sums_by(attempts, "day", "chain", "indexer", "deployment")
        .cube("day", "chain")
        .agg(
            grain.alias("grain"),
            *sum_columns(*SUM_COLUMNS),
            F.count_distinct("indexer").alias("indexers"),
            F.count_distinct("deployment").alias("deployments"),
        )
    )
    return with_rates(cube).select(
        "grain",
        "day",
        "chain",
        "query_count",
        "num_200",
        "success_rate",
        "latency_ms",
        "total_query_fees",
        "indexers",
        "deployments",
    )


def aggregate_gateway_daily(results: DataFrame, attempts: DataFrame) -> DataFrame:
    """Aggregate user-facing query results and indexer attempts by gateway, chain and day."""
    keys = ["gateway", "chain", "day"]
    query_metrics = results.groupBy(*keys).agg(
        *sum_columns("query_count"),
        weighted_mean("gateway_query_success_rate").alias("success_rate"),
        weighted_mean("user_attributed_error_rate").alias("user_error_rate"),
        weighted_mean("avg_gateway_latency_ms").alias("latency_ms"),
        *sum_columns("total_query_fees"),
    )
    attempt_metrics = attempts.groupBy(*keys).agg(
        F.sum("query_count").alias("attempts"),
        success_rate().alias("attempt_success_rate"),
    )
    joined = join_matching_nulls(query_metrics, attempt_metrics, keys, "full")
    return joined.withColumn(
        "attempts_per_query", F.try_divide("attempts", "query_count")
    )


def aggregate_unlisted_chain_traffic(
    attempts: DataFrame, block_times: DataFrame
) -> DataFrame:
    """Aggregate daily traffic on chains with no known block time, and so no lag in seconds."""
    is_unlisted = F.col("block_time_sec").isNull()
    # Listed chains are only needed for the daily total, so collapse them into one row per day.
    detail_keys = (
        F.when(is_unlisted, F.col(key)).alias(key)
        for key in ("chain", "deployment", "indexer")
    )
    chain_totals = (
        attempts.join(block_times, "chain", "left")
        .groupBy("day", is_unlisted.alias("unlisted"), *detail_keys)
        .agg(*sum_columns("query_count"))
        .groupBy("day", "unlisted", "chain")
        .agg(
            *sum_columns("query_count"),
            F.count_distinct("deployment").alias("deployments"),
            F.count_distinct("indexer").alias("indexers"),
        )
    )
    return (
        with_group_totals(chain_totals, ["day"], day_queries=F.sum("query_count"))
        .filter("unlisted")
        .selectExpr(
            "day",
            "chain",
            "query_count",
            "try_divide(query_count, day_queries) AS share_of_day",
            "deployments",
            "indexers",
        )
    )


def summarize_lag(indexer_lags: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Summarize daily lag behind peers across indexers: median, maximum and coverage.

    Spark's exact median collects a group's values in a single task, so this uses a distributed
    ranking instead and averages the middle one or two values.
    """
    metrics = ["present", "seconds_behind_peers", "share_with_block_time"]
    metric_values = (
        indexer_lags.filter("indexer IS NOT NULL")
        .withColumn("present", F.lit(0.0))
        .unpivot(["day", "indexer"], metrics, "figure", "value")
        .filter("value IS NOT NULL")
    )
    value = F.col("value")
    is_present, is_lag, is_share = (F.col("figure") == metric for metric in metrics)
    is_median_row = F.abs(2 * F.col("offset") + 1 - F.col("group_weight")) <= 1
    return (
        with_offsets(metric_values, ["day", "figure"], [value, F.col("indexer")])
        .groupBy("day")
        .agg(
            F.count_if(is_present).alias("indexers"),
            F.count_if(is_lag).alias("compared_indexers"),
            F.avg(F.when(is_lag & is_median_row, value)).alias(
                "median_seconds_behind_peers"
            ),
            F.max(F.when(is_lag, value)).alias("max_seconds_behind_peers"),
            F.avg(F.when(is_share & is_median_row, value)).alias(
                "median_share_compared"
            ),
            F.count_if(is_lag & (value > settings.lag_limit_seconds)).alias(
                "indexers_over_5min"
            ),
        )
    )
