"""Indexer lag relative to the chain head and to peers.

Block counts are not comparable across chains, so lag is converted to seconds. A stalled deployment
inflates the lag of every indexer serving it, so each indexer is compared with the lowest-lag
credible peer in its *cohort*: the indexers serving the same deployment on the same chain and day.
A peer is credible if it meets the minimum daily query count.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.measures import (
    has_min_daily_queries,
    per_query,
    weight_by_queries,
    sum_columns,
)
from gaugeline.operators.relational import with_group_totals
from gaugeline.operators.rollups import COHORT_KEY, sums_by
from gaugeline.settings import DEFAULTS, Settings


def indexer_deployment_lag(attempts: DataFrame, block_times: DataFrame) -> DataFrame:
    """Compute daily lag per indexer and deployment.

    Lag in seconds is null for chains missing from ``block_times``.
    """
    return _convert_lag_to_seconds(
        sums_by(attempts, "indexer", *COHORT_KEY), block_times
    )


def lag_from_allocation_days(
    allocation_days: DataFrame, block_times: DataFrame
) -> DataFrame:
    """Compute :func:`indexer_deployment_lag` from existing daily allocation aggregates."""
    sums = sum_columns("query_count", "blocks_behind_x_queries")
    return _convert_lag_to_seconds(
        allocation_days.groupBy("indexer", *COHORT_KEY).agg(*sums), block_times
    )


def _convert_lag_to_seconds(sums: DataFrame, block_times: DataFrame) -> DataFrame:
    blocks_behind = per_query("blocks_behind_x_queries")
    return sums.join(block_times, "chain", "left").select(
        "indexer",
        *COHORT_KEY,
        "query_count",
        blocks_behind.alias("blocks_behind"),
        (blocks_behind * F.col("block_time_sec")).alias("seconds_behind"),
    )


def _comparable_lag(settings: Settings) -> Column:
    return F.when(has_min_daily_queries(settings), F.col("seconds_behind"))


def deployment_lag_floor(lags: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Return the minimum lag among credible peers for each cohort that has enough of them."""
    lag = _comparable_lag(settings)
    return (
        lags.groupBy(*COHORT_KEY)
        .agg(
            F.min(lag).alias("floor_seconds_behind"),
            F.count(lag).alias("credible_peers"),
        )
        .filter(F.col("credible_peers") >= settings.credible_peers)
    )


def seconds_behind(
    lags: DataFrame, settings: Settings = DEFAULTS, lazy: bool = False
) -> DataFrame:
    """Add the cohort's lag floor and each row's lag in excess of that floor.

    Both are null if the cohort has no floor. Rows with a null deployment are not treated as peers.
    When a floor exists, a lag that is null or below the floor has an excess of 0.
    """
    lag = _comparable_lag(settings)
    has_floor = F.col("deployment").isNotNull() & (
        F.col("peers") >= settings.credible_peers
    )
    excess_lag = F.greatest(F.col("seconds_behind") - F.col("least"), F.lit(0.0))
    return with_group_totals(
        lags, COHORT_KEY, lazy, least=F.min(lag), peers=F.count(lag)
    ).select(
        *lags.columns,
        F.when(has_floor, F.col("least")).alias("floor_seconds_behind"),
        F.when(has_floor, excess_lag).alias("seconds_behind_peers"),
    )


def indexer_seconds_behind(
    relative_lags: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each indexer's daily query-weighted lag behind peers over comparable traffic.

    ``share_with_block_time`` is the fraction of the day's queries that could be compared. The share
    of those served beyond the lag limit is null, not 0, when there are none.
    """
    lag = F.col("seconds_behind_peers")
    query_count = F.col("query_count")
    daily_totals = relative_lags.groupBy("indexer", "day").agg(
        F.sum(query_count).alias("served"),
        F.sum(F.when(lag.isNotNull(), query_count)).alias("compared"),
        F.sum(F.when(lag > settings.lag_limit_seconds, query_count)).alias("stale"),
        F.sum(weight_by_queries("seconds_behind_peers")).alias("lag_x_queries"),
    )
    return daily_totals.selectExpr(
        "indexer",
        "day",
        "try_divide(lag_x_queries, compared) AS seconds_behind_peers",
        "try_divide(stale, compared) AS share_queries_over_5min_behind",
        "try_divide(compared, served) AS share_with_block_time",
    )
