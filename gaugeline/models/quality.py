"""Quality score from 0 to 100 for an indexer's service over a window of days.

The score is a weighted geometric mean of four components between 0 and 1, so no component can
offset a very poor one. Null components are excluded and the remaining weights are renormalized.

* ``reliability``: the 95% Wilson lower bound of the success rate.
* ``speed``: mean latency on the same deployments divided by the indexer's latency, capped at 1.
* ``freshness``: 1 with no lag behind the freshest eligible peer, and 0.5 at the lag limit.
* ``reach``: the indexer's share of gateway queries for its deployments, capped at 1.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.measures import per_query, sum_columns
from gaugeline.operators.relational import join_matching_nulls, with_group_totals
from gaugeline.operators.rollups import COHORT_KEY
from gaugeline.settings import DEFAULTS, Settings

WEIGHTS = {"reliability": 0.5, "speed": 0.2, "freshness": 0.2, "reach": 0.1}

_Z_SCORE = 1.96


def _clamp(value: Column) -> Column:
    return F.when(value > 1, 1.0).when(value < 0, 0.0).otherwise(value)


def _wilson_lower_bound(rate: Column, trials: Column) -> Column:
    z2_over_n = _Z_SCORE**2 / trials
    margin = F.sqrt(z2_over_n * rate * (1 - rate) + z2_over_n * z2_over_n / 4)
    return (rate + z2_over_n / 2 - margin) / (1 + z2_over_n)


def _weighted_mean_ignore_nulls(value: Column) -> Column:
    queries = F.col("query_count")
    return F.try_divide(
        F.sum(value * queries), F.sum(F.when(value.isNotNull(), queries))
    )


def compute_quality_score(
    allocation_days: DataFrame,
    peer_lag: DataFrame,
    weights: Mapping[str, float] = WEIGHTS,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute each indexer's component scores and overall quality score.

    Args:
        allocation_days: The window's allocation-days, with their ``deployment_queries``.
        peer_lag: Each indexer's daily lag behind its peers on each deployment.
        weights: The weight of each component.
        settings: Provides the lag limit.
    """
    queries = F.col("query_count")
    indexer_totals = (
        allocation_days.filter(F.col("indexer").isNotNull() & (queries > 0))
        .groupBy("indexer", *COHORT_KEY)
        .agg(
            *sum_columns(
                "query_count", "num_200", "latency_x_queries", "deployment_queries"
            ),
            F.sum(F.when(F.col("latency_x_queries").isNotNull(), queries)).alias(
                "timed"
            ),
            F.sum(F.when(F.col("deployment_queries").isNotNull(), queries)).alias(
                "matched"
            ),
        )
    )
    peer_latency = F.sum("latency_x_queries") / F.sum("timed")
    reliability = _clamp(_wilson_lower_bound(_clamp(per_query("num_200")), queries))
    speed = _clamp(
        F.try_divide(F.col("peer_latency") * F.col("timed"), "latency_x_queries")
    )
    freshness = 1 / (1 + F.col("seconds_behind_peers") / settings.lag_limit_seconds)
    components = (
        with_group_totals(indexer_totals, COHORT_KEY, peer_latency=peer_latency)
        .transform(
            join_matching_nulls, peer_lag.drop("query_count"), ["indexer", *COHORT_KEY]
        )
        .groupBy("indexer")
        .agg(
            F.min("day").alias("first_day"),
            F.max("day").alias("last_day"),
            *sum_columns("query_count", "num_200"),
            _weighted_mean_ignore_nulls(speed).alias("speed"),
            _weighted_mean_ignore_nulls(freshness).alias("freshness"),
            _clamp(F.try_divide(F.sum("matched"), F.sum("deployment_queries"))).alias(
                "reach"
            ),
        )
        .withColumn("reliability", reliability)
    )
    total_weight = sum(
        F.col(name).isNotNull().cast("double") * weight
        for name, weight in weights.items()
    )
    product = F.lit(1.0)
    for name, weight in weights.items():
        product *= F.coalesce(F.pow(name, F.lit(weight)), F.lit(1.0))
    score = 100 * F.pow(product, F.try_divide(F.lit(1.0), total_weight))
    return components.select(
        "indexer",
        "first_day",
        "last_day",
        "query_count",
        *WEIGHTS,
        score.alias("score"),
    )
