"""Model latency as the product of an indexer factor and a deployment factor."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.measures import is_eligible, sum_columns, weighted_mean
from gaugeline.operators.relational import left_join_aggregate, union_all
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.workspace import materialize

PAIR_KEY = ["indexer", "deployment"]

# A bucket is anomalous when its latency exceeds this multiple of the expected latency.
ANOMALY_FACTOR = 2

_SWEEPS_PER_PLAN = 3


def _filter_valid_latency(attempts: DataFrame) -> DataFrame:
    return attempts.dropna(subset=PAIR_KEY).filter(
        "query_count > 0 AND avg_latency_ms > 0"
    )


def fit_effects(pairs: DataFrame, sweeps: int) -> tuple[float, dict[str, DataFrame]]:
    """Fit ``log_latency = mean + indexer effect + deployment effect`` to materialized pairs.

    Each sweep fits the deployment effects to the residuals of the indexer effects, then the
    reverse. A pseudo-count of one shrinks the effects of rarely observed entities towards 0.
    Returns the mean and, per entity type, each entity's number of ``pairs`` and its ``effect``.
    """
    global_mean = pairs.agg(F.avg("log_latency")).first()[0] or 0.0
    residual = F.col("log_latency") - global_mean - F.col("effect")
    effect_aggs = [
        F.count("*").alias("pairs"),
        (F.sum(residual) / (F.count("*") + 1)).alias("effect"),
    ]
    pairs_with_effect = pairs.withColumn("effect", F.lit(0.0))
    for sweep in range(1, sweeps + 1):
        deployment_effects = pairs_with_effect.groupBy("deployment").agg(*effect_aggs)
        if sweep % _SWEEPS_PER_PLAN == 0 or sweep == sweeps:
            deployment_effects = materialize(deployment_effects)
        indexer_effects = (
            left_join_aggregate(pairs, deployment_effects, ["deployment"])
            .groupBy("indexer")
            .agg(*effect_aggs)
        )
        pairs_with_effect = left_join_aggregate(pairs, indexer_effects, ["indexer"])
    return global_mean, {"indexer": indexer_effects, "deployment": deployment_effects}


def compute_latency_factors(attempts: DataFrame, sweeps: int = 15) -> DataFrame:
    """Compute a latency factor per indexer and deployment; above 1 means slower than typical."""
    log_latency = F.log(weighted_mean("avg_latency_ms")).alias("log_latency")
    pairs = materialize(
        _filter_valid_latency(attempts).groupBy(*PAIR_KEY).agg(log_latency)
    )
    _, effects = fit_effects(pairs, sweeps)
    return union_all(
        entity_effects.selectExpr(
            f"'{entity_type}' AS kind",
            f"{entity_type} AS name",
            "pairs",
            "exp(effect) AS latency_factor",
        )
        for entity_type, entity_effects in effects.items()
    )


def detect_latency_anomalies(
    attempts: DataFrame, cutoff: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Score each pair's buckets from epoch time ``cutoff`` onward against a historical baseline.

    Expected latency is the pair's geometric mean before the cutoff, smoothed with the two-factor
    model's prediction as a prior weighted as one observation. An unseen pair therefore uses only
    the prior, and an unseen indexer or deployment has zero effect.
    """
    bucket_latencies = materialize(
        _filter_valid_latency(attempts)
        .groupBy(*PAIR_KEY, "bucket_start")
        .agg(
            *sum_columns("query_count"),
            weighted_mean("avg_latency_ms").alias("latency_ms"),
        )
        .filter(is_eligible(settings))
        .drop("query_count")
    )
    baseline_pairs = materialize(
        bucket_latencies.filter(F.col("bucket_start") < cutoff)
        .groupBy(*PAIR_KEY)
        .agg(
            F.avg(F.log("latency_ms")).alias("log_latency"), F.count("*").alias("seen")
        )
    )
    global_mean, effects = fit_effects(baseline_pairs, sweeps=2)
    scored = bucket_latencies.filter(F.col("bucket_start") >= cutoff).join(
        baseline_pairs, PAIR_KEY, "left"
    )
    for entity_type, entity_effects in effects.items():
        scored = left_join_aggregate(
            scored,
            entity_effects.selectExpr(entity_type, f"effect AS {entity_type}_effect"),
            [entity_type],
        )
    prior = global_mean + F.col("indexer_effect") + F.col("deployment_effect")
    expected_latency = F.exp(
        (F.col("seen") * F.col("log_latency") + prior) / (F.col("seen") + 1)
    )
    return scored.fillna(
        0, ["seen", "log_latency", "indexer_effect", "deployment_effect"]
    ).select(
        *bucket_latencies.columns,
        expected_latency.alias("expected_latency_ms"),
        (F.col("latency_ms") > ANOMALY_FACTOR * expected_latency).alias("is_anomaly"),
    )
