"""Service profiles: indexer-days clustered by success, latency, lag and volume."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from gaugeline.functions.measures import has_min_daily_queries
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.workspace import run_in_parallel, materialize

# K-means can converge to a poor local optimum, so keep the best of this many runs.
_KMEANS_RUNS = 4

# Latency, lag and volume span orders of magnitude, so they are compared on a log scale.
_FEATURES = {
    "success": "success_rate",
    "latency": "log1p(latency_ms)",
    "lag": "log1p(blocks_behind)",
    "volume": "log1p(query_count)",
}


def _compute_feature_stats(indexer_days: DataFrame) -> Row:
    """Return each feature's mean and standard deviation (null for a constant feature)."""
    return indexer_days.selectExpr(
        *(
            f"struct(avg({expr}), if(min({expr}) < max({expr}), stddev_pop({expr}), NULL))"
            for expr in _FEATURES.values()
        )
    ).first()


def cluster_indexer_days(
    indexer_days: DataFrame, num_clusters: int = 5, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign a k-means ``segment`` to indexer-days with enough queries and complete metrics.

    The features in ``point`` are standardized to zero mean and unit variance so none dominates.
    """
    eligible_days = materialize(
        indexer_days.filter(
            F.col("indexer").isNotNull() & has_min_daily_queries(settings)
        )
        .filter("success_rate >= 0 AND latency_ms >= 0 AND blocks_behind >= 0")
        .select(
            "indexer",
            "day",
            "query_count",
            "success_rate",
            "latency_ms",
            "blocks_behind",
        )
    )
    feature_stats = _compute_feature_stats(eligible_days)
    scaled_features = (
        (F.expr(expr) - mean) / stddev if stddev else F.lit(0.0)
        for expr, (mean, stddev) in zip(_FEATURES.values(), feature_stats, strict=True)
    )
    points = eligible_days.withColumn("point", F.array(*scaled_features))
    if not any(stddev for _, stddev in feature_stats):
        return points.withColumn("segment", F.lit(0))
    vectors = points.withColumn("features", array_to_vector(F.col("point")))
    fit_tasks = [
        partial(KMeans(k=num_clusters, maxIter=40, tol=0.02, seed=seed).fit, vectors)
        for seed in range(_KMEANS_RUNS)
    ]
    best_model = min(
        run_in_parallel(eligible_days.sparkSession, fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    return best_model.setPredictionCol("segment").transform(vectors).drop("features")


def summarize_segments(segmented: DataFrame) -> DataFrame:
    """Return each segment's size and centroid, in standard deviations from the overall mean."""
    means = (
        F.avg(F.col("point")[i]).alias(feature) for i, feature in enumerate(_FEATURES)
    )
    return segmented.groupBy("segment").agg(F.count("*").alias("indexer_days"), *means)
