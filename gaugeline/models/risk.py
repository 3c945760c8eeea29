"""Forecast the probability that an indexer's next bucket is bad.

Failures tend to be consecutive, so the strongest features are whether the previous bucket failed
and how recent it is. A logistic regression combines them with the historical failure rate.
"""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.buckets import BUCKET_SECONDS, HOUR_SECONDS
from gaugeline.functions.measures import is_eligible
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.workspace import materialize


def _summarize_prior_days(buckets: DataFrame) -> DataFrame:
    """Return prior ``seen`` and ``failed`` counts and ``latest`` prior buckets per indexer-day."""
    newest_first = F.sort_array(
        F.collect_list(F.struct("bucket_start", "is_bad")), asc=False
    )
    daily_stats = buckets.groupBy("indexer", "day").agg(
        F.count("*").alias("seen"),
        F.count_if("is_bad").alias("failed"),
        F.slice(newest_first, 1, 2).alias("latest"),
    )
    indexer_window = Window.partitionBy("indexer").orderBy("day")
    preceding_window = indexer_window.rowsBetween(Window.unboundedPreceding, -1)
    return daily_stats.withColumns(
        {
            "seen": F.coalesce(F.sum("seen").over(preceding_window), F.lit(0)),
            "failed": F.coalesce(F.sum("failed").over(preceding_window), F.lit(0)),
            "latest": F.flatten(
                F.reverse(
                    F.collect_list("latest").over(indexer_window.rowsBetween(-2, -1))
                )
            ),
        }
    )


def build_examples(
    indexer_buckets: DataFrame, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build the label (``is_bad``) and features (``clues``) for each eligible bucket.

    Features use all strictly earlier buckets, including low-volume ones that are not predicted.
    Each window partition holds one indexer-day, with prior days joined in as one summary row.
    """
    buckets = materialize(
        indexer_buckets.filter(
            "indexer IS NOT NULL AND query_count > 0 AND num_200 IS NOT NULL"
        ).withColumn(
            "is_bad",
            F.col("num_200") < settings.min_success_rate * F.col("query_count"),
        )
    )
    day_window = Window.partitionBy("indexer", "day").orderBy("bucket_start")
    preceding_window = day_window.rowsBetween(Window.unboundedPreceding, -1)

    def lag_bucket(offset: int) -> Column:
        fallback = F.get("latest", offset - F.row_number().over(day_window))
        return F.coalesce(
            F.lag(F.struct("bucket_start", "is_bad"), offset).over(day_window), fallback
        )

    def has_failed(bucket_col: str) -> Column:
        return F.coalesce(F.col(bucket_col)["is_bad"].cast("double"), F.lit(0.0))

    gap_seconds = F.col("bucket_start") - F.col("last.bucket_start") - BUCKET_SECONDS
    recency = F.coalesce(F.exp(-gap_seconds / HOUR_SECONDS), F.lit(0.0))
    failures = F.col("failed") + F.count_if("is_bad").over(preceding_window)
    failure_rate = (failures + 0.1) / (
        F.col("seen") + F.count("*").over(preceding_window) + 2
    )
    features = F.array(
        recency,
        has_failed("last"),
        has_failed("last") * recency,
        has_failed("last_but_one") * recency,
        failure_rate,
        failure_rate * (1 - recency),
    )
    return (
        buckets.join(_summarize_prior_days(buckets), ["indexer", "day"])
        .withColumns({"last": lag_bucket(1), "last_but_one": lag_bucket(2)})
        .withColumn("clues", features)
        .filter(is_eligible(settings))
        .select("indexer", "bucket_start", "is_bad", "clues")
    )


def forecast_risk(examples: DataFrame, cutoff_epoch: int) -> DataFrame:
    """Train on buckets before ``cutoff_epoch`` and predict a ``probability`` for the rest.

    ``baseline`` is the fraction of bad buckets in the training set. It is also used as the
    forecast when the training set contains only one class.
    """
    dataset = materialize(examples)
    train_df = dataset.filter(F.col("bucket_start") < cutoff_epoch).select(
        array_to_vector(F.col("clues")).alias("features"),
        F.expr("double(is_bad) AS label"),
    )
    test_df = dataset.filter(F.col("bucket_start") >= cutoff_epoch)
    baseline = train_df.agg(F.avg("label")).first()[0] or 0.0
    probability = F.lit(baseline)
    if 0 < baseline < 1:
        model = LogisticRegression(maxIter=30, regParam=0.001, tol=1e-4).fit(train_df)
        terms = (
            F.col("clues")[i] * float(weight)
            for i, weight in enumerate(model.coefficients)
        )
        probability = 1 / (1 + F.exp(-sum(terms, F.lit(model.intercept))))
    return test_df.select(
        "indexer",
        "bucket_start",
        "is_bad",
        probability.alias("probability"),
        F.lit(baseline).alias("baseline"),
    )


def evaluate_forecast(forecasts: DataFrame) -> DataFrame:
    """Compute the forecast's ROC AUC and the mean squared error of the forecast and baseline."""
    label = F.col("is_bad").cast("double")
    probability = F.col("probability")
    scored = forecasts.select(label.alias("label"), probability.alias("rawPrediction"))
    auc = None if scored.isEmpty() else BinaryClassificationEvaluator().evaluate(scored)
    return forecasts.agg(
        F.count("*").alias("buckets"),
        F.count_if("is_bad").alias("bad_buckets"),
        F.lit(auc).cast("double").alias("area_under_roc"),
        F.avg((probability - label) ** 2).alias("mean_squared_error"),
        F.avg((F.col("baseline") - label) ** 2).alias("baseline_mean_squared_error"),
    )
