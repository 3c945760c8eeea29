"""Bradley-Terry ratings from pairwise success rate comparisons on the same deployment and day.

Each pair of eligible indexers in a cohort counts as a match, but the pairs are never materialized.
Wins are derived from rank. The update (Hunter, "MM algorithms for generalized Bradley-Terry
models", 2004) for strength s needs the sum of 1 / (s + t) over opponent strengths t. Strengths are
therefore binned into narrow bands. For a band centred on c, with t = c(1 - d) and r = c / (s + c),

    sum(1 / (s + t)) = (sum(1) + r * sum(d) + r^2 * sum(d^2) + ...) / (s + c).

The power sums of d allow map-side aggregation, and the series is exact to double precision. Each
indexer joins to one row per band instead of one per opponent, so the cost is linear in cohort size.
"""

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.measures import has_min_daily_queries, sum_columns
from gaugeline.operators.relational import with_offsets
from gaugeline.operators.rollups import COHORT_KEY
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.workspace import materialize

# With four bands per doubling |d| is below 0.091, so the truncation error is less than 1e-15.
_BANDS_PER_DOUBLING = 4
_TERMS = 15


def _count_cohort_matches(peer_metrics: DataFrame, settings: Settings) -> DataFrame:
    """Count each indexer's ``matches`` and ``wins`` in each cohort where it has an opponent."""
    rate_key = [*COHORT_KEY, "success_rate"]
    indexers = materialize(
        peer_metrics.filter(has_min_daily_queries(settings))
        .select(*rate_key, "indexer")
        .dropna()
    )
    tie_counts = indexers.groupBy(*rate_key).agg(F.count("*").alias("tied"))
    ranked = with_offsets(
        tie_counts, COHORT_KEY, [F.col("success_rate")], F.col("tied")
    )
    return indexers.join(ranked.filter("group_weight > 1"), rate_key).selectExpr(
        *COHORT_KEY,
        "indexer",
        "group_weight - 1 AS matches",
        "offset + (tied - 1) / 2 AS wins",
    )


def compute_peer_strength(
    peer_metrics: DataFrame, num_iterations: int = 20, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each indexer's matches, wins and strength, controlling for deployment difficulty.

    Strengths start at 1 and are updated simultaneously. A prior of one win and one loss against an
    opponent of strength 1 keeps them positive and fixes their scale.
    """
    match_counts = materialize(_count_cohort_matches(peer_metrics, settings))
    centre = F.expr(
        f"pow(2, rint(log2(strength) * {_BANDS_PER_DOUBLING}) / {_BANDS_PER_DOUBLING})"
    )
    power_sums = [
        F.expr(f"sum(pow(1 - strength / centre, {power})) AS sum_{power}")
        for power in range(_TERMS)
    ]
    series = reduce(
        lambda acc, power: f"sum_{power} + ratio * ({acc})", range(_TERMS)[::-1], "0"
    )
    # A cohort's bands include the indexer itself, so subtract its own term.
    opponent_sum = (
        f"sum(({series}) / (strength + centre) - if(own_band, 0.5D / strength, 0))"
    )
    rating_aggs = [
        F.expr("sum(matches) FILTER (WHERE own_band) AS matches"),
        F.expr("sum(wins) FILTER (WHERE own_band) AS wins"),
        F.expr(
            f"(sum(wins) FILTER (WHERE own_band) + 1) / (2 / (max(strength) + 1) + {opponent_sum})"
            " AS strength"
        ),
    ]
    band_columns = {
        "ratio": F.expr("centre / (strength + centre)"),
        "own_band": F.col("centre") == centre,
    }

    ratings = match_counts.groupBy("indexer").agg(
        *sum_columns("matches", "wins"), F.lit(1.0).alias("strength")
    )
    for _ in range(num_iterations):
        rated = match_counts.join(ratings.select("indexer", "strength"), "indexer")
        bands = (
            rated.withColumn("centre", centre)
            .groupBy(*COHORT_KEY, "centre")
            .agg(*power_sums)
        )
        indexer_bands = rated.join(bands, list(COHORT_KEY)).withColumns(band_columns)
        ratings = materialize(indexer_bands.groupBy("indexer").agg(*rating_aggs))
    return ratings
