"""Reconciliation checks. Each returns its failing rows, so an empty result means it passed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.operators.health import (
    DAY_COUNT_COLUMNS,
    FEED_DAY_KEY,
    explode_topics,
    is_final,
)
from gaugeline.operators.relational import join_matching_nulls

# Floating-point sums depend on summation order, so rates are compared with a relative tolerance.
RELATIVE_TOLERANCE = 1e-9
_MIN_SCALE = 1e-12


def find_first_differences(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    exact: Sequence[str],
    approximate: Sequence[str],
) -> DataFrame:
    """Report the missing side or first differing column for each key where two tables differ.

    Comparisons are null-safe: two nulls are equal, but a null and a number are not.
    """

    def pack_values(df: DataFrame, name: str) -> DataFrame:
        return df.select(*keys, F.struct(*exact, *approximate).alias(name))

    difference = F.when(F.col("expected").isNull(), "not in reference")
    difference = difference.when(F.col("actual").isNull(), "not in result")
    for name in (*exact, *approximate):
        left = F.col("expected")[name]
        right = F.col("actual")[name]
        is_match = left.eqNullSafe(right)
        if name in approximate:
            scale = F.greatest(F.abs(left), F.abs(right), F.lit(_MIN_SCALE))
            is_match |= (F.abs(left - right) <= RELATIVE_TOLERANCE * scale).eqNullSafe(
                True
            )
        difference = difference.when(~is_match, name)
    joined = join_matching_nulls(
        pack_values(expected, "expected"), pack_values(actual, "actual"), keys, "full"
    )
    return joined.select(*keys, difference.alias("differs")).filter(
        "differs IS NOT NULL"
    )


def parity_check(recomputed: DataFrame, served: DataFrame) -> DataFrame:
    """Return indexer-days whose served metrics differ from those recomputed from raw documents."""
    return find_first_differences(
        recomputed,
        served,
        keys=["day", "indexer"],
        exact=[
            "query_count",
            "num_200",
            "buckets",
            "bad_buckets",
            "worst_bucket_start",
        ],
        approximate=["success_rate", "latency_ms", "blocks_behind", "total_query_fees"],
    )


def freshness_check(freshness: DataFrame, counted_buckets: DataFrame) -> DataFrame:
    """Return feeds and topics whose latest bucket or bucket count differs from the typed rows."""
    typed_stats = counted_buckets.groupBy("feed", "topic").agg(
        F.max("bucket_start").alias("typed_newest_bucket_start"),
        F.count("*").alias("typed_buckets"),
    )
    return (
        freshness.join(typed_stats, ["feed", "topic"], "left")
        .fillna(0, "typed_buckets")
        .filter(
            "buckets != typed_buckets OR NOT newest_bucket_start <=> typed_newest_bucket_start"
        )
        .select(
            "feed",
            "topic",
            F.lit("freshness differs from the typed rows").alias("differs"),
            "newest_bucket_start",
            "typed_newest_bucket_start",
            "buckets",
            "typed_buckets",
        )
    )


def day_resolution_check(
    resolution: DataFrame, counted_buckets: DataFrame
) -> DataFrame:
    """Return feed-days whose stored bucket count differs from the typed rows."""
    count_columns = ["buckets_stored", "typed_buckets"]
    typed_counts = counted_buckets.groupBy(*FEED_DAY_KEY).agg(
        F.count("*").alias("typed_buckets")
    )
    difference = F.lit("stored buckets differ from the typed rows").alias("differs")
    return (
        resolution.join(typed_counts, FEED_DAY_KEY, "full")
        .fillna(0, count_columns)
        .filter("buckets_stored != typed_buckets")
        .select(*FEED_DAY_KEY, difference, *count_columns)
    )


def day_complete_check(resolution: DataFrame, day: date) -> DataFrame:
    """Return the feeds and topics for which ``day`` is not final.

    Checks every topic of every feed that has ever been active, including topics with no postings.
    """
    is_target = (F.col("day") == day) & (F.col("topic") == F.col("examined"))
    counts = [
        F.sum(F.when(is_target, F.col(name))).alias(name) for name in DAY_COUNT_COLUMNS
    ]
    return (
        resolution.withColumn("examined", explode_topics())
        .groupBy("feed", "examined")
        .agg(*counts)
        .fillna(0, DAY_COUNT_COLUMNS)
        .filter(~is_final())
        .select(
            "feed",
            F.lit(day).alias("day"),
            F.col("examined").alias("topic"),
            F.lit("not fully resolved").alias("differs"),
            *DAY_COUNT_COLUMNS,
        )
    )
