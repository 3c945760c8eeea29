"""Service figures per bucket, day and longer period."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.buckets import week_start
from gaugeline.functions.measures import (
    is_bad,
    is_eligible,
    per_query,
    weight_by_queries,
    sum_columns,
)
from gaugeline.settings import DEFAULTS, Settings

SERIES_KEY = ("deployment", "chain", "gateway")
ALLOCATION_KEY = ("indexer", *SERIES_KEY)
COHORT_KEY = ("deployment", "chain", "day")

SUM_COLUMNS = (
    "query_count",
    "num_200",
    "latency_x_queries",
    "blocks_behind_x_queries",
    "total_query_fees",
)
METRIC_COLUMNS = (
    "query_count",
    "num_200",
    "success_rate",
    "latency_ms",
    "blocks_behind",
    "total_query_fees",
    "avg_query_fee",
)
_BUCKET_METRICS = (
    "buckets",
    "bad_buckets",
    "worst.bucket_start AS worst_bucket_start",
    "worst.rate AS worst_bucket_success_rate",
    "worst.query_count AS worst_bucket_queries",
)


def with_numerators(attempts: DataFrame) -> DataFrame:
    """Indexer attempts with the query-weighted columns that complete the additive :data:`SUMS`."""
    return attempts.withColumns(
        {
            "latency_x_queries": weight_by_queries("avg_latency_ms"),
            "blocks_behind_x_queries": weight_by_queries("avg_blocks_behind"),
        }
    )


def sums_by(attempts: DataFrame, *keys: str | Column) -> DataFrame:
    """The :data:`SUMS` of indexer attempts at any grain. Those not used later cost nothing."""
    return with_numerators(attempts).groupBy(*keys).agg(*sum_columns(*SUM_COLUMNS))


def with_rates(sums: DataFrame) -> DataFrame:
    """Add the four per-query figures that follow from :data:`SUMS`."""
    return sums.withColumns(
        {
            "success_rate": per_query("num_200"),
            "latency_ms": per_query("latency_x_queries"),
            "blocks_behind": per_query("blocks_behind_x_queries"),
            "avg_query_fee": per_query("total_query_fees"),
        }
    )


def _bucket_quality_aggregates(settings: Settings) -> list[Column]:
    """Aggregates over bucket totals: how many there are, how many are bad, and the worst.

    The worst is the eligible bucket with the lowest rate, bad or not. Unknown rates come last and
    the earliest bucket wins a tie.
    """
    rate = per_query("num_200")
    ranking = F.struct(
        rate.isNull().alias("unknown"),
        rate.alias("rate"),
        "bucket_start",
        "query_count",
    )
    return [
        F.count("bucket_start").alias("buckets"),
        F.count_if(is_bad(settings)).alias("bad_buckets"),
        F.min(F.when(is_eligible(settings), ranking)).alias("worst"),
    ]


def allocation_bucket(attempts: DataFrame) -> DataFrame:
    """Each allocation's sums per bucket, across feeds."""
    return sums_by(attempts, *ALLOCATION_KEY, "day", "bucket_start")


def indexer_bucket(attempts: DataFrame) -> DataFrame:
    """Each indexer's queries and successes per bucket, the grain at which it is judged."""
    return attempts.groupBy("indexer", "day", "bucket_start").agg(
        *sum_columns("query_count", "num_200")
    )


def allocation_daily(attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each allocation's daily figures, with the sums that coarser grains are derived from.

    An allocation has about one row per bucket, so summing buckets on the map side saves nothing.
    One shuffle by allocation and day serves both groupings.
    """
    days = (
        allocation_bucket(attempts.repartition(*ALLOCATION_KEY, "day"))
        .groupBy(*ALLOCATION_KEY, "day")
        .agg(*sum_columns(*SUM_COLUMNS), *_bucket_quality_aggregates(settings))
    )
    return with_rates(days).selectExpr(
        *ALLOCATION_KEY,
        "day",
        *METRIC_COLUMNS,
        *_BUCKET_METRICS,
        "latency_x_queries",
        "blocks_behind_x_queries",
    )


def indexer_daily(attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each indexer's daily figures. Buckets are judged on its totals across allocations.

    One scan feeds two groupings: by bucket for the sums, and by allocation to count those. Both
    combine on the map side and have fine keys, so the busiest indexer is spread over all tasks.
    They are spelled with ``explode`` because a day filter cannot pass through grouping sets.
    """
    by_bucket = F.col("by_bucket")
    parts = sums_by(
        attempts.withColumn("by_bucket", F.explode(F.lit([True, False]))),
        "indexer",
        "day",
        "by_bucket",
        F.when(by_bucket, F.col("bucket_start")).alias("bucket_start"),
        *(F.when(~by_bucket, F.col(name)).alias(name) for name in SERIES_KEY),
    )
    days = (
        parts.withColumns(
            {name: F.when(by_bucket, F.col(name)) for name in SUM_COLUMNS}
        )
        .groupBy("indexer", "day")
        .agg(
            *sum_columns(*SUM_COLUMNS),
            F.count_if(~by_bucket).alias("allocations"),
            *_bucket_quality_aggregates(settings),
        )
    )
    return with_rates(days).selectExpr(
        "indexer", "day", *METRIC_COLUMNS, "allocations", *_BUCKET_METRICS
    )


def deployment_daily(results: DataFrame) -> DataFrame:
    """Each deployment's daily queries as a gateway saw them."""
    return results.groupBy(*SERIES_KEY, "day").agg(
        *sum_columns("query_count"), F.count_distinct("bucket_start").alias("buckets")
    )


def peer_daily_metrics(attempts: DataFrame) -> DataFrame:
    """Each known indexer's daily figures on each known deployment, with gateways merged."""
    known = attempts.dropna(subset=["indexer", "deployment", "chain"])
    return with_rates(sums_by(known, *COHORT_KEY, "indexer"))


def period_rollup(daily_sums: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Exact figures at any coarser grain from daily rows that kept their :data:`SUMS`.

    ``days`` counts the daily rows that went into a row.
    """
    periods = daily_sums.groupBy(*keys).agg(
        F.count("*").alias("days"), *sum_columns(*SUM_COLUMNS, "buckets", "bad_buckets")
    )
    return with_rates(periods).select(
        *keys, "days", *METRIC_COLUMNS, "buckets", "bad_buckets"
    )


def allocation_weekly(allocation_days: DataFrame) -> DataFrame:
    """Each allocation's figures per week from Monday, incomplete weeks included."""
    dated = allocation_days.withColumn("week_start", week_start(F.col("day")))
    return period_rollup(dated, [*ALLOCATION_KEY, "week_start"])


def _indexer_day_sums(attempts: DataFrame, settings: Settings) -> DataFrame:
    return (
        sums_by(attempts, "indexer", "day", "bucket_start")
        .groupBy("indexer", "day")
        .agg(*sum_columns(*SUM_COLUMNS), *_bucket_quality_aggregates(settings))
    )


def indexer_weekly(attempts: DataFrame, settings: Settings = DEFAULTS) -> DataFrame:
    """Each indexer's figures per week from Monday, with buckets judged on its own totals."""
    dated = _indexer_day_sums(attempts, settings).withColumn(
        "week_start", week_start(F.col("day"))
    )
    return period_rollup(dated, ["indexer", "week_start"])


def indexer_trailing(
    attempts: DataFrame, days: int, settings: Settings = DEFAULTS
) -> DataFrame:
    """Each indexer's figures over the calendar ``days`` that end on each day it served.

    The window runs over daily sums, one row per indexer and day whatever its traffic.
    """
    period = (
        Window.partitionBy("indexer")
        .orderBy(F.unix_date("day"))
        .rangeBetween(1 - days, 0)
    )
    trailing = _indexer_day_sums(attempts, settings).select(
        "indexer",
        "day",
        F.count("*").over(period).alias("days_seen"),
        *(
            F.sum(name).over(period).alias(name)
            for name in (*SUM_COLUMNS, "bad_buckets")
        ),
    )
    columns = ("indexer", "day", "days_seen", *METRIC_COLUMNS, "bad_buckets")
    return with_rates(trailing).select(*columns).drop("avg_query_fee")
