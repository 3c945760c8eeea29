"""Quality-of-service reports built on the five-minute facts and daily metrics."""

from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugeline.functions.measures import sum_columns
from gaugeline.operators import (
    deployments,
    facts,
    indexers,
    network,
    outages,
    rollups,
    sketches,
)
from gaugeline.operators.trust import FEED_BUCKET_KEY, LINEAGE_COLUMNS
from gaugeline.plans.views import Views, open_views
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.sources.parquet import publish, publish_by_day
from gaugeline.sources.tables import Tables
from gaugeline.topics import INDEXER
from gaugeline.workspace import materialize


def allocation_weekly(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Roll up daily sums into exact weekly metrics per allocation."""
    return rollups.allocation_weekly(
        open_views(spark, data_dir, settings).allocation_daily
    )


def indexer_weekly(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact weekly metrics per indexer, avoiding the bias of averaging daily rates."""
    return rollups.indexer_weekly(
        open_views(spark, data_dir, settings).indexer_attempts, settings
    )


def served_share(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each allocation's daily share of its deployment's gateway-reported queries."""
    views = open_views(spark, data_dir, settings)
    query_counts_df = views.indexer_attempts.groupBy(
        *rollups.ALLOCATION_KEY, "day"
    ).agg(*sum_columns("query_count"))
    return deployments.served_share(query_counts_df, views.deployment_daily)


def weighting_comparison(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how averaging rates or weighting latency by successes changes each indexer-day."""
    return indexers.weighting_comparison(
        open_views(spark, data_dir, settings).indexer_attempts
    )


def verification_switch_impact(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare daily metrics with and without unverified documents."""
    strict_views, lenient_views = (
        Views(Tables(spark, data_dir), replace(settings, require_verified=required))
        for required in (True, False)
    )
    # Scan the rows once, then apply each policy to the per-document subtotals.
    subtotals_df = materialize(
        facts.indexer_attempts(
            strict_views.typed(INDEXER), ("start_epoch", *LINEAGE_COLUMNS)
        )
        .groupBy("indexer", "bucket_start", *FEED_BUCKET_KEY, *LINEAGE_COLUMNS)
        .agg(*sum_columns("query_count", "num_200"))
    )
    return indexers.verification_impact(
        strict_views.keep_counted(INDEXER, subtotals_df),
        lenient_views.keep_counted(INDEXER, subtotals_df),
    )


def indexer_chart(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: date | None = None,
    facts_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish the performance chart: daily metrics, lag, share of total traffic and finality."""
    views = open_views(spark, data_dir, settings, day, facts_dir)
    lag_df = views.indexer_seconds_behind
    chart_df = indexers.chart(
        views.indexer_attempts, lag_df, views.day_resolution, settings
    )
    return publish_by_day(chart_df, output_dir, "indexer_chart", day)


def indexer_trailing_week(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact metrics over a trailing seven-day window for each indexer and day."""
    attempts_df = open_views(spark, data_dir, settings).indexer_attempts
    return rollups.indexer_trailing(attempts_df, days=7, settings=settings)


def indexer_hourly_series(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Build a gap-filled hourly series per indexer, distinguishing idle hours from feed gaps."""
    return indexers.hourly_series(
        open_views(spark, data_dir, settings).indexer_attempts
    )


def pooled_latency(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pool five-minute latency means, standard deviations and maxima per indexer and day."""
    return indexers.pooled_latency(
        open_views(spark, data_dir, settings).indexer_attempts
    )


def lag_contributors(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the deployment contributing most to each indexer's daily lag, and the lag without it."""
    return indexers.lag_contributors(
        open_views(spark, data_dir, settings).indexer_attempts
    )


def bad_bucket_incidents(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Group consecutive bad buckets per indexer into incidents with length, losses and outcome."""
    buckets_df = open_views(spark, data_dir, settings).indexer_bucket
    return outages.bad_bucket_incidents(buckets_df, settings)


def hidden_outages(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find indexers that had bad buckets despite a healthy weekly success rate."""
    return outages.hidden_outages(
        open_views(spark, data_dir, settings).indexer_bucket, settings
    )


def fault_attribution(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Separate indexer-specific failures from deployment-wide failures."""
    attempts_df = open_views(spark, data_dir, settings).indexer_attempts
    return outages.fault_attribution(attempts_df, settings)


def deployment_top_indexers(
    spark: SparkSession, data_dir: str, *, count: int = 3, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the most reliable credible indexers per deployment and day, with latency and price."""
    peers_df = rollups.peer_daily_metrics(
        open_views(spark, data_dir, settings).indexer_attempts
    )
    return deployments.top_indexers(peers_df, count, settings)


def deployment_concentration(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Measure how concentrated each deployment's daily traffic is on a single indexer."""
    peers_df = rollups.peer_daily_metrics(
        open_views(spark, data_dir, settings).indexer_attempts
    )
    return deployments.concentration(peers_df, settings)


def network_rollup(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact network metrics by day and chain, with subtotals for each and a grand total."""
    return network.build_network_rollup(
        open_views(spark, data_dir, settings).indexer_attempts
    )


def gateway_daily(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare user-facing and indexer metrics per gateway and day, with attempts per query."""
    views = open_views(spark, data_dir, settings)
    return network.aggregate_gateway_daily(views.query_results, views.indexer_attempts)


def network_lag_summary(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize daily median and maximum lag behind peers, and the traffic coverage."""
    lag_df = open_views(spark, data_dir, settings).indexer_seconds_behind
    return network.summarize_lag(lag_df, settings)


def unlisted_chain_traffic(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate traffic that has no lag in seconds because its chain's block time is unknown."""
    views = open_views(spark, data_dir, settings)
    return network.aggregate_unlisted_chain_traffic(
        views.indexer_attempts, views.tables["chain_block_times"]
    )


def approx_latency_quantiles(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate query-weighted latency quantiles per chain and day, to within 0.5%."""
    return sketches.latency_quantiles(
        open_views(spark, data_dir, settings).indexer_attempts
    )


def approx_active_counts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish daily activity sketches, and estimate active counts per day, week and overall."""
    sketches_df = sketches.activity_sketches(
        open_views(spark, data_dir, settings).indexer_attempts
    )
    return sketches.active_counts(publish(sketches_df, output_dir, "activity_sketches"))


def approx_heavy_deployments(
    spark: SparkSession,
    data_dir: str,
    *,
    min_share: float = 0.01,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Find deployments that account for at least ``min_share`` of a day's gateway queries."""
    results_df = open_views(spark, data_dir, settings).query_results
    return deployments.heavy_deployments(results_df, min_share)
