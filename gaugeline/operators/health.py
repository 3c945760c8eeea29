"""Feed freshness and completeness metrics, computed only from postings and document records.

This module does not read typed rows, so its cost scales with the number of documents.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from gaugeline.functions.buckets import (
    BUCKET_SECONDS,
    BUCKETS_PER_DAY,
    DAY_SECONDS,
    FIRST_EPOCH,
    LAST_EPOCH,
    day_start,
    date_sequence,
    is_valid_epoch,
    utc_day,
)
from gaugeline.functions.measures import sum_columns
from gaugeline.topics import TOPICS
from gaugeline.workspace import materialize

FEED_DAY_KEY = ["feed", "day", "topic"]
DAY_COUNT_COLUMNS = ["buckets_posted", "buckets_stored", "unresolved_documents"]


def explode_topics() -> Column:
    """Return a generator expression that explodes each row into one row per topic."""
    return F.explode(F.lit([topic.label for topic in TOPICS]))


def is_final() -> Column:
    """Check whether a day has all its buckets posted and stored, with no unresolved postings."""
    return (F.col("buckets_posted") == BUCKETS_PER_DAY) & (
        (F.col("buckets_stored") == BUCKETS_PER_DAY)
        & (F.col("unresolved_documents") == 0)
    )


def derive_bucket_statuses(resolved_postings: DataFrame) -> DataFrame:
    """Add the status columns that :func:`merge_bucket_statuses` aggregates to each posting."""
    return resolved_postings.withColumns(
        {
            "stored": F.col("reason").isNull(),
            "unresolved_documents": F.col("reason").isNotNull().cast("bigint"),
        }
    )


def merge_bucket_statuses(
    bucket_statuses: DataFrame, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate statuses to one row per bucket. The output can safely be merged again."""
    return bucket_statuses.groupBy(*FEED_DAY_KEY, "bucket_start", *also_by).agg(
        F.bool_or("stored").alias("stored"),
        *sum_columns("unresolved_documents"),
        F.max("block_number").alias("block_number"),
        F.max("block_timestamp").alias("block_timestamp"),
    )


def feed_days(bucket_statuses: DataFrame) -> DataFrame:
    """Aggregate statuses by feed, day and topic. Postings without a timestamp have a null day."""
    stored_bucket_start = F.when(F.col("stored"), F.col("bucket_start"))
    return (
        merge_bucket_statuses(bucket_statuses)
        .groupBy(*FEED_DAY_KEY)
        .agg(
            F.count("bucket_start").alias("buckets_posted"),
            F.count(stored_bucket_start).alias("buckets_stored"),
            *sum_columns("unresolved_documents"),
            F.max("block_number").alias("closing_block"),
            F.max(stored_bucket_start).alias("newest_bucket_start"),
            F.max("block_timestamp").alias("last_post_time"),
        )
    )


def day_resolution(daily_statuses: DataFrame) -> DataFrame:
    """Select the counts that determine whether a day is final."""
    return daily_statuses.select(*FEED_DAY_KEY, *DAY_COUNT_COLUMNS, "closing_block")


def feed_freshness(daily_statuses: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return each declared feed's latest stored bucket per topic and its latest post overall.

    These are reported separately because a feed still receives posts after its documents stop
    resolving.
    """
    topic_stats = daily_statuses.groupBy("feed", "topic").agg(
        F.max("newest_bucket_start").alias("newest_bucket_start"),
        F.sum("buckets_stored").alias("buckets"),
        F.max("closing_block").alias("last_block"),
        F.max("last_post_time").alias("last_time"),
    )
    feed_topics = feeds.select(
        F.col("address").alias("feed"), explode_topics().alias("topic")
    )
    feed_window = Window.partitionBy("feed")
    return (
        feed_topics.join(topic_stats, ["feed", "topic"], "left")
        .select(
            "feed",
            "topic",
            "newest_bucket_start",
            F.try_add("newest_bucket_start", F.lit(BUCKET_SECONDS)).alias(
                "newest_bucket_end"
            ),
            F.coalesce("buckets", F.lit(0)).alias("buckets"),
            F.max("last_block").over(feed_window).alias("last_post_block"),
            F.max("last_time").over(feed_window).alias("last_post_time"),
        )
        .withColumn(
            "post_ahead_of_newest_bucket_secs",
            F.try_subtract("last_post_time", "newest_bucket_end"),
        )
    )


def _day_bound_columns() -> list[Column]:
    start = day_start(F.col("day"))
    return [
        start.alias("first_start_epoch"),
        (start + (DAY_SECONDS - 1)).alias("last_start_epoch"),
    ]


def day_bounds(spark: SparkSession) -> DataFrame:
    """Build a date dimension with the first and last epoch second of each day."""
    day_starts = spark.range(FIRST_EPOCH, LAST_EPOCH, DAY_SECONDS)
    return day_starts.select(utc_day(F.col("id")).alias("day")).select(
        "day", *_day_bound_columns()
    )


def build_day_calendar(daily_counts: DataFrame) -> DataFrame:
    """Build a date spine from each feed's first to last posting, exposing days with no postings."""
    start_epoch = day_start(F.col("day"))
    valid_days = materialize(daily_counts.filter(is_valid_epoch(start_epoch)))
    calendar = (
        valid_days.groupBy("feed")
        .agg(F.min(start_epoch).alias("first"), F.max(start_epoch).alias("last"))
        .select(
            "feed", F.explode(date_sequence(F.col("first"), F.col("last"))).alias("day")
        )
        .withColumn("topic", explode_topics())
    )
    status = (
        F.when(F.col("buckets_posted").isNull(), "silent")
        .when(F.col("unresolved_documents") > 0, "unresolved")
        .when(is_final(), "final")
        .otherwise("gaps")
    )
    return (
        calendar.join(valid_days, FEED_DAY_KEY, "left")
        .select(
            "feed",
            "topic",
            "day",
            *_day_bound_columns(),
            *DAY_COUNT_COLUMNS,
            status.alias("status"),
        )
        .fillna(0, DAY_COUNT_COLUMNS)
    )
