"""Posting cadence: missing buckets and publisher posting delays.

Each feed's buckets are aggregated by day first, and only the daily summaries are sorted across
days. This keeps a long history or a skewed feed from sending all of its postings to one task.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.buckets import BUCKET_SECONDS

_SERIES_KEY = ("feed", "topic")


def find_posted_runs(postings: DataFrame) -> DataFrame:
    """Return each day's runs of consecutive posted buckets as ``first_start``, ``last_start``."""
    buckets = postings.dropna(subset="bucket_start").select(
        *_SERIES_KEY, "day", "bucket_start"
    )
    day_window = Window.partitionBy(*_SERIES_KEY, "day").orderBy("bucket_start")
    interval = F.col("bucket_start").cast("decimal(20)") - F.lag("bucket_start").over(
        day_window
    )
    return (
        buckets.distinct()
        .withColumn("after_gap", interval > BUCKET_SECONDS)
        .withColumn("run", F.count_if("after_gap").over(day_window))
        .groupBy(*_SERIES_KEY, "day", "run")
        .agg(
            F.min("bucket_start").alias("first_start"),
            F.max("bucket_start").alias("last_start"),
        )
    )


def find_gaps_between_runs(runs: DataFrame) -> DataFrame:
    """Return gaps between adjacent runs, ignoring time before the first and after the last."""
    series_window = Window.partitionBy(*_SERIES_KEY).orderBy("first_start")
    gaps = runs.select(
        *_SERIES_KEY,
        (F.lag("last_start").over(series_window) + BUCKET_SECONDS).alias("gap_start"),
        F.col("first_start").alias("gap_end"),
    )
    duration = F.col("gap_end").cast("double") - F.col("gap_start")
    return gaps.filter(duration > 0).withColumn(
        "missing_buckets", F.ceil(duration / BUCKET_SECONDS)
    )


def find_posting_gaps(postings: DataFrame) -> DataFrame:
    """Return ranges of buckets that were never posted. A gap spanning midnight is one row."""
    return find_gaps_between_runs(find_posted_runs(postings))


def compute_posting_delays(postings: DataFrame) -> DataFrame:
    """Summarize the delay from bucket end to first posting, per feed, topic and day.

    A bucket is out of order if any later bucket, on any day, was posted before it.
    """
    day_window = Window.partitionBy(*_SERIES_KEY, "day")
    posted_at = F.col("posted_at")
    delay = F.try_subtract(posted_at - BUCKET_SECONDS, "bucket_start")

    def min_later_posted_at(window: Window, order_col: str) -> Column:
        later_window = window.orderBy(F.desc(order_col)).rowsBetween(
            Window.unboundedPreceding, -1
        )
        return F.min(posted_at).over(later_window)

    def delay_percentile(percent: int) -> Column:
        return F.get("delays", F.ceil(F.size("delays") * percent / 100).cast("int") - 1)

    # Both collected lists are bounded: at most one entry per bucket in the day.
    daily_stats = (
        postings.dropna(subset="bucket_start")
        .groupBy(*_SERIES_KEY, "day", "bucket_start")
        .agg(F.min("block_timestamp").alias("posted_at"))
        .withColumn(
            "overtaken", min_later_posted_at(day_window, "bucket_start") < posted_at
        )
        .groupBy(*_SERIES_KEY, "day")
        .agg(
            F.count("*").alias("buckets"),
            F.sort_array(F.collect_list(delay)).alias("delays"),
            F.collect_list(F.struct("posted_at", "overtaken")).alias("posts"),
            F.min(posted_at).alias("posted_at"),
        )
        .withColumn(
            "next_days", min_later_posted_at(Window.partitionBy(*_SERIES_KEY), "day")
        )
    )
    out_of_order = F.filter(
        "posts", lambda x: x["overtaken"] | (F.col("next_days") < x["posted_at"])
    )
    return daily_stats.select(
        *_SERIES_KEY,
        "day",
        "buckets",
        delay_percentile(50).alias("median_delay_secs"),
        delay_percentile(95).alias("p95_delay_secs"),
        delay_percentile(100).alias("max_delay_secs"),
        F.size(out_of_order).cast("bigint").alias("out_of_order_buckets"),
    )
