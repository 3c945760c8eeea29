"""Track completeness, unresolved postings and gaps over streams of calls and document records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.buckets import BUCKET_SECONDS
from gaugeline.operators import cadence, health, postings
from gaugeline.operators.relational import union_all
from gaugeline.sources.parquet import PartitionedTable, publish
from gaugeline.sources.published import day_table, read_unpartitioned_table
from gaugeline.streaming.job import StatefulJob, StreamingJob
from gaugeline.topics import TOPICS

# Blocks per journal partition. A posting and its document share a block, and thus a partition.
BLOCKS_PER_SPAN = 100_000

_ERA_SECONDS = 10**12

_PENDING_SCHEMA = (
    "feed string, block_number bigint, log_index bigint, topic string, cid string, "
    "bucket_start bigint, day date, reason string, span bigint"
)


class _PostingMatcher(StreamingJob):
    """Base job that matches postings to document records, regardless of arrival order."""

    def source(self) -> DataFrame:
        postings_df = postings.postings(
            self.arrivals("payload_calls"), self.tables()["publishers"]
        )
        table_names = [topic.documents_table for topic in TOPICS]
        document_streams = {name: self.arrivals(name) for name in table_names}
        return union_all([postings_df, postings.document_records(document_streams)])

    def resolved(self, batch: DataFrame, batch_id: int) -> tuple[set[str], DataFrame]:
        """Journal a batch and return its block spans and all their postings, with a ``reason``."""
        entries_df = batch.withColumn(
            "span", F.floor(F.col("block_number") / BLOCKS_PER_SPAN)
        )
        spans, journal_df = self.journal(
            "postings_and_documents", entries_df, batch_id, by="span"
        )
        postings_df = journal_df.filter("log_index IS NOT NULL").drop("verified")
        documents_df = journal_df.filter("log_index IS NULL")
        return spans, postings.with_resolution(postings_df, documents_df, self.settings)


class UnresolvedPostings(_PostingMatcher):
    """Maintains the postings that do not yet have a verified document."""

    name = "unresolved_postings"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        spans, postings_df = self.resolved(batch, batch_id)
        self._waiting().replace(
            postings_df.filter("reason IS NOT NULL").drop("block_timestamp"), spans
        )

    def result(self) -> DataFrame:
        return self._waiting().read().drop("span")

    def _waiting(self) -> PartitionedTable:
        return self.partitioned("waiting", _PENDING_SCHEMA, "span")


class FeedHealth(_PostingMatcher):
    """Maintains daily completeness and feed freshness.

    A day becomes final only when it is complete, regardless of how much time has passed.
    """

    name = "feed_health"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        _, postings_df = self.resolved(batch, batch_id)
        # A day's postings can fall in several spans, so partition by both day and span.
        statuses_df = health.merge_bucket_statuses(
            health.derive_bucket_statuses(postings_df), also_by=["span"]
        )
        buckets_table = self.partitioned("buckets", statuses_df.schema, "day", "span")
        buckets_table.write(statuses_df)
        affected_days = buckets_table.partitions_for(statuses_df)
        feed_days_table = day_table(self.spark, self.folder, "feed_days")
        refreshed_df = health.feed_days(buckets_table.read(affected_days))
        feed_days_table.write(refreshed_df.withColumn("is_final", health.is_final()))
        freshness_df = health.feed_freshness(
            feed_days_table.read(), self.tables()["feeds"]
        )
        publish(freshness_df, self.folder, "feed_freshness")

    def result(self) -> DataFrame:
        """Return the counts per feed, day and topic, and whether the day is final."""
        feed_days_df = day_table(self.spark, self.folder, "feed_days").read()
        return feed_days_df.drop("newest_bucket_start", "last_post_time")

    def freshness(self) -> DataFrame:
        """Return the latest stored bucket and the latest post, per feed and topic."""
        return read_unpartitioned_table(self.spark, self.folder, "feed_freshness")


class PostingGaps(StatefulJob):
    """Maintains the open gaps in each feed's postings. A late posting shrinks, splits or closes one.

    Session windows hold runs of consecutive buckets as state, and merge two runs when a posting
    fills the gap between them. State size therefore scales with the number of gaps, not postings.
    """

    name = "posting_gaps"

    def source(self) -> DataFrame:
        postings_df = postings.postings(
            self.arrivals("payload_calls"), self.tables()["publishers"]
        )
        # A posted bucket_start may overflow a timestamp, so sessionize on its offset within an era.
        era = F.expr(f"bucket_start DIV {_ERA_SECONDS} AS era")
        event_time = F.timestamp_seconds(F.col("bucket_start") % _ERA_SECONDS)
        session_window = F.session_window(event_time, f"{BUCKET_SECONDS} seconds")
        return postings_df.groupBy("feed", "topic", era, session_window).agg(
            F.min("bucket_start").alias("first_start"),
            F.max("bucket_start").alias("last_start"),
        )

    def output_mode(self) -> str:
        return "complete"

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        publish(cadence.find_gaps_between_runs(batch), self.folder, "posting_gaps")

    def result(self) -> DataFrame:
        return read_unpartitioned_table(self.spark, self.folder, "posting_gaps")
