"""The shared DAG of views derived from the store."""

from collections.abc import Collection, Mapping
from datetime import date
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators import audit, facts, health, lag, postings, rollups, trust
from gaugeline.operators.relational import union_all
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.sources.published import read_facts
from gaugeline.sources.schemas import SCHEMAS
from gaugeline.sources.tables import Tables
from gaugeline.topics import INDEXER, QUERY, TOPICS, Topic


class Views:
    """Derived DataFrames for one store, each built on first access.

    Args:
        tables: The store and settings tables by name.
        settings: Thresholds and flags.
        days: Restrict the typed rows, and all downstream views, to these UTC days.
        lazy: Trigger no Spark jobs while building a view, so later filters can be pushed down.
        blocks: Restrict the typed rows, and their documents and calls, to this block range.
    """

    def __init__(
        self,
        tables: Tables,
        settings: Settings = DEFAULTS,
        days: Collection[date] | None = None,
        lazy: bool = False,
        blocks: tuple[int, int] | None = None,
    ):
        self.tables = tables
        self.settings = settings
        self.days = days
        self.lazy = lazy
        self._blocks = blocks
        self._around: dict[Topic, tuple[DataFrame, tuple[int, int]]] = {}

    def _read(self, table: str, topic: Topic) -> DataFrame:
        """Read a store table, pruned to the files and blocks relevant to the topic's rows."""
        if self.days is None:
            df, block_range = self.tables[table], self._blocks
        else:
            if topic not in self._around:
                self._around[topic] = self.tables.rows_around(
                    topic.rows_table, self.days
                )
            pruned_df, block_range = self._around[topic]
            df = pruned_df if table == topic.rows_table else self.tables[table]
        return (
            df.filter(F.col("block_number").between(*block_range))
            if block_range
            else df
        )

    def unrecorded(self, topic: Topic, df: DataFrame) -> DataFrame:
        """Return orphan typed rows, whose document or referencing call is not in the store yet."""
        documents_df, calls_df = (
            self._read(table, topic)
            for table in (topic.documents_table, "payload_calls")
        )
        return trust.find_orphan_rows(df, documents_df, calls_df)

    def _choose_trusted(self, topic: Topic, claims_df: DataFrame) -> DataFrame:
        calls_df = self._read("payload_calls", topic)
        published_df = postings.published_calls(calls_df, self.tables["publishers"])
        documents_df = self._read(topic.documents_table, topic)
        return trust.trusted_claims(
            claims_df, documents_df, published_df, self.settings
        )

    def _choose_counted(self, topic: Topic, claims_df: DataFrame) -> DataFrame:
        return trust.first_claims(self._choose_trusted(topic, claims_df))

    def keep_trusted(self, topic: Topic, df: DataFrame) -> DataFrame:
        """Filter typed rows or per-document subtotals to trusted documents."""
        select_claims = partial(self._choose_trusted, topic)
        return trust.filter_by_claims(
            df, trust.LINEAGE_COLUMNS, select_claims, self.lazy
        )

    def keep_counted(self, topic: Topic, df: DataFrame) -> DataFrame:
        """Filter typed rows or document subtotals to each feed bucket's first trusted document."""
        select_claims = partial(self._choose_counted, topic)
        return trust.filter_by_claims(
            df, trust.LINEAGE_COLUMNS, select_claims, self.lazy
        )

    def _dated(self, topic: Topic) -> DataFrame:
        df = trust.with_day(trust.with_epochs(self._read(topic.rows_table, topic)))
        return (
            df if self.days is None else df.filter(F.col("day").isin(list(self.days)))
        )

    def typed(self, topic: Topic) -> DataFrame:
        """Return a topic's rows with a valid day, trusted or not, with measures cast to numbers."""
        return trust.with_measures(self._dated(topic), topic)

    def trusted_claims(self, topic: Topic) -> DataFrame:
        """Return the buckets and documents of a topic's trusted rows, without reading measures."""
        return self._choose_trusted(
            topic, trust.bucket_claims(self._dated(topic), trust.LINEAGE_COLUMNS)
        )

    def trusted(self, topic: Topic) -> DataFrame:
        """Return a topic's rows from allowlisted publishers' accepted documents, with reposts."""
        df = trust.with_measures(self.keep_trusted(topic, self._dated(topic)), topic)
        return df.selectExpr(*facts.trusted_columns(topic))

    def counted(self, topic: Topic) -> DataFrame:
        """Return a topic's trusted rows, deduplicated to the first document per feed and bucket."""
        return trust.with_measures(self.keep_counted(topic, self._dated(topic)), topic)

    @cached_property
    def counted_buckets(self) -> DataFrame:
        """The topic, feed, day and start time of every bucket that has facts."""
        return union_all(
            self.trusted_claims(topic)
            .selectExpr("feed", "day", "start_epoch AS bucket_start")
            .withColumn("topic", F.lit(topic.label))
            for topic in TOPICS
        ).distinct()

    @cached_property
    def calls_with_senders(self) -> DataFrame:
        return postings.with_publisher_flag(
            self.tables["payload_calls"], self.tables["publishers"]
        )

    @cached_property
    def published_calls(self) -> DataFrame:
        return postings.published_calls(
            self.tables["payload_calls"], self.tables["publishers"]
        )

    @cached_property
    def postings(self) -> DataFrame:
        return postings.postings(
            self.tables["payload_calls"], self.tables["publishers"]
        )

    @cached_property
    def document_records(self) -> DataFrame:
        return postings.document_records(self.tables)

    @cached_property
    def stored_documents(self) -> DataFrame:
        return postings.stored_documents(self.document_records, self.settings)

    @cached_property
    def rejected_documents(self) -> DataFrame:
        dfs_by_topic = {topic: self.tables[topic.rows_table] for topic in TOPICS}
        return audit.rejected_documents(dfs_by_topic, self.published_calls)

    @cached_property
    def feed_days(self) -> DataFrame:
        resolved_df = postings.with_resolution(
            self.postings, self.document_records, self.settings
        )
        return health.feed_days(health.derive_bucket_statuses(resolved_df))

    @cached_property
    def day_resolution(self) -> DataFrame:
        return health.day_resolution(self.feed_days)

    @cached_property
    def feed_freshness(self) -> DataFrame:
        return health.feed_freshness(self.feed_days, self.tables["feeds"])

    @cached_property
    def trusted_attempts(self) -> DataFrame:
        return self.trusted(INDEXER)

    @cached_property
    def trusted_results(self) -> DataFrame:
        return self.trusted(QUERY)

    @cached_property
    def indexer_attempts(self) -> DataFrame:
        return facts.indexer_attempts(self.counted(INDEXER))

    @cached_property
    def query_results(self) -> DataFrame:
        return facts.query_results(self.counted(QUERY))

    @cached_property
    def allocation_bucket(self) -> DataFrame:
        return rollups.allocation_bucket(self.indexer_attempts)

    @cached_property
    def indexer_bucket(self) -> DataFrame:
        return rollups.indexer_bucket(self.indexer_attempts)

    @cached_property
    def allocation_daily(self) -> DataFrame:
        return rollups.allocation_daily(self.indexer_attempts, self.settings)

    @cached_property
    def indexer_daily(self) -> DataFrame:
        return rollups.indexer_daily(self.indexer_attempts, self.settings)

    @cached_property
    def deployment_daily(self) -> DataFrame:
        return rollups.deployment_daily(self.query_results)

    @cached_property
    def indexer_deployment_lag(self) -> DataFrame:
        return lag.indexer_deployment_lag(
            self.indexer_attempts, self.tables["chain_block_times"]
        )

    @cached_property
    def deployment_lag_floor(self) -> DataFrame:
        return lag.deployment_lag_floor(self.indexer_deployment_lag, self.settings)

    @cached_property
    def seconds_behind(self) -> DataFrame:
        return lag.seconds_behind(self.indexer_deployment_lag, self.settings, self.lazy)

    @cached_property
    def indexer_seconds_behind(self) -> DataFrame:
        return lag.indexer_seconds_behind(self.seconds_behind, self.settings)


class TrustedViews(Views):
    """Views backed by tables that are already trusted and typed."""

    def __init__(self, trusted_dfs: Mapping[Topic, DataFrame], *args, **kwargs):
        super().__init__(*args, **kwargs)
        self._trusted_rows = trusted_dfs

    def trusted_claims(self, topic: Topic) -> DataFrame:
        return trust.bucket_claims(self.trusted(topic), trust.STORED_DOCUMENT_KEY)

    def trusted(self, topic: Topic) -> DataFrame:
        return self._trusted_rows[topic]

    def counted(self, topic: Topic) -> DataFrame:
        return trust.keep_first_document_per_bucket(self.trusted(topic), self.lazy)


class PlanningViews(Views):
    """Views for query planning only, with the small day index substituted for the typed rows.

    The index stores ``day`` as a physical column, so predicates on it are pushed down to the scan
    unchanged.
    """

    MARKER = "first_file"

    def __init__(self, tables: Tables, settings: Settings = DEFAULTS):
        super().__init__(tables, settings, lazy=True)

    def _dated(self, topic: Topic) -> DataFrame:
        schema = f"{SCHEMAS[topic.rows_table]}, day date, {self.MARKER} string"
        return trust.with_epochs(self.tables.day_index(topic.rows_table, schema))


def open_views(
    spark: SparkSession,
    data_dir: str,
    settings: Settings = DEFAULTS,
    day: date | None = None,
    facts_dir: str | None = None,
    lazy: bool = False,
) -> Views:
    """Create the views over a data directory, for one day or all days.

    If ``facts_dir`` is set, rows are read from its fact tables, which are partitioned by day.
    """
    days = None if day is None else [day]
    tables = Tables(spark, data_dir)
    if not facts_dir:
        return Views(tables, settings, days, lazy)
    trusted_dfs = {topic: read_facts(spark, facts_dir, topic, days) for topic in TOPICS}
    return TrustedViews(trusted_dfs, tables, settings, days, lazy)
