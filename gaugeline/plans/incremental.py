"""Jobs that incrementally update day-partitioned tables without rewriting history."""

from collections.abc import Collection
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.functions.buckets import date_to_epoch
from gaugeline.functions.measures import sum_columns
from gaugeline.operators.indexers import INDEXER_DAY
from gaugeline.operators.relational import join_matching_nulls, union_all
from gaugeline.operators.trust import STORED_DOCUMENT_KEY, FEED_BUCKET_KEY
from gaugeline.plans.parameters import REPORT_DAY, SECOND_INSTALMENT_DAY
from gaugeline.plans.views import Views, open_views
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.sources.commits import Commits
from gaugeline.sources.published import DAILY_SOURCES, day_table, fact_table
from gaugeline.sources.tables import Tables
from gaugeline.topics import INDEXER, TOPICS, Topic
from gaugeline.workspace import run_in_parallel, materialize, output_folder


def write_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: date | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Write both topics' trusted rows to typed, day-partitioned fact tables and return a summary.

    Other jobs read these tables when given ``output_dir`` as their ``facts_dir``.
    """
    output_dir = output_folder(spark, output_dir)
    views = open_views(spark, data_dir, settings, day)

    def write_topic(topic: Topic) -> None:
        fact_table(spark, output_dir, topic).replace(views.trusted(topic), views.days)

    run_in_parallel(spark, [partial(write_topic, topic) for topic in TOPICS])
    return fact_summary(spark, output_dir, views.days)


def fact_summary(
    spark: SparkSession, facts_dir: str, days: Collection[date] | None = None
) -> DataFrame:
    """Count the rows, documents, buckets and queries in the fact tables per topic and day."""
    fact_rows = union_all(
        fact_table(spark, facts_dir, topic)
        .read(days)
        .select(
            F.lit(topic.label).alias("topic"),
            *FEED_BUCKET_KEY,
            *STORED_DOCUMENT_KEY,
            "query_count",
        )
        for topic in TOPICS
    )
    return (
        fact_rows.groupBy("topic", *FEED_BUCKET_KEY, *STORED_DOCUMENT_KEY)
        .agg(F.count("*").alias("row_count"), *sum_columns("query_count"))
        .groupBy("topic", "day")
        .agg(
            *sum_columns("row_count"),
            F.count_distinct(*STORED_DOCUMENT_KEY).alias("documents"),
            F.count_distinct("feed", "start_epoch").alias("feed_buckets"),
            *sum_columns("query_count"),
        )
    )


def write_daily_facts(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: date = REPORT_DAY,
) -> DataFrame:
    """Backfill the fact tables, overwrite ``day`` as a daily run would, and return a summary."""
    output_dir = output_folder(spark, output_dir)
    write_facts(spark, data_dir, output_dir=output_dir)
    write_facts(spark, data_dir, output_dir=output_dir, day=day)
    return fact_summary(spark, output_dir)


def recompute_affected_days(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    table: str = "indexer_daily",
    before_seq: int | None = None,
    settings: Settings = DEFAULTS,
) -> list[date]:
    """Apply the documents stored since a daily table's last refresh and return the affected days.

    Those days are fully recomputed, because a late-arriving document can displace one already
    counted. The ``_seq`` watermark is committed last, so a failed run can safely be retried.
    Documents with ``_seq >= before_seq`` are deferred to a later run.
    """
    store = Tables(spark, data_dir)
    topic = DAILY_SOURCES[table]
    progress = Commits(spark, f"{output_dir}/{table}_progress")
    watermark = (
        progress.read("applied", "last_seq bigint").agg(F.max("last_seq")).first()[0]
    )
    documents = store[topic.documents_table]
    if before_seq is not None:
        documents = documents.filter(F.col("_seq") < before_seq)
    new_documents = (
        documents if watermark is None else documents.filter(F.col("_seq") > watermark)
    )
    last_seq, *block_bounds = new_documents.agg(
        F.max("_seq"), F.min("block_number"), F.max("block_number")
    ).first()
    if last_seq is None:
        return []

    incremental_tables = store.with_table(topic.documents_table, new_documents)
    claims = Views(
        incremental_tables, settings, blocks=tuple(block_bounds)
    ).trusted_claims(topic)
    affected_days = sorted(row.day for row in claims.select("day").distinct().collect())
    if affected_days:
        tables = store.with_table(topic.documents_table, documents)
        daily_metrics = getattr(Views(tables, settings, affected_days), table)
        day_table(spark, output_dir, table).replace(daily_metrics, affected_days)
    progress.append({"applied": spark.sql(f"SELECT bigint({last_seq}) AS last_seq")})
    return affected_days


def refresh_daily_table(
    spark: SparkSession,
    data_dir: str,
    output_dir: str,
    *,
    table: str = "indexer_daily",
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Incrementally refresh one of the four daily tables and return the rewritten partitions."""
    affected_days = recompute_affected_days(
        spark, data_dir, output_dir, table, settings=settings
    )
    return day_table(spark, output_dir, table).read(affected_days)


def upsert_indexer_daily(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: date = SECOND_INSTALMENT_DAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish ``indexer_daily`` as of ``day``, refresh it incrementally, and report the changes.

    The initial load covers everything stored before the first document posted on or after ``day``.
    ``change_kind`` records whether the incremental load inserted, refreshed or kept each row.
    """
    output_dir = output_folder(spark, output_dir)
    table = day_table(spark, output_dir, "indexer_daily")
    documents = Tables(spark, data_dir)[INDEXER.documents_table]
    cutoff_seq = (
        documents.filter(F.col("block_timestamp") >= date_to_epoch(day))
        .agg(F.min("_seq"))
        .first()[0]
    )

    recompute_affected_days(
        spark, data_dir, output_dir, before_seq=cutoff_seq, settings=settings
    )
    existing_keys = materialize(
        table.read().selectExpr(*INDEXER_DAY, "true AS existed")
    )
    affected_days = recompute_affected_days(
        spark, data_dir, output_dir, settings=settings
    )

    change_kind = (
        F.when(F.col("existed").isNull(), "inserted")
        .when(F.col("day").isin(affected_days), "refreshed")
        .otherwise("kept")
    )
    joined = join_matching_nulls(table.read(), existing_keys, INDEXER_DAY)
    return joined.withColumn("change_kind", change_kind).drop("existed")
