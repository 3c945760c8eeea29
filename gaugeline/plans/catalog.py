"""Catalog of the tables and derived views available to SQL queries."""

from collections.abc import Iterable
from dataclasses import asdict
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators import calls, facts, health
from gaugeline.operators.trust import STORED_DOCUMENT_KEY
from gaugeline.plans.views import Views, open_views
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.sources.schemas import LANDING_TABLES, SCHEMAS

# Maps the view names used by existing QoS dashboards to internal names.
DASHBOARD_NAMES = {
    "qos_publisher": "publishers",
    "qos_settings": "settings",
    "qos_day_bounds": "day_bounds",
    "qos_chain_block_time": "chain_block_times",
    "qos_published_call": "published_calls",
    "qos_rejected_documents": "rejected_documents",
    "qos_indexer_payload": "indexer_payloads",
    "qos_query_payload": "query_payloads",
    "qos_indexer_attempt_rows": "attempt_rows",
    "qos_query_result_rows": "result_rows",
    "qos_indexer_attempt_raw": "trusted_attempts",
    "qos_query_result_raw": "trusted_results",
    "qos_posting": "postings",
    "qos_stored_document": "stored_documents",
    "qos_indexer_attempt": "indexer_attempts",
    "qos_query_result": "query_results",
    "qos_allocation_bucket": "allocation_bucket",
    "qos_allocation_daily": "allocation_daily",
    "qos_deployment_daily": "deployment_daily",
    "qos_indexer_bucket": "indexer_bucket",
    "qos_indexer_daily": "indexer_daily",
    "qos_indexer_deployment_lag": "indexer_deployment_lag",
    "qos_deployment_lag_floor": "deployment_lag_floor",
    "qos_seconds_behind": "seconds_behind",
    "qos_indexer_seconds_behind": "indexer_seconds_behind",
    "qos_freshness": "feed_freshness",
    "qos_day_resolution": "day_resolution",
}

_LANDING_NAMES = {*LANDING_TABLES, "calls_raw"}

SQL_NAMES = frozenset(
    {*SCHEMAS, *_LANDING_NAMES, *DASHBOARD_NAMES, *DASHBOARD_NAMES.values()}
)

_ROW_VIEWS = {}
_FACTS = {}


def _relation(spark: SparkSession, views: Views, name: str) -> DataFrame:
    tables = views.tables
    if name in SCHEMAS:
        return tables[name]
    if name == "calls_raw":
        return calls.extract_contract_calls(
            tables["landed_transactions"], tables["feeds"]
        ).distinct()
    if name == "day_bounds":
        return health.day_bounds(spark)
    if name == "settings":
        columns = [
            F.lit(value).alias(field) for field, value in asdict(views.settings).items()
        ]
        return spark.range(1).select(*columns)
    return getattr(views, name)


def _with_verified(views: Views, name: str) -> DataFrame:
    """Return a row-level view with the ``verified`` flag of each row's document record."""
    topic = _ROW_VIEWS[name]
    if views.settings.require_verified:
        return getattr(views, name).withColumn("verified", F.lit(True))
    flags = views.tables[topic.documents_table].selectExpr(
        "block_number",
        "log_index AS document_log_index",
        "verified = 'true' AS verified",
    )
    if name in _FACTS:
        flagged_rows = views.counted(topic).join(
            flags, list(STORED_DOCUMENT_KEY), "left"
        )
        return _FACTS[name](flagged_rows, (*facts.LINEAGE_COLUMNS, "verified"))
    rows = views.trusted(topic)
    return rows.join(flags, list(STORED_DOCUMENT_KEY), "left").select(
        *rows.columns, "verified"
    )


def register(spark: SparkSession, views: Views, names: Iterable[str]) -> None:
    """Register a temporary view per name. Dashboard aliases get the columns dashboards expect."""
    for name in names:
        internal_name = DASHBOARD_NAMES.get(name)
        if internal_name is None:
            relation = _relation(spark, views, name)
        elif internal_name in _ROW_VIEWS:
            relation = _with_verified(views, internal_name)
        else:
            relation = _relation(spark, views, internal_name).withColumnRenamed(
                "row_count", "rows"
            )
        relation.createOrReplaceTempView(name)


def register_views(
    spark: SparkSession,
    data_dir: str,
    names: Iterable[str] | None = None,
    day: date | None = None,
    facts_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> None:
    """Register tables and derived results as temporary views for ``spark.sql``.

    Defaults to all :data:`SQL_NAMES` except the landing tables. A query's filter on ``day`` is
    pushed down below any aggregation. If queries need only one ``day``, passing it here resolves
    that day's files and documents up front, so that nothing else is scanned.
    """
    views = open_views(spark, data_dir, settings, day, facts_dir, lazy=day is None)
    register(spark, views, SQL_NAMES - _LANDING_NAMES if names is None else names)
