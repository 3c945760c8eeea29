"""Reconciliation jobs that validate served metrics against independently recomputed results."""

import logging
from collections.abc import Callable, Mapping
from datetime import date
from functools import cache, partial
from threading import Lock

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugeline.operators import (
    checks,
    documents,
    facts,
    health,
    recompute,
    rollups,
    trust,
)
from gaugeline.operators.sieve import bloom_prefilter
from gaugeline.plans.ingest import (
    LANDED_DOCUMENT_KEY,
    filter_by_publishers,
    landed_requests,
)
from gaugeline.plans.parameters import REPORT_DAY
from gaugeline.plans.views import Views, open_views
from gaugeline.settings import DEFAULTS, Settings
from gaugeline.sources.day_reports import read_day_reports, write_day_reports
from gaugeline.sources.parquet import publish
from gaugeline.sources.tables import Tables
from gaugeline.topics import INDEXER
from gaugeline.workspace import run_in_parallel, materialize, output_folder

_log = logging.getLogger(__name__)

_TEXT = ["cid", "sha256"]
_UNCOMPARED_FIELDS = [
    "indexer_url",
    "end_epoch",
    "avg_query_fee",
    *(name for name in INDEXER.measures if name.startswith(("max_", "stdev_"))),
]


def indexer_daily_from_documents(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date | None = None,
    documents_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Compute daily indexer metrics from raw JSON documents, without applying trust rules."""
    fetched_df = Tables(spark, data_dir, documents_dir=documents_dir)[
        "fetched_documents"
    ]
    subtotals_df = recompute.compute_document_subtotals(
        recompute.parse_archived_elements(fetched_df, day)
    )
    return recompute.aggregate_indexer_days(subtotals_df, settings)


def export_day_reports(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: date | None = None,
    documents_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Export one JSON report per day from raw documents, and return the report entries."""
    reports_dir = f"{output_folder(spark, output_dir)}/day_reports"
    fetched_df = Tables(spark, data_dir, documents_dir=documents_dir)[
        "fetched_documents"
    ]
    subtotals_df = materialize(
        recompute.compute_document_subtotals(
            recompute.parse_archived_elements(fetched_df, day)
        )
    )
    metrics_df = recompute.aggregate_indexer_days(subtotals_df, settings)
    write_day_reports(
        metrics_df.join(recompute.count_documents_per_day(subtotals_df), "day"),
        reports_dir,
        day,
    )
    return read_day_reports(spark, reports_dir, day)


def _parity_differences(
    landing_tables: Tables, day: date | None, settings: Settings
) -> DataFrame:
    """Return mismatches between served and recomputed metrics.

    Both sides read the same column-pruned parsed elements and are independent downstream.
    """
    published_df = filter_by_publishers(
        landed_requests(landing_tables, [INDEXER]), landing_tables["publishers"]
    )
    requests_df = documents.with_digests(
        published_df.select(*LANDED_DOCUMENT_KEY, "feed"),
        landing_tables["digest_manifest"],
    )
    in_indexer_dir = F.col("folder") == INDEXER.label
    fetches_df = documents.parse_fetches(
        recompute.prefilter_by_day(landing_tables["fetched_documents"], day)
    )
    contents_df = (
        bloom_prefilter(fetches_df, requests_df, "cid", spare=in_indexer_dir)
        .groupBy(*_TEXT)
        .agg(
            F.any_value("content").alias("content"),
            F.bool_or(in_indexer_dir).alias("filed"),
        )
    )
    elements_df = materialize(
        recompute.parse_dated_elements(contents_df, day).drop(*_UNCOMPARED_FIELDS)
    )
    subtotals_df = recompute.compute_document_subtotals(elements_df.filter("filed"))

    join_keys = [*_TEXT, "day", "start_epoch"]
    claims_df = elements_df.select(*join_keys).distinct().join(requests_df, _TEXT)
    deduplicated_df = elements_df.join(
        trust.first_claims(claims_df, LANDED_DOCUMENT_KEY), join_keys
    )
    null_padded_df = deduplicated_df.withColumns(
        dict.fromkeys(_UNCOMPARED_FIELDS, F.lit(None))
    )
    served_df = rollups.indexer_daily(
        facts.indexer_attempts(null_padded_df, lineage=()), settings
    )
    return checks.parity_check(
        recompute.aggregate_indexer_days(subtotals_df, settings), served_df
    )


def parity_check(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: date | None = None,
    documents_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish mismatches between the landing area's served metrics and its raw documents."""
    landing_tables = Tables(spark, data_dir, documents_dir=documents_dir)
    return publish(
        _parity_differences(landing_tables, day, settings), output_dir, "parity_check"
    )


def store_parity_check(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: date = REPORT_DAY,
    documents_dir: str | None = None,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Publish mismatches between the store's metrics and its archived raw documents for one day."""
    tables = Tables(spark, data_dir, documents_dir=documents_dir)
    elements_df = recompute.parse_archived_elements(tables["archived_documents"], day)
    recomputed_df = recompute.aggregate_indexer_days(
        recompute.compute_document_subtotals(elements_df), settings
    )
    mismatches_df = checks.parity_check(
        recomputed_df, Views(tables, settings, [day]).indexer_daily
    )
    return publish(mismatches_df, output_dir, "store_parity_check")


def freshness_check(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return rows where freshness from postings and document records differs from typed rows."""
    views = open_views(spark, data_dir, settings)
    return checks.freshness_check(views.feed_freshness, views.counted_buckets)


def day_resolution_check(
    spark: SparkSession, data_dir: str, *, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return mismatches between reported stored-bucket counts and those in the typed rows."""
    views = open_views(spark, data_dir, settings)
    return checks.day_resolution_check(views.day_resolution, views.counted_buckets)


def day_complete_check(
    spark: SparkSession,
    data_dir: str,
    *,
    day: date = REPORT_DAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Return the active feeds for which ``day`` is not fully posted and stored."""
    return checks.day_complete_check(
        open_views(spark, data_dir, settings).day_resolution, day
    )


def run_checks(
    spark: SparkSession, suite: Mapping[str, Callable[[], DataFrame]], output_dir: str
) -> DataFrame:
    """Run checks in parallel, and publish each check's failing rows and a summary.

    A check that raises is logged and reported as not passed, with null ``failures``.
    """

    def count_failures(name: str) -> int | None:
        try:
            return publish(suite[name](), output_dir, name).count()
        except Exception:
            _log.exception("Check %s could not run", name)
            return None

    failure_counts = run_in_parallel(
        spark, [partial(count_failures, name) for name in suite]
    )
    check_results = [
        F.struct(
            F.lit(name).alias("check_name"),
            F.lit(failures).cast("bigint").alias("failures"),
            F.lit(failures == 0).alias("passed"),
        )
        for name, failures in zip(suite, failure_counts, strict=True)
    ]
    summary_df = spark.range(1, numPartitions=1).select(
        F.inline(F.array(*check_results))
    )
    return publish(summary_df, output_dir, "check_summary")


def _materialize_once(build_df: Callable[[], DataFrame]) -> Callable[[], DataFrame]:
    """Return a thread-safe getter that materializes a shared check input on first access."""
    lock = Lock()
    cached_build = cache(lambda: materialize(build_df()))

    def get_df() -> DataFrame:
        with lock:
            return cached_build()

    return get_df


def check_suite(
    spark: SparkSession,
    data_dir: str,
    *,
    output_dir: str | None = None,
    day: date = REPORT_DAY,
    settings: Settings = DEFAULTS,
) -> DataFrame:
    """Run all four reconciliation checks and report which pass."""
    views = open_views(spark, data_dir, settings)
    get_feed_days = _materialize_once(lambda: views.feed_days)
    get_buckets = _materialize_once(lambda: views.counted_buckets)
    suite = {
        "parity_check": lambda: _parity_differences(views.tables, None, settings),
        "freshness_check": lambda: checks.freshness_check(
            health.feed_freshness(get_feed_days(), views.tables["feeds"]), get_buckets()
        ),
        "day_resolution_check": lambda: checks.day_resolution_check(
            get_feed_days(), get_buckets()
        ),
        "day_complete_check": lambda: checks.day_complete_check(get_feed_days(), day),
    }
    return run_checks(spark, suite, output_folder(spark, output_dir))
