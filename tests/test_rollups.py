"""Tests for daily and multi-day rollups against hand-calculated results."""

from datetime import date

import pytest

from gaugeline.operators import rollups
from gaugeline.plans import reports
from gaugeline.plans.views import open_views
from gaugeline.settings import Settings
from gaugeline.topics import QUERY
from tests.compare import assert_frames_equal, collect_dicts, collect_tuples
from tests.folders import DataFolder, attempt, bucket, result


@pytest.fixture(scope="module")
def data(tmp_path_factory) -> str:
    """Write three buckets with one test scenario per indexer and return the data directory."""
    folder = DataFolder(tmp_path_factory.mktemp("rollups"))
    folder.post(
        bucket(0),
        attempt("ratio", 1000, 900, latency=100, total_query_fees=2),
        attempt("edges", 49, 0),
        attempt("split", 30, 0, gateway="g"),
        attempt("SPLIT", 30, 0, gateway=None),
        attempt("tie", 100, 50),
        attempt("idle", 0, 0, latency=5),
        attempt("fallback", 80, None, proportion_indexer_200_responses=0.75),
        attempt("unknown", 100, None, latency=10),
    )
    folder.post(
        bucket(1),
        attempt("ratio", 10, 0, latency=1000, total_query_fees=0.02),
        attempt("edges", 50, 45),
        attempt("tie", 200, 100),
        attempt("fallback", 80, 70, proportion_indexer_200_responses=0.75),
        attempt("unknown", 100, 50),
    )
    folder.post(bucket(2), attempt("edges", 50, 44))
    return folder.write()


@pytest.fixture(scope="module")
def days(spark, data) -> dict[str, dict]:
    return {
        row["indexer"]: row
        for row in collect_dicts(open_views(spark, data).indexer_daily)
    }


def test_rates_are_ratios_of_sums(days):
    assert days["ratio"]["success_rate"] == 900 / 1010
    assert days["ratio"]["latency_ms"] == 110_000 / 1010
    assert days["ratio"]["avg_query_fee"] == pytest.approx(0.002)


def test_worst_bucket_is_reported_when_no_bucket_is_bad(days):
    assert (days["ratio"]["bad_buckets"], days["ratio"]["worst_bucket_start"]) == (
        0,
        bucket(0),
    )


def test_min_query_count_and_success_rate_thresholds_are_inclusive(days):
    assert (days["edges"]["buckets"], days["edges"]["bad_buckets"]) == (3, 1)
    assert days["edges"]["worst_bucket_success_rate"] == 0.88


def test_indexer_thresholds_apply_to_totals_across_allocations(spark, data, days):
    columns = ("allocations", "buckets", "bad_buckets", "worst_bucket_queries")
    assert [days["split"][column] for column in columns] == [2, 1, 1, 60]
    allocations_df = open_views(spark, data).allocation_daily.filter(
        "indexer = 'split'"
    )
    assert collect_tuples(allocations_df, "bad_buckets", "worst_bucket_start") == [
        (0, None),
        (0, None),
    ]


def test_worst_bucket_tie_is_broken_by_earliest_start(days):
    assert days["tie"]["worst_bucket_start"] == bucket(0)
    assert days["tie"]["worst_bucket_queries"] == 100


def test_rates_are_null_without_traffic(days):
    columns = ("success_rate", "latency_ms", "buckets")
    assert [days["idle"][column] for column in columns] == [None, None, 1]


def test_observed_success_count_takes_precedence_over_proportion(days):
    assert days["fallback"]["num_200"] == 60 + 70


def test_worst_bucket_skips_null_rate_and_missing_latency_counts_as_zero(days):
    assert (days["unknown"]["worst_bucket_start"], days["unknown"]["bad_buckets"]) == (
        bucket(1),
        1,
    )
    assert days["unknown"]["latency_ms"] == 5


def test_thresholds_are_configurable(spark, data):
    strict_settings = Settings(min_bucket_queries=10, min_success_rate=0.95)
    daily_df = open_views(spark, data, strict_settings).indexer_daily.filter(
        "indexer = 'edges'"
    )
    assert collect_tuples(daily_df, "bad_buckets") == [(3,)]


def test_allocation_rollup_matches_indexer_daily_metrics(spark, noisy_folder):
    views = open_views(spark, str(noisy_folder.path))
    columns = ["indexer", "day", *rollups.METRIC_COLUMNS]
    rollup_df = rollups.period_rollup(views.allocation_daily, ["indexer", "day"])
    assert_frames_equal(
        rollup_df.select(*columns), views.indexer_daily.select(*columns)
    )


def test_trailing_week_spans_seven_calendar_days(spark, folder):
    for day_offset, queries in ((0, 1), (6, 10), (7, 100)):
        folder.post(bucket(288 * day_offset), attempt("a", queries))

    trailing_week_df = reports.indexer_trailing_week(spark, folder.write())
    assert collect_tuples(trailing_week_df, "day", "days_seen", "query_count") == [
        (date(2025, 3, 11), 1, 1),
        (date(2025, 3, 17), 2, 11),
        (date(2025, 3, 18), 2, 110),
    ]


def test_served_share_is_uncapped_and_null_for_null_deployment(spark, folder):
    folder.post(
        bucket(0), attempt("a", 150), attempt("b", 25), attempt("c", 9, deployment=None)
    )
    folder.post(bucket(0), result(100), result(9, deployment=None), topic=QUERY)

    shares = collect_tuples(
        reports.served_share(spark, folder.write()), "indexer", "served_share"
    )
    assert shares == [("a", 1.5), ("b", 0.25), ("c", None)]
