"""Tests for reports against hand-calculated results and approximation error bounds."""

import math
import statistics
from itertools import accumulate

import pytest

from gaugeline.operators.rollups import ALLOCATION_KEY
from gaugeline.plans import reports
from tests.compare import connect, collect_single_row, collect_tuples
from tests.folders import OTHER_FEED, attempt, bucket


def test_incidents_span_midnight_and_end_at_good_low_volume_or_missing_buckets(
    spark, folder
):
    bad = (100, 50)
    good = (100, 90)
    low_volume = (10, 0)
    series = {
        -2: bad,
        -1: bad,
        0: (100, 20),
        1: good,
        2: bad,
        3: low_volume,
        4: bad,
        6: good,
    }
    series |= {287: bad, 288: good}
    for bucket_index, counts in series.items():
        folder.post(bucket(bucket_index), attempt("a", *counts))

    assert collect_tuples(reports.bad_bucket_incidents(spark, folder.write())) == [
        ("a", bucket(-2), bucket(1), 3, 300, 180, 0.2, True),
        ("a", bucket(2), bucket(3), 1, 100, 50, 0.5, False),
        ("a", bucket(4), bucket(5), 1, 100, 50, 0.5, False),
        ("a", bucket(287), bucket(288), 1, 100, 50, 0.5, True),
    ]


def test_hourly_series_uses_zero_for_idle_hours_and_null_for_gaps(spark, folder):
    for hour, indexer in ((0, "a"), (1, None), (3, "a")):
        folder.post(bucket(12 * hour), attempt(indexer))
    folder.post(bucket(24), attempt(None), address=OTHER_FEED)

    series = collect_tuples(reports.indexer_hourly_series(spark, folder.write()))
    states = [row[2:4] for row in series]
    assert states == [("served", 100), ("idle", 0), ("gap", None), ("served", 100)]


def test_pooled_stdev_is_stable_for_large_means_and_zero_for_equal_means(spark, folder):
    queries_by_mean = {1e6 + 0.01: 3, 1e6 + 0.02: 5, 1e6 + 0.04: 1}
    folder.post(
        bucket(0),
        *(
            attempt("close", queries, latency=mean)
            for mean, queries in queries_by_mean.items()
        ),
        *(attempt("equal", queries, latency=0.1) for queries in (3, 7, 11)),
        attempt("mixed", 1, latency=10, stdev_indexer_latency_ms=4),
        attempt("mixed", 1, latency=20),
    )

    daily_df = reports.pooled_latency(spark, folder.write())
    stdev_by_indexer = dict(collect_tuples(daily_df, "indexer", "stdev_latency_ms"))
    query_latencies = [
        mean for mean, queries in queries_by_mean.items() for _ in range(queries)
    ]
    assert stdev_by_indexer["close"] == pytest.approx(
        statistics.pstdev(query_latencies), rel=1e-6
    )
    assert stdev_by_indexer["equal"] == 0
    assert stdev_by_indexer["mixed"] == pytest.approx(math.sqrt(16 / 2 + 25))


def test_lag_excluding_outlier_deployment_keeps_precision(spark, folder):
    outlier = attempt("a", 100, blocks=3e17, deployment="QmDead")
    folder.post(bucket(0), outlier, attempt("a", 300, blocks=0.5))

    top_contributor = collect_single_row(
        reports.lag_contributors(spark, folder.write())
    )
    assert (top_contributor["deployment"], top_contributor["query_share"]) == (
        "QmDead",
        0.25,
    )
    assert top_contributor["blocks_behind_without"] == 0.5


@pytest.fixture(params=["generated", "noisy"])
def data(request, test_data, noisy_folder) -> str:
    return str(
        test_data / "sf0.01" if request.param == "generated" else noisy_folder.path
    )
