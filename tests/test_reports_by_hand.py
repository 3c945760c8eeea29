"""Tests for ties, nulls and thresholds in each report against hand-calculated results."""

from datetime import date, timedelta

import pytest

from gaugeline.plans import incremental, reports
from gaugeline.topics import QUERY
from tests.compare import collect_tuples
from tests.folders import DAY, OTHER_FEED, STRANGER, attempt, bucket, result

MONDAY = date(2025, 3, 10)


def test_weekly_rollups_start_on_monday_and_use_ratios_of_sums(spark, folder):
    folder.post(bucket(-289), attempt("a", 0, 0))
    folder.post(
        bucket(-288), attempt("a", 40, 0, latency=10), attempt("a", 10, 0, gateway="h")
    )
    folder.post(bucket(0), attempt("a", 360, 360, latency=20))
    data_dir = folder.write()
    columns = ("week_start", "days", "success_rate", "latency_ms", "bad_buckets")
    previous_week_row = (MONDAY - timedelta(7), 1, None, None, 0)

    assert collect_tuples(reports.allocation_weekly(spark, data_dir), *columns) == [
        previous_week_row,
        (MONDAY, 1, 0, None, 0),
        (MONDAY, 2, 0.9, 19, 0),
    ]
    weekly_rows = collect_tuples(reports.indexer_weekly(spark, data_dir), *columns)
    assert weekly_rows == [previous_week_row, (MONDAY, 2, 360 / 410, 7600 / 410, 1)]


def test_weighting_comparison_flags_latency_change_strictly_above_twenty_percent(
    spark, folder
):
    for indexer, high_latency in (("edge", 120), ("over", 121)):
        rows = attempt(indexer, 100, 100, latency=high_latency), attempt(
            indexer, 100, 0, latency=200 - high_latency
        )
        folder.post(bucket(high_latency), *rows)
    folder.post(
        bucket(0), attempt("thin", 1, 1), attempt("thin", 9, 0), attempt("thin", 0, 0)
    )

    assert collect_tuples(
        reports.weighting_comparison(spark, folder.write()).drop("day")
    ) == [
        ("edge", 0.5, 0.5, 100, 120, False),
        ("over", 0.5, 0.5, 100, 121, True),
        ("thin", 0.1, 0.5, None, None, None),
    ]


def test_earlier_unverified_document_is_selected_only_when_verification_is_disabled(
    spark, folder
):
    folder.post(bucket(0), attempt(None, 8, 2), verified="false")
    folder.post(bucket(0), attempt("a", 4, 4))
    folder.post(bucket(1), attempt("stranger"), verified="false", tx_from=STRANGER)

    assert collect_tuples(
        reports.verification_switch_impact(spark, folder.write())
    ) == [
        ("a", DAY, 4, 1, 1, None, None, 0),
        (None, DAY, None, None, 0, 8, 0.25, 1),
    ]


def test_indexer_chart_uses_latest_url_and_is_final_only_for_complete_feeds(
    spark, folder
):
    for bucket_index in range(288):
        folder.post(
            bucket(bucket_index),
            attempt("a", 1, indexer_url={3: "old", 5: "new"}.get(bucket_index)),
        )
    folder.post(bucket(0), attempt("b", 96), attempt(None, None), address=OTHER_FEED)

    chart_df = reports.indexer_chart(spark, folder.write())
    assert collect_tuples(
        chart_df, "indexer", "indexer_url", "network_share", "is_final"
    ) == [
        ("a", "new", 0.75, True),
        ("b", None, 0.25, False),
        (None, None, None, False),
    ]


def test_subtotals_recompute_distinct_counts_and_unlisted_chains_are_reported(
    spark, folder
):
    unlisted_attempts = attempt("a", 20, 0, chain=None), attempt(None, 20, 20, chain="")
    folder.post(bucket(0), attempt("a", 60, 30), *unlisted_attempts)
    data_dir = folder.write()

    rollup_df = reports.network_rollup(spark, data_dir).filter(
        "grain IN ('all', 'chain')"
    )
    assert collect_tuples(rollup_df, "grain", "chain", "success_rate", "indexers") == [
        ("all", None, 0.5, 1),
        ("chain", "", 1, 0),
        ("chain", "slowchain", 0.5, 1),
        ("chain", None, 0, 1),
    ]
    traffic = collect_tuples(reports.unlisted_chain_traffic(spark, data_dir))
    assert traffic == [(DAY, "", 20, 0.2, 1, 0), (DAY, None, 20, 0.2, 1, 1)]


def test_gateway_daily_joins_null_gateways_and_treats_missing_rate_as_zero(
    spark, folder
):
    results = result(50, gateway_id=None, gateway_query_success_rate=1), result(
        50, gateway_id=None
    )
    folder.post(bucket(0), *results, topic=QUERY)
    folder.post(bucket(1), attempt("a", 250, 200, gateway=None), attempt("a", 4, 1))

    columns = ("gateway", "success_rate", "attempt_success_rate", "attempts_per_query")
    daily_rows = collect_tuples(reports.gateway_daily(spark, folder.write()), *columns)
    assert daily_rows == [("g", None, 0.25, None), (None, 0.5, 0.8, 2.5)]


def test_hidden_outages_require_ninety_percent_success_and_break_ties_by_earliest_bucket(
    spark, folder
):
    for bucket_index, (queries, successes) in enumerate([(49, 29), (50, 10), (60, 20)]):
        folder.post(
            bucket(bucket_index),
            *(attempt(indexer, queries, successes) for indexer in ("edge", "low")),
        )
    folder.post(
        bucket(3), attempt("edge", 841, 841), attempt("low", 840, 840), attempt("sound")
    )

    outages = collect_tuples(reports.hidden_outages(spark, folder.write()))
    assert outages == [("edge", MONDAY, 1000, 0.9, 2, 80, bucket(1), 50, 10)]


def test_fault_attribution_classifies_failures_by_peer_performance(spark, folder):
    peers = [
        attempt("b", 49, 49),
        attempt("b", 50, 44),
        attempt("b", 50, 45),
        attempt("b", 99, None),
    ]
    for bucket_index, peer in enumerate(peers):
        folder.post(
            bucket(bucket_index),
            attempt("a", 25, 0),
            attempt("a", 25, 20, gateway="h"),
            peer,
        )

    assert collect_tuples(reports.fault_attribution(spark, folder.write())) == [
        ("a", DAY, 4, 4, 2, 1, 1, 30),
        ("b", DAY, 2, 1, 0, 1, 0, 0),
    ]


def test_median_lag_is_interpolated_and_five_minute_threshold_is_exclusive(
    spark, folder
):
    peers = [attempt(f"p{blocks}", blocks=blocks) for blocks in (0, 5, 25, 26)]
    folder.post(
        bucket(0), *peers, attempt("lonely", deployment="QmE"), attempt(None, blocks=99)
    )

    summary_df = reports.network_lag_summary(spark, folder.write())
    assert collect_tuples(summary_df) == [(DAY, 5, 4, 180, 312, 1, 1)]


def test_deployment_indexer_ranking_breaks_ties_by_volume_then_name(spark, folder):
    indexer_counts = [
        ("z", 200, 200),
        ("é", 200, 200),
        ("a", 100, 100),
        ("b", 200, 100),
        ("c", 99, 99),
    ]
    folder.post(
        bucket(0),
        *(attempt(*args) for args in [*indexer_counts, ("d", 1, None), ("idle", 0, 0)]),
    )
    data_dir = folder.write()

    top_indexers = collect_tuples(
        reports.deployment_top_indexers(spark, data_dir),
        "place",
        "indexer",
        "candidates",
    )
    assert top_indexers == [(1, "z", 4), (2, "é", 4), (3, "a", 4)]
    herfindahl_index = pytest.approx((3 * 200**2 + 100**2 + 99**2 + 1) / 800**2)
    concentration = collect_tuples(reports.deployment_concentration(spark, data_dir))
    assert concentration == [
        ("QmD", "slowchain", DAY, 6, 4, 800, "b", 0.25, herfindahl_index)
    ]


def test_heavy_hitters_require_one_percent_of_non_null_deployment_traffic(
    spark, folder
):
    volumes = [
        (986, "QmBig"),
        (10, "QmEdge"),
        (4, "qmedge"),
        (5000, None),
        (-7, "QmBig"),
    ]
    folder.post(bucket(0), *(result(*args) for args in volumes), topic=QUERY)

    heavy_hitters = collect_tuples(
        reports.approx_heavy_deployments(spark, folder.write())
    )
    assert heavy_hitters == [(DAY, "QmBig", 986, 1000), (DAY, "QmEdge", 10, 1000)]


def test_upsert_labels_rows_as_kept_refreshed_or_inserted(spark, folder):
    folder.post(bucket(-1), attempt("eve"))
    folder.post(bucket(0), attempt(None))
    folder.post(bucket(1), attempt("displaced"))
    folder.post(bucket(288), attempt("next"))
    folder.post(bucket(1), attempt("late"), block_number=10)
    folder.post(bucket(-2), attempt("eve"), tx_from=STRANGER)

    upserted_df = incremental.upsert_indexer_daily(
        spark, folder.write(), day=DAY + timedelta(1)
    )
    assert dict(collect_tuples(upserted_df, "indexer", "change_kind")) == {
        "eve": "kept",
        None: "refreshed",
        "late": "inserted",
        "next": "inserted",
    }
