"""Tests for lag relative to peers, using hand-computed values for a chain with 12-second blocks."""

import pytest

from gaugeline.plans.views import open_views
from tests.compare import collect_tuples
from tests.folders import DataFolder, attempt, bucket


@pytest.fixture(scope="module")
def views(spark, tmp_path_factory):
    folder = DataFolder(tmp_path_factory.mktemp("lag"))
    folder.post(
        bucket(0),
        attempt("fresh", 100, blocks=1),
        attempt("at_limit", 100, blocks=26),
        attempt("stale", 100, blocks=31),
        attempt("tiny", 2, blocks=0),
        attempt("unmeasured", 100),
        attempt("partly", 40, blocks=2),
        attempt("partly", 60, blocks=900, chain="unlisted"),
        *(attempt(f"thin{n}", 99 + n, blocks=n, deployment="QmThin") for n in range(3)),
        *(attempt(f"nameless{n}", 100, blocks=n, deployment=None) for n in range(3)),
    )
    return open_views(spark, folder.write())


@pytest.fixture(scope="module")
def figures(views) -> dict[str, tuple]:
    """Map each indexer to its (seconds behind peers, stale share, compared share)."""
    return {row[0]: row[2:] for row in collect_tuples(views.indexer_seconds_behind)}


def test_lag_floor_excludes_low_volume_peers(views):
    floors = collect_tuples(views.deployment_lag_floor.drop("chain", "day"))
    assert floors == [("QmD", 12, 3), (None, 0, 3)]


def test_only_lag_beyond_five_minutes_is_stale(figures):
    assert figures["fresh"] == (0, None, 1)
    assert figures["at_limit"] == (300, None, 1)
    assert figures["stale"] == (360, 1, 1)


def test_lag_is_zero_when_below_floor_or_unknown(figures):
    assert figures["tiny"] == figures["unmeasured"] == (0, None, 1)


def test_chain_without_block_time_lowers_compared_share(figures):
    assert figures["partly"] == (12, None, 0.4)


def test_metrics_are_null_for_small_cohorts_and_unknown_deployments(figures):
    assert figures["thin2"] == figures["nameless2"] == (None, None, None)
