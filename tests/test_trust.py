"""Tests for filtering input down to trusted rows."""

import pytest
from pyspark.sql import functions as F
from gaugeline.operators import trust
from gaugeline.plans.views import Views
from gaugeline.sources.tables import Tables
from gaugeline.topics import INDEXER
from tests.compare import assert_frames_equal


@pytest.fixture(params=["spark", "large_spark"])
def session(request):
    """Cover direct (small input) and claim-based (large input) filtering; results must match."""
    return request.getfixturevalue(request.param)


def test_typed_and_string_columns_produce_same_indexer_attempts(spark, noisy_folder):
    string_tables = dict(Tables(spark, str(noisy_folder.path)))
    attempts_df = trust.cast_numeric_columns(
        string_tables["attempt_rows"], INDEXER
    ).withColumnRenamed("feed", "address")
    payloads_df = string_tables["indexer_payloads"].withColumn(
        "verified", F.col("verified") == "true"
    )
    typed_tables = string_tables | {
        "attempt_rows": attempts_df,
        "indexer_payloads": payloads_df,
    }

    assert_frames_equal(
        Views(typed_tables).indexer_attempts, Views(string_tables).indexer_attempts
    )
