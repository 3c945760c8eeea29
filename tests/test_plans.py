"""Tests for the physical plan properties that jobs rely on at scale."""

import re
from pathlib import Path

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from gaugeline.operators.relational import with_group_totals
from gaugeline.operators.sieve import bloom_prefilter
from gaugeline.plans import ingest, merge, reconcile, reports
from gaugeline.plans.views import open_views
from tests.compare import final_plan
from tests.folders import DAY


@pytest.fixture
def data(noisy_folder) -> str:
    return str(noisy_folder.path)


def find_scans(plan: str, column: str) -> list[str]:
    """Return the FileScan lines in ``plan`` that read ``column``."""
    return [
        line
        for line in plan.splitlines()
        if re.search(rf"FileScan .*\b{column}#", line)
    ]


def test_indexer_attempts_are_filtered_by_broadcast_join_without_shuffle(
    large_spark, data
):
    plan = final_plan(open_views(large_spark, data).indexer_attempts)
    assert "BroadcastHashJoin" in plan and "Exchange hashpartitioning" not in plan


@pytest.fixture
def written_plans(monkeypatch) -> list[str]:
    """Capture the physical plan of every Parquet write, including intermediate tables."""
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    return plans


@pytest.mark.parametrize(
    "job",
    [
        reports.fault_attribution,
        reports.lag_contributors,
        reports.verification_switch_impact,
        reports.approx_heavy_deployments,
    ],
)
def test_job_scans_measures_once_and_prunes_unused_columns(
    large_spark, data, written_plans, job
):
    result_plan = final_plan(job(large_spark, data))
    plans = "\n".join([*written_plans, result_plan])
    assert (
        sum("_rows.parquet" in scan for scan in find_scans(plans, "query_count")) == 1
    )
    assert not find_scans(plans, "indexer_url") and not find_scans(
        plans, "max_query_fee"
    )
    assert not re.search("Python|Cartesian|NestedLoop", plans)


def test_feed_health_does_not_scan_typed_row_tables(spark, data):
    views = open_views(spark, data)
    input_files = views.feed_freshness.inputFiles() + views.day_resolution.inputFiles()
    assert not [path for path in input_files if "_rows" in Path(path).name]


def test_day_filter_pushes_down_block_range_to_store_scans(spark, data):
    plan = final_plan(open_views(spark, data, day=DAY).indexer_bucket)
    store_scans = find_scans(plan, "block_number")
    assert store_scans and all(
        "LessThanOrEqual(block_number" in scan for scan in store_scans
    )


def test_group_totals_join_splits_skewed_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    session.conf.set(
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes", "16k"
    )
    skewed_df = session.range(0, 40_000, 1, 8).selectExpr(
        "id", "if(id % 10 < 7, -1, id % 500) AS key"
    )

    assert "skew=true" in final_plan(
        with_group_totals(skewed_df, ["key"], total=F.sum("id"))
    )


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(spark):
    filtered_df = bloom_prefilter(
        spark.range(100_000), spark.range(0, 100_000, 100), "id"
    )
    assert (
        filtered_df.filter("id % 100 = 0").count() == 1000
        and filtered_df.count() < 1010
    )


def test_text_is_filtered_before_single_shuffle_and_typed_rows_are_written_once(
    large_spark, data, written_plans
):
    result_plan = final_plan(ingest.ingest_attempt_documents(large_spark, data))
    (plan,) = [plan for plan in written_plans if "query_count" in plan]

    after_parsing, before_parsing = plan.rsplit("from_json", 1)
    text_subplan = before_parsing[
        before_parsing.index("collect_set") : before_parsing.index("fetched_doc")
    ]
    operators = re.findall(r"\bExchange|BroadcastHashJoin", text_subplan)
    assert operators == ["Exchange", "BroadcastHashJoin"]
    assert (
        "Exchange" not in after_parsing
        and "Exchange hashpartitioning" not in result_plan
    )


def test_refused_documents_does_not_explode_typed_rows(
    large_spark, data, written_plans
):
    ingest.refused_documents(large_spark, data)
    assert "posexplode" not in "".join(written_plans)


def test_parity_check_scans_content_once(large_spark, data, written_plans):
    reconcile.parity_check(large_spark, data)
    assert len(find_scans("\n".join(written_plans), "content")) == 1


def test_merge_pushes_down_landed_block_range_to_store_scans(
    large_spark, data, written_plans
):
    merge.merge_landing(large_spark, data)
    store_path_pattern = re.compile(r"/(payload_calls|\w+_payloads|\w+_rows)\.parquet")
    store_scans = list(
        filter(
            store_path_pattern.search,
            find_scans("\n".join(written_plans), "block_number"),
        )
    )
    assert store_scans and all(
        "LessThanOrEqual(block_number" in scan for scan in store_scans
    )


def test_allocation_daily_uses_one_shuffle(large_spark, data):
    plan = final_plan(open_views(large_spark, data).allocation_daily)
    assert len(re.findall(r"\bExchange", plan)) == 1
