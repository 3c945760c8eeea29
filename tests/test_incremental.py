"""Tests for reading and overwriting individual day partitions without touching the others."""

from datetime import timedelta
from pathlib import Path

import pytest
from gaugeline.plans.views import open_views
from gaugeline.sources import parquet
from gaugeline.workspace import shared_folder
from tests.compare import collect_tuples
from tests.folders import DAY, attempt, bucket, corrupt_files, write_table

NEXT_DAY = DAY + timedelta(days=1)


def list_partition_files(table_path: str, day) -> set[str]:
    return {path.name for path in Path(table_path, f"day={day}").glob("*.parquet")}


def test_replace_clears_target_partitions_with_no_new_rows(
    spark, output_dir, monkeypatch
):
    monkeypatch.setattr(parquet, "MAX_ROWS_PER_FILE", 2)
    df = spark.range(9).selectExpr("id", f"date_add('{DAY}', int(id % 3) - 1) AS day")
    table = parquet.PartitionedTable(spark, output_dir, df.schema)
    table.replace(df)
    next_day_files = list_partition_files(output_dir, NEXT_DAY)

    table.replace(df.filter("id = 1"), [DAY - timedelta(days=1), DAY])
    assert collect_tuples(table.read(), "id") == [(1,), (2,), (5,), (8,)]
    assert (
        list_partition_files(output_dir, NEXT_DAY) == next_day_files
        and len(next_day_files) == 2
    )


def test_single_day_read_skips_store_files_for_other_days(large_spark, folder):
    starts = {"before": bucket(-1), "first": bucket(0), "after": bucket(288)}
    starts["padded"] = f" +{bucket(9)}"
    for name, start in starts.items():
        folder.post(bucket(0), attempt(name, start_epoch=start))
    for row in folder.rows.pop("attempt_rows"):
        path = (
            folder.path
            / "attempt_rows.parquet"
            / f"{row['indexer_wallet']} part.parquet"
        )
        write_table("attempt_rows", [row], path)

    views = open_views(large_spark, folder.write(), day=DAY)
    views.tables.day_index("attempt_rows")
    corrupt_files(list(folder.path.glob("attempt_rows.parquet/[ab]*")))
    assert collect_tuples(views.indexer_daily, "indexer") == [("first",), ("padded",)]
