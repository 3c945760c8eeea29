"""Tests for materialized tables, broadcast size checks and parallel actions."""

from functools import partial
from threading import Barrier
from types import SimpleNamespace

import pytest

from gaugeline import workspace
from gaugeline.sources import files


def test_materialize_writes_to_session_checkpoint_dir(spark):
    materialized_df = workspace.materialize(spark.range(3))
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialized_df.inputFiles()
    )


def test_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_scope_exit_deletes_only_tables_materialized_inside_scope(spark):
    retained_df = workspace.materialize(spark.range(3))
    with workspace.short_lived_copies(spark):
        (temporary_df,) = workspace.run_in_parallel(
            spark, [partial(workspace.materialize, retained_df)]
        )
        assert temporary_df.count() == 3

    assert not any(files.exists(spark, path) for path in temporary_df.inputFiles())
    assert retained_df.count() == 3


def test_fits_broadcast_uses_uncompressed_size(spark):
    compressible_df = workspace.materialize(
        spark.range(100_000).selectExpr("repeat('x', 1000) AS text")
    )
    assert not workspace.fits_broadcast(compressible_df)


def test_parallel_actions_inherit_local_properties_without_sharing_them(spark):
    context = spark.sparkContext
    barrier = Barrier(2, timeout=30)

    def set_and_read_properties(value: str) -> tuple[str, str]:
        context.setLocalProperty("own", value)
        barrier.wait()
        return context.getLocalProperty("inherited"), context.getLocalProperty("own")

    context.setLocalProperty("inherited", "yes")
    results = workspace.run_in_parallel(
        spark, [partial(set_and_read_properties, value) for value in "ab"]
    )
    assert results == [("yes", "a"), ("yes", "b")]
