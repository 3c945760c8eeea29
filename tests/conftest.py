"""Spark session and data directory fixtures shared by all tests."""

import os
from collections.abc import Iterator
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from gaugeline.session import build_session
from tests.folders import DataFolder
from tests.noise import fill_with_noise


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> Iterator[SparkSession]:
    """A local SparkSession with temporary checkpoint and warehouse directories."""
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.sql.maxMetadataStringLength": "2000",
            "spark.sql.debug.maxToStringFields": "100",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def large_spark(spark) -> SparkSession:
    """A non-UTC session that mimics cluster scale: no auto-broadcast or partition coalescing."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    session.conf.set("spark.sql.shuffle.partitions", "3")
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """The root directory of the generated datasets."""
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture
def folder(tmp_path) -> DataFolder:
    """An empty data folder for the test to populate."""
    return DataFolder(tmp_path / "data")


@pytest.fixture
def output_dir(tmp_path) -> str:
    """A temporary directory for job output."""
    return str(tmp_path / "output")


@pytest.fixture(scope="session")
def noisy_folder(tmp_path_factory) -> DataFolder:
    """A small data folder, written to disk, with frequent data quality issues of every kind."""
    data_folder = DataFolder(tmp_path_factory.mktemp("noisy"))
    fill_with_noise(data_folder, seed=7)
    data_folder.write()
    return data_folder
