"""Fixtures for the corpus operators."""

import pytest
from pyspark.sql import DataFrame

from gaugeline.llm.corpus import read_table


@pytest.fixture(scope="session")
def data_dir(test_data) -> str:
    """The directory of the generated dataset at scale factor 0.01."""
    return str(test_data / "sf0.01")


@pytest.fixture(scope="session")
def generated(spark, data_dir) -> DataFrame:
    """The ``documents`` table of the generated dataset."""
    return read_table(spark, data_dir, "documents")
