"""Helpers for comparing Spark DataFrames with each other and with DuckDB query results."""

import math
from collections.abc import Sequence

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from gaugeline.sources.schemas import SCHEMAS
from gaugeline.sources.tables import table_path

_SPARK_TYPES = {
    "VARCHAR": "string",
    "TIMESTAMP WITH TIME ZONE": "timestamp",
    "INTEGER": "int",
}


def connect(data_dir: str) -> duckdb.DuckDBPyConnection:
    """Open an in-process DuckDB connection with a view for each input table."""
    connection = duckdb.connect()
    for name in SCHEMAS:
        connection.read_parquet(table_path(data_dir, name)).create_view(name)
    return connection


def collect_dicts(df: DataFrame) -> list[dict]:
    """Collect a DataFrame's rows as dictionaries."""
    return df.toArrow().to_pylist()


def collect_single_row(df: DataFrame) -> dict:
    """Collect the only row of a DataFrame, failing unless there is exactly one."""
    (row,) = collect_dicts(df)
    return row


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as tuples, sorted with nulls last."""
    return _sorted_rows(df.toArrow().select(columns or df.columns))


def _sorted_rows(table: pa.Table) -> list[tuple]:
    """Sort rows, comparing double columns last so rounding errors cannot change the order."""
    sort_indices = sorted(
        range(table.num_columns), key=lambda i: table.field(i).type == pa.float64()
    )
    rows = zip(*(column.to_pylist() for column in table.columns), strict=True)
    return sorted(
        rows, key=lambda row: [(row[i] is None, row[i]) for i in sort_indices]
    )


def _rows_match(left: Sequence, right: Sequence) -> bool:
    return all(
        (
            math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
            if isinstance(a, float) and isinstance(b, float)
            else a == b
        )
        for a, b in zip(left, right, strict=True)
    )


def _assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    for actual_row, expected_row in zip(
        _sorted_rows(actual), _sorted_rows(expected), strict=False
    ):
        assert _rows_match(
            actual_row, expected_row
        ), f"{actual.column_names}\n   got {actual_row}\nwanted {expected_row}"
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows, not {expected.num_rows}"


def assert_frames_equal(actual: DataFrame, expected: DataFrame) -> None:
    """Assert that two DataFrames have the same columns, types and rows, ignoring row order."""
    assert actual.dtypes == expected.dtypes, f"{actual.dtypes} is not {expected.dtypes}"
    _assert_same_rows(actual.toArrow(), expected.toArrow())


def assert_matches_sql(actual: DataFrame, data_dir: str, query: str) -> None:
    """Assert that a DataFrame's columns, types and rows match a DuckDB query on ``data_dir``."""
    with connect(data_dir) as connection:
        result = connection.sql(query)
        types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in result.types
        ]
        expected_dtypes = list(zip(result.columns, types, strict=True))
        assert (
            actual.dtypes == expected_dtypes
        ), f"{actual.dtypes} is not {expected_dtypes}"
        _assert_same_rows(actual.toArrow(), result.to_arrow_table())


def final_plan(df: DataFrame) -> str:
    """Execute a DataFrame and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )
