"""Builders for small test corpora. All texts are synthetic."""

from collections.abc import Iterable, Mapping
from random import Random

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.compare import assert_frames_equal

Texts = Mapping[int, str | None]

# Column names that the operators also use, for testing name collisions.
CONFLICTING_COLUMNS = (
    "id data count start score kept label words digest group rank row ranked shingles component_id"
).split()


def prose(seed, num_words: int, syllables: str = "ba ke mi lo tu ra sé ni") -> str:
    """Generate random text in ten-word sentences. Different seeds give no significant overlap."""
    rng = Random(seed)
    syllable_pool = syllables.split()
    words = (
        "".join(rng.choices(syllable_pool, k=rng.randint(2, 4)))
        for _ in range(num_words)
    )
    return " ".join(f"{word}." if i % 10 == 9 else word for i, word in enumerate(words))


def replace_words(text: str, *positions: int, tag: str = "x") -> str:
    """Replace the word at each given position with ``tag`` followed by that position."""
    return " ".join(
        f"{tag}{i}" if i in positions else word for i, word in enumerate(text.split())
    )


def documents(spark: SparkSession, texts: Texts | Iterable[tuple]) -> DataFrame:
    """Create a ``doc_id``, ``text``, ``lang`` DataFrame from an ID-to-text mapping or row tuples."""
    rows = texts.items() if isinstance(texts, Mapping) else texts
    schema = pa.schema({"doc_id": pa.int64(), "text": pa.string(), "lang": pa.string()})
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, row, strict=False)) for row in rows], schema
    )
    return spark.createDataFrame(table).coalesce(2)


def with_dirty_data(
    docs: DataFrame, key_col: str = "doc_id", content_col: str = "text"
) -> DataFrame:
    """Add dirty data that must not affect any operator's result.

    Each row gets an exact duplicate, a copy with null content and a copy with a null key. Columns
    whose names collide with the operators' own columns are also added.
    """
    nulled_dfs = [
        docs.withColumn(name, F.when(F.lit(False), F.col(name)))
        for name in (key_col, content_col)
    ]
    dirty_df = docs.union(docs).union(nulled_dfs[0]).union(nulled_dfs[1]).coalesce(3)
    return dirty_df.withColumns(dict.fromkeys(CONFLICTING_COLUMNS, F.lit("unrelated")))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect ``columns`` into a dict keyed by the DataFrame's first column, which must be unique."""
    rows = df.select(df.columns[0], *columns).collect()
    values_by_id = {
        row[0]: tuple(row[1:]) if len(columns) > 1 else row[1] for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def assert_matches_duckdb(actual: DataFrame, query: str, **tables: DataFrame) -> None:
    """Assert that a DataFrame matches a DuckDB query on ``tables``, in the query's columns only."""
    with duckdb.connect() as connection:
        for name, table in tables.items():
            connection.register(name, table.toArrow())
        expected = connection.sql(query).to_arrow_table()
    assert_frames_equal(
        actual.select(*expected.column_names),
        actual.sparkSession.createDataFrame(expected),
    )
