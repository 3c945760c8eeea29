"""Look up rows in the store by recency or entity ID.

An entity ID is a block number padded to 12 digits, a hyphen, and a log index padded to 6 digits.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import to_integer
from gaugeline.operators.relational import union_all

_ENTITY_KEY = ["block_number", "log_index"]
_ENTITY_ID_PATTERN = r"^([0-9]{12,})-([0-9]{6,})\z"


def entity_id(
    block_col: str = "block_number", log_index_col: str = "log_index"
) -> Column:
    """Build an entity ID from the block number and log index columns."""
    return F.format_string("%012d-%06d", block_col, log_index_col)


def get_latest_rows(tables: Mapping[str, DataFrame], limit: int) -> DataFrame:
    """Return the latest ``limit`` rows of each table by block number and log index.

    Each task keeps only its local top N rows.
    """
    newest_first = [F.desc(name) for name in _ENTITY_KEY]
    columns = [*_ENTITY_KEY, "block_timestamp", "tx_hash", "address AS feed"]
    latest_rows = union_all(
        table.selectExpr(*columns)
        .orderBy(*newest_first)
        .limit(limit)
        .withColumn("table_name", F.lit(name))
        for name, table in tables.items()
    )
    row_number = F.row_number().over(
        Window.partitionBy("table_name").orderBy(*newest_first)
    )
    return latest_rows.select(
        "table_name",
        row_number.cast("bigint").alias("place"),
        entity_id().alias("entity_id"),
        *latest_rows.drop("table_name").columns,
    )


def lookup_entities(ids: DataFrame, table: DataFrame) -> DataFrame:
    """Left-join each distinct ``entity_id`` to ``table`` and add a lookup ``status``.

    The status is ``found``, ``missing`` or ``malformed``. The table's columns are null unless a
    row is found.
    """
    id_parts = {
        name: F.regexp_extract("entity_id", _ENTITY_ID_PATTERN, i)
        for i, name in enumerate(_ENTITY_KEY, 1)
    }
    lookup_keys = (
        ids.select("entity_id")
        .distinct()
        .withColumns(id_parts)
        .withColumn("well_formed", F.col("block_number") != "")
        .withColumns({name: to_integer(name) for name in _ENTITY_KEY})
    )
    entities = table.withColumnRenamed("address", "feed")
    status = F.when(F.col("found"), "found").when(F.col("well_formed"), "missing")
    return lookup_keys.join(
        entities.withColumn("found", F.lit(True)), _ENTITY_KEY, "left"
    ).select(
        "entity_id",
        status.otherwise("malformed").alias("status"),
        *_ENTITY_KEY,
        *entities.drop(*_ENTITY_KEY).columns,
    )


def get_table_status(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count and ingestion progress for each table and feed."""
    positions = union_all(
        table.select(
            F.lit(name).alias("table_name"),
            F.col("address").alias("feed"),
            "block_number",
            "block_timestamp",
            "_seq",
        )
        for name, table in tables.items()
    )
    return positions.groupBy("table_name", "feed").agg(
        F.count("*").alias("row_count"),
        F.min("block_number").alias("first_block"),
        F.max("block_number").alias("last_block"),
        F.max("block_timestamp").alias("last_block_time"),
        F.max("_seq").alias("last_seq"),
    )
