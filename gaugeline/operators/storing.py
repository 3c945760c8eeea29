"""Convert new calls, documents and rows to the store's table schemas.

A stored row is keyed by its block and a *slot*, its ``log_index``. ``_seq`` is the commit sequence
number, which incremental jobs use to detect new rows. All rows in a commit have the same ``_seq``.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.numbers import to_text
from gaugeline.operators.calls import CALL_KEY, OWNER_COLUMNS, build_document_requests
from gaugeline.operators.postings import DOCUMENT_KEY, document_records
from gaugeline.operators.relational import union_all, with_offsets
from gaugeline.sources.schemas import STORE_TABLES
from gaugeline.topics import EPOCHS, TOPICS, Topic
from gaugeline.workspace import broadcast_if_small


def _position_exprs(slot_expr: str, seq: int) -> list[str]:
    return [
        "block_number",
        "block_hash",
        "block_timestamp",
        "tx_hash",
        f"{slot_expr} AS log_index",
        "feed AS address",
        f"bigint({seq}) AS _seq",
    ]


def get_occupied_slots(store: Mapping[str, DataFrame]) -> DataFrame:
    """Return the block and slot of every row across all store tables."""
    return union_all(store[name].select(*CALL_KEY) for name in STORE_TABLES)


def to_stored_calls(calls: DataFrame, seq: int) -> DataFrame:
    """Convert decoded calls to the calls table schema."""
    return calls.selectExpr(
        *_position_exprs("log_index", seq), "payload AS _payload", "tx_from"
    )


def assign_slots(documents: DataFrame, occupied_slots: DataFrame) -> DataFrame:
    """Assign each document a ``slot`` above all ``occupied_slots`` in its block.

    The slots directly after a document's are reserved for its rows. Slots follow source call
    order, because deduplication keeps the document with the lowest slot in each bucket.
    Each window partition has one row per document referenced in a block, so it is bounded by the
    chain's block size.
    """
    slot_count = F.col("row_count") + 1
    block_window = Window.partitionBy("block_number").orderBy(
        "source_log_index", "cid", "topic"
    )
    offset = F.sum(slot_count).over(block_window) - slot_count
    free_slots = occupied_slots.groupBy("block_number").agg(
        (F.max("log_index") + 1).alias("first_free")
    )
    return documents.join(free_slots, "block_number").withColumn(
        "slot", F.col("first_free") + offset
    )


def find_documents_to_reorder(
    existing: DataFrame, references: DataFrame, new_documents: DataFrame
) -> DataFrame:
    """Return the existing documents that need reordering, with their owners recomputed.

    A topic's documents in a block are reordered if a new reference or document sorts before any
    of them.
    """
    sort_key = F.struct("source_log_index", "cid")
    group_keys = ["topic", "block_number"]
    first_new = (
        union_all([references, new_documents])
        .groupBy(*group_keys)
        .agg(F.min(sort_key).alias("first_new"))
    )
    bounds = (
        existing.groupBy(*group_keys)
        .agg(F.max(sort_key).alias("last_placed"))
        .join(first_new, group_keys)
    )
    to_reorder = existing.join(
        bounds.filter("first_new < last_placed"), group_keys, "semi"
    )
    owners = build_document_requests(union_all([to_reorder, references]))
    return to_reorder.drop(*OWNER_COLUMNS).join(owners, DOCUMENT_KEY)


def to_string_fields(rows: DataFrame, topic: Topic) -> DataFrame:
    """Select block, CID, element index and topic fields, with numbers in the store's text format."""
    casts = {name: to_text(F.col(name)) for name in (*EPOCHS, *topic.measures)}
    return rows.withColumns(casts).select(
        "block_number", "cid", "element", *topic.fields
    )


def build_store_additions(
    rows_by_topic: Mapping[Topic, DataFrame], documents: DataFrame, seq: int
) -> dict[str, DataFrame]:
    """Build the DataFrames to append to the store, keyed by table name.

    Expects documents from :func:`assign_slots` and rows from :func:`to_string_fields`.
    """
    tables = {}
    slots = broadcast_if_small(documents.select(*DOCUMENT_KEY, *OWNER_COLUMNS, "slot"))
    for topic, rows in rows_by_topic.items():
        topic_filter = F.col("topic") == topic.label
        tables[topic.documents_table] = documents.filter(topic_filter).selectExpr(
            *_position_exprs("slot", seq), "cid", "'' AS content", "'true' AS verified"
        )
        rows_with_slots = rows.join(slots.filter(topic_filter), ["block_number", "cid"])
        tables[topic.rows_table] = rows_with_slots.selectExpr(
            *_position_exprs("slot + 1 + element", seq),
            "cid",
            "slot AS document_log_index",
            "source_log_index",
            "element",
            *topic.fields,
        )
    return tables


def _row_bytes(table: DataFrame) -> Column:
    """Estimate row size as the byte length of each string plus eight bytes per numeric column."""
    sizes = [
        F.coalesce(F.octet_length(name), F.lit(0)) if dtype == "string" else F.lit(8)
        for name, dtype in table.drop("segment").dtypes
    ]
    return sum(sizes, F.lit(0).cast("bigint"))


def _union_with_row_sizes(tables: Mapping[str, DataFrame], *columns: str) -> DataFrame:
    return union_all(
        tables[name].select(
            F.lit(name).alias("table_name"),
            *columns,
            _row_bytes(tables[name]).alias("bytes"),
        )
        for name in STORE_TABLES
    )


def partition_by_segment(
    store: Mapping[str, DataFrame], segment_bytes: int
) -> dict[str, DataFrame]:
    """Add a ``segment`` column to each store table and repartition by it.

    A block's segment is the total size of the table's earlier blocks, integer-divided by
    ``segment_bytes``. It is zero-padded so that partition directories sort in block order.
    """
    by_block = _union_with_row_sizes(store, "block_number").groupBy(
        "table_name", "block_number"
    )
    block_sizes = by_block.agg(F.sum("bytes").alias("bytes"))
    offsets = with_offsets(
        block_sizes, ["table_name"], [F.col("block_number")], F.col("bytes")
    )
    segment_expr = f"format_string('%019d', offset DIV {segment_bytes}) AS segment"
    segments = broadcast_if_small(
        offsets.selectExpr("table_name", "block_number", segment_expr)
    )
    return {
        name: store[name]
        .join(
            segments.filter(F.col("table_name") == name).drop("table_name"),
            "block_number",
        )
        .hint("rebalance", "segment")
        .sortWithinPartitions("segment", *CALL_KEY)
        for name in STORE_TABLES
    }


def segment_summary(compacted_tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the block range, row count and estimated size per store table and segment."""
    return (
        _union_with_row_sizes(compacted_tables, "segment", "block_number")
        .groupBy("table_name", "segment")
        .agg(
            F.min("block_number").alias("first_block"),
            F.max("block_number").alias("last_block"),
            F.count("*").alias("row_count"),
            F.sum("bytes").alias("row_bytes"),
        )
    )


def build_store_inventory(
    store: Mapping[str, DataFrame], before: Mapping[str, DataFrame]
) -> DataFrame:
    """List each document in ``store`` with its row count and whether it existed in ``before``."""
    existing = (
        document_records(before)
        .selectExpr(*DOCUMENT_KEY, "'store' AS origin")
        .distinct()
    )
    rows = union_all(
        store[topic.rows_table].select(
            F.lit(topic.label).alias("topic"), "block_number", "cid"
        )
        for topic in TOPICS
    )
    row_counts = rows.groupBy(*DOCUMENT_KEY).agg(F.count("*").alias("row_count"))
    return (
        document_records(store)
        .select(*DOCUMENT_KEY)
        .distinct()
        .join(existing, DOCUMENT_KEY, "left")
        .join(row_counts, DOCUMENT_KEY, "left")
        .fillna({"origin": "landed", "row_count": 0})
    )
