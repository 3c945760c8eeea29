"""Schema definitions for all input tables."""

from gaugeline.topics import TOPICS

SETTINGS_TABLES = {
    "feeds": "address string, start_block bigint",
    "publishers": "address string, note string",
    "chain_block_times": "chain string, block_time_sec double",
}

_FETCH_SCHEMA = "file_name string, folder string, fetched_at timestamp, content string"

LANDING_TABLES = {
    "landed_transactions": (
        "block_number bigint, block_hash string, block_timestamp bigint, tx_hash string, "
        "log_index bigint, address string, tx_from string, call_depth int, input string"
    ),
    "fetched_documents": _FETCH_SCHEMA,
    "archived_documents": _FETCH_SCHEMA,
    "digest_manifest": "cid string, sha256 string",
}

_POSITION_SCHEMA = (
    "block_number bigint, block_hash string, block_timestamp bigint, tx_hash string, "
    "log_index bigint, address string, _seq bigint"
)
_LINEAGE_SCHEMA = (
    "cid string, document_log_index bigint, source_log_index bigint, element bigint"
)

STORE_TABLES = {
    "payload_calls": f"{_POSITION_SCHEMA}, _payload string, tx_from string",
    **{
        topic.documents_table: f"{_POSITION_SCHEMA}, cid string, content string, verified string"
        for topic in TOPICS
    },
    **{
        topic.rows_table: (
            f"{_POSITION_SCHEMA}, {_LINEAGE_SCHEMA}, {topic.columns(epoch='string', measure='string')}"
        )
        for topic in TOPICS
    },
}

SCHEMAS = {**SETTINGS_TABLES, **LANDING_TABLES, **STORE_TABLES}
