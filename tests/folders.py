"""Builders for small test data folders. All addresses, CIDs and metrics are synthetic."""

import hashlib
import json
from collections.abc import Sequence
from datetime import date, datetime, timedelta, timezone
from itertools import count
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from gaugeline.functions.buckets import date_to_epoch
from gaugeline.functions.calldata import POSTING_SELECTOR
from gaugeline.sources.schemas import SCHEMAS
from gaugeline.topics import INDEXER, Topic

DAY = date(2025, 3, 11)
MIDNIGHT = date_to_epoch(DAY)
FEED, OTHER_FEED = "0xfeed01", "0xfeed02"
PUBLISHER = "0xaaa1"
SUCCESSOR = "0xaaa2"
STRANGER = "0xbad0"
START_BLOCK = 5

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def bucket(index: int) -> int:
    """Return the start epoch of the 5-minute bucket at ``index``, counted from the start of ``DAY``."""
    return MIDNIGHT + 300 * index


def attempt(indexer: str | None = "a", queries=100, successes=100, **fields) -> dict:
    """Build an indexer document element. Some long field names have short keyword aliases."""
    return {
        "indexer_wallet": indexer,
        "query_count": queries,
        "num_indexer_200_responses": successes,
        "subgraph_deployment_ipfs_hash": fields.pop("deployment", "QmD"),
        "chain": "slowchain",
        "gateway_id": fields.pop("gateway", "g"),
        "avg_indexer_latency_ms": fields.pop("latency", None),
        "avg_indexer_blocks_behind": fields.pop("blocks", None),
        **fields,
    }


def result(queries=100, deployment: str | None = "QmD", **fields) -> dict:
    """Build a gateway document element."""
    dimensions = {
        "subgraph_deployment_ipfs_hash": deployment,
        "chain": "slowchain",
        "gateway_id": "g",
    }
    return {**dimensions, "query_count": queries, **fields}


def posting(
    cid: str | None, bucket_start: int = MIDNIGHT, topic: Topic = INDEXER
) -> dict:
    """Build the posting message that references a bucket's document by CID."""
    return {"topic": topic.wire_name, "hash": cid, "timestamp": bucket_start + 300}


def hex_payload(message) -> str:
    """Encode a message as ``0x``-prefixed hex, serializing non-bytes values to JSON first."""
    return (
        "0x"
        + (
            message if isinstance(message, bytes) else json.dumps(message).encode()
        ).hex()
    )


def calldata(message) -> str:
    """Build the ABI-encoded transaction input that posts ``message``."""
    digits = hex_payload(message)[2:]
    return f"{POSTING_SELECTOR}{32:064x}{len(digits) // 2:064x}{digits}{'0' * (-len(digits) % 64)}"


def document_text(bucket_start: int, elements: Sequence[dict]) -> str:
    """Serialize a bucket's elements in the published JSON document format."""
    return json.dumps(
        [
            {"start_epoch": bucket_start, "end_epoch": bucket_start + 300, **element}
            for element in elements
        ]
    )


def write_table(name: str, rows: Sequence[dict], path: Path) -> None:
    """Write rows as one Parquet file with the table's declared schema."""
    columns = (column.split() for column in SCHEMAS[name].split(", "))
    schema = pa.schema([(column, _ARROW_TYPES[dtype]) for column, dtype in columns])
    path.parent.mkdir(parents=True, exist_ok=True)
    pq.write_table(pa.Table.from_pylist(list(rows), schema), path)


def corrupt_files(paths: Sequence[Path]) -> None:
    """Overwrite files with null bytes so that any attempt to read them fails."""
    assert paths
    for path in paths:
        path.write_bytes(bytes(path.stat().st_size))


class DataFolder:
    """Builder for all input tables. Each call gets a new block number unless one is specified."""

    def __init__(self, path: Path):
        self.path = path
        self.rows: dict[str, list[dict]] = {name: [] for name in SCHEMAS}
        self.rows["feeds"] = [
            {"address": address, "start_block": START_BLOCK}
            for address in (FEED, OTHER_FEED)
        ]
        self.rows["publishers"] = [{"address": PUBLISHER}, {"address": SUCCESSOR}]
        self.rows["chain_block_times"] = [
            {"chain": "slowchain", "block_time_sec": 12.0},
            {"chain": "fastchain", "block_time_sec": 0.25},
        ]
        self._serial = count(1000)

    def write(self) -> str:
        """Write the current rows of every table to Parquet and return the folder path."""
        for name, rows in self.rows.items():
            write_table(name, rows, self.path / f"{name}.parquet")
        return str(self.path)

    def _add(self, table: str, **columns) -> dict:
        seq = next(self._serial)
        row = {
            "block_number": seq,
            "block_hash": "0xb10c",
            "block_timestamp": MIDNIGHT,
            "tx_hash": f"0x{seq:x}",
            "log_index": seq,
            "address": FEED,
            "_seq": seq,
            **columns,
        }
        self.rows[table].append(row)
        return row

    def call(self, message, **columns) -> dict:
        """Add a ``payload_calls`` row with ``message`` as its payload."""
        columns = {"_payload": hex_payload(message), "tx_from": PUBLISHER, **columns}
        return self._add("payload_calls", **columns)

    def store(
        self,
        call: dict,
        cid: str,
        bucket_start: int,
        elements: Sequence[dict],
        topic: Topic = INDEXER,
        verified: str = "true",
    ) -> None:
        """Add a document and its element rows, linked to ``call``."""
        call_columns = {
            name: call[name] for name in ("block_number", "block_timestamp", "address")
        }
        document_row = self._add(
            topic.documents_table,
            **call_columns,
            cid=cid,
            content="",
            verified=verified,
        )
        for position, element in enumerate(
            json.loads(document_text(bucket_start, elements))
        ):
            numeric_fields = {
                name: "" if element.get(name) is None else str(element[name])
                for name in topic.fields
                if name not in topic.names
            }
            self._add(
                topic.rows_table,
                **call_columns,
                **(element | numeric_fields),
                cid=cid,
                document_log_index=document_row["log_index"],
                source_log_index=call["log_index"],
                element=position,
            )

    def post(
        self,
        bucket_start: int,
        *elements: dict,
        topic: Topic = INDEXER,
        verified="true",
        **columns,
    ) -> str:
        """Add a posting together with its document and return the CID."""
        cid = f"Qm{next(self._serial)}"
        call = self.call(
            posting(cid, bucket_start, topic),
            **{"block_timestamp": bucket_start + 310, **columns},
        )
        self.store(call, cid, bucket_start, elements, topic, verified)
        return cid

    def land_call(self, call_input: str, **columns) -> dict:
        """Add a ``landed_transactions`` row with the given calldata."""
        columns = {
            "input": call_input,
            "tx_from": PUBLISHER,
            "call_depth": 0,
            **columns,
        }
        return self._add("landed_transactions", **columns)

    def fetch(
        self, cid: str, content: str | None, topic: Topic = INDEXER, suffix=".json"
    ) -> dict:
        """Add a document fetch attempt, timestamped after all previous attempts."""
        fetched_at = datetime(2025, 3, 11, tzinfo=timezone.utc) + timedelta(
            seconds=next(self._serial)
        )
        return self._add(
            "fetched_documents",
            file_name=f"{MIDNIGHT}_{cid}{suffix}",
            folder=topic.label,
            fetched_at=fetched_at,
            content=content,
        )

    def declare(self, cid: str, content: str) -> dict:
        """Add a document's SHA-256 digest to the manifest."""
        digest = hashlib.sha256(content.encode()).hexdigest()
        return self._add("digest_manifest", cid=cid, sha256=digest)

    def land(
        self,
        content: str,
        bucket_start: int = MIDNIGHT,
        topic: Topic = INDEXER,
        **columns,
    ) -> str:
        """Add a document's landed transaction, valid fetch and manifest entry, and return the CID."""
        cid = f"Qm{next(self._serial)}"
        self.land_call(calldata(posting(cid, bucket_start, topic)), **columns)
        self.fetch(cid, content, topic)
        self.declare(cid, content)
        return cid
