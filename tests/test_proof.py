"""Tests for verifying documents against their content identifiers (CIDs)."""

import hashlib
import re

from gaugeline.functions.content_ids import BASE58, BLOCK_BYTES, LINKS_PER_NODE
from gaugeline.operators.proof import verify_cids
from gaugeline.plans import ingest
from gaugeline.sources.tables import Tables
from tests.compare import collect_dicts, collect_tuples

# The published CIDs of two well-known files.
EMPTY_FILE_CID = "QmbFMke1KXqnYyBBWxB74N4c5SBnJMVAiMNRcGu6x1AwQH"
HELLO_WORLD_CID = "QmT78zSuBmuS4z925WZfrqQ1qHaJ56DQaTfyMUF7F8ff5o"


def encode_protobuf(*fields: tuple[int, int | bytes]) -> bytes:
    """Encode (field number, value) pairs as a protobuf message."""

    def encode_varint(number: int) -> bytes:
        low, high = number & 127, number >> 7
        return bytes([low | 128]) + encode_varint(high) if high else bytes([low])

    return b"".join(
        (
            encode_varint(field_number * 8) + encode_varint(value)
            if isinstance(value, int)
            else encode_varint(field_number * 8 + 2) + encode_varint(len(value)) + value
        )
        for field_number, value in fields
    )


def hash_subtree(data: bytes, capacity: int, block_bytes: int) -> tuple[bytes, int]:
    """Recursively compute the multihash and cumulative size of a Merkle DAG node.

    The node's subtree holds up to ``capacity`` bytes of content.
    """
    if capacity == block_bytes:
        encoded = encode_protobuf(
            (1, encode_protobuf((1, 2), (2, data), (3, len(data))))
        )
        children_size = 0
    else:
        child_capacity = capacity // LINKS_PER_NODE
        chunks = [
            data[offset : offset + child_capacity]
            for offset in range(0, len(data), child_capacity)
        ]
        children = [
            hash_subtree(chunk, child_capacity, block_bytes) for chunk in chunks
        ]
        links = [
            (2, encode_protobuf((1, digest), (2, b""), (3, size)))
            for digest, size in children
        ]
        sizes = [(4, len(chunk)) for chunk in chunks]
        encoded = encode_protobuf(
            *links, (1, encode_protobuf((1, 2), (3, len(data)), *sizes))
        )
        children_size = sum(size for _, size in children)
    return b"\x12\x20" + hashlib.sha256(encoded).digest(), len(encoded) + children_size


def compute_cid(text: str, block_bytes: int) -> str:
    data, capacity = text.encode(), block_bytes
    while capacity < len(data):
        capacity *= LINKS_PER_NODE
    number = int.from_bytes(hash_subtree(data, capacity, block_bytes)[0], "big")
    cid = ""
    while number:
        number, digit = divmod(number, 58)
        cid = BASE58[digit] + cid
    return cid


def test_verifies_well_known_files_and_flags_altered_content(spark, folder):
    folder.fetch(EMPTY_FILE_CID, "")
    for content in ("hello world\n", "hello world\n", "hello world", None):
        folder.fetch(HELLO_WORLD_CID, content)
    folder.fetch("notacid", "hello world\n")

    verification_df = verify_cids(Tables(spark, folder.write())["fetched_documents"])
    assert collect_tuples(verification_df, "cid", "content_bytes", "status") == [
        (HELLO_WORLD_CID, 11, "mismatch"),
        (HELLO_WORLD_CID, 12, "proven"),
        (EMPTY_FILE_CID, 0, "proven"),
        ("notacid", 12, "unsupported"),
    ]


def test_builds_manifest_from_cid_verified_content(spark, folder):
    for content in ("hello world\n", "altered"):
        folder.fetch(HELLO_WORLD_CID, content)

    digest = hashlib.sha256(b"hello world\n").hexdigest()
    assert collect_tuples(ingest.build_verified_manifest(spark, folder.write())) == [
        (HELLO_WORLD_CID, digest)
    ]


def test_verifies_content_spanning_multiple_blocks_and_tree_levels(spark, folder):
    block_bytes = 512
    node_capacity = block_bytes * LINKS_PER_NODE
    for size in (
        127,
        128,
        block_bytes,
        block_bytes + 1,
        node_capacity,
        node_capacity + 1,
    ):
        text = "".join(map(str, range(size)))[: size - 2] + "é"
        folder.fetch(compute_cid(text, block_bytes), text)

    verification_df = verify_cids(
        Tables(spark, folder.write())["fetched_documents"], block_bytes
    )
    assert collect_tuples(verification_df, "blocks", "status") == [
        (n, "proven") for n in (1, 1, 1, 2, 174, 175)
    ]


def test_archived_cid_status_is_derived_from_its_fetches(spark, test_data):
    data_dir, expected = str(test_data / "sf0.01"), {}
    archive = collect_dicts(Tables(spark, data_dir)["archived_documents"])
    for fetch in sorted(archive, key=lambda fetch: fetch["fetched_at"]):
        if name_match := re.fullmatch(
            r"[0-9]+_([A-Za-z0-9]+)\.json(\.gz)?", fetch["file_name"]
        ):
            cid, text = name_match[1], fetch["content"]
            previous_result = expected.setdefault(cid, ("unfetched", None, None, None))
            if text is None or previous_result[0] == "proven":
                continue
            size, expected[cid] = len(text.encode()), ("mismatch", None, None, None)
            if cid == (compute_cid(text, BLOCK_BYTES) if text else EMPTY_FILE_CID):
                expected[cid] = (
                    "proven",
                    fetch["fetched_at"],
                    size,
                    max(-(-size // BLOCK_BYTES), 1),
                )

    assert {
        row[0]: row[1:] for row in collect_tuples(ingest.cid_proof(spark, data_dir))
    } == expected
    assert any(n_chunks and n_chunks > 1 for *_, n_chunks in expected.values())
