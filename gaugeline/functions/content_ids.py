"""Compute a text's IPFS content identifier (CIDv0), matching the default importer.

The bytes are split into blocks, each block is wrapped in a UnixFS node, and the nodes are arranged
in a balanced Merkle tree. The CID is the base58-encoded SHA-256 multihash of the root. The hex
literals below are the protobuf field tags from the DAG-PB and UnixFS specifications.
"""

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.functions.binding import let

BLOCK_BYTES = 262_144
LINKS_PER_NODE = 174

BASE58 = "123456789ABCDEFGHJKLMNPQRSTUVWXYZabcdefghijkmnopqrstuvwxyz"
CID_LENGTH = 46

_SHA256_MULTIHASH = "1220"
_MAX_TEXT_BYTES = 2**31


def _hex_literal(digits: str) -> Column:
    return F.lit(bytes.fromhex(digits))


def _encode_varint(number: Column) -> Column:
    def encode_byte(index: Column) -> Column:
        shifted = F.call_function("shiftright", number, 7 * index)
        return F.lpad(
            F.hex(shifted % 128 + F.when(shifted >= 128, 128).otherwise(0)), 2, "0"
        )

    last_index = F.floor((F.length(F.bin(number)) - 1) / 7).cast("int")
    return F.unhex(
        F.array_join(F.transform(F.sequence(F.lit(0), last_index), encode_byte), "")
    )


def _encode_field(tag: str, body: Column) -> Column:
    """Encode a length-delimited protobuf field."""
    return let(
        body,
        lambda data: F.concat(_hex_literal(tag), _encode_varint(F.length(data)), data),
    )


def _build_node(
    encoded: Column, content_bytes: Column, descendant_bytes: Column
) -> Column:
    """Build the node metadata a parent needs: its hash and cumulative content and stored sizes."""
    return let(
        encoded,
        lambda data: F.struct(
            F.concat(F.lit(_SHA256_MULTIHASH), F.sha2(data, 256)).alias("hash"),
            content_bytes.cast("bigint").alias("content"),
            (descendant_bytes + F.length(data)).cast("bigint").alias("stored"),
        ),
    )


def _chunk_starts(length: Column, chunk_size: int) -> Column:
    """Return the 1-based start positions of the chunks covering ``length`` items; at least one."""
    return F.sequence(F.lit(1), F.greatest(length, F.lit(1)), F.lit(chunk_size))


def build_leaf_nodes(content: Column, block_bytes: int = BLOCK_BYTES) -> Column:
    """Split binary ``content`` into blocks and build a leaf node for each."""

    def build_leaf(block: Column) -> Column:
        size = F.length(block)
        data = F.when(size > 0, _encode_field("12", block)).otherwise(_hex_literal(""))
        unixfs_data = F.concat(
            _hex_literal("0802"), data, _hex_literal("18"), _encode_varint(size)
        )
        return _build_node(_encode_field("0a", unixfs_data), size, F.lit(0))

    def split_blocks(data: Column) -> Column:
        starts = _chunk_starts(F.length(data), block_bytes)
        return F.transform(
            starts, lambda start: F.substr(data, start, F.lit(block_bytes))
        )

    return F.transform(let(content, split_blocks), build_leaf)


def build_parent_nodes(nodes: Column, links_per_node: int = LINKS_PER_NODE) -> Column:
    """Build the tree level above ``nodes``, or return ``nodes`` unchanged if it is the root."""

    def encode_link(child: Column) -> Column:
        hash_field = _encode_field("0a", F.unhex(child["hash"]))
        return _encode_field(
            "12",
            F.concat(
                hash_field, _hex_literal("120018"), _encode_varint(child["stored"])
            ),
        )

    def build_parent(children: Column) -> Column:
        zero = F.lit(0).cast("bigint")
        content_bytes = F.aggregate(
            children, zero, lambda acc, child: acc + child["content"]
        )
        stored_bytes = F.aggregate(
            children, zero, lambda acc, child: acc + child["stored"]
        )
        links = F.aggregate(
            children,
            _hex_literal(""),
            lambda acc, child: F.concat(acc, encode_link(child)),
        )
        unixfs_data = F.aggregate(
            children,
            F.concat(_hex_literal("080218"), _encode_varint(content_bytes)),
            lambda acc, child: F.concat(
                acc, _hex_literal("20"), _encode_varint(child["content"])
            ),
        )
        return _build_node(
            F.concat(links, _encode_field("0a", unixfs_data)),
            content_bytes,
            stored_bytes,
        )

    starts = _chunk_starts(F.size(nodes), links_per_node)
    child_groups = F.transform(
        starts, lambda start: F.slice(nodes, start, links_per_node)
    )
    return F.when(F.size(nodes) > 1, F.transform(child_groups, build_parent)).otherwise(
        nodes
    )


def max_tree_height(
    block_bytes: int = BLOCK_BYTES, links_per_node: int = LINKS_PER_NODE
) -> int:
    """Return the number of parent levels needed for the largest string Spark supports."""
    return math.ceil(math.log(_MAX_TEXT_BYTES / block_bytes, links_per_node))


def multihash_to_cid(multihash: Column) -> Column:
    """Encode a hex SHA-256 multihash as a base58 CID.

    Uses long multiplication on limbs of five base58 digits, least significant limb first.
    """
    limb_base = 58**5

    def multiply_add(limbs: Column, start: Column) -> Column:
        """Multiply by 16^8 and add the next eight hex digits."""

        def propagate_carry(state: Column, limb: Column) -> Column:
            value = limb * 16**8 + state["carry"]
            carry = F.call_function("div", value, F.lit(limb_base))
            return _carry_state(F.array_append(state["done"], value % limb_base), carry)

        addend = F.conv(F.substr(padded, start, F.lit(8)), 16, 10).cast("bigint")
        initial_state = _carry_state(F.array().cast("array<bigint>"), addend)
        return F.aggregate(limbs, initial_state, propagate_carry)["done"]

    def encode_limb(limb: Column) -> Column:
        digits = (F.floor(limb / 58**power) % 58 for power in reversed(range(5)))
        return F.concat(
            *(F.substr(F.lit(BASE58), digit + 1, F.lit(1)) for digit in digits)
        )

    padded = F.lpad(multihash, 72, "0")
    zero = F.array_repeat(F.lit(0).cast("bigint"), 10)
    limbs = F.aggregate(_chunk_starts(F.length(padded), 8), zero, multiply_add)
    return F.right(
        F.array_join(F.transform(F.reverse(limbs), encode_limb), ""), F.lit(CID_LENGTH)
    )


def _carry_state(result_limbs: Column, carry: Column) -> Column:
    return F.struct(result_limbs.alias("done"), carry.alias("carry"))
