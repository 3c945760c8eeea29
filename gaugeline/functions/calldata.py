"""Expressions for decoding postings from transaction calldata."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugeline.topics import TOPICS

# The four-byte selector of the contract method that takes postings as one `bytes` argument.
POSTING_SELECTOR = "0x53b73447"

WORD_BYTES = 32


def decode_hex(text: Column, skip: int) -> Column:
    """Decode hex ``text`` after ``skip`` characters; null for invalid or odd-length hex."""
    digits = F.substr(text, F.lit(skip + 1))
    return F.when(F.octet_length(digits) % 2 == 0, F.unhex(digits))


def read_word(data: Column, offset: Column) -> Column:
    """Read the 32-byte big-endian integer at a byte offset; null if truncated or at least 2^32."""
    word = F.hex(read_bytes(data, offset, F.lit(WORD_BYTES)))
    return F.when(
        word.startswith("0" * 56),
        F.conv(F.right(word, F.lit(8)), 16, 10).cast("bigint"),
    )


def read_bytes(data: Column, offset: Column, size: Column) -> Column:
    """Read ``size`` bytes starting at a byte offset; null if the range ends out of bounds."""
    byte_slice = F.substr(data, (offset + 1).try_cast("int"), size.try_cast("int"))
    return F.when(offset + size <= F.length(data), byte_slice)


def decode_payload(payload: Column) -> Column:
    """Decode a ``0x``-prefixed hex payload to a string; null for invalid hex or UTF-8."""
    return F.try_validate_utf8(decode_hex(payload, skip=2).cast("string"))


def topic_label(wire_name: Column) -> Column:
    """Map a topic's wire name to its short label; null for an unknown topic."""
    labels = [
        F.lit(text) for topic in TOPICS for text in (topic.wire_name, topic.label)
    ]
    return F.try_element_at(F.create_map(*labels), wire_name)
