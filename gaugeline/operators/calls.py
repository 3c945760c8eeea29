"""Decode contract calls from ingested chain transactions and build document requests."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.calldata import (
    POSTING_SELECTOR,
    WORD_BYTES,
    read_bytes,
    decode_hex,
    read_word,
)
from gaugeline.operators.postings import DOCUMENT_KEY, unpack_payloads

CALL_KEY = ["block_number", "log_index"]

# Columns that a document inherits from its owning call.
OWNER_COLUMNS = (
    "source_log_index",
    "feed",
    "tx_from",
    "block_hash",
    "block_timestamp",
    "tx_hash",
)

_SELECTOR_LENGTH = len(POSTING_SELECTOR)


def extract_contract_calls(transactions: DataFrame, feeds: DataFrame) -> DataFrame:
    """Return top-level calls to declared feeds from their start blocks onward, with selectors.

    Transactions are not deduplicated, so that this also works on a streaming DataFrame.
    """
    top_level = transactions.filter("call_depth = 0").selectExpr(
        *CALL_KEY,
        "block_hash",
        "block_timestamp",
        "tx_hash",
        "lower(address) AS feed",
        f"if(length(input) >= {_SELECTOR_LENGTH}, lower(left(input, {_SELECTOR_LENGTH})), NULL)"
        " AS selector",
        "lower(input) AS input",
        "lower(tx_from) AS tx_from",
    )
    return top_level.join(
        feeds, F.expr("feed = address AND block_number >= start_block"), "semi"
    )


def decode_calls(raw_calls: DataFrame) -> DataFrame:
    """Decode calls with a well-formed ``payload``, regardless of sender or content.

    The first argument word is the offset of the payload's length, which precedes its bytes.
    """
    arguments = F.col("arguments")
    pointer = F.col("pointer")
    content = read_bytes(arguments, pointer + WORD_BYTES, F.col("size"))
    return (
        raw_calls.filter(F.col("selector") == POSTING_SELECTOR)
        .withColumn("arguments", decode_hex(F.col("input"), skip=_SELECTOR_LENGTH))
        .withColumn("pointer", read_word(arguments, F.lit(0)))
        .withColumn("size", read_word(arguments, pointer))
        # The explode blocks predicate pushdown, which would decode each call a second time.
        .withColumn("content", F.explode(F.array(content)))
        .filter("content IS NOT NULL")
        .withColumn("payload", F.concat(F.lit("0x"), F.lower(F.hex("content"))))
        .drop("selector", "input", "arguments", "pointer", "size", "content")
    )


def namings(calls: DataFrame) -> DataFrame:
    """Return one row per document reference in a decoded call, with the call as candidate owner."""
    references = unpack_payloads(calls, "payload").filter("cid_is_string")
    return references.withColumnRenamed("log_index", "source_log_index").select(
        *DOCUMENT_KEY, *OWNER_COLUMNS
    )


def build_document_requests(references: DataFrame) -> DataFrame:
    """Deduplicate references into one request per topic, block and cid.

    The first call to reference the document owns the request, regardless of sender.
    """
    return (
        references.groupBy(*DOCUMENT_KEY)
        .agg(
            F.min(F.struct(*OWNER_COLUMNS)).alias("owner"),
            F.count_distinct("source_log_index").alias("naming_calls"),
        )
        .select(*DOCUMENT_KEY, "owner.*", "naming_calls")
    )
