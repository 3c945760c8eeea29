"""Verify document integrity without a manifest by checking that the content hashes to its CID."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.functions import content_ids
from gaugeline.functions.content_ids import BASE58, BLOCK_BYTES, CID_LENGTH
from gaugeline.operators.documents import parse_fetches
from gaugeline.operators.relational import union_all
from gaugeline.sources.document_files import DOCUMENT_NAME

_CID_V0_PATTERN = rf"^Qm[{BASE58}]{{{CID_LENGTH - 2}}}\z"

_PROOF_COLUMNS = (
    "cid",
    "content_cid",
    "status",
    "sha256",
    "content_bytes",
    "blocks",
    "first_fetched_at",
)


def verify_cids(fetches: DataFrame, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Return one row per CID and distinct fetched content, with the CID computed from that content.

    ``status`` is ``proven`` if the two CIDs match, ``unsupported`` if the declared CID is not a
    CIDv0, and ``mismatch`` otherwise. Content is hashed map-side, so only identifiers are shuffled.
    """
    nodes = F.col("nodes")
    merkle_tree = (
        parse_fetches(fetches)
        .withColumn(
            "nodes",
            content_ids.build_leaf_nodes(F.col("content").cast("binary"), block_bytes),
        )
        .withColumn("blocks", F.size(nodes).cast("bigint"))
    )
    parent_nodes = content_ids.build_parent_nodes(nodes)
    for _ in range(content_ids.max_tree_height(block_bytes)):
        merkle_tree = merkle_tree.withColumn("nodes", parent_nodes)
    status = (
        F.when(F.col("cid") == F.col("content_cid"), "proven")
        .when(F.col("cid").rlike(_CID_V0_PATTERN), "mismatch")
        .otherwise("unsupported")
    )
    return (
        merkle_tree.select("cid", "sha256", "fetched_at", "blocks", F.inline(nodes))
        .groupBy(
            "cid", "sha256", "hash", F.col("content").alias("content_bytes"), "blocks"
        )
        .agg(F.min("fetched_at").alias("first_fetched_at"))
        .withColumn("content_cid", content_ids.multihash_to_cid(F.col("hash")))
        .withColumn("status", status)
        .select(*_PROOF_COLUMNS)
    )


def get_cid_statuses(fetches: DataFrame) -> DataFrame:
    """Return one row per alphanumeric CID with its verification status.

    The status is ``unfetched``, ``mismatch`` or ``proven``. ``proven_at`` is the time at which
    matching content was first fetched.
    """
    document_files = fetches.filter(F.col("file_name").rlike(DOCUMENT_NAME))
    cids = document_files.select(
        F.regexp_extract("file_name", DOCUMENT_NAME, 2).alias("cid")
    )
    is_proven = F.col("status") == "proven"
    detail_columns = {
        "proven_at": "first_fetched_at",
        "content_bytes": "content_bytes",
        "chunks": "blocks",
    }
    status = F.when(F.bool_or(is_proven), "proven").when(
        ~F.bool_or(is_proven), "mismatch"
    )
    return (
        union_all([verify_cids(document_files), cids])
        .groupBy("cid")
        .agg(
            status.otherwise("unfetched").alias("status"),
            *(
                F.min(F.when(is_proven, F.col(source))).alias(name)
                for name, source in detail_columns.items()
            ),
        )
    )
