"""Near-duplicate detection using fast similarity sketches, LSH banding and exact verification.

Documents whose sketches match in a band share a *bucket*. A skewed bucket may hold a third of the
corpus, so the algorithm preserves connectivity without enumerating all of its pairs:

1. Documents with identical shingle sets are deduplicated to one representative.
2. A bucket's *leader* is the member with the most bucket collisions overall, usually the original
   document. The members of all buckets with the same leader form a *candidate group*, and each is
   compared with the leader. This resolves nearly all groups in linear time.
3. Members not connected to the leader may still be linked to other members. A count filter prunes
   those with too many unshared shingles, such as documents that only share a passage. The rest are
   compared in bounded-size *tiles* (pairs of blocks), and each tile emits only the links that merge
   separate components.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gaugeline.llm.batches import Columns, to_list_array, map_batches, start_offsets
from gaugeline.llm.corpus import hint_shuffle_hash, prepare_texts
from gaugeline.llm.scratch import materialize_for_application, scratch_space
from gaugeline.llm.sketching import hash_bands, compute_sketches, build_shingle_sets
from gaugeline.models.components import connected_components
from gaugeline.operators.relational import left_join_aggregate
from gaugeline.operators.sieve import bloom_prefilter
from gaugeline.workspace import materialize

# Fixed per-document overhead, in shingles, which limits the number of tiny documents in a tile.
_SHINGLES_PER_ROW = 64


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and search parameters for near-duplicate detection.

    Attributes:
        percent: Minimum Jaccard similarity of two documents' shingle sets required to link them.
        shingle_words: Number of words per shingle.
        bands: Number of LSH bands per sketch. With the defaults, the false negative rate is 3e-6
            for a pair at 80% similarity and below 1e-8 for a pair at 85%.
        band_rows: Number of sketch values per band.
        tile_shingles: Approximate number of shingles per side of a tile. Does not affect results.
    """

    percent: int = 80
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 5
    tile_shingles: int = 50_000

    def links(self, intersection_size, left_size, right_size):
        """Return whether sets with these sizes and this intersection meet the Jaccard threshold."""
        return 100 * intersection_size >= self.percent * (
            left_size + right_size - intersection_size
        )


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig | None = None
) -> DataFrame:
    """Group documents into connected components of near duplicates.

    Texts are split on ASCII whitespace, with A-Z lowercased, and are never truncated. A null or
    blank text has no shingles and matches nothing. The smallest id in each component is kept, so
    there are no ties. Rows with a null id are dropped, duplicate rows count once, extra columns are
    ignored, and empty input returns no rows.

    Returns:
        One row per document with ``doc_id``; ``n_shingles``; ``component_id``, the smallest id in
        its component; and ``kept``, whether ``doc_id`` equals ``component_id``.
    """
    similarity = similarity or SimilarityConfig()
    texts = prepare_texts(docs)
    with scratch_space(docs.sparkSession):
        sketches = materialize(
            map_batches(
                texts,
                partial(_sketch_batch, similarity=similarity),
                "doc_id bigint, n_shingles bigint, digest binary, buckets array<bigint>",
            )
        )
        representatives = sketches.groupBy("digest").agg(F.min("doc_id").alias("node"))
        members = materialize(
            left_join_aggregate(sketches, representatives, ["digest"]).drop("digest")
        )
        candidates = _build_candidate_groups(members.filter("doc_id = node"))
        shingle_sets = materialize(
            map_batches(
                bloom_prefilter(texts, candidates, "doc_id").join(
                    hint_shuffle_hash(candidates), "doc_id", "left_semi"
                ),
                partial(_shingle_batch, width=similarity.shingle_words),
                "doc_id bigint, shingles array<bigint>",
            )
        )
        candidates = materialize(
            _compare_with_leaders(candidates, shingle_sets, similarity)
        )
        links = candidates.filter("linked AND doc_id != leader").select(
            "doc_id", "leader"
        )
        links = _find_member_links(candidates, shingle_sets, similarity).union(links)
        nodes = materialize(connected_components(materialize(links)))
        min_ids = nodes.groupBy("component").agg(F.min("node").alias("smallest"))
        labelled = members.join(
            left_join_aggregate(nodes, min_ids, ["component"]), "node", "left"
        )
        return materialize_for_application(
            labelled.selectExpr(
                "doc_id",
                "n_shingles",
                "coalesce(smallest, node, doc_id) AS component_id",
                "doc_id = component_id AS kept",
            )
        )


def _sketch_batch(batch: pa.RecordBatch, similarity: SimilarityConfig) -> Columns:
    shingle_sets = build_shingle_sets(batch["text"], similarity.shingle_words)
    sketches = compute_sketches(shingle_sets, similarity.bands * similarity.band_rows)
    buckets = hash_bands(sketches, similarity.bands).reshape(-1)
    return [
        batch["doc_id"],
        [len(shingles) for shingles in shingle_sets],
        [
            xxh3_128_digest(shingles) if len(shingles) else None
            for shingles in shingle_sets
        ],
        to_list_array(buckets, np.full(len(shingle_sets), similarity.bands)),
    ]


def _shingle_batch(batch: pa.RecordBatch, width: int) -> Columns:
    shingle_sets = build_shingle_sets(batch["text"], width)
    lengths = np.array([len(shingles) for shingles in shingle_sets])
    return [
        batch["doc_id"],
        to_list_array(np.concatenate(shingle_sets).view(np.int64), lengths),
    ]


def _build_candidate_groups(sketches: DataFrame) -> DataFrame:
    """Return one row per ``leader`` and ``doc_id`` in its candidate group, including the leader.

    ``rank`` orders the leaders, and ``crowded`` flags rows from a bucket of three or more documents.
    """
    doc_buckets = sketches.select("doc_id", F.explode("buckets").alias("bucket"))
    bucket_sizes = materialize(
        doc_buckets.groupBy("bucket").count().filter("count > 1")
    )
    total_bucket_size = F.sum("count").over(Window.partitionBy("doc_id"))
    collisions = materialize(
        doc_buckets.join(bucket_sizes, "bucket").withColumn(
            "company", total_bucket_size
        )
    )
    leaders = collisions.groupBy("bucket").agg(
        F.max(F.struct("company", "doc_id")).alias("rank")
    )
    return materialize(
        left_join_aggregate(collisions, leaders, ["bucket"])
        .groupBy("doc_id", "rank")
        .agg((F.max("count") > 2).alias("crowded"))
        .withColumn("leader", F.col("rank.doc_id"))
    )


def _compare_with_leaders(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Add ``linked``: whether a member's exact similarity to its leader meets the threshold."""
    sizes = [
        F.size(shingles).cast("bigint")
        for shingles in (
            F.array_intersect("shingles", "leading"),
            "shingles",
            "leading",
        )
    ]
    non_leaders = (
        candidates.filter("doc_id != leader")
        .join(shingle_sets, "doc_id")
        .join(shingle_sets.toDF("leader", "leading"), "leader")
        .select(*candidates.columns, similarity.links(*sizes).alias("linked"))
    )
    return non_leaders.unionByName(
        candidates.filter("doc_id = leader").withColumn("linked", F.lit(True))
    )


def _find_member_links(
    candidates: DataFrame, shingle_sets: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Find links ``(one, other)`` within candidate groups that the leader links may not imply."""
    # Documents with the same label are known to be connected.
    best_leader = F.max(F.when(F.col("linked"), F.col("rank")))["doc_id"]
    labels = materialize(
        candidates.groupBy("doc_id").agg(
            F.coalesce(best_leader, "doc_id").alias("label")
        )
    )
    members = materialize(
        candidates.filter("crowded AND doc_id != leader")
        .join(labels, "doc_id")
        .join(labels.toDF("leader", "leaders_label"), "leader")
        .selectExpr(
            "leader", "doc_id", "label", "linked OR label = leaders_label AS inside"
        )
    )
    is_unresolved = F.expr("NOT bool_and(inside) AND min(label) < max(label)").alias(
        "unsettled"
    )
    unresolved_docs = left_join_aggregate(
        members, members.groupBy("leader").agg(is_unresolved), ["leader"]
    )
    unresolved_docs = (
        unresolved_docs.filter("unsettled").select("doc_id", "label").distinct()
    )
    eligible_docs = _filter_link_candidates(
        materialize(shingle_sets.join(unresolved_docs, "doc_id")), similarity
    )
    members = materialize(members.join(eligible_docs, "doc_id"))

    def count_blocks(condition: str):
        weight = F.when(F.expr(condition), F.col("size") + _SHINGLES_PER_ROW).otherwise(
            0
        )
        return F.ceil(F.sum(weight) / similarity.tile_shingles)

    block_counts = members.groupBy("leader").agg(
        is_unresolved,
        count_blocks("NOT inside").alias("outer_blocks"),
        count_blocks("inside").alias("inner_blocks"),
    )
    # Pair each outer block with every block. Pairs of inner blocks are skipped because their
    # members are already connected through the leader.
    tiles = (
        left_join_aggregate(members, block_counts, ["leader"])
        .filter("unsettled")
        .join(shingle_sets, "doc_id")
        .selectExpr(
            "*",
            "if(inside, outer_blocks + pmod(hash(doc_id), inner_blocks),"
            " pmod(hash(doc_id), outer_blocks)) AS block",
            "explode(sequence(0, outer_blocks + if(inside, 0, inner_blocks) - 1)) AS partner",
        )
        .selectExpr(
            "leader",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
            "block <= partner AS probes",
            "doc_id",
            "if(inside, leader, label) AS label",
            "shingles",
        )
    )

    def find_tile_links(tile: pa.Table) -> pa.Table:
        columns = [tile[name].to_numpy() for name in ("shingles", "label", "probes")]
        pairs = _find_spanning_links(
            *columns, tile["low"][0] == tile["high"][0], similarity
        )
        endpoints = tile["doc_id"].to_numpy()[np.array(pairs, np.int64).reshape(-1, 2)]
        return pa.table({"one": endpoints[:, 0], "other": endpoints[:, 1]})

    return tiles.groupBy("leader", "low", "high").applyInArrow(
        find_tile_links, "one long, other long"
    )


def _filter_link_candidates(
    candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return ``doc_id`` and ``size`` for sets that overlap other labels enough to possibly link."""
    shingles = candidates.selectExpr(
        "doc_id",
        "label",
        "bigint(size(shingles)) AS size",
        "explode(shingles) AS shingle",
    )
    cross_label_flags = shingles.groupBy("shingle").agg(
        (F.min("label") < F.max("label")).alias("spread")
    )
    shared_shingles = shingles.join(
        materialize(cross_label_flags.filter("spread")), "shingle", "left_semi"
    )
    can_meet_threshold = similarity.links(F.col("count"), F.col("count"), F.col("size"))
    return (
        shared_shingles.groupBy("doc_id", "size")
        .count()
        .filter(can_meet_threshold)
        .drop("count")
    )


def _find_spanning_links(
    shingle_sets: Sequence[np.ndarray],
    labels: np.ndarray,
    is_probe: np.ndarray,
    same_block: bool,
    similarity: SimilarityConfig,
) -> list[tuple[int, int]]:
    """Return a spanning forest of links among probe rows (``same_block``) or to the other rows."""
    sizes = np.array([len(shingles) for shingles in shingle_sets])
    labels = labels.copy()
    unique_shingles, codes = np.unique(
        np.concatenate(shingle_sets), return_inverse=True
    )
    starts, links = start_offsets(sizes), []
    for row in np.flatnonzero(is_probe):
        is_candidate = (labels != labels[row]) & (
            np.arange(len(shingle_sets)) > row if same_block else ~is_probe
        )
        if not is_candidate.any():
            continue
        in_probe_set = np.zeros(len(unique_shingles), np.int32)
        in_probe_set[codes[starts[row] : starts[row] + sizes[row]]] = 1
        intersection_sizes = np.add.reduceat(in_probe_set[codes], starts)
        for other in np.flatnonzero(
            is_candidate & similarity.links(intersection_sizes, sizes[row], sizes)
        ):
            if labels[other] != labels[row]:
                labels[labels == labels[other]] = labels[row]
                links.append((row, other))
    return links
