"""Group indexers that fail in the same buckets, which suggests shared infrastructure.

Two indexers are linked if they share at least three bad buckets and their bad-bucket sets have a
Jaccard similarity of at least 0.2. Links are computed exactly, without a network-wide outage
causing an all-pairs join:

* A bucket is *hot* (the ``crowded`` column) if many indexers failed in it. Indexers with the same
  hot buckets and bad-bucket count form an *equivalence class* (the ``kind`` column). A link based
  on hot buckets alone applies to all members of both classes, so these links are found and counted
  per class instead of being enumerated.
* Every other link requires a shared *rare* (non-hot) bucket, which yields few candidate pairs.

The bucket arrays hold at most 288 entries per day of history.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.models.components import connected_components
from gaugeline.operators.relational import (
    left_join_aggregate,
    salted_join,
    union_all,
    with_group_totals,
)
from gaugeline.workspace import materialize

MIN_SHARED_BUCKETS = 3
MAX_UNION_TO_SHARED_RATIO = 5

# Buckets with more failures than this are hot. It only shifts work between two exact methods.
HOT_BUCKET_THRESHOLD = 256


def _is_link(shared_count: Column, other_size_column: str = "other_size") -> Column:
    union_size = F.col("size") + F.col(other_size_column) - shared_count
    return (shared_count >= MIN_SHARED_BUCKETS) & (
        MAX_UNION_TO_SHARED_RATIO * shared_count >= union_size
    )


def _build_failure_profiles(bad_buckets: DataFrame, hot_threshold: int) -> DataFrame:
    """Return one row per indexer with a numeric ``node`` ID and its rare and hot bad buckets."""
    failures = bad_buckets.select("indexer", "bucket_start")
    is_hot = F.col("crowd") > hot_threshold
    hot_buckets = F.collect_list(F.when(is_hot, F.struct("crowd", "bucket_start")))
    return (
        with_group_totals(failures, ["bucket_start"], crowd=F.count("*"))
        .groupBy("indexer")
        .agg(
            F.count("*").alias("size"),
            F.collect_list(F.when(~is_hot, F.col("bucket_start"))).alias("rare"),
            F.sort_array(hot_buckets).alias("crowded"),
        )
        # Sort so that node IDs are deterministic across task retries.
        .sortWithinPartitions("indexer")
        .withColumn("node", F.monotonically_increasing_id())
        .withColumn("kind", F.sha2(F.to_json(F.struct("size", "crowded")), 256))
    )


def _with_hot_bucket_overlap(pairs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add ``overlap``, the number of hot buckets shared by ``one`` and ``other``."""
    hot_buckets = nodes.select("node", "crowded.bucket_start")
    return (
        pairs.join(hot_buckets.toDF("one", "starts"), "one")
        .join(hot_buckets.toDF("other", "other_starts"), "other")
        .withColumn("overlap", F.size(F.array_intersect("starts", "other_starts")))
    )


def _join_on_shared_buckets(
    smaller_sets: DataFrame, larger_sets: DataFrame
) -> DataFrame:
    """Return one row per node pair and shared bucket, pruning pairs too different in size to link.

    Linked sets differ in size by at most a factor of five, so the larger is in the same
    power-of-five size band as the smaller, or in the next one.
    """
    num_partitions = int(
        smaller_sets.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    band = f"length(conv(size, 10, {MAX_UNION_TO_SHARED_RATIO}))"
    right = larger_sets.selectExpr(
        "node AS other",
        "size AS other_size",
        "unseen AS other_unseen",
        f"struct(bucket_start, {band} AS band) AS place",
        "lanes",
    )
    left = smaller_sets.selectExpr(
        "*", f"explode(array({band}, {band} + 1)) AS band"
    ).selectExpr(
        "node AS one", "size", "unseen", "struct(bucket_start, band) AS place", "lanes"
    )
    return (
        salted_join(left, right, "place", salt="one", partitions=num_partitions)
        .filter("size < other_size OR (size = other_size AND one < other)")
        .filter(F.col("other_size") <= MAX_UNION_TO_SHARED_RATIO * F.col("size"))
    )


def _count_shared_buckets(
    bucket_matches: DataFrame, max_extra_overlap: Column
) -> DataFrame:
    """Count each pair's matched buckets as ``met``.

    Drops pairs that could not be linked even with ``max_extra_overlap`` more shared buckets.
    """
    return (
        bucket_matches.groupBy(
            "one", "other", "size", "other_size", max_extra_overlap.alias("unseen")
        )
        .agg(F.count("*").alias("met"))
        .filter(_is_link(F.col("met") + F.col("unseen")))
    )


def _find_hot_bucket_links(classes: DataFrame, hot_threshold: int) -> DataFrame:
    """Find pairs of equivalence classes that are linked by their hot buckets alone.

    Uses prefix filtering: each class excludes its most frequent buckets from the join. All classes
    sort buckets in the same order, so a pair's overlap is undercounted by at most the longer
    excluded suffix. That is less than a link requires, so every linked pair still matches, and
    pairs with too few matches are pruned before the full comparison.
    """
    size = F.col("size")
    divisor = MAX_UNION_TO_SHARED_RATIO + 1

    def explode_prefixes(min_overlap: Column) -> DataFrame:
        suffix_length = F.greatest(
            F.floor(size / divisor), F.lit(MIN_SHARED_BUCKETS - 1)
        ).cast("int")
        eligible_classes = classes.filter(
            F.size("crowded") >= F.greatest(min_overlap, suffix_length + 1)
        )
        prefix_buckets = F.inline(
            F.slice("crowded", 1, F.size("crowded") - suffix_length)
        )
        prefixes = eligible_classes.select(
            "node", "size", suffix_length.alias("unseen"), prefix_buckets
        )
        return prefixes.withColumn("lanes", F.ceil(F.col("crowd") / hot_threshold))

    bucket_matches = _join_on_shared_buckets(
        explode_prefixes(2 * size / divisor),
        explode_prefixes(size / MAX_UNION_TO_SHARED_RATIO),
    )
    candidates = _count_shared_buckets(
        bucket_matches, F.greatest("unseen", "other_unseen")
    )
    links = _with_hot_bucket_overlap(candidates, classes).filter(
        _is_link(F.col("overlap"))
    )
    return links.select("one", "other")


def _find_rare_bucket_links(profiles: DataFrame) -> DataFrame:
    """Find linked indexer pairs that would not be linked by their hot buckets alone."""
    failures = profiles.selectExpr(
        "node",
        "size",
        "size(crowded) AS unseen",
        "explode(rare) AS bucket_start",
        "1 AS lanes",
    )
    hot_overlap = F.col("overlap")
    candidates = _count_shared_buckets(
        _join_on_shared_buckets(failures, failures), F.least("unseen", "other_unseen")
    )
    return (
        _with_hot_bucket_overlap(candidates, profiles)
        .filter(_is_link(F.col("met") + hot_overlap) & ~_is_link(hot_overlap))
        .select("one", "other")
    )


def _symmetrize_links(links: DataFrame) -> DataFrame:
    return links.selectExpr("stack(2, one, other, other, one) AS (node, other)")


def find_failure_groups(
    bad_buckets: DataFrame, hot_threshold: int = HOT_BUCKET_THRESHOLD
) -> DataFrame:
    """Return each failing indexer's direct link count and group (connected component)."""
    profiles = materialize(_build_failure_profiles(bad_buckets, hot_threshold))
    # Each equivalence class is represented by its smallest node ID.
    classes = materialize(
        profiles.groupBy("kind", "size", "crowded").agg(
            F.min("node").alias("node"), F.count("*").alias("members")
        )
    )
    class_links = materialize(_find_hot_bucket_links(classes, hot_threshold))
    rare_links = materialize(_find_rare_bucket_links(profiles))

    inter_class_degrees = (
        _symmetrize_links(class_links)
        .join(classes.selectExpr("node AS other", "members"), "other")
        .groupBy("node")
        .agg(F.sum("members").alias("abroad"))
    )
    intra_class_degree = F.when(
        _is_link(F.size("crowded"), "size"), F.col("members") - 1
    ).otherwise(0)
    class_degrees = classes.join(inter_class_degrees, "node", "left").select(
        "kind",
        F.col("node").alias("first_member"),
        (intra_class_degree + F.coalesce("abroad", F.lit(0))).alias("by_kind"),
    )
    rare_degrees = (
        _symmetrize_links(rare_links).groupBy("node").agg(F.count("*").alias("own"))
    )
    indexers = materialize(
        left_join_aggregate(
            profiles.join(rare_degrees, "node", "left"), class_degrees, ["kind"]
        ).selectExpr(
            "indexer",
            "node",
            "if(by_kind > 0, first_member, node) AS anchor",
            "size AS bad_buckets",
            "by_kind + ifnull(own, 0) AS links",
        )
    )

    # Any class-level link connects all members of the class, so attach them to its representative.
    membership_edges = indexers.selectExpr("node AS one", "anchor AS other")
    components = connected_components(
        union_all([class_links, rare_links, membership_edges])
    )
    grouped = with_group_totals(
        indexers.join(components, "node"),
        ["component"],
        group_id=F.min("indexer"),
        group_size=F.count("*"),
    )
    return grouped.select("indexer", "group_id", "group_size", "bad_buckets", "links")
