"""Detect benchmark contamination in a corpus with spaced seeds, using only built-in functions.

A *seed* is the hash of the words at a mask's 1 positions; its 0 positions are wildcards (Ma, Tromp
and Li, "PatternHunter", 2002). The masks are chosen so that wherever the allowed substitutions
occur in a window, at least one mask placement avoids them, so no overlap is missed. Documents are
joined to benchmark items on their seeds. Each hit defines a candidate alignment, which is then
verified word by word.

The benchmark's seed index is broadcast if its measured size is small; otherwise the joins shuffle.
"""

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugeline.functions.binding import let
from gaugeline.llm.corpus import hint_shuffle_hash, prepare_texts
from gaugeline.llm.scratch import materialize_for_application, scratch_space
from gaugeline.operators.sieve import bloom_prefilter
from gaugeline.workspace import broadcast_if_small, materialize

WORD_PATTERN = r"[\p{L}\p{M}\p{N}]+"


@dataclass(frozen=True)
class SpacedSeeds:
    """Overlap criteria and the seed masks guaranteed to detect every overlap.

    Attributes:
        window: Number of consecutive words a document and an item must share. A shorter item must
            match exactly and in full. Items shorter than the longest mask are ignored.
        substitutions: Maximum number of words in the window that may differ.
        masks: Strings of ones and zeros. Masks that could miss an overlap are rejected.
    """

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("11001111", "11101011")

    def __post_init__(self):
        if not all(mask.startswith("1") and mask.endswith("1") for mask in self.masks):
            raise ValueError("a mask must start and end with 1")
        placements = [
            {shift + offset for offset in offsets}
            for offsets in self.offsets
            for shift in range(self.window - offsets[-1])
        ]
        for mismatches in combinations(range(self.window), self.substitutions):
            if not any(placement.isdisjoint(mismatches) for placement in placements):
                raise ValueError(
                    f"the masks miss a window with substitutions at {mismatches}"
                )

    @property
    def offsets(self) -> list[list[int]]:
        """The positions of the 1 bits in each mask."""
        return [
            [pos for pos, bit in enumerate(mask) if bit == "1"] for mask in self.masks
        ]


def find_benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Find every alignment at which a document overlaps a benchmark item.

    Matching ignores case, punctuation and whitespace. Texts of any length are searched in full, and
    null texts never match. Items with identical words are deduplicated to the smallest ``item_id``,
    which may be null. If overlaps tie on length, the last is reported. Documents with a null id are
    dropped, duplicate rows count once, extra columns are ignored, and empty input returns no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns.
        benchmark: Benchmark items with ``item_id`` and ``text`` columns.
        seeds: Overlap criteria and seed masks.

    Returns:
        ``doc_id``, ``item_id`` and each alignment's longest span within the substitution limit:
        its 0-based start positions ``doc_word`` and ``item_word``, and its length ``n_words``.
    """
    seeds = seeds or SpacedSeeds()
    texts = prepare_texts(docs)
    words = F.regexp_extract_all(F.lower("text"), F.lit(WORD_PATTERN), 0)
    with scratch_space(docs.sparkSession):
        items = materialize(
            benchmark.groupBy(words.alias("item_words"))
            .agg(F.min("item_id").alias("item_id"))
            .selectExpr(
                "*",
                "md5(array_join(item_words, ' ')) AS item",
                "size(item_words) AS size",
            )
            .filter(F.col("size") >= max(map(len, seeds.masks)))
        )
        last_offset = F.lit([offsets[-1] for offsets in seeds.offsets])[F.col("mask")]
        seed_index = (
            _explode_seeds(items, F.col("item_words"), seeds, "item", "size")
            .filter(F.col("place") + last_offset < F.col("size"))
            .select("seed", "item", "size", F.col("place").alias("item_place"))
        )
        alignment = F.struct(
            "item", "size", (F.col("place") - F.col("item_place")).alias("shift")
        )
        hits = materialize(
            _explode_seeds(texts, words, seeds, "doc_id")
            .join(broadcast_if_small(seed_index), "seed")
            .groupBy("doc_id")
            .agg(F.collect_set(alignment).alias("hits"))
        )
        candidates = bloom_prefilter(texts, hits, "doc_id").join(
            hint_shuffle_hash(hits), "doc_id"
        )
        alignments = candidates.select(
            "doc_id", F.inline(let(words, _extract_aligned_words))
        )
        return materialize_for_application(
            _verify_alignments(
                alignments.join(broadcast_if_small(items), ["item", "size"]), seeds
            )
        )


def summarize_contamination(
    docs: DataFrame, benchmark: DataFrame, seeds: SpacedSeeds | None = None
) -> DataFrame:
    """Aggregate :func:`find_benchmark_overlaps` per document, including uncontaminated documents.

    The columns are ``doc_id``; ``contaminated``; ``n_overlaps``; ``longest_overlap``, in words; and
    ``items``, the sorted, comma-separated item ids. Edge cases are handled as in that function.
    """
    overlaps = find_benchmark_overlaps(docs, benchmark, seeds)
    summary = overlaps.groupBy("doc_id").agg(
        F.count("*").alias("n_overlaps"),
        F.max("n_words").alias("longest"),
        F.sort_array(F.collect_set("item_id")).cast("array<string>").alias("items"),
    )
    return (
        prepare_texts(docs)
        .join(summary, "doc_id", "left")
        .selectExpr(
            "doc_id",
            "n_overlaps IS NOT NULL AS contaminated",
            "nvl(n_overlaps, 0) AS n_overlaps",
            "nvl(longest, 0L) AS longest_overlap",
            "concat_ws(',', items) AS items",
        )
    )


def _explode_seeds(
    df: DataFrame, words: Column, seeds: SpacedSeeds, *keep_columns: str
) -> DataFrame:
    """Emit one ``seed`` row per ``mask`` and ``place``. Masks past the end hash fewer words."""

    def compute_seeds(hashes: Column, mask_index: int) -> Column:
        offsets = seeds.offsets[mask_index][1:]
        return F.transform(
            hashes,
            lambda first_hash, pos: F.xxhash64(
                F.lit(mask_index),
                first_hash,
                *(F.get(hashes, pos + offset) for offset in offsets),
            ),
        )

    seeds_by_mask = let(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.array(
            *(compute_seeds(hashes, i) for i in range(len(seeds.masks)))
        ),
    )
    exploded = df.select(
        *keep_columns, F.posexplode(seeds_by_mask).alias("mask", "seeds")
    )
    return exploded.select(
        *keep_columns, "mask", F.posexplode("seeds").alias("place", "seed")
    )


def _extract_aligned_words(words: Column) -> Column:
    """Add to each of a document's ``hits`` the slice of its words aligned with the item."""

    def add_doc_words(hit: Column) -> Column:
        doc_offset = F.greatest(hit.shift, F.lit(0))
        item_offset = F.greatest(-hit.shift, F.lit(0))
        return hit.withField(
            "doc_words", F.slice(words, doc_offset + 1, hit["size"] - item_offset)
        )

    return F.transform("hits", add_doc_words)


def _verify_alignments(alignments: DataFrame, seeds: SpacedSeeds) -> DataFrame:
    """Find each alignment's longest span within the substitution limit; keep it if long enough."""
    item_offset = F.greatest(-F.col("shift"), F.lit(0))
    max_mismatches = F.when(
        F.col("size") >= seeds.window, seeds.substitutions
    ).otherwise(0)
    mismatches = F.transform(
        "doc_words",
        lambda word, pos: F.when(word != F.get("item_words", pos + item_offset), pos),
    )
    boundaries = F.concat(
        F.lit([-1]), F.array_compact(mismatches), F.array(F.size("doc_words"))
    )

    def find_longest_span(boundaries: Column) -> Column:
        def build_span(boundary: Column, index: Column) -> Column:
            stop = F.coalesce(
                F.get(boundaries, index + max_mismatches + 1),
                F.element_at(boundaries, -1),
            )
            return F.struct(
                (stop - boundary - 1).alias("n_words"), (boundary + 1).alias("start")
            )

        return F.array_max(F.transform(boundaries, build_span))

    return (
        alignments.select("*", F.inline(F.array(let(boundaries, find_longest_span))))
        .filter(F.col("n_words") >= F.least("size", F.lit(seeds.window)))
        .select(
            "doc_id",
            "item_id",
            (F.col("start") + F.greatest("shift", F.lit(0)))
            .cast("bigint")
            .alias("doc_word"),
            (F.col("start") + item_offset).cast("bigint").alias("item_word"),
            F.col("n_words").cast("bigint"),
        )
    )
