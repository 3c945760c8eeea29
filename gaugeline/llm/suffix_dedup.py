"""Remove long duplicate byte strings using suffix arrays built by prefix-free parsing.

A *window* is ``min_bytes`` consecutive bytes of a text. Identical windows are adjacent in suffix
order, but a single suffix array would be many times larger than the corpus, so it is sharded:

1. A window's *anchor* (minimizer) is the minimum rolling hash of its substrings of a given seed
   length. Identical windows share an anchor, as do long runs of consecutive windows.
2. A run whose anchor occurs nowhere else is unique. The remaining runs are extracted as
   *excerpts*. Two copies are enough to detect a duplicate, so identical excerpts are combined
   map-side.
3. Excerpts are partitioned into shards by anchor. Each shard is therefore highly repetitive text,
   whose suffixes are sorted and compared by :mod:`gaugeline.llm.prefix_free`.
4. A hot anchor that exceeds the shard size is salted across several shards. Each shard forwards one
   representative of every distinct window, and these are searched again with longer seeds. The
   final seed is as long as a window, so only identical windows share an anchor.

Anchors only determine partitioning. Equality is always checked on the actual bytes.
"""

from collections.abc import Iterator, Sequence
from functools import partial
from itertools import chain, groupby
from operator import itemgetter

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugeline.functions.binding import let
from gaugeline.llm.batches import (
    Columns,
    rows_to_columns,
    map_batches,
    map_partitions,
    values,
)
from gaugeline.llm.corpus import hint_shuffle_hash, prepare_texts
from gaugeline.llm.prefix_free import SuffixOrder, rolling_hashes
from gaugeline.llm.scratch import materialize_for_application, scratch_space
from gaugeline.workspace import materialize

SHARD_BYTES = 512 * 1024
_CHUNK_WINDOWS = 4096


def remove_repeated_bytes(
    docs: DataFrame, min_bytes: int = 400, shard_bytes: int = SHARD_BYTES
) -> DataFrame:
    """Remove every substring of at least ``min_bytes`` UTF-8 bytes that occurs more than once.

    All occurrences are removed, so no tie-breaking is needed. Occurrences may overlap or be in the
    same document, but never cross document boundaries. Null text is treated as empty, and text
    shorter than ``min_bytes`` is unchanged. Rows with a null ID are dropped and duplicate rows
    count once, so a row never matches its own copy. Other columns are ignored, and empty input
    returns no rows.

    Args:
        docs: Documents with ``doc_id`` and ``text`` columns. Text can be any length.
        min_bytes: Minimum length of a duplicate substring.
        shard_bytes: Approximate number of bytes sorted at once. Does not affect the result.

    Returns:
        One row per document with ``doc_id``; ``n_bytes``; ``spans``, the maximal removed byte
        ranges as ``start`` and exclusive ``stop``; and ``kept``, the remaining bytes. ``kept`` is
        binary because a span may end inside a multi-byte character.
    """
    if min_bytes < 1:
        raise ValueError("min_bytes must be positive")
    texts = prepare_texts(docs).selectExpr(
        "doc_id AS id", "CAST(text AS binary) AS data"
    )
    seed_lengths = sorted(
        {max(min_bytes // 3, 1), min_bytes - min_bytes // 12, min_bytes}
    )
    with scratch_space(docs.sparkSession):
        duplicate_ranges = _find_repeated_ranges(
            texts.selectExpr("*", "1L AS copies"), min_bytes, seed_lengths, shard_bytes
        )
        sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
            "found"
        )
        ranges_to_remove = materialize_for_application(
            duplicate_ranges.groupBy("id")
            .agg(sorted_ranges)
            .select("id", "found.start", "found.stop")
        )
    return map_batches(
        texts.join(hint_shuffle_hash(ranges_to_remove), "id", "left"),
        _remove_spans,
        "doc_id bigint, n_bytes bigint, spans array<struct<start: bigint, stop: bigint>>, "
        "kept binary",
    )


def _find_repeated_ranges(
    texts: DataFrame, width: int, seed_lengths: Sequence[int], shard_bytes: int
) -> DataFrame:
    """Return ``(id, start, stop)`` ranges covering duplicate windows in ``(id, data, copies)``."""
    excerpts = materialize(_extract_candidate_excerpts(texts, width, seed_lengths[0]))
    distinct_excerpts = materialize(
        excerpts.groupBy("anchor", F.col("excerpt").alias("id"), "data").agg(
            F.sum("copies").alias("copies")
        )
    )
    num_salts = (
        F.ceil(F.sum(F.length("data")) / shard_bytes)
        if len(seed_lengths) > 1
        else F.lit(1)
    )
    hot_anchors = materialize(
        distinct_excerpts.groupBy("anchor")
        .agg(num_salts.alias("lanes"))
        .filter("lanes > 1")
    )
    salted_excerpts = distinct_excerpts.join(hot_anchors, "anchor", "left").selectExpr(
        "xxhash64(anchor, pmod(hash(id), lanes)) AS lane",
        "lanes IS NOT NULL AS spread",
        "id",
        "data",
        "copies",
    )
    shard_results = materialize(
        map_partitions(
            salted_excerpts.repartition("lane").sortWithinPartitions("spread", "lane"),
            partial(_search_shards, width=width, shard_bytes=shard_bytes),
            "excerpt binary, start bigint, stop bigint, passed_on binary",
        )
    )
    duplicate_ranges = shard_results.filter("passed_on IS NULL").drop("passed_on")
    if not hot_anchors.isEmpty():
        representatives = shard_results.filter("passed_on IS NOT NULL").selectExpr(
            "struct(excerpt, start) AS id", "passed_on AS data", "1L AS copies"
        )
        cross_shard_ranges = _find_repeated_ranges(
            representatives, width, seed_lengths[1:], shard_bytes
        )
        shifted_ranges = cross_shard_ranges.selectExpr(
            "id.excerpt", "id.start + start", "id.start + stop"
        )
        duplicate_ranges = materialize(
            _merge_ranges(duplicate_ranges.union(shifted_ranges))
        )
    return excerpts.join(duplicate_ranges, "excerpt").selectExpr(
        "id", "offset + start AS start", "offset + stop AS stop"
    )


def _merge_ranges(ranges: DataFrame) -> DataFrame:
    """Merge each excerpt's overlapping ranges before the join fans them out to all its copies."""
    window_spec = Window.partitionBy("excerpt").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        ranges.withColumn("apart", F.col("start") > prev_max_stop)
        .withColumn("run", F.count_if("apart").over(window_spec))
        .groupBy("excerpt", "run")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"))
        .drop("run")
    )


def _extract_candidate_excerpts(texts: DataFrame, width: int, seed: int) -> DataFrame:
    """Extract the runs that may contain a duplicate window, with their ``data`` and its digest."""
    texts = texts.filter(F.length("data") >= width)
    anchor_runs = materialize(
        map_batches(
            texts,
            partial(_find_anchor_runs, width=width, seed=seed),
            f"id {dict(texts.dtypes)['id']}, anchor bigint, offset int, bytes int, uses bigint",
        )
    )
    anchor_counts = anchor_runs.groupBy("anchor").agg(F.sum("uses").alias("uses"))
    repeated_anchors = materialize(anchor_counts.filter("uses > 1").select("anchor"))
    candidate_runs = materialize(
        anchor_runs.join(repeated_anchors, "anchor", "left_semi")
        .groupBy("id")
        .agg(F.collect_list(F.struct("anchor", "offset", "bytes")).alias("wanted"))
    )
    excerpt_structs = let(
        F.col("data"),
        lambda data: F.transform(
            "wanted",
            lambda run: run.withField(
                "data", F.substring(data, run.offset + 1, run.bytes)
            ),
        ),
    )
    excerpts = (
        texts.join(candidate_runs, "id")
        .select("id", "copies", F.inline(excerpt_structs))
        .drop("bytes")
    )
    return excerpts.withColumn("excerpt", F.unhex(F.sha2("data", 256)))


def _find_anchor_runs(batch: pa.RecordBatch, width: int, seed: int) -> Columns:
    """Find each text's runs of windows sharing an anchor, with the anchor's occurrence count."""
    chunk_results, row_indices = [], []
    for row_idx, data in enumerate(values(batch["data"])):
        for offset in range(0, len(data) - width + 1, _CHUNK_WINDOWS):
            hashes = rolling_hashes(
                data[offset : offset + _CHUNK_WINDOWS + width - 1], seed
            )
            minima = _sliding_minima(hashes.view(np.int64), width - seed + 1)
            bounds = np.flatnonzero(
                np.concatenate(([True], minima[1:] != minima[:-1], [True]))
            )
            anchors = minima[bounds[:-1]]
            sorted_hashes = np.sort(hashes.view(np.int64))
            anchor_counts = sorted_hashes.searchsorted(
                anchors, "right"
            ) - sorted_hashes.searchsorted(anchors)
            chunk_results.append(
                (anchors, offset + bounds[:-1], bounds[1:] - bounds[:-1], anchor_counts)
            )
            row_indices += [row_idx] * len(anchors)
    anchors, offsets, window_counts, anchor_counts = map(
        np.concatenate, rows_to_columns(chunk_results)
    )
    copies = values(batch["copies"])[row_indices]
    return [
        batch["id"].take(row_indices),
        anchors,
        offsets,
        window_counts + width - 1,
        anchor_counts * copies,
    ]


def _sliding_minima(numbers: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        numbers = np.minimum(numbers[:-step], numbers[step:])
        current_size += step
    return numbers


def _search_shards(
    batches: Iterator[pa.RecordBatch], width: int, shard_bytes: int
) -> Iterator[Columns]:
    """Pack sorted excerpts into shards and search each, never splitting a salted key (``lane``)."""
    rows = chain.from_iterable(
        zip(*(values(column).tolist() for column in batch.columns), strict=True)
        for batch in batches
    )
    for is_salted, group in groupby(rows, itemgetter(1)):
        ids, texts, buffered_bytes = [], [], 0
        for _, key_rows in groupby(group, itemgetter(0)):
            for *_, excerpt_id, data, copies in key_rows:
                ids += [excerpt_id, None][:copies]
                texts += [data, data][:copies]
                buffered_bytes += len(data)
            if buffered_bytes >= shard_bytes:
                yield rows_to_columns(_search_shard(ids, texts, width, is_salted))
                ids, texts, buffered_bytes = [], [], 0
        if texts:
            yield rows_to_columns(_search_shard(ids, texts, width, is_salted))


def _search_shard(
    ids: list[bytes | None], texts: list[bytes], width: int, is_salted: bool
) -> Iterator[tuple]:
    """Yield runs of duplicate windows for texts that have an ID.

    Salted shards also yield runs of representative windows to search in the next pass.
    """
    suffixes = SuffixOrder(texts, width)
    for text_idx, start, stop in suffixes.runs(suffixes.repeated()):
        if ids[text_idx]:
            yield ids[text_idx], start, stop, None
    for text_idx, start, stop in suffixes.runs(suffixes.firsts()) if is_salted else ():
        yield ids[text_idx], start, stop, texts[text_idx][start:stop]


def _remove_spans(batch: pa.RecordBatch) -> Columns:
    """Merge each text's sorted ranges into maximal spans and concatenate the remaining bytes."""
    rows = []
    columns = (
        values(batch["data"]),
        batch["start"].to_pylist(),
        batch["stop"].to_pylist(),
    )
    for data, starts, stops in zip(*columns, strict=True):
        spans, retained_parts, cursor = [], [], 0
        for start, stop in zip(starts or (), stops or (), strict=True):
            if not spans or start > cursor:
                retained_parts.append(data[cursor:start])
                spans.append({"start": start})
            cursor = spans[-1]["stop"] = max(cursor, stop)
        rows.append((len(data), spans, b"".join([*retained_parts, data[cursor:]])))
    return [batch["id"], *rows_to_columns(rows)]
