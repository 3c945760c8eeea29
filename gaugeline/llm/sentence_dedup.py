"""Deduplicate passages by hashing sliding spans of sentences.

Based on the three-sentence rule of Raffel et al., "Exploring the limits of transfer learning"
(2020). Duplicate detection shuffles only digests and offsets. The first document for each digest is
computed with map-side aggregation, and adaptive execution can split the join back, so even a
passage shared by a third of the corpus does not overload a single task.

A long passage may not contain a full span: it can start and end mid-sentence with few complete
sentences in between. These passages are matched at word level (see :mod:`gaugeline.llm.passages`).
"""

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterable, Iterator
from dataclasses import dataclass
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from gaugeline.llm.batches import Columns, rows_to_columns, map_batches, values
from gaugeline.llm.corpus import hint_shuffle_hash, prepare_texts
from gaugeline.llm.passages import find_seeds, hash_windows, word_offsets, tokenize
from gaugeline.llm.scratch import materialize_for_application, scratch_space
from gaugeline.workspace import materialize

# A sentence ends at a newline, a full-width terminator, or an ASCII terminator followed by optional
# closing quotes or brackets and then whitespace. Trailing whitespace is part of the sentence.
_SENTENCE_END_PATTERN = re.compile(
    r"""[.!?\n。！？](?:(?<=[.!?])["')\]”’»]*\s+|(?<![.!?])\s*)"""
)

_HASHED_SPAN_SCHEMA = (
    "doc_id bigint, start int, stop int, seen_above boolean, high bigint, low bigint"
)


@dataclass(frozen=True)
class SpanRule:
    """Length thresholds for the span starting at each sentence.

    An additional span is built backwards from the end of the text using the same thresholds, so if
    a text has any spans, they cover all of its sentences.

    Attributes:
        sentences: Default number of sentences per span.
        min_words: A span is extended with more sentences until it has this many words, because a
            few short sentences can repeat by chance.
        enough_words: A span ends early at this many words, so passages of one or two long
            sentences are also detected. The default-length span is still emitted.
        passage_words: Duplicate passages of this many words are detected regardless of sentence
            boundaries.
    """

    sentences: int = 3
    min_words: int = 20
    enough_words: int = 30
    passage_words: int = 51

    def __post_init__(self):
        if self.sentences < 1 or not 1 <= self.min_words <= self.enough_words:
            raise ValueError(
                "a span needs a sentence, and 1 <= min_words <= enough_words"
            )
        if self.passage_words < 1:
            raise ValueError("a passage needs a word")

    def spans(self, text: str) -> Iterator[tuple[int, int, str]]:
        """Yield each span's character range and its words joined by single spaces."""
        stops = [match.end() for match in _SENTENCE_END_PATTERN.finditer(text)] + [
            len(text)
        ]
        bounds, sentences, word_counts = [], [], []
        for start, stop in zip([0, *stops], stops, strict=False):
            if words := tokenize(text[start:stop]):
                bounds.append((start, stop))
                sentences.append(" ".join(words))
                word_counts.append(len(words))
        for start_idx, stop_idx in self._runs(word_counts):
            yield bounds[start_idx][0], bounds[stop_idx - 1][1], " ".join(
                sentences[start_idx:stop_idx]
            )

    def _runs(self, word_counts: list[int]) -> list[tuple[int, int]]:
        """Return spans as sorted, distinct sentence ranges, given each sentence's word count."""
        offsets = [0, *accumulate(word_counts)]
        num_sentences = len(word_counts)
        ranges = set()
        for start in range(num_sentences):
            default_bound = max(
                start + self.sentences,
                bisect_left(offsets, offsets[start] + self.min_words),
            )
            early_stop = min(
                default_bound, bisect_left(offsets, offsets[start] + self.enough_words)
            )
            ranges.update(((start, early_stop), (start, default_bound)))
        default_bound = min(
            num_sentences - self.sentences,
            bisect_right(offsets, offsets[-1] - self.min_words) - 1,
        )
        ranges.add(
            (
                max(
                    default_bound,
                    bisect_right(offsets, offsets[-1] - self.enough_words) - 1,
                ),
                num_sentences,
            )
        )
        return sorted(
            span for span in ranges if span[0] >= 0 and span[1] <= num_sentences
        )


def remove_repeated_sentences(
    docs: DataFrame, rule: SpanRule | None = None
) -> DataFrame:
    """Remove sentences in duplicate spans or long passages, keeping the first occurrence.

    A sentence that only partly overlaps a duplicate passage is kept intact, unless that would leave
    at least ``passage_words`` words of the passage; in that case only the duplicate words are
    removed. In scripts written without spaces, each character counts as a word.

    Occurrences are ordered by document ID and then position, so there are no ties. Spans are
    compared by their words, ignoring whitespace. Null text is treated as empty, text too short for
    a span is unchanged, and long text is searched in full. Rows with a null ID are dropped,
    duplicate rows count once, other columns are ignored, and empty input returns no rows.

    Returns:
        One row per document with ``doc_id``; the remaining ``text``; ``n_removed``, in characters;
        and ``n_spans``, the number of separate passages removed.
    """
    texts = prepare_texts(docs)
    rule = rule or SpanRule()
    with scratch_space(docs.sparkSession):
        windows = _collect_ranges_by_document(
            _find_repeated_word_ranges(texts, rule.passage_words)
        )
        passages = materialize_for_application(
            map_batches(
                windows, _merge_windows, "doc_id bigint, passages array<array<int>>"
            )
        )
    with scratch_space(docs.sparkSession):
        spans = map_batches(texts, partial(_hash_spans, rule=rule), _HASHED_SPAN_SCHEMA)
        duplicate_spans = materialize_for_application(
            _collect_ranges_by_document(_find_duplicate_ranges(spans))
        )
    for ranges in (duplicate_spans, passages):
        texts = texts.join(hint_shuffle_hash(ranges), "doc_id", "left")
    return map_batches(
        texts,
        partial(_remove_sentences, rule=rule),
        "doc_id bigint, text string, n_removed bigint, n_spans bigint",
    )


def _find_repeated_word_ranges(texts: DataFrame, width: int) -> DataFrame:
    """Return word ranges covering every ``width``-word window that has an earlier occurrence.

    A segment that appears in full in an earlier document is entirely duplicated and cannot contain
    a window's first occurrence, so only the remaining segments are hashed at every word offset.
    """
    schema = "doc_id bigint, start int, stop int, seed bigint, times int, digest bigint"
    candidates = materialize(
        _filter_repeated_seeds(
            map_batches(texts, partial(find_seeds, width=width), schema)
        )
    )
    first_doc_ids = materialize(
        candidates.groupBy("seed", "digest").agg(F.min("doc_id").alias("first_id"))
    )
    candidates = materialize(
        candidates.join(first_doc_ids, ["seed", "digest"], "left").drop("digest")
    )
    unresolved_ranges = materialize(
        _collect_ranges_by_document(
            _filter_repeated_seeds(candidates.filter("doc_id = first_id"))
        )
    )
    candidate_texts = texts.join(hint_shuffle_hash(unresolved_ranges), "doc_id")
    windows = _find_duplicate_ranges(
        map_batches(
            candidate_texts, partial(hash_windows, width=width), _HASHED_SPAN_SCHEMA
        )
    )
    return windows.union(
        candidates.filter("doc_id > first_id").select(*windows.columns)
    )


def _filter_repeated_seeds(segments: DataFrame) -> DataFrame:
    """Keep segments whose seed occurs more than once across all segments."""
    segments = materialize(segments)
    seed_counts = segments.groupBy("seed").agg(F.sum("times").alias("times"))
    return segments.join(
        materialize(seed_counts.filter("times > 1").select("seed")), "seed", "semi"
    )


def _find_duplicate_ranges(hashed_ranges: DataFrame) -> DataFrame:
    """Return the ranges whose digest has an earlier occurrence."""
    hashed_ranges = materialize(hashed_ranges)
    digest_columns = ["high", "low"]
    shared_digests = materialize(
        hashed_ranges.groupBy(*digest_columns)
        .agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .filter("first_id < last_id")
        .drop("last_id")
    )
    duplicates = hashed_ranges.join(shared_digests, digest_columns, "left").filter(
        "seen_above OR doc_id > first_id"
    )
    return duplicates.select("doc_id", "start", "stop")


def _collect_ranges_by_document(ranges: DataFrame) -> DataFrame:
    """Collect each document's sorted ranges into parallel ``start`` and ``stop`` arrays."""
    sorted_ranges = F.sort_array(F.collect_list(F.struct("start", "stop"))).alias(
        "found"
    )
    return (
        ranges.groupBy("doc_id")
        .agg(sorted_ranges)
        .select("doc_id", "found.start", "found.stop")
    )


def _hash_spans(batch: pa.RecordBatch, rule: SpanRule) -> Columns:
    rows, digests = [], []
    for doc_id, text in zip(
        batch["doc_id"].to_pylist(), values(batch["text"]), strict=True
    ):
        seen = set()
        for start, stop, span_text in rule.spans(text):
            digest = xxh3_128_digest(span_text.encode())
            rows.append((doc_id, start, stop, digest in seen))
            digests.append(digest)
            seen.add(digest)
    digest_halves = np.frombuffer(b"".join(digests), "<i8")
    return (
        [*rows_to_columns(rows), digest_halves[0::2], digest_halves[1::2]]
        if rows
        else []
    )


def _merge_windows(batch: pa.RecordBatch) -> Columns:
    doc_ranges = zip(batch["start"].to_pylist(), batch["stop"].to_pylist(), strict=True)
    return [
        batch["doc_id"],
        [_merge_ranges(zip(*windows, strict=True)) for windows in doc_ranges],
    ]


def _merge_ranges(sorted_ranges: Iterable[tuple[int, int]]) -> list[list[int]]:
    """Merge adjacent or overlapping ranges. The input must be sorted."""
    merged = []
    for start, stop in sorted_ranges:
        if merged and start <= merged[-1][1]:
            merged[-1][1] = max(merged[-1][1], stop)
        else:
            merged.append([start, stop])
    return merged


def _passage_char_ranges(
    text: str, passages: list[list[int]], width: int
) -> Iterator[tuple[int, int]]:
    """Yield the character range to remove for each duplicate word range."""
    word_starts = word_offsets(text)
    sentence_ends = (
        bisect_left(word_starts, match.end())
        for match in _SENTENCE_END_PATTERN.finditer(text)
    )
    boundaries = [0, *sentence_ends, len(word_starts) - 1]
    for start, stop in passages:
        aligned_start = boundaries[bisect_left(boundaries, start)]
        aligned_stop = boundaries[bisect_right(boundaries, stop) - 1]
        if (aligned_start - start) + (stop - aligned_stop) < width:
            start, stop = aligned_start, aligned_stop
        yield word_starts[start], word_starts[stop]


def _remove_sentences(batch: pa.RecordBatch, rule: SpanRule) -> Columns:
    rows = []
    range_columns = (batch[name].to_pylist() for name in ("start", "stop", "passages"))
    for text, starts, stops, passages in zip(
        values(batch["text"]), *range_columns, strict=True
    ):
        ranges_to_remove = list(zip(starts or (), stops or (), strict=True))
        if passages:
            ranges_to_remove += _passage_char_ranges(text, passages, rule.passage_words)
        retained_parts, cursor = [], 0
        for start, stop in _merge_ranges(sorted(ranges_to_remove)):
            retained_parts.append(text[cursor:start])
            cursor = stop
        deduped_text = "".join([*retained_parts, text[cursor:]])
        rows.append((deduped_text, len(text) - len(deduped_text), len(retained_parts)))
    return [batch["doc_id"], *rows_to_columns(rows)]
