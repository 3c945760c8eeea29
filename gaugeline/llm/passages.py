"""Seed-and-extend hashing for finding every repeated fixed-length window of words.

A window's seed is the minimum hash over its n-grams of half the window length, as in Schleimer et
al., "Winnowing" (2003). Identical windows have the same seed regardless of sentence boundaries, and
a span of consecutive windows shares one seed. Matches are extended only around repeated seeds, by
hashing the window at each word. Occurrences are never compared pairwise, however many there are.
"""

import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from gaugeline.llm.batches import Columns, concat_ranges, start_offsets, values
from gaugeline.llm.sketching import splitmix64

# Thai, Lao, Myanmar, Khmer, kana and Han do not separate words with spaces.
_UNSPACED_SCRIPT_CHARS = (
    "\u0e00-\u0eff\u1000-\u109f\u1780-\u17ff\u3040-\u30ff\u3400-\u4dbf\u4e00-\u9fff"
    "\uf900-\ufaff\uff66-\uff9f\U00020000-\U0003ffff"
)
_UNSPACED_SCRIPT_PATTERN = re.compile(f"[{_UNSPACED_SCRIPT_CHARS}]")
_WORD_PATTERN = re.compile(
    rf"[{_UNSPACED_SCRIPT_CHARS}][^\w\s]*|[^\s{_UNSPACED_SCRIPT_CHARS}]+"
)


def tokenize(text: str) -> list[str]:
    """Split text on whitespace, treating each character of an unspaced script as a word."""
    return (
        text.split()
        if text.isascii() or not _UNSPACED_SCRIPT_PATTERN.search(text)
        else _WORD_PATTERN.findall(text)
    )


def word_offsets(text: str) -> list[int]:
    """Return the start offset of each word from :func:`tokenize`, followed by the text length."""
    return [word.start() for word in _WORD_PATTERN.finditer(text)] + [len(text)]


def find_seeds(batch: pa.RecordBatch, width: int) -> Columns:
    """Find spans of consecutive windows that share a seed.

    Each row has the document id, the word range, the seed, its occurrence count within the span,
    and a digest that distinguishes the span from others with the same seed.
    """
    word_hashes = [_hash_words(tokenize(text)) for text in values(batch["text"])]
    word_counts = np.array([len(doc_hashes) for doc_hashes in word_hashes])
    window_counts = np.maximum(word_counts - width + 1, 0)
    if not window_counts.any():
        return []
    ngram_size = (width + 1) // 2
    max_ngram_offset = width - ngram_size
    ngram_hashes = splitmix64(
        _sliding_reduce(
            np.concatenate(word_hashes),
            ngram_size,
            lambda left, right: splitmix64(left) + right,
        )
    )
    batch_offsets = concat_ranges(start_offsets(word_counts), window_counts)
    doc_offsets = concat_ranges(np.zeros_like(window_counts), window_counts)
    seeds = _sliding_reduce(ngram_hashes, max_ngram_offset + 1, np.minimum)[
        batch_offsets
    ]
    first_windows = np.flatnonzero((doc_offsets == 0) | (seeds != np.roll(seeds, 1)))
    sizes = np.diff(first_windows, append=len(batch_offsets)) + max_ngram_offset
    seeds = seeds[first_windows]
    span_hashes = ngram_hashes[concat_ranges(batch_offsets[first_windows], sizes)]
    starts = doc_offsets[first_windows]
    seed_counts = np.add.reduceat(
        span_hashes == np.repeat(seeds, sizes), start_offsets(sizes)
    )
    positional_hashes = splitmix64(
        span_hashes + concat_ranges(np.zeros_like(sizes), sizes).astype(np.uint64)
    )
    digests = np.add.reduceat(positional_hashes, start_offsets(sizes)).view(np.int64)
    doc_ids = np.repeat(values(batch["doc_id"]), window_counts)[first_windows]
    return [
        doc_ids,
        starts,
        starts + sizes + ngram_size - 1,
        seeds.view(np.int64),
        seed_counts,
        digests,
    ]


def hash_windows(batch: pa.RecordBatch, width: int) -> Columns:
    """Hash every window in each text's spans. The spans must be sorted by position.

    Each row has the document id, the word range, whether the window occurred earlier in the same
    text, and the two halves of its digest.
    """
    window_starts = []
    seen_earlier = []
    digests = bytearray()
    columns = (
        values(batch["text"]),
        batch["start"].to_pylist(),
        batch["stop"].to_pylist(),
    )
    for text, span_starts, span_stops in zip(*columns, strict=True):
        word_hashes = _hash_words(tokenize(text)).tobytes()
        seen = set()
        window_starts.append(
            concat_ranges(
                np.array(span_starts), np.subtract(span_stops, span_starts) - width + 1
            )
        )
        for start in window_starts[-1].tolist():
            digest = xxh3_128_digest(word_hashes[8 * start : 8 * (start + width)])
            seen_earlier.append(digest in seen)
            digests += digest
            seen.add(digest)
    doc_ids = np.repeat(
        values(batch["doc_id"]), [len(doc_offsets) for doc_offsets in window_starts]
    )
    starts = np.concatenate(window_starts)
    digest_halves = np.frombuffer(digests, "<i8")
    return [
        doc_ids,
        starts,
        starts + width,
        seen_earlier,
        digest_halves[0::2],
        digest_halves[1::2],
    ]


def _hash_words(words: list[str]) -> np.ndarray:
    return np.fromiter(
        map(xxh3_64_intdigest, map(str.encode, words)), np.uint64, len(words)
    )


def _sliding_reduce(items: np.ndarray, width: int, combine: Callable) -> np.ndarray:
    """Reduce each window of ``width`` items by doubling; the last step's operands may overlap."""
    covered = 1
    while step := min(covered, width - covered):
        items = combine(items[:-step], items[step:])
        covered = covered + step
    return items
