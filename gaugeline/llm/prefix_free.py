"""Suffix array construction for one shard of repetitive text, using prefix-free parsing.

Based on Boucher et al., "Prefix-free parsing for building big BWTs" (2019). A *trigger* is a short
byte window whose rolling hash is below a threshold, and a *phrase* runs from one trigger to the end
of the next. The distinct phrases form the *dictionary*, and the *parse* is the text encoded as
phrase ranks. Because phrases end in a trigger, no phrase suffix is a proper prefix of another.
Text suffixes can therefore be sorted by the rest of their phrase and then by the following parse
suffix, so each phrase's bytes are sorted only once, however often it occurs.
"""

from collections.abc import Iterator, Sequence

import numpy as np
from numpy.lib.stride_tricks import sliding_window_view

from gaugeline.llm.batches import concat_ranges, start_offsets

TRIGGER_BYTES = 8
MEAN_PHRASE_BYTES = 32

_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 2**64)
_CHUNK_PAIRS = 4096


def rolling_hashes(data: bytes, width: int) -> np.ndarray:
    """Return the Karp-Rabin hash of every window of ``width`` bytes."""
    prefix_sums = np.zeros(len(data) + 1, np.uint64)
    powers = np.cumprod(np.full(len(data), _HASH_BASE, np.uint64))
    np.cumsum(np.frombuffer(data, np.uint8) * powers, out=prefix_sums[1:])
    window_sums = prefix_sums[width:] - prefix_sums[:-width]
    inverse_factors = np.full(len(window_sums), _HASH_BASE_INVERSE, np.uint64)
    inverse_factors[:1] = 1
    return window_sums * np.cumprod(inverse_factors)


def rank_suffixes(symbols: np.ndarray, lengths: np.ndarray, depth: int) -> np.ndarray:
    """Rank all suffixes by their first ``depth`` symbols, using prefix doubling.

    ``symbols`` holds the concatenated strings. Suffixes that match up to ``depth`` share a rank.
    """
    size = len(symbols)
    remaining = np.repeat(np.cumsum(lengths), lengths) - np.arange(size)
    symbol_bits = (int(symbols.max()) + 1).bit_length()
    width = min(62 // symbol_bits, depth)
    padded = np.append(symbols.astype(np.int64) + 1, np.zeros(width, np.int64))
    keys = np.zeros(size, np.int64)
    for step in range(width):
        keys <<= symbol_bits
        keys |= padded[step : step + size] * (remaining > step)

    ranks = np.ones(size, np.int64)
    tied = np.arange(size)
    while tied.size:
        order = np.argsort(keys)
        tied, keys = tied[order], keys[order]
        prev_ranks = ranks[tied]
        group_starts = _run_starts(keys)
        ranks[tied] = prev_ranks + group_starts - _run_starts(prev_ranks)
        if width == depth:
            break
        same_group = group_starts[1:] == group_starts[:-1]
        tied = tied[
            (np.append(same_group, False) | np.append(False, same_group))
            & (remaining[tied] >= width)
        ]
        step = min(width, depth - width)
        keys = ranks[tied] << 31 | ranks.take(tied + step, mode="clip") * (
            remaining[tied] > step
        )
        width += step
    return ranks


def _run_starts(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start index of each element's run of equal values."""
    starts = np.arange(len(sorted_values))
    starts[1:] *= sorted_values[1:] != sorted_values[:-1]
    return np.maximum.accumulate(starts)


def _range_minima(
    values: np.ndarray, starts: np.ndarray, stops: np.ndarray
) -> np.ndarray:
    """Return the minimum of each non-empty range ``values[start:stop]``, using a sparse table."""
    levels = np.frexp(stops - starts)[1] - 1
    table = np.tile(values, (levels.max(initial=0) + 1, 1))
    for level in range(1, len(table)):
        half = 1 << (level - 1)
        np.minimum(
            table[level - 1, :-half], table[level - 1, half:], out=table[level, :-half]
        )
    return np.minimum(table[levels, starts], table[levels, stops - (1 << levels)])


class SuffixOrder:
    """The suffixes of ``texts`` with at least ``depth`` bytes, sorted by a prefix of that length.

    Every text must have at least ``depth`` bytes. Suffixes are indexed text by text, longest first.

    Attributes:
        counts: Number of indexed suffixes per text.
        order: The suffix array, i.e. the suffix indices in sorted order.
        ties: For each adjacent pair in ``order``, whether their first ``depth`` bytes match.
    """

    def __init__(self, texts: Sequence[bytes], depth: int):
        self._data, self._depth = b"".join(texts), depth
        sizes = np.array([len(text) for text in texts])
        self.counts = sizes - depth + 1
        self._cut_into_phrases(np.cumsum(sizes))

        # The suffixes to sort start in the first ``suffix_counts`` bytes of each parsed phrase.
        suffix_counts = np.clip(self._text_left - depth + 1, 0, self._strides)
        phrase_indices = np.repeat(np.arange(len(suffix_counts)), suffix_counts)
        offsets = concat_ranges(np.zeros_like(suffix_counts), suffix_counts)
        dictionary_ranks = self._dictionary_ranks(
            suffix_counts > 0, phrase_indices, offsets
        )
        parse_order = np.argsort(
            rank_suffixes(self._parse, self._phrases_per_text, depth)
        )
        next_parse_ranks = np.append(np.argsort(parse_order)[1:], 0)[phrase_indices]
        self.order = np.argsort(dictionary_ranks << 31 | next_parse_ranks)

        dictionary_ranks = dictionary_ranks[self.order]
        next_parse_ranks = next_parse_ranks[self.order]
        remaining_bytes = (depth - (self._strides[phrase_indices] - offsets))[
            self.order[1:]
        ]
        self.ties = dictionary_ranks[1:] == dictionary_ranks[:-1]
        unresolved = np.flatnonzero(self.ties & (remaining_bytes > TRIGGER_BYTES))
        lcp_lengths = _range_minima(
            self._common_bytes(parse_order),
            next_parse_ranks[unresolved],
            next_parse_ranks[unresolved + 1],
        )
        self.ties[unresolved] = lcp_lengths >= remaining_bytes[unresolved]

    def repeated(self) -> np.ndarray:
        """Return a mask of suffixes that share their first ``depth`` bytes with another suffix."""
        mask = np.empty(len(self.order), bool)
        mask[self.order] = np.append(self.ties, False) | np.append(False, self.ties)
        return mask

    def firsts(self) -> np.ndarray:
        """Return a mask marking the first occurrence of each distinct ``depth``-byte prefix."""
        mask = np.zeros(len(self.order), bool)
        mask[
            np.minimum.reduceat(self.order, np.flatnonzero(np.append(True, ~self.ties)))
        ] = True
        return mask

    def runs(self, mask: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Return ``(text index, start, stop)`` for each run of consecutive suffixes in ``mask``.

        The byte range covers the first ``depth`` bytes of every suffix in the run.
        """
        offsets = concat_ranges(np.zeros_like(self.counts), self.counts)
        continues_run = np.append(False, mask[:-1]) & mask & (offsets > 0)
        run_starts = np.flatnonzero(mask & ~continues_run)
        stops = offsets[mask & ~np.append(continues_run[1:], False)] + self._depth
        text_indices = np.searchsorted(np.cumsum(self.counts), run_starts, "right")
        return zip(
            text_indices.tolist(),
            offsets[run_starts].tolist(),
            stops.tolist(),
            strict=True,
        )

    def _cut_into_phrases(self, text_ends: np.ndarray) -> None:
        data = self._data
        triggers = np.flatnonzero(
            rolling_hashes(data, TRIGGER_BYTES) < 2**64 // MEAN_PHRASE_BYTES
        )
        within_text = (
            triggers + TRIGGER_BYTES
            <= text_ends[np.searchsorted(text_ends, triggers, "right")]
        )
        self._starts = np.union1d(np.append(0, text_ends[:-1]), triggers[within_text])
        text_indices = np.searchsorted(text_ends, self._starts, "right")
        self._phrases_per_text = np.bincount(text_indices)
        self._text_left = text_ends[text_indices] - self._starts
        self._strides = np.diff(self._starts, append=len(data))
        stops = self._starts + np.minimum(
            self._strides + TRIGGER_BYTES, self._text_left
        )
        bounds = zip(self._starts.tolist(), stops.tolist(), strict=True)
        phrases = [data[start:stop] for start, stop in bounds]
        self._dictionary = sorted(set(phrases))
        rank_by_phrase = {phrase: rank for rank, phrase in enumerate(self._dictionary)}
        self._parse = np.array([rank_by_phrase[phrase] for phrase in phrases])

    def _dictionary_ranks(
        self, is_used: np.ndarray, phrase_indices: np.ndarray, offsets: np.ndarray
    ) -> np.ndarray:
        """Rank the phrase suffixes at ``offsets`` among the suffixes of used dictionary entries."""
        entries = np.flatnonzero(np.bincount(self._parse[is_used]))
        phrases = [self._dictionary[entry] for entry in entries.tolist()]
        lengths = np.array([len(entry) for entry in phrases])
        ranks = rank_suffixes(
            np.frombuffer(b"".join(phrases), np.uint8), lengths, self._depth
        )
        entry_starts = np.zeros(len(self._dictionary), np.int64)
        entry_starts[entries] = start_offsets(lengths)
        return ranks[entry_starts[self._parse][phrase_indices] + offsets]

    def _common_bytes(self, parse_order: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) lengths of adjacent suffixes in ``parse_order``.

        Lengths are in bytes and capped at ``depth``.
        """
        depth = self._depth
        windows = sliding_window_view(
            np.frombuffer(self._data + bytes(depth), np.uint8), depth + 1
        )
        suffix_lengths = self._text_left[parse_order]
        lcp_lengths = np.minimum(suffix_lengths[1:], suffix_lengths[:-1]).astype(
            np.int32
        )
        for start in range(0, len(lcp_lengths), _CHUNK_PAIRS):
            rows = windows[self._starts[parse_order[start : start + _CHUNK_PAIRS + 1]]]
            mismatches = rows[1:] != rows[:-1]
            mismatches[:, depth] = True
            chunk = lcp_lengths[start : start + _CHUNK_PAIRS]
            chunk[:] = np.minimum(chunk, mismatches.argmax(axis=1))
        return lcp_lengths
