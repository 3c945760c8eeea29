"""NumPy kernels for a hashed maximum-entropy model, applied to one sparse token batch at a time.

Based on Mikolov et al., "Strategies for training large scale neural network language models"
(2011). Words are binned by frequency into ``WIDTH`` classes of ``WIDTH`` members; the most frequent
words each get their own member. One softmax predicts the class and another the member, so a token
costs ``2 * WIDTH`` outputs regardless of vocabulary size. The logits are the log unigram
probabilities plus one weight row per feature, indexed by hashing the feature's context words.
"""

from collections.abc import Iterator

import numpy as np

from gaugeline.llm.batches import concat_ranges

WIDTH = 16
# Context offsets per feature: a bigram, a trigram, and skip-grams that skip one and two words.
FEATURES = ((1,), (1, 2), (2,), (3,))
LEVELS = 2

_CHUNK_TOKENS = 1 << 16
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_START_PADDING_ID = np.iinfo(np.uint32).max

Prediction = tuple[int, slice, list[np.ndarray], np.ndarray, np.ndarray]


def assign_frequency_bins(frequencies: np.ndarray) -> np.ndarray:
    """Assign words, most frequent first, to equal-mass bins. The last word gets its own bin."""
    bins = np.full(len(frequencies), WIDTH**2 - 1)
    cumulative = np.append(0, np.cumsum(frequencies[:-1]))
    start = 0
    for bin_id in range(WIDTH**2 - 1):
        if start == len(frequencies) - 1:
            break
        target_mass = (cumulative[-1] - cumulative[start]) / (WIDTH**2 - 1 - bin_id)
        stop = np.clip(
            np.searchsorted(cumulative, cumulative[start] + target_mass),
            start + 1,
            len(frequencies) - 1,
        )
        bins[start:stop], start = bin_id, stop
    return bins


def init_weights(slot_bits: int) -> np.ndarray:
    """Return all-zero weights, which make the model equivalent to the unigram model."""
    return np.zeros((LEVELS, len(FEATURES), 1 << slot_bits, WIDTH), np.float32)


class FactoredSoftmax:
    """Two-level softmax that predicts each word's bin from the preceding words.

    Args:
        frequencies: Unigram frequency per word id. The last entry covers all rare words, whose ids
            are greater than or equal to its index. They keep distinct ids when used as context.
        bins: Bin index per word id.
        weights: Weight tables in the shape returned by :func:`init_weights`.
    """

    def __init__(self, frequencies: np.ndarray, bins: np.ndarray, weights: np.ndarray):
        self.bins, self.weights = bins, weights
        self.shares = np.maximum(
            np.bincount(bins, frequencies, WIDTH**2) / frequencies.sum(), 1e-30
        )
        by_class = self.shares.reshape(WIDTH, WIDTH)
        self._class_logits = np.log(by_class.sum(axis=1)).astype(np.float32)
        self._member_logits = np.log(by_class / by_class.sum(axis=1)[:, None]).astype(
            np.float32
        )

    def log10_lift(self, token_ids: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return the log10 model-to-unigram probability ratio per token of concatenated texts."""
        lift = -np.log10(self.shares)[self.bins.take(token_ids, mode="clip")]
        for _, chunk, _, targets, probs in self._predictions(token_ids, lengths):
            lift[chunk] += np.log10(probs[targets, np.arange(len(targets))])
        return lift

    def add_counts(
        self, token_ids: np.ndarray, lengths: np.ndarray, counts: np.ndarray
    ) -> None:
        """Accumulate observed and expected feature counts into ``counts[0]`` and ``counts[1]``.

        Their difference is the gradient of the log likelihood.
        """
        observed, expected = counts
        table_size = self.weights.shape[2]
        for level, _, slots, targets, probs in self._predictions(token_ids, lengths):
            probs = probs.astype(np.float64)
            for feature, slot in enumerate(slots):
                rows, num_rows = slice(None), table_size
                # Update only the active rows of a large table, so cost is independent of its size.
                if table_size > len(slot):
                    rows, slot = np.unique(slot, return_inverse=True)
                    num_rows = len(rows)
                event_counts = np.bincount(
                    slot * WIDTH + targets, minlength=num_rows * WIDTH
                )
                observed[level, feature, rows] += event_counts.reshape(num_rows, WIDTH)
                prob_sums = [
                    np.bincount(slot, output_probs, num_rows) for output_probs in probs
                ]
                expected[level, feature, rows] += np.array(prob_sums).T

    def _predictions(
        self, token_ids: np.ndarray, lengths: np.ndarray
    ) -> Iterator[Prediction]:
        """Yield feature slots, targets and output probabilities for each level and token chunk."""
        positions = concat_ranges(np.zeros_like(lengths), lengths)
        lagged_ids = {
            lag: np.where(
                positions >= lag, np.roll(token_ids, lag), _START_PADDING_ID
            ).astype(np.uint64)
            for lag in set().union(*FEATURES)
        }
        shift = 65 - self.weights.shape[2].bit_length()
        for start in range(0, len(token_ids), _CHUNK_TOKENS):
            chunk = slice(start, start + _CHUNK_TOKENS)
            classes, members = np.divmod(
                self.bins.take(token_ids[chunk], mode="clip"), WIDTH
            )
            keys = [
                _hash_words([lagged_ids[lag][chunk] for lag in lags])
                for lags in FEATURES
            ]
            salt = (classes.astype(np.uint64) + 1) * _HASH_MULTIPLIER
            for level, targets in enumerate((classes, members)):
                slots = [
                    ((key + salt if level else key) >> shift).view(np.int64)
                    for key in keys
                ]
                logits = (
                    self._member_logits.take(classes, axis=0)
                    if level
                    else self._class_logits
                )
                for table, slot in zip(self.weights[level], slots, strict=True):
                    rows = table.take(slot, axis=0)
                    logits = np.add(rows, logits, out=rows)
                probs = np.ascontiguousarray(np.exp(logits, out=logits).T)
                probs /= probs.sum(axis=0)
                yield level, chunk, slots, targets, probs


def _hash_words(columns: list[np.ndarray]) -> np.ndarray:
    key = np.uint64(1)
    for word_ids in columns:
        key = (key + word_ids) * _HASH_MULTIPLIER
        key = (key ^ key >> 32) * _HASH_MULTIPLIER
    return key
