"""Build word-shingle sets and similarity sketches for batches of texts."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from xxhash import xxh3_64_intdigest

from gaugeline.llm.batches import split_words, start_offsets, values

_EMPTY_SLOT = np.iinfo(np.uint64).max


def splitmix64(x: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finalizer."""
    x = (x ^ x >> 30) * 0xBF58476D1CE4E5B9
    x = (x ^ x >> 27) * 0x94D049BB133111EB
    return x ^ x >> 31


def build_shingle_sets(texts: pa.Array, width: int) -> list[np.ndarray]:
    """Return each text's distinct ``width``-word shingles as sorted 64-bit hashes.

    A text with fewer than ``width`` words produces one shingle, or none if it has no words.
    """
    words, word_counts = split_words(texts)
    words = words.dictionary_encode()
    vocab_hashes = np.fromiter(
        map(xxh3_64_intdigest, values(words.dictionary)), np.uint64
    )
    # Zero-pad each text so that shingles never cross text boundaries.
    padded = np.zeros(len(words) + width * (len(word_counts) + 1), np.uint64)
    pad_offsets = width * np.arange(len(word_counts))
    padded[np.arange(len(words)) + np.repeat(pad_offsets, word_counts)] = vocab_hashes[
        values(words.indices)
    ]
    shingles = padded[:-width]
    for step in range(1, width):
        shingles = splitmix64(shingles) + padded[step : step - width]
    shingle_counts = np.maximum(word_counts - width + 1, word_counts > 0)
    shingle_sets = []
    for start, count in zip(
        (start_offsets(word_counts) + pad_offsets).tolist(),
        shingle_counts.tolist(),
        strict=True,
    ):
        hashes = np.sort(shingles[start : start + count])
        shingle_sets.append(
            np.concatenate((hashes[:1], hashes[1:][hashes[1:] != hashes[:-1]]))
        )
    return shingle_sets


def compute_sketches(shingle_sets: Sequence[np.ndarray], size: int) -> np.ndarray:
    """Compute one sketch of ``size`` coordinates per set.

    The fraction of matching coordinates in two sketches estimates the sets' Jaccard similarity.

    Based on Dahlgaard, Knudsen and Thorup, "Fast similarity sketching" (2017). Each round hashes
    every element to one bin, and a bin keeps the minimum value from the first round that fills it.
    Each of the last ``size`` rounds assigns all elements to one fixed bin, so no bin is left empty.
    A set of n elements needs about n + ``size`` log ``size`` hashes, whereas MinHash needs
    n * ``size``, and the estimate satisfies the same Chernoff bounds.
    """
    lengths = np.array([len(elements) for elements in shingle_sets])
    elements, set_indices = np.concatenate(shingle_sets), np.repeat(
        np.arange(len(shingle_sets)), lengths
    )
    sketches = np.full((len(shingle_sets), size), _EMPTY_SLOT)
    has_empty_bins = lengths > 0
    round_bits = (2 * size).bit_length()
    for round_idx, salt in enumerate(
        splitmix64(np.arange(1, 2 * size + 1, dtype=np.uint64))
    ):
        if not len(elements):
            break
        hashes = splitmix64(elements + salt)
        if round_idx < size:
            bins = ((hashes & 0xFFFFFFFF) * size >> 32).view(np.int64)
        else:
            bins = round_idx - size
        candidates = hashes >> round_bits | round_idx << (64 - round_bits)
        np.minimum.at(sketches.reshape(-1), set_indices * size + bins, candidates)
        has_empty_bins[has_empty_bins] = (
            sketches[has_empty_bins].max(axis=1) == _EMPTY_SLOT
        )
        is_active = has_empty_bins[set_indices]
        elements, set_indices = elements[is_active], set_indices[is_active]
    return sketches


def hash_bands(sketches: np.ndarray, num_bands: int) -> np.ndarray:
    """Split each sketch into ``num_bands`` equal-sized LSH bands and hash each band."""
    band_hashes = np.tile(
        np.arange(1, num_bands + 1, dtype=np.uint64), (len(sketches), 1)
    )
    for coordinates in np.split(sketches, sketches.shape[1] // num_bands, axis=1):
        band_hashes = splitmix64(band_hashes) + coordinates
    return band_hashes.view(np.int64)
