"""Batch tokenization that encodes each distinct word only once."""

import json
import os
from collections.abc import Iterator, Sequence
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from gaugeline.llm.batches import concat_ranges, values

# In UTF-8, every whitespace character starts with one of these bytes.
_WHITESPACE_LEAD_BYTES = [*range(0x21), 0xC2, 0xE1, 0xE2, 0xE3]
_WORDS_PER_CALL = 256


class WordwiseTokenizer:
    """Produces exactly the same IDs as ``Tokenizer.encode(text, add_special_tokens=False)``.

    A byte-level BPE tokenizer always starts a new token at a space followed by a visible
    character. Texts are split into *words* at these boundaries, and each distinct word is encoded
    once. Other tokenizers fall back to encoding the full text.
    """

    def __init__(self, definition: str):
        # Avoid oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        config = json.loads(definition)
        self._by_word = _is_byte_level_bpe(config)
        self._visible = np.ones(256, bool)
        self._visible[_WHITESPACE_LEAD_BYTES] = False
        # Byte-level vocabulary entries use one character per byte.
        vocabulary = self._tokenizer.get_vocab()
        self._token_bytes = np.zeros(max(vocabulary.values()) + 1, np.int64)
        self._token_bytes[list(vocabulary.values())] = [
            len(token) for token in vocabulary
        ]
        for added_token in config["added_tokens"]:
            content_bytes = added_token["content"].encode()
            self._token_bytes[added_token["id"]] = len(content_bytes)
            self._visible[content_bytes[0]] = False

    def encode(self, batches: Sequence[pa.Array]) -> Iterator[list[np.ndarray]]:
        """Yield the token IDs of each text, one list per batch.

        Words are deduplicated across batches, so passing more batches per call saves more work.
        """
        if not self._by_word:
            for texts in batches:
                yield [
                    np.array(self._run(text), np.uint32) for text in texts.to_pylist()
                ]
            return
        words, text_offsets_by_batch = zip(*map(self._cut, batches), strict=True)
        dict_encoded = pa.chunked_array(words).dictionary_encode()
        token_ids, token_offsets = self._encode_words(
            dict_encoded.chunks[-1].dictionary
        )
        token_counts = np.diff(token_offsets)
        for chunk, text_offsets in zip(
            dict_encoded.chunks, text_offsets_by_batch, strict=True
        ):
            texts = np.split(values(chunk.indices), text_offsets)[1:-1]
            yield [
                token_ids[
                    concat_ranges(token_offsets[word_ids], token_counts[word_ids])
                ]
                for word_ids in texts
            ]

    def _cut(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        """Split texts into a flat array of words, followed by a sentinel space.

        Returns the array and the indices of each text's first word and of the sentinel.
        """
        text_starts = np.append(0, np.cumsum(values(pc.binary_length(texts))))
        data = b"".join([*values(texts.cast(pa.binary())), b" "])
        byte_values = np.frombuffer(data, np.uint8)
        space_offsets = np.flatnonzero(byte_values[:-1] == ord(" "))
        is_boundary = np.zeros(len(data) + 1, bool)
        is_boundary[space_offsets] = self._visible[byte_values[space_offsets + 1]]
        is_boundary[text_starts - 1] = False
        is_boundary[text_starts] = is_boundary[-1] = True
        boundaries = np.flatnonzero(is_boundary).astype(np.int32)
        buffers = [None, pa.py_buffer(boundaries), pa.py_buffer(data)]
        return pa.Array.from_buffers(
            pa.binary(), len(boundaries) - 1, buffers
        ), boundaries.searchsorted(text_starts)

    def _encode_words(self, words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the words' concatenated token IDs and the offsets that delimit each word.

        Words that start at a guaranteed token boundary can be encoded in a single call and then
        separated again by byte length.
        """
        lengths = values(pc.binary_length(words))
        data = words.buffers()[2].to_pybytes()
        offsets = np.append(0, np.cumsum(lengths))
        byte_values = np.frombuffer(data + b" ", np.uint8)
        starts = offsets[:-1]
        can_concat = (
            (lengths > 1)
            & (byte_values[starts] == ord(" "))
            & self._visible[byte_values[starts + 1]]
        )
        can_concat[::_WORDS_PER_CALL] = False
        chunk_ranges = pairwise([*starts[~can_concat].tolist(), offsets[-1]])
        encoded = chain.from_iterable(
            self._run(data[start:stop].decode()) for start, stop in chunk_ranges
        )
        token_ids = np.fromiter(encoded, np.uint32)
        return token_ids, np.append(
            0, np.cumsum(self._token_bytes[token_ids])
        ).searchsorted(offsets)

    def _run(self, text: str) -> list[int]:
        return self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[
            0
        ].ids


def _is_byte_level_bpe(config: dict) -> bool:
    """Return whether the tokenizer config describes plain byte-level BPE."""
    pre_tokenizer = config["pre_tokenizer"] or {}
    return (
        config["normalizer"] is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer["add_prefix_space"]
        and "merges" in config["model"]
        and not any(
            config["model"].get(option)
            for option in ("dropout", "continuing_subword_prefix", "end_of_word_suffix")
        )
        and not any(
            added_token["lstrip"]
            or added_token["rstrip"]
            or " " in added_token["content"]
            for added_token in config["added_tokens"]
        )
    )
