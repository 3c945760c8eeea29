"""Text scoring with a hashed maximum-entropy language model trained on the whole corpus.

A token's probability is its add-one smoothed unigram probability, multiplied by the lift that the
preceding words give its frequency bin (see :mod:`gaugeline.llm.maxent`). This is a normalised
distribution over the training vocabulary plus one unknown word.

Training uses synchronous mini-batch gradient ascent. In each step, tasks sum the gradient over
their partitions, the partial sums are reduced block by block on the executors, and the weights are
updated. The number of weights grows with the corpus. Counts of the most frequent words (the *head*)
are broadcast. The remaining counts are joined from a table; those words are rare, so the join has
no hot keys.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_64_intdigest

from gaugeline.llm.batches import (
    Columns,
    to_list_array,
    map_batches,
    map_partitions,
    split_words,
    start_offsets,
    values,
)
from gaugeline.llm.corpus import prepare_texts
from gaugeline.llm.maxent import FactoredSoftmax, assign_frequency_bins, init_weights
from gaugeline.llm.scratch import (
    materialize_for_application,
    scratch_folder,
    scratch_space,
)
from gaugeline.sources.parquet import PartitionedTable
from gaugeline.workspace import materialize

# The end-of-text token is counted as the empty word and has id 0.
END_TOKEN = b""

_TOKENS_PER_SLOT = 8192
_MIN_SLOT_BITS = 11
_GRADIENT_BLOCKS = 256
_LEARNING_RATE = 0.5
# Initial pseudo-count for every weight, which keeps updates small for rarely observed features.
_DAMPING = 5.0


@dataclass(frozen=True)
class LanguageModel:
    """A fitted model, as returned by :func:`train_language_model`.

    Attributes:
        counts: The ``count`` of each ``word`` in the training data.
        tokens: Total number of training tokens.
        head: The head vocabulary, ordered by token id.
        masses: The count plus one for each id, followed by the same summed over all other words.
        weights: The hashed feature weights.
    """

    counts: DataFrame
    tokens: int
    head: Sequence[bytes]
    masses: np.ndarray
    weights: np.ndarray

    def score(self, docs: DataFrame) -> DataFrame:
        """Compute the log probability of each text, without truncation.

        Text is split on ASCII whitespace, A to Z are lowercased, and an end token is appended; null
        or empty text has only the end token. Identical texts get identical scores. Rows with a null
        id are dropped, duplicate rows count once, other columns are ignored, and empty input
        returns no rows.

        Returns:
            One row per document with ``doc_id``; ``n_tokens``; ``n_known``, the number of those
            seen in training; ``train_tokens``; ``base_score``, the log10 probability under the
            unigram model alone; and ``score``, the log10 probability under the full model.
        """
        spark = docs.sparkSession
        head = spark.sparkContext.broadcast(list(self.head))
        model = spark.sparkContext.broadcast(
            (self.masses, assign_frequency_bins(self.masses), self.weights)
        )
        with scratch_space(spark):
            scored = materialize(
                map_partitions(
                    prepare_texts(docs),
                    partial(_score_batches, head=head, model=model),
                    "doc_id bigint, n_tokens bigint, head_known bigint, head_logs double, "
                    "lift double, rare array<binary>",
                )
            )
            rare_word_stats = (
                scored.select("doc_id", F.explode("rare").alias("word"))
                .join(self.counts, "word")
                .groupBy("doc_id")
                .agg(
                    F.count("*").alias("known"),
                    F.sum(F.log10(F.col("count") + 1)).alias("logs"),
                )
            )
            log_normalizer = F.col("n_tokens") * math.log10(self.masses.sum())
            base_score = (
                F.col("head_logs") + F.coalesce("logs", F.lit(0.0)) - log_normalizer
            )
            return materialize_for_application(
                scored.join(rare_word_stats, "doc_id", "left").select(
                    "doc_id",
                    "n_tokens",
                    (F.col("head_known") + F.coalesce("known", F.lit(0))).alias(
                        "n_known"
                    ),
                    F.lit(self.tokens).cast("bigint").alias("train_tokens"),
                    base_score.alias("base_score"),
                    (base_score + F.col("lift")).alias("score"),
                )
            )


def train_language_model(
    docs: DataFrame, steps: int = 8, head_words: int = 1 << 18
) -> LanguageModel:
    """Train a language model for one epoch on every token of ``docs``.

    Null and duplicate input is handled as in :meth:`LanguageModel.score`. Words with equal counts
    are ordered by their bytes. A model trained on no documents gives every text probability 1.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        steps: Number of gradient updates, and of mini-batches the documents are hashed into.
        head_words: Maximum number of frequent words to broadcast. The rest are predicted as one
            frequency bin, and distinguished by their hashes when used as context.
    """
    spark = docs.sparkSession
    texts = prepare_texts(docs)
    with scratch_folder(spark, "token-ids") as folder, scratch_space(spark):
        partial_counts = map_batches(texts, _count_words, "word binary, count bigint")
        counts = materialize_for_application(
            partial_counts.groupBy("word").agg(F.sum("count").alias("count"))
        )
        n_tokens, vocab_size = counts.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        head = {END_TOKEN: 0} | _top_word_counts(counts, head_words)
        masses = np.array([*head.values(), 0], np.float64) + 1
        masses[-1] = n_tokens + vocab_size + 1 - masses[:-1].sum()

        schema = "doc_id bigint, ids binary"
        encode = partial(_encode_batches, head=spark.sparkContext.broadcast(list(head)))
        step_col = F.pmod(F.xxhash64("doc_id"), F.lit(steps))
        mini_batches = PartitionedTable(
            spark, folder, f"{schema}, step bigint", by=["step"]
        )
        mini_batches.write(
            map_partitions(texts, encode, schema).withColumn("step", step_col),
            gather=False,
        )

        weights, bins = init_weights(slot_bits(n_tokens)), assign_frequency_bins(masses)
        curvature = np.full_like(weights, _DAMPING)
        for step in sorted(mini_batches.partitions(), key=int):
            model = spark.sparkContext.broadcast((masses, bins, weights))
            event_counts = _aggregate_event_counts(mini_batches.read([step]), model)
            observed, expected = event_counts.reshape(2, *weights.shape)
            model.destroy()
            # Dividing by the accumulated counts gives each weight an adaptive step size.
            curvature += (observed + expected) / 2
            weights += _LEARNING_RATE * (observed - expected) / curvature
    return LanguageModel(counts, n_tokens, list(head), masses, weights)


def slot_bits(n_tokens: int) -> int:
    """Return the number of hash bits per feature table for a corpus of ``n_tokens`` tokens."""
    return max((n_tokens // _TOKENS_PER_SLOT).bit_length(), _MIN_SLOT_BITS)


def _top_word_counts(counts: DataFrame, max_words: int) -> dict[bytes, int]:
    """Return the counts of the end token and up to ``max_words`` words, most frequent first.

    The cutoff comes from a histogram of the counts, so that no task has to rank the vocabulary.
    """
    histogram = counts.groupBy("count").agg(F.count("*").alias("words"))
    top_bins = histogram.orderBy(F.desc("count")).limit(max_words).toArrow()
    cutoffs = top_bins["count"].to_numpy()[
        np.cumsum(top_bins["words"].to_numpy()) <= max_words
    ]
    is_frequent = F.col("count") >= int(cutoffs[-1]) if len(cutoffs) else F.lit(False)
    top_words = counts.filter(
        is_frequent | (F.col("word") == F.lit(END_TOKEN))
    ).toArrow()
    top_words = top_words.sort_by([("count", "descending"), ("word", "ascending")])
    return dict(
        zip(top_words["word"].to_pylist(), top_words["count"].to_pylist(), strict=True)
    )


def _count_words(batch: pa.RecordBatch) -> Columns:
    words, _ = split_words(batch["text"])
    end_tokens = pa.array([END_TOKEN] * batch.num_rows, pa.binary())
    return pa.concat_arrays([words, end_tokens]).value_counts().flatten()


def _tokenize_batches(
    batches: Iterator[pa.RecordBatch], head: Broadcast
) -> Iterator[tuple[pa.Array, np.ndarray, np.ndarray, pa.Array]]:
    """Yield each batch's document ids, concatenated token ids, document lengths and rare words.

    A rare word's id is its hash, mapped into the 32-bit range not used by the head vocabulary.
    """
    word_to_id = None
    for batch in batches:
        word_to_id = word_to_id or {
            word: token_id for token_id, word in enumerate(head.value)
        }
        words, counts = split_words(batch["text"])
        encoded, head_size = words.dictionary_encode(), len(word_to_id)
        n_buckets = np.iinfo(np.uint32).max - head_size
        dictionary_ids = [
            word_to_id.get(word, head_size + xxh3_64_intdigest(word) % n_buckets)
            for word in values(encoded.dictionary)
        ]
        ids = np.array(dictionary_ids, np.uint32)[values(encoded.indices)]
        terminated_ids = np.insert(ids, np.cumsum(counts), word_to_id[END_TOKEN])
        yield batch["doc_id"], terminated_ids, counts + 1, words.filter(
            ids >= head_size
        )


def _encode_batches(
    batches: Iterator[pa.RecordBatch], head: Broadcast
) -> Iterator[Columns]:
    for doc_ids, ids, lengths, _ in _tokenize_batches(batches, head):
        yield [
            doc_ids,
            [tokens.tobytes() for tokens in np.split(ids, start_offsets(lengths)[1:])],
        ]


def _score_batches(
    batches: Iterator[pa.RecordBatch], head: Broadcast, model: Broadcast
) -> Iterator[Columns]:
    masses = model.value[0]
    softmax = FactoredSoftmax(*model.value)
    head_log_masses = np.append(np.log10(masses[:-1]), 0)
    for doc_ids, ids, lengths, rare_words in _tokenize_batches(batches, head):
        log_masses = head_log_masses.take(ids, mode="clip")
        token_metrics = log_masses > 0, log_masses, softmax.log10_lift(ids, lengths)
        sums = [
            np.add.reduceat(metric, start_offsets(lengths)) for metric in token_metrics
        ]
        rare_per_doc = to_list_array(
            rare_words, np.add.reduceat(ids >= len(masses) - 1, start_offsets(lengths))
        )
        yield [doc_ids, lengths, *sums, rare_per_doc]


def _aggregate_event_counts(encoded: DataFrame, model: Broadcast) -> np.ndarray:
    """Sum each weight's observed and expected event counts over the documents into a flat array."""
    schema = "block int, counts binary"
    partial_counts = map_partitions(
        encoded.select("ids"), partial(_count_events, model=model), schema
    )
    total = map_partitions(
        partial_counts.repartition("block"), _sum_blocks, schema
    ).toArrow()
    return np.frombuffer(
        b"".join(total.sort_by("block")["counts"].to_pylist()), np.float32
    )


def _count_events(
    batches: Iterator[pa.RecordBatch], model: Broadcast
) -> Iterator[Columns]:
    softmax = FactoredSoftmax(*model.value)
    counts = np.zeros((2, *softmax.weights.shape), np.float32)
    for batch in batches:
        encoded_docs = values(batch["ids"])
        lengths = np.fromiter(map(len, encoded_docs), np.int64) // 4
        softmax.add_counts(
            np.frombuffer(b"".join(encoded_docs), np.uint32), lengths, counts
        )
    for block_id, block in enumerate(counts.reshape(_GRADIENT_BLOCKS, -1)):
        yield [[block_id], [block.tobytes()]]


def _sum_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    totals = {}
    for batch in batches:
        for block_id, block in zip(
            batch["block"].to_pylist(), values(batch["counts"]), strict=True
        ):
            totals[block_id] = totals.get(block_id, np.float64(0)) + np.frombuffer(
                block, np.float32
            )
    for block_id, total in totals.items():
        yield [[block_id], [total.astype(np.float32).tobytes()]]
