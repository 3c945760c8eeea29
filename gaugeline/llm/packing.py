"""Pack tokenized documents into training sequences using first-fit decreasing.

A document is split only if it exceeds the sequence capacity. The pieces are hash-partitioned into
groups of bounded size, and each group is packed independently: longest piece first, into the first
sequence with enough space, which a tournament tree finds in logarithmic time (Johnson, "Fast
algorithms for bin packing", 1974). All groups have the same length distribution, so this wastes
little more space than packing globally.
"""

import os
from collections.abc import Iterator, Sequence
from functools import partial
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugeline.llm.batches import Columns, rows_to_columns, map_partitions
from gaugeline.llm.corpus import prepare_texts
from gaugeline.llm.tokenizing import WordwiseTokenizer

DEFAULT_TOKENIZER = "byte_bpe_50k.json"

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, ids binary, doc_tokens bigint"
)
_TOKEN_ID_DTYPE = np.dtype("<u4")
_TOKENIZE_CHUNK_BYTES = 40 * 1024 * 1024


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str | None = None,
    capacity: int = 1024,
    end_id: int = 0,
    group_pieces: int = 8192,
    seed: int = 0,
) -> DataFrame:
    """Tokenize documents, split them into pieces and assign each piece a sequence and offset.

    ``end_id`` is appended to every document, so a null or empty text produces only that token.
    Texts are never truncated. Pieces of equal length are ordered by ``doc_id`` and ``start``, so
    the result does not depend on partitioning. Rows with a null id are dropped, duplicate rows
    count once, extra columns are ignored, and empty input returns no rows.

    Args:
        docs: DataFrame with ``doc_id`` and ``text`` columns.
        tokenizer_file: Path to a ``tokenizers`` definition on the driver. Defaults to
            :data:`DEFAULT_TOKENIZER` in the ``TOKENIZER_DIR`` directory.
        capacity: Maximum number of tokens per sequence.
        end_id: End-of-document token id.
        group_pieces: Upper bound on the expected number of pieces per packing group.
        seed: Hash seed used to assign pieces to groups.

    Returns:
        One row per piece with ``doc_id``; ``start`` and ``length`` within the document's
        ``doc_tokens`` tokens; ``ids``, encoded as little-endian uint32; ``sequence_id``, which is
        unique but not consecutive; and the ``offset`` in that sequence.
    """
    if capacity < 1 or group_pieces < 1:
        raise ValueError("capacity and group_pieces must be positive")
    path = tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER)
    definition = docs.sparkSession.sparkContext.broadcast(Path(path).read_text("utf-8"))
    texts = prepare_texts(docs)
    # Each token covers at least one byte, so this bounds the piece count without tokenizing.
    max_pieces = (
        texts.agg(F.sum(F.floor(F.octet_length("text") / capacity) + 1)).first()[0] or 0
    )
    group_id = F.pmod(
        F.xxhash64("doc_id", "start", F.lit(seed)), max_pieces // group_pieces + 1
    )
    tokenize_partition = partial(
        _tokenize_and_split, definition=definition, capacity=capacity, end_id=end_id
    )

    def pack_group(pieces: pa.Table) -> pa.Table:
        doc_ids, starts, lengths = (
            pieces[name].to_numpy() for name in ("doc_id", "start", "length")
        )
        order = np.lexsort((starts, doc_ids, -lengths))
        assignments = np.empty((2, len(order)), np.int64)
        assignments[:, order] = np.transpose(
            first_fit(lengths[order].tolist(), capacity)
        )
        sequence_ids = (pieces["group"][0].as_py() << 32) + assignments[0]
        packed = pieces.drop_columns("group").append_column(
            "sequence_id", pa.array(sequence_ids)
        )
        return packed.append_column("offset", pa.array(assignments[1]))

    return (
        map_partitions(texts, tokenize_partition, _PIECE_SCHEMA)
        .withColumn("group", group_id)
        .groupBy("group")
        .applyInArrow(pack_group, f"{_PIECE_SCHEMA}, sequence_id bigint, offset bigint")
    )


def assemble_sequences(
    pieces: DataFrame, capacity: int = 1024, pad_id: int = 0
) -> DataFrame:
    """Concatenate the pieces from :func:`pack_documents` into training sequences.

    Each sequence is padded to ``capacity`` unless its length is a power of two. The result has
    ``sequence_id``, the padded ``ids``, and the ``doc_ids`` and ``lengths`` of its pieces in order.
    """
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    sequences = pieces.groupBy("sequence_id").agg(
        sorted_pieces.alias("parts"), F.sum("length").alias("used")
    )
    padded_length = F.when(F.bit_count("used") == 1, F.col("used")).otherwise(capacity)
    padded_ids = F.rpad(
        F.aggregate(
            "parts.ids", F.lit(b""), lambda acc, piece_ids: F.concat(acc, piece_ids)
        ),
        (padded_length * _TOKEN_ID_DTYPE.itemsize).cast("int"),
        F.lit(np.array(pad_id, _TOKEN_ID_DTYPE).tobytes()),
    )
    return sequences.select(
        "sequence_id",
        padded_ids.alias("ids"),
        F.col("parts.doc_id").alias("doc_ids"),
        F.col("parts.length").alias("lengths"),
    )


def first_fit(lengths: Sequence[int], capacity: int) -> list[tuple[int, int]]:
    """Assign each length, in order, to the first bin it fits and return ``(bin, offset)`` pairs.

    Each tree leaf stores a bin's free space, and each internal node the maximum of its children.
    """
    num_leaves = 1 << (len(lengths) - 1).bit_length()
    free_space = [capacity] * (2 * num_leaves)
    assignments = []
    for length in lengths:
        node = 1
        while node < num_leaves:
            node = 2 * node + (free_space[2 * node] < length)
        assignments.append((node - num_leaves, capacity - free_space[node]))
        free_space[node] -= length
        while node > 1 and free_space[node // 2] != (
            max_free := max(free_space[node], free_space[node ^ 1])
        ):
            node //= 2
            free_space[node] = max_free
    return assignments


def _take_batches(
    batches: Iterator[pa.RecordBatch], target_bytes: int
) -> list[pa.RecordBatch]:
    chunk, total_bytes = [], 0
    while total_bytes < target_bytes and (batch := next(batches, None)):
        chunk.append(batch)
        total_bytes += batch.nbytes
    return chunk


def _tokenize_and_split(
    batches: Iterator[pa.RecordBatch], definition: Broadcast, capacity: int, end_id: int
) -> Iterator[Columns]:
    tokenizer = None
    while chunk := _take_batches(batches, _TOKENIZE_CHUNK_BYTES):
        tokenizer = tokenizer or WordwiseTokenizer(definition.value)
        encoded_batches = tokenizer.encode([batch["text"] for batch in chunk])
        for batch, encoded_texts in zip(chunk, encoded_batches, strict=True):
            pieces = []
            for doc_id, text_ids in zip(
                batch["doc_id"].to_pylist(), encoded_texts, strict=True
            ):
                token_ids = np.append(text_ids, np.uint32(end_id)).astype(
                    _TOKEN_ID_DTYPE, copy=False
                )
                for start in range(0, len(token_ids), capacity):
                    piece = token_ids[start : start + capacity]
                    pieces.append(
                        (doc_id, start, len(piece), piece.tobytes(), len(token_ids))
                    )
            yield rows_to_columns(pieces)
