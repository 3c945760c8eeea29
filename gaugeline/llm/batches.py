"""Running array code over a DataFrame in slices of bounded size."""

from collections.abc import Callable, Iterable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

BATCH_BYTES = 2 * 1024 * 1024
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Columns = Sequence[Sequence | np.ndarray | pa.Array]


def map_partitions(
    frame: DataFrame,
    work: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """``mapInArrow`` for ``work`` that gets non-empty batches and yields plain lists of columns.

    Array code needs many times its input in memory. Unless the session sets its own limit on the
    bytes of a batch, it is therefore given that of :data:`BATCH_BYTES`.
    """
    conf = frame.sparkSession.conf
    if conf.get(_BATCH_BYTES_CONF, None) is None:
        conf.set(_BATCH_BYTES_CONF, BATCH_BYTES)
    declared = StructType.fromDDL(schema)
    fields = to_arrow_schema(declared)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for columns in work(batch for batch in batches if batch.num_rows):
            if columns:
                yield pa.record_batch(list(columns), schema=fields)
        pa.default_memory_pool().release_unused()

    run.__name__ = _get_function_name(work)
    return frame.mapInArrow(run, declared)


def map_batches(
    frame: DataFrame, work: Callable[[pa.RecordBatch], Columns], schema: str
) -> DataFrame:
    """:func:`map_partitions` for ``work`` that needs one batch at a time."""

    def each(batches: Iterator[pa.RecordBatch]) -> Iterable[Columns]:
        return map(work, batches)

    each.__name__ = _get_function_name(work)
    return map_partitions(frame, each, schema)


def _get_function_name(work: Callable) -> str:
    """What a step is called in query plans."""
    return getattr(work, "func", work).__name__.lstrip("_")


def rows_to_columns(rows: Iterable[tuple]) -> Columns:
    """Rows turned into columns; none if there are no rows."""
    return [list(column) for column in zip(*rows, strict=True)]


def values(column: pa.Array) -> np.ndarray:
    """A flat column as an array, of Python objects if it holds text or bytes."""
    return column.to_numpy(zero_copy_only=False)


def start_offsets(lengths: np.ndarray) -> np.ndarray:
    """Where each of some runs begins when they are laid end to end."""
    return np.cumsum(lengths) - lengths


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The ranges with these starts and lengths, laid end to end."""
    return np.repeat(starts - start_offsets(lengths), lengths) + np.arange(
        lengths.sum()
    )


def to_list_array(flat: np.ndarray | pa.Array, lengths: np.ndarray) -> pa.ListArray:
    """A flat array cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(
        np.append(0, np.cumsum(lengths)).astype(np.int32), flat
    )


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All texts' words as bytes, with A to Z in lower case, and how many each text has.

    Words are what lies between spaces, tabs, line ends and form feeds.
    """
    parts = pc.ascii_split_whitespace(pc.ascii_lower(pc.ascii_trim_whitespace(texts)))
    words = parts.flatten().cast(pa.binary())
    counts = values(pc.list_value_length(parts)).astype(np.int64)
    present = values(pc.binary_length(words)) > 0
    if present.all():
        return words, counts
    return words.filter(present), counts * present[start_offsets(counts)]
