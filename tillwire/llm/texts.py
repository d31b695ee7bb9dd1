"""Utilities for passing full texts to Spark tasks and processing them in bounded-size chunks."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillwire.functions.text import ascii_lower
from tillwire.operators.sizing import repartition_small_input
from tillwire.session import register_pickle_by_value

# Space, tab, line feed, vertical tab, form feed and carriage return.
WHITESPACE = " \t\n\v\f\r"
# A task's working memory is a small multiple of this size or of its longest text, whichever is larger.
CHUNK_BYTES = 2 * 2**20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_SIZE = "6m"


def prepare_text_tasks() -> None:
    """Register the package for pickling by value, and lower the Arrow batch size unless it is already configured.

    Spark's default suits narrow rows. Each batch of texts is held in several copies in the executor's off-heap memory.
    """
    register_pickle_by_value()
    conf = SparkSession.active().conf
    if conf.get(_BATCH_SETTING, None) is None:
        conf.set(_BATCH_SETTING, _BATCH_SIZE)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null ``text`` with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return F.make_valid_utf8(F.coalesce(text, F.lit("")))


def lower_hex(value: Column | str) -> Column:
    """Format a numeric or binary column as lowercase hexadecimal."""
    return ascii_lower(F.hex(value))


def select_texts_with_id(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and sanitized ``text`` from rows with a non-null id."""
    return docs.filter("doc_id IS NOT NULL").select(
        F.col("doc_id").cast("bigint"), sanitize_text().alias("text")
    )


def distribute_texts(docs: DataFrame) -> DataFrame:
    """Apply ``select_texts_with_id``, repartitioning across cores if the input is too small for file splitting."""
    return repartition_small_input(select_texts_with_id(docs), ["doc_id"])


def _iter_chunk_slices(values: pa.Array) -> Iterator[slice]:
    sizes = pc.binary_length(values).fill_null(0).to_numpy()
    boundaries = (
        np.flatnonzero(np.diff(np.cumsum(sizes, dtype=np.int64) // CHUNK_BYTES)) + 1
    )
    return map(slice, [0, *boundaries], [*boundaries, len(values)])


def iter_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text"
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with about ``CHUNK_BYTES`` of ``column`` each. Individual values are never split."""
    return (
        batch[bounds]
        for batch in batches
        if len(batch)
        for bounds in _iter_chunk_slices(batch[column])
    )


def chunked_udf(
    prepare: Callable[[], Callable[[pa.Array], pa.Array]], return_type: str
) -> Callable[[Column], Column]:
    """Create an Arrow UDF that processes one text or binary column in chunks.

    Each task calls ``prepare`` once and applies the returned function to every chunk.
    """

    def process_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        transform = prepare()
        return (
            transform(values[bounds])
            for values in batches
            for bounds in _iter_chunk_slices(values)
        )

    prepare_text_tasks()
    return F.arrow_udf(process_batches, return_type)


def unpack(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a zero-copy view of the values' contiguous bytes, and the ``len(values) + 1`` offsets delimiting them."""
    values = values.cast(pa.large_binary()).fill_null(b"")
    _, offsets_buffer, data = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def pack(data: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    """Build a binary array from the slices of ``data`` between consecutive ``offsets``. Inverse of ``unpack``."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, buffers)


def concat_ranges(values: pa.Array, bounds: np.ndarray) -> pa.BinaryArray:
    """Concatenate the ``values`` between consecutive ``bounds``, which are element indices, not byte offsets."""
    data, offsets = unpack(values)
    return pack(data, offsets[bounds])
