"""Helpers for processing Arrow batches in Spark tasks."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

# Intermediate arrays use tens of bytes per byte of text, so limit how much text a task processes at a time.
SLICE_BYTES = 2 << 20
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

# Byte lookup table: lowercases ASCII letters, maps other ASCII bytes to a space, and leaves non-ASCII bytes unchanged.
LETTER_BYTES = np.frombuffer(
    bytes(b if b > 127 or chr(b).isalpha() else 32 for b in range(256)).lower(),
    np.uint8,
)


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to ``SLICE_BYTES``, unless the user has already configured a size.

    By default a text batch can reach 64 MB, and both the JVM and the Python worker hold off-heap copies of it.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, SLICE_BYTES)


def text_slices(texts: pa.Array) -> Iterator[slice]:
    """Split an array into slices of about ``SLICE_BYTES``. Individual texts are never split."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    starts = np.flatnonzero(
        np.diff((np.cumsum(sizes) - sizes) // SLICE_BYTES, prepend=-1)
    )
    return (
        slice(start, stop) for start, stop in pairwise([*starts.tolist(), len(texts)])
    )


def split_batches(
    batches: Iterable[pa.RecordBatch], column: str
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about ``SLICE_BYTES`` of ``column``."""
    return (
        batch[row_slice]
        for batch in batches
        for row_slice in text_slices(batch[column])
    )


def raw_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the data bytes and value offsets of a string or binary array that contains no nulls."""
    values = values.cast(pa.large_binary())
    _, offsets_buffer, data_buffer = values.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def from_bytes(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from data bytes and value ``offsets``. This is the inverse of :func:`raw_bytes`."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def group_values_by_row(
    row_indices: np.ndarray, values: np.ndarray, row_count: int
) -> pa.ListArray:
    """Group ``values`` into one list per row. ``row_indices`` gives each value's row and must be sorted ascending."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32), values
    )


def count_pairs(
    first: np.ndarray, second: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct pairs from two arrays of small non-negative integers, sorted ascending, and their counts."""
    keys, counts = np.unique(first.astype(np.int64) << 32 | second, return_counts=True)
    return keys >> 32, keys & 0xFFFFFFFF, counts
