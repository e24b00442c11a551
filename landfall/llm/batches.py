"""Executor-side helpers for chunking Arrow batches by size and viewing them as NumPy arrays."""

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column
from pyspark.sql import functions as F

# Bytes of text processed per chunk, sized so that intermediate arrays fit in the CPU cache.
CHUNK_BYTES = 1 << 20

Batches = Iterable[pa.RecordBatch]


def chunk_slices(sizes: np.ndarray, max_size: int) -> Iterator[slice]:
    """Yield slices with a total size of at most `max_size`. Oversized items get their own slice."""
    end_offsets = np.cumsum(sizes)
    start = 0
    while start < len(end_offsets):
        max_offset = end_offsets[start] - sizes[start] + max_size
        stop = max(
            start + 1, int(np.searchsorted(end_offsets, max_offset, side="right"))
        )
        yield slice(start, stop)
        start = stop


def text_chunk_slices(texts: pa.Array, max_bytes: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices covering about `max_bytes` of text each. `texts` must not contain nulls."""
    return chunk_slices(pc.binary_length(texts).to_numpy() + 1, max_bytes)


def split_batches_by_size(
    batches: Batches, column: str, max_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches so that each holds about `max_bytes` of a text column, or a single row."""
    for batch in batches:
        for row_slice in text_chunk_slices(batch[column], max_bytes):
            yield batch[row_slice]


def rebatch_by_group(batches: Batches, column: str) -> Iterator[pa.RecordBatch]:
    """Rebatch input sorted by an integer column so that no group spans multiple batches."""
    pending = None
    for batch in filter(len, batches):
        batch = batch if pending is None else pa.concat_batches([pending, batch])
        last_group_start = find_run_boundaries(batch[column].to_numpy())[-2]
        if last_group_start:
            yield batch[:last_group_start]
        pending = batch[last_group_start:]
    if pending is not None:
        yield pending


def apply_text_udf(
    function: Callable[[pa.Array], pa.Array], texts: Column, data_type: str
) -> Column:
    """Apply a vectorised function to a text column as an Arrow UDF, in size-bounded chunks."""

    def apply_in_chunks(values: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [function(values[row_slice]) for row_slice in text_chunk_slices(values)]
        )

    return F.arrow_udf(apply_in_chunks, data_type)(texts)


def find_run_boundaries(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(values) + 1, bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert item lengths to start offsets, followed by the total length."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `range(start, start + length)` for every start and length."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def to_byte_buffer(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a contiguous byte view of a string or binary array, and its value offsets."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from the raw bytes of `values`, split at element (not byte) offsets."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )
