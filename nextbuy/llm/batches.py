"""Helpers for running NumPy code on text inside Spark tasks, in batches of a few megabytes."""

from collections.abc import Callable, Hashable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from nextbuy.tasks import settle_worker, ship_package

SLICE_BYTES = 4 * 2**20

Batches = Iterator[pa.RecordBatch]

_worker_cache: dict[Hashable, object] = {}


def get_or_create_cached[Value](key: Hashable, factory: Callable[[], Value]) -> Value:
    """Get or create a large object, such as a tokenizer. Each worker caches one across tasks."""
    if (value := _worker_cache.get(key)) is None:
        _worker_cache.clear()
        value = _worker_cache[key] = factory()
    return value


def release_worker_memory() -> None:
    """Release this worker's cached objects and unused memory before a memory-intensive step."""
    settle_worker()
    _worker_cache.clear()
    pa.default_memory_pool().release_unused()


def map_batches(func: Callable, return_type: str, *cols: Column) -> Column:
    """Apply ``func`` to ``cols`` as an Arrow UDF.

    The first column must be string or binary. It is passed as binary, in slices of about
    ``SLICE_BYTES`` regardless of the session's batch size. ``func`` takes one Arrow array per
    column and must return an array or list of the same length.
    """
    ship_package(SparkSession.active())
    spark_type = DataType.fromDDL(return_type)
    arrow_type = to_arrow_type(spark_type)

    def apply(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        settle_worker()
        for batch in batches:
            arrays = batch.flatten()
            sizes = pc.binary_length(arrays[0]).fill_null(0).to_numpy()
            for row_slice in slice_by_size(sizes, SLICE_BYTES):
                result = func(*(array[row_slice] for array in arrays))
                is_arrow = isinstance(result, pa.Array)
                yield (
                    result.cast(arrow_type)
                    if is_arrow
                    else pa.array(result, arrow_type)
                )
                # Arrow's allocator would otherwise retain freed memory that NumPy cannot use.
                pa.default_memory_pool().release_unused()

    inputs = [cols[0].cast("binary"), *cols[1:]]
    # Mark the UDF nondeterministic so the optimizer does not re-evaluate it for each reference.
    udf = arrow_udf(apply, spark_type).asNondeterministic()
    return udf(
        struct(*(value.alias(f"argument_{n}") for n, value in enumerate(inputs)))
    )


def slice_by_size(sizes: np.ndarray, target_size: int) -> Iterator[slice]:
    """Split items into contiguous slices, each under ``target_size`` plus its last item's size."""
    slice_ids = (np.cumsum(sizes) - sizes) // target_size
    starts = np.flatnonzero(run_start_mask(slice_ids))
    return (
        slice(start, end) for start, end in pairwise([*starts.tolist(), len(sizes)])
    )


def rebatch_by_bytes(
    batches: Batches, target_bytes: int
) -> Iterator[tuple[pa.Table, bool]]:
    """Combine batches into tables of about ``target_bytes``, yielding ``(table, is_last)``."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        if buffered_bytes >= target_bytes:
            yield pa.Table.from_batches(buffer), False
            buffer, buffered_bytes = [], 0
        buffer.append(batch)
        buffered_bytes += batch.nbytes
    if buffer:
        yield pa.Table.from_batches(buffer), True


def flatten_binary_array(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return a binary array's concatenated bytes and value offsets, including the end offset."""
    values = values.cast(pa.large_binary())
    _, offsets, data = values.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a zero-copy binary array from the slices of ``data`` between consecutive offsets."""
    byte_offsets = offsets.astype(np.int64) * data.itemsize
    buffers = [
        None,
        pa.py_buffer(byte_offsets),
        pa.py_buffer(np.ascontiguousarray(data)),
    ]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def sizes_to_offsets(sizes) -> np.ndarray:
    """Convert item sizes to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def run_start_mask(*columns: np.ndarray) -> np.ndarray:
    """Flag the first row and every row that differs from the previous one in any column."""
    is_start = np.ones(len(columns[0]), bool)
    is_start[1:] = np.logical_or.reduce(
        [values[1:] != values[:-1] for values in columns]
    )
    return is_start


def run_offsets(values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the final end offset."""
    return np.append(np.flatnonzero(run_start_mask(values)), len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit values with the bijective SplitMix64 mixing function."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)
