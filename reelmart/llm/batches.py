"""Utilities for running NumPy code over Arrow batches of text with bounded memory."""

import ctypes
import pickle
from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

# Kernels need tens of bytes of working memory per byte of text.
CHUNK_BYTES = 1 << 20


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert consecutive segment lengths to start offsets, followed by the final end offset."""
    return np.append(0, np.cumsum(lengths, dtype=np.int64))


def owners(offsets: np.ndarray) -> np.ndarray:
    """Return the segment index of each element."""
    return np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `lengths`."""
    offsets = lengths_to_offsets(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def flatten_bytes(values: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the flat byte buffer of a string or binary array and each value's offset into it."""
    large_binary = values.cast(pa.large_binary())
    _, offsets, data = large_binary.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        large_binary.offset : large_binary.offset + len(large_binary) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def concat_binary_by_offsets(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array with one value per segment, without copying the data."""
    buffers = [None, pa.py_buffer(offsets * values.itemsize), pa.py_buffer(values)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers).cast(
        pa.binary()
    )


def build_list_array(values: pa.Array | np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def build_struct_array(**fields: pa.Array | np.ndarray) -> pa.StructArray:
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def iter_chunk_slices(values: pa.Array, size: int = CHUNK_BYTES) -> Iterator[slice]:
    """Return slices that split an array at value boundaries into chunks of about `size` bytes."""
    starts = lengths_to_offsets(pc.binary_length(values).to_numpy())[:-1]
    boundaries = np.flatnonzero(np.diff(starts // size, prepend=-1)).tolist()
    return (slice(start, end) for start, end in pairwise([*boundaries, len(values)]))


def _release_memory() -> None:
    """Return freed memory to the OS. Otherwise allocators in idle workers retain memory that busy workers need."""
    pa.default_memory_pool().release_unused()
    if malloc_trim := getattr(ctypes.pythonapi, "malloc_trim", None):
        malloc_trim(0)


def iter_row_chunks(
    batches: Iterable[pa.RecordBatch], column: str = "text", size: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Yield the rows of all batches in chunks that hold about `size` bytes of `column`."""
    for batch in batches:
        yield from (
            batch[chunk_slice] for chunk_slice in iter_chunk_slices(batch[column], size)
        )
        _release_memory()


def apply_in_chunks(
    kernel: Callable[[pa.Array], pa.Array],
    values: Column,
    return_type: str,
    size: int = CHUNK_BYTES,
) -> Column:
    """Apply a kernel to a string or binary column in chunks. The kernel must return one result per value."""

    @arrow_udf(return_type)
    def apply_kernel(batch: pa.Array) -> pa.Array:
        chunks = iter_row_chunks([pa.record_batch({"text": batch})], size=size)
        return pa.concat_arrays([kernel(chunk["text"]) for chunk in chunks])

    return apply_kernel(values)


def sum_batch_vectors(
    df: DataFrame, vector_fn: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Sum a fixed-size vector over all batches: first within each partition, then element-wise across partitions."""

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = sum(map(vector_fn, batches), np.zeros(size))
        yield pa.record_batch(
            {"cell": np.flatnonzero(total), "value": total[total != 0]}
        )

    sparse_sums = (
        df.mapInArrow(sum_partition, "cell BIGINT, value DOUBLE")
        .groupBy("cell")
        .sum("value")
        .toArrow()
    )
    return np.bincount(
        *(column.to_numpy() for column in sparse_sums.columns), minlength=size
    ).astype(float)


class _PickleByValue:
    """Wrapper that unpickles as the wrapped value, even on executors that cannot import the value's class."""

    def __init__(self, value: object):
        self._pickled = cloudpickle.dumps(value)

    def __reduce__(self) -> tuple:
        return pickle.loads, (self._pickled,)


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a model of bounded size. Python workers reuse the model and its caches across tasks."""
    return spark.sparkContext.broadcast(_PickleByValue(model))
