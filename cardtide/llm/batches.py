"""Helpers for the Arrow batches that Spark passes to Python workers."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession

from cardtide.session import configure_worker_pythonpath

_SLICE_BYTES = 5 << 20
_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 << 20


def prepare_workers(spark: SparkSession) -> None:
    """Make this package importable on Python workers and cap the Arrow batch size unless it is already set.

    With the default batch size, several copies of 10,000 full texts would be held outside the executor heap.
    """
    configure_worker_pythonpath(spark)
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def slice_by_size(sizes: pa.Array, limit: int) -> Iterator[slice]:
    """Split rows into contiguous slices whose total size is less than ``limit`` plus the size of one row."""
    cumulative_sizes = np.cumsum(sizes.to_numpy(), dtype=np.int64)
    boundaries = np.flatnonzero(np.diff(cumulative_sizes // limit)) + 1
    return (
        slice(start, stop)
        for start, stop in pairwise([0, *boundaries.tolist(), len(sizes)])
    )


def split_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks with a few megabytes of ``text`` each to bound task memory usage."""
    for batch in batches:
        for row_slice in slice_by_size(pc.binary_length(batch["text"]), _SLICE_BYTES):
            yield batch[row_slice]
            pa.default_memory_pool().release_unused()


def parent_indices_to_offsets(parent_indices: np.ndarray, num_rows: int) -> pa.Array:
    """Convert ``parent_indices``, which must be non-decreasing, to Arrow list offsets."""
    return pa.array(
        np.searchsorted(parent_indices, np.arange(num_rows + 1)), pa.int32()
    )


def get_parent_indices(lists: pa.ListArray) -> np.ndarray:
    """Return the parent row index of each element in ``lists.flatten()``."""
    return np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))


def sum_by_row(
    parent_indices: np.ndarray, values: np.ndarray, num_rows: int
) -> np.ndarray:
    """Sum integer ``values`` by parent row index."""
    return np.bincount(parent_indices, values, minlength=num_rows).astype(np.int64)


def split_words(texts: pa.Array) -> pa.ListArray:
    """Split each text on ASCII whitespace, dropping empty strings."""
    parts = pc.ascii_split_whitespace(texts.cast(pa.string()))
    is_word = pc.binary_length(parts.values).to_numpy() > 0
    offsets = parts.offsets.to_numpy()
    num_empty_before = np.searchsorted(np.flatnonzero(~is_word), offsets)
    return pa.ListArray.from_arrays(
        pa.array(offsets - num_empty_before, pa.int32()), parts.values.filter(is_word)
    )
