"""Helpers for converting between Arrow and NumPy in chunks, to bound per-task memory usage."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName

CHUNK_SIZE = 2**20
BATCH_BYTES = 7 * 2**20
_BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Cap the size of Arrow batches sent to Python, unless the session already sets a limit.

    With Spark's default of 64 MB, each task uses hundreds of megabytes outside the JVM heap.
    """
    if spark.conf.get(_BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(_BATCH_BYTES_CONFIG_KEY, BATCH_BYTES)


def chunk_ranges(sizes: np.ndarray, limit: int) -> Iterator[tuple[int, int]]:
    """Split items into index ranges whose total size exceeds ``limit`` by at most one item."""
    chunk_ids = (np.cumsum(sizes) - sizes) // limit
    return pairwise([*np.flatnonzero(run_start_mask(chunk_ids)).tolist(), len(sizes)])


def pieces(
    batches: Iterable[pa.RecordBatch], limit: int = CHUNK_SIZE
) -> Iterator[pa.RecordBatch]:
    """Split batches at row boundaries into chunks with about ``limit`` bytes of ``text`` each."""
    for batch in batches:
        for start, end in chunk_ranges(_lengths(batch["text"]), limit):
            yield batch.slice(start, end - start)


def apply_in_chunks(
    function: Callable[[pa.Array], pa.Array],
    column: ColumnOrName,
    result_type: str,
    limit: int = CHUNK_SIZE,
) -> Column:
    """Apply ``function`` to a string or array column as an Arrow UDF, one chunk at a time."""

    def apply(arrays: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for array in arrays:
            for start, end in chunk_ranges(_lengths(array), limit):
                yield function(array.slice(start, end - start))

    apply.__name__ = function.__name__
    limit_arrow_batch_size(SparkSession.active())
    return F.arrow_udf(apply, result_type)(column)


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """Yield one batch per value of the integer column ``key``. Rows must be sorted by ``key``."""

    def iter_runs() -> Iterator[tuple[int, pa.RecordBatch]]:
        for batch in batches:
            keys = batch[key].to_numpy()
            for start, end in pairwise(
                [*np.flatnonzero(run_start_mask(keys)), len(keys)]
            ):
                yield keys[start], batch.slice(start, end - start)

    for _, parts in groupby(iter_runs(), key=lambda run: run[0]):
        yield pa.concat_batches([part for _, part in parts])


def run_start_mask(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    is_run_start = np.ones(len(values), bool)
    is_run_start[1:] = values[1:] != values[:-1]
    return is_run_start


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each item, followed by the end offset of the last one."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each ``(start, size)`` pair."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def to_list_array(values: np.ndarray | pa.Array, offsets: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list offsets."""
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), values)


def flat(lists: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the length of each list."""
    return (
        lists.flatten().to_numpy(),
        pc.list_value_length(lists).fill_null(0).to_numpy(),
    )


def _lengths(array: pa.Array) -> np.ndarray:
    length_fn = (
        pc.list_value_length if pa.types.is_list(array.type) else pc.binary_length
    )
    return length_fn(array).fill_null(0).to_numpy().astype(np.int64) + 1
