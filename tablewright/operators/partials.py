"""Reduce a DataFrame to a small NumPy array by merging per-batch Arrow summaries.

Intended for dense linear algebra, where one matrix product per batch replaces thousands of SQL
aggregates. Summaries are merged with a tree reduction, which bounds the fan-in of each step.
"""

from __future__ import annotations

import io
import math
from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SummarizeFn = Callable[[pa.RecordBatch], np.ndarray]
MergeFn = Callable[[np.ndarray, np.ndarray], np.ndarray]

FAN_IN = 32
_SCHEMA = "slot long, summary binary"


def as_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert a non-empty column of equal-length double arrays to a matrix; nulls become NaN."""
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_vectors(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array; the inverse of ``as_matrix``."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def reduce_to_array(
    df: DataFrame, summarize: SummarizeFn, merge: MergeFn = np.add
) -> np.ndarray:
    """Return the merged summary of all batches. Raises ``ValueError`` if ``df`` is empty."""
    summaries = sorted(_tree_reduce_summaries(df, summarize, merge).collect())
    if not summaries:
        raise ValueError("the table has no rows")
    return reduce(merge, (_deserialize_summary(row.summary) for row in summaries))


def reduce_to_table(
    df: DataFrame,
    summarize: SummarizeFn,
    merge: MergeFn,
    initial: np.ndarray,
    finalize: Callable[[np.ndarray], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Build a DataFrame by applying ``finalize`` to the merged summary (``initial`` if no rows)."""

    def merge_and_finalize(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        rows = [row for batch in batches for row in batch.to_pylist()]
        yield finalize(reduce(merge, _iter_sorted_summaries(rows), initial))

    # The final task receives at most ``FAN_IN`` summaries.
    return (
        _tree_reduce_summaries(df, summarize, merge)
        .repartition(1)
        .mapInArrow(merge_and_finalize, schema)
    )


def _tree_reduce_summaries(
    df: DataFrame, summarize: SummarizeFn, merge: MergeFn
) -> DataFrame:
    """Reduce to at most ``FAN_IN`` summaries, in partition order for deterministic rounding."""

    def summarize_partition(
        batches: Iterable[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        summaries = (summarize(batch) for batch in batches if batch.num_rows)
        first = next(summaries, None)
        if first is not None:
            summary = _serialize_summary(reduce(merge, summaries, first))
            yield pa.record_batch(
                {"slot": [TaskContext.get().partitionId()], "summary": [summary]}
            )

    def merge_group(key: tuple[pa.Scalar, ...], group: pa.Table) -> pa.Table:
        summary = _serialize_summary(
            reduce(merge, _iter_sorted_summaries(group.to_pylist()))
        )
        return pa.table({"slot": [key[0].as_py()], "summary": [summary]})

    summaries = df.mapInArrow(summarize_partition, _SCHEMA)
    num_summaries = df.rdd.getNumPartitions()
    while num_summaries > FAN_IN:
        groups = summaries.groupBy(F.floor(F.col("slot") / FAN_IN))
        summaries = groups.applyInArrow(merge_group, _SCHEMA)
        num_summaries = math.ceil(num_summaries / FAN_IN)
    return summaries


def _iter_sorted_summaries(rows: list[dict]) -> Iterator[np.ndarray]:
    return (
        _deserialize_summary(row["summary"])
        for row in sorted(rows, key=lambda row: row["slot"])
    )


def _serialize_summary(summary: np.ndarray) -> bytes:
    buffer = io.BytesIO()
    np.save(buffer, summary, allow_pickle=False)
    return buffer.getvalue()


def _deserialize_summary(data: bytes) -> np.ndarray:
    return np.load(io.BytesIO(data), allow_pickle=False)
