"""Operations on tall dense matrices stored as one array of doubles per row."""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.vectors import cyclic_pairs, is_complete
from tablewright.operators.partials import as_matrix, as_vectors, reduce_to_table

_SINGULAR_VALUES_SCHEMA = (
    "matrix_name string, k int, singular_value double, matrix_rank int"
)


def filter_complete_vectors(
    df: DataFrame, vector_column: str, width: int | None = None
) -> DataFrame:
    """Keep vectors with only finite elements, of length ``width`` if given, cast to doubles."""
    filtered_df = df if width is None else df.filter(F.size(vector_column) == width)
    return filtered_df.filter(is_complete(vector_column)).withColumn(
        vector_column, F.col(vector_column).cast("array<double>")
    )


def outer_product_sums(
    df: DataFrame, vector_column: str, width: int, by: str
) -> DataFrame:
    """Sum the vectors' outer products per non-null group, as ``i``, ``j``, ``v`` cells.

    Each batch is pre-aggregated before the shuffle with one matrix product per group.
    """

    def sum_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            groups = batch.column(by).dictionary_encode()
            vectors = as_matrix(batch.column(vector_column))
            group_ids = groups.indices.to_numpy()
            for group_id in range(len(groups.dictionary)):
                group_vectors = vectors[group_ids == group_id]
                sums = as_vectors((group_vectors.T @ group_vectors).reshape(1, -1))
                yield pa.record_batch(
                    {by: groups.dictionary.slice(group_id, 1), vector_column: sums}
                )

    vectors_df = df.filter(F.isnotnull(by)).select(by, vector_column)
    return (
        vectors_df.mapInArrow(sum_batches, vectors_df.schema)
        .select(by, F.posexplode(vector_column).alias("_place", "v"))
        .groupBy(by, "_place")
        .agg(F.sum("v").alias("v"))
        .select(
            by,
            (F.col("_place") / width).cast("int").alias("i"),
            (F.col("_place") % width).alias("j"),
            "v",
        )
    )


def row_centering_matrix(width: int) -> np.ndarray:
    """Return a projection with the same effect on singular values as mean-centring each row.

    It has ``width - 1`` columns, so the dimension removed by centring is eliminated exactly and
    cannot reappear as rounding error, regardless of the row count.
    """
    return np.linalg.qr(np.ones((width, 1)), mode="complete").Q[:, 1:]


def singular_values(
    df: DataFrame,
    vector_column: str,
    width: int,
    projections: Mapping[str, np.ndarray] | None = None,
    tolerance: float = 1e-10,
) -> DataFrame:
    """Return the ``k``-th largest ``singular_value`` for ``k`` up to ``width``, and ``matrix_rank``.

    ``projections`` maps each ``matrix_name`` to a linear transform of the vectors, and defaults to
    the identity, named ``raw``. Values up to ``tolerance`` are treated as 0. The table is reduced
    in a single pass to the R factor of its QR decomposition, which has the same singular values.
    Using the Gram matrix instead would lose the small singular values to rounding.
    """
    projections = projections or {"raw": np.eye(width)}

    def compute_r_factor(*blocks: np.ndarray) -> np.ndarray:
        return np.linalg.qr(np.vstack(blocks), mode="r")

    def finalize(r_factor: np.ndarray) -> pa.RecordBatch:
        values = np.zeros((len(projections), width))
        for row, projection in zip(values, projections.values()):
            sigma = np.linalg.svd(r_factor @ projection, compute_uv=False)
            row[: len(sigma)] = np.where(sigma > tolerance, sigma, 0.0)
        return pa.record_batch(
            {
                "matrix_name": [name for name in projections for _ in range(width)],
                "k": np.tile(np.arange(1, width + 1, dtype=np.int32), len(projections)),
                "singular_value": values.ravel(),
                "matrix_rank": np.count_nonzero(values, axis=1)
                .astype(np.int32)
                .repeat(width),
            }
        )

    return reduce_to_table(
        df.select(vector_column),
        lambda batch: compute_r_factor(as_matrix(batch.column(0))),
        compute_r_factor,
        np.zeros((0, width)),
        finalize,
        _SINGULAR_VALUES_SCHEMA,
    )


def ring_edges(df: DataFrame, ring_column: str) -> DataFrame:
    """Return the distinct undirected edges (``low``, ``high``) of closed rings, with ``n_uses``.

    Null vertices are skipped, and rings with fewer than two vertices are ignored.
    """
    rings_df = df.select(F.array_compact(ring_column).alias("ring")).filter(
        F.size("ring") >= 2
    )
    edges_df = rings_df.select(F.inline(cyclic_pairs("ring")))
    return edges_df.groupBy("low", "high").agg(F.count("*").alias("n_uses"))
