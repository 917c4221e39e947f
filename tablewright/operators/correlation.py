"""Pairwise column correlations, computed over pairwise-complete observations.

Each batch is summarised by four moment matrices. Entry ``[a, b]`` of each covers the rows where
both columns are present. The matrices hold the row count, the mean of ``a``, the sum of squared
deviations of ``a`` (M2), and the sum of products of the deviations of ``a`` and ``b`` (co-moment).
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from tablewright.functions.columns import quoted
from tablewright.operators.partials import as_matrix, reduce_to_table

_SCHEMA = "column_a string, column_b string, n_pairs long, correlation double"
# An M2 below this fraction of the sum of squares has lost too much precision to cancellation.
_CANCELLATION_THRESHOLD = 1e-4


def correlation_matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute Pearson correlations in long format, with ``column_a <= column_b`` by name.

    Null, NaN and infinite values are treated as missing. ``n_pairs`` counts the rows that have both
    values, and the correlation is null if either column is constant over those rows. The input is
    scanned once.
    """
    names = sorted(columns)

    def finalize(moments: np.ndarray) -> pa.RecordBatch:
        count, _, m2, comoment = moments
        a, b = np.triu_indices(len(names))
        denominator = np.sqrt(m2[a, b]) * np.sqrt(m2[b, a])
        is_defined = denominator > 0
        correlations = np.clip(
            comoment[a, b] / np.where(is_defined, denominator, 1.0), -1.0, 1.0
        )
        return pa.record_batch(
            {
                "column_a": pa.array(names).take(a),
                "column_b": pa.array(names).take(b),
                "n_pairs": count[a, b].astype(np.int64),
                "correlation": pa.array(correlations, mask=~is_defined),
            }
        )

    vectors = df.selectExpr(
        f"array({', '.join(f'double({quoted(name)})' for name in names)})"
    )
    zero_moments = np.zeros((4, len(names), len(names)))
    return reduce_to_table(
        vectors, _compute_batch_moments, _merge_moments, zero_moments, finalize, _SCHEMA
    )


def _compute_batch_moments(batch: pa.RecordBatch) -> np.ndarray:
    values = as_matrix(batch.column(0))
    present = np.isfinite(values)
    # Centring on the median keeps the sums small and makes a constant column exactly zero.
    sorted_values = np.sort(np.where(present, values, np.inf), axis=0)
    median = sorted_values[present.sum(axis=0) // 2, np.arange(values.shape[1])]
    median = np.where(np.isfinite(median), median, 0.0)
    shifted = np.where(present, values - median, 0.0)
    mask = present.astype(float)

    count = mask.T @ mask
    sums = shifted.T @ mask
    sum_squares = (shifted * shifted).T @ mask
    offset = sums / np.maximum(count, 1)
    mean = median[:, None] + offset
    m2 = sum_squares - sums * offset
    comoment = shifted.T @ shifted - sums * offset.T

    imprecise = m2 < _CANCELLATION_THRESHOLD * sum_squares
    for a, b in np.argwhere(imprecise | imprecise.T):
        pair = values[:, [a, b]][present[:, a] & present[:, b]]
        shifted_pair = pair - pair[0]
        shifted_mean = shifted_pair.mean(axis=0)
        x, y = (shifted_pair - shifted_mean).T
        mean[a, b], m2[a, b], comoment[a, b] = (
            pair[0, 0] + shifted_mean[0],
            x @ x,
            x @ y,
        )
    return np.stack([count, mean, m2, comoment])


def _merge_moments(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge two sets of moments using the pairwise update of Chan, Golub and LeVeque (1979)."""
    (left_count, left_mean), (right_count, right_mean) = left[:2], right[:2]
    count, _, m2, comoment = left + right
    delta = right_mean - left_mean
    right_weight = right_count / np.maximum(count, 1)
    mean = np.where(left_count == 0, right_mean, left_mean + delta * right_weight)
    weighted_delta = left_count * right_weight * delta
    return np.stack(
        [count, mean, m2 + weighted_delta * delta, comoment + weighted_delta * delta.T]
    )
