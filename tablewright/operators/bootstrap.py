"""Bootstrap confidence intervals whose cost does not scale with resamples times rows.

The rows of each group are randomly assigned to a bounded number of buckets and pre-aggregated into
per-bucket sums. The buckets are then resampled instead of the rows (Chamandy et al., "Estimating
Uncertainty for Massive Data Streams", 2012). Every row contributes, the table is scanned once, and
in a small group nearly every row gets its own bucket.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData
from pyspark.sql import functions as F

from tablewright.functions.aggregates import slope
from tablewright.functions.draws import random_long
from tablewright.functions.numeric import clip, interpolate
from tablewright.operators.expand import expand_linspace
from tablewright.operators.grouping import drop_null_keys
from tablewright.operators.partials import as_matrix, as_vectors
from tablewright.operators.skew import join_per_key_values

BUCKETS = 4_096


def bootstrap_means(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    by: Sequence[str] = (),
    *,
    seed: int,
    num_resamples: int = 1_000,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the exact ``n_rows`` and ``mean`` per group, with a percentile interval for the mean.

    ``keys`` must uniquely identify a row. Rows with a null value or group key are dropped.
    """
    buckets = _group_by_bucket(
        drop_null_keys(df, [*by, value_col]), keys, by, seed
    ).agg(
        F.count("*").alias("n"),
        F.sum(value_col).alias("sum"),
        F.min(value_col).alias("min"),
        F.max(value_col).alias("max"),
    )
    exact_aggs = {
        "n_rows": F.sum("n"),
        "mean": F.sum("sum") / F.sum("n"),
        "min": F.min("min"),
        "max": F.max("max"),
    }
    groups = _compute_resample_sums(
        buckets, by, ["n", "sum"], exact_aggs, num_resamples, seed
    )
    groups = _with_confidence_interval(
        groups, lambda sums: sums[1] / sums[0], num_resamples, confidence
    )
    bounds = [
        clip(bound, F.col("min"), F.col("max")).alias(f"ci_{bound}")
        for bound in ("low", "high")
    ]
    return groups.select(*by, "n_rows", "mean", *bounds)


def regression_band(
    df: DataFrame,
    keys: Sequence[str],
    x: str,
    y: str,
    *,
    seed: int,
    num_points: int = 100,
    num_resamples: int = 1_000,
    confidence: float = 0.95,
) -> DataFrame:
    """Return the least-squares fit of ``y`` on ``x`` with a percentile confidence band.

    The fit is evaluated on an evenly spaced grid. ``keys`` must uniquely identify a row. The result
    is empty unless ``x`` has at least two distinct values.
    """
    valid_df = drop_null_keys(df, [x, y])
    fit_stats = valid_df.agg(
        F.count("*").alias("n_rows"),
        F.min(x).alias("_low"),
        F.max(x).alias("_high"),
        F.avg(x).alias("_mean_x"),
        F.avg(y).alias("_mean_y"),
        slope(y, x).alias("_slope"),
    )
    # Centre on the means to avoid catastrophic cancellation in the sums of squares.
    dx = F.col(x) - F.col("_mean_x")
    dy = F.col(y) - F.col("_mean_y")
    terms = {"n": F.lit(1), "x": dx, "y": dy, "xx": dx * dx, "xy": dx * dy}
    buckets = _group_by_bucket(
        join_per_key_values(valid_df, fit_stats, []), keys, [], seed
    ).agg(*(F.sum(term).alias(name) for name, term in terms.items()))
    resampled = _compute_resample_sums(
        buckets, [], list(terms), {}, num_resamples, seed
    )
    fitted = join_per_key_values(resampled, fit_stats, []).filter(F.isnotnull("_slope"))
    grid = expand_linspace(fitted, "_low", "_high", num_points, "point_no", "grid_x")
    grid_dx = F.col("grid_x") - F.col("_mean_x")

    def predict_from_resample(sums: Column) -> Column:
        n, sum_x, sum_y, sum_xx, sum_xy = (sums[i] for i in range(len(terms)))
        ss_x = sum_xx - sum_x * sum_x / n
        # The slope is undefined if x is constant in a resample; use a flat line through its mean.
        resample_slope = F.when(
            ss_x > 1e-12 * sum_xx, F.try_divide(sum_xy - sum_x * sum_y / n, ss_x)
        )
        return (
            F.col("_mean_y")
            + sum_y / n
            + F.zeroifnull(resample_slope) * (grid_dx - sum_x / n)
        )

    return _with_confidence_interval(
        grid, predict_from_resample, num_resamples, confidence
    ).select(
        "point_no",
        "n_rows",
        "grid_x",
        (F.col("_mean_y") + F.col("_slope") * grid_dx).alias("fitted"),
        F.col("low").alias("band_low"),
        F.col("high").alias("band_high"),
    )


def _group_by_bucket(
    df: DataFrame, keys: Sequence[str], by: Sequence[str], seed: int
) -> GroupedData:
    return df.groupBy(
        *by, F.pmod(random_long(keys, seed, "bootstrap"), BUCKETS).alias("_bucket")
    )


def _compute_resample_sums(
    buckets: DataFrame,
    by: Sequence[str],
    sum_cols: Sequence[str],
    exact_aggs: Mapping[str, Column],
    num_resamples: int,
    seed: int,
) -> DataFrame:
    """Return one row per group with ``exact_aggs`` and the ``sum_cols`` totals of each resample."""

    @F.arrow_udf("array<array<double>>")
    def resample(groups: pa.Array, seeds: pa.Array) -> pa.Array:
        totals = []
        for group, group_seed in zip(groups, seeds.to_numpy().view(np.uint64)):
            values = as_matrix(group.values)
            rng = np.random.default_rng(group_seed)
            num_buckets = len(values)
            indices = rng.integers(num_buckets, size=(num_resamples, num_buckets))
            totals.append(
                np.column_stack([column[indices].sum(axis=1) for column in values.T])
            )
        offsets = np.arange(len(groups) + 1, dtype=np.int32) * num_resamples
        return pa.ListArray.from_arrays(offsets, as_vectors(np.concatenate(totals)))

    # collect_list is safe here because each group has at most ``BUCKETS`` rows.
    bucket_struct = F.struct(
        "_bucket", F.array(*sum_cols).cast("array<double>").alias("sums")
    )
    groups = buckets.groupBy(*by).agg(
        F.sort_array(F.collect_list(bucket_struct))["sums"].alias("_sums"),
        *(agg.alias(name) for name, agg in exact_aggs.items()),
    )
    resample_sums = resample("_sums", random_long(by, seed, "bootstrap draws"))
    return (
        groups.filter(F.size("_sums") > 0)
        .withColumn("resamples", resample_sums)
        .drop("_sums")
    )


def _with_confidence_interval(
    df: DataFrame,
    estimator: Callable[[Column], Column],
    num_resamples: int,
    confidence: float,
) -> DataFrame:
    """Add ``low`` and ``high``, the percentile interval bounds of the per-resample estimates."""

    def percentile(probability: float) -> Column:
        index, fraction = divmod((num_resamples - 1) * probability, 1)
        lower, upper = (
            F.get("_estimates", min(int(index) + n, num_resamples - 1)) for n in (0, 1)
        )
        return interpolate(lower, upper, F.lit(fraction))

    with_estimates = df.withColumn(
        "_estimates", F.sort_array(F.transform("resamples", estimator))
    )
    bounds = {
        "low": percentile((1 - confidence) / 2),
        "high": percentile((1 + confidence) / 2),
    }
    return with_estimates.withColumns(bounds)
