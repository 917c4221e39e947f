"""Operators for 2D paths represented as ordered points."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.geometry import distance, line_distance
from tablewright.functions.numeric import clip, interpolate
from tablewright.operators.grouping import with_group_aggregates
from tablewright.operators.series import Series, with_series_columns
from tablewright.operators.skew import pairs_within_groups

# Tolerance added to both ends of a segment, in units of sample spacing, so that rounding error
# in the cumulative length cannot leave a sample unassigned between two segments.
_SEGMENT_MARGIN = 1e-6


def pairwise_distances(
    points: DataFrame, by: Sequence[str], key: str, x: str, y: str
) -> DataFrame:
    """Return the ``distance`` for each pair of points ``<key>_a`` and ``<key>_b`` in a group."""
    pairs = pairs_within_groups(points.select(*by, key, x, y), by, key)
    pair_distance = distance((f"{x}_a", f"{y}_a"), (f"{x}_b", f"{y}_b"))
    return pairs.select(*by, f"{key}_a", f"{key}_b", pair_distance.alias("distance"))


def with_chord_distance(
    points: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    x: str,
    y: str,
    name: str,
) -> DataFrame:
    """Add each point's distance to the line through its path's endpoints; null if they coincide."""
    sortable_point = F.struct(*order_by, x, y)
    endpoints = {"_first": F.min(sortable_point), "_last": F.max(sortable_point)}
    first, last = ((F.col(endpoint)[x], F.col(endpoint)[y]) for endpoint in endpoints)
    with_endpoints = with_group_aggregates(points, by, endpoints)
    return with_endpoints.withColumn(name, line_distance((x, y), first, last)).drop(
        *endpoints
    )


def resample_paths(
    points: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    x: str,
    y: str,
    num_samples: int,
) -> DataFrame:
    """Resample each path to ``num_samples`` evenly spaced points, including both endpoints.

    The ``along`` column holds the arc length from the start. Samples are generated per segment,
    so a path never has to be collected in a single task.
    """
    if num_samples < 2:
        raise ValueError("a path needs at least two samples")

    def build_segment_columns(series: Series) -> dict[str, Column]:
        previous_point = series.shift(x), series.shift(y)
        length = distance(previous_point, (x, y))
        return {
            "_from_x": F.coalesce(previous_point[0], x),
            "_from_y": F.coalesce(previous_point[1], y),
            "_length": length,
            "_reached": series.running_total(length),
            "_total": series.total(length),
        }

    # The first point has no incoming segment. Keep it as a zero-length one for stationary paths.
    segments = with_series_columns(points, by, order_by, build_segment_columns).filter(
        F.isnull("_length") | (F.col("_length") > 0)
    )
    max_index = num_samples - 1
    total_length = F.col("_total")
    segment_end = F.col("_reached")
    segment_start = segment_end - F.zeroifnull("_length")
    first_index = F.ceil(
        F.try_divide(segment_start, total_length) * max_index - _SEGMENT_MARGIN
    )
    last_index = F.floor(
        F.try_divide(segment_end, total_length) * max_index + _SEGMENT_MARGIN
    )
    first_index = F.greatest(first_index, F.lit(0))
    last_index = F.least(last_index, F.lit(max_index))
    candidates = segments.filter(first_index <= last_index).withColumn(
        "sample_no",
        F.explode(F.sequence(first_index.cast("int"), last_index.cast("int"))),
    )

    arc_length = total_length * F.col("sample_no") / max_index
    fraction = clip(
        F.zeroifnull(F.try_divide(arc_length - segment_start, "_length")), 0.0, 1.0
    )
    overshoot = F.greatest(segment_start - arc_length, arc_length - segment_end)
    return candidates.groupBy(*by, "sample_no").agg(
        F.max(arc_length).alias("along"),
        F.min_by(interpolate("_from_x", x, fraction), overshoot).alias(x),
        F.min_by(interpolate("_from_y", y, fraction), overshoot).alias(y),
    )
