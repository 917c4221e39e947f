"""Exact quantiles for groups of any size."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.numeric import interpolate
from tablewright.functions.vectors import tile
from tablewright.operators.series import with_series_columns
from tablewright.operators.sketches import SHARD, with_shard
from tablewright.operators.skew import MAX_HOT_KEYS, join_per_key_values

QUARTILES = {"q25": 0.25, "q50": 0.5, "q75": 0.75}

# The sketch's relative rank error is 1 / accuracy; brackets extend three times that on each side.
_SKETCH_ACCURACY = 2_000
_BRACKET_MARGIN = 3 / _SKETCH_ACCURACY


def quantiles(
    df: DataFrame,
    value: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    *,
    few_groups: bool = False,
) -> DataFrame:
    """Return one row per group with non-null values and one column per named probability ``p``.

    Quantiles are exact and interpolated linearly at position ``(n - 1) * p`` of the sorted values.
    ``F.percentile`` would hold all distinct values of a group in one task's memory. Instead, the
    distinct values are counted, sorted across tasks and selected by cumulative count.

    With ``few_groups``, an approximate sketch first brackets each quantile, so most values are
    aggregated map-side and never shuffled. The result is the same.
    """
    values = df.select(*by, F.col(value).cast("double").alias("_value")).dropna(
        subset=["_value"]
    )
    if few_groups or not by:
        values = _collapse_outside_brackets(values, by, sorted(probabilities.values()))
    ranked = with_series_columns(
        values.groupBy(*by, "_value").agg(F.count("*").alias("_tied")),
        by,
        ["_value"],
        lambda series: {
            "_through": series.running_total("_tied"),
            "_n": series.total("_tied"),
        },
    )
    quantile_columns = [
        _interpolate_quantile(p).alias(name) for name, p in probabilities.items()
    ]
    return ranked.groupBy(*by, "_n").agg(*quantile_columns).drop("_n")


def _interpolate_quantile(probability: float) -> Column:
    # Use integer arithmetic to avoid floating-point error in positions such as (n - 1) * 3/5.
    ratio = Fraction(probability).limit_denominator(1_000_000)
    scaled_position = (F.col("_n") - 1) * ratio.numerator
    index = F.call_function("div", scaled_position, F.lit(ratio.denominator))
    fraction = scaled_position % ratio.denominator / ratio.denominator
    lower, upper = (
        F.min(F.when(F.col("_through") > position, F.col("_value")))
        for position in (index, index + F.ceil(fraction))
    )
    return interpolate(lower, upper, fraction)


def _collapse_outside_brackets(
    values: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Clamp each value outside all quantile brackets to a bracket boundary.

    Clamping never moves a value past a quantile, so the values at the target ranks are unchanged.
    """
    value, bounds = F.col("_value"), F.col("_ends")
    clamped = F.when(bounds.isNull(), value)
    for lower_index in range(0, 2 * len(probabilities), 2):
        clamped = clamped.when(
            value < bounds[lower_index], bounds[max(lower_index - 1, 0)]
        )
        clamped = clamped.when(value <= bounds[lower_index + 1], value)
    clamped = clamped.otherwise(F.element_at(bounds, -1))
    brackets = _estimate_brackets(values, by, probabilities)
    bracketed = join_per_key_values(
        values, F.broadcast(brackets) if by else brackets, by
    )
    return bracketed.select(*by, clamped.alias("_value"))


def _estimate_brackets(
    values: DataFrame, by: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return ``_ends`` per group: alternating inclusive lower and upper bounds for each quantile.

    A group's quantile lies between the minimum and maximum of its per-shard quantiles. Only the
    ``MAX_HOT_KEYS`` largest groups get brackets; the others are sorted in full.
    """
    margins = (-_BRACKET_MARGIN, _BRACKET_MARGIN)
    ranks = [
        min(max(p + margin, 0.0), 1.0) for p in probabilities for margin in margins
    ]
    approx_bounds = F.percentile_approx("_value", ranks, _SKETCH_ACCURACY)
    # In a small shard the margin is less than one rank, so a bracket could miss its quantile.
    full_range = tile(F.array(F.min("_value"), F.max("_value")), len(probabilities))
    bounds = F.when(F.count("*") >= 2 * _SKETCH_ACCURACY, approx_bounds).otherwise(
        full_range
    )
    merged_bounds = [
        (F.max if i % 2 else F.min)(F.col("_ends")[i]) for i in range(len(ranks))
    ]
    shards = with_shard(values).groupBy(*by, SHARD)
    per_shard = shards.agg(bounds.alias("_ends"), F.count("*").alias("_n"))
    groups = per_shard.groupBy(*by).agg(
        F.array(*merged_bounds).alias("_ends"), F.sum("_n").alias("_n")
    )
    return groups.orderBy(F.desc("_n")).limit(MAX_HOT_KEYS).drop("_n")
