"""Deterministic permutations, samples and splits with exact sizes.

``keys`` must uniquely identify a row. The same seed and keys give the same result regardless of
partitioning.
"""

from __future__ import annotations

import math
from bisect import bisect_left
from collections.abc import Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.draws import random_long
from tablewright.operators.ordering import number_rows
from tablewright.operators.ranking import top_k_per_group

# Each pass of the threshold search counts the random draws in ``2 ** _BITS_PER_PASS`` buckets.
_BITS_PER_PASS = 12


def fraction_to_count(count: int, fraction: float) -> int:
    """Return ``ceil(fraction * count)`` using exact decimal arithmetic, so 0.1 of 30 is 3."""
    return math.ceil(Fraction(str(fraction)) * count)


def shuffle_rows(
    df: DataFrame, keys: Sequence[str], seed: int, name: str = "position"
) -> DataFrame:
    """Add each row's 0-based position in a uniform random permutation."""
    return number_rows(df, [random_long(keys, seed, "shuffle"), *keys], name).rows


def random_subset(
    df: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows (all, if fewer) without replacement and without shuffling ``df``."""
    return df.filter(
        _build_smallest_draws_filter(df, random_long(keys, seed, "subset"), size)
    )


def sample_rows(
    df: DataFrame, keys: Sequence[str], size: int, seed: int, name: str = "draw_no"
) -> DataFrame:
    """Return a ``random_subset`` with its rows numbered from 0 in random order."""
    return shuffle_rows(random_subset(df, keys, size, seed), keys, seed, name)


def sample_with_replacement(
    df: DataFrame, keys: Sequence[str], size: int, seed: int, name: str = "draw_no"
) -> DataFrame:
    """Sample ``size`` rows uniformly with replacement, numbered from 0."""
    numbered = number_rows(df, keys, "_position")
    random_position = F.pmod(
        random_long([name], seed, "resample"), max(numbered.count, 1)
    )
    draws = (
        df.sparkSession.range(size).toDF(name).withColumn("_position", random_position)
    )
    return numbered.rows.join(draws, "_position").drop("_position")


def sample_per_group(
    df: DataFrame,
    keys: Sequence[str],
    by: Sequence[str],
    size: int,
    seed: int,
    name: str = "draw_no",
) -> DataFrame:
    """Sample ``size`` rows per group (all, if fewer) without replacement, numbered from 0."""
    with_draws = df.withColumn("_draw", random_long(keys, seed, "group sample"))
    sampled = top_k_per_group(with_draws, by, ["_draw", *keys], size, name)
    return sampled.withColumn(name, F.col(name) - 1).drop("_draw")


def train_test_split(
    df: DataFrame,
    keys: Sequence[str],
    test_fraction: float,
    seed: int,
    name: str = "is_test",
) -> DataFrame:
    """Flag exactly ``ceil(test_fraction * n)`` random rows without shuffling ``df``."""
    size = fraction_to_count(df.count(), test_fraction)
    return df.withColumn(
        name, _build_smallest_draws_filter(df, random_long(keys, seed, "split"), size)
    )


def _build_smallest_draws_filter(df: DataFrame, draw: Column, size: int) -> Column:
    """Build a predicate that selects the rows with the ``size`` smallest draws.

    The threshold is found by radix selection: count the draws in equal-width buckets, then repeat
    within the bucket that contains it. Draws are uniform, so a trillion rows take four scans of
    the key columns.
    """
    if size <= 0:
        return F.lit(False)
    candidates = df.select(draw.alias("draw"))
    for shift in (*range(64 - _BITS_PER_PASS, 0, -_BITS_PER_PASS), 0):
        bucket = F.shiftright("draw", shift)
        counts = sorted(candidates.groupBy(bucket).count().collect())
        cumulative_counts = list(accumulate(count for _, count in counts))
        index = bisect_left(cumulative_counts, size)
        if index == len(counts):
            return F.lit(True)
        threshold_bucket, count = counts[index]
        if cumulative_counts[index] == size:
            return F.shiftright(draw, shift) <= threshold_bucket
        size -= cumulative_counts[index] - count
        candidates = candidates.filter(bucket == threshold_bucket)
    raise ValueError("rows share a key, so no exact number of them can be drawn")
