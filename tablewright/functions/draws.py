"""Deterministic pseudorandom numbers derived from a seed and a row key.

``F.rand`` depends on partitioning and row order, so a retried task may produce different values.
These functions are hash-based and give the same result for any ordering, partitioning or retry.
``stream`` names an independent random stream, so two uses of the same seed and key are
uncorrelated.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName

_MANTISSA_BITS = 53


def random_long(keys: Sequence[ColumnOrName], seed: int, stream: str) -> Column:
    """Sample uniformly from the full range of 64-bit integers."""
    return F.xxhash64(F.lit(f"{stream}:{seed}"), *keys)


def uniform(keys: Sequence[ColumnOrName], seed: int, stream: str) -> Column:
    """Sample uniformly from ``[0, 1)``."""
    mantissa = F.shiftrightunsigned(
        random_long(keys, seed, stream), 64 - _MANTISSA_BITS
    )
    return mantissa / float(2**_MANTISSA_BITS)


def normal(keys: Sequence[ColumnOrName], seed: int, stream: str) -> Column:
    """Sample from the standard normal distribution using the Box-Muller transform."""
    radius = F.sqrt(-2 * F.log1p(-uniform(keys, seed, f"{stream}/radius")))
    return radius * F.cos(math.tau * uniform(keys, seed, f"{stream}/angle"))
