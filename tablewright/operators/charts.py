"""Summary tables for plotting, computed over the full dataset without sampling."""

from __future__ import annotations

import math
from collections.abc import Sequence
from itertools import combinations_with_replacement

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.aggregates import has_multiple_values
from tablewright.functions.bins import histogram_bin
from tablewright.operators.expand import expand_linspace
from tablewright.operators.grouping import with_group_aggregates, drop_null_keys
from tablewright.operators.quantiles import quantiles
from tablewright.operators.skew import look_up
from tablewright.workspace import materialize

# Bin width, in bandwidths. Values in a bin are replaced by their mean before the kernel is applied,
# which changes each kernel value by less than 0.1%, even in the far tails.
_KDE_BIN_WIDTH = 1 / 512
# Kernel truncation radius, in bandwidths from the nearest grid point. Beyond it, the kernel is
# below 1e-10 of its value at that point.
_KERNEL_CUTOFF = 7


def histogram(df: DataFrame, value_col: str, bins: int) -> DataFrame:
    """Count rows (``n_rows``) per equal-width bin ``[lo, hi)``; the last bin includes the maximum.

    Empty bins are kept. If all values are equal, the range is padded by 0.5 on each side.
    """
    values = drop_null_keys(df, [value_col])
    padding = F.when(has_multiple_values(value_col), 0.0).otherwise(0.5)
    bounds = {"_low": F.min(value_col) - padding, "_high": F.max(value_col) + padding}
    low = F.col("_low")
    high = F.col("_high")
    bin_no = F.col("bin_no")
    counts = (
        with_group_aggregates(values, [], bounds)
        .groupBy(
            "_low", "_high", histogram_bin(value_col, low, high, bins).alias("bin_no")
        )
        .count()
        .groupBy("_low", "_high")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("bin_no", "count"))).alias(
                "_counts"
            )
        )
    )
    return counts.withColumn(
        "bin_no", F.explode(F.sequence(F.lit(0), F.lit(bins - 1)))
    ).select(
        "bin_no",
        (low + bin_no * (high - low) / bins).alias("lo"),
        (low + (bin_no + 1) * (high - low) / bins).alias("hi"),
        F.zeroifnull(F.try_element_at("_counts", bin_no)).alias("n_rows"),
    )


def kernel_density(df: DataFrame, value_col: str, points: int = 1_000) -> DataFrame:
    """Compute a Gaussian kernel ``density`` estimate on an evenly spaced grid.

    The grid extends past the values by half their range on each side, and the ``bandwidth`` follows
    Scott's rule. Values are finely binned first to bound the number of kernel evaluations. The
    result is empty if there are fewer than two distinct values.
    """
    values = drop_null_keys(df, [value_col])
    n, low, high, stddev = values.agg(
        F.count("*"), F.min(value_col), F.max(value_col), F.stddev_samp(value_col)
    ).first()
    if n == 0 or low == high:
        schema = "point_no int, grid_x double, bandwidth double, density double"
        return df.sparkSession.createDataFrame([], schema)

    bandwidth = stddev * n**-0.2
    start = low - (high - low) / 2
    end = high + (high - low) / 2
    step = (end - start) / (points - 1)
    radius = math.ceil(_KERNEL_CUTOFF * bandwidth / step)

    binned = values.groupBy(
        F.floor((F.col(value_col) - low) / (bandwidth * _KDE_BIN_WIDTH))
    ).agg(F.count("*").alias("mass"), F.avg(value_col).alias("centre"))
    nearest = F.round((F.col("centre") - start) / step).cast("int")
    first = F.greatest(nearest - radius, F.lit(0))
    last = F.least(nearest + radius, F.lit(points - 1))
    distance = (start + F.col("point_no") * step - F.col("centre")) / bandwidth
    kernel_sums = (
        binned.withColumn("point_no", F.explode(F.sequence(first, last)))
        .groupBy("point_no")
        .agg(F.sum(F.col("mass") * F.exp(distance * distance / -2)).alias("height"))
    )
    one_row = df.sparkSession.range(1, numPartitions=1)
    grid = expand_linspace(
        one_row, F.lit(start), F.lit(end), points, "point_no", "grid_x"
    )
    return grid.join(kernel_sums, "point_no", "left").select(
        "point_no",
        "grid_x",
        F.lit(bandwidth).alias("bandwidth"),
        (F.zeroifnull("height") / (n * bandwidth * math.sqrt(math.tau))).alias(
            "density"
        ),
    )


def box_plot(
    df: DataFrame, value_col: str, by: Sequence[str] = (), whisker: float = 1.5
) -> tuple[DataFrame, DataFrame]:
    """Return the box plot statistics, one row per group, and the outlier rows.

    The quartiles ``q1`` to ``q3`` are exact. Outliers lie more than ``whisker`` times the
    interquartile range outside the box, and the whiskers end at the most extreme non-outliers.
    """
    rows = drop_null_keys(df, [*by, value_col])
    quartiles = {"q1": 0.25, "q2": 0.5, "q3": 0.75}
    rows = look_up(
        rows,
        materialize(quantiles(rows, value_col, quartiles, by, few_groups=True)),
        by,
    )
    margin = whisker * (F.col("q3") - F.col("q1"))
    below = F.col(value_col) < F.col("q1") - margin
    above = F.col(value_col) > F.col("q3") + margin
    inlier_value = F.when(~below & ~above, F.col(value_col))
    box_stats = rows.groupBy(*by, *quartiles).agg(
        F.count("*").alias("n_rows"),
        F.min(inlier_value).alias("whisker_low"),
        F.max(inlier_value).alias("whisker_high"),
        F.count_if(below).alias("n_low"),
        F.count_if(above).alias("n_high"),
    )
    return box_stats, rows.filter(below | above).drop(*quartiles)


def pair_grid(df: DataFrame, columns: Sequence[str], bins: int) -> DataFrame:
    """Count rows (``n_rows``) in the non-empty bins of a 2-D histogram for each pair of columns.

    Rows with a null in any of the columns are excluded. A column paired with itself gives its
    1-D histogram.
    """
    agg_fns = {"low": F.min, "high": F.max}
    bounds = {
        f"_{bound}_{name}": agg_fn(name)
        for name in columns
        for bound, agg_fn in agg_fns.items()
    }
    binned = with_group_aggregates(drop_null_keys(df, columns), [], bounds).select(
        *(
            histogram_bin(
                name, F.col(f"_low_{name}"), F.col(f"_high_{name}"), bins
            ).alias(name)
            for name in columns
        )
    )
    bin_pairs = [
        F.struct(
            F.lit(x).alias("var_x"),
            F.lit(y).alias("var_y"),
            F.col(x).alias("bin_x"),
            F.col(y).alias("bin_y"),
        )
        for x, y in combinations_with_replacement(sorted(columns), 2)
    ]
    cells = binned.select(F.inline(F.array(*bin_pairs)))
    return cells.groupBy(*cells.columns).agg(F.count("*").alias("n_rows"))
