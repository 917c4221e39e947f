"""Row-generating operators: range expansion, repetition, grids and gap filling."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column, literal_array
from tablewright.functions.numeric import interpolate
from tablewright.session import get_shuffle_partitions
from tablewright.workspace import materialize

# Longer ranges are split into chunks of this size and distributed across tasks.
RANGE_CHUNK_SIZE = 10_000


def create_literal_table(
    spark: SparkSession, records: Iterable[Mapping], schema: str
) -> DataFrame:
    """Create a small DataFrame of literals, such as fitted values, that needs no Python worker."""
    return spark.range(1, numPartitions=1).select(
        F.inline(literal_array(records, f"struct<{schema}>"))
    )


def expand_range(
    df: DataFrame, first: ColumnOrName, last: ColumnOrName, name: str
) -> DataFrame:
    """Repeat each row for every integer in ``[first, last]``, dropping it if ``last < first``.

    Short ranges are exploded within their partition. Only long ranges require a shuffle.
    """
    first = as_column(first).cast("long")
    last = as_column(last).cast("long")
    short_ranges = df.filter((last - first).between(0, RANGE_CHUNK_SIZE - 1))
    chunk_start = F.col(name)
    chunks = (
        df.filter(last - first >= RANGE_CHUNK_SIZE)
        .withColumn(name, F.explode(F.sequence(first, last, F.lit(RANGE_CHUNK_SIZE))))
        .repartition(get_shuffle_partitions(df.sparkSession))
    )
    return short_ranges.withColumn(name, F.explode(F.sequence(first, last))).union(
        chunks.withColumn(
            name,
            F.explode(
                F.sequence(
                    chunk_start, F.least(chunk_start + RANGE_CHUNK_SIZE - 1, last)
                )
            ),
        )
    )


def repeat_rows(df: DataFrame, times: ColumnOrName, name: str = "copy_no") -> DataFrame:
    """Repeat each row ``times`` times, numbering the copies from 0. Counts below 1 drop the row."""
    return expand_range(df, F.lit(0), as_column(times).cast("long") - 1, name)


def expand_grid(df: DataFrame, levels: Mapping[str, Sequence]) -> DataFrame:
    """Expand each row over the Cartesian product of ``levels``, adding one column per entry."""
    for name, values in levels.items():
        df = df.withColumn(name, F.explode(F.lit(list(values))))
    return df


def expand_linspace(
    df: DataFrame,
    low: ColumnOrName,
    high: ColumnOrName,
    count: int,
    index_col: str,
    name: str,
) -> DataFrame:
    """Repeat each row for ``count`` evenly spaced points from ``low`` to ``high``, inclusive.

    ``index_col`` holds the 0-based index of each point and ``name`` holds its value.
    """
    points = df.withColumn(index_col, F.explode(F.sequence(F.lit(0), F.lit(count - 1))))
    return points.withColumn(
        name, interpolate(low, high, F.col(index_col) / max(count - 1, 1))
    )


def fill_gaps(
    df: DataFrame,
    index_col: str,
    by: Sequence[str] = (),
    first: Column | None = None,
    last: Column | None = None,
) -> DataFrame:
    """Add a row of nulls for each integer missing from a group's ``index_col`` range.

    ``first`` and ``last`` are aggregate expressions that override the default bounds, which are
    the group's minimum and maximum.
    """
    observed = materialize(df)
    bounds = observed.groupBy(*by).agg(
        (F.min(index_col) if first is None else first).alias("_first"),
        (F.max(index_col) if last is None else last).alias("_last"),
    )
    full_index = expand_range(bounds, "_first", "_last", index_col)
    full_index = full_index.select(
        *by, F.col(index_col).cast(df.schema[index_col].dataType)
    )
    return full_index.join(observed, [*by, index_col], "left")
