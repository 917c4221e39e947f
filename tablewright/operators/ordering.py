"""Global sorting and row numbering without moving the table into a single partition."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, literal_array
from tablewright.workspace import materialize

# ``monotonically_increasing_id`` stores the row index within a partition in this many low bits.
_ROW_BITS = 33


def build_sort_keys(order_by: Sequence[ColumnOrName]) -> list[Column]:
    """Convert names to ascending, nulls-last sort keys; leave columns like ``F.desc("x")`` as is."""
    return [F.asc_nulls_last(key) if isinstance(key, str) else key for key in order_by]


def sort_rows(df: DataFrame, order_by: Sequence[ColumnOrName]) -> DataFrame:
    """Sort the rows by ``order_by``, with nulls last by default."""
    return df.orderBy(*build_sort_keys(order_by))


def top_k(
    df: DataFrame, order_by: Sequence[ColumnOrName], k: int, name: str = "place"
) -> DataFrame:
    """Return the top ``k`` rows, numbered from 1. Each task emits only its local top ``k``."""
    # Coalesce only the remaining ``k`` rows into one partition, so their IDs are consecutive.
    top_rows = (
        sort_rows(df, order_by)
        .limit(k)
        .coalesce(1)
        .sortWithinPartitions(*build_sort_keys(order_by))
    )
    return top_rows.withColumn(name, (F.monotonically_increasing_id() + 1).cast("int"))


@dataclass(frozen=True)
class NumberedRows:
    """A DataFrame whose column ``name`` holds row numbers from 0 to ``count - 1``."""

    rows: DataFrame
    name: str
    count: int
    partitions: int

    def take(self, *selections: int | slice) -> DataFrame:
        """Select rows by position or slice, using Python indexing. Each row is returned once."""
        position = F.col(self.name)
        is_selected = F.lit(False)
        for selection in selections:
            indices = range(self.count)[selection]
            if isinstance(indices, int):
                is_selected |= position == indices
            elif indices:
                low, high = sorted((indices[0], indices[-1]))
                is_selected |= position.between(low, high) & (
                    (position - low) % abs(indices.step) == 0
                )
        return self.rows.filter(is_selected)

    def zip(self, other: NumberedRows) -> NumberedRows:
        """Join two tables by row position. They must have the same row count."""
        if self.count != other.count:
            raise ValueError(f"cannot pair {self.count} rows with {other.count} rows")
        joined = self.rows.join(
            other.rows.withColumnRenamed(other.name, self.name), self.name
        )
        return NumberedRows(joined, self.name, self.count, self.partitions)


def number_rows(
    df: DataFrame, order_by: Sequence[ColumnOrName], name: str = "position"
) -> NumberedRows:
    """Number the rows from 0. Ties in ``order_by`` get consecutive numbers in arbitrary order.

    The table is range-partitioned, and rows are numbered within each partition and offset by the
    sizes of the preceding partitions. The sorted table is checkpointed first: range boundaries
    are sampled, so recomputing it could produce a different partitioning.
    """
    # Break ties by source partition ID to spread a heavily skewed key across partitions.
    sort_keys = [*build_sort_keys(order_by), F.col("_origin")]
    sorted_df = materialize(
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .drop("_origin")
        .withColumn(name, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(name, _ROW_BITS).cast("int")
    partition_sizes = dict(sorted_df.groupBy(partition_id).count().collect())
    n_partitions = max(partition_sizes, default=0) + 1
    offsets = [
        0,
        *accumulate(partition_sizes.get(index, 0) for index in range(n_partitions)),
    ]
    position = (
        F.get(literal_array(offsets, "long"), partition_id) + F.col(name) % 2**_ROW_BITS
    )
    return NumberedRows(
        sorted_df.withColumn(name, position), name, offsets[-1], n_partitions
    )
