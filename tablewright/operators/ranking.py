"""Ranking and top-k selection within groups."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName
from tablewright.operators.ordering import build_sort_keys
from tablewright.operators.series import Series, with_series_columns
from tablewright.operators.skew import (
    MAX_HOT_KEYS,
    TILE_ROWS,
    join_per_key_values,
    look_up,
)
from tablewright.session import get_shuffle_partitions
from tablewright.workspace import materialize

# Groups are hash-partitioned, so each task needs several of them for the load to be balanced.
_GROUPS_PER_TASK = 4


@dataclass(frozen=True)
class RankSpec:
    """Ranking options: how ties are ranked and the sort direction."""

    ties: Literal["average", "min", "max"] = "average"
    descending: bool = False


def with_ranks(
    df: DataFrame, value: str, ranks: Mapping[str, RankSpec], by: Sequence[str] = ()
) -> DataFrame:
    """Add 1-based ranks of ``value`` within each group. Null values get a null rank.

    Small groups are ranked with a window after a single shuffle. For large groups, only the
    distinct values and their counts are sorted, across many tasks. To break ties by another
    column, use ``Series.row_number``.
    """
    if not by:
        return _rank_large_groups(df, value, ranks, by)
    with_sizes = join_per_key_values(df, F.broadcast(_find_large_groups(df, by)), by)
    small_ranked = _rank_small_groups(
        with_sizes.filter(F.isnull("_group_rows")), value, ranks, by
    )
    large_ranked = _rank_large_groups(
        with_sizes.filter(F.isnotnull("_group_rows")), value, ranks, by
    )
    return small_ranked.union(large_ranked).drop("_group_rows")


def top_k_per_group(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    k: int,
    name: str = "place",
) -> DataFrame:
    """Return up to the first ``k`` rows of each group, numbered from 1."""
    if k <= int(
        df.sparkSession.conf.get("spark.sql.optimizer.windowGroupLimitThreshold")
    ):
        # Up to this threshold, Spark limits every group to ``k`` rows per task before the shuffle.
        window = Window.partitionBy(*by).orderBy(*build_sort_keys(order_by))
        ranked = df.withColumn(name, F.row_number().over(window))
    else:
        ranked = with_series_columns(
            df, by, order_by, lambda series: {name: series.row_number()}
        )
    return ranked.filter(F.col(name) <= k).withColumn(name, F.col(name).cast("int"))


def _find_large_groups(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Return up to ``MAX_HOT_KEYS`` groups that are large enough to cause partition skew."""
    group_size = F.col("_group_rows")
    sizes = df.groupBy(*by).agg(F.count("*").alias("_group_rows"))
    rows_per_task = sizes.agg(F.sum(group_size)).scalar() / get_shuffle_partitions(
        df.sparkSession
    )
    large_groups = sizes.filter(
        (group_size > TILE_ROWS) & (group_size > rows_per_task / _GROUPS_PER_TASK)
    )
    return materialize(large_groups.orderBy(group_size.desc()).limit(MAX_HOT_KEYS))


def _rank_small_groups(
    df: DataFrame, value: str, ranks: Mapping[str, RankSpec], by: Sequence[str]
) -> DataFrame:
    window = Window.partitionBy(*by).orderBy(*build_sort_keys([value]))
    unbounded_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    cumulative_count = F.count(value).over(window)
    total = F.count(value).over(unbounded_window)
    tie_count = cumulative_count - F.rank().over(window) + 1
    columns = _build_rank_columns(ranks, tie_count, cumulative_count, total)
    return df.withColumns(
        {name: F.when(F.isnotnull(value), columns[name]) for name in ranks}
    )


def _rank_large_groups(
    df: DataFrame, value: str, ranks: Mapping[str, RankSpec], by: Sequence[str]
) -> DataFrame:
    def build_columns(series: Series) -> dict[str, Column]:
        cumulative_count = series.running_total("_tied")
        total = series.total("_tied")
        return _build_rank_columns(ranks, F.col("_tied"), cumulative_count, total)

    counts = (
        df.filter(F.isnotnull(value))
        .groupBy(*by, value)
        .agg(F.count("*").alias("_tied"))
    )
    ranked = with_series_columns(counts, by, [value], build_columns)
    return look_up(df, materialize(ranked), [*by, value], row_count="_tied")


def _build_rank_columns(
    ranks: Mapping[str, RankSpec],
    tie_count: Column,
    cumulative_count: Column,
    total: Column,
) -> dict[str, Column]:
    """Build rank expressions from a value's tie count, inclusive cumulative count and total."""

    def build_rank_column(spec: RankSpec) -> Column:
        max_rank = (
            total - cumulative_count + tie_count
            if spec.descending
            else cumulative_count
        )
        by_method = {
            "max": max_rank,
            "min": max_rank - tie_count + 1,
            "average": max_rank - (tie_count - 1) / 2,
        }
        return by_method[spec.ties]

    return {name: build_rank_column(spec) for name, spec in ranks.items()}
