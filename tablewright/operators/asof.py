"""As-of and nearest-match joins.

The left rows and the right-side candidates are unioned into one ordered series, and candidates are
forward- or backward-filled onto the adjacent left rows. Each left row is therefore compared with
at most two candidates.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import quoted
from tablewright.operators.cleaning import Keep, drop_duplicates
from tablewright.operators.grouping import drop_null_keys
from tablewright.operators.series import Series, with_series_columns


def join_asof(
    left: DataFrame,
    right: DataFrame,
    on: str,
    tie_break: str,
    by: Sequence[str] = (),
    prefix: str = "asof_",
) -> DataFrame:
    """Join each left row to the latest right row at or before its ``on`` value.

    Right columns are prefixed with ``prefix``. Among right rows with the same ``on``, the one with
    the largest ``tie_break`` is used. All left rows are kept; those with no match or a null join
    key get nulls.
    """
    return _join_by_order(
        left,
        _deduplicate_candidates(right, on, tie_break, by, "last"),
        on,
        by,
        prefix,
        lambda series: series.previous_value("_candidate"),
    )


def join_nearest(
    left: DataFrame,
    right: DataFrame,
    on: str,
    tie_break: str,
    by: Sequence[str] = (),
    prefix: str = "nearest_",
) -> DataFrame:
    """Join each left row to the right row with the closest ``on`` value.

    Right columns are prefixed with ``prefix``. Among equidistant right rows, the one with the
    smallest ``tie_break`` is used.
    """

    def distance_key(candidate: Column) -> Column:
        distance = F.abs(candidate[on] - F.col(on))
        return F.struct(distance.alias("gap"), candidate[tie_break].alias("tie_break"))

    def select_nearest(series: Series) -> Column:
        before = series.previous_value("_candidate")
        after = series.next_value("_candidate")
        use_before = after.isNull() | (
            before.isNotNull() & (distance_key(before) < distance_key(after))
        )
        return F.when(use_before, before).otherwise(after)

    deduplicated = _deduplicate_candidates(right, on, tie_break, by, "first")
    return _join_by_order(left, deduplicated, on, by, prefix, select_nearest)


def _deduplicate_candidates(
    candidates: DataFrame, on: str, tie_break: str, by: Sequence[str], keep: Keep
) -> DataFrame:
    return drop_duplicates(
        drop_null_keys(candidates, [*by, on]), [*by, on], [tie_break], keep
    )


def _join_by_order(
    left: DataFrame,
    right: DataFrame,
    on: str,
    by: Sequence[str],
    prefix: str,
    select_match: Callable[[Series], Column],
) -> DataFrame:
    fields = [name for name in right.columns if name not in by]
    candidates = right.select(
        *by, on, F.struct(*map(quoted, fields)).alias("_candidate")
    )
    unioned = left.unionByName(candidates, allowMissingColumns=True)
    is_left = F.isnull("_candidate")
    matched = with_series_columns(
        unioned,
        by,
        [on, is_left],
        lambda series: {"_match": F.when(F.isnotnull(on), select_match(series))},
    )
    match_cols = [F.col("_match")[name].alias(prefix + name) for name in fields]
    return matched.filter(is_left).select(*map(quoted, left.columns), *match_cols)
