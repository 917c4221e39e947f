"""Shifts, running totals, fills and moving averages over ordered series of any length.

A plain window sorts each series in a single task. ``with_series_columns`` instead assigns global
row numbers and splits the rows into equal-sized blocks, so a long series spans many tasks. Each
block receives copies of the neighbouring rows that its window frames need, plus a summary row
(the carry) for the part of its series that lies in other blocks.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.functions.rowwise import row_sum
from tablewright.operators.ordering import NumberedRows, number_rows, build_sort_keys
from tablewright.operators.skew import join_per_key_values

_POSITION = "_position"
_BLOCK = "_block"
_IS_HOME_BLOCK = "_own_row"
# Sliding frames of up to this many rows are summed directly.
_RUN_ROWS = 32
# Exponential weights are rescaled before their max-to-min ratio exceeds this value.
_WEIGHT_RANGE = 1e100


@dataclass(frozen=True)
class _CarrySpec:
    """A per-block aggregate and the window expression that combines it across blocks."""

    summary: Column
    across_blocks: Column


class Series:
    """Builder for window expressions over a series, for use inside ``with_series_columns``.

    The results of ``shift``, ``difference``, ``upcoming`` and ``rolling_mean`` can be passed to any
    method. Results of the other methods can only be used in ordinary column expressions.
    """

    def __init__(
        self, by: Sequence[str], order_by: Sequence[Column], blocks: int | None
    ) -> None:
        self._spans_blocks = blocks is not None and blocks > 1
        self._partition = list(by) if blocks is None else [*by, _BLOCK]
        self._order_by = list(order_by)
        self._window = Window.partitionBy(*self._partition).orderBy(*order_by)
        self._blocks = Window.partitionBy(*by).orderBy(_BLOCK)
        self.steps: dict[str, Column] = {}
        self.carries: dict[str, _CarrySpec] = {}
        self.rows_before = 0
        self.rows_after = 0

    def shift(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return the value ``offset`` rows earlier (lag), or later (lead) if negative."""
        shifted = F.lag(value, offset).over(self._window)
        return self._step(shifted, before=max(offset, 0), after=max(-offset, 0))

    def difference(self, value: ColumnOrName, offset: int = 1) -> Column:
        """Return the current value minus the value ``offset`` rows earlier."""
        return as_column(value) - self.shift(value, offset)

    def percent_change(self, value: ColumnOrName, *, fill: bool = False) -> Column:
        """Return the relative change from the previous row. ``fill`` forward-fills nulls first."""
        previous = self.previous_value(value) if fill else self.shift(value)
        current = F.coalesce(value, previous) if fill else value
        return F.try_divide(current, previous) - 1

    def upcoming(self, value: ColumnOrName, size: int) -> Column:
        """Return an array of ``size`` values starting at this row; null if too few rows remain."""
        values = [self.shift(value, -offset) for offset in range(1, size)]
        return F.when(self.shift(F.lit(True), 1 - size), F.array(value, *values))

    def rolling_mean(
        self, value: ColumnOrName, size: int, min_values: int | None = None
    ) -> Column:
        """Return the mean of the last ``size`` rows.

        The result is null with fewer than ``min_values`` non-null values (default: ``size``).

        Spark recomputes a sliding sum for every row, so large frames are built from the sums of
        short chunks. Subtracting running sums instead would let one huge value destroy the
        precision of all later means.
        """
        chunk_size = min(size, max(_RUN_ROWS, math.isqrt(size)))
        chunked_rows = size - size % chunk_size
        chunk_sum = self._step(
            F.sum(value).over(self._window.rowsBetween(1 - chunk_size, 0))
        )
        sums = [
            chunk_sum,
            *(
                F.lag(chunk_sum, n).over(self._window)
                for n in range(chunk_size, chunked_rows, chunk_size)
            ),
        ]
        if chunked_rows < size:
            sums.append(
                F.sum(value).over(self._window.rowsBetween(1 - size, -chunked_rows))
            )
        running_count = self._step(F.count(value).over(_cumulative_frame(self._window)))
        count = running_count - F.lag(running_count, size, 0).over(self._window)
        has_min_values = count >= (size if min_values is None else min_values)
        return self._step(
            F.when(has_min_values, F.try_divide(row_sum(*sums), count)), before=size - 1
        )

    def ewm_mean(self, value: ColumnOrName, span: float) -> Column:
        """Return the exponentially weighted mean, weighting lag ``k`` by ``((span-1)/(span+1))**k``.

        Only the ratios between weights matter, so weights can grow with the row position, which
        turns the recurrence into two running sums. To avoid overflow, the sums restart every epoch
        and carry over the previous epoch's totals; older values have weights below 1e-100.
        """
        if span <= 1:
            raise ValueError("the span must be above 1")
        growth = (span + 1) / (span - 1)
        epoch_length = math.ceil(math.log(_WEIGHT_RANGE, growth))
        offset = F.col(_POSITION) % epoch_length
        epoch = self._step(F.col(_POSITION) - offset)
        weight = self._step(F.when(F.isnotnull(value), F.pow(F.lit(growth), offset)))
        epoch_window = _cumulative_frame(
            Window.partitionBy(*self._partition, epoch).orderBy(*self._order_by)
        )
        terms = {"values": weight * as_column(value), "weights": weight}
        sums = self._step(
            F.struct(
                *(
                    F.sum(term).over(epoch_window).alias(name)
                    for name, term in terms.items()
                )
            )
        )
        epoch_totals = F.last(
            F.when(offset == epoch_length - 1, sums), ignorenulls=True
        )
        previous_totals = self._step(
            epoch_totals.over(_preceding_frame(self._window)), before=epoch_length
        )
        weighted_sum, total_weight = (
            sums[name] + F.zeroifnull(previous_totals[name]) / growth**epoch_length
            for name in terms
        )
        return self.fill_forward(
            F.when(weight.isNotNull(), weighted_sum / total_weight)
        )

    def running_total(self, value: ColumnOrName) -> Column:
        """Return the sum of non-null values up to and including this row; 0 if there are none."""
        home_value = self._own(value)
        carry = self._carry(
            F.sum(home_value),
            lambda sums: F.sum(sums).over(_preceding_frame(self._blocks)),
        )
        return F.zeroifnull(carry) + F.zeroifnull(
            F.sum(home_value).over(_cumulative_frame(self._window))
        )

    def cumulative_sum(self, value: ColumnOrName) -> Column:
        """Like ``running_total``, but null on rows where the value is null."""
        return F.when(F.isnotnull(value), self.running_total(value))

    def row_number(self) -> Column:
        """Return the 1-based position of the row in its series."""
        return self.running_total(F.lit(1))

    def total(self, value: ColumnOrName) -> Column:
        """Return the sum of non-null values over the whole series; 0 if there are none."""
        home_value = self._own(value)
        carry = self._carry(
            F.sum(home_value),
            lambda sums: F.sum(sums).over(_unbounded_frame(self._blocks)),
        )
        return F.coalesce(
            carry, F.sum(home_value).over(_unbounded_frame(self._window)), F.lit(0)
        )

    def previous_value(self, value: ColumnOrName) -> Column:
        """Return the last non-null value strictly before this row, at any distance."""
        home_value = self._own(value)
        carry = self._carry(
            F.max_by(home_value, F.when(home_value.isNotNull(), F.col(_POSITION))),
            lambda last_values: F.last(last_values, ignorenulls=True).over(
                _preceding_frame(self._blocks)
            ),
        )
        return F.coalesce(
            F.last(home_value, ignorenulls=True).over(_preceding_frame(self._window)),
            carry,
        )

    def next_value(self, value: ColumnOrName) -> Column:
        """Return the first non-null value strictly after this row, at any distance."""
        home_value = self._own(value)
        # Spark rescans an unbounded following frame for every row, so reverse the sort order
        # and use a preceding frame instead.
        rows_desc = self._window.orderBy(F.desc(_POSITION))
        blocks_desc = self._blocks.orderBy(F.desc(_BLOCK))
        carry = self._carry(
            F.min_by(home_value, F.when(home_value.isNotNull(), F.col(_POSITION))),
            lambda first_values: F.last(first_values, ignorenulls=True).over(
                _preceding_frame(blocks_desc)
            ),
        )
        return F.coalesce(
            F.last(home_value, ignorenulls=True).over(_preceding_frame(rows_desc)),
            carry,
        )

    def fill_forward(self, value: ColumnOrName, limit: int | None = None) -> Column:
        """Fill nulls with the last non-null value, looking back at most ``limit`` rows if set."""
        if limit is None:
            return F.coalesce(value, self.previous_value(value))
        frame = self._window.rowsBetween(-limit, Window.currentRow)
        return self._step(F.last(value, ignorenulls=True).over(frame), before=limit)

    def _step(self, column: Column, before: int = 0, after: int = 0) -> Column:
        """Register an intermediate column. Block overlaps add up because steps can be chained."""
        name = f"_step_{len(self.steps)}"
        self.steps[name] = column
        self.rows_before += before
        self.rows_after += after
        return F.col(name)

    def _own(self, value: ColumnOrName) -> Column:
        """Return the value in the row's home block, and null on its copies in other blocks."""
        value = as_column(value)
        return F.when(F.col(_IS_HOME_BLOCK), value) if self._spans_blocks else value

    def _carry(
        self, summary: Column, across_blocks: Callable[[Column], Column]
    ) -> Column:
        if not self._spans_blocks:
            return F.lit(None)
        name = f"_carry_{len(self.carries)}"
        self.carries[name] = _CarrySpec(summary, across_blocks(F.col(name)))
        return F.col(name)


SeriesColumns = Callable[[Series], Mapping[str, Column]]


def with_series_columns(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    build_columns: SeriesColumns,
    *,
    short: bool = False,
) -> DataFrame:
    """Add columns computed over each ordered series; ``by=[]`` treats ``df`` as a single series.

    ``order_by`` should define a total order within each series. ``short=True`` skips the global
    row numbering pass; use it only if the series length has a known bound, such as one row per
    calendar day. For example::

        with_series_columns(readings, ["sensor"], ["read_at", "reading_id"], lambda series: {
            "filled": series.fill_forward("reading"),
            "smooth": series.rolling_mean("reading", 60),
        })
    """
    if short:
        return _compute_unblocked(df, by, build_sort_keys(order_by), build_columns)
    return _compute_blockwise(
        number_rows(df, [*by, *order_by], _POSITION), by, build_columns
    )


def _compute_unblocked(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[Column],
    build_columns: SeriesColumns,
) -> DataFrame:
    series = Series(by, order_by, blocks=None)
    new_columns = dict(build_columns(series))
    numbered_df = df.withColumn(
        _POSITION, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    )
    return (
        _with_intermediate_columns(numbered_df, series)
        .withColumns(new_columns)
        .drop(_POSITION, *series.steps)
    )


def _compute_blockwise(
    numbered: NumberedRows, by: Sequence[str], build_columns: SeriesColumns
) -> DataFrame:
    series = Series(by, [F.col(_POSITION)], numbered.partitions)
    new_columns = dict(build_columns(series))
    block_size = numbered.count // numbered.partitions + 1
    df = _with_intermediate_columns(
        _assign_overlapping_blocks(numbered, block_size, series), series
    )
    if series.carries:
        # At most two series touch a block's boundaries, which bounds the broadcast size.
        carries_df = F.broadcast(
            _compute_block_carries(df, by, block_size, series.carries)
        )
        df = join_per_key_values(df, carries_df, [*by, _BLOCK])
    temp_columns = [_POSITION, _BLOCK, _IS_HOME_BLOCK, *series.steps, *series.carries]
    return df.withColumns(new_columns).filter(_IS_HOME_BLOCK).drop(*temp_columns)


def _with_intermediate_columns(df: DataFrame, series: Series) -> DataFrame:
    for name, step in series.steps.items():
        df = df.withColumn(name, step)
    return df


def _assign_overlapping_blocks(
    numbered: NumberedRows, block_size: int, series: Series
) -> DataFrame:
    """Assign each row to its home block and replicate it to blocks whose frames include it."""
    last_position = F.lit(numbered.count - 1)

    def get_block_id(offset: int) -> Column:
        position = F.least(
            F.greatest(F.col(_POSITION) + offset, F.lit(0)), last_position
        )
        return F.call_function("div", position, F.lit(block_size)).cast("int")

    block_ids = F.sequence(
        get_block_id(-series.rows_after), get_block_id(series.rows_before)
    )
    return (
        numbered.rows.withColumn(_BLOCK, F.explode(block_ids))
        # One task per block; hash partitioning would give some tasks several and others none.
        .repartitionById(numbered.partitions, _BLOCK).withColumn(
            _IS_HOME_BLOCK, F.col(_BLOCK) == get_block_id(0)
        )
    )


def _compute_block_carries(
    df: DataFrame, by: Sequence[str], block_size: int, carries: Mapping[str, _CarrySpec]
) -> DataFrame:
    """Compute the cross-block carry values for each series that touches a block boundary."""
    is_block_boundary = (F.col(_POSITION) % block_size).isin(0, block_size - 1)
    summaries = (
        df.filter(_IS_HOME_BLOCK)
        .groupBy(*by, _BLOCK)
        .agg(
            F.bool_or(is_block_boundary).alias("_at_block_end"),
            *(carry.summary.alias(name) for name, carry in carries.items()),
        )
    )
    return summaries.filter("_at_block_end").select(
        *by,
        _BLOCK,
        *(carry.across_blocks.alias(name) for name, carry in carries.items()),
    )


def _cumulative_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, -1)


def _unbounded_frame(window: WindowSpec) -> WindowSpec:
    return window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
