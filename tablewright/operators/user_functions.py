"""Apply user-defined Python functions to cells, rows and groups in Arrow batches.

Prefer native column expressions where possible. Extra arguments are forwarded to the function.
A group may be too large for one task, so functions receive it in chunks. The partial results are
then merged into one record by a ``GroupSummary``, or into a table by a ``TableFunction``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import reduce
from itertools import groupby, islice, pairwise
from operator import itemgetter
from typing import Any

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import IntegerType, StructField, StructType

from tablewright.functions.columns import ColumnOrName
from tablewright.operators.skew import look_up, row_salt
from tablewright.session import get_shuffle_partitions
from tablewright.workspace import materialize

Record = Mapping[str, Any]
KeyedFrame = tuple[Record, pd.DataFrame]

_GROUPS_PER_BATCH = 10_000
_TABLES_PER_BATCH = 100


@dataclass(frozen=True)
class GroupSummary:
    """A user-defined aggregation that reduces a group to one record matching ``schema``.

    ``of_piece`` aggregates a chunk of the group's rows into a partial record. ``merge`` combines
    two partial records and must be associative and commutative.
    """

    of_piece: Callable[..., Record]
    merge: Callable[[Record, Record], Record]
    schema: str


@dataclass(frozen=True)
class TableFunction:
    """A user-defined function that maps a group to any number of rows matching ``schema``.

    ``of_piece`` reduces a chunk of the group's rows to a small partial result matching
    ``partial_schema``. ``merge`` reduces several partial results, concatenated in any order, to
    one. ``finish`` converts the fully merged result into the output table.
    """

    of_piece: Callable[..., pd.DataFrame]
    merge: Callable[..., pd.DataFrame]
    partial_schema: str
    finish: Callable[..., pd.DataFrame]
    schema: str

    @classmethod
    def selecting(
        cls, selector: Callable[..., pd.DataFrame], schema: str
    ) -> TableFunction:
        """Build from a row selector, such as top-N, that can be reapplied to partial results."""
        return cls(selector, selector, schema, lambda pdf, *args, **kwargs: pdf, schema)


def map_cells(
    column: ColumnOrName,
    function: Callable[..., Any],
    data_type: str,
    *args: Any,
    **kwargs: Any,
) -> Column:
    """Apply ``function(value, ...)`` to each non-null value."""

    def apply(value: Any) -> Any:
        return None if value is None else function(value, *args, **kwargs)

    return _make_elementwise_udf(apply, data_type)(column)


def map_rows(
    columns: Sequence[str],
    function: Callable[..., Any],
    data_type: str,
    *args: Any,
    **kwargs: Any,
) -> Column:
    """Apply ``function(row, ...)`` to each row, passed as a dictionary of ``columns``."""
    return _make_elementwise_udf(lambda row: function(row, *args, **kwargs), data_type)(
        F.struct(*columns)
    )


def summarize_groups(
    df: DataFrame, by: Sequence[str], summary: GroupSummary, *args: Any, **kwargs: Any
) -> DataFrame:
    """Aggregate each group to one summary row. Extra arguments are forwarded to ``of_piece``."""
    schema = StructType([*df.select(*by).schema, *StructType.fromDDL(summary.schema)])
    arrow_schema = to_arrow_schema(schema)

    def merge_by_key(
        records: Iterable[tuple[Record, Record]],
    ) -> Iterator[pa.RecordBatch]:
        rows = (
            {**key, **reduce(summary.merge, map(itemgetter(1), group))}
            for key, group in groupby(records, key=itemgetter(0))
        )
        while batch_rows := list(islice(rows, _GROUPS_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(batch_rows, arrow_schema)

    def compute_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return merge_by_key(
            (key, summary.of_piece(chunk, *args, **kwargs))
            for batch in batches
            for key, chunk in _iter_group_chunks(batch, by, by)
        )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return merge_by_key(({key: row.pop(key) for key in by}, row) for row in rows)

    # Each task emits one partial record per group, so a group has at most one record per task.
    partials_df = _cluster_by_group(df, by).mapInArrow(compute_partials, schema)
    return (
        partials_df.repartition(*by)
        .sortWithinPartitions(*by)
        .mapInArrow(merge_partials, schema)
    )


def apply_to_groups(
    df: DataFrame,
    by: Sequence[str],
    function: TableFunction,
    *args: Any,
    group_keys: bool = True,
    **kwargs: Any,
) -> DataFrame:
    """Apply a table function to each group and number its output rows with a 0-based ``row_no``.

    With ``group_keys``, the key columns are prepended. Extra arguments are forwarded to
    ``of_piece``, ``merge`` and ``finish``.
    """
    key_schema = df.select(*by).schema
    partial_fields, final_fields = map(
        StructType.fromDDL, (function.partial_schema, function.schema)
    )
    partial_schema = StructType([*key_schema, *partial_fields])
    numbered_fields = [StructField("row_no", IntegerType()), *final_fields]
    result_schema = StructType(
        [*key_schema, *numbered_fields] if group_keys else numbered_fields
    )
    partial_arrow_schema = to_arrow_schema(partial_schema)
    result_arrow_schema = to_arrow_schema(result_schema)

    def merge_pair(a: pd.DataFrame, b: pd.DataFrame) -> pd.DataFrame:
        return function.merge(pd.concat([a, b], ignore_index=True), *args, **kwargs)

    def reduce_by_key(
        batches: Iterable[pa.RecordBatch], reducer: Callable
    ) -> Iterator[KeyedFrame]:
        chunks = (
            chunk for batch in batches for chunk in _iter_group_chunks(batch, by, by)
        )
        for key, group in groupby(chunks, key=itemgetter(0)):
            yield key, reduce(
                merge_pair, (reducer(chunk, *args, **kwargs) for _, chunk in group)
            )

    def compute_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _to_record_batches(
            reduce_by_key(batches, function.of_piece), partial_arrow_schema
        )

    def merge_partials(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        merged = reduce_by_key(batches, function.merge)
        tables = ((key, function.finish(pdf, *args, **kwargs)) for key, pdf in merged)
        return _to_record_batches(tables, result_arrow_schema)

    partials_df = _cluster_by_group(df, by).mapInArrow(compute_partials, partial_schema)
    repartitioned_df = partials_df.repartition(
        get_shuffle_partitions(df.sparkSession), *by
    )
    return repartitioned_df.sortWithinPartitions(*by).mapInArrow(
        merge_partials, result_schema
    )


def map_rows_with_summary(
    df: DataFrame,
    by: Sequence[str],
    summaries_df: DataFrame,
    row_function: Callable[..., Record | pd.DataFrame],
    schema: str,
    *args: Any,
    **kwargs: Any,
) -> DataFrame:
    """Add the columns in ``schema``, computed from each row and its group's summary.

    ``summaries_df`` has one row per group, as returned by ``summarize_groups``.
    ``row_function(rows, summary, ...)`` receives an arbitrary chunk of a group and returns, for
    each new column, either a scalar or one value per row. It must treat rows independently: use
    ``with_ranks`` for ranks, and ``with_series_columns`` for shifts and running totals.
    """
    summary_columns = summaries_df.columns
    added_schema = StructType.fromDDL(schema)
    input_columns = df.columns
    added_arrow_schema = to_arrow_schema(added_schema)

    def transform(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            results = [
                (row_function(chunk, summary, *args, **kwargs), len(chunk))
                for summary, chunk in _iter_group_chunks(batch, by, summary_columns)
            ]
            output_batch = batch.select(input_columns)
            for field in added_arrow_schema:
                arrays = [
                    np.broadcast_to(result[field.name], size)
                    for result, size in results
                ]
                column = pa.array(np.concatenate(arrays), field.type, from_pandas=True)
                output_batch = output_batch.append_column(field, column)
            yield output_batch

    clustered_df = _cluster_by_group(look_up(df, materialize(summaries_df), by), by)
    return clustered_df.mapInArrow(transform, StructType([*df.schema, *added_schema]))


def _to_record_batches(
    tables: Iterator[KeyedFrame], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Convert per-group tables to Arrow batches, adding the keys and ``row_no`` if in ``schema``."""
    while batch_tables := list(islice(tables, _TABLES_PER_BATCH)):
        columns = {name: [] for name in schema.names}
        for key, pdf in batch_tables:
            added_columns = {name: [value] * len(pdf) for name, value in key.items()}
            added_columns["row_no"] = range(len(pdf))
            for name, values in columns.items():
                values += (
                    added_columns[name] if name in added_columns else pdf[name].tolist()
                )
        arrays = [
            pa.array(columns[field.name], field.type, from_pandas=True)
            for field in schema
        ]
        yield pa.record_batch(arrays, schema)


def _make_elementwise_udf(
    function: Callable[[Any], Any], data_type: str
) -> Callable[..., Column]:
    arrow_type = (
        to_arrow_schema(StructType.fromDDL(f"result {data_type}")).field(0).type
    )

    @F.arrow_udf(data_type)
    def apply(values: pa.Array) -> pa.Array:
        return pa.array(map(function, values.to_pylist()), arrow_type, size=len(values))

    return apply


def _cluster_by_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Bring the rows of a group together, but let a large group run on over many partitions."""
    salted_df = df.withColumn("_salt", row_salt(df))
    return (
        salted_df.repartitionByRange(*by, "_salt")
        .drop("_salt")
        .sortWithinPartitions(*by)
    )


def _iter_group_chunks(
    batch: pa.RecordBatch, by: Sequence[str], group_columns: Sequence[str]
) -> Iterator[tuple[dict, pd.DataFrame]]:
    """Iterate over ``(group_columns values, rows)`` for each run of rows with equal keys.

    Non-key ``group_columns`` are dropped from the rows.
    """
    key_codes = [
        batch.column(key).dictionary_encode(null_encoding="encode").indices
        for key in by
    ]
    start_offsets = np.flatnonzero(np.diff(np.array(key_codes), prepend=-1).any(axis=0))
    non_key_columns = [name for name in group_columns if name not in by]
    # Keep integer columns with nulls as objects; converting them to floats would lose precision.
    pdf = batch.drop_columns(non_key_columns).to_pandas(integer_object_nulls=True)
    chunks = (
        pdf.iloc[start:end] for start, end in pairwise([*start_offsets, len(pdf)])
    )
    return zip(
        batch.select(list(group_columns)).take(start_offsets).to_pylist(), chunks
    )
