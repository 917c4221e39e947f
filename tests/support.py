"""Helpers to build test DataFrames and compare results, ignoring row order and rounding error."""

from __future__ import annotations

import math
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

NAN, INF = math.nan, math.inf


def make_arrow_table(schema: str, rows: Iterable[Sequence]) -> pa.Table:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def table(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(schema, rows), schema)


def evaluate(
    spark: SparkSession, schema: str, rows: Iterable[Sequence], column: Column
) -> list:
    """Evaluate a column expression for each row and return the values in input order."""
    return [row[0] for row in collect_rows(table(spark, schema, rows).select(column))]


def collect_rows(df: DataFrame) -> list[tuple]:
    return list(zip(*(column.to_pylist() for column in df.toArrow().columns)))


def read_parquet_rows(data_dir: str, name: str) -> list[dict]:
    """Read a Parquet table as a list of dictionaries, without using Spark."""
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def assert_rows(
    actual: DataFrame | Iterable[Sequence], expected: Iterable[Sequence]
) -> None:
    actual_rows = sorted(
        collect_rows(actual) if isinstance(actual, DataFrame) else actual,
        key=_row_sort_key,
    )
    expected_rows = sorted(expected, key=_row_sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"got {actual_row}, expected {expected_row}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"got {len(actual_rows)} rows, expected {len(expected_rows)}"


def run_sql(data_dir: str, sql: str) -> duckdb.DuckDBPyConnection:
    """Run a DuckDB query against the Parquet tables in ``data_dir``."""
    connection = duckdb.connect()
    for path in Path(data_dir).glob("*.parquet"):
        connection.read_parquet(str(path)).create_view(path.stem)
    return connection.execute(sql)


def assert_matches_sql(actual_df: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual_df.columns == [column[0] for column in expected.description]
    assert_rows(actual_df, expected.fetchall())


def get_physical_plan(df: DataFrame) -> str:
    """Return the current physical plan without executing the query."""
    return df._jdf.queryExecution().executedPlan().toString()


def get_executed_plan(df: DataFrame) -> str:
    """Execute the query and return the final plan from adaptive query execution (AQE)."""
    df.collect()
    return get_physical_plan(df).split("== Initial Plan ==")[0]


@contextmanager
def recorded_plans(spark: SparkSession) -> Iterator[list[str]]:
    """Capture the physical plan of every query in the block, including writes and checkpoints."""
    status_store = spark._jsparkSession.sharedState().statusStore()
    plans = []

    def get_last_execution_id() -> int:
        spark.sparkContext._jsc.sc().listenerBus().waitUntilEmpty()
        executions = status_store.executionsList()
        return -1 if executions.isEmpty() else executions.last().executionId()

    previous_execution_id = get_last_execution_id()
    yield plans
    for execution_id in range(previous_execution_id + 1, get_last_execution_id() + 1):
        if (execution := status_store.execution(execution_id)).isDefined():
            plans.append(execution.get().physicalPlanDescription())


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {key: spark.conf.get(key, None) for key in values}
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key, value in original_conf.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def _row_sort_key(row: Sequence) -> tuple[list[str], list[float]]:
    """Sort by non-float values first so that floating-point error cannot misalign rows."""
    flattened = [
        item
        for value in row
        for item in (value if isinstance(value, list) else [value])
    ]
    float_values = [
        value
        for value in flattened
        if isinstance(value, float) and not math.isnan(value)
    ]
    exact_keys = [
        "" if isinstance(value, float) else repr(value) for value in flattened
    ]
    return exact_keys, [round(value, 6) for value in float_values]


def _values_match(a: object, b: object) -> bool:
    if isinstance(a, (list, tuple)) and isinstance(b, (list, tuple)):
        return len(a) == len(b) and all(map(_values_match, a, b))
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(a) and math.isnan(b)
        )
    return a == b
