"""Declared schemas and readers for the jobs' input tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tablewright.sources.csv_files import read_csv
from tablewright.sources.parsed import ParseResult

SCHEMAS = {
    "purchases": "customer_id bigint, ymd int, qty bigint, amt double, loaded_on date",
    "purchase_log": "file_id bigint, line_no int, line_text string",
    "landed_files": "file_id bigint, feed string, file_name string, body string, raw_bytes binary",
    "bills": (
        "bill_id bigint, venue_id bigint, customer_id bigint, total_bill double, tip double,"
        " smoker string, day_name string, meal string, party_size int"
    ),
    "stock_closes": (
        "quote_id bigint, ticker string, trade_date date, close_px double, peer_group bigint"
    ),
    "index_closes": "trade_date date, index_level double",
    "readings": (
        "reading_id bigint, sensor string, read_at timestamp_ntz, tz_name string, reading double,"
        " dev_x double, dev_y double, dev_z double, flag_bits int"
    ),
    "macro_quarters": (
        "area_id bigint, yr int, qtr int, vintage int, realgdp double, infl double, unemp double,"
        " cpi double, m1 double, tbilrate double"
    ),
    "passengers": (
        "passenger_id bigint, survived int, cabin_class int, age double, relatives int,"
        " fare double, sex string, embarked string, full_name string, contact string,"
        " booked_text string, route_ports array<int>"
    ),
    "matrix_cells": "matrix_id bigint, side string, i bigint, j bigint, v double",
    "track_points": "point_id bigint, track_id bigint, step_no int, pos_x double, pos_y double",
    "booking_notes": "note_id bigint, note_text string, period_text string",
}
# Tables with free-text fields, whose CSV files cannot be split on line boundaries.
_MULTILINE_TABLES = {"passengers"}


def read_csv_table(
    spark: SparkSession,
    path: str,
    table_name: str,
    *,
    infer_types: bool = False,
    multi_line: bool | None = None,
) -> ParseResult:
    """Read CSV files with a header, using the table's declared schema or an inferred one.

    Unless ``multi_line`` is set, multiline fields are allowed only in tables with free text.
    """
    use_multi_line = (
        table_name in _MULTILINE_TABLES if multi_line is None else multi_line
    )
    return read_csv(
        spark,
        path,
        None if infer_types else SCHEMAS[table_name],
        multi_line=use_multi_line,
    )


def read_input(spark: SparkSession, path: str, table_name: str) -> DataFrame:
    """Read Parquet files and apply the table's declared schema, if it has one.

    Declared columns missing from the files are not added, so jobs that require them fail.
    """
    schema_ddl = SCHEMAS.get(table_name)
    df = spark.read.parquet(path)
    if schema_ddl is None:
        return df
    declared_schema = StructType.fromDDL(schema_ddl)
    return df.to(
        StructType([field for field in declared_schema if field.name in df.columns])
    )


def load_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read ``<data_dir>/<table_name>.parquet``."""
    return read_input(spark, f"{data_dir}/{table_name}.parquet", table_name)


def load_feed(
    spark: SparkSession, data_dir: str, feed: str, content_column: str = "body"
) -> DataFrame:
    """Load ``file_id`` and the content (``body`` or ``raw_bytes``) of a feed's landed files."""
    files_df = load_table(spark, data_dir, "landed_files")
    return files_df.filter(F.col("feed") == feed).select("file_id", content_column)
