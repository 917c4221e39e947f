"""Read raw text as whole files ``(file_id, body)`` or as lines ``(file_id, line_no, line_text)``.

Files read from a directory use their path as ``file_id``.
"""

from __future__ import annotations

import codecs

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column
from tablewright.operators.skew import join_per_key_values
from tablewright.workspace import materialize


def read_lines(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Read files of any size into one row per line, numbered from 0 within each file.

    Large files are read in parallel splits. Lines are numbered within each split, then offset by
    the line counts of the preceding splits. The encoding must use ASCII line endings, as GBK does.
    """
    line_text = decode(F.col("value").cast("binary"), encoding)
    lines_df = materialize(
        spark.read.text(path).select(
            F.col("_metadata.file_path").alias("file_id"),
            F.col("_metadata.file_block_start").alias("split"),
            F.monotonically_increasing_id().alias("counter"),
            line_text.alias("line_text"),
        )
    )
    file_window = Window.partitionBy("file_id").orderBy("split")
    preceding_line_count = F.sum("n_lines").over(file_window) - F.col("n_lines")
    offsets_df = (
        lines_df.groupBy("file_id", "split")
        .agg(F.count("*").alias("n_lines"), F.min("counter").alias("first_counter"))
        .select(
            "file_id",
            "split",
            (preceding_line_count - F.col("first_counter")).alias("offset"),
        )
    )
    line_no = (F.col("counter") + F.col("offset")).alias("line_no")
    return join_per_key_values(lines_df, offsets_df, ["file_id", "split"]).select(
        "file_id", line_no, "line_text"
    )


def read_files(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Read each file into a single row, for non-splittable formats such as HTML."""
    files_df = spark.read.format("binaryFile").load(path)
    return files_df.select(
        F.col("path").alias("file_id"), decode("content", encoding).alias("body")
    )


def decode(content: ColumnOrName, encoding: str) -> Column:
    """Decode bytes to a string, replacing invalid sequences with U+FFFD.

    ``F.decode`` fails the job on invalid bytes and supports encodings such as GBK only in legacy
    mode, so all encodings other than UTF-8 are decoded in a Python UDF.
    """
    if codecs.lookup(encoding).name == "utf-8":
        return F.make_valid_utf8(as_column(content).cast("string"))

    @F.arrow_udf("string")
    def decode_batch(batch: pa.Array) -> pa.Array:
        raw_values = batch.to_pylist()
        decoded_values = [
            None if value is None else value.decode(encoding, "replace")
            for value in raw_values
        ]
        return pa.array(decoded_values, pa.string())

    return decode_batch(content)


def split_lines(files_df: DataFrame) -> DataFrame:
    """Split whole files into one row per line on LF or CRLF. The trailing newline is optional."""
    lines = F.regexp_extract_all("body", F.lit(r"(?s)(?!\z)(.*?)(?:\r?\n|\z)"), 1)
    return files_df.select("file_id", F.posexplode(lines).alias("line_no", "line_text"))
