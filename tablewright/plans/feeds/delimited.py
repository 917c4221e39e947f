"""Delimited feeds: survey answers with comment lines, and ledgers with varying headers."""

from __future__ import annotations

from collections.abc import Collection, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.functions.strings import PLAIN_NUMBER, WHOLE_NUMBER, cast_if_matches
from tablewright.sources.csv_files import read_csv, write_csv
from tablewright.sources.delimited import (
    NULL_MARKERS,
    Dialect,
    replace_null_markers,
    parse_files_with_header,
)
from tablewright.sources.outputs import QUARANTINE, OutputFolder
from tablewright.sources.parsed import ParseResult
from tablewright.sources.tables import load_feed
from tablewright.sources.text import split_lines

# Answer file layout: the column names, the numbers of the non-data lines, and the
# column-specific null markers.
ANSWER_COLUMNS = ["something", "a", "b", "c", "d", "message"]
COMMENT_LINES = (0, 2, 3)
HEADER_LINE = 1
ANSWER_NULL_MARKERS = {"something": ["two"], "message": ["foo"]}

EXPORT_DIALECT = Dialect(separator="|")
EXPORT_NULL = "NULL"

LEDGER_COLUMNS = ["key1", "key2", "amount", "message"]
LEDGER_DIALECT = Dialect(separator=";")


def parse_answers(
    lines: DataFrame, skip_lines: Collection[int] = (HEADER_LINE, *COMMENT_LINES)
) -> ParseResult:
    """Parse answer file lines into typed rows.

    Missing trailing fields become null, and lines with extra fields are rejected.
    """
    rows = lines.filter(
        ~F.col("line_no").isin(*skip_lines) & (F.col("line_text") != "")
    )
    rows = rows.withColumn("fields", evaluate_once(Dialect().fields("line_text")))
    is_valid = F.size("fields") <= len(ANSWER_COLUMNS)
    field_columns = (
        F.get("fields", index).alias(name) for index, name in enumerate(ANSWER_COLUMNS)
    )
    raw_answers = rows.filter(is_valid).select("file_id", "line_no", *field_columns)
    numeric_casts = {
        name: cast_if_matches(name, WHOLE_NUMBER, "long") for name in ("a", "b", "d")
    }
    numeric_casts["c"] = cast_if_matches("c", PLAIN_NUMBER, "double")
    answers = replace_null_markers(
        raw_answers, NULL_MARKERS, ANSWER_NULL_MARKERS
    ).withColumns(numeric_casts)
    return ParseResult(answers, rows.filter(~is_valid).drop("fields"))


def run_answer_export(
    lines: DataFrame,
    output: OutputFolder,
    columns: Sequence[str] | None = None,
    header: bool = True,
) -> DataFrame:
    """Write the cleaned answers, or only ``columns``, to a CSV ``export`` and read it back."""
    answers, rejected = parse_answers(lines)
    output.write(QUARANTINE, rejected)
    path = output.path("export")
    csv_options = {"header": header, "dialect": EXPORT_DIALECT}
    write_csv(answers, path, columns=columns, null_text=EXPORT_NULL, **csv_options)
    schema = answers.select(*(columns or answers.columns)).schema
    # Set lineSep so that a carriage return inside a field is not treated as a line ending.
    return read_csv(
        lines.sparkSession,
        path,
        schema,
        null_markers=[EXPORT_NULL],
        lineSep="\n",
        **csv_options,
    ).accepted


def parse_ledgers(files: DataFrame, dialect: Dialect = LEDGER_DIALECT) -> ParseResult:
    """Parse ledger files. Empty fields and amounts that are not plain numbers become null."""
    records, rejected = parse_files_with_header(files, LEDGER_COLUMNS, dialect)
    entries = replace_null_markers(records.drop("record_text"), [""])
    amount = cast_if_matches("amount", PLAIN_NUMBER, "double")
    return ParseResult(entries.withColumn("amount", amount), rejected)


def survey_csv_clean_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip the landed survey answers through a clean, pipe-delimited export."""
    lines = split_lines(load_feed(spark, data_dir, "survey"))
    return run_answer_export(lines, OutputFolder.fresh(spark, "answers"))


def ledger_dialect_read(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed ledger entries, quarantining records with the wrong field count."""
    ledgers = parse_ledgers(load_feed(spark, data_dir, "ledger"))
    return OutputFolder.fresh(spark, "ledgers").write_parsed("entries", ledgers)
