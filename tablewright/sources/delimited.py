"""Parse delimited text stored in a DataFrame column, where headers may differ between files."""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.columns import (
    ColumnOrName,
    literal_array,
    evaluate_once,
    quoted,
    sql_text,
)
from tablewright.functions.strings import escape, replace_text
from tablewright.operators.selection import TEXT, get_columns_of_kind, with_sql_columns
from tablewright.operators.skew import look_up
from tablewright.sources.parsed import ParseResult
from tablewright.workspace import materialize

Columns = Sequence[str] | Mapping[str, str]

# Field values that commonly represent a missing value.
NULL_MARKERS = ("", "NA", "N/A", "NULL", "null", "NaN")


@dataclass(frozen=True)
class Dialect:
    """Delimiter and quoting rules for fields and records.

    A field that starts with ``quote`` may contain separators, line endings and doubled quotes.
    Elsewhere, a quote is a literal character. Backslashes are always literal.
    """

    separator: str = ","
    quote: str = '"'
    line_end: str = "\n"

    def records(self, body: ColumnOrName) -> Column:
        """Split a file into an array of raw records, skipping empty lines."""
        return F.regexp_extract_all(body, F.lit(self._record), 1)

    def header(self, body: ColumnOrName) -> Column:
        """Return the fields of a file's first record, or null if it has no records."""
        return self.fields(F.nullif(F.regexp_extract(body, self._record, 1), F.lit("")))

    def fields(self, record: ColumnOrName) -> Column:
        """Split a record into an array of unquoted field values."""
        field_pattern = (
            rf"\G{escape(self.separator)}({self._field_until(self.separator)})"
        )
        quote = escape(self.quote)
        quoted_field_pattern = rf"(?s)\A{quote}({self._quoted_text}){quote}?(.*)"

        def unquote(raw_field: Column) -> Column:
            content, suffix = (
                F.regexp_extract(raw_field, quoted_field_pattern, group)
                for group in (1, 2)
            )
            value = F.concat(replace_text(content, self.quote * 2, self.quote), suffix)
            return F.when(raw_field.startswith(self.quote), value).otherwise(raw_field)

        prefixed_record = F.concat(F.lit(self.separator), record)
        return F.transform(
            F.regexp_extract_all(prefixed_record, F.lit(field_pattern), 1), unquote
        )

    @property
    def _record(self) -> str:
        separator = escape(self.separator)
        line_end = escape(self.line_end)
        field_pattern = self._field_until(self.separator, self.line_end)
        return rf"\G(?:{line_end})*+(?!\z)({field_pattern}(?:{separator}{field_pattern})*+)"

    @property
    def _quoted_text(self) -> str:
        quote = escape(self.quote)
        return f"(?:[^{quote}]++|{quote}{quote})*+"

    def _field_until(self, *delimiters: str) -> str:
        """Build a field regex that never backtracks, so it needs linear time and constant stack."""
        quote = escape(self.quote)
        delimiter_pattern = "|".join(map(escape, delimiters))
        first_chars = escape("".join(delimiter[0] for delimiter in delimiters))
        unquoted_pattern = (
            f"(?:[^{first_chars}]++|(?!{delimiter_pattern})[{first_chars}])*+"
        )
        return f"(?:{quote}{self._quoted_text}{quote}?)?+{unquoted_pattern}"


def replace_null_markers(
    df: DataFrame,
    markers: Collection[str],
    column_markers: Mapping[str, Collection[str]] | None = None,
) -> DataFrame:
    """Replace string values that match a global or column-specific marker with null."""
    replacements = {}
    for name in get_columns_of_kind(df, TEXT):
        in_list = ", ".join(
            ["NULL", *map(sql_text, [*markers, *(column_markers or {}).get(name, ())])]
        )
        replacements[name] = f"if({quoted(name)} IN ({in_list}), NULL, {quoted(name)})"
    return with_sql_columns(df, replacements)


def parse_files_with_header(
    files_df: DataFrame, columns: Columns, dialect: Dialect = Dialect()
) -> ParseResult:
    """Extract string columns from whole files by header name, renaming them if given a mapping.

    ``record_no`` is the zero-based index of each data record in its file, and ``record_text`` is
    its raw text. Columns missing from a file are null. Records whose field count differs from the
    header's are rejected but keep their record number.
    """
    records_df = files_df.withColumn(
        "header", evaluate_once(dialect.header("body"))
    ).select(
        "file_id",
        _resolve_column_positions(columns),
        dialect.records("body").alias("records"),
    )
    data_records = F.posexplode(F.slice("records", 2, F.size("records"))).alias(
        "record_no", "record_text"
    )
    return _extract_named_fields(
        records_df.select("file_id", "layout", data_records),
        "record_text",
        columns,
        dialect,
    )


def parse_lines_with_header(
    lines_df: DataFrame, columns: Columns, dialect: Dialect = Dialect()
) -> ParseResult:
    """Like ``parse_files_with_header``, but for files of any size with one record per line."""
    layouts_df = extract_headers(lines_df, dialect).select(
        "file_id", _resolve_column_positions(columns)
    )
    records_df = lines_df.filter((F.col("line_no") > 0) & (F.col("line_text") != ""))
    joined_df = look_up(records_df, materialize(layouts_df), ["file_id"])
    return _extract_named_fields(joined_df, "line_text", columns, dialect)


def extract_headers(lines_df: DataFrame, dialect: Dialect = Dialect()) -> DataFrame:
    """Return each ``file_id`` with the fields of its first line in the ``header`` array."""
    header_lines_df = lines_df.filter(
        (F.col("line_no") == 0) & (F.col("line_text") != "")
    )
    return header_lines_df.select(
        "file_id", evaluate_once(dialect.fields("line_text")).alias("header")
    )


def _resolve_column_positions(columns: Columns) -> Column:
    """Return the field count of ``header`` and each requested column's index (-1 if missing)."""
    names = literal_array(columns, "string")
    positions = F.transform(
        names, lambda name: F.array_position("header", name).cast("int") - 1
    )
    return F.struct(F.size("header").alias("width"), positions.alias("places")).alias(
        "layout"
    )


def _extract_named_fields(
    records_df: DataFrame, text_column: str, columns: Columns, dialect: Dialect
) -> ParseResult:
    names = columns.values() if isinstance(columns, Mapping) else columns
    field_exprs = [
        f"get(fields, layout.places[{i}]) AS {quoted(name)}"
        for i, name in enumerate(names)
    ]
    raw_columns = records_df.drop("layout").columns
    fields_df = records_df.withColumn(
        "fields", evaluate_once(dialect.fields(text_column))
    )
    is_valid = F.size("fields") == F.col("layout.width")
    return ParseResult(
        fields_df.filter(is_valid).selectExpr(*raw_columns, *field_exprs),
        fields_df.filter(~is_valid).select(*raw_columns),
    )
