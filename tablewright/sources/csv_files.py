"""Read and write delimited files with a common schema using Spark's splittable CSV source."""

from __future__ import annotations

from collections import Counter
from collections.abc import Collection, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    AtomicType,
    DataType,
    IntegralType,
    NumericType,
    StructType,
)

from tablewright.functions.columns import literal_array, quoted
from tablewright.functions.strings import cast_if_matches, matches_fully
from tablewright.operators.reshape import melt
from tablewright.sources.delimited import NULL_MARKERS, Dialect, replace_null_markers
from tablewright.sources.parsed import ParseResult

CAST_ERRORS_COLUMN = "_misfits"
_CORRUPT_RECORD_COLUMN = "_misshapen"
# Null markers that JSON, NumPy, Python and pandas write for missing list elements.
_LIST_NULL_MARKERS = ("null", "nan", "None", "<NA>")
# Regex patterns for type inference, in priority order: the first matching type is used.
_TYPE_PATTERNS = {
    "bigint": r"[-+]?\d{1,19}",
    "double": r"[-+]?(?:(?:\d+\.?\d*|\.\d+)(?:e[-+]?\d+)?|inf|infinity|nan)",
    "boolean": "true|false",
    "date": r"\d{4}-\d\d-\d\d",
    "timestamp_ntz": r"\d{4}-\d\d-\d\d[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?",
}
# Maps a type to the narrower type that can be widened to it.
_NARROWER_TYPES = {"double": "bigint", "timestamp_ntz": "date"}


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str | None = None,
    *,
    header: bool = True,
    dialect: Dialect = Dialect(),
    null_markers: Collection[str] = NULL_MARKERS,
    column_markers: Mapping[str, Collection[str]] | None = None,
    multi_line: bool = False,
    **options: str | bool,
) -> ParseResult:
    """Read delimited files with the given schema, or infer one if it is omitted.

    With a header, only the ``schema`` columns present in it are selected, and mismatched headers
    across files are an error. Without one, columns are matched by position. ``multi_line`` allows
    newlines in fields, at the cost of one task per file. ``options`` are passed to Spark's reader.

    Records with the wrong field count or a value that fails to cast are rejected, with the columns
    ``file``, ``fault`` and ``record_text``.
    """
    resolved_schema = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    reader = spark.read.options(
        **_build_csv_options(dialect), header=header, multiLine=multi_line, **options
    )
    names = (
        resolved_schema.names
        if resolved_schema and not header
        else reader.csv(path).columns
    )
    # Disable column pruning: Spark only validates a record's field count if it reads every field.
    records = reader.option("columnPruning", False).csv(
        path,
        ", ".join(
            f"{quoted(name)} string" for name in [*names, _CORRUPT_RECORD_COLUMN]
        ),
        columnNameOfCorruptRecord=_CORRUPT_RECORD_COLUMN,
        # Spark cannot validate headers that contain an unnamed column.
        enforceSchema="_c0" in names,
    )
    to_csv_options = {**_build_csv_options(dialect), "ignoreLeadingWhiteSpace": "false"}
    raw_record = F.struct(
        F.col("_metadata.file_path").alias("file"),
        F.when(F.isnotnull(_CORRUPT_RECORD_COLUMN), "field count").alias("fault"),
        F.coalesce(
            _CORRUPT_RECORD_COLUMN,
            F.to_csv(F.struct(*map(quoted, names)), to_csv_options),
        ).alias("text"),
    )
    string_df = replace_null_markers(
        records.withColumn("_record", raw_record), null_markers, column_markers
    )
    if resolved_schema is None:
        types = infer_types(
            string_df.where(F.isnull("_record.fault")).select(*map(quoted, names))
        )
        resolved_schema = StructType.fromDDL(
            ", ".join(f"{quoted(name)} {types[name]}" for name in names)
        )
    output_schema = StructType(
        [field for field in resolved_schema if field.name in names]
    )
    typed_df = cast_columns(string_df, output_schema)
    error = F.coalesce("_record.fault", CAST_ERRORS_COLUMN)
    rejected_columns = [
        "_record.file",
        error.alias("fault"),
        F.col("_record.text").alias("record_text"),
    ]
    return ParseResult.split(
        typed_df,
        error.isNull(),
        list(map(quoted, output_schema.names)),
        rejected_columns,
    )


def cast_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns to ``schema``, listing failed columns in ``CAST_ERRORS_COLUMN``.

    Values that fail to cast become null. Integers may be formatted like ``2.0``, and numeric arrays
    like ``[1, 2]`` or ``[1 2]``, as pandas writes them. Other nested types are parsed as JSON.
    """
    casts = {
        field.name: _cast_text(F.col(quoted(field.name)), field.dataType)
        for field in schema
    }
    has_value = F.array(*(F.isnotnull(quoted(name)) for name in casts)).cast(
        "array<boolean>"
    )
    non_null_columns = F.zip_with(
        has_value,
        literal_array(casts, "string"),
        lambda is_set, name: F.when(is_set, name),
    )
    # A cast failed if the column was non-null before it and is null afterwards.
    typed_df = df.withColumns({**casts, CAST_ERRORS_COLUMN: non_null_columns})
    failed_columns = F.concat_ws(
        ", ", F.array_except(CAST_ERRORS_COLUMN, non_null_columns)
    )
    return typed_df.withColumn(CAST_ERRORS_COLUMN, F.nullif(failed_columns, F.lit("")))


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type that fits all values of each string column.

    Scans all rows once. Spark's built-in schema inference supports only one null marker, so any
    other marker would cause a column to be inferred as string.
    """
    value_type = F.when(F.lit(False), None)
    for data_type in _TYPE_PATTERNS:
        cast_value = cast_if_matches(
            "value", rf"(?i)\s*(?:{_TYPE_PATTERNS[data_type]})\s*", data_type
        )
        value_type = value_type.when(cast_value.isNotNull(), data_type)
    type_counts = (
        melt(df, [], drop_nulls=True)
        .groupBy("variable", value_type.otherwise("string"))
        .count()
    )
    counts_by_column = {name: Counter() for name in df.columns}
    for name, data_type, count in type_counts.collect():
        counts_by_column[name][data_type] = count

    def find_narrowest_type(counts: Counter) -> str:
        for wide, narrow in _NARROWER_TYPES.items():
            if counts[wide]:
                counts[wide] += counts.pop(narrow, 0)
        required_count = max(counts.total(), 1)
        return next(
            (
                candidate
                for candidate in _TYPE_PATTERNS
                if counts[candidate] >= required_count
            ),
            "string",
        )

    return {
        name: find_narrowest_type(counts) for name, counts in counts_by_column.items()
    }


def write_csv(
    df: DataFrame,
    path: str,
    *,
    columns: Sequence[str] | None = None,
    header: bool = True,
    dialect: Dialect = Dialect(),
    null_text: str = "",
) -> None:
    """Write all or selected columns as delimited files, keeping whitespace and doubling quotes."""
    output_df = df if columns is None else df.select(*map(quoted, columns))
    output_df.write.options(**_build_csv_options(dialect)).csv(
        path,
        header=header,
        nullValue=null_text,
        ignoreLeadingWhiteSpace=False,
        ignoreTrailingWhiteSpace=False,
    )


def _cast_text(text: Column, data_type: DataType) -> Column:
    if isinstance(data_type, IntegralType):
        decimal_value = text.try_cast("decimal(38, 18)")
        integer_value = F.when(
            decimal_value % 1 == 0, decimal_value.try_cast(data_type)
        )
        return F.coalesce(text.try_cast(data_type), integer_value)
    if isinstance(data_type, AtomicType):
        return text.try_cast(data_type)
    if isinstance(data_type, ArrayType) and isinstance(
        data_type.elementType, NumericType
    ):
        return _parse_numeric_array(text, data_type.elementType)
    return F.when(F.isnotnull(F.try_parse_json(text)), F.from_json(text, data_type))


def _parse_numeric_array(text: Column, element_type: DataType) -> Column:
    def parse_item(item: Column) -> Column:
        return F.when(~item.isin(*_LIST_NULL_MARKERS), _cast_text(item, element_type))

    items = F.regexp_extract_all(text, F.lit(r"[^\[\]\s,]+"), 0)
    all_valid = F.forall(
        items,
        lambda item: item.isin(*_LIST_NULL_MARKERS) | parse_item(item).isNotNull(),
    )
    return F.when(
        matches_fully(text, r"\s*\[[^\[\]]*\]\s*") & all_valid,
        F.transform(items, parse_item),
    )


def _build_csv_options(dialect: Dialect) -> dict[str, str]:
    options = {
        "sep": dialect.separator,
        "quote": dialect.quote,
        "escape": dialect.quote,
    }
    # By default, Spark writes LF and reads both LF and CRLF.
    return (
        options
        if dialect.line_end == "\n"
        else {**options, "lineSep": dialect.line_end}
    )
