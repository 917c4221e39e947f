"""Strict parsing of JSON columns, and record-oriented or column-oriented JSON export."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, LongType, StringType, StructType

from tablewright.functions.columns import ColumnOrName, as_column, evaluate_once
from tablewright.sources.parsed import ParseResult

KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "misfit",
}


def parse_objects(files_df: DataFrame, schema: str) -> ParseResult:
    """Parse each ``body`` that is exactly one JSON object into the ``document`` struct."""
    return _parse_json(files_df, StructType.fromDDL(schema), StructType())


def parse_object_arrays(files_df: DataFrame, schema: str) -> ParseResult:
    """Parse each ``body`` that is exactly one JSON array of objects into ``document``."""
    return _parse_json(
        files_df, ArrayType(StructType.fromDDL(schema)), ArrayType(StructType())
    )


def write_json(df: DataFrame, path: str) -> None:
    """Write rows as JSON Lines, including null fields."""
    df.write.options(**KEEP_NULLS_OPTIONS).json(path)


def to_json_layouts(
    df: DataFrame,
    group_by: Sequence[str],
    order_by: Sequence[str],
    label: ColumnOrName,
    value_columns: Sequence[str],
) -> DataFrame:
    """Return two JSON documents and ``n_rows`` per group. Group size must be bounded.

    ``records_json`` is a sorted array with one ``order_by`` and ``value_columns`` object per row.
    ``columns_json`` maps each of the ``value_columns`` to an object of values keyed by row label.
    """
    row_struct = F.struct(*order_by, *value_columns, as_column(label).alias("_label"))
    grouped_df = df.groupBy(*group_by).agg(
        F.sort_array(F.collect_list(row_struct)).alias("rows")
    )
    rows = F.col("rows")
    records = F.transform(rows, lambda row: row.dropFields("_label"))
    column_maps = [
        F.map_from_arrays(rows["_label"], rows[name]).alias(name)
        for name in value_columns
    ]
    return grouped_df.select(
        *group_by,
        F.size(rows).cast("long").alias("n_rows"),
        F.to_json(records, KEEP_NULLS_OPTIONS).alias("records_json"),
        F.to_json(F.struct(*column_maps), KEEP_NULLS_OPTIONS).alias("columns_json"),
    )


def _parse_json(
    files_df: DataFrame, data_type: DataType, structure_type: DataType
) -> ParseResult:
    """Parse JSON, nulling mistyped values. Reject only bodies that violate ``structure_type``."""
    # Spark's parser ignores anything after the first value. Wrapping the body forces it to read
    # through to a sentinel field, so trailing text surfaces as an error or as a second value.
    sentinel = F.xxhash64("body")
    wrapped_json = F.concat(
        F.lit('{"values":['), "body", F.lit('],"seal":'), sentinel, F.lit("}")
    )

    def parse_wrapped(value_type: DataType) -> Column:
        wrapper_schema = (
            StructType().add("values", ArrayType(value_type)).add("seal", LongType())
        )
        return F.from_json(
            wrapped_json,
            wrapper_schema.add("misfit", StringType()),
            _STRICT_JSON_OPTIONS,
        )

    def is_valid_parse(parsed: Column) -> Column:
        document = F.get(parsed["values"], 0)
        condition = parsed["misfit"].isNull() & (parsed["seal"] == sentinel)
        condition &= (F.size(parsed["values"]) == 1) & document.isNotNull()
        if isinstance(structure_type, ArrayType):
            condition &= F.forall(document, lambda element: element.isNotNull())
        return F.coalesce(condition, F.lit(False))

    parsed_df = files_df.withColumn("parsed", evaluate_once(parse_wrapped(data_type)))
    # A corrupt record may just be a field type mismatch, so reparse failures for structure only.
    matches_schema = is_valid_parse(F.col("parsed"))
    parsed_df = parsed_df.withColumn(
        "outlined",
        evaluate_once(F.when(~matches_schema, parse_wrapped(structure_type))),
    )
    is_valid = matches_schema | is_valid_parse(F.col("outlined"))
    document = F.get("parsed.values", 0).alias("document")
    return ParseResult.split(
        parsed_df, is_valid, ["file_id", document], files_df.columns
    )
