"""The credit table: one row per borrower, with features and a label that is 1 for a default."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, IntegerType, LongType, StructField, StructType

from tablewright.operators.cleaning import drop_duplicates
from tablewright.operators.reshape import get_distinct_levels
from tablewright.operators.selection import conform_columns, get_numeric_columns
from tablewright.sources.csv_files import CAST_ERRORS_COLUMN, cast_columns
from tablewright.sources.delimited import (
    NULL_MARKERS,
    extract_headers,
    parse_lines_with_header,
    replace_null_markers,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.parsed import ParseResult
from tablewright.sources.tables import load_feed, load_table
from tablewright.sources.text import decode, split_lines
from tablewright.workspace import materialize

KEY = "custid"
LABEL = "status"
SAVED_INDEX = "saved_index"
NON_FEATURE_COLUMNS = (KEY, SAVED_INDEX, LABEL)
EXPORT_ENCODING = "gbk"

# Each behaviour has one column per lookback period, e.g. ``spend_3m``.
BEHAVIOURS = (
    "spend repay cash_out balance overdue_amt transfer_in transfer_out fee night_share online_share"
    " fail_rate min_pay_rate"
).split()
LOOKBACK_PERIODS = ["1m", "3m", "6m", "12m", "24m"]
_COUNT_COLUMNS = (
    "age cards_held loans_open loans_closed overdue_count inquiry_count address_changes"
    " active_months dependents has_mortgage form_version"
).split()
_AMOUNT_COLUMNS = (
    "bureau_score behavior_score monthly_income debt_ratio credit_limit utilization savings"
    " tenure_years rent_share legacy_score"
).split()
_HISTORY_COLUMNS = [
    f"{behaviour}_{period}" for behaviour in BEHAVIOURS for period in LOOKBACK_PERIODS
]
# All other columns are strings.
NUMERIC_TYPES = {
    LABEL: IntegerType(),
    **dict.fromkeys([KEY, SAVED_INDEX, *_COUNT_COLUMNS], LongType()),
    **dict.fromkeys([*_AMOUNT_COLUMNS, *_HISTORY_COLUMNS], DoubleType()),
}


def load_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the credit records of all borrowers."""
    return load_table(spark, data_dir, "credit_records")


def filter_labelled(records: DataFrame) -> DataFrame:
    """Return the borrowers with a known outcome (a label of 0 or 1)."""
    return records.filter(F.col(LABEL).isin(0, 1))


def get_numeric_features(records: DataFrame) -> list[str]:
    """Return the numeric column names, excluding the key, the label and the export's row index."""
    return get_numeric_columns(records, exclude=NON_FEATURE_COLUMNS)


def read_exports(lines: DataFrame) -> ParseResult:
    """Parse CSV export lines into one typed row per borrower, allowing any column order.

    The schema is the union of all file headers, cast according to ``NUMERIC_TYPES``; the unnamed
    column becomes ``SAVED_INDEX``. Borrowers are deduplicated, keeping the last record. Lines
    with the wrong field count or a missing id are rejected, with the reason in ``fault``. A line
    with a value that fails to cast is also rejected, but its borrower is kept with that value
    set to null.
    """
    order_columns = ["file_id", "line_no"]
    header_names = get_distinct_levels(
        extract_headers(lines).select(F.explode("header").alias("name")), "name"
    )
    column_mapping = {name: name or SAVED_INDEX for name in (KEY, *header_names)}
    records, malformed = parse_lines_with_header(lines, column_mapping)
    numeric_fields = [
        StructField(*item)
        for item in NUMERIC_TYPES.items()
        if item[0] in column_mapping.values()
    ]
    typed = materialize(
        cast_columns(
            replace_null_markers(records, NULL_MARKERS), StructType(numeric_fields)
        )
    )

    reject_reason = F.coalesce(CAST_ERRORS_COLUMN, F.when(F.isnull(KEY), KEY)).alias(
        "fault"
    )
    rejected = typed.select(*malformed.columns, reject_reason).filter(
        F.isnotnull("fault")
    )
    keyed_records = typed.filter(F.isnotnull(KEY)).drop("line_text", CAST_ERRORS_COLUMN)
    borrowers = drop_duplicates(keyed_records, [KEY], order_columns, keep="last").drop(
        *order_columns
    )
    non_feature_types = {name: NUMERIC_TYPES[name] for name in NON_FEATURE_COLUMNS}
    return ParseResult(
        conform_columns(borrowers, non_feature_types | dict(borrowers.dtypes)),
        rejected.union(malformed.withColumn("fault", F.lit("field count"))),
    )


def credit_export_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the landed GBK-encoded exports into a credit table, quarantining bad records."""
    files = load_feed(spark, data_dir, "credit", "raw_bytes")
    decoded = files.select(
        "file_id", decode("raw_bytes", EXPORT_ENCODING).alias("body")
    )
    output = OutputFolder.fresh(spark, "credit_exports")
    return output.write_parsed(
        "credit_records", read_exports(materialize(split_lines(decoded)))
    )
