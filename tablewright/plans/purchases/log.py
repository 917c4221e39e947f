"""Ingest raw purchase logs into a typed table and run the customer analysis on them.

Logs have no header. Each line holds a customer id, a ``yyyyMMdd`` date, a quantity and an amount,
separated by whitespace. Input rows have the columns ``file_id``, ``line_no`` and ``line_text``.
"""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.functions.dates import date_from_number
from tablewright.functions.strings import (
    WHOLE_NUMBER,
    cast_if_matches,
    matches_fully,
    words,
)
from tablewright.operators.selection import move_keys_first
from tablewright.operators.summaries import describe
from tablewright.plans.purchases import analysis
from tablewright.session import run_concurrently
from tablewright.sources import filesystem
from tablewright.sources.outputs import QUARANTINE, OutputFolder
from tablewright.sources.parsed import ParseResult
from tablewright.sources.tables import load_table
from tablewright.sources.text import read_lines
from tablewright.workspace import materialize

LINE_KEY = ["file_id", "line_no"]
FIELD_NAMES = ["id", "date", "qty", "amt"]


def load_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored log lines, deduplicating redelivered ones."""
    return load_table(spark, data_dir, "purchase_log").distinct()


def validate_lines(lines: DataFrame) -> DataFrame:
    """Parse lines into raw ``fields`` and typed values, with a ``verdict`` and text if invalid."""
    fields = F.col("fields")
    raw_id, raw_date, raw_qty, raw_amt = (
        F.get(fields, i) for i in range(len(FIELD_NAMES))
    )
    ymd = cast_if_matches(raw_date, r"\d{8}", "int")
    values = F.struct(
        cast_if_matches(raw_id, r"\d{1,18}", "long").alias("customer_id"),
        date_from_number(ymd, first_year=1).alias("purchase_date"),
        cast_if_matches(raw_qty, r"-?\d{1,9}", "long").alias("qty"),
        cast_if_matches(raw_amt, r"-?\d{1,15}(\.\d+)?", "double").alias("amt"),
    )
    rejection_reason = (
        F.when(F.zeroifnull(F.array_size(fields)) == 0, "blank")
        .when(F.array_size(fields) != len(FIELD_NAMES), "field_count")
        .when(F.isnull("values.customer_id"), "bad_id")
        .when(F.isnull("values.purchase_date"), "bad_date")
        .when(F.isnull("values.qty"), "bad_qty")
        .when(F.isnull("values.amt"), "bad_amt")
    )
    parsed = lines.withColumn("fields", words("line_text")).withColumn("values", values)
    validated = parsed.withColumn("verdict", rejection_reason)
    rejected_text = F.when(F.isnotnull("verdict"), F.col("line_text")).alias(
        "line_text"
    )
    return validated.select(*LINE_KEY, "fields", "verdict", rejected_text, "values.*")


def split_valid_and_rejected(checked: DataFrame) -> ParseResult:
    """Split lines into valid purchases and rejected lines, each with its first validation error."""
    valid = checked.filter(F.isnull("verdict")).drop("fields", "verdict", "line_text")
    return ParseResult(
        valid,
        checked.filter(F.isnotnull("verdict")).select(
            *LINE_KEY, "verdict", "line_text"
        ),
    )


def profile_fields(tokenized_lines: DataFrame) -> DataFrame:
    """Count missing, integer, decimal and text values per field, with the min, max and mean."""

    def build_field_profile(position: int, name: str) -> Column:
        value = F.get("fields", position)
        number = cast_if_matches(value, rf"{WHOLE_NUMBER}(\.\d+)?", "double")
        n_integer = F.count_if(matches_fully(value, WHOLE_NUMBER))
        return F.struct(
            F.lit(name).alias("field_name"),
            F.count_if(value.isNull()).alias("n_absent"),
            n_integer.alias("n_integer"),
            (F.count(number) - n_integer).alias("n_decimal"),
            (F.count(value) - F.count(number)).alias("n_text"),
            F.min(number).alias("min_value"),
            F.max(number).alias("max_value"),
            F.avg(number).alias("mean"),
        )

    non_blank = tokenized_lines.filter(F.array_size("fields") > 0)
    profiles = F.array(
        *(
            build_field_profile(position, name)
            for position, name in enumerate(FIELD_NAMES)
        )
    )
    return non_blank.agg(profiles.alias("censuses")).select(F.inline("censuses"))


def run_log_ingest(lines: DataFrame, output: OutputFolder) -> DataFrame:
    """Append valid lines to ``purchases``, quarantine the rest, and return each line's status.

    The job is idempotent: lines that are already stored are skipped, so it can be rerun after an
    interruption or on a log folder with new data.
    """
    spark = lines.sparkSession

    def append_new_rows(name: str, rows: DataFrame) -> DataFrame:
        path = output.path(name)
        reader = spark.read.schema(rows.schema)
        if filesystem.exists(spark, path):
            rows = rows.join(reader.parquet(path), LINE_KEY, "anti")
        rows.write.mode("append").parquet(path)
        return reader.parquet(path)

    checked = materialize(validate_lines(lines).drop("fields"))
    tables = dict(zip(["purchases", QUARANTINE], split_valid_and_rejected(checked)))
    append_actions = {
        name: partial(append_new_rows, name, rows) for name, rows in tables.items()
    }
    loaded, quarantined = run_concurrently(spark, append_actions).values()
    loaded = move_keys_first(
        loaded.withColumn("verdict", F.lit("ok")), [*LINE_KEY, "verdict"]
    )
    return loaded.unionByName(quarantined.drop("line_text"), allowMissingColumns=True)


def run_purchase_analysis(
    lines: DataFrame, as_of: date, output: OutputFolder
) -> DataFrame:
    """Write all analysis tables and return the per-customer totals.

    The log is read once, into ``checked_lines``. All tables except the input reports are then
    built concurrently from ``customer_days``.
    """
    checked = output.write("checked_lines", validate_lines(lines))
    purchases, rejected = split_valid_and_rejected(checked)
    days = output.write("customer_days", analysis.customer_days(purchases))
    repeat_customers = analysis.find_repeat_customers(days)
    tables = {
        QUARANTINE: rejected,
        "daily_trend": analysis.daily_trend(days),
        "largest_days": analysis.largest_days(days),
        "first_and_last_counts": analysis.first_and_last_counts(repeat_customers),
        "lifetime_counts": analysis.lifetime_counts(repeat_customers),
    }
    steps = {
        "reports": partial(_write_input_reports, checked, purchases, days, output),
        "tables": partial(output.write_all, tables),
        "customers": partial(_write_monthly_and_customer_tables, days, as_of, output),
    }
    return run_concurrently(lines.sparkSession, steps)["customers"]


def analyze_log_folder(
    spark: SparkSession, log_folder: str, as_of: date, output_folder: str
) -> DataFrame:
    """Run the full customer analysis on a folder of log files and write the results."""
    return run_purchase_analysis(
        read_lines(spark, log_folder), as_of, OutputFolder(output_folder)
    )


def purchase_log_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the log and return each line's ``verdict``, with parsed values if it is ``ok``."""
    return run_log_ingest(
        load_lines(spark, data_dir), OutputFolder.fresh(spark, "purchase_log")
    )


def purchase_log_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each field of the raw log to preview what ingestion would reject."""
    lines = load_lines(spark, data_dir)
    return profile_fields(lines.withColumn("fields", evaluate_once(words("line_text"))))


def customer_purchase_analysis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each customer's totals, lifetime, recency and months as top buyer from the log."""
    output = OutputFolder.fresh(spark, "purchase_analysis")
    return run_purchase_analysis(load_lines(spark, data_dir), analysis.AS_OF, output)


def _write_input_reports(
    checked: DataFrame, purchases: DataFrame, days: DataFrame, output: OutputFolder
) -> None:
    output.report("field_types", profile_fields(checked))
    output.report("statistics", describe(purchases, ["qty", "amt"]))
    row_count_histogram = days.groupBy("n_rows").agg(
        F.count("*").alias("n_customer_days")
    )
    output.report("rows_per_customer_day", row_count_histogram)


def _write_monthly_and_customer_tables(
    days: DataFrame, as_of: date, output: OutputFolder
) -> DataFrame:
    customer_months = materialize(analysis.aggregate_customer_months(days))
    monthly_tables = {
        "monthly_shares": analysis.monthly_shares(customer_months),
        "monthly_leaders": analysis.monthly_leaders(customer_months),
    }
    leaders = output.write_all(monthly_tables)["monthly_leaders"]
    months_led = leaders.select("customer_id", "months_led").distinct()
    totals = analysis.customer_totals(customer_months, as_of).join(
        months_led, "customer_id", "left"
    )
    return output.write("customer_totals", totals.fillna({"months_led": 0}))
