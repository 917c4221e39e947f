"""Extract table cells, links and closed bank lists from HTML pages."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import evaluate_once
from tablewright.functions.date_parsing import parse_timestamp
from tablewright.sources.markup import html_tables, links, table_cells
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.parsed import ParseResult
from tablewright.sources.tables import load_feed, load_table

# Maps the table headers of a closed bank list to output column names.
BANK_HEADINGS = {
    "Bank Name": "bank_name",
    "City": "city",
    "Charter": "charter",
    "Closing Date": "closing_text",
    "Updated Date": "updated_text",
}
BANK_DATE_FORMAT = "MMMM d, yyyy"


def parse_bank_lists(files: DataFrame) -> ParseResult:
    """Parse the first table on each page, using its first row as the header.

    Rows without a parseable closing date are rejected.
    """
    tables = files.select("file_id", F.get(html_tables("body"), 0).alias("rows"))
    rows = tables.withColumn(
        "headings", evaluate_once(F.get("rows", 0)["cell_text"])
    ).select("file_id", "headings", F.posexplode("rows").alias("row_no", "cells"))
    fields = [
        F.get(
            "cells.cell_text", F.array_position("headings", heading).cast("int") - 1
        ).alias(name)
        for heading, name in BANK_HEADINGS.items()
    ]
    banks = rows.filter(F.col("row_no") > 0).select("file_id", "row_no", *fields)
    closing_date = parse_timestamp("closing_text", [BANK_DATE_FORMAT]).cast("date")
    parsed = banks.withColumn("closing_date", closing_date)
    return ParseResult.split(
        parsed, F.isnotnull("closing_date"), parsed.columns, banks.columns
    )


def run_bank_closings(files: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the parsed ``banks`` with their closing dates, and the ``closings_by_year`` report."""
    banks = output.write_parsed("banks", parse_bank_lists(files))
    by_year = banks.groupBy(F.year("closing_date").alias("closing_year"))
    return output.report(
        "closings_by_year", by_year.agg(F.count("*").alias("n_closings"))
    )


def bank_closings_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count bank closings per year in the raw bank feed."""
    files = load_feed(spark, data_dir, "banks")
    return run_bank_closings(files, OutputFolder.fresh(spark, "bank_closings"))


def html_table_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all table cells from the raw bank pages, for layouts that have no parser yet."""
    return table_cells(load_feed(spark, data_dir, "banks"), ["file_id"], "body")


def page_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the target and text of every link in the stored web pages."""
    return links(load_table(spark, data_dir, "pages"), ["page_id"], "html")
