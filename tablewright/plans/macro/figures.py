"""Reshaping, JSON export and regression on the latest release of the quarterly figures."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName
from tablewright.functions.periods import MONTH, QUARTER
from tablewright.operators.cleaning import drop_duplicates, mask_non_finite
from tablewright.operators.grouping import summarize
from tablewright.operators.regression import least_squares
from tablewright.operators.reshape import melt, pivot
from tablewright.sources.json_documents import to_json_layouts
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import load_table
from tablewright.workspace import materialize

AREA_KEY = ["area_id"]
AREA_QUARTER_KEY = ["area_id", "yr", "qtr"]
HEADLINE_ITEMS = ["realgdp", "infl", "unemp"]
ITEMS = [*HEADLINE_ITEMS, "cpi", "m1", "tbilrate"]


def get_latest_release(figures: DataFrame) -> DataFrame:
    """Deduplicate to the latest vintage per area and quarter, without filling missing values."""
    return mask_non_finite(
        drop_duplicates(figures, AREA_QUARTER_KEY, ["vintage"], keep="last")
    )


def load_latest_release(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored figures and apply ``get_latest_release``."""
    return get_latest_release(load_table(spark, data_dir, "macro_quarters"))


def run_long_format(figures: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the headline items in ``long`` and pivoted ``wide`` format, dated by quarter end."""
    period = QUARTER.of_fields("yr", "qtr")
    quarters = get_latest_release(
        figures.filter(period.isNotNull() & (F.col("yr") >= 1000))
    ).withColumns(
        {"period_name": QUARTER.name(period), "period_end": QUARTER.last_day(period)}
    )
    id_columns = ["area_id", "period_name", "period_end"]
    long_df = melt(
        quarters, id_columns, HEADLINE_ITEMS, "item", "item_value", drop_nulls=True
    )
    long_df = output.write("long", long_df)
    wide_df = pivot(
        long_df, ["area_id", "period_end"], "item", ["item_value"], HEADLINE_ITEMS
    )
    output.write("wide", wide_df)
    return long_df


def run_json_export(figures: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the headline items as JSON Lines ``by_record`` and ``by_column``, one line per area.

    Both exports are read back, and the job fails if their values differ.
    """
    spark = figures.sparkSession
    layouts = to_json_layouts(
        get_latest_release(figures),
        AREA_KEY,
        ["yr", "qtr"],
        _label("yr", "qtr"),
        HEADLINE_ITEMS,
    )
    areas = materialize(layouts.withColumnRenamed("n_rows", "n_quarters"))

    def round_trip(name: str, json_column: str, data_type: str) -> DataFrame:
        line = F.format_string(f'{{"area_id":%d,"{name}":%s}}', "area_id", json_column)
        areas.select(line).write.text(output.path(name))
        return spark.read.json(output.path(name), f"area_id long, {name} {data_type}")

    double_fields = ", ".join(f"{item}: double" for item in HEADLINE_ITEMS)
    map_fields = ", ".join(f"{item}: map<string, double>" for item in HEADLINE_ITEMS)
    by_record = round_trip(
        "by_record",
        "records_json",
        f"array<struct<yr: int, qtr: int, {double_fields}>>",
    )
    by_column = round_trip("by_column", "columns_json", f"struct<{map_fields}>")

    labels = F.transform(
        "by_record", lambda record: _label(record["yr"], record["qtr"])
    )
    layouts_match = labels.isNotNull()
    for item in HEADLINE_ITEMS:
        item_map = F.col("by_column")[item]
        layouts_match &= F.map_keys(item_map).eqNullSafe(labels)
        layouts_match &= F.map_values(item_map).eqNullSafe(F.col("by_record")[item])
    if (
        not by_record.join(by_column, AREA_KEY, "outer")
        .filter(~layouts_match)
        .isEmpty()
    ):
        raise RuntimeError(f"the two JSON layouts in {output.root} disagree")
    return areas


def macro_long_format(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per area, quarter and headline item, for use in charts and databases."""
    figures = load_table(spark, data_dir, "macro_quarters")
    return run_long_format(figures, OutputFolder.fresh(spark, "macro_long"))


def macro_json_export(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export each area's quarters as a record-oriented and a column-oriented JSON document."""
    figures = load_table(spark, data_dir, "macro_quarters")
    return run_json_export(figures, OutputFolder.fresh(spark, "macro_json"))


def macro_area_regression(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a linear regression of unemployment on inflation and the interest rate for each area."""
    fits = least_squares(
        load_latest_release(spark, data_dir), "unemp", ["infl", "tbilrate"], AREA_KEY
    )
    return fits.withColumnRenamed("n_rows", "n_quarters")


def macro_period_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each area's quarter and month range, missing quarter count and next expected quarter."""
    period = QUARTER.of_fields("yr", "qtr").alias("period")
    quarters = (
        load_table(spark, data_dir, "macro_quarters")
        .select("area_id", period)
        .distinct()
    )
    aggregates = {
        "first": ("period", "min"),
        "last": ("period", "max"),
        "n_quarters": ("period", "size"),
    }
    first, last = F.col("first"), F.col("last")
    return summarize(quarters.dropna(), AREA_KEY, aggregates).select(
        "area_id",
        QUARTER.name(first).alias("first_quarter"),
        QUARTER.name(last).alias("last_quarter"),
        MONTH.name(QUARTER.convert(first, MONTH, end=False)).alias("first_month"),
        MONTH.name(QUARTER.convert(last, MONTH)).alias("last_month"),
        "n_quarters",
        (last - first + 1 - F.col("n_quarters")).alias("n_missing"),
        QUARTER.name(last + 1).alias("next_quarter"),
    )


def _label(year: ColumnOrName, quarter: ColumnOrName) -> Column:
    return F.concat_ws("Q", year, quarter)
