"""Merge and compare releases (vintages) of the quarterly figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.cleaning import mask_non_finite
from tablewright.operators.joins import (
    combine_first,
    compare_tables,
    summarize_comparison,
)
from tablewright.plans.macro.figures import AREA_QUARTER_KEY, ITEMS
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.store import TableStore
from tablewright.sources.tables import load_table
from tablewright.workspace import make_unique_path


def get_vintage(figures: DataFrame, vintage: int) -> DataFrame:
    """Return the figures of one vintage, with non-finite values replaced by null."""
    return mask_non_finite(figures.filter(F.col("vintage") == vintage)).select(
        *AREA_QUARTER_KEY, *ITEMS
    )


def upsert_vintages(store: TableStore, name: str, releases: DataFrame) -> DataFrame:
    """Upsert one or more vintages into a stored table, creating it if needed, and return it.

    New quarters are inserted. Each value is updated independently, unless it is missing from the
    revision. The table tracks the source vintage of every value, so the upsert is idempotent and
    gives the same result however the vintages are ordered or batched.
    """
    source_vintages = {
        f"{item}_vintage": F.when(F.isnotnull(item), F.col("vintage")) for item in ITEMS
    }
    rows = mask_non_finite(releases).withColumns(source_vintages)
    rows = rows.withColumnRenamed("vintage", "latest_vintage")
    if name in store:
        rows = store.get(name).unionByName(rows)
    merged = rows.groupBy(*AREA_QUARTER_KEY).agg(
        F.max("latest_vintage").alias("latest_vintage"),
        *(
            F.max_by(item, vintage_column).alias(item)
            for item, vintage_column in zip(ITEMS, source_vintages)
        ),
        *(
            F.max(vintage_column).alias(vintage_column)
            for vintage_column in source_vintages
        ),
    )
    return store.put(name, merged).drop(*source_vintages)


def run_release_comparison(
    figures: DataFrame, output: OutputFolder, old_vintage: int = 1, new_vintage: int = 2
) -> DataFrame:
    """Write a cell-level ``comparison`` of two vintages and an ``agreement`` summary report."""
    diff = compare_tables(
        get_vintage(figures, old_vintage),
        get_vintage(figures, new_vintage),
        AREA_QUARTER_KEY,
    )
    diff = output.write("comparison", diff)
    output.report("agreement", summarize_comparison(diff))
    return diff


def macro_patch_revisions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the first release, upsert all revisions, and return the latest non-null values."""
    figures = load_table(spark, data_dir, "macro_quarters")
    store = TableStore(spark, make_unique_path(spark, "macro_store"))
    (first_vintage,) = figures.agg(F.min("vintage")).first()
    upsert_vintages(store, "figures", figures.filter(F.col("vintage") == first_vintage))
    return upsert_vintages(
        store, "figures", figures.filter(F.col("vintage") > first_vintage)
    )


def macro_compare_vintages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the first two releases, distinguishing revisions from rounding differences."""
    figures = load_table(spark, data_dir, "macro_quarters")
    return run_release_comparison(
        figures, OutputFolder.fresh(spark, "macro_comparison")
    )


def macro_second_release_patched(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the second release, with missing values filled from the first."""
    figures = load_table(spark, data_dir, "macro_quarters")
    return combine_first(
        get_vintage(figures, 2), get_vintage(figures, 1), AREA_QUARTER_KEY
    )
