"""Relationships between quarterly growth in prices, money supply, interest rates and unemployment."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.operators.bootstrap import regression_band
from tablewright.operators.charts import pair_grid
from tablewright.operators.grouping import drop_null_keys
from tablewright.operators.series import Series, with_series_columns
from tablewright.plans import SEED
from tablewright.plans.macro.figures import (
    AREA_KEY,
    AREA_QUARTER_KEY,
    load_latest_release,
)
from tablewright.sources.outputs import OutputFolder
from tablewright.workspace import materialize

VARIABLES = ["cpi", "m1", "tbilrate", "unemp"]


def log_changes(quarters: DataFrame) -> DataFrame:
    """Compute log differences from each area's previous row, dropping rows where any is null."""

    def build_differences(series: Series) -> dict[str, Column]:
        return {name: series.difference(name) for name in VARIABLES}

    logs = quarters.select(
        *AREA_QUARTER_KEY, *(F.log(name).alias(name) for name in VARIABLES)
    )
    return drop_null_keys(
        with_series_columns(logs, AREA_KEY, ["yr", "qtr"], build_differences), VARIABLES
    )


def macro_regression_band(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress unemployment growth on money growth across all areas, with a 95% confidence band."""
    output = OutputFolder.fresh(spark, "macro_growth")
    changes = output.write(
        "log_changes", log_changes(load_latest_release(spark, data_dir))
    )
    return regression_band(changes, AREA_QUARTER_KEY, "m1", "unemp", seed=SEED)


def macro_pair_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute binned counts for a scatter plot matrix of the growth rates across all areas."""
    changes = log_changes(load_latest_release(spark, data_dir)).select(*VARIABLES)
    return pair_grid(materialize(changes), VARIABLES, bins=25)
