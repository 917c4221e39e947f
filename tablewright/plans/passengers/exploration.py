"""Exploratory analysis of the passenger data: distributions, ranks and value counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.aggregates import correlation, label_of_max
from tablewright.operators.cleaning import mask_non_finite
from tablewright.operators.correlation import correlation_matrix
from tablewright.operators.grouping import drop_null_keys
from tablewright.operators.ordering import NumberedRows, number_rows
from tablewright.operators.ranking import RankSpec, with_ranks
from tablewright.operators.reshape import melt
from tablewright.operators.summaries import (
    describe,
    distinct_rows,
    value_counts,
    value_counts_by_column,
)
from tablewright.session import run_concurrently
from tablewright.sources.outputs import OutputFolder
from tablewright.sources.tables import load_table

KEY = "passenger_id"
NUMERIC_COLUMNS = ["survived", "cabin_class", "age", "relatives", "fare"]
CATEGORICAL_COLUMNS = ["survived", "cabin_class", "relatives", "sex", "embarked"]


def load_passengers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load all passengers, replacing NaN and infinite values with null."""
    return mask_non_finite(load_table(spark, data_dir, "passengers"))


def rank_by_age(passengers: DataFrame) -> DataFrame:
    """Sort by age ascending, nulls last, and add ``sort_pos`` and three ranks for non-null ages.

    ``rank_first`` breaks ties by id, and ``rank_average`` gives tied rows their mean rank.
    ``rank_desc_max`` is the number of passengers who are at least as old.
    """
    rank_specs = {
        "rank_average": RankSpec("average"),
        "rank_desc_max": RankSpec("max", descending=True),
    }
    ranked = number_rows(
        with_ranks(passengers, "age", rank_specs), ["age", KEY], "sort_pos"
    ).rows
    rank_first = F.when(F.isnotnull("age"), F.col("sort_pos") + 1).alias("rank_first")
    return ranked.select(*passengers.columns, "sort_pos", rank_first, *rank_specs)


def run_exploration(passengers: DataFrame, output: OutputFolder) -> DataFrame:
    """Write and return a ``summary`` of each numeric column, including its correlation with survival.

    Also writes ``by_age``, ``correlations``, ``counts_per_sex`` and ``ports``.
    """
    passengers = mask_non_finite(passengers)

    def write_summary() -> DataFrame:
        with_outcome = passengers.withColumn("outcome", F.col("survived"))
        long_df = melt(with_outcome, [KEY, "outcome"], NUMERIC_COLUMNS, "column_name")
        extra_stats = long_df.groupBy("column_name").agg(
            label_of_max(KEY, "value").alias("max_passenger_id"),
            correlation("value", "outcome").alias("corr_survived"),
        )
        return output.report(
            "summary",
            describe(passengers, NUMERIC_COLUMNS).join(extra_stats, "column_name"),
        )

    tables = {
        "correlations": correlation_matrix(passengers, NUMERIC_COLUMNS),
        "counts_per_sex": value_counts(passengers, "sex"),
        "ports": distinct_rows(passengers, ["embarked"], KEY),
    }
    tasks = {
        "summary": write_summary,
        "by_age": lambda: output.write("by_age", rank_by_age(passengers)),
        "tables": lambda: output.write_all(tables),
    }
    return run_concurrently(passengers.sparkSession, tasks)["summary"]


def passenger_exploration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each numeric column's summary statistics and correlation with survival."""
    passengers = load_table(spark, data_dir, "passengers")
    return run_exploration(
        passengers, OutputFolder.fresh(spark, "passenger_exploration")
    )


def passenger_age_ranks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each passenger's sort position and age rank under three tie-handling methods."""
    return rank_by_age(load_passengers(spark, data_dir).select(KEY, "age"))


def passenger_position_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every second point and the last four points of a Q-Q plot of age and fare."""
    passengers = drop_null_keys(load_passengers(spark, data_dir), ["age", "fare"])

    def number_by(column: str) -> NumberedRows:
        values = passengers.select(F.col(KEY).alias(f"{column}_{KEY}"), column)
        return number_rows(values, [column, f"{column}_{KEY}"], "row_pos")

    pairs = number_by("age").zip(number_by("fare"))
    selected = pairs.take(slice(None, None, 2), slice(-4, None))
    pos_from_end = (F.col("row_pos") - pairs.count).alias("pos_from_end")
    return selected.select("row_pos", pos_from_end, *selected.drop("row_pos").columns)


def passenger_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return value counts for each categorical column, to help detect inconsistent spellings."""
    counts = value_counts_by_column(
        load_passengers(spark, data_dir), CATEGORICAL_COLUMNS, KEY
    )
    return counts.select(
        F.isnull("value").alias("is_missing"),
        F.coalesce("value", F.lit("")).alias("value_text"),
        *counts.drop("value").columns,
    )
