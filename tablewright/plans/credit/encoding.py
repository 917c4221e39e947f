"""Feature encoding for the credit table: category codes and sparse feature vectors."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.strings import cast_if_matches
from tablewright.ml.model_matrix import ModelMatrix
from tablewright.ml.preparation import FillValues
from tablewright.operators import categoricals
from tablewright.operators.cleaning import mask_non_finite
from tablewright.operators.expand import create_literal_table
from tablewright.operators.reshape import melt, pivot
from tablewright.operators.selection import TEXT, get_columns_of_kind
from tablewright.operators.summaries import find_uninformative_columns
from tablewright.plans.credit.records import (
    KEY,
    LABEL,
    NON_FEATURE_COLUMNS,
    filter_labelled,
    load_records,
)
from tablewright.sources.outputs import OutputFolder

EXCLUDED_COLUMNS = ("application_no", "remark")
DATE_COLUMNS = ("last_query_day",)


def run_model_matrix(
    records: DataFrame,
    output: OutputFolder,
    irrelevant: Sequence[str] = EXCLUDED_COLUMNS,
    dates: Sequence[str] = DATE_COLUMNS,
    max_null_rate: float = 0.5,
) -> DataFrame:
    """Fit an encoding on the labelled borrowers, save it, and write vectors for all borrowers.

    Features are dropped if they are listed in ``irrelevant``, have a null rate of at least
    ``max_null_rate``, or are constant. The job writes ``dropped_features``, ``fill_values``,
    ``columns`` and ``vectors``.
    """
    spark = records.sparkSession
    train_df = _normalize_numeric_columns(
        filter_labelled(records).drop(*NON_FEATURE_COLUMNS, *irrelevant), dates
    )
    drop_reasons = dict.fromkeys(irrelevant, "irrelevant")
    drop_reasons |= find_uninformative_columns(train_df, max_null_rate)
    report_rows = (
        {"feature": name, "reason": reason} for name, reason in drop_reasons.items()
    )
    report = create_literal_table(spark, report_rows, "feature: string, reason: string")
    output.report("dropped_features", report)
    matrix = ModelMatrix.fit(train_df, train_df.drop(*drop_reasons).columns)
    output.write_all(
        {"fill_values": matrix.fills.table(spark), "columns": matrix.columns}
    )
    return output.write("vectors", encode_with_saved(records, output, dates))


def encode_with_saved(
    records: DataFrame, model_folder: OutputFolder, dates: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    """Encode borrowers as feature vectors using the encoding saved by ``run_model_matrix``."""
    read_parquet = records.sparkSession.read.parquet
    imputer = FillValues.from_table(read_parquet(model_folder.path("fill_values")))
    matrix = ModelMatrix(imputer, read_parquet(model_folder.path("columns")))
    return matrix.transform(_normalize_numeric_columns(records, dates), [KEY, LABEL])


def run_category_trim(
    records: DataFrame, predicate: Column, output: OutputFolder
) -> DataFrame:
    """Dictionary-encode the string features of the borrowers that match ``predicate``.

    Writes the encoded borrowers and the dictionaries, trimmed to the categories they use.
    Returns each category's old and new code, and its count among the selected borrowers.
    """
    features = get_columns_of_kind(records, TEXT)
    by = ["feature"]
    selected = melt(records.filter(predicate), [KEY], features, "feature")
    full_dict = categoricals.build_dictionary(
        melt(records, [], features, "feature"), "value", by
    )
    trimmed_dict = output.write(
        "dictionaries",
        categoricals.drop_unused_categories(full_dict, selected, "value", by),
    )
    encoded = categoricals.encode(selected, "value", trimmed_dict, by=by)
    output.write("selected", pivot(encoded, [KEY], "feature", ["code"], features))

    counts = categoricals.category_counts(selected, "value", full_dict, by)
    old_codes = counts.withColumnsRenamed({"code": "old_code", "n_rows": "n_selected"})
    new_codes = trimmed_dict.withColumnRenamed("code", "new_code")
    return old_codes.join(new_codes, ["feature", "category"], "left").select(
        *old_codes.columns, "new_code"
    )


def credit_model_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode each borrower as a sparse vector of imputed numeric and one-hot string features."""
    output = OutputFolder.fresh(spark, "model_matrix")
    return run_model_matrix(load_records(spark, data_dir), output)


def credit_category_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim the category dictionaries to the open accounts, and return the old and new codes."""
    output = OutputFolder.fresh(spark, "category_trim")
    return run_category_trim(load_records(spark, data_dir), F.isnull(LABEL), output)


def _normalize_numeric_columns(records: DataFrame, dates: Sequence[str]) -> DataFrame:
    """Convert dates to epoch days, and replace invalid dates and non-finite numbers with null."""
    epoch_days = {
        name: F.unix_date(
            cast_if_matches(name, r"(?!0000)\d{4}-\d\d-\d\d", "date")
        ).cast("double")
        for name in dates
    }
    return mask_non_finite(records).withColumns(epoch_days)
