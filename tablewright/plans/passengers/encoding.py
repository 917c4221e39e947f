"""Categorical and one-hot encoding of passenger columns, and a cabin class classifier."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.bins import cut
from tablewright.functions.lookups import NOT_FOUND, decode, is_in, map_values, index_in
from tablewright.ml.ensembles import OneVsRestClassifier
from tablewright.ml.preparation import (
    IS_TEST,
    FillValues,
    assemble_features,
    flag_test_rows,
    checkpoint_for_training,
    get_training_rows,
)
from tablewright.operators.categoricals import build_dictionary, encode, one_hot_encode
from tablewright.plans.passengers.exploration import KEY, load_passengers
from tablewright.sources.outputs import OutputFolder

MAIN_PORTS = ["W", "E", "N"]
CLASS_LABELS = {1: "first", 2: "second", 3: "third"}
SEX_ABBREVIATIONS = {"male": "M", "female": "F"}

# Bin edges for the age bands, and a mapping from each band's label to its one-hot column suffix.
AGE_EDGES = [18, 25, 35, 60, 100]
AGE_BANDS = {
    "Youth": "youth",
    "YoungAdult": "young_adult",
    "MiddleAged": "middle_aged",
    "Senior": "senior",
}

CLASS_FEATURES = ["age", "fare", "relatives"]


def run_category_encoding(passengers: DataFrame, output: OutputFolder) -> DataFrame:
    """Write the ``port_codes`` dictionary and return each passenger's codes and labels."""
    port_codes = output.write("port_codes", build_dictionary(passengers, "embarked"))
    return encode(passengers, "embarked", port_codes, "port_code").select(
        KEY,
        F.col("port_code").cast("int"),
        index_in("embarked", MAIN_PORTS).alias("main_port_no"),
        (~is_in("embarked", MAIN_PORTS)).alias("is_other_port"),
        map_values("cabin_class", CLASS_LABELS).alias("class_label"),
        map_values(F.lower("sex"), SEX_ABBREVIATIONS).alias("sex_short"),
    )


def passenger_category_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dictionary-encode each passenger's port, and map their class and sex to labels."""
    output = OutputFolder.fresh(spark, "passenger_codes")
    return run_category_encoding(load_passengers(spark, data_dir), output)


def passenger_age_dummies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin passengers into age bands and one-hot encode the bands as model features."""
    band_index = cut("age", AGE_EDGES)
    binned = load_passengers(spark, data_dir).select(
        KEY,
        decode(band_index, list(AGE_BANDS)).alias("age_band"),
        F.coalesce(band_index, F.lit(NOT_FOUND)).alias("band_no"),
    )
    return one_hot_encode(binned, "age_band", AGE_BANDS, prefix="age_")


def passenger_class_boosting(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train boosted trees and return each passenger's actual and predicted cabin class."""
    passengers = load_passengers(spark, data_dir).filter(
        F.col("cabin_class").isin(*CLASS_LABELS)
    )
    # Cast to double so that mean imputation also applies to the integer relatives column.
    features = [F.col(name).cast("double") for name in CLASS_FEATURES]
    dataset = flag_test_rows(passengers.select(KEY, "cabin_class", *features), KEY)
    imputer = FillValues.fit(get_training_rows(dataset), CLASS_FEATURES)
    examples = assemble_features(
        checkpoint_for_training(imputer.transform(dataset), KEY), CLASS_FEATURES
    )
    model = OneVsRestClassifier.fit(get_training_rows(examples), "cabin_class")
    return model.predict(examples).select(KEY, "cabin_class", IS_TEST, "predicted")
