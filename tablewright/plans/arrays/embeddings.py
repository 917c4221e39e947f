"""Jobs on the embeddings table. Vectors with a null or non-finite element are dropped."""

from __future__ import annotations

import math
import operator

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions import vectors
from tablewright.functions.columns import evaluate_once
from tablewright.operators.matrices import cells_from_vectors, reshape
from tablewright.operators.vector_tables import (
    filter_complete_vectors,
    outer_product_sums,
    row_centering_matrix,
    singular_values,
)
from tablewright.sources.tables import load_table

VECTOR_COLUMN = "embedding"
EMBEDDING_DIM = 64


def load_embeddings(
    spark: SparkSession, data_dir: str, width: int | None = EMBEDDING_DIM
) -> DataFrame:
    """Load the complete vectors of length ``width`` (any length if ``None``) as doubles."""
    return filter_complete_vectors(
        load_table(spark, data_dir, "embeddings"), VECTOR_COLUMN, width
    )


def embedding_vector_transforms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum, centre, reverse, pad and intersperse each vector, and multiply it by its reverse."""
    reversed_vector = F.reverse(VECTOR_COLUMN)
    return load_embeddings(spark, data_dir, width=None).select(
        "vec_id",
        vectors.element_sum(VECTOR_COLUMN).alias("total"),
        vectors.mean_center(VECTOR_COLUMN).alias("centered"),
        reversed_vector.alias("reversed"),
        vectors.pad(VECTOR_COLUMN).alias("padded"),
        vectors.intersperse(VECTOR_COLUMN, gap=3).alias("spaced"),
        vectors.elementwise(VECTOR_COLUMN, reversed_vector).alias("mirrored"),
        vectors.inner(VECTOR_COLUMN, reversed_vector).alias("inner_product"),
    )


def embedding_outer_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the second-moment matrix of each label's vectors, with one row per cell."""
    cells_df = outer_product_sums(
        load_embeddings(spark, data_dir), VECTOR_COLUMN, EMBEDDING_DIM, "label"
    )
    flat_pos = (F.col("i") * EMBEDDING_DIM + F.col("j")).alias("flat_pos")
    return cells_df.select("label", "i", "j", flat_pos, "v")


def embedding_cauchy_matrices(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Cauchy matrix and outer product of each vector x and x + 0.5, row by row."""
    shifted = vectors.combine_with_scalar(VECTOR_COLUMN, F.lit(0.5), operator.add)
    embeddings_df = load_embeddings(spark, data_dir, width=None).withColumn(
        "shifted", evaluate_once(shifted)
    )
    matrices = F.arrays_zip(
        vectors.outer(VECTOR_COLUMN, "shifted", operator.sub).alias("differences"),
        vectors.outer(VECTOR_COLUMN, "shifted", operator.mul).alias("products"),
    )
    return embeddings_df.select(
        "vec_id", F.posexplode(matrices).alias("i", "row")
    ).select(
        "vec_id",
        "i",
        F.transform("row.differences", lambda diff: F.try_divide(F.lit(1), diff)).alias(
            "cauchy"
        ),
        F.col("row.products").alias("outer_product"),
    )


def embedding_singular_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the singular values and rank of the raw and row-centred embedding matrices."""
    projections = {
        "raw": np.eye(EMBEDDING_DIM),
        "centered": row_centering_matrix(EMBEDDING_DIM),
    }
    return singular_values(
        load_embeddings(spark, data_dir), VECTOR_COLUMN, EMBEDDING_DIM, projections
    )


def embedding_nonzero_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reshape each vector into a square matrix in row-major order and return its non-zero cells."""
    embeddings_df = load_embeddings(spark, data_dir).withColumn("row", F.lit(0))
    cells_df = cells_from_vectors(
        embeddings_df, "row", VECTOR_COLUMN, ["vec_id"], zeros=False
    )
    return reshape(cells_df, EMBEDDING_DIM, math.isqrt(EMBEDDING_DIM))
