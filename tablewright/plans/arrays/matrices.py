"""Jobs on pairs of sparse matrices. Duplicate entries are summed; non-finite ones are dropped."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tablewright.functions.numeric import is_finite
from tablewright.operators import matrices
from tablewright.operators.joins import combine_aligned
from tablewright.sources.tables import load_table
from tablewright.workspace import materialize

PAIR_KEY = ["matrix_id"]
MATRIX_KEY = ["matrix_id", "side"]
BLOCK_SHAPES = {"row": matrices.ROWS, "column": matrices.COLUMNS, "block": (4, 4)}
PATCH_SIZE = 5


def load_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the stored cells of all matrices, summing entries with the same coordinates."""
    return matrices.sum_duplicate_entries(
        load_table(spark, data_dir, "matrix_cells"), MATRIX_KEY
    )


def matrix_multiply(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the matrix product of each pair's operands ``a`` and ``b``."""
    return matrices.multiply(
        *_split_operands(materialize(load_cells(spark, data_dir))), PAIR_KEY
    )


def matrix_product_diagonal(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute only the diagonal of each pair's product, which is far cheaper than the full one."""
    return matrices.product_diagonal(
        *_split_operands(load_cells(spark, data_dir)), PAIR_KEY
    )


def matrix_add(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each pair's operands, returning a cell wherever either operand stores one."""
    a_df, b_df = (
        operand_df.drop("side")
        for operand_df in _split_operands(load_cells(spark, data_dir))
    )
    return combine_aligned(a_df, b_df, [*PAIR_KEY, "i", "j"], fill=0.0)


def matrix_block_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each matrix by row, column and 4x4 block, flagging those that contain only zeros."""
    return matrices.block_sums(load_cells(spark, data_dir), BLOCK_SHAPES, MATRIX_KEY)


def matrix_symmetrize(spark: SparkSession, data_dir: str) -> DataFrame:
    """Symmetrize each matrix by adding its transpose, counting the diagonal once."""
    entries_df = load_table(spark, data_dir, "matrix_cells").filter(is_finite("v"))
    return matrices.symmetrize(entries_df, MATRIX_KEY)


def matrix_peak_patches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the 5x5 patch around the largest cell in each row of each matrix."""
    cells_df = materialize(load_cells(spark, data_dir))
    patches_df = matrices.extract_patches(
        cells_df, matrices.row_argmax(cells_df, MATRIX_KEY), PATCH_SIZE, MATRIX_KEY
    )
    return patches_df.withColumnRenamed("j", "peak_j")


def matrix_dense_rows(spark: SparkSession, data_dir: str, width: int = 64) -> DataFrame:
    """Convert each matrix row to dense vectors of ``width`` columns, omitting empty vectors."""
    return matrices.vectors_from_cells(load_cells(spark, data_dir), width, MATRIX_KEY)


def _split_operands(cells_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    return cells_df.filter(F.col("side") == "a"), cells_df.filter(F.col("side") == "b")
