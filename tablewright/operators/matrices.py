"""Sparse matrices in coordinate (COO) format, with one row per cell ``(i, j, v)``.

The ``by`` columns identify the matrix a cell belongs to. Except for ``sum_duplicate_entries``, the
functions expect coordinates to be unique within a matrix.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.aggregates import label_of_max, total
from tablewright.functions.numeric import floor_divide, is_finite
from tablewright.operators.grouping import drop_null_keys
from tablewright.operators.selection import rename_columns
from tablewright.operators.skew import tiled_join

# The height and width of the blocks to sum over; ``None`` spans the entire axis.
BlockShape = tuple[int | None, int | None]
ROWS: BlockShape = (1, None)
COLUMNS: BlockShape = (None, 1)
# Tile side length, in patches. Larger tiles replicate fewer cells, but each centre is compared
# with more cells in the join.
_PATCHES_PER_TILE = 8


def sum_duplicate_entries(entries: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Sum entries with the same coordinates, dropping non-finite values."""
    return (
        entries.filter(is_finite("v")).groupBy(*by, "i", "j").agg(F.sum("v").alias("v"))
    )


def cells_from_vectors(
    df: DataFrame,
    row_col: str,
    vector_col: str,
    by: Sequence[str] = (),
    *,
    zeros: bool = True,
) -> DataFrame:
    """Explode row vectors, indexed by ``row_col``, into cells. ``zeros=False`` drops zeros."""
    cells = df.select(
        *by, F.col(row_col).alias("i"), F.posexplode(vector_col).alias("j", "v")
    )
    return cells if zeros else cells.filter(F.col("v") != 0)


def vectors_from_cells(
    cells: DataFrame, width: int, by: Sequence[str] = ()
) -> DataFrame:
    """Convert cells to dense row vectors, in chunks of ``width`` columns so each fits in a task.

    The result has one row per non-empty chunk (``i``, ``piece_no``), with its stored cell count
    ``n_cells`` and its ``elements``. Missing cells are filled with 0.
    """
    grouped = cells.groupBy(*by, "i", floor_divide("j", width).alias("piece_no"))
    chunks = grouped.agg(_collect_index_map(F.pmod("j", width)).alias("_cells"))
    columns = {
        "n_cells": F.size("_cells"),
        "elements": _to_dense_array("_cells", width),
    }
    return chunks.withColumns(columns).drop("_cells")


def reshape(cells: DataFrame, width: int, new_width: int) -> DataFrame:
    """Reshape a matrix from ``width`` to ``new_width`` columns in row-major order."""
    flat_index = F.col("i").cast("long") * width + F.col("j")
    return cells.withColumns(
        {"i": floor_divide(flat_index, new_width), "j": F.pmod(flat_index, new_width)}
    )


def transpose(cells: DataFrame) -> DataFrame:
    """Swap rows and columns."""
    return rename_columns(cells, {"i": "j", "j": "i"}).select(*cells.columns)


def symmetrize(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Add the matrix to its transpose, counting the diagonal once.

    The transpose itself is returned in the ``transposed`` column. Duplicate coordinates are summed,
    so this also accepts raw finite entries and needs only one shuffle.
    """
    i, j, v = F.col("i"), F.col("j"), F.col("v")
    is_mirrored = F.col("_mirrored")
    exploded = cells.withColumn(
        "_mirrored", F.explode(F.lit([False, True]))
    ).withColumns(
        {
            "i": F.when(is_mirrored, j).otherwise(i),
            "j": F.when(is_mirrored, i).otherwise(j),
        }
    )
    original = total(F.when(~is_mirrored, v))
    transposed = total(F.when(is_mirrored, v))
    return exploded.groupBy(*by, "i", "j").agg(
        transposed.alias("transposed"),
        F.when(i == j, original).otherwise(original + transposed).alias("v"),
    )


def block_sums(
    cells: DataFrame, shapes: Mapping[str, BlockShape], by: Sequence[str] = ()
) -> DataFrame:
    """Sum over blocks of several shapes in one pass; ``kind`` holds the name of the shape.

    The result has one row per non-empty block, with its coordinates ``out_i`` and ``out_j``, its
    cell count ``n_cells``, its ``total`` and an ``all_zero`` flag.
    """

    def get_block_index(axis: str, size: int | None) -> Column:
        block_index = (
            F.lit(0).cast("long") if size is None else floor_divide(axis, size)
        )
        return block_index.alias(f"out_{axis}")

    block_keys = [
        F.struct(
            F.lit(kind).alias("kind"),
            get_block_index("i", height),
            get_block_index("j", width),
        )
        for kind, (height, width) in shapes.items()
    ]
    return (
        cells.select(*by, "v", F.inline(F.array(*block_keys)))
        .groupBy(*by, "kind", "out_i", "out_j")
        .agg(
            F.count("*").alias("n_cells"),
            F.sum("v").alias("total"),
            F.bool_and(F.col("v") == 0).alias("all_zero"),
        )
    )


def tensor_dot(a: DataFrame, b: DataFrame, sum_axes: Sequence[str]) -> DataFrame:
    """Multiply two tensors of any rank and sum over ``sum_axes``.

    Every column except ``v`` is an axis, and axes are matched by name. ``n_terms`` counts the
    products in each sum. A tiled join spreads dense rows and columns across tasks to avoid skew.
    """
    shared_axes = [axis for axis in a.columns if axis in b.columns and axis != "v"]
    products = tiled_join(a, b.withColumnRenamed("v", "_factor"), shared_axes)
    output_axes = [
        axis for axis in products.columns if axis not in (*sum_axes, "v", "_factor")
    ]
    return products.groupBy(*output_axes).agg(
        F.sum(F.col("v") * F.col("_factor")).alias("v"), F.count("*").alias("n_terms")
    )


def multiply(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the matrix product, with a cell wherever stored cells match on the inner index."""
    left = a.select(*by, "i", F.col("j").alias("_inner"), "v")
    right = b.select(*by, F.col("i").alias("_inner"), "j", "v")
    return tensor_dot(left, right, ["_inner"])


def product_diagonal(a: DataFrame, b: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Compute the diagonal of the matrix product, keyed by ``i``, with a cheap one-to-one join."""
    b_transposed = transpose(b).select(*by, "i", "j", F.col("v").alias("_factor"))
    return (
        a.join(b_transposed, [*by, "i", "j"])
        .groupBy(*by, "i")
        .agg(
            F.sum(F.col("v") * F.col("_factor")).alias("v"),
            F.count("*").alias("n_terms"),
        )
    )


def row_argmax(cells: DataFrame, by: Sequence[str] = ()) -> DataFrame:
    """Return ``i``, ``j`` of the largest stored cell in each row, breaking ties by lowest ``j``."""
    return cells.groupBy(*by, "i").agg(label_of_max("j", "v").alias("j"))


def extract_patches(
    cells: DataFrame, centres: DataFrame, size: int, by: Sequence[str] = ()
) -> DataFrame:
    """Extract the ``size`` by ``size`` ``patch`` around each distinct centre ``i``, ``j``.

    Values are in row-major order, with 0 for missing cells. Matrices are split into square tiles
    that overlap just enough for every patch to fit in one tile. Each patch is therefore assembled
    in the task that joins it, and the number of cells per join key is bounded.
    """
    tile_size = _PATCHES_PER_TILE * size
    tile_keys = [*by, "_tile_i", "_tile_j"]

    def explode_tile_ids(index_col: str) -> Column:
        tile_id = floor_divide(index_col, tile_size)
        in_overlap = F.pmod(index_col, tile_size) > tile_size - size
        return F.explode(
            F.when(in_overlap, F.array(tile_id, tile_id + 1)).otherwise(
                F.array(tile_id)
            )
        )

    # A patch is assigned to the tile of its bottom-right cell, so the last rows and columns of
    # each tile are replicated to the next tile.
    top = F.col("i") - size // 2
    left = F.col("j") - size // 2
    tiled_centres = drop_null_keys(
        centres.select(*by, "i", "j"), ["i", "j"]
    ).withColumns(
        {
            "_tile_i": floor_divide(top + size - 1, tile_size),
            "_tile_j": floor_divide(left + size - 1, tile_size),
        }
    )
    tiled_cells = (
        cells.select(*by, F.col("i").alias("_row"), F.col("j").alias("_column"), "v")
        .withColumn("_tile_i", explode_tile_ids("_row"))
        .withColumn("_tile_j", explode_tile_ids("_column"))
        .withColumnsRenamed({key: f"_held_{key}" for key in tile_keys})
    )
    row_offset = F.col("_row") - top
    col_offset = F.col("_column") - left
    same_tile = [F.col(key) == F.col(f"_held_{key}") for key in tile_keys]
    in_patch = [row_offset.between(0, size - 1), col_offset.between(0, size - 1)]
    # Force a sort-merge join: Spark's size estimates ignore the replicated cells, so it could
    # wrongly choose a broadcast join.
    return (
        tiled_centres.join(tiled_cells.hint("merge"), [*same_tile, *in_patch], "left")
        .groupBy(*tile_keys, "i", "j")
        .agg(_collect_index_map(row_offset * size + col_offset).alias("_cells"))
        .select(*by, "i", "j", _to_dense_array("_cells", size * size).alias("patch"))
    )


def _collect_index_map(index: Column) -> Column:
    entry = F.when(
        index.isNotNull(), F.struct(index.cast("int"), F.col("v").cast("double"))
    )
    return F.map_from_entries(F.collect_list(entry))


def _to_dense_array(map_col: str, length: int) -> Column:
    indices = F.sequence(F.lit(0), F.lit(length - 1))
    return F.transform(
        indices, lambda index: F.zeroifnull(F.try_element_at(map_col, index))
    )
