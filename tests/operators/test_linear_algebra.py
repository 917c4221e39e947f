"""Test correlation, least squares and matrix operators against NumPy and pandas."""

import numpy as np
import pandas as pd
import pytest

from tablewright.operators import matrices
from tablewright.operators.charts import histogram, kernel_density
from tablewright.operators.correlation import correlation_matrix
from tablewright.operators.partials import FAN_IN
from tablewright.operators.regression import least_squares
from tablewright.operators.vector_tables import singular_values
from tests.support import assert_rows, get_executed_plan, collect_rows, settings, table


@pytest.fixture
def generator():
    return np.random.default_rng(4)


@pytest.fixture
def small_batches(spark):
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}):
        yield


@pytest.mark.parametrize("partitions", [1, FAN_IN + 3])
def test_correlation_handles_missing_values_large_offsets_and_zero_variance(
    spark, small_batches, generator, partitions
):
    x = generator.normal(size=300)
    sparse = np.where(np.arange(300) % 4 == 0, x**3, np.nan)
    columns = {
        "a_plain": x,
        "b_far_from_zero": 1e6 + x + generator.normal(size=300),
        "c_rare": sparse,
        "d_constant_where_rare": np.where(np.isnan(sparse), 1e9 * x, 0.1),
        "e_tiny_where_rare": np.where(np.isnan(sparse), 1e9, x / 1e3),
        "f_absent": np.full(300, np.inf),
    }
    pdf = pd.DataFrame(columns).replace(np.inf, np.nan)
    expected = []
    for a, b in [(a, b) for a in columns for b in columns if a <= b]:
        pairs = pdf[[a, b]].dropna().to_numpy()
        is_defined = len(pairs) and np.ptp(pairs, axis=0).all()
        expected.append(
            (a, b, len(pairs), np.corrcoef(pairs.T)[0, 1] if is_defined else None)
        )
    df = table(
        spark, ", ".join(f"{name} double" for name in columns), zip(*columns.values())
    )
    assert_rows(correlation_matrix(df.repartition(partitions), list(columns)), expected)


def test_preserves_small_singular_values(spark, small_batches, generator):
    sigmas = [1e3, 1.0, 1e-7, 0.0]
    left, right = (
        np.linalg.qr(generator.normal(size=(n_rows, 4))).Q for n_rows in (400, 4)
    )
    df = table(spark, "v array<double>", zip((left * sigmas @ right).tolist()))
    result = sorted(collect_rows(singular_values(df.repartition(FAN_IN + 3), "v", 4)))
    assert [row[2] for row in result] == pytest.approx(sigmas, rel=1e-4)
    assert {row[3] for row in result} == {3}
    assert_rows(
        singular_values(df.limit(0), "v", 4), [("raw", k, 0.0, 0) for k in range(1, 5)]
    )


def test_least_squares_with_three_regressors(spark, generator):
    values = generator.normal(size=(50, 4))
    collinear = np.column_stack(
        [values[:, :2], values[:, 0] - values[:, 1], values[:, 3]]
    )
    rows = [(0, *row) for row in values] + [(1, *row) for row in collinear]
    schema = "key int, a double, b double, c double, y double"
    df = table(
        spark, schema, [*rows, (0, None, 9.0, 9.0, 9.0), (2, 1.0, 2.0, 3.0, 4.0)]
    )
    solution = np.linalg.lstsq(
        np.column_stack([np.ones(50), values[:, :3]]), values[:, 3]
    )[0]
    expected = [(0, 50, *solution), (1, 50, *[None] * 4), (2, 1, *[None] * 4)]
    assert_rows(least_squares(df, "y", ["a", "b", "c"], ["key"]), expected)


def test_tensor_dot_over_two_axes(spark, generator):
    def to_cells(array, axes):
        schema = ", ".join(f"{axis} int" for axis in axes) + ", v double"
        return table(
            spark, schema, [(*index, array[index]) for index in np.ndindex(array.shape)]
        )

    a = generator.normal(size=(2, 3, 4))
    b = generator.normal(size=(2, 4, 2))
    product = np.einsum("pik,pkj->ij", a, b)
    expected = [(*index, product[index], 8) for index in np.ndindex(product.shape)]
    assert_rows(
        matrices.tensor_dot(to_cells(a, "pik"), to_cells(b, "pkj"), ["p", "k"]),
        expected,
    )


def test_vector_cell_round_trip_with_reshape_and_transpose(spark):
    matrix = np.array([[0.0, 1, 2], [3, 0, 5]])
    df = table(spark, "row int, vector array<double>", enumerate(matrix.tolist()))
    cells = matrices.cells_from_vectors(df, "row", "vector", zeros=False)
    assert cells.count() == 4
    reshaped = matrices.vectors_from_cells(matrices.reshape(cells, 3, 2), 2)
    assert_rows(
        reshaped.select("i", "elements"), enumerate(matrix.reshape(3, 2).tolist())
    )
    transposed = matrices.vectors_from_cells(matrices.transpose(cells), 2)
    assert_rows(transposed.select("i", "elements"), enumerate(matrix.T.tolist()))


def test_charts_handle_constant_and_empty_input(spark):
    df = table(spark, "v double", [(2.0,), (2.0,), (None,)])
    assert_rows(histogram(df, "v", 2), [(0, 1.5, 2.0, 0), (1, 2.0, 2.5, 2)])
    assert histogram(df.limit(0), "v", 2).isEmpty()
    assert kernel_density(df, "v").isEmpty()


def test_kernel_density_is_accurate_when_grid_spacing_far_exceeds_bandwidth(
    spark, generator
):
    values = np.r_[generator.normal(size=5_000), 400.0]
    curve = kernel_density(
        table(spark, "v double", zip(values)), "v", points=12
    ).toPandas()
    distances = (curve.grid_x.to_numpy()[:, None] - values) / curve.bandwidth[0]
    exact = np.exp(-(distances**2) / 2).mean(axis=1) / (
        curve.bandwidth[0] * np.sqrt(2 * np.pi)
    )
    assert 0 < exact.max() < 1e-20
    np.testing.assert_allclose(curve.density, exact, atol=1e-3 * exact.max())


@pytest.mark.parametrize("size", [1, 2, 5])
def test_patches_are_complete_across_tile_boundaries(
    spark, many_partitions, generator, size
):
    coords = [(i, j) for i in range(-6, 46) for j in range(-6, 46)]
    values = {coord: generator.normal() for coord in coords if generator.random() < 0.6}
    cells = table(
        spark, "i long, j long, v double", [(*coord, v) for coord, v in values.items()]
    )
    centres = [*coords, (900, -900)]
    offsets = range(-(size // 2), size - size // 2)
    expected = [
        (i, j, [values.get((i + di, j + dj), 0.0) for di in offsets for dj in offsets])
        for i, j in centres
    ]
    assert_rows(
        matrices.extract_patches(cells, table(spark, "i long, j long", centres), size),
        expected,
    )


def test_patches_shuffle_each_input_once_and_avoid_skew_on_long_row(
    spark, many_partitions
):
    cells = spark.range(4_000).selectExpr("0L AS i", "id AS j", "1D AS v")
    patches = matrices.extract_patches(cells, cells, 5)
    assert get_executed_plan(patches).count("Exchange hashpartitioning") == 2
    partition_sizes = (
        patches.selectExpr("spark_partition_id() AS task").groupBy("task").count()
    )
    assert max(count for _, count in partition_sizes.collect()) < 4_000 / 3


def test_patches_do_not_broadcast_cells(spark):
    cells = spark.range(10).selectExpr("id AS i", "id AS j", "1D AS v")
    assert "Broadcast" not in get_executed_plan(
        matrices.extract_patches(cells, cells, 5)
    )
