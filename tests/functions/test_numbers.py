"""Tests for arithmetic, lookup, binning, random sampling and vector functions."""

import math
import operator

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.functions import aggregates, draws, lookups, numeric, rowwise, vectors
from tablewright.functions.bins import cut
from tests.support import INF, NAN, assert_rows, evaluate, collect_rows, table


def evaluate_on_doubles(spark, values, column):
    return evaluate(spark, "x double", [(value,) for value in values], column)


def test_detects_and_nulls_non_finite_values(spark):
    values = [1.5, NAN, INF, -INF, None]
    assert evaluate_on_doubles(spark, values, numeric.finite_or_null("x")) == [
        1.5,
        None,
        None,
        None,
        None,
    ]
    assert evaluate_on_doubles(spark, values, numeric.is_finite("x")) == [
        True,
        False,
        False,
        False,
        None,
    ]


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (numeric.round_down, np.floor),
        (numeric.round_up, np.ceil),
        (numeric.round_toward_zero, np.trunc),
        (numeric.round_away_from_zero, lambda x: np.sign(x) * np.ceil(np.abs(x))),
    ],
)
def test_rounding_handles_values_outside_long_range(spark, function, expected):
    values = [-1e300, -2.5, -2.0, -0.3, 0.0, 0.5, 1.5, 3.0, 1e300]
    assert evaluate_on_doubles(spark, values, function("x")) == list(expected(values))


def test_floor_division_matches_python(spark):
    pairs = [(a, b) for a in (-7, -6, 0, 7, 2**62 + 1) for b in (-3, 3)]
    divmod_col = F.array(
        numeric.floor_divide("a", F.col("b")), numeric.floor_mod("a", F.col("b"))
    )
    expected = [list(divmod(*pair)) for pair in pairs]
    assert evaluate(spark, "a long, b long", [*pairs, (1, 0)], divmod_col) == [
        *expected,
        [None, None],
    ]


def test_bits_and_shifts(spark):
    rows = [(5, 2), (-2, -1), (None, 1)]
    bits = numeric.bits("x", 3)
    shifted = numeric.shift_bits("x", F.col("n"))
    assert evaluate(spark, "x int, n int", rows, bits) == [[1, 0, 1], [1, 1, 0], None]
    assert evaluate(spark, "x int, n int", rows, shifted) == [20, -1, None]


def test_row_reductions_skip_nulls(spark):
    df = table(spark, "a double, b double", [(1.0, -4.0), (None, 2.0), (None, None)])
    reductions = (
        rowwise.row_count,
        rowwise.row_sum,
        rowwise.row_mean,
        rowwise.row_range,
    )
    result = df.select(
        *(func("a", "b") for func in reductions), rowwise.any_beyond(*"ab", limit=2)
    )
    expected = [
        (2, -3.0, -1.5, 5.0, True),
        (1, 2.0, 2.0, 0.0, False),
        (0, 0.0, None, None, False),
    ]
    assert collect_rows(result) == expected


def test_constant_column_has_zero_stddev_and_null_correlation_despite_rounding(spark):
    df = spark.range(1_001, numPartitions=7).select(
        F.lit(0.1).alias("x"), F.col("id").alias("y")
    )
    agg_exprs = (
        aggregates.correlation("x", "y"),
        aggregates.slope("y", "x"),
        aggregates.slope("x", "y"),
    )
    assert_rows(df.agg(*agg_exprs), [(None, None, 0.0)])
    assert df.agg(aggregates.deviation("x")).first()[0] == 0


def test_rejects_unknown_aggregate(spark):
    with pytest.raises(ValueError, match="unknown aggregate"):
        aggregates.apply_aggregate("middle", "x")


def test_replacement_is_simultaneous(spark):
    values = [1.0, 2.0, 3.0, None]
    mapping = {1: 2, 2: 1, None: 0}
    assert evaluate_on_doubles(spark, values, lookups.replace_values("x", mapping)) == [
        2,
        1,
        3,
        0,
    ]
    assert evaluate_on_doubles(spark, values, lookups.map_values("x", mapping)) == [
        2,
        1,
        None,
        0,
    ]
    assert evaluate_on_doubles(spark, values, lookups.index_in("x", [3, 1])) == [
        1,
        -1,
        0,
        -1,
    ]
    assert evaluate_on_doubles(spark, values, ~lookups.is_in("x", [1])) == [
        False,
        True,
        True,
        True,
    ]


def test_cut_supports_left_and_right_closed_bins(spark):
    values = [17.0, 18.0, 25.0, 26.0, 35.0, NAN, None]
    edges = [18, 25, 35]
    assert evaluate_on_doubles(spark, values, cut("x", edges)) == [
        None,
        None,
        0,
        1,
        1,
        None,
        None,
    ]
    assert evaluate_on_doubles(spark, values, cut("x", edges, right=False)) == [
        None,
        0,
        1,
        1,
        *[None] * 3,
    ]
    with pytest.raises(ValueError, match="rising"):
        cut("x", [1, 1])


def test_random_streams_match_distribution_and_are_independent(spark):
    columns = [draws.uniform(["id"], 1, "a"), draws.uniform(["id"], 1, "b")]
    values = np.array(
        collect_rows(spark.range(40_000).select(*columns, draws.normal(["id"], 1, "a")))
    )
    np.testing.assert_allclose(values.mean(axis=0), [0.5, 0.5, 0], atol=0.02)
    np.testing.assert_allclose(
        values.std(axis=0), [1 / math.sqrt(12)] * 2 + [1], atol=0.02
    )
    np.testing.assert_allclose(np.corrcoef(values.T), np.eye(3), atol=0.02)


def test_vector_functions(spark):
    def evaluate_on_vectors(column):
        rows = [([1.0, 2.0, 6.0], [1.0, -1.0]), (None, None)]
        result, null_result = evaluate(
            spark, "a array<double>, b array<double>", rows, column
        )
        assert null_result is None
        return result

    assert evaluate_on_vectors(vectors.mean_center("a")) == [-2, -1, 3]
    assert evaluate_on_vectors(vectors.combine_with_scalar("b", F.lit(3))) == [3, -3]
    assert evaluate_on_vectors(vectors.outer("a", "b", operator.sub)) == [
        [0, 2],
        [1, 3],
        [5, 7],
    ]
    assert evaluate_on_vectors(vectors.tile("b", 2)) == [1, -1, 1, -1]
    assert evaluate_on_vectors(vectors.take("a", [1, 0, 5])) == [2, 1, None]
    assert evaluate_on_vectors(vectors.intersperse("b", 2)) == [1, 0, 0, -1]
    assert evaluate_on_vectors(vectors.is_integral_with_sum("a", 9))
    assert not evaluate_on_vectors(
        vectors.is_integral_with_sum(vectors.combine_with_scalar("b", F.lit(0.5)), 0)
    )
