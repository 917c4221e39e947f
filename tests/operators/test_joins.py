"""Tests for joins, unions and key-aligned table operations."""

import operator

import pytest

from tablewright.operators import joins
from tests.support import assert_rows, table

MATCHED_ROWS = [("a", 1, 10), ("a", 1, 20), (None, 3, 40)]


@pytest.fixture
def left(spark):
    return table(spark, "key string, v int", [("a", 1), ("b", 2), (None, 3)])


@pytest.fixture
def right(spark):
    return table(
        spark, "name string, v int", [("a", 10), ("a", 20), ("c", 30), (None, 40)]
    )


@pytest.mark.parametrize(
    ("how", "expected"),
    [
        ("inner", MATCHED_ROWS),
        ("left", [*MATCHED_ROWS, ("b", 2, None)]),
        ("right", [*MATCHED_ROWS, ("c", None, 30)]),
        ("outer", [*MATCHED_ROWS, ("b", 2, None), ("c", None, 30)]),
        ("semi", [("a", 1), (None, 3)]),
        ("anti", [("b", 2)]),
    ],
)
def test_merge(left, right, how, expected):
    result = joins.merge(left, right, {"key": "name"}, how)
    assert result.columns == (
        ["key", "v"] if how in ("semi", "anti") else ["key", "v_x", "v_y"]
    )
    assert_rows(result, expected)


def test_merge_infers_join_keys_and_can_disable_null_matching(left, right):
    assert_rows(joins.merge(left, left, match_nulls=False), [("a", 1), ("b", 2)])
    with pytest.raises(ValueError, match="at least one key"):
        joins.merge(left, right.drop("v"))


def test_joins_and_unions_named_tables(left):
    tables = {"old": left.filter("v < 3"), "new": left.filter("v > 1")}
    joined_df = joins.join_tables(tables, ["key"], "inner")
    assert joined_df.columns == ["key", "old_v", "new_v"]
    assert_rows(joined_df, [("b", 2, 2)])
    expected_union = [
        ("old", "a", 1),
        ("old", "b", 2),
        ("new", "b", 2),
        ("new", None, 3),
    ]
    assert_rows(joins.union_rows(tables), expected_union)


def test_combine_aligns_on_union_of_keys_and_columns(spark):
    left_df = table(spark, "key int, x int, y int", [(1, 5, None), (2, None, 7)])
    right_df = table(spark, "key int, x int, z int", [(1, 2, 1), (3, 4, None)])
    expected_unfilled = [
        (1, 7, None, None),
        (2, None, None, None),
        (3, None, None, None),
    ]
    assert_rows(joins.combine_aligned(left_df, right_df, ["key"]), expected_unfilled)
    expected_filled = [(1, 3, None, -1), (2, None, 7, None), (3, -4, None, None)]
    assert_rows(
        joins.combine_aligned(left_df, right_df, ["key"], operator.sub, fill=0),
        expected_filled,
    )
    expected_coalesced = [(1, 5, None, 1), (2, None, 7, None), (3, 4, None, None)]
    assert_rows(joins.combine_first(left_df, right_df, ["key"]), expected_coalesced)


@pytest.mark.parametrize(
    ("value", "equal", "close"),
    [
        (1.0, True, True),
        (1.000001, False, True),
        (1.1, False, False),
        (None, False, False),
    ],
)
def test_comparison_reports_exact_and_approximate_equality(spark, value, equal, close):
    old_df, new_df = (
        table(spark, "key int, v double", [(1, v), (2, None)]) for v in (1.0, value)
    )
    summary_df = joins.summarize_comparison(
        joins.compare_tables(old_df, new_df, ["key"])
    )
    assert_rows(summary_df, [(2, equal, close)])
