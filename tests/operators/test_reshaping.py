"""Test pivoting, column operations, categorical encoding, binning and data cleaning."""

import pytest
from pyspark.errors import SparkRuntimeException
from pyspark.sql import functions as F

from tablewright.operators import categoricals, cleaning, reshape, selection, summaries
from tablewright.operators.binning import fit_equal_width_bins, fit_quantile_bins
from tablewright.operators.grouping import summarize
from tests.support import assert_rows, collect_rows, settings, table

LONG_FORMAT_ROWS = [(1, "a", 1.0, 10.0), (1, "b", 2.0, None), (2, "a", 3.0, 30.0)]


@pytest.fixture
def long(spark):
    return table(spark, "id int, item string, x double, y double", LONG_FORMAT_ROWS)


def test_stack_and_melt_invert_pivot(long):
    wide_df = reshape.pivot(long, ["id"], "item", ["x", "y"])
    assert wide_df.columns == ["id", "x_a", "y_a", "x_b", "y_b"]
    assert_rows(
        reshape.stack(wide_df, ["id"], ["x", "y"], ["a", "b"], "item"), LONG_FORMAT_ROWS
    )
    wide_x_df = reshape.pivot(long, ["id"], "item", ["x"])
    assert_rows(
        reshape.melt(wide_x_df, ["id"], drop_nulls=True),
        [row[:3] for row in LONG_FORMAT_ROWS],
    )


def test_pivot_rejects_duplicate_entries(long):
    with pytest.raises(SparkRuntimeException, match="repeated item"):
        reshape.pivot(
            long.union(long.filter("id = 2")), ["id"], "item", ["x"]
        ).collect()


def test_crosstab_rejects_column_name_collisions_and_too_many_values(spark, long):
    with pytest.raises(ValueError, match="share the column names"):
        reshape.crosstab(long, ["id"], "item", ["a", "A"])
    pivot_limit = settings(spark, {"spark.sql.pivotMaxValues": "1"})
    with pivot_limit, pytest.raises(ValueError, match="long"):
        reshape.crosstab(long, ["id"], "item")


def test_melt_casts_mixed_types_to_string(long):
    melted = reshape.melt(long.filter("id = 2"), [], ["item", "x"])
    assert_rows(melted, [("item", "a"), ("x", "3.0")])


def test_pivot_table_computes_margins_from_source_rows_and_fills_empty_cells(long):
    result = reshape.pivot_table(
        long, ["id"], "item", {"x": ("x", "mean")}, margins=True, fill=0
    )
    expected = [
        (False, 1, 1.0, 2.0, 1.5),
        (False, 2, 3.0, 0.0, 3.0),
        (True, None, 2.0, 2.0, 2.0),
    ]
    assert_rows(result, expected)


def test_summarize_by_expression_with_and_without_null_keys(long):
    key = (F.col("y") > 5).alias("large")
    measures = {"n": ("x", "size"), "top": ("x", F.max)}
    assert_rows(summarize(long, [key], measures), [(True, 2, 3.0)])
    with_null_keys = summarize(long, [key], measures, keep_null_keys=True)
    assert_rows(with_null_keys, [(True, 2, 3.0), (None, 1, 2.0)])
    assert_rows(summarize(long.limit(0), [], {"x": ("x", "sum")}), [(0.0,)])


def test_rename_conform_and_update_columns(long):
    assert selection.rename_columns(long, {"x": "y", "y": "x"}).columns == [
        "id",
        "item",
        "y",
        "x",
    ]
    assert selection.rename_columns(long, str.upper).columns == ["ID", "ITEM", "X", "Y"]
    conformed = selection.conform_columns(
        long, {"x": "int", "a.b": "date", "item": "int"}
    )
    assert_rows(conformed, [(n, None, None) for n in (1, 2, 3)])
    updated = selection.update_where(long, F.col("y") > 10, {"x": 0, "y": -F.col("x")})
    assert_rows(updated, [*LONG_FORMAT_ROWS[:2], (2, "a", 0.0, -3.0)])


def test_drops_sparse_columns_at_or_above_null_threshold(long):
    with_null_column = long.withColumn("no.values", F.lit(None))
    assert cleaning.drop_sparse_columns(with_null_column).columns == long.columns
    assert cleaning.drop_sparse_columns(with_null_column, 1 / 3).columns == [
        "id",
        "item",
        "x",
    ]


@pytest.mark.parametrize(
    ("keep", "kept"), [("first", LONG_FORMAT_ROWS[:2]), ("last", LONG_FORMAT_ROWS[1:])]
)
def test_drops_flags_and_counts_duplicates(long, keep, kept):
    assert_rows(cleaning.drop_duplicates(long, ["item"], ["id", "x"], keep), kept)
    flagged = cleaning.flag_duplicates(long, ["item"], ["id", "x"], keep)
    assert_rows(flagged, [(*row, row not in kept) for row in LONG_FORMAT_ROWS])
    assert_rows(cleaning.check_key_uniqueness(long, ["item"]), [(2, 1, False)])


def test_dictionary_encoding(spark, long):
    dictionary = categoricals.declare_dictionary(spark, ["z", "b", "a"])
    counts = categoricals.category_counts(long, "item", dictionary)
    assert_rows(counts, [(0, "z", 0), (1, "b", 1), (2, "a", 2)])
    assert_rows(
        categoricals.drop_unused_categories(dictionary, long, "item"),
        [(0, "b"), (1, "a")],
    )
    decoded = categoricals.decode(
        categoricals.encode(long, "item", dictionary), "code", dictionary
    )
    assert_rows(decoded.select("code", "category"), [(2, "a"), (1, "b"), (2, "a")])


@pytest.mark.parametrize("inline_limit", [10, 2])
def test_multi_hot_encoding_matches_for_inlined_and_joined_vocabulary(
    spark, inline_limit
):
    rows = [(1, ["y", "x"]), (2, []), (3, None), (4, ["z", "y", "z"])]
    df = table(spark, "id int, tags array<string>", rows)
    vocabulary = categoricals.build_vocabulary(df, "tags", ["id"])
    result = categoricals.multi_hot_encode(
        df, ["id"], "tags", vocabulary, inline_limit=inline_limit
    )
    expected = [(1, [1, 1, 0]), (2, [0, 0, 0]), (3, [0, 0, 0]), (4, [1, 0, 1])]
    assert_rows(result.drop("tags"), expected)


def test_fitted_bins_keep_ties_together_and_handle_unseen_values(spark):
    rows = [(v, 5, None) for v in (0, 0, 0, 0, 0, 2, 4, 6, 8)]
    df = table(spark, "tied int, flat int, empty int", rows)
    bins = fit_quantile_bins(df, df.columns, 4)
    assert bins.edges == {"tied": [0, 4, 8], "flat": [5], "empty": []}
    assert fit_equal_width_bins(df, df.columns, 2).edges == bins.edges
    new_df = table(
        spark, df.schema.toDDL(), [(v, v, None) for v in (-1, 4, 5, 99, None)]
    )
    binned = collect_rows(bins.transform(new_df).select("tied_bin", "flat_bin"))
    assert binned == [(0, 0), (0, 0), (1, 0), (1, 0), (None, None)]


def test_profile_distinguishes_longs_beyond_double_precision(spark):
    profile = summaries.profile_columns(
        table(spark, "id long", [(2**60,), (2**60 + 1,), (None,)])
    )
    assert_rows(profile, [("id", "integer", 2, 1 / 3, 2, 1, 2.0**60, None)])


def test_bincount_returns_zero_for_empty_bins(long):
    totals = summaries.bincount(long, "id", "y", min_slots=4)
    assert_rows(totals, [(0, 0, 0.0), (1, 2, 10.0), (2, 1, 30.0), (3, 0, 0.0)])


def test_cleaning_supports_dotted_column_names_and_describe_rejects_strings(spark):
    df = table(
        spark, "`k.1` string, `a.b` double", [("x", 1.0), ("x", None), ("y", 5.0)]
    )
    filled = cleaning.fill_with_mean(df, "a.b", ["k.1"])
    assert_rows(
        cleaning.cap_outliers(filled, ["a.b"], 3), [("x", 1.0), ("x", 1.0), ("y", 3.0)]
    )
    with pytest.raises(ValueError, match="hold no numbers"):
        summaries.describe(df, ["k.1"])
