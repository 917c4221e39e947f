"""Test that user-defined functions receive their extra arguments and process groups in batches."""

import pandas as pd

from tablewright.operators import user_functions
from tests.support import assert_rows, evaluate, settings, table

SCHEMA = "key string, v long"
ROWS = [("hot", n) for n in range(200)] + [("a", 1), ("a", 5), (None, 2), (None, 3)]
EXPECTED_TOTALS = {"hot": sum(range(200)), "a": 6, None: 5}


def test_map_cells_and_map_rows_forward_extra_arguments(spark):
    rows = [("a", 2**60 + 1), (None, None)]
    padded = user_functions.map_cells("key", str.rjust, "string", 3, "*")
    assert evaluate(spark, SCHEMA, rows, padded) == ["**a", None]
    filled = user_functions.map_rows(
        ["key", "v"], lambda row, gap: row["v"] or gap, "long", gap=-1
    )
    assert evaluate(spark, SCHEMA, rows, filled) == [2**60 + 1, -1]


def test_groups_are_summarized_and_transformed_in_batches(spark, any_layout):
    def summarize_batch(batch, column):
        return {"total": int(batch[column].sum()), "largest_piece": len(batch)}

    def merge_summaries(left, right):
        max_batch_size = max(left["largest_piece"], right["largest_piece"])
        return {
            "total": left["total"] + right["total"],
            "largest_piece": max_batch_size,
        }

    def add_share(batch, summary, scale):
        return batch.assign(share=scale * batch.v / summary["total"])

    df = table(spark, SCHEMA, ROWS)
    summary = user_functions.GroupSummary(
        summarize_batch, merge_summaries, "total long, largest_piece long"
    )
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "9"}):
        totals_df = user_functions.summarize_groups(df, ["key"], summary, column="v")
        assert_rows(
            totals_df.where("largest_piece <= 9").select("key", "total"),
            EXPECTED_TOTALS.items(),
        )
        shares_df = user_functions.map_rows_with_summary(
            df, ["key"], totals_df, add_share, "share double", 100
        )
        assert_rows(
            shares_df, [(key, v, 100 * v / EXPECTED_TOTALS[key]) for key, v in ROWS]
        )


def test_user_defined_top_n_on_large_group_matches_pandas(spark, any_layout):
    def select_top_n(batch, n, column):
        assert len(batch) <= 10_000
        return batch.sort_values(column, na_position="first")[-n:]

    rows = [("hot", 2**60 + n * 7_919 % 25_000) for n in range(25_000)]
    rows += [("hot", None), *ROWS[200:]]
    pdf = pd.DataFrame(rows, columns=["key", "v"], dtype=object)
    expected = [
        (key, row_number, value)
        for _, group in pdf.groupby("key", dropna=False)
        for row_number, (key, value) in enumerate(
            group.dropna(subset="v").sort_values("v")[-3:].values
        )
    ]
    table_function = user_functions.TableFunction.selecting(select_top_n, "v long")
    args = table(spark, SCHEMA, rows), ["key"], table_function, 3
    assert_rows(user_functions.apply_to_groups(*args, column="v"), expected)
    without_keys_df = user_functions.apply_to_groups(
        *args, column="v", group_keys=False
    )
    assert_rows(without_keys_df, [row[1:] for row in expected])


def test_apply_to_groups_can_expand_or_drop_a_group(spark):
    def select_max_row(pdf):
        return pdf.nlargest(1, "v")

    def build_countdown(pdf):
        return pd.DataFrame({"n": range(pdf.v.item(), 3, -1)})

    table_function = user_functions.TableFunction(
        select_max_row, select_max_row, "v long", build_countdown, "n int"
    )
    df = table(spark, SCHEMA, [("a", 6), ("b", 2)])
    result_df = user_functions.apply_to_groups(df, ["key"], table_function)
    assert_rows(result_df, [("a", 0, 6), ("a", 1, 5), ("a", 2, 4)])
