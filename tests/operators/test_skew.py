"""Test that hot keys are distributed across tasks without changing the results."""

import re
from itertools import combinations

from pyspark.sql import functions as F

from tablewright.operators.categoricals import build_vocabulary, multi_hot_encode
from tablewright.operators.expand import RANGE_CHUNK_SIZE, repeat_rows
from tablewright.operators.grouping import with_group_aggregates
from tablewright.operators.ordering import number_rows
from tablewright.operators.ranking import RankSpec, top_k_per_group, with_ranks
from tablewright.operators.series import with_series_columns
from tablewright.operators.skew import look_up, pairs_within_groups, tiled_join
from tests.support import (
    assert_rows,
    get_executed_plan,
    recorded_plans,
    settings,
    table,
)


def make_skewed_df(spark, num_rows=20_000):
    """Return a DataFrame in which two thirds of the rows have key 0."""
    key = F.when(F.col("id") % 3 == 0, F.col("id")).otherwise(0)
    return spark.range(num_rows, numPartitions=16).withColumn("key", key)


def largest_task_share(df):
    # Hash every column so that column pruning cannot skip any of the work.
    partition_stats = df.groupBy(F.spark_partition_id()).agg(
        F.count("*"), F.max(F.hash(*df.columns))
    )
    sizes = [row[1] for row in partition_stats.collect()]
    return max(sizes) / sum(sizes)


def test_long_series_is_distributed_across_tasks(spark, many_partitions):
    def build_columns(series):
        return {"sum": series.running_total("id"), "earlier": series.shift("id")}

    assert (
        largest_task_share(
            with_series_columns(make_skewed_df(spark), ["key"], ["id"], build_columns)
        )
        < 1 / 3
    )


def test_equal_sort_keys_are_distributed_across_tasks(spark, many_partitions):
    numbered = number_rows(make_skewed_df(spark), ["key"])
    assert largest_task_share(numbered.rows) < 1 / 3
    assert_rows(numbered.rows.select("position"), [(n,) for n in range(numbered.count)])


def test_ranking_small_groups_uses_single_shuffle(spark, many_partitions):
    df = spark.range(3_000).withColumn("key", F.col("id") % 30)
    plan = get_executed_plan(with_ranks(df, "id", {"rank": RankSpec()}, ["key"]))
    assert plan.count("Exchange hashpartitioning") == 1 and "SortMergeJoin" not in plan


def test_ranking_large_group_is_distributed_even_when_all_values_tie(
    spark, many_partitions
):
    for value in (F.col("id"), F.col("key")):
        ranked = with_ranks(
            make_skewed_df(spark).withColumn("v", value),
            "v",
            {"rank": RankSpec()},
            ["key"],
        )
        assert largest_task_share(ranked) < 1 / 3


def test_group_aggregate_join_distributes_duplicate_rows_across_tasks(
    spark, many_partitions
):
    df = make_skewed_df(spark, 9_000).select(F.nullifzero("key").alias("key"))
    joined = with_group_aggregates(df, ["key"], {"size": F.count("*")})
    assert_rows(
        joined, [(None, 6_001)] * 6_001 + [(key, 1) for key in range(3, 9_000, 3)]
    )
    assert "SortMergeJoin" in get_executed_plan(joined)
    assert largest_task_share(joined) < 1 / 3


def test_small_lookup_table_is_broadcast_without_shuffle(spark):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        plan = get_executed_plan(
            with_group_aggregates(
                make_skewed_df(spark, 90), ["key"], {"size": F.count("*")}
            )
        )
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan


def test_wide_lookup_rows_for_hot_keys_are_not_broadcast(spark, many_partitions):
    df = make_skewed_df(spark, 3_000)
    lookup_df = spark.range(2).selectExpr("int(id) AS key", "repeat(id, 99) AS w")
    joined = look_up(df, lookup_df, ["key"])
    assert joined.filter("length(w) = 99").count() == 2_001
    broadcast_keys = re.findall(
        r"BroadcastHashJoin .*\[(\w+)#\d+L\], Left", get_executed_plan(joined)
    )
    assert set(broadcast_keys) == {"_hash"}


def test_group_aggregates_detect_hot_keys_without_extra_scan(spark, many_partitions):
    with recorded_plans(spark) as query_plans:
        with_group_aggregates(
            make_skewed_df(spark, 3_000), ["key"], {"size": F.count("*")}
        )
    assert sum("Range" in plan for plan in query_plans) == 1


def test_vocabulary_join_salts_hot_tags(spark, many_partitions):
    tagged = spark.range(1_500).withColumn(
        "tags", F.split(F.expr("'all ' || id % 2"), " ")
    )
    vocabulary = build_vocabulary(tagged, "tags", ["id"])
    encoded = multi_hot_encode(tagged, ["id"], "tags", vocabulary, inline_limit=1)
    assert_rows(
        encoded.groupBy("indicators").count(), [([1, 1, 0], 750), ([1, 0, 1], 750)]
    )
    assert re.search("hashpartitioning.*category.*_salt", get_executed_plan(encoded))


def test_top_k_per_group_applies_partial_limit_before_shuffle(spark):
    top_df = top_k_per_group(make_skewed_df(spark, 100), ["key"], ["id"], 2)
    assert "2, Partial" in get_executed_plan(top_df)


def test_tiled_join_matches_inner_join(spark, many_partitions):
    left = (
        [(0, n % 5) for n in range(40)]
        + [(1, 1), (2, 1), (2, 2), (None, 1)]
        + [(3, 0)] * 20
    )
    right = (
        [(0, n) for n in range(25)]
        + [(1, n) for n in range(30)]
        + [(2, 1), (None, 1), (4, 1)]
    )
    input_dfs = table(spark, "key int, a int", left), table(
        spark, "key int, b int", right
    )
    expected = [
        (k, a, b) for k, a in left for key, b in right if k == key and k is not None
    ]
    assert_rows(tiled_join(*input_dfs, ["key"], tile_rows=6), expected)


def test_pairs_of_single_group_are_distributed_across_tasks(spark):
    members = table(spark, "key int, id int", [(0, n) for n in range(120)])
    pairs = pairs_within_groups(members, ["key"], "id", tile_rows=10)
    assert_rows(pairs, [(0, *pair) for pair in combinations(range(120), 2)])
    assert largest_task_share(pairs) < 1 / 3


def test_pair_self_join_uses_triangular_tiling(spark):
    members = table(
        spark, "key int, id int, name string", [(0, n, str(n)) for n in range(400)]
    )
    pairs = pairs_within_groups(members, ["key"], "id", tile_rows=50)
    with recorded_plans(spark) as query_plans:
        assert pairs.filter("name_a = id_a AND name_b = id_b").count() == 400 * 399 // 2
    replicated_row_count = max(
        map(float, re.findall(r"rowCount=([\d.E+]+)", "".join(query_plans)))
    )
    assert 400 * 4 <= replicated_row_count <= 400 * 5


def test_pairing_small_groups_uses_single_shuffle(spark):
    members = table(spark, "key int, id int", [(n % 5, n) for n in range(30)])
    plan = get_executed_plan(pairs_within_groups(members, ["key"], "id"))
    assert plan.count("REPARTITION_BY_NUM") == 1 and "SortMergeJoin" not in plan


def test_pairing_keeps_duplicates_and_skips_nulls_in_small_and_large_groups(spark):
    small = [1, 2, 2, None]
    large = [*range(12), 3, None]
    rows = [
        (key, n)
        for key, ids in ((0, small), (1, large), (None, small), (2, [7]))
        for n in ids
    ]
    non_null = [row for row in rows if None not in row]
    expected = [
        (key, a, b)
        for key, a in non_null
        for other_key, b in non_null
        if key == other_key and a < b
    ]
    members = table(spark, "key int, id int", rows)
    assert_rows(pairs_within_groups(members, ["key"], "id", tile_rows=5), expected)


def test_repeat_rows_distributes_large_count_across_tasks(spark):
    counts = [
        None,
        -1,
        0,
        1,
        RANGE_CHUNK_SIZE,
        RANGE_CHUNK_SIZE + 1,
        16 * RANGE_CHUNK_SIZE - 1,
    ]
    repeated = repeat_rows(table(spark, "n int", [(n,) for n in counts]), "n")
    summary = repeated.groupBy("n").agg(
        F.count("*"), F.count_distinct("copy_no"), F.max("copy_no")
    )
    assert_rows(summary, [(n, n, n, n - 1) for n in counts[3:]])
    assert largest_task_share(repeated) < 1 / 3
