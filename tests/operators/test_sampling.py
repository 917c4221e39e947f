"""Test that random samples have exact sizes and do not depend on partitioning or row order."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators import sampling
from tablewright.operators.bootstrap import BUCKETS, bootstrap_means, regression_band
from tests.support import assert_rows, collect_rows

SAMPLERS = [
    lambda df, seed: sampling.shuffle_rows(df, ["id"], seed),
    lambda df, seed: sampling.sample_rows(df, ["id"], 40, seed),
    lambda df, seed: sampling.sample_with_replacement(df, ["id"], 40, seed),
    lambda df, seed: sampling.sample_per_group(df, ["id"], ["key"], 5, seed),
    lambda df, seed: sampling.train_test_split(df, ["id"], 0.3, seed),
    lambda df, seed: bootstrap_means(df, ["id"], "id", ["key"], seed=seed),
]


@pytest.mark.parametrize("draw", SAMPLERS)
def test_sample_depends_on_seed_but_not_partitioning(spark, many_partitions, draw):
    df = spark.range(300, numPartitions=2).withColumn("key", F.col("id") % 3)
    baseline = collect_rows(draw(df, 1))
    assert_rows(draw(df.repartition(7).sortWithinPartitions(F.desc("id")), 1), baseline)
    assert set(collect_rows(draw(df, 2))) != set(baseline)


@pytest.mark.parametrize("size", [0, 1, 12_345, 49_999, 50_000, 50_001])
def test_random_subset_has_exact_size(spark, size):
    assert sampling.random_subset(spark.range(50_000), ["id"], size, 1).count() == min(
        size, 50_000
    )


def test_random_subset_rejects_duplicate_keys(spark):
    with pytest.raises(ValueError, match="share a key"):
        sampling.random_subset(spark.range(4).withColumn("id", F.lit(1)), ["id"], 2, 1)


def test_fraction_to_count_rounds_up_without_floating_point_error():
    assert [sampling.fraction_to_count(n, 0.1) for n in (0, 30, 31)] == [0, 3, 4]


def test_bucketed_bootstrap_matches_row_level_standard_error(spark):
    count = 50 * BUCKETS
    row = bootstrap_means(spark.range(count), ["id"], "id", seed=1).first()
    standard_error = (count / 12) ** 0.5
    assert (row.n_rows, row.mean) == (count, (count - 1) / 2)
    assert (row.ci_high - row.ci_low) / standard_error == pytest.approx(
        2 * 1.96, rel=0.1
    )


def test_regression_band_is_empty_without_two_distinct_x_values(spark):
    df = spark.range(5).withColumn("x", F.lit(0.1))
    assert regression_band(df, ["id"], "x", "id", seed=1).isEmpty()
    assert regression_band(df.limit(0), ["id"], "x", "id", seed=1).isEmpty()
