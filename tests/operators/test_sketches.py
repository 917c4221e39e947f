"""Test sharded sketch merging, as used when the session is configured for a large job."""

import pytest
from pyspark.sql import functions as F

from tablewright.operators.quantiles import quantiles
from tablewright.operators.sketches import (
    SHARD,
    approximate_distinct_counts,
    approximate_quantiles,
    with_shard,
)
from tests.support import assert_rows, collect_rows, settings

NUM_ROWS = 300_000


@pytest.fixture
def rising(spark):
    """Yield a DataFrame of sorted values so that each shard has a different distribution."""
    with settings(spark, {"spark.sql.shuffle.partitions": "600"}):
        df = spark.range(NUM_ROWS, numPartitions=7)
        assert with_shard(df).select(SHARD).distinct().count() == 3
        yield df


def test_approximate_distinct_counts(rising):
    df = rising.select(
        (F.col("id") < 1_000).cast("string").alias("early"), F.col("id") % 50_000
    )
    result = approximate_distinct_counts(
        df.toDF("early", "v"), "early", {"n_values": ["v"]}
    )
    expected = {
        "true": (1_000, 1_000),
        "false": (NUM_ROWS - 1_000, 50_000),
        "All": (NUM_ROWS, 50_000),
    }
    actual = {
        name: (n_rows, pytest.approx(n, rel=0.05))
        for name, n_rows, n in collect_rows(result)
    }
    assert actual == expected


def test_distinct_count_is_invariant_to_row_order_and_duplicates(spark):
    def estimate_counts(df):
        return approximate_distinct_counts(df, "group", {"n_values": ["id"]}).drop(
            "n_rows"
        )

    # Group sizes of 1, 2, 4, ... exercise every internal representation of the sketch.
    group = F.length(F.bin("id")).cast("string")
    df = spark.range(1, 2**16, numPartitions=1).withColumn("group", group)
    expected = collect_rows(estimate_counts(df))
    assert_rows(estimate_counts(df.union(df).repartition(5)), expected)
    assert_rows(estimate_counts(df.repartition(2, "id")), expected)


def test_approximate_quantiles(rising):
    df = rising.withColumn("nothing", F.lit(None).cast("double"))
    id_row, null_row = sorted(
        collect_rows(approximate_quantiles(df, df.columns, [0.2, 0.9]))
    )
    assert id_row == (
        "id",
        NUM_ROWS,
        pytest.approx([0.2 * NUM_ROWS, 0.9 * NUM_ROWS], abs=NUM_ROWS / 1_000),
    )
    assert null_row == ("nothing", 0, None)


def test_quantiles_are_exact_when_shard_distributions_differ(rising):
    result = quantiles(rising, "id", {"low": 0.01, "middle": 0.5, "top": 1})
    assert_rows(result, [tuple(p * (NUM_ROWS - 1) for p in (0.01, 0.5, 1.0))])
