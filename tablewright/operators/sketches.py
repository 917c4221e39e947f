"""Single-pass approximate aggregations that shuffle only small sketches.

Each task produces one sketch per group. A very large scan produces too many sketches for a single
task to merge, so they are first merged per shard.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.aggregates import total
from tablewright.operators.expand import create_literal_table
from tablewright.operators.reshape import MARGIN_LABEL, melt
from tablewright.session import get_shuffle_partitions
from tablewright.workspace import materialize

SHARD = "_shard"
# The shuffle partition count serves as a proxy for the job size the session is configured for.
_PARTITIONS_PER_SHARD = 200

# Sized for a standard error below 1% on distinct counts and about 0.01% rank error on quantiles.
_DISTINCT_SKETCH_BITS = 14
_QUANTILE_SKETCH_SIZE = 10_000


def with_shard(df: DataFrame) -> DataFrame:
    """Add a ``SHARD`` column that is constant within each partition."""
    num_shards = math.ceil(
        get_shuffle_partitions(df.sparkSession) / _PARTITIONS_PER_SHARD
    )
    return df.withColumn(
        SHARD,
        F.pmod(F.spark_partition_id(), num_shards) if num_shards > 1 else F.lit(0),
    )


def approximate_distinct_counts(
    df: DataFrame, by: str, column_sets: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Return the exact ``n_rows`` and an approximate distinct count per ``name: columns`` entry.

    The result has one row per value of the string column ``by``, plus an ``All`` grand total row.
    """
    sketches = (
        F.hll_sketch_agg(F.xxhash64(*columns), _DISTINCT_SKETCH_BITS).alias(name)
        for name, columns in column_sets.items()
    )
    shards_df = (
        with_shard(df).groupBy(by, SHARD).agg(F.count("*").alias("n_rows"), *sketches)
    )
    shards_df = materialize(shards_df)
    estimates = [
        _estimate_distinct_count(F.hll_union_agg(name)).alias(name)
        for name in column_sets
    ]
    agg_exprs = [total("n_rows").alias("n_rows"), *estimates]
    return (
        shards_df.groupBy(by)
        .agg(*agg_exprs)
        .union(shards_df.agg(F.lit(MARGIN_LABEL), *agg_exprs))
    )


def approximate_quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Return one row per ``column_name`` with its exact ``n_values`` and a ``quantiles`` array.

    Each quantile is an actual input value. Above 10,000 values, results may vary between runs.
    """
    sketch = F.kll_sketch_agg_double(
        F.col("value").cast("double"), _QUANTILE_SKETCH_SIZE
    )
    sketches_df = (
        with_shard(melt(df, [], columns, "column_name", drop_nulls=True))
        .groupBy("column_name", SHARD)
        .agg(sketch.alias("sketch"))
        .groupBy("column_name")
        .agg(F.kll_merge_agg_double("sketch").alias("sketch"))
    )
    records = ({"column_name": name} for name in columns)
    column_names_df = create_literal_table(
        df.sparkSession, records, "column_name: string"
    )
    quantiles_df = sketches_df.select(
        "column_name",
        F.kll_sketch_get_n_double("sketch").alias("n_values"),
        F.kll_sketch_get_quantile_double("sketch", F.lit(list(probabilities))).alias(
            "quantiles"
        ),
    )
    return column_names_df.join(quantiles_df, "column_name", "left").fillna(
        {"n_values": 0}
    )


def _estimate_distinct_count(sketch: Column) -> Column:
    # The estimate of an unmerged sketch depends on insertion order, so union it with itself first.
    return F.hll_sketch_estimate(F.hll_union(sketch, sketch))
