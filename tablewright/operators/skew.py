"""Skew-resistant joins that stay parallel when a hot key holds a large share of the rows."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import AtomicType

from tablewright.functions.aggregates import total
from tablewright.functions.columns import quoted
from tablewright.session import get_shuffle_partitions
from tablewright.workspace import materialize

BROADCAST_BYTES = 16 * 2**20
# Approximate per-row overhead in a hash table, excluding the row's values.
_ENTRY_BYTES = 64
TILE_ROWS = 1_000
# Maximum number of hot keys to salt. Any other key is joined normally and accounts for less than
# 1 / MAX_HOT_KEYS of the result.
MAX_HOT_KEYS = 10_000
# Salts are hash-partitioned, so each task needs several for the load to be balanced.
_SALTS_PER_TASK = 4


def row_salt(df: DataFrame) -> Column:
    """Return a salt that is stable on task retry but differs for duplicates in other partitions."""
    atomic_columns = [
        quoted(field.name)
        for field in df.schema
        if isinstance(field.dataType, AtomicType)
    ]
    return F.hash(*atomic_columns, F.spark_partition_id())


def join_per_key_values(
    df: DataFrame, lookup_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` to a lookup table that has one row per key.

    The join is null-safe, and unmatched rows get nulls. With no keys, ``lookup_df`` must have at
    most one row and is evaluated as a scalar subquery. Use ``look_up`` if the keys may be skewed.
    """
    if not keys:
        values = lookup_df.select(F.struct(*map(quoted, lookup_df.columns))).scalar()
        return df.withColumn("_values", values).select("*", "_values.*").drop("_values")
    aliases = {key: f"_key_{index}" for index, key in enumerate(keys)}
    join_condition = [
        F.col(quoted(key)).eqNullSafe(F.col(alias)) for key, alias in aliases.items()
    ]
    return df.join(lookup_df.withColumnsRenamed(aliases), join_condition, "left").drop(
        *aliases.values()
    )


def look_up(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    row_count: str | None = None,
) -> DataFrame:
    """Join like ``join_per_key_values``, with handling for hot keys.

    ``lookup_df`` is read more than once, so it should be materialized. It is broadcast if its
    measured size is small. Otherwise the hot keys are salted: their rows are spread over many tasks
    and their lookup rows are replicated for each salt. Adaptive query execution (AQE) alone is not
    enough, because it detects skew by compressed size and so misses duplicate rows.

    Finding the hot keys takes a pass over ``df``, unless ``row_count`` names a column of
    ``lookup_df`` with the row count of each key. That column is dropped from the result.
    """
    values_df = lookup_df.drop(row_count) if row_count else lookup_df
    row_as_string = F.struct(*map(quoted, values_df.columns)).cast("string")
    (size_bytes,) = values_df.agg(
        total(F.octet_length(row_as_string) + _ENTRY_BYTES)
    ).first()
    if size_bytes <= BROADCAST_BYTES:
        return join_per_key_values(df, F.broadcast(values_df), keys)

    key_hash = F.xxhash64(
        *(F.col(quoted(name)).try_cast(df.schema[name].dataType) for name in keys)
    )
    counts_df = (
        lookup_df.select(key_hash, row_count)
        if row_count
        else df.select(key_hash, F.lit(1))
    )
    counts_df = (
        counts_df.toDF("_hash", "_rows")
        .groupBy("_hash")
        .agg(F.sum("_rows").alias("_rows"))
    )
    frequent_keys_df = counts_df.filter(F.col("_rows") > TILE_ROWS).orderBy(
        F.desc("_rows"), "_hash"
    )
    max_tasks = F.lit(get_shuffle_partitions(df.sparkSession))
    num_tasks = F.least(F.ceil(F.col("_rows") / TILE_ROWS), max_tasks)
    # At most ``MAX_HOT_KEYS`` rows of two numbers each, however wide the keys and lookup rows are.
    hot_keys_df = frequent_keys_df.limit(MAX_HOT_KEYS).select(
        "_hash", (_SALTS_PER_TASK * num_tasks).alias("_salts")
    )
    # Truncate the lineage, which would otherwise double the work of each later lookup in a chain.
    hot_keys_df = materialize(hot_keys_df)
    num_salts = F.coalesce("_salts", F.lit(1)).cast("int")

    def add_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        joined_df = side_df.join(
            F.broadcast(hot_keys_df), key_hash == F.col("_hash"), "left"
        )
        return joined_df.withColumn("_salt", salt).drop("_hash", "_salts")

    salted_df = add_salt(df, F.pmod(row_salt(df), num_salts))
    replicated_df = add_salt(values_df, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    return join_per_key_values(
        salted_df, replicated_df.hint("merge"), [*keys, "_salt"]
    ).drop("_salt")


def tiled_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Run a many-to-many inner equi-join, splitting hot keys into tiles. Null keys never match.

    A key with ``m`` left rows and ``n`` right rows produces ``m * n`` rows, which AQE cannot
    anticipate because it measures only the input. Each hot key is split into a grid of tiles with
    about ``tile_rows`` rows per side. A left row is replicated across one grid row and a right row
    across one grid column, so each pair is joined in exactly one tile. The key columns of both
    sides are read twice.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    # Safe to broadcast: there are at most ``MAX_HOT_KEYS`` grids.
    grids_df = F.broadcast(
        _compute_tile_grids(left, right, keys, tile_rows, num_partitions)
    )
    tile_keys = [*keys, "_tile_row", "_tile_column"]

    def assign_tiles(
        side_df: DataFrame, salt_axis: str, replica_axis: str
    ) -> DataFrame:
        axis_sizes = {
            axis: F.coalesce(f"{axis}s", F.lit(1)) for axis in (salt_axis, replica_axis)
        }
        return (
            side_df.join(grids_df, list(keys), "left")
            .withColumn(salt_axis, F.pmod(row_salt(side_df), axis_sizes[salt_axis]))
            .withColumn(
                replica_axis,
                F.explode(F.sequence(F.lit(0), axis_sizes[replica_axis] - 1)),
            )
            .drop("_tile_rows", "_tile_columns")
            # An explicit partition count stops AQE from coalescing small inputs with large outputs.
            .repartition(num_partitions, *tile_keys)
        )

    left_tiles_df = assign_tiles(left, "_tile_row", "_tile_column")
    right_tiles_df = assign_tiles(right, "_tile_column", "_tile_row")
    # Force a sort-merge join: Spark's size estimates ignore replication, so a broadcast is unsafe.
    return left_tiles_df.join(right_tiles_df.hint("merge"), tile_keys).drop(
        "_tile_row", "_tile_column"
    )


def pairs_within_groups(
    df: DataFrame, by: Sequence[str], member: str, tile_rows: int = TILE_ROWS
) -> DataFrame:
    """Return one row per unordered pair of members within each group, for pairwise reports.

    Non-key columns appear twice, suffixed ``_a`` for the smaller ``member`` and ``_b`` for the
    larger. The output is quadratic in group size, so large groups are hashed into buckets and each
    pair of buckets is joined in one tile. Small groups need no join and are shuffled only once.
    """
    num_partitions = get_shuffle_partitions(df.sparkSession)
    value_columns = [name for name in df.columns if name not in by]
    for key in by:
        df = df.filter(F.isnotnull(key))
    num_buckets = F.col("_tile_rows")
    with_grids_df = df.join(
        F.broadcast(_compute_tile_grids(df, df, by, tile_rows, num_partitions)),
        list(by),
        "left",
    )
    small_groups_df = with_grids_df.filter(num_buckets.isNull())
    large_groups_df = with_grids_df.filter(num_buckets.isNotNull())
    bucket = F.pmod(F.hash(member), num_buckets)
    tile_keys = [*by, "_tile_row", "_tile_column"]

    def assign_tiles(side: str, row: Column, column: Column) -> DataFrame:
        values = F.struct(*value_columns).alias(side)
        tiled_df = large_groups_df.select(
            *by, values, row.alias("_tile_row"), column.alias("_tile_column")
        )
        return tiled_df.repartition(num_partitions, *tile_keys)

    left_tiles_df = assign_tiles(
        "_left", bucket, F.explode(F.sequence(bucket, num_buckets - 1))
    )
    right_tiles_df = assign_tiles(
        "_right", F.explode(F.sequence(F.lit(0), bucket)), bucket
    )
    left, right = F.col("_left"), F.col("_right")
    is_ascending = left[member] < right[member]
    is_descending = left[member] > right[member]
    large_group_pairs_df = left_tiles_df.join(
        right_tiles_df.hint("merge"), tile_keys
    ).filter(
        is_ascending | (is_descending & (F.col("_tile_row") < F.col("_tile_column")))
    )
    small_group_pairs_df = (
        small_groups_df.select(*by, F.struct(*value_columns).alias("_left"))
        .repartition(num_partitions, *by)
        .withColumn("_members", F.collect_list(left).over(Window.partitionBy(*by)))
        .select(*by, left, F.explode("_members").alias("_right"))
        .filter(is_ascending)
    )
    pairs_df = small_group_pairs_df.union(large_group_pairs_df.select(*by, left, right))
    pair_columns = [
        F.when(is_ascending, first[name])
        .otherwise(second[name])
        .alias(f"{name}_{suffix}")
        for suffix, first, second in (("a", left, right), ("b", right, left))
        for name in value_columns
    ]
    return pairs_df.select(*by, *pair_columns)


def _compute_tile_grids(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    tile_rows: int,
    num_partitions: int,
) -> DataFrame:
    def count_tiles(count_column: str) -> Column:
        return F.least(
            F.ceil(F.col(count_column) / tile_rows), F.lit(num_partitions)
        ).cast("int")

    keys_df = left.select(*keys, F.lit(True).alias("_left")).union(
        right.select(*keys, F.lit(False))
    )
    counts_df = keys_df.groupBy(*keys).agg(
        F.count_if("_left").alias("_lefts"),
        F.count_if(~F.col("_left")).alias("_rights"),
    )
    output_rows = F.col("_lefts").cast("double") * F.col("_rights")
    return (
        counts_df.filter(
            (output_rows > 0) & (F.greatest("_lefts", "_rights") > tile_rows)
        )
        .orderBy(output_rows.desc(), *keys)
        .limit(MAX_HOT_KEYS)
        .select(
            *keys,
            count_tiles("_lefts").alias("_tile_rows"),
            count_tiles("_rights").alias("_tile_columns"),
        )
    )
