"""Check that shard sizes are proportional to weights and rebalancing moves rows only as needed."""

import zlib
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from tablewright.llm.queries import document_shards
from tablewright.llm.sharding import (
    Shard,
    assign_shards,
    build_uniform_tree,
    shard_for_key,
)
from tests.llm.corpus import documents
from tests.support import assert_rows, collect_rows, read_parquet_rows

NUM_KEYS = 20_000
TREE = build_uniform_tree(16)


def find_shard_moves(spark, old_tree, new_tree):
    assignments = spark.range(NUM_KEYS).select(
        shard_for_key("id", old_tree).alias("a"), shard_for_key("id", new_tree)
    )
    return [(old, new) for old, new in collect_rows(assignments) if old != new]


def reweight_shards(weights):
    return [replace(shard, weight=weights.get(shard.number, 1)) for shard in TREE]


def test_shard_sizes_are_proportional_to_weights_in_unbalanced_tree(spark):
    tree = [Shard(7, "eu", "a", 1), Shard(3, "eu", "a", 2), Shard(5, "eu", "b", 4)]
    tree += [Shard(9, "us", "a", 3), Shard(1, "us", "b", 0)]
    counts = Counter(
        collect_rows(spark.range(NUM_KEYS).select(shard_for_key("id", tree)))
    )
    for shard in tree:
        assert counts[shard.number,] == pytest.approx(
            NUM_KEYS * shard.weight / 10, rel=0.06
        )
    assert not find_shard_moves(spark, tree, tree[::-1])


def test_adding_shard_in_new_region_moves_rows_only_to_that_shard(spark):
    moves = find_shard_moves(spark, TREE, build_uniform_tree(17))
    assert {new for _, new in moves} == {16} and len(moves) == pytest.approx(
        NUM_KEYS / 17, rel=0.1
    )


@pytest.mark.parametrize(
    ("weights", "subtree"),
    [({0: 0.5, 1: 1.5}, {0, 1}), ({4: 0.5, 7: 1.5}, {4, 5, 6, 7})],
)
def test_reweighting_moves_rows_only_within_affected_subtree(spark, weights, subtree):
    assert {
        shard
        for move in find_shard_moves(spark, TREE, reweight_shards(weights))
        for shard in move
    } == subtree


def test_draining_shard_moves_only_rows_from_its_region(spark):
    moves = find_shard_moves(spark, TREE, reweight_shards({2: 0}))
    assert {old for old, _ in moves} <= {0, 1, 2, 3} and 2 not in {
        new for _, new in moves
    }


def test_slots_are_contiguous_with_skewed_null_and_duplicate_keys(spark, any_layout):
    ids = [*range(-100, 100), *[7] * 150, None, None]
    docs = documents(spark, [(doc_id, None) for doc_id in ids])
    sharded_df = assign_shards(
        docs.withColumn("slot", F.lit("old")), "doc_id", build_uniform_tree(5)
    )
    assert sharded_df.columns == [*docs.columns, "shard", "slot"]
    rows = collect_rows(sharded_df.select("doc_id", "shard", "slot"))
    assert Counter(row[0] for row in rows) == Counter(ids)
    assert len({row[:2] for row in rows}) == len(set(ids))
    sizes = Counter(shard for _, shard, _ in rows)
    assert_rows(
        [row[1:] for row in rows], [(s, n) for s in sizes for n in range(sizes[s])]
    )


def test_handles_empty_input(spark):
    assert assign_shards(documents(spark, []), "doc_id", TREE).isEmpty()


@pytest.mark.parametrize("tree", [[], [TREE[0], TREE[0]], reweight_shards({0: -1})])
def test_rejects_invalid_trees(spark, tree):
    with pytest.raises(ValueError):
        shard_for_key("id", tree)


def test_query_assigns_every_document_to_a_shard(spark, data_dir):
    result = document_shards(spark, data_dir)
    encoded = {
        row["doc_id"]: row["text"].encode()
        for row in read_parquet_rows(data_dir, "documents")
    }
    expected = [
        (doc_id, len(text) + 1, zlib.crc32(text)) for doc_id, text in encoded.items()
    ]
    assert_rows(result.select("doc_id", "size", "text_crc32"), expected)
    assert_rows(result.select("shard").distinct(), zip(range(16)))
    assert result.filter("grown_shard NOT IN (shard, 16)").isEmpty()
