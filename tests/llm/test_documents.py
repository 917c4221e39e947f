"""Tests for the helpers shared by the document operators."""

import numpy as np
import pytest

from tablewright.llm import documents as steps
from tablewright.llm import packets
from tests.llm.corpus import documents
from tests.support import assert_rows, get_executed_plan, collect_rows


@pytest.mark.parametrize(
    ("limit", "join"), [(2, "BroadcastHashJoin"), (1, "SortMergeJoin")]
)
def test_broadcasts_ids_only_up_to_limit(spark, monkeypatch, limit, join):
    monkeypatch.setattr(steps, "BROADCAST_IDS", limit)
    docs = documents(spark, [(0, "a"), (1, "b"), (2, "c"), (None, "d")])
    unmatched_df = steps.filter_by_ids(docs, "doc_id", spark.range(2), "anti")
    assert_rows(unmatched_df.select("text", "id"), [("c", "id"), ("d", "id")])
    assert join in get_executed_plan(unmatched_df)


def test_bounded_sample_has_exact_size_and_is_independent_of_partitioning(spark):
    sample = collect_rows(
        steps.bounded_sample(spark.range(5_000, numPartitions=7), "id", 40, seed=1)
    )
    assert len(sample) == 40
    assert_rows(
        steps.bounded_sample(spark.range(5_000, numPartitions=2), "id", 40, seed=1),
        sample,
    )


def test_aggregates_small_and_large_counts_across_blocks_and_shards(spark):
    keys = np.array([1, 2**62, 2**63, 2**64 - 1], np.uint64)
    counts_by_block = {
        0: (keys, [0, 254, 255, 2**40]),
        2**33: (keys[1:], [1, 0, 1]),
        1: (keys[:1], [0]),
    }
    rows = [
        row
        for block, (block_keys, counts) in counts_by_block.items()
        for row in packets.build_count_packets(
            block, block_keys, np.array(counts), shards=3
        ).to_pylist()
    ]
    totals_df = packets.aggregate_counts(
        spark.createDataFrame(rows, packets.COUNT_PACKET_SCHEMA)
    )
    blocks_df = spark.createDataFrame(zip(counts_by_block), "block long")
    packed_totals = (
        packets.join_totals(blocks_df, {"sums": totals_df})
        .orderBy("block")
        .toArrow()["sums"]
    )
    totals = [
        packets.unpack_totals(packed_totals[n : n + 1].combine_chunks()).tolist()
        for n in range(3)
    ]
    assert totals == [[0, 255, 255, 2**40 + 1], [0], [255, 255, 2**40 + 1]]
    assert_rows(totals_df.selectExpr("sum(distinct_keys)"), [(3,)])
