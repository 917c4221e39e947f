"""Shuffle billions of hashes as packets, with one row per sender and destination shard.

With one row per hash, row headers and serialisation would cost more than the hashes themselves. A
packet instead stores its values as raw bytes, which Spark only has to copy.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.llm.batches import groups, sizes_to_offsets, run_start_mask
from tablewright.session import get_shuffle_partitions

# Target number of entries per shard; a task holds one shard in memory at a time.
SHARD_ENTRIES = 2**19
# Most counts fit in one byte of ``small``. The sentinel 255 means the count is stored in ``large``.
_COUNTS = "struct<small: binary, large: binary>"
_LARGE = 255
COUNT_PACKET_SCHEMA = f"shard long, keys binary, counts {_COUNTS}, block long"
_TOTAL_PACKET_SCHEMA = f"block long, shard long, totals {_COUNTS}, distinct_keys long"
_PARTITION_ID_SHIFT = 33
# A golden-ratio stride spreads any number of consecutive indices evenly over a cyclic range.
_INVERSE_GOLDEN_RATIO = 0.618034


def shard_count(entries: float) -> int:
    return int(entries // SHARD_ENTRIES) + 1


def shard_for_keys(keys: np.ndarray, shards: int) -> np.ndarray:
    """Range-partition uint64 keys into equal-width shards, so sorted keys are sorted by shard."""
    return ((keys >> np.uint64(32)) * np.uint64(shards) >> np.uint64(32)).view(np.int64)


def pack_by_shard(shard: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack entries into one row per shard. The entries must already be sorted by shard."""
    starts = np.flatnonzero(run_start_mask(shard))
    offsets = np.append(starts, len(shard))
    blobs = {
        name: _to_binary_array(values, offsets) for name, values in columns.items()
    }
    return pa.record_batch({"shard": shard[starts], **blobs})


def unpack(blobs: pa.BinaryArray, dtype: type) -> np.ndarray:
    """Return the concatenated values of all packets in a binary column."""
    _, offsets, data = blobs.buffers()
    start, end = np.frombuffer(offsets, np.int32)[
        [blobs.offset, blobs.offset + len(blobs)]
    ]
    return np.frombuffer(data or b"", np.uint8)[start:end].view(dtype)


def per_shard(
    packets: DataFrame,
    function: Callable[[pa.RecordBatch], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Group the packets by shard and apply ``function`` to each group."""

    def apply(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return map(function, groups(batches, "shard"))

    apply.__name__ = function.__name__
    partitioned = packets.repartition(
        get_shuffle_partitions(packets.sparkSession), "shard"
    )
    return partitioned.sortWithinPartitions("shard").mapInArrow(apply, schema)


def build_count_packets(
    block: int, keys: np.ndarray, counts: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Pack a block's sorted distinct keys and their local counts for ``aggregate_counts``."""
    packets = pack_by_shard(shard_for_keys(keys, shards), keys=keys)
    packets = packets.append_column("counts", _pack_counts(counts, packets["keys"]))
    return packets.append_column(
        "block", pa.array(np.full(len(packets), block, np.int64))
    )


def aggregate_counts(packets: DataFrame) -> DataFrame:
    """For each packet from ``build_count_packets``, return its keys' global totals in key order.

    Counts are pre-aggregated per block, so a frequent key does not skew its shard. The
    ``distinct_keys`` column sums to the number of keys with a non-zero total.
    """
    return per_shard(packets, _add_counts, _TOTAL_PACKET_SCHEMA)


def join_totals(
    blocks: DataFrame, totals_by_name: Mapping[str, DataFrame]
) -> DataFrame:
    """Join each ``aggregate_counts`` result to ``blocks`` as a named column for ``unpack_totals``.

    Block ids must come from ``monotonically_increasing_id``. Blocks are few and large, so they are
    spread evenly over explicit partition ids; hash partitioning would give some tasks several
    blocks and others none.
    """
    num_partitions = get_shuffle_partitions(blocks.sparkSession)
    source_partition = F.shiftright("block", _PARTITION_ID_SHIFT)
    row_index = F.col("block") % 2**_PARTITION_ID_SHIFT
    partition_id = (
        (source_partition + row_index * _INVERSE_GOLDEN_RATIO * num_partitions)
        % num_partitions
    ).cast("int")

    def repartition_by_block(df: DataFrame) -> DataFrame:
        return df.withColumn("task", partition_id).repartitionById(
            num_partitions, "task"
        )

    ordered_totals = F.sort_array(F.collect_list(F.struct("shard", "totals")))["totals"]
    joined = repartition_by_block(blocks)
    for name, shard_totals in totals_by_name.items():
        totals = (
            repartition_by_block(shard_totals)
            .groupBy("task", "block")
            .agg(ordered_totals.alias(name))
        )
        joined = joined.join(totals.hint("merge"), ["task", "block"])
    return joined.drop("task")


def unpack_totals(totals: pa.ListArray) -> np.ndarray:
    """Return the total count for each of a block's keys, in key order."""
    return _unpack_counts(totals.flatten())


def _to_binary_array(values: np.ndarray, offsets: np.ndarray) -> pa.BinaryArray:
    buffers = pa.array(offsets * values.itemsize, pa.int32()).buffers()[
        1
    ], pa.py_buffer(values)
    return pa.Array.from_buffers(pa.binary(), len(offsets) - 1, [None, *buffers])


def _pack_counts(counts: np.ndarray, keys: pa.BinaryArray) -> pa.StructArray:
    offsets = sizes_to_offsets(pc.binary_length(keys).to_numpy() // 8)
    large_indices = np.flatnonzero(counts >= _LARGE)
    fields = {
        "small": _to_binary_array(np.minimum(counts, _LARGE).astype(np.uint8), offsets),
        "large": _to_binary_array(
            counts[large_indices], large_indices.searchsorted(offsets)
        ),
    }
    return pa.record_batch(fields).to_struct_array()


def _unpack_counts(packed: pa.StructArray) -> np.ndarray:
    counts = unpack(packed.field("small"), np.uint8).astype(np.int64)
    counts[counts == _LARGE] = unpack(packed.field("large"), np.int64)
    return counts


def _add_counts(packets: pa.RecordBatch) -> pa.RecordBatch:
    _, key_indices = np.unique(unpack(packets["keys"], np.uint64), return_inverse=True)
    totals = np.bincount(key_indices, _unpack_counts(packets["counts"])).astype(
        np.int64
    )
    distinct_keys = np.zeros(len(packets), np.int64)
    distinct_keys[0] = np.count_nonzero(totals)
    return pa.record_batch(
        {
            "block": packets["block"],
            "shard": packets["shard"],
            "totals": _pack_counts(totals[key_indices], packets["keys"]),
            "distinct_keys": distinct_keys,
        }
    )
