"""Cluster near-duplicate documents by the Jaccard similarity of their word shingles.

If A is the binary matrix of documents by shingles, A times its transpose gives the overlap of every
document pair. The product is computed in blocks, and bounds derived from the set sizes prune nearly
all of it up front without missing a match:

1. Identical sets are deduplicated. A row is dropped if too many of its shingles are unique to it.
2. The remaining rows are sorted so that similar rows are adjacent, then split into blocks. Each
   block is multiplied with itself, which finds most matches.
3. Matching rows must share one of their rarest shingles (prefix filtering). A row is therefore
   compared with another block only if it shares such a shingle with a row in that block that has
   a compatible size and belongs to a different class (connected component).

Each product emits only the edges that merge two classes, never all matching pairs. This avoids an
all-pairs comparison within a large cluster of near-duplicates; only a row that narrowly misses the
cluster is compared with each of its blocks. Shingles are compared by their 64-bit hashes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tablewright.functions.aggregates import total
from tablewright.llm import packets
from tablewright.llm.batches import (
    to_list_array,
    chunk_ranges,
    flat,
    groups,
    pieces,
    concat_ranges,
    run_start_mask,
)
from tablewright.llm.components import find_connected_components
from tablewright.llm.documents import (
    select_id_and_text,
    filter_by_ids,
    stored,
    deduplicate_documents,
)
from tablewright.llm.incidence import IncidenceMatrix, merge_component_labels
from tablewright.llm.words import combine_hashes
from tablewright.operators.skew import look_up
from tablewright.session import get_shuffle_partitions

Batches = Iterable[pa.RecordBatch]

# Composite key that identifies a shingle set.
_SET_KEY_COLUMNS = ["fingerprint", "check"]
_FILTER_CHUNK_SIZE = 2 * 2**20
# Per-row overhead, measured in entries, which caps the number of rows in a block.
_ROW_WEIGHT = 128
# A prefix shingle found in more blocks than this indicates a large cluster.
_MAX_DIRECT_BLOCKS = 8
_PREFIX_SCHEMA = "shingle long, block long, id long, class long, size long, reach long"


@dataclass(frozen=True)
class JaccardJoin:
    """Match documents whose sets of ``words``-word shingles are at least ``percent`` % similar.

    ASCII letters are lowercased. A text with fewer than ``words`` words forms a single shingle. A
    null text, or one with no words, has an empty set and never matches.
    """

    words: int = 5
    percent: int = 80
    block_entries: int = 2**17

    def __post_init__(self) -> None:
        if self.words < 1 or not 0 < self.percent <= 100:
            raise ValueError(
                "shingles need a word, and the similarity must be 1 to 100 percent"
            )

    def classes(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Return ``doc_id``, ``n_shingles`` and ``component_id`` (the component's smallest id)."""
        texts = select_id_and_text(docs, key, text)
        schema = "id long, size long, fingerprint long, check long, screened long"
        signatures = stored(
            texts.mapInArrow(self._describe_sets, schema).distinct(), "sets"
        )
        sets = signatures.filter(F.col("size") > 0).groupBy(
            *_SET_KEY_COLUMNS, "size", "screened"
        )
        sets = stored(
            sets.agg(F.min("id").alias("id"), F.count("*").alias("copies")), "sets"
        )
        matches = self._link(
            filter_by_ids(texts, "id", self._screen(texts, sets), "semi")
        )
        set_classes = (
            sets.join(matches, "id", "left")
            .filter((F.col("copies") > 1) | F.isnotnull("class"))
            .select(*_SET_KEY_COLUMNS, F.coalesce("class", "id").alias("class"))
        )
        return look_up(
            signatures, stored(set_classes, "set-classes"), _SET_KEY_COLUMNS
        ).select(
            F.col("id").alias("doc_id"),
            F.col("size").alias("n_shingles"),
            F.coalesce("class", "id").alias("component_id"),
        )

    def deduplicate(
        self, docs: DataFrame, key: str = "doc_id", text: str = "text"
    ) -> DataFrame:
        """Keep one row per class, with the smallest id. Rows with a null id pass through as is."""
        duplicates = self.classes(docs, key, text).filter(
            F.col("doc_id") > F.col("component_id")
        )
        duplicate_ids = stored(
            duplicates.select(F.col("doc_id").alias("id")), "near-copies"
        )
        return filter_by_ids(
            deduplicate_documents(docs, key, text), key, duplicate_ids, "anti"
        )

    def _screen(self, texts: DataFrame, sets: DataFrame) -> DataFrame:
        """Return the ids of sets that may have a match, based on a fixed sample of the columns."""
        (entries,) = sets.agg(total(F.col("screened") * F.col("copies"))).first()
        shards = packets.shard_count(entries)

        def transpose(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in pieces(batches, _FILTER_CHUNK_SIZE):
                block = IncidenceMatrix.of_texts(chunk["text"], self.words)
                owners = block.fingerprints(0)
                is_first_copy = np.zeros(len(owners), bool)
                is_first_copy[np.unique(owners, return_index=True)[1]] = True
                mask = self._is_screened(block.shingles) & is_first_copy[block.rows]
                yield _build_column_packets(
                    block.shingles[mask], owners[block.rows[mask]], shards
                )

        def count_shared(columns: pa.RecordBatch) -> pa.RecordBatch:
            owners, counts = _count_shared(columns)
            return packets.pack_by_shard(
                packets.shard_for_keys(owners, shards), owners=owners, counts=counts
            )

        columns = texts.mapInArrow(transpose, "shard long, keys binary, owners binary")
        # Sets and shards both grow with the corpus, so one row per (set, shard) would not scale.
        partial_counts = packets.per_shard(
            columns, count_shared, "shard long, owners binary, counts binary"
        )
        shared_counts = packets.per_shard(
            partial_counts, _add_shared, "fingerprint long, shared long"
        )
        unique_count = F.col("screened") - F.coalesce("shared", F.lit(0))
        is_candidate = 100 * unique_count <= (100 - self.percent) * F.col("size")
        return stored(
            sets.join(shared_counts, "fingerprint", "left")
            .filter(is_candidate)
            .select("id"),
            "rows",
        )

    def _is_screened(self, shingles: np.ndarray) -> np.ndarray:
        """Sample by hash at about 1.5x the fraction of unique shingles a matching row can have."""
        return (
            shingles >> np.uint64(48)
            < 2**16 * min(3 * (100 - self.percent) + 2, 200) // 200
        )

    def _link(self, texts: DataFrame) -> DataFrame:
        """Return ``id`` and ``class`` for each row connected to a row with a smaller id."""
        num_partitions = get_shuffle_partitions(texts.sparkSession)
        shingled = texts.mapInArrow(
            self._list_shingles, "id long, shingles array<long>"
        )
        rows = stored(shingled, "rows")
        # Sort by MinHash: two sets share it with probability equal to their Jaccard similarity.
        sort_keys = [F.array_min("shingles"), "id"]
        schema = "ids array<long>, classes array<long>, sets array<array<long>>, entries long"
        blocks = stored(
            rows.repartitionByRange(num_partitions, *sort_keys)
            .sortWithinPartitions(*sort_keys)
            .mapInArrow(self._multiply_within, schema)
            .withColumn("block", F.monotonically_increasing_id()),
            "blocks",
        )
        prefixes = self._prefixes(blocks)
        members = blocks.select(F.inline(F.arrays_zip("ids", "classes"))).toDF(
            "id", "class"
        )
        class_roots = members.limit(0)
        # Connect the blocks of each large cluster first, to avoid comparing all of its rows.
        for select_probes in (
            _select_shingle_representatives,
            _select_minority_class_rows,
        ):
            relabeled = _relabel_classes(prefixes, class_roots)
            candidates = stored(
                _find_candidate_blocks(
                    select_probes(relabeled), _summarize_prefix_blocks(relabeled)
                ),
                "visits",
            )
            if not candidates.isEmpty():
                class_roots = find_connected_components(
                    class_roots.union(self._across(candidates, rows, blocks))
                )
        classes = (
            _relabel_classes(members, class_roots)
            .groupBy("id")
            .agg(F.min("class").alias("class"))
        )
        return classes.filter(F.col("class") < F.col("id"))

    def _prefixes(self, blocks: DataFrame) -> DataFrame:
        shards = packets.shard_count(blocks.agg(total("entries")).first()[0])

        def count_shingles(batches: Batches) -> Iterator[pa.RecordBatch]:
            for row in groups(batches, "block"):
                shingles = IncidenceMatrix.of_lists(row["sets"].flatten()).shingles
                value_counts = np.unique(shingles, return_counts=True)
                yield packets.build_count_packets(
                    row["block"][0].as_py(), *value_counts, shards
                )

        doc_freqs = packets.aggregate_counts(
            blocks.mapInArrow(count_shingles, packets.COUNT_PACKET_SCHEMA)
        )
        blocks_with_freqs = packets.join_totals(blocks, {"heights": doc_freqs})
        return stored(
            blocks_with_freqs.mapInArrow(self._list_prefixes, _PREFIX_SCHEMA),
            "prefixes",
        )

    def _across(
        self, candidates: DataFrame, rows: DataFrame, blocks: DataFrame
    ) -> DataFrame:
        """Multiply each block with its candidate rows, salted into roughly block-sized groups."""
        weight = F.sum(F.col("size") + _ROW_WEIGHT)
        salt_counts = candidates.groupBy("block").agg(
            F.ceil(weight / self.block_entries).alias("parties")
        )
        probe_side = (
            candidates.join(salt_counts, "block")
            .join(rows, "id")
            .select(
                F.xxhash64("block", F.pmod(F.xxhash64("id"), "parties")).alias("tile"),
                F.lit(True).alias("visiting"),
                F.array("class").alias("classes"),
                F.array("shingles").alias("sets"),
            )
        )
        salt = F.explode(F.sequence(F.lit(0).cast("long"), F.col("parties") - 1))
        build_side = blocks.join(salt_counts, "block").withColumn("party", salt)
        build_side = build_side.select(
            F.xxhash64("block", "party"), F.lit(False), "classes", "sets"
        )
        return (
            probe_side.union(build_side)
            .repartition(get_shuffle_partitions(rows.sparkSession), "tile")
            .sortWithinPartitions("tile", "visiting")
            .mapInArrow(self._multiply_across, "class long, linked long")
        )

    def _describe_sets(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            block = IncidenceMatrix.of_texts(chunk["text"], self.words)
            sampled_entry_rows = block.rows[self._is_screened(block.shingles)]
            yield pa.record_batch(
                {
                    "id": chunk["id"],
                    "size": block.sizes,
                    "fingerprint": block.fingerprints(0),
                    "check": block.fingerprints(1),
                    "screened": np.bincount(sampled_entry_rows, minlength=len(chunk)),
                }
            )

    def _list_shingles(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for chunk in pieces(batches):
            block = IncidenceMatrix.of_texts(chunk["text"], self.words)
            yield pa.record_batch({"id": chunk["id"], "shingles": block.to_lists()})

    def _multiply_within(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, end in chunk_ranges(
                flat(batch["shingles"])[1] + _ROW_WEIGHT, self.block_entries
            ):
                ids = batch["id"][start:end].to_numpy()
                block = IncidenceMatrix.of_lists(batch["shingles"][start:end])
                classes = merge_component_labels(ids, *block.links(block, self.percent))
                list_columns = {
                    "ids": ids,
                    "classes": classes,
                    "sets": block.to_lists(),
                }
                row = {
                    name: to_list_array(values, [0, len(ids)])
                    for name, values in list_columns.items()
                }
                yield pa.record_batch({**row, "entries": [len(block.shingles)]})

    def _list_prefixes(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Emit each row's rarest shingles, except those found only in its own class and block.

        If a shingle is the rarest that two rows share, no rarer shingle adds to their overlap. Its
        position therefore gives an upper bound, ``reach``, on the size of the other row. The prefix
        ends where that bound falls below the smallest size that could match.
        """
        for row in groups(batches, "block"):
            block = IncidenceMatrix.of_lists(row["sets"].flatten())
            classes = flat(row["classes"])[0]
            _, column_ids = np.unique(block.shingles, return_inverse=True)
            doc_freqs = packets.unpack_totals(row["heights"])
            freq_ranks = doc_freqs.argsort(kind="stable").argsort()
            order = (block.rows * len(doc_freqs) + freq_ranks[column_ids]).argsort()
            size = block.sizes[block.rows]
            suffix_len = size - concat_ranges(0 * block.sizes, block.sizes)
            max_match_size = suffix_len * (100 + self.percent) // self.percent - size
            _, class_ids = np.unique(classes, return_inverse=True)
            _, pair_ids, class_freqs = np.unique(
                class_ids[block.rows] * len(doc_freqs) + column_ids,
                return_inverse=True,
                return_counts=True,
            )
            in_prefix = (100 * max_match_size >= self.percent * size) & (
                class_freqs[pair_ids] < doc_freqs[column_ids]
            )[order]
            yield pa.record_batch(
                {
                    "shingle": block.shingles[order[in_prefix]].view(np.int64),
                    "block": np.full(
                        in_prefix.sum(), row["block"][0].as_py(), np.int64
                    ),
                    "id": flat(row["ids"])[0][block.rows[in_prefix]],
                    "class": classes[block.rows[in_prefix]],
                    "size": size[in_prefix],
                    "reach": max_match_size[in_prefix],
                }
            )

    def _multiply_across(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        for tile in groups(batches, "tile"):
            build_side = IncidenceMatrix.of_lists(tile["sets"][:1].flatten())
            probe_side = IncidenceMatrix.of_lists(tile["sets"][1:].flatten())
            classes = flat(tile["classes"])[0]
            build_rows, probe_rows = build_side.links(probe_side, self.percent)
            roots = merge_component_labels(
                classes, build_rows, probe_rows + len(build_side.sizes)
            )
            classes, first_indices = np.unique(classes, return_index=True)
            is_merged = roots[first_indices] < classes
            yield pa.record_batch(
                {"class": classes[is_merged], "linked": roots[first_indices][is_merged]}
            )


def _build_column_packets(
    shingles: np.ndarray, owners: np.ndarray, shards: int
) -> pa.RecordBatch:
    """Pack (shingle, owner) entries by shard, salting repeated shingles to avoid skew.

    A shingle that occurs in several of these rows is already known to be shared. Its entries get a
    key salted per sender, and its original shard gets one placeholder entry with no owner (0).
    """
    distinct_shingles, column_ids, doc_freqs = np.unique(
        shingles, return_inverse=True, return_counts=True
    )
    salted_keys = combine_hashes(shingles, owners.view(np.uint64).sum(keepdims=True))
    keys = np.append(
        np.where(doc_freqs[column_ids] > 1, salted_keys, shingles),
        distinct_shingles[doc_freqs > 1],
    )
    owners = np.append(owners, np.zeros(len(keys) - len(owners), np.int64))
    shard_ids = packets.shard_for_keys(keys * np.uint64(2**32 + 1), shards)
    order = shard_ids.argsort(kind="stable")
    return packets.pack_by_shard(
        shard_ids[order], keys=keys[order], owners=owners[order]
    )


def _count_shared(columns: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted owners and an upper bound on the shingles each shares with another owner."""
    keys, owners = (
        packets.unpack(columns[name], np.uint64) for name in ("keys", "owners")
    )
    order = keys.argsort()
    owners = owners[order]
    starts = np.flatnonzero(run_start_mask(keys[order]))
    is_shared = np.minimum.reduceat(owners, starts) < np.maximum.reduceat(
        owners, starts
    )
    shared_owners = owners[np.repeat(is_shared, np.diff(starts, append=len(keys)))]
    distinct_owners, counts = np.unique(
        shared_owners[shared_owners != 0], return_counts=True
    )
    return distinct_owners, counts.astype(np.uint32)


def _add_shared(parts: pa.RecordBatch) -> pa.RecordBatch:
    """Sum the partial counts from all shards into one row per owner."""
    owners, owner_indices = np.unique(
        packets.unpack(parts["owners"], np.int64), return_inverse=True
    )
    shared_counts = np.bincount(
        owner_indices, packets.unpack(parts["counts"], np.uint32)
    ).astype(np.int64)
    return pa.record_batch({"fingerprint": owners, "shared": shared_counts})


def _relabel_classes(df: DataFrame, class_roots: DataFrame) -> DataFrame:
    """Replace each ``class`` with the class it was merged into, if any."""
    joined = df.join(class_roots.toDF("class", "root"), "class", "left")
    return joined.withColumn("class", F.coalesce("root", "class")).drop("root")


def _summarize_prefix_blocks(prefixes: DataFrame) -> DataFrame:
    """Aggregate prefix rows per shingle and block into size bounds and their class, if unique."""
    return prefixes.groupBy("shingle", F.col("block").alias("host")).agg(
        F.min("size").alias("least_size"),
        F.max("reach").alias("most_reach"),
        F.when(F.min("class") == F.max("class"), F.min("class")).alias("only_class"),
    )


def _select_shingle_representatives(prefixes: DataFrame) -> DataFrame:
    """Select one row for each shingle that spans more than ``_MAX_DIRECT_BLOCKS`` blocks."""
    row = F.struct(*prefixes.drop("shingle").columns)
    per_block = prefixes.groupBy("shingle", "block").agg(
        F.min_by(row, "id").alias("row")
    )
    per_shingle = per_block.groupBy("shingle").agg(
        F.min_by("row", "row.id").alias("row"), F.count("*").alias("blocks")
    )
    return per_shingle.filter(F.col("blocks") > _MAX_DIRECT_BLOCKS).select(
        "shingle", "row.*"
    )


def _select_minority_class_rows(prefixes: DataFrame) -> DataFrame:
    """Select the rows outside each shingle's most frequent class.

    No match is missed, since any pair of rows from different classes includes at least one of them.
    """
    counts = prefixes.groupBy("shingle", "class").count()
    top_classes = counts.groupBy("shingle").agg(
        F.max(F.struct("count", "class")).alias("commonest")
    )
    minority_rows = prefixes.join(top_classes, "shingle").filter(
        F.col("class") != F.col("commonest.class")
    )
    return minority_rows.drop("commonest")


def _find_candidate_blocks(probes: DataFrame, block_summaries: DataFrame) -> DataFrame:
    """Find the other blocks where each probe row may match a row of a different class."""
    is_candidate = (
        (F.col("host") != F.col("block"))
        & ~F.col("class").eqNullSafe(F.col("only_class"))
        & (F.col("least_size") <= F.col("reach"))
        & (F.col("size") <= F.col("most_reach"))
    )
    candidates = probes.join(block_summaries, "shingle").filter(is_candidate)
    return candidates.select(
        F.col("host").alias("block"), "id", "class", "size"
    ).distinct()
