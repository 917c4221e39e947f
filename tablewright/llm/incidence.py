"""Blocks of the sparse binary incidence matrix of documents by word shingles."""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa

from tablewright.llm.batches import (
    to_list_array,
    chunk_ranges,
    flat,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from tablewright.llm.words import HashedWords, mix_hash, window_hashes

# Approximate speedup per row pair of dense over sparse matrix multiplication.
_DENSE_SPEEDUP = 256
_DENSE_COLUMN_CHUNK_SIZE = 2048
_PAIR_CHUNK_SIZE = 2**21


@dataclass(frozen=True)
class InvertedIndex:
    """A block's sorted distinct shingles, each with a posting list of the rows containing it."""

    shingles: np.ndarray
    starts: np.ndarray
    heights: np.ndarray
    rows: np.ndarray

    def dense(self, column_indices: np.ndarray, row_count: int) -> np.ndarray:
        doc_freqs = self.heights[column_indices]
        matrix = np.zeros((row_count, len(column_indices)), np.float32)
        columns = np.repeat(np.arange(len(column_indices)), doc_freqs)
        matrix[
            self.rows[concat_ranges(self.starts[column_indices], doc_freqs)], columns
        ] = 1
        return matrix


@dataclass(frozen=True)
class IncidenceMatrix:
    """Sparse rows of distinct shingle hashes; row ``i`` has ``sizes[i]`` of the ``shingles``."""

    shingles: np.ndarray
    sizes: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array, shingle_size: int) -> IncidenceMatrix:
        """Build the matrix from shingles of ``shingle_size`` words, lowercasing ASCII letters.

        A non-empty text with fewer words is padded to form a single shingle.
        """
        words = HashedWords.of(texts, lower=True)
        counts = np.where(words.counts > 0, np.maximum(words.counts, shingle_size), 0)
        padded = HashedWords(np.zeros(counts.sum(), np.uint64), counts)
        padded.hashes[concat_ranges(padded.offsets[:-1], words.counts)] = words.hashes
        starts, sizes = padded.windows(shingle_size)
        shingles = window_hashes(padded.hashes, shingle_size)[starts]
        offsets = sizes_to_offsets(sizes)
        for start, end in pairwise(offsets.tolist()):
            shingles[start:end].sort()
        is_first = run_start_mask(shingles)
        is_first[offsets[:-1][sizes > 0]] = True
        return cls(shingles[is_first], np.diff(sizes_to_offsets(is_first)[offsets]))

    @classmethod
    def of_lists(cls, lists: pa.ListArray) -> IncidenceMatrix:
        shingles, sizes = flat(lists)
        return cls(shingles.view(np.uint64), sizes.astype(np.int64))

    def to_lists(self) -> pa.ListArray:
        return to_list_array(self.shingles.view(np.int64), sizes_to_offsets(self.sizes))

    @cached_property
    def rows(self) -> np.ndarray:
        """The row index of each entry."""
        return np.repeat(np.arange(len(self.sizes)), self.sizes)

    @cached_property
    def columns(self) -> InvertedIndex:
        order = self.shingles.argsort()
        starts = np.flatnonzero(run_start_mask(self.shingles[order]))
        doc_freqs = np.diff(starts, append=len(order))
        return InvertedIndex(
            self.shingles[order[starts]], starts, doc_freqs, self.rows[order]
        )

    def fingerprints(self, seed: int) -> np.ndarray:
        """Return a 64-bit hash of each row's shingle set."""
        prefix_sums = np.append(
            np.uint64(0), mix_hash(self.shingles + np.uint64(seed)).cumsum()
        )
        return np.diff(prefix_sums[sizes_to_offsets(self.sizes)]).view(np.int64)

    def overlaps(self, other: IncidenceMatrix) -> np.ndarray:
        """Count the shared shingles of each row pair by multiplying with ``other`` transposed.

        Each shared column adds 1 for every pair of rows containing it. High-frequency columns, such
        as those in a cluster of near-duplicates, use dense matrix multiplication.
        """
        left = self.columns
        right = other.columns
        shape = (len(self.sizes), len(other.sizes))
        _, left_cols, right_cols = np.intersect1d(
            left.shingles, right.shingles, True, return_indices=True
        )
        pair_counts = left.heights[left_cols] * right.heights[right_cols]
        is_dense = pair_counts * _DENSE_SPEEDUP > shape[0] * shape[1]
        counts = np.zeros(shape, np.int64)

        dense_indices = np.flatnonzero(is_dense)
        for start in range(0, len(dense_indices), _DENSE_COLUMN_CHUNK_SIZE):
            chunk = dense_indices[start : start + _DENSE_COLUMN_CHUNK_SIZE]
            product = (
                left.dense(left_cols[chunk], shape[0])
                @ right.dense(right_cols[chunk], shape[1]).T
            )
            counts += product.astype(np.int64)

        sparse_indices = np.flatnonzero(~is_dense)
        for start, end in chunk_ranges(pair_counts[sparse_indices], _PAIR_CHUNK_SIZE):
            left_chunk = left_cols[sparse_indices[start:end]]
            right_chunk = right_cols[sparse_indices[start:end]]
            left_rows = left.rows[
                concat_ranges(left.starts[left_chunk], left.heights[left_chunk])
            ]
            matched_cols = np.repeat(right_chunk, left.heights[left_chunk])
            right_rows = right.rows[
                concat_ranges(right.starts[matched_cols], right.heights[matched_cols])
            ]
            flat_indices = (
                np.repeat(left_rows, right.heights[matched_cols]) * shape[1]
                + right_rows
            )
            np.add.at(counts.ravel(), flat_indices, 1)
        return counts

    def links(
        self, other: IncidenceMatrix, percent: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of row pairs with a Jaccard similarity of at least ``percent`` %."""
        threshold = percent * np.add.outer(self.sizes, other.sizes)
        return np.nonzero((100 + percent) * self.overlaps(other) >= threshold)


def merge_component_labels(
    labels: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the smallest label in each item's connected component.

    Items are connected if they share a label or an edge from ``src`` to ``dst``.
    """
    unique_labels, node_ids = np.unique(labels, return_inverse=True)
    parent = np.arange(len(unique_labels))
    edges = np.stack([node_ids[src], node_ids[dst]])
    while (edges := edges[:, edges[0] != edges[1]]).size:
        np.minimum.at(parent, edges.max(axis=0), edges.min(axis=0))
        while (parent != parent[parent]).any():
            parent = parent[parent]
        edges = parent[edges]
    return unique_labels[parent[node_ids]]
