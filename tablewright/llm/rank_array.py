"""Vectorized byte-pair encoding (BPE) merges over contiguous rank arrays.

Each word is stored as a row of token boundaries and a row of merge ranks, one per adjacent pair.
Each step finds the lowest rank (leftmost on ties), removes that boundary and recomputes the two
neighbouring ranks. Words with the same token count are batched in a matrix and processed together.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np

from tablewright.llm.batches import sizes_to_offsets

SHORT_WORD_LENGTH = 64


class MergeTable:
    """A lookup table of BPE merges, given as ``(left, right, merged)`` token ids in rank order."""

    def __init__(self, merges: Sequence[tuple[int, int, int]]) -> None:
        left, right, self._merged = np.array(merges, np.int64).reshape(-1, 3).T
        self._no_merge = len(merges)
        # Append a sentinel larger than any pair so that binary search always stays in bounds.
        pairs = np.append(left << 32 | right, np.iinfo(np.int64).max)
        self._ranks = pairs.argsort(kind="stable").astype(np.int32)
        self._pairs = pairs[self._ranks]

    def merge(
        self, symbols: np.ndarray, lengths: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply merges to concatenated words of ``lengths``. Return token ids and per-word counts."""
        # Each token id is stored at the token's start position; -1 marks a removed boundary.
        tokens = symbols.astype(np.int64)
        offsets = sizes_to_offsets(lengths)
        for word_idx in np.flatnonzero(lengths > SHORT_WORD_LENGTH):
            self._merge_long(tokens[offsets[word_idx] : offsets[word_idx + 1]])

        max_width = lengths[lengths <= SHORT_WORD_LENGTH].max(initial=1)
        bounds = np.empty((0, max_width), np.int64)
        ranks = np.empty((0, max_width - 1), np.int32)
        for width in range(max_width, 1, -1):
            new_bounds = offsets[:-1][lengths == width, None] + np.arange(width)
            bounds = np.vstack([bounds, new_bounds])
            ranks = np.vstack(
                [
                    ranks,
                    self._rank(tokens[new_bounds[:, :-1]], tokens[new_bounds[:, 1:]]),
                ]
            )
            bounds, ranks = self._step(tokens, bounds, ranks)
        return tokens[tokens >= 0], np.diff(sizes_to_offsets(tokens >= 0)[offsets])

    def _rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        pairs = left << 32 | right
        idx = self._pairs.searchsorted(pairs)
        return np.where(self._pairs[idx] == pairs, self._ranks[idx], self._no_merge)

    def _step(
        self, tokens: np.ndarray, bounds: np.ndarray, ranks: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Apply one merge per mergeable word. Return their bounds and ranks, one column narrower."""
        width = ranks.shape[1]
        merge_pos = ranks.argmin(axis=1)
        min_rank = ranks[np.arange(len(merge_pos)), merge_pos]
        can_merge = min_rank < self._no_merge
        bounds = bounds[can_merge]
        ranks = ranks[can_merge]
        merge_pos = merge_pos[can_merge]
        word_idx = np.arange(len(merge_pos))
        tokens[bounds[word_idx, merge_pos]] = self._merged[min_rank[can_merge]]
        tokens[bounds[word_idx, merge_pos + 1]] = -1
        keep_mask = np.arange(width + 1) != merge_pos[:, None] + 1
        bounds = bounds[keep_mask].reshape(len(merge_pos), width)
        ranks = ranks[keep_mask[:, 1:]].reshape(len(merge_pos), width - 1)
        for pair_pos in (merge_pos - 1, merge_pos):
            row = word_idx[(pair_pos >= 0) & (pair_pos < width - 1)]
            i = pair_pos[row]
            ranks[row, i] = self._rank(
                tokens[bounds[row, i]], tokens[bounds[row, i + 1]]
            )
        return bounds, ranks

    def _merge_long(self, tokens: np.ndarray) -> None:
        """Merge a long word in place, caching each block's minimum rank to avoid quadratic time."""
        size = len(tokens)
        block_size = int(size**0.5) + 1
        ranks = np.full(block_size * block_size, self._no_merge, np.int32)
        ranks[: size - 1] = self._rank(tokens[:-1], tokens[1:])
        blocks = ranks.reshape(block_size, block_size)
        block_mins = blocks.min(axis=1)
        next_pos = np.arange(1, size + 1)
        prev_pos = np.arange(-1, size)
        while (min_rank := block_mins[block := block_mins.argmin()]) < self._no_merge:
            pos = block * block_size + blocks[block].argmin()
            left, removed = prev_pos[pos], next_pos[pos]
            right = next_pos[removed]
            tokens[pos], tokens[removed] = self._merged[min_rank], -1
            next_pos[pos], prev_pos[right] = right, pos
            ranks[removed] = self._no_merge
            ranks[pos] = (
                self._rank(tokens[pos], tokens[right])
                if right < size
                else self._no_merge
            )
            if left >= 0:
                ranks[left] = self._rank(tokens[left], tokens[pos])
            for block in {
                max(left, 0) // block_size,
                pos // block_size,
                removed // block_size,
            }:
                block_mins[block] = blocks[block].min()
