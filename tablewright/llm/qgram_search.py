"""Approximate substring search for passages, using the q-gram lemma as a filter.

An edit changes at most q of a passage's m - q + 1 q-grams and shifts the rest by at most one
diagonal. A match with up to k edits therefore has at least m - q + 1 - kq shared q-grams in a band
of k + 1 diagonals. Only bands that reach this threshold are aligned, with no false negatives. See
Rasmussen et al., "Efficient q-Gram Filters for Finding All ε-Matches over a Given Length" (2006).
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np

from tablewright.llm.batches import (
    chunk_ranges,
    sizes_to_offsets,
    concat_ranges,
    run_start_mask,
)
from tablewright.llm.characters import to_code_points

_HITS_AT_ONCE = 2**20
_BAND_CHUNK_SIZE = 2**13
_HASH_MULTIPLIER = np.uint32(0x9E3779B1)
# A hit is packed into one integer: passage index in the high bits, diagonal + margin in the low bits.
_DIAGONAL_BITS, _MARGIN = 34, 2**32


class PassageIndex:
    """A hash index of passage q-grams. Collisions add candidates but never cause missed matches."""

    def __init__(self, passages: Sequence[str], max_edits: np.ndarray, q: int) -> None:
        self._codes, self._starts = to_code_points(passages, "")
        self._lengths = np.array([len(passage) for passage in passages])
        self._budgets, self._q = max_edits, q
        counts = self._lengths - q + 1
        self._needed = counts - q * max_edits
        passage = np.repeat(np.arange(len(passages)), counts)
        offset = concat_ranges(0 * counts, counts)
        self._bits = (4 * len(passage)).bit_length()
        buckets = self._slots(self._codes)[self._starts[passage] + offset]
        # Adding a text position to an entry gives the packed hit.
        self._entries = ((passage << _DIAGONAL_BITS) + _MARGIN - offset)[
            buckets.argsort()
        ]
        self._bounds = sizes_to_offsets(
            np.bincount(buckets, minlength=2**self._bits)
        ).astype(np.int32)
        self._used = np.diff(self._bounds) > 0

    def search(
        self, text: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield the passage indices, end offsets and edit distances of matches, possibly duplicated."""
        for hits in self._sorted_hits(text):
            bands = self._promising_bands(hits)
            for start in range(0, len(bands), _BAND_CHUNK_SIZE):
                passage, diagonal = divmod(
                    bands[start : start + _BAND_CHUNK_SIZE], 2**_DIAGONAL_BITS
                )
                end, edits = self._align(text, passage, diagonal - _MARGIN)
                is_match = edits <= self._budgets[passage]
                yield passage[is_match], end[is_match], edits[is_match]

    def _slots(self, code_points: np.ndarray) -> np.ndarray:
        count = max(len(code_points) - self._q + 1, 0)
        hashes = np.zeros(count, np.uint32)
        for offset in range(self._q):
            hashes += code_points[offset : offset + count]
            hashes *= _HASH_MULTIPLIER
        return hashes >> np.uint32(32 - self._bits)

    def _sorted_hits(self, text: np.ndarray) -> Iterator[np.ndarray]:
        """Yield sorted hits for each text chunk. Chunks overlap by the maximum match length."""
        buckets = self._slots(text)
        positions = np.flatnonzero(self._used.take(buckets))
        buckets = buckets[positions]
        bucket_starts = self._bounds.take(buckets)
        counts = self._bounds[1:].take(buckets) - bucket_starts
        overlap = self._lengths.max() + self._budgets.max()
        for start, end in chunk_ranges(counts, _HITS_AT_ONCE):
            chunk = slice(start, positions.searchsorted(positions[end - 1] + overlap))
            hits = self._entries[concat_ranges(bucket_starts[chunk], counts[chunk])]
            hits += np.repeat(positions[chunk], counts[chunk])
            hits.sort()
            yield hits

    def _promising_bands(self, hits: np.ndarray) -> np.ndarray:
        """Return the distinct bands, each starting at a hit, that reach the q-gram threshold."""
        lookahead = self._needed.min() - 1
        widths = hits[lookahead:] - hits[: max(len(hits) - lookahead, 0)]
        first = np.flatnonzero(widths <= self._budgets.max())
        passage = hits[first] >> _DIAGONAL_BITS
        last = first + self._needed[passage] - 1
        in_band = hits.take(last, mode="clip") - hits[first] <= self._budgets[passage]
        bands = hits[first[in_band & (last < len(hits))]]
        return bands[run_start_mask(bands)]

    def _align(
        self, text: np.ndarray, passage: np.ndarray, diagonal: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the end offset and edit distance of each passage's best banded alignment."""
        radius = self._budgets.max()
        lengths = self._lengths[passage]
        band_idx = np.arange(2 * radius + 1, dtype=np.int32)[:, None]
        offsets = np.arange(lengths.max() + 2 * radius)[:, None]
        window = text.take(diagonal - radius + offsets, mode="clip")
        passage_chars = self._codes.take(self._starts[passage] + offsets, mode="clip")
        costs = np.zeros((len(band_idx), len(passage)), np.int32)
        for row in range(lengths.max()):
            next_costs = costs + (
                window[row : row + len(band_idx)] != passage_chars[row]
            )
            next_costs[:-1] = np.minimum(next_costs[:-1], costs[1:] + 1)
            next_costs = np.minimum.accumulate(next_costs - band_idx) + band_idx
            costs = np.where(row < lengths, next_costs, costs)
        return diagonal - radius + costs.argmin(axis=0) + lengths, costs.min(axis=0)
