"""Word-level sparse suffix arrays, sampled at minimisers.

The anchor (minimiser) of a window of ``length`` words is its n-gram with the smallest hash.
Identical windows select the same anchor at the same offset, and adjacent windows usually share an
anchor, so only a few suffixes need sorting and no duplicate window is missed. See Grabowski and
Raniszewski, "Sampling the Suffix Array with Minimizers" (2015).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np

from tablewright.llm.batches import concat_ranges, run_start_mask
from tablewright.llm.words import HashedWords, combine_hashes, window_hashes

UNIQUE, FIRST, LATER = range(3)
_POSITION_MASK = np.uint64(2**32 - 1)


@dataclass(frozen=True)
class Suffixes:
    """The sampled suffixes of a batch of texts, deduplicated within each text.

    Each suffix covers ``window_counts`` consecutive windows, the first of which starts ``leads``
    words before the anchor. It occurs ``repeats`` times in its text. ``starts`` holds the
    batch-wide word offset of the first window of each occurrence, grouped by suffix.
    """

    text: np.ndarray
    anchors: np.ndarray
    leads: np.ndarray
    window_counts: np.ndarray
    repeats: np.ndarray
    starts: np.ndarray

    @classmethod
    def of(cls, words: HashedWords, length: int, anchor_length: int) -> Suffixes:
        ngram_hashes = window_hashes(words.hashes, anchor_length)
        window_starts, windows_per_text = words.windows(length)
        minimizers = _sliding_argmin(ngram_hashes, length - anchor_length + 1)[
            window_starts
        ]
        run_starts = np.flatnonzero(run_start_mask(minimizers))
        starts = window_starts[run_starts]
        counts = np.diff(run_starts, append=len(window_starts))
        text_ids = np.repeat(np.arange(len(windows_per_text)), windows_per_text)[
            run_starts
        ]

        # Together, the first and last windows cover every word of a suffix.
        hashes = window_hashes(words.hashes, length)
        metadata_hashes = combine_hashes(
            text_ids.view(np.uint64), counts.view(np.uint64)
        )
        dedup_keys = combine_hashes(
            combine_hashes(hashes[starts], hashes[starts + counts - 1]), metadata_hashes
        )
        _, first, repeats = np.unique(dedup_keys, return_index=True, return_counts=True)
        anchor_pos = minimizers[run_starts[first]]
        grouped_starts = starts[dedup_keys.argsort()]
        return cls(
            text_ids[first],
            ngram_hashes[anchor_pos],
            anchor_pos - starts[first],
            counts[first],
            repeats,
            grouped_starts,
        )


def classify_windows(
    anchors: np.ndarray, doc_ids: np.ndarray, words: np.ndarray, length: int
) -> np.ndarray:
    """Label each window around each suffix's anchor as ``UNIQUE``, ``FIRST`` or ``LATER``.

    The rows of ``words`` are sorted suffixes: the last ``length`` columns start at the anchor, the
    other columns precede it, and 0 is padding. Adjacent rows match if they share ``length`` words.
    The suffixes are then extended to the left one word at a time. A stable sort on the new word
    restores their order, so matching rows are always adjacent.

    A window that occurs in multiple documents is ``FIRST`` in the one with the smallest id.
    """
    group_ids = np.cumsum(run_start_mask(anchors))
    order = np.arange(len(doc_ids))
    states = np.full((len(doc_ids), words.shape[1] - length + 1), UNIQUE, np.int8)
    for start in reversed(range(states.shape[1])):
        order = order[words[order, start] != 0]
        order = order[
            (group_ids[order] << 32 | words[order, start]).argsort(kind="stable")
        ]
        full_rows = order[words[order, start + length - 1] != 0]
        windows = words[full_rows, start : start + length]
        is_run_start = run_start_mask(group_ids[full_rows])
        is_run_start[1:] |= (windows[1:] != windows[:-1]).any(axis=1)
        run_starts, run_ids = np.flatnonzero(is_run_start), np.cumsum(is_run_start) - 1
        ids = doc_ids[full_rows]
        min_id, max_id = (
            op.reduceat(ids, run_starts)[run_ids] for op in (np.minimum, np.maximum)
        )
        states[full_rows, start] = np.select(
            [min_id == max_id, ids == min_id], [UNIQUE, FIRST], LATER
        )
    return states


def to_padded_matrix(
    values: np.ndarray, sizes: np.ndarray, left_pads: np.ndarray, width: int
) -> np.ndarray:
    """Unpack concatenated lists into zero-padded matrix rows, offset by ``left_pads``."""
    matrix = np.zeros((len(sizes), width), values.dtype)
    matrix.ravel()[
        concat_ranges(np.arange(len(sizes)) * width + left_pads, sizes)
    ] = values
    return matrix


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the position of the minimum in each sliding window of ``width`` hashes."""
    minima = (hashes & ~_POSITION_MASK) | np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < width:
        step = min(covered, width - covered)
        minima = np.minimum(minima[:-step], minima[step:])
        covered = covered + step
    return (minima & _POSITION_MASK).view(np.int64)
