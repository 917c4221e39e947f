"""Vectorised tokenisation and 64-bit hashing of words and word n-grams."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tablewright.llm.batches import sizes_to_offsets, concat_ranges

WHITESPACE = r"[\x20\x09-\x0D]"
WORD = r"[^\x20\x09-\x0D]+"

# The increment and the multipliers of the SplitMix64 generator.
_GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)
_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finaliser to unsigned 64-bit integers."""
    values = (values ^ (values >> np.uint64(30))) * _MIX_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def combine_hashes(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of hashes element-wise. The result depends on the argument order."""
    return mix_hash(first * _GOLDEN_GAMMA + second)


def window_hashes(hashes: np.ndarray, length: int) -> np.ndarray:
    """Hash each sliding window of ``length`` hashes, using prefix doubling."""
    if len(hashes) < length:
        return hashes[:0]
    covered = 1
    while covered < length:
        step = min(covered, length - covered)
        hashes = combine_hashes(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes


@dataclass(frozen=True)
class HashedWords:
    """Concatenated word hashes for a batch of texts, where text ``i`` has ``counts[i]`` words."""

    hashes: np.ndarray
    counts: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array, *, lower: bool = False) -> HashedWords:
        """Split the texts on whitespace and hash each word. ``lower`` lowercases ASCII only."""
        texts = texts.cast(pa.string()).fill_null("")
        # Pad with spaces to separate the texts and allow 8-byte reads of the last word.
        padded = pc.binary_join_element_wise(
            pc.ascii_lower(texts) if lower else texts, "", " " * 8
        )
        text_offsets = sizes_to_offsets(pc.binary_length(padded).to_numpy())
        data = np.frombuffer(padded.buffers()[2], np.uint8, text_offsets[-1])
        is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
        boundaries = np.flatnonzero(np.diff(is_word_byte, prepend=False))
        starts, ends = boundaries[::2], boundaries[1::2]
        return cls(
            hash_spans(data, starts, ends - starts),
            np.diff(starts.searchsorted(text_offsets)),
        )

    @property
    def offsets(self) -> np.ndarray:
        return sizes_to_offsets(self.counts)

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start offset of each ``length``-word window, and the window count per text.

        Windows never cross text boundaries.
        """
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), counts


def hash_spans(data: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Hash each byte span. ``data`` must extend at least seven bytes past the last span."""
    chunks = np.ndarray(max(len(data) - 7, 0), "<u8", data, strides=(1,))

    def hash_chunks(pos: np.ndarray, remaining: np.ndarray) -> np.ndarray:
        return combine_hashes(
            mix_hash(chunks[pos] & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]),
            remaining.view(np.uint64),
        )

    hashes = hash_chunks(starts, sizes)
    long_spans = np.flatnonzero(sizes > 8)
    n_extra = (sizes[long_spans] - 1) // 8
    span_ids = np.repeat(long_spans, n_extra)
    offsets = 8 * concat_ranges(np.ones_like(n_extra), n_extra)
    np.add.at(
        hashes,
        span_ids,
        hash_chunks(starts[span_ids] + offsets, sizes[span_ids] - offsets),
    )
    return hashes
