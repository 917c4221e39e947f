"""Deleted interpolation of n-gram estimates for one block of texts, using corpus-wide counts.

A token's probability is a weighted mixture of one estimate per n-gram order. The weights depend on
the token's bucket, defined by the longest context seen in training and that context's frequency.
They are fitted by expectation-maximisation on leave-one-out counts, where each document's own
counts are subtracted from the totals. See Jelinek and Mercer, "Interpolated Estimation of Markov
Source Parameters from Sparse Data" (1980).
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

from tablewright.llm.batches import sizes_to_offsets
from tablewright.llm.words import HashedWords, combine_hashes

MAX_ORDER = 3
UNIGRAM_PRIOR = 0.5

_START, _END = np.uint64(1), np.uint64(2)
# Within each order, context counts are bucketed by powers of two.
_BUCKETS_PER_ORDER = 48
# Ratios between estimates are quantized to one byte each: steps per doubling, and the zero point.
_RATIO_STEPS, _RATIO_ZERO = 3, 96


@dataclass(frozen=True)
class TokenBlock:
    """Texts encoded as hashes of their ASCII-lowercased words, with an end token after each text."""

    hashes: np.ndarray
    lengths: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> TokenBlock:
        words = HashedWords.of(texts, lower=True)
        return cls(np.insert(words.hashes, words.offsets[1:], _END), words.counts + 1)

    @classmethod
    def from_bytes(cls, compressed: bytes, lengths: np.ndarray) -> TokenBlock:
        payload = pa.input_stream(pa.py_buffer(compressed), "zstd").read()
        byte_planes = np.frombuffer(payload, np.uint8, 4 * lengths.sum()).reshape(4, -1)
        vocabulary = np.frombuffer(payload, "<u8", offset=byte_planes.size)
        return cls(vocabulary[byte_planes.T.copy().view("<u4").ravel()], lengths)

    def to_bytes(self) -> bytes:
        """Serialise the tokens as frequency ranks followed by the vocabulary.

        The ranks are split into byte planes, which compress better.
        """
        vocabulary, token_ids, counts = np.unique(
            self.hashes, return_inverse=True, return_counts=True
        )
        by_frequency = (-counts).argsort(kind="stable")
        byte_planes = (
            by_frequency.argsort()
            .astype("<u4")[token_ids]
            .view(np.uint8)
            .reshape(-1, 4)
            .T
        )
        payload = (
            byte_planes.tobytes() + vocabulary[by_frequency].astype("<u8").tobytes()
        )
        return pa.compress(payload, "zstd", asbytes=True)

    @cached_property
    def starts(self) -> np.ndarray:
        return sizes_to_offsets(self.lengths)[:-1]

    def grams(self, order: int) -> np.ndarray:
        """Hash the n-gram ending at each token, left-padding each text with start tokens."""
        if order == 1:
            return self.hashes
        return combine_hashes(self.previous(self.grams(order - 1), _START), self.hashes)

    def previous(self, values: np.ndarray, fill_value: int) -> np.ndarray:
        """Lag ``values`` by one token within each text, using ``fill_value`` for its first token."""
        shifted = np.roll(values, 1)
        shifted[self.starts] = fill_value
        return shifted

    def look_up(self, order: int, totals: np.ndarray) -> np.ndarray:
        """Return each token's n-gram count, given ``totals`` for the sorted distinct n-grams."""
        return totals[np.unique(self.grams(order), return_inverse=True)[1]]

    def own_counts(self, order: int) -> np.ndarray:
        """Count the occurrences of each token's n-gram within its own text."""
        text_ids = np.repeat(
            np.arange(len(self.lengths), dtype=np.uint64), self.lengths
        )
        keys = combine_hashes(text_ids, self.grams(order))
        _, ngram_ids, counts = np.unique(keys, return_inverse=True, return_counts=True)
        return counts[ngram_ids]

    def per_text(self, values: np.ndarray) -> np.ndarray:
        return np.add.reduceat(values, self.starts)


@dataclass(frozen=True)
class TrainingStats:
    texts: int
    tokens: int
    distinct_tokens: int

    def estimates(
        self, block: TokenBlock, counts: Sequence[np.ndarray], *, deleted: bool = False
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return each token's probability under each n-gram order, and its bucket.

        ``counts[n - 1]`` holds the training counts of the tokens' n-grams. With ``deleted``, each
        text's own counts are excluded (leave-one-out). Unigrams use add-0.5 smoothing, reserving
        probability for one out-of-vocabulary token; higher orders use plain relative frequencies.
        """
        n_texts, n_tokens = self.texts, self.tokens
        if deleted:
            counts = [
                totals - block.own_counts(n) for n, totals in enumerate(counts, start=1)
            ]
            n_texts = n_texts - 1
            n_tokens = n_tokens - np.repeat(block.lengths, block.lengths)
        denominator = n_tokens + UNIGRAM_PRIOR * (self.distinct_tokens + 1)
        estimates = [(counts[0] + UNIGRAM_PRIOR) / denominator]
        buckets = np.zeros_like(counts[0])
        for context_len in range(1, len(counts)):
            context_counts = block.previous(counts[context_len - 1], n_texts)
            estimates.append(counts[context_len] / np.maximum(context_counts, 1))
            count_bin = np.minimum(np.frexp(context_counts)[1], _BUCKETS_PER_ORDER) - 1
            buckets = np.where(
                context_counts > 0,
                context_len * _BUCKETS_PER_ORDER + count_bin,
                buckets,
            )
        return np.array(estimates), buckets


def quantize_events(estimates: np.ndarray, buckets: np.ndarray) -> np.ndarray:
    """Encode each token as one of a bounded set of integer codes for weight fitting.

    A code packs the token's bucket with the ratios of its higher-order estimates to its unigram
    estimate, quantized on a log scale.
    """
    codes = buckets
    for probs in estimates[1:]:
        log_ratios = np.log2(
            probs / estimates[0], where=probs > 0, out=np.zeros_like(probs)
        )
        ratio_bin = np.clip(
            np.rint(log_ratios * _RATIO_STEPS) + _RATIO_ZERO, 1, 255
        ).astype(np.int64)
        codes = codes << 8 | ratio_bin * (probs > 0)
    return codes


def learn_weights(codes: np.ndarray, counts: np.ndarray, order: int) -> np.ndarray:
    """Fit ``weights[n - 1, bucket]`` by EM to a histogram of ``quantize_events`` codes.

    In each bucket, every order whose context was seen in training gets a pseudocount of 1. This
    keeps those weights above 0 and makes them uniform in a bucket with no events.
    """
    buckets = codes >> 8 * (order - 1)
    ratio_bins = [
        codes >> 8 * byte_index & 255 for byte_index in reversed(range(order - 1))
    ]
    ratios = [
        (ratio_bin > 0) * 2 ** ((ratio_bin - _RATIO_ZERO) / _RATIO_STEPS)
        for ratio_bin in ratio_bins
    ]
    estimates = np.array([np.ones(len(codes)), *ratios])
    prior = (
        np.arange(order)[:, None]
        <= np.arange(order * _BUCKETS_PER_ORDER) // _BUCKETS_PER_ORDER
    )
    weights, delta = prior / prior.sum(axis=0), 1.0
    while delta > 1e-5:
        posteriors = weights.take(buckets, axis=1) * estimates
        posteriors *= counts / posteriors.sum(axis=0)
        expected = prior + np.array(
            [np.bincount(buckets, row, prior.shape[1]) for row in posteriors]
        )
        weights, prev_weights = expected / expected.sum(axis=0), weights
        delta = np.abs(weights - prev_weights).max()
    return weights
