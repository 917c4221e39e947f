"""Tokenize texts and build feature graphs for the PII tagger.

A token is an alphanumeric run, optionally joined by single connectors such as dots or hyphens.
Plain lowercase words are never PII on their own, so they provide context but get no node.
Features use token shapes and fixed cue lists, so the tagger cannot memorise words from the corpus.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np

from tablewright.llm.batches import concat_ranges
from tablewright.llm.characters import (
    SPACE,
    all_characters,
    to_code_points,
    case_folding_table,
)
from tablewright.llm.pii_patterns import PATTERN_KINDS, Span
from tablewright.llm.skip_chain import Graph
from tablewright.llm.stop_words import STOP_WORDS
from tablewright.llm.words import hash_spans

# Cue words that help classify the next token, in English, German, French and Spanish.
CUES = {
    "title": "mr mrs ms miss dr prof herr frau monsieur madame mme señor señora sr sra".split(),
    "greeting": "dear hello regards sincerely thanks lieber liebe hallo bonjour hola".split(),
    "role": "name author contact signed patient customer nom auteur nombre autor".split(),
    "secret": "token password passwd secret key apikey api_key bearer passwort clave".split(),
    "number": "tel phone mobile fax call account iban ssn passport card konto teléfono".split(),
    "neutral": "version commit checksum sha256 md5 isbn page chapter order invoice model".split(),
}
# A cue still applies when a linking verb follows it, as in "name is".
_LINKING_VERBS = "is ist est es".split()
# Common given names in the same four languages.
GIVEN_NAMES = """alice anna antonio barbara camille carlos carmen claire daniel david elizabeth emma
    françois hans isabel james javier jean jennifer john josé juan julia jürgen klaus laura linda
    lucía lukas maria marie mary michael miguel monika nicolas olivia patricia paul peter pierre
    robert sabine sarah sophie stefan susan thomas ursula william""".split()

_LOWER, _UPPER, _DIGIT, _HYPHEN, _DOT = (1 << bit for bit in range(5))
_LETTER_OR_DIGIT = _LOWER | _UPPER | _DIGIT
_LENGTH_BOUNDARIES = (3, 5, 8, 12, 20, 32)
_SHAPE_COUNT = 32 * 2 * (len(_LENGTH_BOUNDARIES) + 1)
# A token's word class is the 1-based index of the last list that contains it, or 0 if none does.
_WORD_LISTS = [STOP_WORDS, _LINKING_VERBS, GIVEN_NAMES, *CUES.values()]
_VERB, _GIVEN_NAME = 2, 3
_WORD_CLASS_COUNT = len(_WORD_LISTS) + 1
# Types of separator between a token and the previous token.
_GAPS = _ONE_SPACE, _FULL_STOP, _ASSIGNMENT, _LINE_START, _OTHER_GAP = range(5)
_TEMPLATE_SIZES = {
    "shape": _SHAPE_COUNT,
    "mixture": 32,
    "class": _WORD_CLASS_COUNT,
    "pattern": len(PATTERN_KINDS) + 1,
    "cue and gap": _WORD_CLASS_COUNT * len(_GAPS),
    "cue of the adjoining node": _WORD_CLASS_COUNT,
    "previous mixture and gap": 32 * len(_GAPS),
    "next mixture and gap": 32 * len(_GAPS),
}
FEATURE_COUNT = sum(_TEMPLATE_SIZES.values())


@dataclass(frozen=True)
class Tokens:
    """A feature graph with each node's text index and code point offsets within that text."""

    graph: Graph
    text: np.ndarray
    start: np.ndarray
    end: np.ndarray
    # Whether the node is separated from the previous node by exactly one space.
    adjoins: np.ndarray
    in_pattern: np.ndarray

    def enclosing(
        self, spans: Sequence[Sequence[Span]], kinds: Sequence[str]
    ) -> np.ndarray:
        """Return the 1-based index in ``kinds`` of each node's enclosing span, or 0 if none."""
        return _mark_enclosing_spans(self.text, self.start, self.end, spans, kinds)


class Featurizer:
    """Extracts token features. Lookup tables are built lazily to avoid sending them to executors."""

    def tokens(
        self, texts: Sequence[str], pattern_spans: Sequence[Sequence[Span]]
    ) -> Tokens:
        """Tokenize the texts and build a single graph with no edges between different texts."""
        code_points, offsets = to_code_points(texts, "\n\n")
        char_types = self._kinds.take(code_points)
        start, end, type_mask = _split_tokens(char_types)
        text_idx = offsets.searchsorted(start, "right") - 1
        keys = self._keys(code_points, char_types, start, end)
        word_classes = self._classes(keys)
        gap = _classify_gaps(code_points, start, end)
        nodes = np.flatnonzero(type_mask & (_UPPER | _DIGIT))

        def get_neighbour(
            values: np.ndarray, offset: int, default: int = 0
        ) -> np.ndarray:
            neighbour = np.clip(nodes + offset, 0, len(text_idx) - 1)
            exists = (neighbour == nodes + offset) & (
                text_idx[neighbour] == text_idx[nodes]
            )
            return np.where(exists, values[neighbour], default)

        text_start = offsets[text_idx[nodes]]
        location = text_idx[nodes], start[nodes] - text_start, end[nodes] - text_start
        is_capitalised = char_types[start[nodes]] == _UPPER
        length_bucket = np.searchsorted(
            _LENGTH_BOUNDARIES, end[nodes] - start[nodes], "right"
        )
        cue = get_neighbour(word_classes, -1)
        cue = np.where(cue == _VERB, get_neighbour(word_classes, -2), cue)
        is_adjacent = (np.diff(nodes, prepend=-2) == 1) & (gap[nodes] == _ONE_SPACE)
        feature_values = {
            "shape": type_mask[nodes] + 32 * (is_capitalised + 2 * length_bucket),
            "mixture": type_mask[nodes],
            "class": word_classes[nodes],
            "pattern": _mark_enclosing_spans(*location, pattern_spans, PATTERN_KINDS),
            "cue and gap": cue + _WORD_CLASS_COUNT * gap[nodes],
            "cue of the adjoining node": np.roll(cue, 1) * is_adjacent,
            "previous mixture and gap": get_neighbour(type_mask, -1) + 32 * gap[nodes],
            "next mixture and gap": get_neighbour(type_mask, 1)
            + 32 * get_neighbour(gap, 1, _LINE_START),
        }
        bases = np.cumsum([0, *_TEMPLATE_SIZES.values()])
        features = np.array(
            [feature_values[name] + base for name, base in zip(_TEMPLATE_SIZES, bases)]
        )

        chain_targets = np.flatnonzero(is_adjacent)
        # No skip edges for stop words and cues (too common) or very short tokens (repeat by chance).
        is_informative = np.isin(word_classes[nodes], (0, _GIVEN_NAME)) & (
            length_bucket > 0
        )
        skip_edges = _build_skip_edges(
            np.flatnonzero(is_informative), keys[nodes], text_idx[nodes]
        )
        graph = Graph(features, [(chain_targets - 1, chain_targets), skip_edges])
        return Tokens(graph, *location, is_adjacent, feature_values["pattern"] > 0)

    def _keys(
        self,
        code_points: np.ndarray,
        char_types: np.ndarray,
        start: np.ndarray,
        end: np.ndarray,
    ) -> np.ndarray:
        """Hash each token, ignoring case and connector punctuation."""
        is_alnum = (char_types & _LETTER_OR_DIGIT) > 0
        folded = np.append(
            self._folded.take(code_points[is_alnum]), np.zeros(4, np.uint16)
        )
        byte_offsets = 2 * np.cumsum(is_alnum, dtype=np.int32)
        byte_start = byte_offsets[start - 1].astype(np.int64)
        byte_end = byte_offsets[end - 1]
        return hash_spans(folded.view(np.uint8), byte_start, byte_end - byte_start)

    def _classes(self, keys: np.ndarray) -> np.ndarray:
        lexicon_keys, word_classes = self._lexicon
        idx = np.minimum(lexicon_keys.searchsorted(keys), len(lexicon_keys) - 1)
        return np.where(lexicon_keys[idx] == keys, word_classes[idx], 0)

    @cached_property
    def _kinds(self) -> np.ndarray:
        characters = all_characters()
        char_types = np.strings.isalnum(characters) * np.uint8(_LOWER)
        char_types[np.strings.istitle(characters)] = _UPPER
        char_types[np.strings.isdecimal(characters)] = _DIGIT
        char_types[[ord(char) for char in "-_/+"]] = _HYPHEN
        char_types[[ord(char) for char in ".@"]] = _DOT
        return char_types

    @cached_property
    def _folded(self) -> np.ndarray:
        return case_folding_table().astype(np.uint16)

    @cached_property
    def _lexicon(self) -> tuple[np.ndarray, np.ndarray]:
        word_classes = {
            word: n for n, words in enumerate(_WORD_LISTS, start=1) for word in words
        }
        code_points, start = to_code_points(list(word_classes), " ")
        keys = self._keys(
            code_points,
            self._kinds.take(code_points),
            start,
            start + list(map(len, word_classes)),
        )
        order = keys.argsort()
        return keys[order], np.array(list(word_classes.values()))[order]


def _split_tokens(char_types: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's start offset, end offset and bitmask of character types."""
    is_alnum = (char_types & _LETTER_OR_DIGIT) > 0
    in_token = is_alnum.copy()
    in_token[1:-1] |= (char_types[1:-1] > 0) & is_alnum[:-2] & is_alnum[2:]
    boundaries = np.flatnonzero(np.diff(in_token, prepend=False))
    start, end = boundaries[::2], boundaries[1::2]
    return (
        start,
        end,
        np.bitwise_or.reduceat(char_types * in_token, start).astype(np.int64),
    )


def _classify_gaps(
    code_points: np.ndarray, start: np.ndarray, end: np.ndarray
) -> np.ndarray:
    gap_start = np.append(0, end)[:-1]

    def contains_any(chars: str) -> np.ndarray:
        found = np.zeros(len(start) + 1, bool)
        for char in chars:
            found[start.searchsorted(np.flatnonzero(code_points == ord(char)))] = True
        return found[:-1]

    conditions = {
        _LINE_START: contains_any("\n"),
        _ONE_SPACE: (start - gap_start == 1) & (code_points[gap_start] == SPACE),
        _ASSIGNMENT: contains_any(":="),
        _FULL_STOP: code_points[gap_start] == ord("."),
    }
    return np.select(list(conditions.values()), list(conditions), _OTHER_GAP)


def _build_skip_edges(
    nodes: np.ndarray, keys: np.ndarray, text_idx: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Link each token only to its next occurrence in the same text, keeping the edge count linear."""
    order = nodes[keys[nodes].argsort(kind="stable")]
    sources, targets = order[:-1], order[1:]
    is_repeat = (keys[sources] == keys[targets]) & (
        text_idx[sources] == text_idx[targets]
    )
    return sources[is_repeat], targets[is_repeat]


def _mark_enclosing_spans(
    text_idx: np.ndarray,
    start: np.ndarray,
    end: np.ndarray,
    spans: Sequence[Sequence[Span]],
    kinds: Sequence[str],
) -> np.ndarray:
    rows = [
        (
            kinds.index(span.kind) + 1,
            (index << 32) + span.start,
            (index << 32) + span.end,
        )
        for index, text_spans in enumerate(spans)
        for span in text_spans
    ]
    span_label, span_start, span_end = np.array(rows, np.int64).reshape(-1, 3).T
    first_node = ((text_idx << 32) + start).searchsorted(span_start)
    counts = np.maximum(
        ((text_idx << 32) + end).searchsorted(span_end, "right") - first_node, 0
    )
    labels = np.zeros(len(text_idx), np.int64)
    labels[concat_ranges(first_node, counts)] = np.repeat(span_label, counts)
    return labels
