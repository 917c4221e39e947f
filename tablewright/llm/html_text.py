"""Main text extraction from web pages, using two-pass rule-based boilerplate removal.

The first pass classifies each block independently by its length, link density and stop word
density. The second assigns each undecided block the label of its nearest decided neighbour. See
Pomikálek, "Removing Boilerplate and Duplicate Content from Web Corpora" (2011).

Text features alone can't distinguish cookie notices or user comments from article text, so the
rules also use the page's markup to identify boilerplate and the article element, if there is one.
"""

from __future__ import annotations

import math
import string
from collections.abc import Sequence
from dataclasses import dataclass
from enum import Enum

import pyarrow as pa
from pyspark.sql import Column

from tablewright.functions.columns import ColumnOrName
from tablewright.llm.batches import apply_in_chunks
from tablewright.llm.html_blocks import Block, split_blocks
from tablewright.llm.stop_words import STOP_WORDS

_PROSE_TAGS = frozenset("blockquote h1 h2 h3 h4 h5 h6 p pre".split())


class Label(Enum):
    GOOD = "good"
    BAD = "bad"
    UNDECIDED = "undecided"


@dataclass(frozen=True)
class BlockThresholds:
    """Thresholds for first-pass block classification. Lengths are in characters."""

    max_link_share: float = 0.5
    short_length: int = 70
    long_length: int = 140
    low_stop_share: float = 0.05
    high_stop_share: float = 0.15
    stop_words: frozenset[str] = STOP_WORDS

    def judge(self, block: Block) -> Label:
        """Classify a block independently of its neighbours."""
        length = len(block.text)
        if block.element.furniture or block.link_chars > self.max_link_share * length:
            return Label.BAD
        if length < self.short_length:
            return Label.UNDECIDED
        words = block.text.lower().split()
        stop_word_count = sum(
            word.strip(string.punctuation) in self.stop_words for word in words
        )
        stop_word_density = stop_word_count / len(words)
        if stop_word_density >= self.high_stop_share and length >= self.long_length:
            return Label.GOOD
        # A paragraph without stop words may still be content: code, a list or another language.
        has_prose_markup = block.element.content or block.element.tag in _PROSE_TAGS
        return (
            Label.UNDECIDED
            if stop_word_density >= self.low_stop_share or has_prose_markup
            else Label.BAD
        )


def main_text(
    html: ColumnOrName,
    thresholds: BlockThresholds = BlockThresholds(),
    separator: str = " ",
) -> Column:
    """Extract each page's main content blocks and join them in document order.

    Null pages and pages with no main content yield an empty string. Character references are
    decoded and whitespace within a block is collapsed. Pages are parsed in linear time and are
    never truncated.
    """

    def extract_main_text(pages: pa.Array) -> pa.Array:
        texts = [
            separator.join(extract_main_blocks(page or "", thresholds))
            for page in pages.to_pylist()
        ]
        return pa.array(texts, pa.string())

    return apply_in_chunks(extract_main_text, html, "string")


def extract_main_blocks(
    page: str, thresholds: BlockThresholds = BlockThresholds()
) -> list[str]:
    """Return the text of each block labelled good after both passes."""
    blocks = split_blocks(page)
    labels = _propagate_labels(
        blocks,
        _seed_content_labels(blocks, [thresholds.judge(block) for block in blocks]),
    )
    return [block.text for block, label in zip(blocks, labels) if label is Label.GOOD]


def _seed_content_labels(blocks: Sequence[Block], labels: list[Label]) -> list[Label]:
    """Reject blocks outside an article element, and promote an undecided block if none is good."""
    if any(
        block.element.content
        for block, label in zip(blocks, labels)
        if label is not Label.BAD
    ):
        labels = [
            label if block.element.content else Label.BAD
            for block, label in zip(blocks, labels)
        ]
    undecided = [
        index for index, label in enumerate(labels) if label is Label.UNDECIDED
    ]
    if undecided and Label.GOOD not in labels:
        best = max(
            undecided,
            key=lambda i: (blocks[i].element.tag == "h1", len(blocks[i].text)),
        )
        labels[best] = Label.GOOD
    return labels


def _propagate_labels(blocks: Sequence[Block], labels: Sequence[Label]) -> list[Label]:
    """Label each undecided block like the previous or next decided one, whichever is closer.

    Closeness is measured in the DOM tree, and ties resolve to good. Inside an article element,
    undecided blocks always become good: bad blocks there are embedded items such as ads, which say
    nothing about the surrounding text.
    """
    ancestor_depths = [block.joint for block in blocks]
    preceding = _nearest_decided(labels, ancestor_depths)
    following = _nearest_decided(labels[::-1], [0, *ancestor_depths[:0:-1]])[::-1]

    def resolve_label(block: Block, *neighbors: tuple[float, bool]) -> Label:
        _, is_good = max(neighbors)
        return Label.GOOD if is_good or block.element.content else Label.BAD

    return [
        resolve_label(block, *neighbors) if label is Label.UNDECIDED else label
        for block, label, *neighbors in zip(blocks, labels, preceding, following)
    ]


def _nearest_decided(
    labels: Sequence[Label], ancestor_depths: Sequence[int]
) -> list[tuple[float, bool]]:
    """Return ``(common ancestor depth, is good)`` for the last decided block before each block."""
    nearest, depth, is_good = [], -1, False
    for label, ancestor_depth in zip(labels, ancestor_depths):
        depth = min(depth, ancestor_depth)
        nearest.append((depth, is_good))
        if label is not Label.UNDECIDED:
            depth, is_good = math.inf, label is Label.GOOD
    return nearest
