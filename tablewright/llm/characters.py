"""Code point arrays for text, with lookup tables for character classification and case folding."""

from __future__ import annotations

import sys
from collections.abc import Sequence

import numpy as np

from tablewright.llm.batches import sizes_to_offsets

SPACE = ord(" ")


def to_code_points(
    texts: Sequence[str], separator: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of ``texts`` and the start offset of each text.

    ``separator`` is inserted before, between and after the texts.
    """
    codes = np.frombuffer(
        separator.join(["", *texts, ""]).encode("utf-32-le"), np.uint32
    )
    return codes, sizes_to_offsets([len(text) + len(separator) for text in texts])[
        :-1
    ] + len(separator)


def all_characters() -> np.ndarray:
    """Return an array of all Unicode characters, indexed by code point."""
    return np.arange(sys.maxunicode + 1, dtype=np.uint32).view("U1")


def case_folding_table() -> np.ndarray:
    """Build a code point lookup table that lowercases alphanumerics and maps the rest to space."""
    characters = all_characters()
    folded = np.where(np.strings.isalnum(characters), characters, " ")
    is_upper = np.strings.istitle(folded)
    folded[is_upper] = np.strings.lower(folded[is_upper])
    return folded.view(np.uint32)
