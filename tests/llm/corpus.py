"""Helpers for building small test corpora. All text, names, numbers and secrets are synthetic."""

from __future__ import annotations

import re
from collections.abc import Iterable
from random import Random

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tests.support import table

SCHEMA = "doc_id long, text string"
# Column names that the operators also use internally.
CONFLICTING_COLUMNS = (
    "id row key size class spans counts label block start position role content".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \n\t\x0b\x0c\r",
    "one",
    "a b c \x1c \x00 ÉÉ é",
    "😀" * 40,
]

_SYLLABLES = "ba do fen gri hul ka lom mi nor pu ras sel ti vun wo zé".split()
_FUNCTION_WORDS = "the of and to in is that with for as".split()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lowercase_words(text: str | None) -> list[str]:
    return words((text or "").encode().lower().decode())


def generate_prose(seed: int, length: int) -> str:
    """Generate sentences totalling ``length`` words, about a third of them function words."""
    rng, tokens = Random(seed), []
    while len(tokens) < length:
        sentence = [
            (
                rng.choice(_FUNCTION_WORDS)
                if rng.random() < 0.35
                else "".join(rng.choices(_SYLLABLES, k=rng.randint(2, 4)))
            )
            for _ in range(rng.randint(5, 14))
        ]
        tokens += f"{' '.join(sentence).capitalize()}.".split()
    return " ".join(tokens[:length])


def replace_random_words(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with random tokens."""
    rng, tokens = Random(seed), words(text)
    for index in rng.sample(range(len(tokens)), num_edits):
        tokens[index] = f"x{rng.getrandbits(40):x}"
    return " ".join(tokens)


def documents(
    spark: SparkSession, rows: Iterable[tuple], partitions: int = 3
) -> DataFrame:
    """Build a repartitioned ``doc_id``/``text`` DataFrame with extra columns to test name collisions."""
    docs = table(spark, SCHEMA, rows).repartition(partitions)
    return docs.withColumns(
        {name: F.lit(name) for name in [*CONFLICTING_COLUMNS, "a.b"]}
    )
