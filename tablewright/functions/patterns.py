"""Regex matching with capture groups and offsets. Patterns use Java regex syntax."""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, as_column


def find_all(
    column: ColumnOrName, pattern: str, group_names: Sequence[str] = ()
) -> Column:
    """Return all matches in order as structs of ``text``, ``start``, ``end`` and capture groups.

    ``group_names`` names the capture groups in order. Offsets are zero-based and measured in code
    points, and ``end`` is exclusive. The pattern must not match the empty string.
    """
    match_texts = F.regexp_extract_all(column, F.lit(pattern), 0)
    # Each segment spans from the end of one match to the end of the next.
    segments = F.regexp_extract_all(column, F.lit(rf"\G(?s:.*?)(?:{pattern})"), 0)
    end_offsets = F.aggregate(
        segments,
        F.array().cast("array<int>"),
        lambda acc, segment: F.array_append(
            acc, F.zeroifnull(F.try_element_at(acc, F.lit(-1))) + F.length(segment)
        ),
    )
    captures = [
        F.regexp_extract_all(column, F.lit(pattern), group_index).alias(name)
        for group_index, name in enumerate(group_names, start=1)
    ]
    matches = F.arrays_zip(
        match_texts.alias("text"), end_offsets.alias("end"), *captures
    )
    return F.transform(
        matches,
        lambda match: match.withField("start", match["end"] - F.length(match["text"])),
    )


def first_match(
    column: ColumnOrName,
    pattern: str,
    group_names: Sequence[str] = (),
    *,
    anchored: bool = False,
) -> Column:
    """Return the first ``find_all`` match, or null. If ``anchored``, it must start at offset 0."""
    regex = F.lit(rf"\A(?:{pattern})" if anchored else pattern)
    text = F.regexp_substr(column, regex)
    end = F.length(F.regexp_substr(column, F.lit(rf"\A(?s:.*?)(?:{pattern})")))
    captures = [
        F.regexp_extract(column, pattern, group_index).alias(name)
        for group_index, name in enumerate(group_names, start=1)
    ]
    start = end - F.length(text)
    match = F.struct(
        text.alias("text"), end.alias("end"), *captures, start.alias("start")
    )
    return F.when(text.isNotNull(), match)


def replace_matches(column: ColumnOrName, pattern: str, template: str) -> Column:
    r"""Replace all matches with ``template``, literal except for backreferences ``\1``-``\9``."""
    replacement = re.sub(
        r"\\(\d)|[\\$\d]",
        lambda token: f"${token[1]}" if token[1] else "\\" + token[0],
        template,
    )
    return F.regexp_replace(as_column(column), pattern, replacement)
