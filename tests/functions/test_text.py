"""Tests for string and regex functions, using Python's ``re`` as the reference."""

import re

import pytest
from pyspark.sql import functions as F

from tablewright.functions import patterns
from tablewright.functions.columns import literal_array, sql_text
from tests.support import evaluate

TEXTS = ["", "a", "a1.b22.|.c333", "\U0001f600x9 y\n8z7\n", " \to'neil-SMITH 3rd\r\n"]


def assert_matches_python(spark, column, reference_fn):
    result = evaluate(spark, "s string", [(text,) for text in [*TEXTS, None]], column)
    assert result == [*map(reference_fn, TEXTS), None]


def test_matches_include_groups_and_code_point_spans(spark):
    def match_to_dict(match):
        values = match and (match[0], match.end(), *match.groups(), match.start())
        return match and dict(zip(["text", "end", *groups, "start"], values))

    pattern = r"([a-z])(\d+)"
    groups = ["letter", "digits"]
    all_matches = patterns.find_all("s", pattern, groups)
    assert_matches_python(
        spark, all_matches, lambda s: list(map(match_to_dict, re.finditer(pattern, s)))
    )
    for anchored, search in [(False, re.search), (True, re.match)]:
        first_match = patterns.first_match("s", pattern, groups, anchored=anchored)
        assert_matches_python(
            spark,
            first_match,
            lambda text, find=search: match_to_dict(find(pattern, text)),
        )


def test_replacement_template_expands_only_backreferences(spark):
    column = patterns.replace_matches("s", r"(\d+)", r"$\10\n")
    assert_matches_python(
        spark, column, lambda text: re.sub(r"\d+", r"$\g<0>0\\n", text)
    )


def test_string_literals_are_escaped(spark):
    text = 'it\'s a \\ "test" é\n'
    row = (
        spark.range(1)
        .select(F.expr(sql_text(text)), literal_array([text], "string"))
        .first()
    )
    assert tuple(row) == (text, [text])
