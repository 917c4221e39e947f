"""Surface-level text statistics, computed using only built-in Spark functions."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from tablewright.functions.columns import ColumnOrName, bind_once
from tablewright.llm.stop_words import STOP_WORDS
from tablewright.llm.words import WHITESPACE, WORD

REPEAT_WINDOW = 3

# The (numerator, denominator) counts for each ratio.
RATIOS = {
    "word_length": ("word_chars", "n_words"),
    "symbol_share": ("n_symbols", "word_chars"),
    "capital_share": ("n_capitals", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "stop_word_share": ("n_stop_words", "n_words"),
    "repeat_word_share": ("n_repeat_words", "n_words"),
    "dup_line_share": ("n_dup_lines", "n_lines"),
    "line_length": ("n_words", "n_lines"),
}


def text_counts(text: ColumnOrName) -> Column:
    """Return a struct of counts for the whole text. All counts are 0 for null or empty text.

    - ``n_words``, ``word_chars``: words, and the code points they contain.
    - ``n_symbols``: characters in ``#*$%&|<>``.
    - ``n_capitals``, ``n_digits``: uppercase letters and digits.
    - ``n_stop_words``: words that exactly match a stop word, without normalisation.
    - ``n_lines``, ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line.
    - ``n_repeat_words``: words covered by a trigram that occurs more than once in the text.
    """
    text = F.coalesce(text, F.lit(""))

    def build_counts(parts: Column) -> Column:
        words, lines = parts["words"], parts["lines"]
        counts = {
            "n_words": F.size(words),
            "word_chars": F.length(F.concat_ws("", words)),
            "n_symbols": F.regexp_count(text, F.lit("[#*$%&|<>]")),
            "n_dup_lines": F.size(lines) - F.size(F.array_distinct(lines)),
            "n_repeat_words": bind_once(
                _sorted_windows(words), _count_words_in_repeats
            ),
            "n_lines": F.size(lines),
            "n_capitals": F.regexp_count(text, F.lit(r"\p{Lu}")),
            "n_digits": F.regexp_count(text, F.lit("[0-9]")),
            "n_stop_words": F.size(F.filter(words, _is_stop_word)),
        }
        return F.struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    words = F.array_remove(F.split(text, WHITESPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(WORD))
    return bind_once(F.struct(words.alias("words"), lines.alias("lines")), build_counts)


def text_ratios(counts: Column) -> dict[str, Column]:
    """Return length-normalised ratios of ``text_counts``. All ratios are 0 for empty text."""
    return {
        name: counts[a] / F.greatest(counts[b], F.lit(1))
        for name, (a, b) in RATIOS.items()
    }


def _is_stop_word(word: Column) -> Column:
    max_bytes = max(len(stop_word.encode()) for stop_word in STOP_WORDS)
    return (F.octet_length(word) <= max_bytes) & word.isin(sorted(STOP_WORDS))


def _sorted_windows(words: Column) -> Column:
    window_count = F.greatest(F.size(words) - (REPEAT_WINDOW - 1), F.lit(0))

    def build_window(first_word: Column, start: Column) -> Column:
        rest = (words[start + offset] for offset in range(1, REPEAT_WINDOW))
        return F.struct(
            F.concat_ws(" ", first_word, *rest).alias("words"), start.alias("start")
        )

    return F.sort_array(F.transform(F.slice(words, 1, window_count), build_window))


def _count_words_in_repeats(windows: Column) -> Column:
    def is_repeated(window: Column, index: Column) -> Column:
        prev_words, next_words = (
            F.get(windows, index + offset)["words"] for offset in (-1, 1)
        )
        return (window["words"] == prev_words) | (window["words"] == next_words)

    starts = F.filter(windows, is_repeated)["start"]
    positions = F.transform(
        starts, lambda start: F.sequence(start, start + (REPEAT_WINDOW - 1))
    )
    return F.size(F.array_distinct(F.flatten(positions)))
