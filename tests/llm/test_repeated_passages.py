"""Compare repeated passage detection with a brute-force index of all word windows."""

from collections import defaultdict
from itertools import groupby
from random import Random

import pyarrow as pa
import pytest

from tablewright.llm.queries import shared_passages
from tablewright.llm.repeated_passages import RepeatedPassages
from tablewright.llm.sparse_suffixes import Suffixes
from tablewright.llm.words import HashedWords
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, words
from tests.support import assert_rows, read_parquet_rows


def brute_force_spans(rows, length):
    window_index = defaultdict(set)
    for doc_id, text in rows:
        tokens = words(text)
        for start in range(len(tokens) - length + 1):
            window_index[" ".join(tokens[start : start + length])].add((doc_id, start))
    covered = defaultdict(set)
    for occurrences in window_index.values():
        first_doc_id = min(occurrences)[0]
        last_doc_id = max(occurrences)[0]
        for doc_id, start in occurrences if first_doc_id < last_doc_id else ():
            covered[doc_id, doc_id == first_doc_id].update(range(start, start + length))
    spans = []
    for (doc_id, is_first), positions in covered.items():
        for _, run in groupby(
            enumerate(sorted(positions)), key=lambda pair: pair[1] - pair[0]
        ):
            run = list(run)
            spans.append((doc_id, run[0][1], len(run), is_first))
    return spans


@pytest.mark.parametrize(
    "search",
    [
        RepeatedPassages(11, 3),
        RepeatedPassages(11, 3, max_suffixes=40),
        RepeatedPassages(9, 9),
    ],
    ids=["sorted", "crowded anchors split", "every suffix"],
)
def test_overlapping_spans_match_brute_force_on_two_word_vocabulary(
    spark, many_partitions, search
):
    rng = Random(4)
    rows = [
        (n, " ".join(rng.choices("ab", k=rng.randrange(60)))) for n in range(-5, 40)
    ]
    rows += [(50, "a " * 70), (51, "b a " * 30), (52, "a " * 15), rows[9]]
    expected = brute_force_spans(rows, search.min_words)
    assert_rows(search.spans(documents(spark, rows)), expected)


def test_minimum_passage_length_is_fifty_words(spark):
    passage = generate_prose(1, 50)
    short_passage = generate_prose(2, 49)
    rows = [
        (1, f"{generate_prose(3, 200_000)} one {passage}"),
        (2, passage.replace(" ", "\n\t ") + f" two {short_passage}"),
        (3, f"{short_passage} three {passage.upper()}"),
        (4, f"{generate_prose(4, 60)} {generate_prose(4, 60)}"),
        (5, generate_prose(5, 60)),
        (5, generate_prose(5, 60)),
        (None, passage),
        *enumerate(EDGE_CASE_TEXTS * 2, start=6),
    ]
    actual = RepeatedPassages().spans(documents(spark, rows))
    assert_rows(actual, [(1, 200_001, 50, True), (2, 0, 50, False)])


def test_detects_passage_shared_by_most_documents(spark):
    licence = generate_prose(0, 70)
    rows = [
        (
            n,
            f"{generate_prose(n, 9)} {licence if n % 4 else ''} {generate_prose(-n, 9)}",
        )
        for n in range(1, 900)
    ]
    assert_rows(
        RepeatedPassages().spans(documents(spark, rows)), brute_force_spans(rows, 50)
    )


def test_deduplication_keeps_only_first_occurrence(spark):
    passage = generate_prose(1, 50)
    unchanged_rows = [
        (1, f"{passage} a"),
        (None, passage),
        *enumerate(EDGE_CASE_TEXTS, start=4),
    ]
    docs = documents(
        spark, [(2, f"\n b\t{passage}\nc {passage}  d "), (3, passage), *unchanged_rows]
    )
    deduplicated_df = RepeatedPassages().cut(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(
        deduplicated_df.select("doc_id", "text"),
        [(2, "\n b\tc d "), (3, ""), *unchanged_rows],
    )


def test_samples_about_five_percent_of_suffixes():
    suffixes = Suffixes.of(
        HashedWords.of(pa.array([generate_prose(1, 20_000)])),
        length=50,
        anchor_length=12,
    )
    assert len(suffixes.anchors) == pytest.approx(1_000, rel=0.1)
    assert suffixes.window_counts.sum() == 20_000 - 49


def test_handles_empty_input(spark):
    assert RepeatedPassages().spans(documents(spark, [])).isEmpty()


def test_query_matches_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(data_dir, "documents")
    ]
    assert_rows(shared_passages(spark, data_dir), brute_force_spans(rows, 50))
