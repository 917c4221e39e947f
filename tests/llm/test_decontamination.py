"""Tests for the q-gram filter against brute-force edit distance. The altered quotations are synthetic."""

from random import Random

import numpy as np
import pytest

from tablewright.llm import qgram_search
from tablewright.llm.characters import to_code_points
from tablewright.llm.decontamination import (
    MatchTolerance,
    drop_contaminated,
    find_contamination,
)
from tablewright.llm.queries import benchmark_contamination
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import assert_rows, collect_rows, read_parquet_rows, table

BENCHMARK_SCHEMA = "item_id long, text string"
QUESTION = "which of these five rivers flows through more than nine countries"


def min_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for passage_char in passage:
        prev_costs, costs = costs, [costs[0] + 1]
        for i, text_char in enumerate(text):
            costs.append(
                min(
                    prev_costs[i] + (passage_char != text_char),
                    prev_costs[i + 1] + 1,
                    costs[-1] + 1,
                )
            )
    return min(costs)


def mutate_text(text, num_edits, rng):
    chars = list(text)
    for _ in range(num_edits):
        index = rng.randrange(len(chars))
        chars[index : index + rng.randint(0, 1)] = rng.choice(["", "a", "b", "z"])
    return "".join(chars)


@pytest.mark.parametrize("hits_at_once", [50, 2**20])
@pytest.mark.parametrize("seed", range(8))
def test_qgram_search_finds_all_matches_with_exact_edit_distance(
    monkeypatch, seed, hits_at_once
):
    monkeypatch.setattr(qgram_search, "_HITS_AT_ONCE", hits_at_once)
    rng = Random(seed)
    passages = ["".join(rng.choices("abc", k=rng.randint(20, 40))) for _ in range(14)]
    passages.append("ab" * 15)
    max_edits = np.array([len(passage) // 6 for passage in passages])
    text = "cab".join(
        mutate_text(passage, rng.randint(0, 12), rng) for passage in passages
    )
    min_edits = {}
    index = qgram_search.PassageIndex(passages, max_edits, q=4)
    for passage_ids, _, edits in index.search(to_code_points([text], "\0" * 8)[0]):
        for passage_id, num_edits in zip(passage_ids.tolist(), edits.tolist()):
            min_edits[passage_id] = min(num_edits, min_edits.get(passage_id, num_edits))
    distances = [min_edit_distance(passage, text) for passage in passages]
    assert min_edits == {
        n: edits for n, edits in enumerate(distances) if edits <= max_edits[n]
    }
    assert 0 < len(min_edits) < len(passages)


@pytest.mark.parametrize("indexed_characters", [400, 10**6])
def test_finds_exact_fuzzy_and_partial_matches(spark, indexed_characters):
    essay = generate_prose(1, 60)
    prefix = generate_prose(2, 90_000)
    items = [
        (1, QUESTION),
        (1, QUESTION),
        (2, essay),
        (3, "the"),
        (4, None),
        (5, ""),
        (None, "x"),
    ]
    six_edits = QUESTION.replace("e", "3")[:-3] + "ies"
    rows = [
        (1, f"😀 {prefix} {QUESTION} and so on"),
        (2, QUESTION.upper().replace(" ", " |\n ")),
        (3, six_edits),
        (3, six_edits),
        (4, six_edits.replace("v", "w", 1)),
        (5, f"{generate_prose(3, 40)} {essay[100:230]} {generate_prose(4, 40)}"),
        (6, QUESTION[:33]),
        (7, QUESTION[33:]),
        (None, QUESTION),
        *enumerate(EDGE_CASE_TEXTS, start=10),
    ]
    docs = documents(spark, rows, partitions=1)
    benchmark = table(spark, BENCHMARK_SCHEMA, items)
    matches_df = find_contamination(
        docs, benchmark, indexed_characters=indexed_characters
    )
    expected = [(1, 1, 0), (2, 1, 0), (3, 1, 6), (5, 2, 0)]
    assert_rows(matches_df.select("doc_id", "item_id", "min_edits"), expected)
    ((start, end),) = collect_rows(
        matches_df.filter("doc_id = 1").select("start", "end")
    )
    assert rows[0][1][start:end] == QUESTION


def test_drop_contaminated_preserves_clean_rows(spark):
    clean_rows = [
        (2, generate_prose(2, 50)),
        (2, generate_prose(2, 50)),
        (None, "x"),
        *enumerate(EDGE_CASE_TEXTS, start=3),
    ]
    docs = documents(spark, [(1, QUESTION), *clean_rows])
    clean_df = drop_contaminated(docs, table(spark, BENCHMARK_SCHEMA, [(1, QUESTION)]))
    assert clean_df.columns == docs.columns
    assert_rows(clean_df.select("doc_id", "text"), clean_rows)


def test_handles_empty_input(spark):
    benchmark = table(spark, BENCHMARK_SCHEMA, [(1, QUESTION)])
    docs = documents(spark, [(1, QUESTION)])
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    assert drop_contaminated(docs, table(spark, BENCHMARK_SCHEMA, [])).count() == 1


def test_rejects_tolerance_exceeding_qgram_lemma_bound():
    with pytest.raises(ValueError, match="sure to be shared"):
        MatchTolerance(edit_percent=20)


def test_benchmark_contamination_finds_all_verbatim_matches_with_few_extras(
    spark, data_dir
):
    verbatim = {
        (doc["doc_id"], item["item_id"])
        for item in read_parquet_rows(data_dir, "benchmark")
        for doc in read_parquet_rows(data_dir, "documents")
        if item["text"] in doc["text"]
    }
    matches = set(
        collect_rows(
            benchmark_contamination(spark, data_dir).select("doc_id", "item_id")
        )
    )
    assert verbatim and verbatim <= matches and len(matches) <= 1.2 * len(verbatim)
