"""Check text counts against a Python reference and learned quality rules on held-out documents."""

import re
from collections import Counter
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm.decision_list import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from tablewright.llm.quality import (
    filter_by_quality,
    learn_quality_rules,
    quality_verdict,
)
from tablewright.llm.queries import quality_verdicts
from tablewright.llm.text_statistics import text_counts
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose, words
from tests.support import (
    assert_rows,
    evaluate,
    get_physical_plan,
    read_parquet_rows,
    table,
)

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
LABEL_SCHEMA = "doc_id long, quality int"


def counts_by_hand(text):
    tokens = words(text)
    lines = [line for line in (text or "").split("\n") if words(line)]
    trigrams = list(zip(tokens, tokens[1:], tokens[2:]))
    trigram_counts = Counter(trigrams)
    repeated = {
        i + n
        for i, trigram in enumerate(trigrams)
        if trigram_counts[trigram] > 1
        for n in range(3)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text or ""))
    return [
        len(tokens),
        len("".join(tokens)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated),
    ]


def make_labelled_corpus(size):
    """Build a labelled corpus with every third text corrupted by added symbols or uppercasing."""
    transforms = [str, str, lambda text: text.replace(" ", "$$ "), str, str, str.upper]
    return [
        (n, transforms[n % 6](generate_prose(n, 80)), int(n % 3 != 2))
        for n in range(size)
    ]


def test_counts_match_python_reference(spark):
    rng = Random(1)
    fragments = ["a", "b", "é#", "a ", " ", " ", " ", "\n", "\r\n", "\x0b"]
    texts = [*EDGE_CASE_TEXTS, generate_prose(0, 30_000), "x " * 20_000, "y" * 100_000]
    texts += ["".join(rng.choices(fragments, k=rng.randrange(60))) for _ in range(400)]
    actual = evaluate(spark, "text string", zip(texts), text_counts("text"))
    assert [[row[name] for name in COUNT_COLUMNS] for row in actual] == list(
        map(counts_by_hand, texts)
    )


def test_baseline_checks_at_threshold_boundaries(spark):
    unique_words = [f"w{n}" for n in range(50)]
    texts = [
        unique_words[:49],
        unique_words,
        ["r"] * 25 + unique_words[:25],
        ["r"] * 26 + unique_words[:25],
        [],
    ]
    actual = evaluate(
        spark, "text string", zip(map(" ".join, texts)), quality_verdict("text", [])
    )
    assert [row["base_failed"] for row in actual] == [True, False, False, True, True]
    assert all(row["kept"] != row["base_failed"] for row in actual)


def test_learns_conjunction_and_second_rule_despite_label_noise():
    rng = np.random.default_rng(2)
    features = dict(zip("abcd", rng.random((4, 6_000))))
    true_labels = (features["a"] > 0.6) & (features["b"] <= 0.5) | (features["c"] > 0.9)
    noisy_labels = true_labels ^ (rng.random(6_000) < 0.03)
    rules = learn_rules(
        {name: values[:3_000] for name, values in features.items()},
        noisy_labels[:3_000],
    )
    predicted = np.any([rule.holds(features) for rule in rules], axis=0)
    assert (predicted == true_labels)[3_000:].mean() > 0.98
    assert sum(len(rule.conditions) for rule in rules) <= 8


@pytest.mark.parametrize("target", [[], [False] * 9, [True] * 9, [True, False] * 9])
def test_learns_no_rules_from_constant_features(target):
    assert learn_rules({"a": np.ones(len(target))}, np.array(target, bool)) == []


def test_returns_name_of_first_matching_rule(spark):
    range_rule = Rule((Condition("x", True, 5), Condition("x", False, 7)))
    match = first_matching_rule(
        [range_rule, Rule((Condition("x", True, 1),))], {"x": F.col("x")}
    )
    expected = [None, "x > 1", "x > 5 AND x <= 7", "x > 1", None]
    assert evaluate(spark, "x int", zip([1, 5, 7, 8, None]), match) == expected


def test_rules_from_bounded_sample_classify_unlabelled_documents(spark):
    corpus = make_labelled_corpus(300)
    edge_case_rows = [
        *enumerate(EDGE_CASE_TEXTS, start=300),
        (None, corpus[0][1]),
        corpus[1][:2],
    ]
    docs = documents(spark, [row[:2] for row in corpus] + edge_case_rows)
    label_rows = [(doc_id, quality) for doc_id, _, quality in corpus[:150]]
    labels = table(
        spark,
        LABEL_SCHEMA,
        [*label_rows, *label_rows[:9], (7, None), (None, 0), (300, 1), (999, 0)],
    )
    rules = learn_quality_rules(docs, labels, max_examples=100)
    filtered_df = filter_by_quality(docs, rules)
    assert filtered_df.columns == docs.columns
    assert_rows(
        filtered_df.select("doc_id"),
        [(None,), (1,), *((n,) for n, _, quality in corpus if quality)],
    )
    assert learn_quality_rules(docs.repartition(7), labels, max_examples=100) == rules
    assert learn_quality_rules(docs, labels, max_examples=2) == []


def test_handles_empty_input(spark):
    docs = documents(spark, [])
    assert filter_by_quality(
        docs, learn_quality_rules(docs, table(spark, LABEL_SCHEMA, []))
    ).isEmpty()


def test_query_matches_labels_without_python_udfs_or_shuffles(spark, data_dir):
    result = quality_verdicts(spark, data_dir)
    assert not re.search("Python|Arrow|Pandas|Exchange", get_physical_plan(result))
    verdicts = {row.doc_id: row for row in result.collect()}
    for doc in read_parquet_rows(data_dir, "documents"):
        assert [
            verdicts[doc["doc_id"]][name] for name in COUNT_COLUMNS
        ] == counts_by_hand(doc["text"])
    labelled = [
        (verdicts[row["doc_id"]], row["quality"])
        for row in read_parquet_rows(data_dir, "labels")
    ]
    assert (
        np.mean(
            [row.kept == quality for row, quality in labelled if not row.base_failed]
        )
        > 0.98
    )
