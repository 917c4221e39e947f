"""Tests for PII patterns, CRF inference and tagging. All personal data and secrets are synthetic."""

import hashlib
import re
from dataclasses import replace
from itertools import product

import numpy as np
import pytest
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tablewright.llm.pii import TAGGED_KINDS, PiiTagger
from tablewright.llm.pii_examples import generate_synthetic_examples
from tablewright.llm.pii_patterns import pattern_spans
from tablewright.llm.queries import pii_spans
from tablewright.llm.skip_chain import SkipChainCRF, Graph
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, generate_prose
from tests.support import evaluate, read_parquet_rows

TEXT_FRAGMENTS = (
    "a _ @ . - + ( ) x.y 0 7 255 256 0001 1.2.3 4111 1111 4111111111111111 ٣".split()
    + [" "]
)


def find_reference_spans(text):
    def extract_digits(candidate):
        return [int(digit) for digit in re.findall("[0-9]", candidate)]

    def is_valid_card_number(candidate):
        doubled = [
            digit * (1 + index % 2)
            for index, digit in enumerate(extract_digits(candidate)[::-1])
        ]
        return (
            13 <= len(doubled) <= 19 and sum(n - 9 * (n > 9) for n in doubled) % 10 == 0
        )

    rules = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda candidate: max(map(int, candidate.split("."))) <= 255,
        ),
        "card": (r"[0-9]([ -]?[0-9])+", is_valid_card_number),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda candidate: 9 <= len(extract_digits(candidate)) <= 15,
        ),
    }
    return [
        (kind, *match.span())
        for kind, (pattern, is_valid) in rules.items()
        for match in re.finditer(pattern, text)
        if is_valid(match[0])
    ]


@pytest.fixture(scope="module")
def tagger():
    return PiiTagger.fit(
        generate_synthetic_examples([generate_prose(n, 200) for n in range(300)], 800)
    )


def find_pii_matches(tagger, text):
    return [(kind, text[start:end]) for kind, start, end in tagger.find([text])[0]]


@hypothesis_settings(max_examples=1_500, deadline=None, database=None)
@given(st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=25).map("".join))
def test_linear_time_patterns_match_reference_regexes(text):
    assert pattern_spans(text) == find_reference_spans(text)


def test_match_that_fails_validation_is_not_rescanned():
    text = "😀 a@b.c_d@e.f 999.1.1.1.1 4111 1111 1111 1111 2, +1 (555) 010-0000"
    assert pattern_spans(text) == [("email", 2, 7), ("email", 7, 13), ("phone", 49, 66)]
    assert (
        pattern_spans("1" * 200_000 + " " + "a" * 200_000 + f" 1.1.1.{'9' * 5_000}")
        == []
    )


@pytest.mark.parametrize(
    ("skips", "error"), [([(2, 3)], 1e-9), ([(0, 3), (2, 4)], 0.03)]
)
def test_marginals_are_exact_on_tree_and_approximate_on_loopy_graph(skips, error):
    rng = np.random.default_rng(1)
    crf = SkipChainCRF(rng.normal(size=(3, 5)), rng.normal(size=(2, 3, 3)) / 1.5)
    edges = [[(0, 1), (1, 2), (3, 4)], skips]
    graph = Graph(np.arange(5)[None], [tuple(np.array(pairs).T) for pairs in edges])
    node_weights = np.zeros((3, 5))
    pair_weights = np.zeros((2, 3, 3))
    for labels in product(range(3), repeat=5):
        edge_labels = [
            (kind, labels[a], labels[b])
            for kind, pairs in enumerate(edges)
            for a, b in pairs
        ]
        weight = np.exp(
            crf.unary[labels, range(5)].sum()
            + sum(crf.pairwise[e] for e in edge_labels)
        )
        node_weights[labels, range(5)] += weight
        np.add.at(pair_weights, tuple(np.array(edge_labels).T), weight)
    for actual, exact in zip(crf.marginals(graph), (node_weights, pair_weights)):
        np.testing.assert_allclose(actual, exact / node_weights[:, 0].sum(), atol=error)


def test_skip_edges_improve_recall_on_held_out_texts(tagger):
    examples = generate_synthetic_examples(
        [generate_prose(n, 200) for n in range(1_000, 1_200)], 200, seed=9
    )
    expected = {(n, span) for n, (_, spans) in enumerate(examples) for span in spans}

    def compute_precision_recall(model):
        doc_spans = model.find([text for text, _ in examples])
        predicted = {
            (n, s)
            for n, spans in enumerate(doc_spans)
            for s in spans
            if s.kind in TAGGED_KINDS
        }
        return len(predicted & expected) / len(predicted), len(
            predicted & expected
        ) / len(expected)

    chain_only = replace(tagger.model, pairwise=tagger.model.pairwise * [[[1]], [[0]]])
    precision, recall = compute_precision_recall(tagger)
    assert precision > 0.95 and recall > 0.85
    assert compute_precision_recall(replace(tagger, model=chain_only))[1] < recall - 0.2


def test_label_of_unambiguous_mention_propagates_only_within_its_document(tagger):
    ambiguous = f"{generate_prose(1, 30)} with Okonkwo and {generate_prose(2, 300)} for OKONKWO to 555.0199 and"
    unambiguous = (
        f"{ambiguous} {generate_prose(3, 300)} the Dr. Okonkwo of phone: 555-0199 in"
    )
    names = [("name", "Okonkwo"), ("name", "OKONKWO"), ("name", "Okonkwo")]
    assert find_pii_matches(tagger, unambiguous) == [
        *names,
        ("number", "555.0199"),
        ("number", "555-0199"),
    ]
    assert tagger.find([unambiguous, ambiguous, "Dr.", "Okonkwo"])[1:] == [[], [], []]


def test_context_distinguishes_secret_from_checksum(tagger):
    secret, checksum = (hashlib.sha1(word).hexdigest() for word in (b"a", b"b"))
    text = f'the token = "{secret}" of commit {checksum} in 2021 is version 2.0'
    assert find_pii_matches(tagger, text) == [("secret", secret)]


def test_redaction_changes_only_pii(spark, tagger):
    long_text = generate_prose(1, 200_000)
    texts = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} 😀 to ann@example.org.",
        "at root@10.0.0.1 or 10.0.0.2",
    ]
    expected = [
        *EDGE_CASE_TEXTS,
        long_text,
        f"{long_text} 😀 to [EMAIL].",
        "at [EMAIL] or [IP]",
    ]
    assert evaluate(spark, "text string", zip(texts), tagger.redact("text")) == expected
    assert (
        evaluate(spark, "text string", zip(EDGE_CASE_TEXTS), tagger.spans("text"))
        == [[]] * 6
    )


@pytest.mark.parametrize("texts", [[], EDGE_CASE_TEXTS])
def test_tagger_trains_on_corpus_without_prose(spark, texts):
    model = PiiTagger.for_corpus(documents(spark, enumerate(texts)), max_examples=200)
    assert find_pii_matches(model, "a letter to Mrs Ada Quill of the club") == [
        ("name", "Ada Quill")
    ]


def test_query_preserves_pattern_spans_and_does_not_tag_clean_documents(
    spark, data_dir
):
    rows_by_id = {row.doc_id: row for row in pii_spans(spark, data_dir).collect()}
    for doc in read_parquet_rows(data_dir, "documents"):
        row, spans = rows_by_id[doc["doc_id"]], find_reference_spans(doc["text"])
        serialized_spans = ",".join(":".join(map(str, span)) for span in spans)
        assert row.base_sha256 == hashlib.sha256(serialized_spans.encode()).hexdigest()
        assert row.n_email + row.n_ip + row.n_card + row.n_phone == len(spans)
        assert row.spans.startswith(serialized_spans)
        assert ("secret:" in row.spans) == ("token = " in doc["text"].lower())
        assert not row.spans or re.search("[0-9]{2}", doc["text"])
