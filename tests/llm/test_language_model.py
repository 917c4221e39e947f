"""Compare the distributed language model with a pure-Python reference implementation."""

import math
import zlib
from collections import Counter, defaultdict
from random import Random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tablewright.llm import packets
from tablewright.llm.language_model import InterpolatedModel
from tablewright.llm.queries import document_scores
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, lowercase_words, generate_prose
from tests.support import assert_rows, collect_rows, read_parquet_rows

START, END = 0, 1
IS_NEGATIVE = "doc_id < 0"


class ReferenceTrigramModel:
    """Trigram model with weights fitted by leave-one-out deleted interpolation, without rounding."""

    def __init__(self, texts):
        self.grams = Counter(ngram for text in texts for ngram in self.all_grams(text))
        self.distinct = sum(len(ngram) == 1 for ngram in self.grams)
        events = defaultdict(list)
        for text in texts:
            for bucket, estimates in self.events(
                text, self.grams - Counter(self.all_grams(text))
            ):
                events[bucket].append(estimates)
        self.weights = {
            bucket: self.fit(np.array(probs)) for bucket, probs in events.items()
        }

    @staticmethod
    def trigrams(text):
        tokens = [START, START, *lowercase_words(text), END]
        return list(zip(tokens, tokens[1:], tokens[2:]))

    def all_grams(self, text):
        return [
            trigram[offset:] for trigram in self.trigrams(text) for offset in range(3)
        ]

    def events(self, text, ngram_counts):
        context_counts = Counter()
        for ngram, count in ngram_counts.items():
            context_counts[ngram[:-1]] += count
        for ngram in self.trigrams(text):
            seen = [
                suffix for suffix in (ngram[1:], ngram) if context_counts[suffix[:-1]]
            ]
            unigram = (ngram_counts[ngram[2:]] + 0.5) / (
                context_counts[()] + 0.5 * (self.distinct + 1)
            )
            bucket = len(seen), (
                context_counts[seen[-1][:-1]].bit_length() if seen else 0
            )
            yield bucket, [
                unigram,
                *(
                    ngram_counts[suffix] / context_counts[suffix[:-1]]
                    for suffix in seen
                ),
            ]

    @staticmethod
    def fit(estimates):
        weights = np.ones(estimates.shape[1])
        for _ in range(500):
            weights = 1 + (weights * estimates / (estimates @ weights)[:, None]).sum(
                axis=0
            )
        return weights / weights.sum()

    def scores(self, text):
        events = list(self.events(text, self.grams))
        interpolated = [
            np.average(probs, weights=self.weights.get(bucket))
            for bucket, probs in events
        ]
        return sum(math.log10(probs[0]) for _, probs in events), sum(
            map(math.log10, interpolated)
        )


def generate_markov_text(seed):
    rng, states = Random(seed), [0, 0]
    for _ in range(rng.randint(10, 60)):
        follows_chain = rng.random() < 0.7
        states.append(
            (3 * states[-1] + states[-2] + 1) % 9
            if follows_chain
            else rng.randrange(14)
        )
    return " ".join(f"w{state}" for state in states[2:])


@pytest.mark.parametrize("block_bytes", [300, 2**20])
def test_scores_match_reference_across_block_sizes(
    spark, monkeypatch, many_partitions, block_bytes
):
    monkeypatch.setattr(packets, "SHARD_ENTRIES", block_bytes)
    rows = [(n, generate_markov_text(n + 100)) for n in range(-15, 60)]
    rows += [
        *enumerate(EDGE_CASE_TEXTS, start=60),
        *enumerate(EDGE_CASE_TEXTS, start=-30),
        rows[20],
    ]
    rows += [(-40, "W1 unseen w2"), (None, "w1 w2")]
    reference = ReferenceTrigramModel(
        [text for doc_id, text in rows if (doc_id or 0) >= 0]
    )
    scorer = InterpolatedModel(tuning_share=1, block_bytes=block_bytes)
    actual = scorer.score(documents(spark, rows), F.expr(IS_NEGATIVE)).collect()
    assert Counter(row.doc_id for row in actual) == Counter(
        doc_id for doc_id, _ in rows
    )
    for row in actual:
        text = dict(rows)[row.doc_id]
        tokens = [trigram[2:] for trigram in reference.trigrams(text)]
        assert row.held_out == ((row.doc_id or 0) < 0)
        assert (row.n_tokens, row.n_known) == (
            len(tokens),
            sum(t in reference.grams for t in tokens),
        )
        unigram_score, interpolated_score = reference.scores(text)
        assert row.base_score == pytest.approx(unigram_score, rel=1e-12)
        assert row.score == pytest.approx(interpolated_score, rel=0.02)
    held_out = [row for row in actual if row.held_out]
    assert sum(row.score for row in held_out) > 0.75 * sum(
        row.base_score for row in held_out
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_text_probabilities_sum_to_one(spark, order):
    train_texts = ["", "a", "", "a", "a a"] * 20
    all_texts = [""]
    for text in all_texts:
        all_texts += [
            f"{text} {word}" for word in ("a", "unknown") if len(text.split()) < 9
        ]
    rows = [
        *enumerate(train_texts),
        *((-1 - n, text) for n, text in enumerate(all_texts)),
    ]
    scores = InterpolatedModel(order).score(documents(spark, rows), F.expr(IS_NEGATIVE))
    (total_probability,) = (
        scores.filter("held_out").agg(F.sum(10 ** F.col("score"))).first()
    )
    assert 0.999 < total_probability <= 1


def test_handles_long_text_and_skewed_word_frequency(spark):
    rows = [(1, generate_prose(1, 200_000)), (2, "the " * 200_000), (-1, "the the")]
    scores = InterpolatedModel().score(documents(spark, rows), F.expr(IS_NEGATIVE))
    expected = [(1, 200_001, 400_002), (2, 200_001, 400_002), (-1, 3, 400_002)]
    assert_rows(scores.select("doc_id", "n_known", "train_tokens"), expected)


def test_handles_empty_training_set_and_empty_input(spark):
    scores = InterpolatedModel().score(documents(spark, [(1, "a b")]), F.lit(True))
    assert_rows(scores, [(1, True, 3, 0, 0, 0.0, 0.0)])
    assert InterpolatedModel().score(documents(spark, []), F.lit(False)).isEmpty()


def test_query_outperforms_unigram_baseline_on_held_out_documents(spark, data_dir):
    docs = read_parquet_rows(data_dir, "documents")
    tokens = {row["doc_id"]: [*lowercase_words(row["text"]), END] for row in docs}
    held_out = {
        doc_id for doc_id in tokens if zlib.crc32(str(doc_id).encode()) % 5 == 1
    }
    counts = Counter(
        token for doc_id in tokens.keys() - held_out for token in tokens[doc_id]
    )
    smoothed_total = counts.total() + 0.5 * (len(counts) + 1)
    expected = [
        (
            doc_id,
            doc_id in held_out,
            sum(math.log10((counts[t] + 0.5) / smoothed_total) for t in doc_tokens),
        )
        for doc_id, doc_tokens in tokens.items()
    ]
    result = document_scores(spark, data_dir)
    assert_rows(result.select("doc_id", "held_out", "base_score"), expected)
    ((gain,),) = collect_rows(
        result.filter("held_out").selectExpr("sum(score - base_score)")
    )
    assert gain > 0
