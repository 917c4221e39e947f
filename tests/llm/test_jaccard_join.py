"""Tests for near-duplicate clustering, using a brute-force pairwise comparison as the reference."""

from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from tablewright.llm import documents as shared_steps
from tablewright.llm import jaccard_join, packets
from tablewright.llm.components import find_connected_components
from tablewright.llm.incidence import IncidenceMatrix
from tablewright.llm.jaccard_join import JaccardJoin
from tablewright.llm.queries import near_duplicate_clusters
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    replace_random_words,
    lowercase_words,
    generate_prose,
)
from tests.support import assert_rows, read_parquet_rows, table


def shingles(text, length):
    tokens = lowercase_words(text)
    return {
        tuple(tokens[i : i + length]) for i in range(max(len(tokens) - length + 1, 1))
    } - {()}


def find_component_roots(nodes, edges):
    roots = {node: node for node in nodes}
    for a, b in edges:
        low, high = sorted((roots[a], roots[b]))
        roots.update({node: low for node in roots if roots[node] == high})
    return roots


def brute_force_clusters(rows, join):
    shingle_sets = {doc_id: shingles(text, join.words) for doc_id, text in rows}

    def is_similar(a, b):
        overlap = len(shingle_sets[a] & shingle_sets[b])
        return overlap and 100 * overlap >= join.percent * (
            len(shingle_sets[a]) + len(shingle_sets[b]) - overlap
        )

    roots = find_component_roots(
        shingle_sets,
        (pair for pair in combinations(shingle_sets, 2) if is_similar(*pair)),
    )
    return [
        (doc_id, len(doc_shingles), roots[doc_id])
        for doc_id, doc_shingles in shingle_sets.items()
    ]


def test_overlaps_match_pairwise_intersection_sizes():
    rng = Random(1)
    vocabulary = [f"w{n}" for n in range(900)]
    weights = [1 / (n + 1) for n in range(900)]
    texts = [" ".join(rng.choices(vocabulary, weights, k=n % 50)) for n in range(160)]
    left, right = (
        IncidenceMatrix.of_texts(pa.array(part), 1) for part in (texts[:70], texts[70:])
    )
    expected = [
        [len(shingles(a, 1) & shingles(b, 1)) for b in texts[70:]] for a in texts[:70]
    ]
    np.testing.assert_array_equal(left.overlaps(right), expected)


@pytest.mark.parametrize(
    "join",
    [JaccardJoin(1, 70, 1), JaccardJoin(2, 55, 600), JaccardJoin(1, 80)],
    ids=["a row to a block", "small blocks", "large blocks"],
)
def test_pairs_near_threshold_match_brute_force(
    spark, monkeypatch, many_partitions, join
):
    monkeypatch.setattr(packets, "SHARD_ENTRIES", 300)
    monkeypatch.setattr(shared_steps, "BROADCAST_IDS", 0)
    rng, texts = Random(join.percent), []
    for _ in range(260):
        parent_words = rng.choice(texts).split() if texts and rng.random() < 0.9 else []
        retained_words = [word for word in parent_words if rng.random() < 0.88]
        num_new_words = rng.randint(0, 4) if retained_words else rng.randint(3, 30)
        texts.append(
            " ".join(
                retained_words
                + [f"w{rng.randrange(150)}" for _ in range(num_new_words)]
            )
        )
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    expected = brute_force_clusters(rows, join)
    assert 40 < len({root for *_, root in expected}) < 220
    assert_rows(join.classes(documents(spark, rows)), expected)


def test_threshold_case_folding_and_edge_cases(spark):
    tokens = [f"w{n}" for n in range(30)]
    long_text = generate_prose(1, 150_000)
    rows = [
        (1, " ".join(tokens[:20])),
        (2, " ".join(tokens[:24])),
        (3, " ".join(tokens)),
    ]
    rows += [
        (4, "Short ONE"),
        (5, "short\none"),
        (6, "ÉTÉ"),
        (7, "été"),
        (8, long_text),
        (8, long_text),
    ]
    rows += [
        (9, replace_random_words(long_text, 500, 1)),
        *enumerate(EDGE_CASE_TEXTS * 2, start=10),
    ]
    expected = brute_force_clusters(rows, JaccardJoin())
    assert [root for *_, root in expected[:9]] == [1, 1, 3, 4, 4, 6, 7, 8, 8]
    assert_rows(
        JaccardJoin().classes(documents(spark, [*rows, (None, "one")])), expected
    )


def test_large_cluster_rows_are_not_replicated_to_every_block(spark, monkeypatch):
    visit_counts = []

    def count_visits(df, purpose):
        stored_df = shared_steps.stored(df, purpose)
        visit_counts.append(stored_df.count() if purpose == "visits" else 0)
        return stored_df

    base_text = generate_prose(1, 150)
    join = JaccardJoin(block_entries=16_000)
    rows = [(n, replace_random_words(base_text, 1, n)) for n in range(1_500)]
    monkeypatch.setattr(jaccard_join, "stored", count_visits)
    clusters_df = join.classes(documents(spark, rows))
    assert_rows(clusters_df.groupBy("component_id").count(), [(0, len(rows))])
    assert 0 < sum(visit_counts) < len(rows)


def test_candidate_filtering_does_not_emit_a_row_per_set_and_shard(spark, monkeypatch):
    row_counts = []
    original_per_shard = packets.per_shard

    def count_rows(*args):
        result = original_per_shard(*args)
        row_counts.append(result.count())
        return result

    texts = [generate_prose(n, 150) for n in range(200)]
    rows = list(
        enumerate([*texts, *(replace_random_words(text, 1, 0) for text in texts)])
    )
    monkeypatch.setattr(packets, "SHARD_ENTRIES", 1_500)
    monkeypatch.setattr(packets, "per_shard", count_rows)
    clusters_df = JaccardJoin().classes(documents(spark, rows))
    assert_rows(clusters_df, brute_force_clusters(rows, JaccardJoin()))
    assert 0 < max(row_counts) <= len(rows)


def test_deduplicate_keeps_one_document_per_cluster(spark):
    text = generate_prose(1, 200)
    expected = [
        (1, text),
        (4, generate_prose(2, 200)),
        (5, None),
        (6, None),
        (None, text),
    ]
    docs = documents(
        spark, [(1, text), (2, text), (3, replace_random_words(text, 2, 0)), *expected]
    )
    deduplicated_df = JaccardJoin().deduplicate(docs)
    assert deduplicated_df.columns == docs.columns
    assert_rows(deduplicated_df.select("doc_id", "text"), expected)


def test_handles_empty_input(spark):
    assert JaccardJoin().classes(documents(spark, [])).isEmpty()


def test_connected_components_of_chain_and_star_graphs(spark):
    chain = Random(3).sample(range(100), 100)
    edges = [*zip(chain, chain[1:]), *((500, leaf) for leaf in range(450, 550)), (7, 7)]
    roots = find_component_roots({node for edge in edges for node in edge}, edges)
    expected = [(node, root) for node, root in roots.items() if root < node]
    assert_rows(
        find_connected_components(table(spark, "a long, b long", edges)), expected
    )


def test_near_duplicate_clusters_match_brute_force(spark, data_dir):
    rows = [
        (row["doc_id"], row["text"]) for row in read_parquet_rows(data_dir, "documents")
    ]
    assert_rows(
        near_duplicate_clusters(spark, data_dir),
        brute_force_clusters(rows, JaccardJoin()),
    )
