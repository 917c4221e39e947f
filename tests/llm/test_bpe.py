"""Tests for BPE encoding and decoding, using the ``tokenizers`` library as the reference."""

import hashlib
import json
import os
from pathlib import Path
from random import Random

import numpy as np
import pytest
import tokenizers

from tablewright.llm.bpe import Tokenizer
from tablewright.llm.queries import VOCABULARY_FILE, token_digests
from tablewright.llm.rank_array import SHORT_WORD_LENGTH, MergeTable
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_prose
from tests.support import assert_rows, evaluate, read_parquet_rows

BYTE_LEVEL_BPE_FILE = "byte_bpe_50k.json"
TEXT_FRAGMENTS = [*"aeinrst'12.!</w> \n\t\x00\x1c\x85\xa0᠎​ 　﻿", "'ll", "'S"]
TEXT_FRAGMENTS += [
    "é",
    "ΟΔΟΣ",
    "İ",
    "ß",
    "ǅ",
    "ﬁ",
    "½",
    "٣",
    "中文",
    "한",
    "하",
    "👩‍👩‍👧",
]
TEXT_FRAGMENTS += ["<|endoftext|>", "<|startoftext|>", "<|ENDOFTEXT|>", "<|"]


def vocabulary(name):
    return Path(os.environ["TOKENIZER_DIR"], name)


def load_tokenizer_pair(name):
    path = vocabulary(name)
    return Tokenizer.from_file(path), tokenizers.Tokenizer.from_file(str(path))


def test_merges_lowest_rank_first_and_breaks_ties_leftmost():
    merges = MergeTable([(1, 2, 10), (0, 0, 11), (0, 10, 12), (11, 11, 13)])
    words = [
        [0, 0, 0],
        [0, 1, 2],
        [2],
        [0, 0, 1, 2],
        [2, 1],
        [0] * (4 * SHORT_WORD_LENGTH + 3),
    ]
    expected = [
        [11, 0],
        [12],
        [2],
        [11, 10],
        [2, 1],
        [13] * SHORT_WORD_LENGTH + [11, 0],
    ]
    tokens, counts = merges.merge(
        np.concatenate(words), np.array([len(word) for word in words])
    )
    assert [
        part.tolist() for part in np.split(tokens, counts.cumsum()[:-1])
    ] == expected


@pytest.mark.parametrize("name", [VOCABULARY_FILE, BYTE_LEVEL_BPE_FILE])
def test_edge_case_and_long_texts_match_reference(spark, name):
    tokenizer, reference = load_tokenizer_pair(name)
    rng = Random(1)
    texts = [
        "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(30))) for _ in range(2_000)
    ]
    texts += [
        "".join(rng.choices("aeinrst", k=size)) for size in (63, 64, 65, 66, 50_000)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "!" * 9_999,
        generate_prose(1, 100_000),
    ]
    id_lists = [
        reference.encode(text or "", add_special_tokens=False).ids for text in texts
    ]
    assert (
        evaluate(spark, "text string", zip(texts), tokenizer.encode("text")) == id_lists
    )
    id_lists += [rng.choices(range(51_000), k=20) for _ in range(300)]
    decoded = [reference.decode(ids, skip_special_tokens=False) for ids in id_lists]
    assert (
        evaluate(spark, "ids array<int>", zip(id_lists), tokenizer.decode("ids"))
        == decoded
    )


def test_byte_level_round_trip_is_lossless(spark):
    tokenizer = Tokenizer.from_file(vocabulary(BYTE_LEVEL_BPE_FILE))
    texts = ["".join(TEXT_FRAGMENTS), *EDGE_CASE_TEXTS[1:]]
    assert (
        evaluate(
            spark, "text string", zip(texts), tokenizer.decode(tokenizer.encode("text"))
        )
        == texts
    )
    round_tripped = tokenizer.round_trip("text")["decoded"]
    assert evaluate(spark, "text string", zip([*texts, None]), round_tripped) == [
        *texts,
        "",
    ]


def test_handles_nulls_unknown_ids_and_empty_input(spark):
    tokenizer = Tokenizer.from_file(vocabulary(VOCABULARY_FILE))
    id_lists = [None, [], [None, -1, 0, 10**6, 1]]
    assert evaluate(
        spark, "ids array<int>", zip(id_lists), tokenizer.decode("ids")
    ) == ["", "", '! "']
    assert evaluate(spark, "text string", [(None,)], tokenizer.encode("text")) == [[]]
    assert evaluate(spark, "text string", [], tokenizer.encode("text")) == []


def test_rejects_unsupported_tokenizer_config(tmp_path):
    spec = json.loads(vocabulary(VOCABULARY_FILE).read_text())
    spec["model"]["dropout"] = 0.1
    (tmp_path / "random.json").write_text(json.dumps(spec))
    with pytest.raises(ValueError, match="model"):
        Tokenizer.from_file(tmp_path / "random.json")


def test_token_digests_match_reference(spark, data_dir):
    _, reference = load_tokenizer_pair(VOCABULARY_FILE)
    expected = []
    for doc in read_parquet_rows(data_dir, "documents"):
        ids = reference.encode(doc["text"], add_special_tokens=False).ids
        texts = " ".join(map(str, ids)), reference.decode(
            ids, skip_special_tokens=False
        )
        digests = [hashlib.sha256(text.encode()).hexdigest() for text in texts]
        expected.append((doc["doc_id"], len(ids), *digests))
    assert_rows(token_digests(spark, data_dir), expected)
