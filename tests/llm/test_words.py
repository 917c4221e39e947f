"""Check that word tokenization and hashing are independent of position within a batch."""

import pyarrow as pa
from hypothesis import given
from hypothesis import settings as hypothesis_settings
from hypothesis import strategies as st

from tablewright.llm.batches import groups, pieces
from tablewright.llm.words import HashedWords, window_hashes
from tests.llm.corpus import lowercase_words

TEXTS = st.lists(
    st.none() | st.text("aAbÉé😀\x00\x1c\xa0 \t\n\x0b\x0c\r", max_size=40), min_size=2
)


@hypothesis_settings(deadline=None, database=None)
@given(TEXTS)
def test_hashes_match_if_and_only_if_words_match(texts):
    hashed = HashedWords.of(pa.array(texts, pa.string())[1:], lower=True)
    expected = [lowercase_words(text) for text in texts[1:]]
    assert hashed.counts.tolist() == [len(tokens) for tokens in expected]
    pairs = set(
        zip((word for tokens in expected for word in tokens), hashed.hashes.tolist())
    )
    assert len(pairs) == len(dict(pairs)) == len(set(hashed.hashes.tolist()))


def test_window_hashes_depend_on_word_order_and_content():
    texts = pa.array(["a b c d e", "a b c d e", "a b d c e", "a b x d e", "b b c d e"])
    hashes = window_hashes(HashedWords.of(texts).hashes, 5)[::5].tolist()
    assert hashes[0] == hashes[1] and len(set(hashes)) == 4


def test_batches_are_split_at_row_boundaries():
    texts = ["x" * 50, None, "ab", "cd", "y" * 9, "z"]
    chunks = [
        chunk["text"].to_pylist()
        for chunk in pieces([pa.record_batch({"text": texts})], 10)
    ]
    assert chunks == [texts[:1], texts[1:5], texts[5:]]


def test_group_can_span_multiple_batches():
    batches = [pa.record_batch({"key": keys}) for keys in ([1, 2], [2], [2, 3])]
    assert [group["key"].to_pylist() for group in groups(batches, "key")] == [
        [1],
        [2, 2, 2],
        [3],
    ]
