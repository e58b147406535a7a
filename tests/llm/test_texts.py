"""Tests for tokenization and chunking, using Python's built-in split as the reference."""

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyshire.llm.arrays import merge_spans
from tallyshire.llm.texts import iter_chunks, terms, words

FRAGMENTS = [
    " ",
    "\t",
    "\x0b",
    "\r",
    "\x1c",
    "\0",
    "a",
    "é",
    "abcdefgh",
    "z" * 47,
    "\N{EM SPACE}",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join), max_size=6
)


@settings(deadline=None)
@given(TEXTS)
def test_word_hashes_match_only_for_equal_words(texts):
    hashes, offsets = words(pa.array(texts, pa.string()))
    tokenized = [text.encode().split() for text in texts]
    assert np.diff(offsets).tolist() == list(map(len, tokenized))
    all_words = [word for tokens in tokenized for word in tokens]
    assert len(set(zip(all_words, hashes))) == len(set(all_words)) == len(set(hashes))


def test_terms_ignore_case_and_punctuation():
    hashes, offsets = terms(pa.array(["“Été”, (long)—ago!", "été long ago"]))
    assert hashes[: offsets[1]].tolist() == hashes[offsets[1] :].tolist()


def test_chunking_preserves_order_and_does_not_split_texts():
    texts = ["", "x" * 5000, *["y" * 300] * 20]
    chunks = list(iter_chunks([pa.record_batch({"text": texts})], 1000))
    assert [text for chunk in chunks for text in chunk["text"].to_pylist()] == texts
    assert max(map(len, chunks)) == 2


def test_merges_adjacent_and_nested_spans():
    starts, ends = merge_spans(np.array([9, 0, 1, 5]), np.array([10, 5, 2, 7]))
    assert (starts.tolist(), ends.tolist()) == ([0, 9], [7, 10])
