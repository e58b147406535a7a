"""Tests for substring deduplication against a brute-force lookup of every word window."""

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyshire.llm.arrays import mix64
from tallyshire.llm.recompression import fingerprint_windows
from tallyshire.llm.substring_dedup import remove_repeated_words
from tests.llm import brute_force
from tests.llm.corpora import make_docs_df, make_corpus_with_duplicates
from tests.support.compare import assert_rows


@settings(deadline=None)
@given(st.integers(0, 2**32), st.integers(1, 6), st.sampled_from([1, 2, 5, 13, 50]))
def test_fingerprints_are_equal_iff_windows_are_equal(seed, alphabet_size, width):
    rng = np.random.default_rng(seed)
    text = rng.integers(0, alphabet_size, 300).repeat(rng.geometric(0.7, 300))
    text = np.concatenate([text, text[40:150], text[7:99]])
    starts = np.arange(len(text) - width + 1)
    fingerprints = list(
        zip(
            *fingerprint_windows(
                mix64((text + seed + 1).view(np.uint64)), starts, width
            )
        )
    )
    windows = [tuple(text[start : start + width]) for start in starts]
    assert (
        len(set(zip(fingerprints, windows)))
        == len(set(fingerprints))
        == len(set(windows))
    )


@pytest.mark.parametrize(
    ("window", "block_bytes"), [(13, 20_000), (2, 50_000), (50, 2**22)]
)
def test_remove_repeated_words_matches_brute_force(spark, window, block_bytes):
    rows = make_corpus_with_duplicates(seed=window)
    deduped_df = remove_repeated_words(make_docs_df(spark, rows), window, block_bytes)
    assert_rows(deduped_df, brute_force.find_repeated_words(rows, window))


def test_windows_are_matched_only_against_original_text_of_smaller_ids(spark):
    rows = [(3, "c d e x"), (2, "a b c d e"), (1, "a b c\ta b c"), (4, "A b c")]
    expected = [(1, "a b c a b c"), (2, "d e"), (3, "x"), (4, "A b c")]
    assert_rows(
        remove_repeated_words(make_docs_df(spark, rows), 3).select("doc_id", "text"),
        expected,
    )


def test_empty_input_returns_no_rows(spark):
    assert_rows(remove_repeated_words(make_docs_df(spark, [])), [])
