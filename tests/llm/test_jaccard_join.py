"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random

import numpy as np
import pytest

from tallyshire.llm import jaccard_join, sparse_product
from tallyshire.llm.arrays import lengths_to_offsets
from tallyshire.llm.jaccard_join import drop_near_duplicates, jaccard_components
from tests.llm import brute_force
from tests.llm.corpora import (
    make_docs_df,
    apply_random_edits,
    generate_words,
    make_corpus_with_duplicates,
)
from tests.support.compare import assert_rows
from tests.support.spark import LARGE_DATA_SETTINGS, settings

RESULT_COLUMNS = ("doc_id", "n_shingles", "n_links", "component_id")


def test_count_overlaps_matches_matmul_with_dense_and_sparse_panels(monkeypatch):
    monkeypatch.setattr(sparse_product, "_DENSE_CELLS", 1000)
    monkeypatch.setattr(sparse_product, "_SPARSE_PAIRS", 100)
    rng = np.random.default_rng(0)
    left, right = (
        rng.random((n_rows, 300)) < np.linspace(0, 0.7, 300) ** 3 for n_rows in (70, 50)
    )
    csr_inputs = (
        (np.nonzero(matrix)[1], lengths_to_offsets(matrix.sum(axis=1)))
        for matrix in (left, right)
    )
    assert (
        sparse_product.count_overlaps(*csr_inputs) == left.astype(int) @ right.T
    ).all()


def test_matches_brute_force_when_groups_span_many_blocks(spark):
    rows = make_corpus_with_duplicates(seed=0)
    with settings(spark, LARGE_DATA_SETTINGS):
        result_df = jaccard_components(
            make_docs_df(spark, rows), 4, 0.85, True, 20_000, block_entries=5000
        )
        assert_rows(
            result_df.select(*RESULT_COLUMNS),
            brute_force.find_jaccard_components(rows, 4, "0.85"),
        )


@pytest.mark.parametrize(("n", "threshold"), [(1, "0.8"), (2, "0.3")])
def test_matches_brute_force_for_short_texts_at_threshold_boundary(spark, n, threshold):
    rng = random.Random(n)
    rows = [(i, " ".join(rng.choices("abcdefghijklmn", k=i % 12))) for i in range(300)]
    result_df = jaccard_components(
        make_docs_df(spark, rows), n, float(threshold), True, 2000, 15_000
    )
    assert_rows(
        result_df.select(*RESULT_COLUMNS),
        brute_force.find_jaccard_components(rows, n, threshold),
    )


def test_skipping_already_connected_pairs_preserves_components(spark):
    rng = random.Random(5)
    rows = [(i, " ".join(rng.sample("abcdefghijklmnop", 8))) for i in range(900)]
    result_df = jaccard_components(
        make_docs_df(spark, rows), 1, 0.75, block_entries=20_000
    )
    expected = [
        (row[0], row[3]) for row in brute_force.find_jaccard_components(rows, 1, "0.75")
    ]
    assert_rows(result_df.select("doc_id", "component_id"), expected)


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    rng = random.Random(0)
    tile_count = spark.sparkContext.accumulator(0)
    base_doc = generate_words(rng, 400)
    original_multiply = jaccard_join._multiply
    monkeypatch.setattr(
        jaccard_join,
        "_multiply",
        lambda *args: tile_count.add(1) or original_multiply(*args),
    )
    docs_df = make_docs_df(
        spark,
        [(i, " ".join(apply_random_edits(rng, base_doc, 2))) for i in range(3000)],
    )
    result_df = jaccard_components(docs_df, block_entries=45_000)
    assert_rows(
        result_df.select("component_id", "component_size").distinct(), [(0, 3000)]
    )
    # The 3,000 rows form 60 blocks, giving 1,830 block pairs in each group that contains all rows.
    assert tile_count.value < 600


def test_drop_near_duplicates_keeps_one_row_per_component_and_all_empty_texts(spark):
    chain_rows = [(10 + i, " ".join(map(str, range(i, i + 14)))) for i in range(6)]
    other_rows = [
        (1, "twice"),
        (1, "twice"),
        (None, "Twice"),
        (2, ""),
        (3, ""),
        (4, None),
        (10, "too"),
    ]
    docs_df = make_docs_df(spark, chain_rows + other_rows)
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    expected = [chain_rows[0], (1, "twice"), (2, ""), (3, ""), (4, None), (10, "too")]
    assert_rows(deduped_df.select("doc_id", "text"), expected)


def test_empty_input_returns_no_rows(spark):
    assert_rows(jaccard_components(make_docs_df(spark, [])), [])
