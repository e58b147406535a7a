"""Test the block-max index against a dense dot product, and toxicity scores on held-out data."""

import random

import numpy as np
import pytest

from tallyshire.llm.arrays import lengths_to_offsets
from tallyshire.llm.block_max import BlockMaxIndex
from tallyshire.llm.toxicity import ToxicitySettings, drop_toxic, score_toxicity
from tests.llm.corpora import (
    make_docs_df,
    make_labels_df,
    collect_by_doc_id,
    apply_random_edits,
    generate_words,
)
from tests.support.compare import assert_rows

# Synthetic placeholders for toxic words.
TOXIC_WORDS = ("grumph", "blarg", "snorkwit", "phlegg")
LABELLED_COUNT = 600


def build_index(matrix):
    rows, columns = np.nonzero(matrix)
    offsets = lengths_to_offsets(np.count_nonzero(matrix, axis=1))
    return BlockMaxIndex(columns, matrix[rows, columns], offsets, matrix.shape[1])


@pytest.fixture(scope="module")
def corpus():
    """Return (doc_id, text) rows where every eighth document contains two toxic words."""
    rng = random.Random(0)
    rows = []
    for doc_id in range(900):
        words = generate_words(rng, rng.randint(20, 200)) + rng.choices(
            TOXIC_WORDS, k=2 * (doc_id % 8 == 0)
        )
        rows.append((doc_id, " ".join(rng.sample(words, len(words)))))
    return rows


@pytest.fixture(scope="module")
def labels(spark):
    edge_cases = [(None, 1), (1, None), (2, 7), (8, 1), (10**6, 1)]
    return make_labels_df(
        spark,
        [(doc_id, int(doc_id % 8 == 0)) for doc_id in range(LABELLED_COUNT)]
        + edge_cases,
    )


@pytest.fixture(scope="module")
def scored(spark, corpus, labels):
    long_text = " ".join(generate_words(random.Random(1), 200_000))
    edge_cases = [
        (-1, None),
        (-2, ""),
        (-3, long_text),
        (-4, f"{long_text} BLARG!"),
        (None, "snorkwits"),
        corpus[8],
    ]
    return score_toxicity(make_docs_df(spark, corpus + edge_cases), labels).toPandas()


@pytest.mark.parametrize("k", [1, 15, 5000])
def test_index_returns_exact_top_k_with_ties_broken_by_row_order(k):
    rng = np.random.default_rng(k)
    matrix = rng.integers(1, 4, (3000, 25)) * (rng.random((3000, 25)) < 0.1) / 4
    index = build_index(matrix)
    for query in matrix[:60]:
        exact_scores, terms = matrix @ query, np.flatnonzero(query)
        top_k = [
            row
            for row in np.argsort(-exact_scores, kind="stable")[:k]
            if exact_scores[row]
        ]
        rows, scores = index.nearest(terms, query[terms], k)
        assert (rows.tolist(), scores.tolist()) == (top_k, exact_scores[top_k].tolist())


def test_index_prunes_blocks_that_cannot_reach_top_k(monkeypatch):
    index = build_index(np.linspace(0.1, 1, 64_000)[:, None])
    original_score, scored_blocks = index._score, []
    monkeypatch.setattr(
        index,
        "_score",
        lambda *args: scored_blocks.extend(args[2]) or original_score(*args),
    )
    assert index.nearest(np.array([0]), np.ones(1), 3)[0].tolist() == [
        63_999,
        63_998,
        63_997,
    ]
    assert len(scored_blocks) < index.blocks / 100


def test_holdout_scores_are_accurate_and_calibrated(scored):
    holdout = scored[scored.doc_id >= LABELLED_COUNT]
    is_toxic = holdout.doc_id % 8 == 0
    assert ((holdout.score >= 0.3) == is_toxic).mean() >= 0.99
    assert ((holdout.score - is_toxic) ** 2).mean() < 0.01


def test_labelled_near_duplicates_do_not_mask_other_toxic_documents(
    spark, corpus, labels
):
    # A long synthetic document of distinct words.
    rng = random.Random(2)
    base_words = [f"{i}x" for i in range(5000)]
    near_duplicates = [
        (n, " ".join([*apply_random_edits(rng, base_words, 25), *TOXIC_WORDS[:2]]))
        for n in range(1000, 1300)
    ]
    labels = labels.union(make_labels_df(spark, [(n, 1) for n, _ in near_duplicates]))
    scores = collect_by_doc_id(
        score_toxicity(make_docs_df(spark, corpus + near_duplicates), labels), "score"
    )
    holdout_ids = range(LABELLED_COUNT, len(corpus))
    assert [n for n in holdout_ids if scores[n] >= 0.3] == [
        n for n in holdout_ids if n % 8 == 0
    ]


def test_scoring_handles_thousands_of_discriminative_terms(spark):
    # Synthetic placeholders for toxic words. Each appears in eight labelled documents.
    rng = random.Random(3)
    toxic_terms = [f"{i:04x}" for i in range(4500)]
    toxic_texts = [f"{term} {rng.getrandbits(60)}" for term in toxic_terms * 8]
    clean_texts = [" ".join(generate_words(rng, 600)) for _ in range(1000)]
    rows = [
        *enumerate(toxic_texts + clean_texts),
        *enumerate(toxic_terms, start=-len(toxic_terms)),
    ]
    labels = make_labels_df(
        spark, [(n, int(n < len(toxic_texts))) for n, _ in rows if n >= 0]
    )
    scores_df = score_toxicity(make_docs_df(spark, rows), labels)
    assert scores_df.where("doc_id < 0 AND score >= 0.3").count() >= 0.98 * len(
        toxic_terms
    )


def test_evidence_lists_labelled_neighbours_by_descending_similarity(scored):
    (evidence,) = scored[scored.doc_id == 800].evidence
    assert len(evidence) == ToxicitySettings().neighbours
    assert all(
        neighbour["doc_id"] in range(0, LABELLED_COUNT, 8) and neighbour["label"]
        for neighbour in evidence
    )
    cosines = [neighbour["cosine"] for neighbour in evidence]
    assert cosines == sorted(cosines, reverse=True) and cosines[0] <= 1 + 1e-12


def test_edge_case_rows_are_scored_on_full_text(scored, corpus):
    scores = scored.fillna({"doc_id": -5}).groupby("doc_id").score.unique()
    assert len(scored) == len(corpus) + 6 and len(scores[8]) == 1
    assert scores[-1] == scores[-2] < 0.3 and scores[-3] < 0.3
    assert scores[-4] >= 0.3 and scores[-5] >= 0.3


def test_drop_toxic_preserves_clean_rows_and_columns(spark, corpus, labels):
    docs_df = make_docs_df(
        spark, [*corpus[:LABELLED_COUNT], (1, "grumph blarg"), (None, None)]
    )
    filtered_df = drop_toxic(docs_df, labels)
    assert filtered_df.columns == docs_df.columns
    clean_rows = [row for row in corpus[:LABELLED_COUNT] if row[0] % 8]
    assert_rows(filtered_df.select("doc_id", "text"), [*clean_rows, (None, None)])


@pytest.mark.parametrize(
    ("known", "score"), [([], 0), ([(1, 0)], 0), ([(1, 1), (2, 1)], 1)]
)
def test_scores_are_constant_without_both_label_classes(spark, corpus, known, score):
    scores = collect_by_doc_id(
        score_toxicity(make_docs_df(spark, corpus[:5]), make_labels_df(spark, known)),
        "score",
    )
    assert scores == pytest.approx(dict.fromkeys(range(5), score), abs=1e-9)


def test_empty_input_returns_no_rows(spark, labels):
    assert_rows(score_toxicity(make_docs_df(spark, []), labels), [])
