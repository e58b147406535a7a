"""Tests for factorisation machine margins and gradients, and held-out quality model accuracy."""

import random
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyshire.llm.arrays import lengths_to_offsets
from tallyshire.llm.factorisation import FactorisationMachine, SparseRows
from tallyshire.llm.quality import fit_quality_model
from tests.llm.corpora import (
    make_docs_df,
    make_labels_df,
    collect_by_doc_id,
    generate_words,
)
from tests.support.compare import assert_rows, collect_rows


@pytest.fixture
def problem():
    rng = np.random.default_rng(0)
    dense = rng.normal(size=(6, 9)) * (rng.random((6, 9)) < 0.7)
    sparse = SparseRows(
        np.nonzero(dense)[1],
        dense[dense != 0],
        lengths_to_offsets((dense != 0).sum(axis=1)),
    )
    return dense, sparse, rng.normal(size=(4, 9))


def make_factorisation_machine(parameters):
    return FactorisationMachine(parameters[0], parameters[1:])


def test_linear_time_margin_matches_pairwise_sum(problem):
    dense, sparse, parameters = problem
    weights, factors = model = make_factorisation_machine(parameters)
    pairs = list(combinations(range(9), 2))
    expected = [
        x @ weights + sum(factors[:, i] @ factors[:, j] * x[i] * x[j] for i, j in pairs)
        for x in dense
    ]
    assert model.margins(sparse)[0] == pytest.approx(expected)


def test_log_loss_gradient_matches_finite_differences(problem):
    _, sparse, parameters = problem
    labels = np.arange(6) % 2

    def log_loss(theta):
        margins, _ = make_factorisation_machine(theta).margins(sparse)
        return np.mean(np.logaddexp(0, margins) - labels * margins)

    deltas = 1e-6 * np.eye(parameters.size).reshape(-1, *parameters.shape)
    numerical_gradient = [
        (log_loss(parameters + delta) - log_loss(parameters - delta)) / 2e-6
        for delta in deltas
    ]
    assert make_factorisation_machine(parameters).gradient(
        sparse, labels
    ).ravel() == pytest.approx(numerical_gradient, abs=1e-6)


def test_detects_low_quality_text_in_held_out_and_edge_case_rows(spark):
    # Every fourth text is deliberately corrupted with one of these synthetic transformations.
    corruptions = (
        lambda words: " | ".join(words),
        lambda words: "!! ".join(words).upper(),
        lambda words: " ".join(word for word in words[::10] for _ in range(10)),
    )
    rng = random.Random(0)
    rows = [
        (
            i,
            (" ".join if i % 4 else corruptions[i % 3])(
                generate_words(rng, rng.randint(30, 300))
            ),
        )
        for i in range(600)
    ]
    corrupted_tail_text = " ".join(generate_words(rng, 5000)) + corruptions[0](
        generate_words(rng, 200_000)
    )
    edge_case_rows = [
        (-1, None),
        (-2, ""),
        (-3, corrupted_tail_text),
        (None, rows[1][1]),
        rows[2],
    ]
    docs_df = make_docs_df(spark, rows + edge_case_rows)
    labels_df = make_labels_df(
        spark, [(i, int(i % 4 > 0)) for i in range(400)] + [(None, 1), (5, None)]
    )
    scored_df = fit_quality_model(docs_df, labels_df, max_examples=300).score(docs_df)

    scores = collect_by_doc_id(scored_df, "score")
    assert scored_df.count() == len(rows + edge_case_rows)
    assert all((scores[i] >= 0.5) == (i % 4 > 0) for i in range(400, 600))
    assert (
        0 <= scores[-1] == scores[-2] <= 1
        and scores[-3] < 0.5
        and scores[None] == scores[1]
    )


def test_learns_interactions_between_words_and_metadata(spark):
    docs_df = make_docs_df(spark, [(i, ("left", "move")[i % 2]) for i in range(200)])
    docs_df = docs_df.withColumn("genre", F.when(F.col("doc_id") % 4 < 2, "code"))
    labels = [(i, int(i % 4 in (0, 3))) for i in range(200)]
    model = fit_quality_model(
        docs_df, make_labels_df(spark, labels[:100]), metadata=["genre"]
    )
    assert_rows(model.score(docs_df).selectExpr("doc_id", "int(score > 0.5)"), labels)


def test_model_without_labels_scores_one_half_and_handles_empty_input(spark):
    docs_df = make_docs_df(spark, [(1, "some text")])
    empty_df = make_docs_df(spark, [])
    model = fit_quality_model(empty_df, make_labels_df(spark, []))
    assert (
        collect_rows(model.score(docs_df)),
        collect_rows(model.score(empty_df)),
    ) == ([(1, 0.5)], [])
