"""Tests for nearest-neighbour search against brute-force inner-product search."""

import math

import numpy as np
import pytest

from tallyshire.llm.neighbours import build_index, measure_recall, search_index
from tallyshire.llm.small_world import build_graph
from tests.llm.corpora import with_conflicting_columns
from tests.support.compare import assert_rows, collect_rows


def make_vectors_df(spark, rows):
    df = spark.createDataFrame(rows, "vec_id bigint, embedding array<double>")
    return with_conflicting_columns(df)


def brute_force_knn(matrix, query_ids, k):
    for query_id in query_ids:
        scores = (matrix * matrix[query_id]).sum(axis=1)
        ranked_ids = [
            vec_id
            for vec_id in np.argsort(-scores, kind="stable").tolist()
            if vec_id != query_id
        ]
        yield from (
            (query_id, rank, vec_id, scores[vec_id])
            for rank, vec_id in enumerate(ranked_ids[:k], 1)
        )


def test_graph_layers_shrink_and_nodes_have_distinct_neighbours_within_layer():
    points = np.random.default_rng(0).normal(size=(1000, 8)).astype(np.float32)
    layers = build_graph(
        points / np.linalg.norm(points, axis=1, keepdims=True), 8, 32
    ).layers()
    assert [layer.shape for layer in layers] == [(1000, 16), (125, 8), (15, 8)]
    for layer in layers:
        for node, slots in enumerate(layer.tolist()):
            neighbours = [neighbour for neighbour in slots if neighbour >= 0]
            assert 0 < len(neighbours) == len(set(neighbours) - {node}) and max(
                neighbours
            ) < len(layer)


def test_recall_with_varying_norms_tight_cluster_and_duplicates(spark):
    rng = np.random.default_rng(0)
    matrix = rng.normal(size=(4500, 32)) * rng.uniform(0.5, 2, (4500, 1))
    matrix[::3] = matrix[0]
    matrix[1::9] = matrix[1] + rng.normal(0, 0.02, (500, 32))
    vectors_df = make_vectors_df(spark, list(enumerate(matrix.tolist())))
    index = build_index(vectors_df, shard_size=2000)
    queries_df = vectors_df.filter("vec_id % 20 = 0")
    expected = list(brute_force_knn(matrix, range(0, 4500, 20), 20))

    assert_rows(search_index(index, queries_df, 20, beam=None), expected)
    actual = collect_rows(search_index(index, queries_df, 20))
    assert [row[:2] for row in actual] == [row[:2] for row in expected]
    assert all(
        score == pytest.approx(matrix[a] @ matrix[b], 1e-12)
        for a, _, b, score in actual
    )
    recall = len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )
    assert measure_recall(index, queries_df, 20) == pytest.approx(recall)
    assert recall >= 0.95


def test_ignores_invalid_vectors_and_breaks_ties_by_smaller_id(spark):
    valid_rows = [
        (1, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        *[(2, [2.0, -5.0])] * 2,
        (4, [-1.0, 0.0]),
    ]
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    edge_case_rows = [
        (None, [9.0, 9.0]),
        (5, [3.0]),
        (6, [2.0]),
        *enumerate(invalid_vectors, 10),
    ]
    vectors_df = make_vectors_df(spark, valid_rows + edge_case_rows)
    result_df = search_index(
        build_index(vectors_df, 4), vectors_df.filter("vec_id = 1 OR vec_id > 5"), 20
    )
    assert_rows(
        result_df, [(1, 1, 2, 2.0), (1, 2, 3, 2.0), (1, 3, 4, -1.0), (6, 1, 5, 6.0)]
    )


@pytest.mark.parametrize("rows", [[], [(1, [1.0])]])
def test_search_without_candidates_returns_no_rows(spark, rows):
    index = build_index(make_vectors_df(spark, rows))
    assert_rows(search_index(index, make_vectors_df(spark, [(1, [1.0])]), 5), [])
