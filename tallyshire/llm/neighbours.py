"""Approximate nearest-neighbour search by inner product, with one HNSW graph per shard.

Vectors are hash-partitioned into evenly sized shards, so clusters and duplicates cause no skew.
The index is a DataFrame with one row of flat arrays per shard, which can be saved as Parquet and
reused. Queries are replicated to every shard and searched in batches. The per-shard results are
merged by a top-k window, which Spark applies both before and after the shuffle.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyshire.llm.arrays import (
    lengths_to_offsets,
    from_list_array,
    concat_ranges,
    find_runs,
    to_list_array,
)
from tallyshire.llm.small_world import SEARCH_BATCH_SIZE, HnswGraph, build_graph
from tallyshire.runtime import materialise_as_table

_INDEX_SCHEMA = """
    shard int, dimension int, degree int, vectors array<double>, neighbours array<int>,
    ids array<bigint>, id_bounds array<bigint>"""


def build_index(
    vectors: DataFrame, shard_size: int = 8192, degree: int = 16, beam: int = 64
) -> DataFrame:
    """Index every valid row of ``vectors`` (vec_id, embedding); other columns are ignored.

    A row is skipped if its id is null, or its vector is null, all zeros, or contains a null or
    non-finite value. Duplicate rows are dropped. Identical vectors share a node, which lists their
    ids, and vectors of different dimensions go into separate graphs.
    """
    if degree < 2:
        raise ValueError("degree must be at least 2")
    num_shards = vectors.count() // shard_size + 1
    shard = F.pmod(F.xxhash64("vec_id", "embedding"), F.lit(num_shards)).cast("int")
    sharded_df = (
        _filter_valid_vectors(vectors)
        .distinct()
        .withColumn("shard", shard)
        .repartitionById(num_shards, "shard")
    )
    groups = sharded_df.groupBy("shard", "dimension")
    index = groups.applyInArrow(
        lambda group: _build_shard(degree, beam, group), _INDEX_SCHEMA
    )
    return materialise_as_table(index)


def search_index(
    index: DataFrame, queries: DataFrame, k: int, beam: int | None = 96
) -> DataFrame:
    """Return the top ``k`` neighbours found for each valid query: query_id, rank, vec_id, score.

    ``score`` is the inner product of the original vectors in double precision, and ties go to the
    smaller id. A query never matches its own id or vectors of a different dimension. A wider
    ``beam`` improves recall; None runs an exact brute-force search.
    """
    num_shards = (index.agg(F.max("shard")).first()[0] or 0) + 1
    all_shards = F.explode(F.sequence(F.lit(0), F.lit(num_shards - 1)))
    replicated_queries = (
        _filter_valid_vectors(queries).distinct().withColumn("shard", all_shards)
    )
    candidates_df = (
        index.unionByName(replicated_queries, allowMissingColumns=True)
        .repartitionById(num_shards, "shard")
        .sortWithinPartitions("shard", "dimension", F.asc_nulls_first("vec_id"))
        .mapInArrow(
            partial(_search_shards, k, beam),
            "query_id bigint, vec_id bigint, score double",
        )
    )
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    )
    return candidates_df.select(
        "query_id", rank.alias("rank"), "vec_id", "score"
    ).filter(F.col("rank") <= k)


def measure_recall(
    index: DataFrame, queries: DataFrame, k: int, beam: int = 96
) -> float:
    """Return the recall@k of `search_index`, or 1 if there are no true neighbours."""
    approx_df = search_index(index, queries, k, beam).selectExpr(
        "query_id", "vec_id", "1 AS hit"
    )
    exact_df = search_index(index, queries, k, None).join(
        approx_df, ["query_id", "vec_id"], "left"
    )
    return exact_df.selectExpr(
        "coalesce(try_divide(count(hit), count(*)), 1.0D)"
    ).first()[0]


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    typed_df = vectors.select(
        F.col("vec_id").cast("bigint"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_valid = (
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return typed_df.filter(is_valid).withColumn("dimension", F.size("embedding"))


def _normalize_vectors(vectors: np.ndarray) -> np.ndarray:
    """Scale vectors to unit norm.

    Building the graph on unit vectors keeps low-norm vectors reachable; by raw inner product they
    would not be any node's nearest neighbour.
    """
    scaled = vectors / np.abs(vectors).max(axis=1, keepdims=True)
    return (scaled / np.linalg.norm(scaled, axis=1, keepdims=True)).astype(np.float32)


def _build_shard(degree: int, beam: int, rows: pa.Table) -> pa.Table:
    rows = rows.sort_by("vec_id")
    vectors = from_list_array(rows["embedding"])[0].reshape(len(rows), -1)
    unique_vectors, inverse = np.unique(vectors, axis=0, return_inverse=True)
    order = np.random.default_rng(0).permutation(len(unique_vectors))
    unique_vectors = unique_vectors[order]
    node_idx = np.argsort(order)[inverse]
    arrays = {
        "vectors": unique_vectors.ravel(),
        "neighbours": build_graph(
            _normalize_vectors(unique_vectors), degree, beam
        ).neighbours,
        "ids": rows["vec_id"].to_numpy()[np.argsort(node_idx, kind="stable")],
        "id_bounds": lengths_to_offsets(np.bincount(node_idx)),
    }
    return pa.table(
        {"shard": rows["shard"][:1], "dimension": rows["dimension"][:1]}
        | {"degree": pa.array([degree], pa.int32())}
        | {
            name: to_list_array(values, [0, len(values)])
            for name, values in arrays.items()
        }
    )


class _Shard:
    """One index row, deserialised for searching."""

    def __init__(self, row: pa.RecordBatch) -> None:
        vectors, neighbours, self.ids, self.id_bounds = (
            from_list_array(row[name])[0]
            for name in ("vectors", "neighbours", "ids", "id_bounds")
        )
        self.vectors = vectors.reshape(-1, row["dimension"][0].as_py())
        points = (self.vectors / np.abs(self.vectors).max()).astype(np.float32)
        self.graph = HnswGraph(points, neighbours, row["degree"][0].as_py())

    def nearest(
        self, query_batch: pa.RecordBatch, k: int, beam: int | None
    ) -> pa.RecordBatch:
        queries = from_list_array(query_batch["embedding"])[0].reshape(
            len(query_batch), -1
        )
        query_idx, node_idx = self._candidates(queries, k + 1, beam)
        # Sum row by row so that identical vectors get bit-identical scores in every shard.
        score = (queries[query_idx] * self.vectors[node_idx]).sum(axis=1)

        ids_per_node = np.minimum(np.diff(self.id_bounds)[node_idx], k + 1)
        query_idx = query_idx.repeat(ids_per_node)
        score = score.repeat(ids_per_node)
        query_id = query_batch["vec_id"].to_numpy()[query_idx]
        vec_id = self.ids[concat_ranges(self.id_bounds[node_idx], ids_per_node)]
        order = np.lexsort((vec_id, -score, query_idx))
        order = order[(vec_id != query_id)[order]]
        starts, counts = find_runs(query_idx[order])
        top_k = order[concat_ranges(starts, np.minimum(counts, k))]
        return pa.record_batch(
            {"query_id": query_id, "vec_id": vec_id, "score": score}
        ).take(top_k)

    def _candidates(
        self, queries: np.ndarray, min_candidates: int, beam: int | None
    ) -> tuple:
        if beam is None:
            scores = queries @ self.vectors.T
            return np.nonzero(
                scores >= np.sort(scores, axis=1)[:, -min_candidates:][:, :1]
            )
        nodes = self.graph.search(
            _normalize_vectors(queries), max(beam, min_candidates)
        )
        return np.nonzero(nodes >= 0)[0], nodes[nodes >= 0]


def _search_shards(
    k: int, beam: int | None, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Search a partition's shards. Each graph row must be sorted directly before its queries."""
    graph_key = shard = None
    for batch in batches:
        keys = batch["shard"].to_numpy(), batch["dimension"].to_numpy()
        is_graph = np.asarray(batch["vec_id"].is_null())
        for start, length in zip(*find_runs(*keys, is_graph)):
            group = batch.slice(start, length)
            key = (keys[0][start], keys[1][start])
            if is_graph[start]:
                graph_key, shard = key, _Shard(group)
            elif key == graph_key:
                for offset in range(0, length, SEARCH_BATCH_SIZE):
                    yield shard.nearest(group.slice(offset, SEARCH_BATCH_SIZE), k, beam)
