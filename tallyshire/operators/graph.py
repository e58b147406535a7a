"""Connected components and nearest sources in an undirected graph with string node ids.

Advancing one hop per Spark job would take as many jobs as the longest path has edges. Instead,
each task solves bounded-size blocks of edges locally, leaving only cross-block work for the next
iteration. Every iteration is materialised, so losing an executor repeats at most one of them.
"""

import hashlib
import heapq
from collections import defaultdict
from collections.abc import Iterator
from functools import partial
from itertools import islice

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.runtime import (
    materialise,
    materialise_as_table,
    new_run_folder,
    register_pickle_by_value,
)
from tallyshire.sources.keyed_table import KeyedTable

register_pickle_by_value(__name__)

EDGES_PER_BLOCK = 50_000

_LABELS_SCHEMA = "node string, hops int, source string"


def connected_components(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Add a ``component`` column holding a representative node of each connected component.

    ``nodes`` has the column ``node``, and ``edges`` has ``node`` and ``neighbour``. Each iteration
    assigns new pseudo-random ranks and contracts every node into the lowest-ranked node connected
    to it within any block. The graph therefore shrinks by a constant factor regardless of how its
    edges are partitioned (Łącki, Mirrokni and Włodarczyk, "Connected Components at Scale via Local
    Contractions", 2018).
    """
    root_mappings = []
    while True:
        edges = materialise_as_table(edges.where("node != neighbour").distinct())
        num_blocks = -(-edges.count() // EDGES_PER_BLOCK)
        if not num_blocks:
            break
        local_roots = edges.coalesce(num_blocks).mapInPandas(
            partial(_find_local_roots, len(root_mappings)),
            "node string, root string, rank bigint",
        )
        if num_blocks == 1:
            root_mappings.append(materialise_as_table(local_roots))
            break
        roots = materialise(
            local_roots.groupBy("node").agg(F.min_by("root", "rank").alias("root"))
        )
        root_mappings.append(roots)
        edges = _replace_with_roots(
            _replace_with_roots(edges, "node", roots), "neighbour", roots
        )

    # Compose the mappings starting from the smallest graph to keep each join as small as possible.
    while len(root_mappings) > 1:
        last_mapping = root_mappings.pop()
        root_mappings[-1] = _replace_with_roots(root_mappings[-1], "root", last_mapping)
    labelled = nodes.withColumn("component", F.col("node"))
    return (
        _replace_with_roots(labelled, "component", root_mappings[0])
        if root_mappings
        else labelled
    )


def find_nearest_sources(sources: DataFrame, edges: DataFrame) -> DataFrame:
    """Return each reachable ``node`` with its nearest ``source`` and the distance in ``hops``.

    Ties go to the smallest source id. ``sources`` has the column ``node``; ``edges`` has ``node``
    and ``neighbour`` and must list each edge in both directions.

    Edges are range-partitioned by node id into evenly sized blocks. Each iteration searches only
    the blocks with updated labels, so the iteration count depends on how often a shortest path
    crosses blocks. This is low when nearby nodes have similar ids, and never exceeds the path's
    hop count. Only improved labels are upserted.
    """
    edges = materialise(edges)
    blocks = edges.repartitionByRange(
        edges.count() // EDGES_PER_BLOCK + 1, "node", "neighbour"
    )
    blocks = materialise(blocks.withColumn("block", F.spark_partition_id()))
    node_blocks = blocks.select("node", "block").distinct()

    spark = edges.sparkSession
    labels = KeyedTable(spark, new_run_folder(spark), _LABELS_SCHEMA, ["node"])
    labels.upsert(sources.selectExpr("node", "0 AS hops", "node AS source").distinct())
    frontier = labels.read().join(node_blocks, "node")
    while not (frontier := materialise(frontier)).isEmpty():
        active_edges = blocks.join(
            frontier.select("block").distinct(), "block", "left_semi"
        )
        active_edges = active_edges.selectExpr(
            "node AS start", "neighbour", "block AS edge_block"
        )
        candidates = materialise(
            frontier.groupBy("block")
            .cogroup(active_edges.groupBy("edge_block"))
            .applyInPandas(_propagate_block_labels, f"{_LABELS_SCHEMA}, finder int")
        )
        # Existing labels have a null "finder", which sorts first, so they win ties with candidates.
        improved = materialise_as_table(
            candidates.unionByName(
                labels.read(matching=candidates), allowMissingColumns=True
            )
            .groupBy("node")
            .agg(F.min(F.struct("hops", "source", "finder")).alias("best"))
            .select("node", "best.*")
            .where("finder IS NOT NULL")
        )
        labels.upsert(improved)
        frontier = (
            improved.join(node_blocks, "node").where("finder != block").drop("finder")
        )
    return labels.read()


def _replace_with_roots(df: DataFrame, column: str, roots: DataFrame) -> DataFrame:
    """Replace each node in ``column`` with its root, leaving unmapped nodes unchanged."""
    joined = df.join(
        roots.selectExpr(f"node AS {column}", "root AS _root"), column, "left"
    )
    return joined.withColumn(column, F.coalesce("_root", column)).select(*df.columns)


def _find_local_roots(
    seed: int, batches: Iterator[pd.DataFrame]
) -> Iterator[pd.DataFrame]:
    edges = (
        edge for batch in batches for edge in zip(batch["node"], batch["neighbour"])
    )
    while block := list(islice(edges, EDGES_PER_BLOCK)):
        yield _union_find_block(seed, block)


def _union_find_block(seed: int, edges: list[tuple[str, str]]) -> pd.DataFrame:
    """Run union-find on one block, rooting each set at the node of lowest pseudo-random rank."""
    parent = {node: node for edge in edges for node in edge}
    rank = {
        node: int.from_bytes(
            hashlib.blake2b(f"{seed} {node}".encode(), digest_size=7).digest()
        )
        for node in parent
    }

    def find_root(node: str) -> str:
        while parent[node] != node:
            parent[node] = parent[parent[node]]
            node = parent[node]
        return node

    for edge in edges:
        low_root, high_root = sorted(map(find_root, edge), key=rank.get)
        parent[high_root] = low_root
    roots = [(node, find_root(node), rank[find_root(node)]) for node in parent]
    return pd.DataFrame(roots, columns=["node", "root", "rank"])


def _propagate_block_labels(news: pd.DataFrame, edges: pd.DataFrame) -> pd.DataFrame:
    """Propagate the updated labels in ``news`` within one block, in (hops, source) order."""
    neighbours = defaultdict(list)
    for node, neighbour in zip(edges["start"], edges["neighbour"]):
        neighbours[node].append(neighbour)
    queue = sorted(zip(news["hops"], news["source"], news["node"]))
    visited = {}
    while queue:
        hops, source, node = label = heapq.heappop(queue)
        if visited.setdefault(node, label) is label:
            for neighbour in neighbours[node]:
                heapq.heappush(queue, (hops + 1, source, neighbour))
    candidates = pd.DataFrame(visited.values(), columns=["hops", "source", "node"])
    return candidates.assign(finder=news["block"].iloc[0])
