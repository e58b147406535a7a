"""An exact Jaccard similarity self-join on word n-grams, as a blocked sparse matrix product.

Multiplying the document-by-shingle matrix by its transpose gives all pairwise overlaps. Three
lossless optimizations keep the product small:

1. Frequency pruning. Shingles are counted across the corpus. Those that occur once contribute to
   no overlap, and a document with too few remaining for its size cannot reach the threshold.
2. Deduplication. Documents with the same size and remaining shingles are equivalent and collapse
   into one weighted row (a node). This handles any number of exact duplicates.
3. Prefix filtering. Two rows can only link if they share one of their rarest shingles, a prefix
   whose length depends on their size (Bayardo, Ma and Srikant, "Scaling Up All Pairs Similarity
   Search", 2007). They are compared only in the candidate group of such a shingle's leader row.

Large groups are split into blocks, and each tile (a pair of blocks) is a bounded unit of work. A
tile never emits all its matching pairs, only each row's link count and one row it is connected to.
Unless link counts are requested, a first pass compares each block only with its group's first
block. This connects most of a group of near-duplicates in linear time, and only the unresolved
rows are then compared with all blocks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyshire.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    from_binary_array,
    from_list_array,
    is_run_start,
    concat_ranges,
    offsets_to_row_indices,
    find_runs,
    to_list_array,
)
from tallyshire.llm.corpus import (
    KEY_COLUMNS,
    KEY_SCHEMA,
    select_keyed_texts,
    filter_by_keys,
    store,
    total_text_bytes,
)
from tallyshire.llm.exchange import (
    BLOCK_BYTES,
    Arrays,
    Parcels,
    run_exchange,
    assign_owners,
)
from tallyshire.llm.sparse_product import (
    IncidenceMatrix,
    find_component_roots,
    count_overlaps,
)
from tallyshire.llm.texts import iter_chunks, words
from tallyshire.operators.graph import connected_components
from tallyshire.operators.lookup import prepare_lookup

# Target number of entries per block, including a fixed overhead of _ROW_ENTRIES per row.
BLOCK_ENTRIES = 2**19
_ROW_ENTRIES = 512
# An entry packs the top 48 bits of a shingle hash with a 16-bit block row index or flagged count.
_LOW = np.uint64(0xFFFF)
_COUNTED = np.uint64(0x8000)
_TILE_KEY = ("leader", "low", "high")


def jaccard_components(
    docs: DataFrame,
    n: int = 5,
    threshold: float = 0.8,
    count_links: bool = False,
    block_bytes: int = BLOCK_BYTES // 2,
    block_entries: int = BLOCK_ENTRIES,
) -> DataFrame:
    """Cluster documents whose ``n``-word shingle sets have Jaccard similarity >= ``threshold``.

    Text is split on ASCII whitespace with A-Z lowercased, and a text with fewer than ``n`` words
    is a single shingle. For each row, returns its key, ``n_shingles``, ``component_id`` (the
    smallest ID in its connected component), ``component_size`` and ``is_first`` (whether it has
    the component's smallest key). ``count_links`` adds ``n_links``, at a cost quadratic in the
    size of a group of distinct near-duplicates. Null or wordless texts never link, even to each
    other. Duplicate rows link like any other copies, and null IDs sort last.
    """
    if n < 1 or not 0 < threshold <= 1:
        raise ValueError("n must be at least 1, and threshold above 0 and at most 1")
    least = Fraction(threshold).limit_denominator(10**6)
    count_exchange = _ShingleCountExchange(
        n, least, total_text_bytes(docs) // block_bytes + 1
    )
    shingled_df = store(
        run_exchange(select_keyed_texts(docs), count_exchange, block_bytes)
    )

    sort_key = F.struct(F.isnull("doc_id").alias("no_id"), *KEY_COLUMNS)
    node_aggs = [
        F.first(name).alias(name)
        for name in ("n_shingles", "n_shared", "shared", "prefix")
    ]
    rows = store(
        shingled_df.filter("node IS NOT NULL")
        .groupBy("node")
        .agg(F.count("*").alias("weight"), F.min(sort_key).alias("first"), *node_aggs)
    )
    linked_df = prepare_lookup(
        _find_linked_rows(rows, least, count_links, block_entries)
    )
    # Most documents have no node, and a null join key would skew them all into one partition.
    shingled_df = shingled_df.withColumn(
        "node", F.coalesce("node", F.concat_ws(" ", *KEY_COLUMNS))
    )
    return shingled_df.join(linked_df, "node", "left").select(
        *KEY_COLUMNS,
        "n_shingles",
        F.coalesce("first.doc_id", "doc_id").alias("component_id"),
        F.coalesce("component_size", F.lit(1)).alias("component_size"),
        (F.coalesce("first", sort_key) == sort_key).alias("is_first"),
        *([F.zeroifnull("n_links").alias("n_links")] if count_links else []),
    )


def drop_near_duplicates(
    docs: DataFrame, n: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep only the first row of each `jaccard_components` component, with all its columns."""
    duplicates_df = store(
        jaccard_components(docs, n, threshold).filter("component_size > 1")
    )
    canonical_df = filter_by_keys(docs, duplicates_df.filter("is_first"), "left_semi")
    return filter_by_keys(docs, duplicates_df, "left_anti").union(
        canonical_df.dropDuplicates(["doc_id", "text"])
    )


def _meets_threshold(
    overlap: Column | np.ndarray, size_sum: Column | np.ndarray, least: Fraction
):
    """Check in integer arithmetic that the Jaccard similarity reaches the threshold ``least``."""
    return overlap * (least.denominator + least.numerator) >= size_sum * least.numerator


@dataclass(frozen=True)
class _ShingleCountExchange:
    """Computes each document's shingle count and, if it can link, its shared shingles and prefix.

    A shingle that occurs once in a block is sent with its row index, which the reply returns if
    the shingle is shared. One that occurs more often is sent with its count, and its row indices
    stay in the block's local state.
    """

    n: int
    least: Fraction
    owners: int
    question_type = np.dtype("<u8")
    reply_type = np.dtype([("entry", "<u8"), ("total", "<u4")])
    schema = f"""{KEY_SCHEMA}, n_shingles bigint, n_shared bigint,
        node string, shared binary, prefix array<bigint>"""

    def ask(self, block: pa.RecordBatch) -> tuple[Arrays, Parcels]:
        shingle_sets = [
            _build_shingle_sets(chunk["text"], self.n) for chunk in iter_chunks([block])
        ]
        shingles, sizes = map(np.concatenate, zip(*shingle_sets))
        entries = np.sort(
            shingles & ~_LOW
            | offsets_to_row_indices(lengths_to_offsets(sizes)).view(np.uint64)
        )
        entries = entries[is_run_start(entries)]
        starts, counts = find_runs(entries >> 16)
        requests = entries[starts]
        is_repeated = counts > 1
        requests[is_repeated] = (
            requests[is_repeated] & ~_LOW
            | _COUNTED
            | (counts[is_repeated] - 1).view(np.uint64)
        )
        state = sizes, entries[is_repeated.repeat(counts)]
        return state, Parcels.by_owner(assign_owners(requests, self.owners), requests)

    def answer(
        self, requests: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        entries = np.sort(requests)
        starts, totals = find_runs(entries >> 16)
        extra_counts = np.where(entries & _COUNTED, entries & _COUNTED - 1, 0).view(
            np.int64
        )
        totals = (totals + np.add.reduceat(extra_counts, starts)).clip(max=2**32 - 1)
        shared = np.append(entries[starts[totals > 1]] >> 16, ~np.uint64(0))
        shared_idx = np.searchsorted(shared, requests >> 16)
        is_shared = shared[shared_idx] == requests >> 16
        replies = requests[is_shared], totals[totals > 1][shared_idx[is_shared]]
        return (
            np.rec.fromarrays(replies, self.reply_type),
            lengths_to_offsets(is_shared)[offsets],
        )

    def settle(self, keys: pa.Table, state: Arrays, replies: np.ndarray) -> pa.Table:
        (sizes, local_entries), is_count = state, replies["entry"] & _COUNTED > 0
        entries = np.append(replies["entry"][~is_count], local_entries)
        local_totals = replies["total"][is_count].repeat(
            find_runs(local_entries >> 16)[1]
        )
        totals = np.append(replies["total"][~is_count], local_totals)
        rows = (entries & _LOW).view(np.int64)
        shingles = (entries >> 16).view(np.int64)

        n_shared = np.bincount(rows, minlength=len(sizes))
        min_overlap = -(-sizes * self.least.numerator // self.least.denominator)
        n_prefix = np.where(sizes > 0, np.maximum(n_shared - min_overlap + 1, 0), 0)
        candidate_idx = np.flatnonzero(n_prefix[rows])
        shingles = shingles[
            candidate_idx[
                np.lexsort(
                    (
                        shingles[candidate_idx],
                        totals[candidate_idx],
                        rows[candidate_idx],
                    )
                )
            ]
        ]
        offsets = lengths_to_offsets(n_shared * (n_prefix > 0))

        nodes = [None] * len(sizes)
        shared = [None] * len(sizes)
        for row in np.flatnonzero(n_prefix):
            shared[row] = np.sort(shingles[offsets[row] : offsets[row + 1]]).tobytes()
            nodes[row] = xxhash.xxh3_128_hexdigest(shared[row], seed=int(sizes[row]))
        prefix = to_list_array(
            shingles[concat_ranges(offsets[:-1], n_prefix)],
            lengths_to_offsets(n_prefix),
        )
        node_columns = (
            pa.array(nodes, pa.string()),
            pa.array(shared, pa.binary()),
            prefix,
        )
        column_names = [
            *KEY_COLUMNS,
            "n_shingles",
            "n_shared",
            "node",
            "shared",
            "prefix",
        ]
        return pa.table([*keys.columns, sizes, n_shared, *node_columns], column_names)


def _build_shingle_sets(texts: pa.Array, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct shingle hashes, concatenated, and the count per text."""
    hashes, offsets = words(pc.ascii_lower(texts))
    # Zero-pad each text so that one with fewer than n words still yields a shingle.
    padded = np.insert(hashes, offsets[1:].repeat(n - 1), 0)
    rolling_hashes = padded[: len(padded) - n + 1]
    for shift in range(1, n):
        rolling_hashes = combine_hashes(
            rolling_hashes, padded[shift : shift + len(rolling_hashes)]
        )
    counts = np.maximum(np.diff(offsets) - n + 1, np.diff(offsets) > 0)
    shingles = rolling_hashes[
        concat_ranges(offsets[:-1] + (n - 1) * np.arange(len(counts)), counts)
    ]
    for text_shingles in np.split(shingles, np.cumsum(counts)):
        text_shingles.sort()
    is_distinct = is_run_start(
        shingles, offsets_to_row_indices(lengths_to_offsets(counts))
    )
    return shingles[is_distinct], np.diff(
        lengths_to_offsets(is_distinct)[lengths_to_offsets(counts)]
    )


def _find_linked_rows(
    rows: DataFrame, least: Fraction, count_links: bool, block_entries: int
) -> DataFrame:
    """Return each linked row's per-document link count and its component's size and first key."""

    def count_blocks(condition: Column) -> Column:
        entries = F.when(condition, F.col("n_shared") + _ROW_ENTRIES).otherwise(0)
        return F.ceil(F.sum(entries) / block_entries)

    def hash_to_block(n_blocks_expr: str) -> Column:
        return F.pmod(F.xxhash64("node"), F.expr(n_blocks_expr))

    members_df = _build_candidate_groups(rows, least)
    block_counts_df = store(
        members_df.groupBy("leader").agg(count_blocks(F.lit(True)).alias("blocks"))
    )
    blocked_df = members_df.join(prepare_lookup(block_counts_df), "leader").withColumn(
        "block", hash_to_block("blocks")
    )
    n_probe_blocks = F.col("blocks") if count_links else F.lit(1)
    links_df = _compute_links(
        blocked_df.withColumn("seekers", n_probe_blocks), rows, least
    )
    components_df = _assign_components(rows, links_df, least)

    if not count_links and not block_counts_df.filter("blocks > 1").isEmpty():
        flagged_df = store(
            _flag_unresolved_members(
                blocked_df.filter("blocks > 1").drop("blocks"), components_df, least
            )
        )
        n_probe_blocks = count_blocks(F.col("in_doubt"))
        n_resolved_blocks = count_blocks(~F.col("in_doubt"))
        block_counts_df = flagged_df.groupBy("leader").agg(
            n_probe_blocks.alias("seekers"),
            (n_probe_blocks + n_resolved_blocks).alias("blocks"),
        )
        resolved_block = F.col("seekers") + hash_to_block("blocks - seekers")
        blocked_df = flagged_df.join(
            prepare_lookup(block_counts_df.filter("seekers > 0")), "leader"
        ).withColumn(
            "block",
            F.when(F.col("in_doubt"), hash_to_block("seekers")).otherwise(
                resolved_block
            ),
        )
        if not (extra_links_df := _compute_links(blocked_df, rows, least)).isEmpty():
            components_df = _assign_components(
                rows, links_df.union(extra_links_df), least
            )

    component_stats_df = components_df.groupBy("component").agg(
        F.min("first").alias("first"), F.sum("weight").alias("component_size")
    )
    return components_df.select("node", "n_links", "component").join(
        prepare_lookup(component_stats_df), "component"
    )


def _build_candidate_groups(rows: DataFrame, least: Fraction) -> DataFrame:
    """Emit each row once per ``leader`` of its shared prefix shingles, with all its ``leaders``."""
    node_columns = "node", "n_shingles", "n_shared"
    postings_df = rows.select(*node_columns, F.explode("prefix").alias("shingle"))
    min_size = F.min("n_shingles")
    max_size = F.max("n_shingles")
    passes_size_filter = _meets_threshold(min_size, min_size + max_size, least)
    can_link = (F.count("*") > 2) | ((F.count("*") == 2) & passes_size_filter)
    leaders_df = postings_df.groupBy("shingle").agg(
        F.when(can_link, F.min(F.xxhash64("node"))).alias("leader")
    )
    candidates_df = postings_df.join(
        prepare_lookup(leaders_df.filter("leader IS NOT NULL")), "shingle"
    )
    members_df = store(
        candidates_df.groupBy(*node_columns).agg(
            F.collect_set("leader").alias("leaders")
        )
    )
    return members_df.withColumn("leader", F.explode("leaders"))


def _flag_unresolved_members(
    members_df: DataFrame, components_df: DataFrame, least: Fraction
) -> DataFrame:
    """Flag members that are outside their group's largest component and pass the size filter."""
    members_df = members_df.join(
        components_df.select("node", "component"), "node", "left"
    )
    component_stats_df = members_df.groupBy("leader", "component").agg(
        F.count("component").alias("count"), F.min("n_shingles").alias("smallest")
    )
    group_stats_df = component_stats_df.groupBy("leader").agg(
        F.max_by("component", "count").alias("main"),
        F.min("smallest").alias("smallest"),
    )
    is_outside_main = F.coalesce(F.col("component") != F.col("main"), F.lit(True))
    can_link = _meets_threshold(
        F.col("n_shared"), F.col("n_shingles") + F.col("smallest"), least
    )
    return members_df.join(prepare_lookup(group_stats_df), "leader").withColumn(
        "in_doubt", is_outside_main & can_link
    )


def _compute_links(
    blocked_df: DataFrame, rows: DataFrame, least: Fraction
) -> DataFrame:
    """Multiply each group's probe blocks (the first ``seekers``) with all of its ``blocks``."""
    partner_blocks = F.expr(
        "explode(sequence(0, if(block < seekers, blocks, seekers) - 1)) AS partner"
    )
    tiles_df = (
        blocked_df.join(rows.select("node", "weight", "shared"), "node")
        .select("*", partner_blocks)
        .withColumns(
            {"low": F.least("block", "partner"), "high": F.greatest("block", "partner")}
        )
        .select(
            *_TILE_KEY, "block", "node", "weight", "n_shingles", "shared", "leaders"
        )
        .repartition(*_TILE_KEY)
        .sortWithinPartitions(*_TILE_KEY)
    )
    schema = "node string, neighbour string, n_links bigint"
    return store(tiles_df.mapInArrow(partial(_multiply_tiles, least), schema))


def _multiply_tiles(
    least: Fraction, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_tile_slices() -> Iterator[tuple[tuple, pa.RecordBatch]]:
        for batch in batches:
            keys = [batch[name].to_numpy() for name in _TILE_KEY]
            for start, length in zip(*find_runs(*keys)):
                yield tuple(key[start] for key in keys), batch.slice(start, length)

    for key, slices in groupby(iter_tile_slices(), lambda pair: pair[0]):
        yield _multiply(
            pa.concat_batches([tile_slice for _, tile_slice in slices]), *key, least
        )


def _multiply(
    tile: pa.RecordBatch, leader: int, low: int, high: int, least: Fraction
) -> pa.RecordBatch:
    block_ids, sizes, weights = (
        tile[name].to_numpy() for name in ("block", "n_shingles", "weight")
    )
    shingles = from_binary_array(tile["shared"], np.int64)
    n_shared = np.diff(shingles[1])
    leaders, offsets = from_list_array(tile["leaders"])
    earlier_leaders = (
        leaders[leaders < leader],
        lengths_to_offsets(leaders < leader)[offsets],
    )

    left = np.flatnonzero(block_ids == low)
    right = np.flatnonzero(block_ids == high)
    size_sums = np.add.outer(sizes[left], sizes[right])
    is_linked = _meets_threshold(
        np.minimum.outer(n_shared[left], n_shared[right]), size_sums, least
    )
    if low == high:
        is_linked = np.triu(is_linked, 1)
    # Count a pair that appears in several groups only in the one with the smallest leader.
    if len(earlier_leaders[0]):
        is_linked &= (
            count_overlaps(
                _take_rows(earlier_leaders, left), _take_rows(earlier_leaders, right)
            )
            == 0
        )
    if is_linked.any():
        overlap = count_overlaps(
            _take_rows(shingles, left), _take_rows(shingles, right)
        )
        is_linked &= _meets_threshold(overlap, size_sums, least)

    n_links = np.zeros(len(tile), np.int64)
    n_links[left] += is_linked @ weights[right]
    n_links[right] += weights[left] @ is_linked
    left_idx, right_idx = np.nonzero(is_linked)
    roots = find_component_roots(left[left_idx], right[right_idx], len(tile))
    linked_rows = np.flatnonzero(n_links)
    edge_columns = tile["node"].take(linked_rows), tile["node"].take(roots[linked_rows])
    return pa.record_batch(
        [*edge_columns, n_links[linked_rows]], ["node", "neighbour", "n_links"]
    )


def _take_rows(matrix: IncidenceMatrix, rows: np.ndarray) -> IncidenceMatrix:
    columns, offsets = matrix
    lengths = offsets[rows + 1] - offsets[rows]
    return columns[concat_ranges(offsets[rows], lengths)], lengths_to_offsets(lengths)


def _assign_components(
    rows: DataFrame, links_df: DataFrame, least: Fraction
) -> DataFrame:
    """Return each linked row with its ``component``, counting links among a row's own documents."""
    is_self_linked = _meets_threshold(F.col("n_shared"), 2 * F.col("n_shingles"), least)
    self_links = F.when(is_self_linked, F.col("weight") - 1).alias("n_links")
    sum_aggs = (F.sum(name).alias(name) for name in ("weight", "n_links"))
    linked_df = (
        rows.select("node", "first", "weight", self_links)
        .unionByName(links_df.drop("neighbour"), allowMissingColumns=True)
        .groupBy("node")
        .agg(F.min("first").alias("first"), *sum_aggs)
        .filter("n_links > 0")
    )
    return store(connected_components(linked_df, links_df.drop("n_links")))
