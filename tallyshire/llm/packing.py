"""Packing of document pieces into training sequences, using best-fit vector bin packing.

A sequence has three capacities: tokens, documents, and attention cost, which is the sum of its
pieces' squared lengths. Pieces are placed longest first, each into the best-fitting sequence that
satisfies all three (Panigrahy et al., "Heuristics for Vector Bin Packing", 2011). Pieces are
hash-partitioned into evenly sized shards, so each shard has the corpus's length distribution and
no single document or source can cause skew.
"""

from dataclasses import dataclass
from typing import Literal

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyshire.runtime import materialise_as_table

PIECES_PER_SHARD = 16_384


@dataclass(frozen=True)
class PackingSettings:
    """Sequence capacities and the heuristic for choosing among the sequences a piece fits in.

    A capacity of None is unlimited. ``residual_norm`` picks the sequence with the least remaining
    capacity after placement; ``dot_product`` picks the one whose remaining capacity best aligns
    with the piece's demand. ``weights`` apply to tokens, documents and attention cost, each
    normalised by its capacity.
    """

    max_tokens: int = 1024
    max_documents: int | None = None
    max_attention: int | None = None
    choice: Literal["residual_norm", "dot_product"] = "residual_norm"
    weights: tuple[float, float, float] = (1.0, 1e-4, 1e-6)

    def __post_init__(self) -> None:
        if self.choice not in ("residual_norm", "dot_product"):
            raise ValueError(f"unknown choice {self.choice!r}")
        if min(self.capacities) < 1:
            raise ValueError("every capacity must be at least 1")

    @property
    def capacities(self) -> tuple[int, int, int]:
        """The effective limits on tokens, documents and attention cost."""
        documents = (
            self.max_tokens if self.max_documents is None else self.max_documents
        )
        attention = (
            self.max_tokens**2 if self.max_attention is None else self.max_attention
        )
        return self.max_tokens, documents, attention


def pack_pieces(
    pieces: DataFrame,
    settings: PackingSettings = PackingSettings(),
    pieces_per_shard: int = PIECES_PER_SHARD,
) -> DataFrame:
    """Assign each piece a ``sequence_id`` and an ``offset``; pieces are contiguous from offset 0.

    ``pieces`` requires ``doc_id``, ``piece`` and ``length``, as produced by `tokenize_to_pieces`.
    Other columns pass through, but an existing ``sequence_id`` or ``offset`` is overwritten. Every
    row is placed, including duplicates; length ties are broken by id. A length that is null, not
    positive or too large for an empty sequence raises an error. Empty input gives empty output.
    """
    pieces = pieces.drop("sequence_id", "offset")
    # Shard on a materialised row id so that even exact duplicate rows are distributed evenly.
    row_id = F.monotonically_increasing_id().alias("serial")
    materialised_df = materialise_as_table(
        pieces.select(F.struct("*").alias("row"), row_id)
    )
    num_shards = materialised_df.count() // pieces_per_shard + 1
    schema = (
        StructType([materialised_df.schema["row"]])
        .add("sequence_id", "long")
        .add("offset", "long")
    )
    return (
        materialised_df.withColumn(
            "shard", F.pmod(F.xxhash64("serial"), F.lit(num_shards)).cast("int")
        )
        .repartitionById(num_shards, "shard")
        .groupBy("shard")
        .applyInArrow(lambda shard: _pack_shard(settings, num_shards, shard), schema)
        .select("row.*", "sequence_id", "offset")
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Aggregate packed pieces by ``sequence_id`` into ``doc_ids``, ``lengths`` and all ``ids``."""
    sorted_pieces = F.array_sort(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def best_fit(
    lengths: np.ndarray, settings: PackingSettings
) -> tuple[np.ndarray, np.ndarray]:
    """Pack ``lengths`` in the given order and return each piece's sequence index and offset."""
    capacity = np.array(settings.capacities, np.float64)[:, None]
    demands = np.stack(
        [lengths, np.ones(len(lengths)), lengths.astype(np.float64) ** 2]
    )
    if not ((demands >= 1) & (demands <= capacity)).all():
        raise ValueError(
            f"a piece is empty or exceeds the capacities {settings.capacities}"
        )
    scale = np.array(settings.weights) / capacity[:, 0] ** 2

    # Open bins (sequences that are not yet full) occupy the first ``num_open`` columns.
    remaining = np.empty((3, len(lengths)))
    bin_ids = np.empty(len(lengths), np.int64)
    sequences = np.empty_like(bin_ids)
    offsets = np.empty_like(bin_ids)
    num_bins = num_open = 0
    for piece, demand in enumerate(demands.T[:, :, None]):
        candidates = (remaining[0, :num_open] >= demand[0]).nonzero()[0]
        candidates = candidates[(remaining[:, candidates] >= demand).all(axis=0)]
        if not len(candidates):
            chosen = num_open
            remaining[:, chosen], bin_ids[chosen] = capacity[:, 0], num_bins
            num_bins, num_open = num_bins + 1, num_open + 1
        elif settings.choice == "residual_norm":
            chosen = candidates[
                (scale @ (remaining[:, candidates] - demand) ** 2).argmin()
            ]
        else:
            chosen = candidates[(scale @ (remaining[:, candidates] * demand)).argmax()]
        sequences[piece], offsets[piece] = (
            bin_ids[chosen],
            settings.max_tokens - remaining[0, chosen],
        )
        remaining[:, chosen] -= demand[:, 0]
        if not remaining[:, chosen].all():
            num_open -= 1
            remaining[:, chosen], bin_ids[chosen] = (
                remaining[:, num_open],
                bin_ids[num_open],
            )
    return sequences, offsets


def _pack_shard(
    settings: PackingSettings, num_shards: int, shard: pa.Table
) -> pa.Table:
    tie_breakers = [
        (name, "ascending") for name in ("row.doc_id", "row.piece", "serial")
    ]
    order = pc.sort_indices(
        shard.flatten(), [("row.length", "descending"), *tie_breakers]
    )
    shard = shard.take(order)
    sequences, offsets = best_fit(shard.flatten()["row.length"].to_numpy(), settings)
    sequence_ids = sequences * num_shards + shard["shard"][0].as_py()
    return pa.table(
        {"row": shard["row"], "sequence_id": sequence_ids, "offset": offsets}
    )
