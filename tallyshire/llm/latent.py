"""Latent semantic analysis of TF-IDF passages, using a randomised SVD aggregated in Spark.

Input texts are already encoded: ``text`` holds each term's vocabulary id as a 32-bit integer, and
the id after the last one marks out-of-vocabulary (OOV) terms. A passage is two adjacent segments
of a text, so passages overlap by half and each term is looked up only once.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.llm.arrays import (
    lengths_to_offsets,
    from_binary_array,
    concat_ranges,
    offsets_to_row_indices,
    find_runs,
)
from tallyshire.llm.texts import iter_chunks

SEGMENT_TERMS = 16
# With more partitions than this, partial sums are aggregated in two stages.
SUMS_PER_GROUP = 1024
_SLAB_CELLS = 2**13


class Passages(NamedTuple):
    """``segments`` of term ids, plus each passage's first segment, text row and start offset."""

    segments: np.ndarray
    first: np.ndarray
    row: np.ndarray
    start: np.ndarray

    @classmethod
    def of(cls, term_ids: np.ndarray, offsets: np.ndarray, oov_id: int) -> "Passages":
        """Split texts into passages, padding each text's last passage with ``oov_id``."""
        lengths = np.diff(offsets)
        segment_counts = np.maximum(-(-lengths // SEGMENT_TERMS), 2)
        segment_offsets = lengths_to_offsets(segment_counts)
        segments = np.full((segment_offsets[-1], SEGMENT_TERMS), oov_id, np.int32)
        segments.reshape(-1)[
            concat_ranges(segment_offsets[:-1] * SEGMENT_TERMS, lengths)
        ] = term_ids
        first = concat_ranges(segment_offsets[:-1], segment_counts - 1)
        row = offsets_to_row_indices(lengths_to_offsets(segment_counts - 1))
        return cls(segments, first, row, (first - segment_offsets[row]) * SEGMENT_TERMS)

    def times(self, matrix: np.ndarray) -> np.ndarray:
        """Multiply the passage-term count matrix by ``matrix``, which has one row per term."""
        sums = np.zeros((len(self.segments), matrix.shape[1]), matrix.dtype)
        for block_start in range(0, len(sums), 256):
            for column in self.segments[block_start : block_start + 256].T:
                sums[block_start : block_start + 256] += matrix.take(column, axis=0)
        return sums[self.first] + sums[self.first + 1]

    def gram_times(self, weighted_basis: np.ndarray, idf: np.ndarray) -> np.ndarray:
        """Compute A'AQ, where A has unit-norm TF-IDF rows and ``weighted_basis`` is idf * Q."""
        passage_terms = np.sort(
            np.hstack([self.segments[self.first], self.segments[self.first + 1]])
        )
        passage_idx = np.arange(len(passage_terms)).repeat(passage_terms.shape[1])
        starts, counts = find_runs(passage_terms.ravel(), passage_idx)
        squared_norms = np.bincount(
            passage_idx[starts], (counts * idf[passage_terms.ravel()[starts]]) ** 2
        )
        products = self.times(weighted_basis) / np.maximum(squared_norms, 1e-9)[
            :, None
        ].astype(np.float32)
        per_segment = np.zeros(
            (len(self.segments), weighted_basis.shape[1]), np.float32
        )
        per_segment[self.first] = products
        per_segment[self.first + 1] += products

        positions = np.flatnonzero(self.segments.ravel() < len(idf) - 1)
        by_term = np.sort(
            self.segments.ravel()[positions].astype(np.int64) << 32 | positions
        )
        segment_idx = (by_term & 0xFFFFFFFF) // SEGMENT_TERMS
        result = np.zeros_like(weighted_basis)
        for start, count in zip(*find_runs(by_term >> 32)):
            rows = per_segment.take(segment_idx[start : start + count], axis=0)
            result[by_term[start] >> 32] = rows.sum(axis=0)
        return result * idf[:, None]


def sum_over_texts(
    encoded_df: DataFrame, map_fn: Callable, shape: tuple[int, ...]
) -> np.ndarray:
    """Sum ``map_fn(term_ids, offsets)`` over all texts.

    Each task computes a partial sum for its partition. These are merged slab by slab (in
    fixed-size slices) in a shuffle, so that only the final total is collected to the driver.
    """

    def sum_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(shape)
        for chunk in iter_chunks(batches, 2**21):
            total += map_fn(*from_binary_array(chunk["text"], np.int32))
        if total.any():
            starts = range(0, total.size, _SLAB_CELLS)
            slabs = [
                total.ravel()[start : start + _SLAB_CELLS].tobytes() for start in starts
            ]
            yield pa.record_batch({"start": starts, "cells": slabs})

    def merge_partial_sums(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = 0
        for batch in batches:
            total += sum(map(np.frombuffer, batch["cells"].to_pylist()))
        yield pa.record_batch({"start": batch["start"][:1], "cells": [total.tobytes()]})

    schema = "start bigint, cells binary"
    result = np.zeros(shape)
    partial_sums = encoded_df.mapInArrow(sum_partition, schema)
    if encoded_df.rdd.getNumPartitions() > SUMS_PER_GROUP:
        group = F.floor(F.spark_partition_id() / SUMS_PER_GROUP)
        partial_sums = partial_sums.withColumn("group", group).groupBy("start", "group")
        partial_sums = partial_sums.applyInArrow(merge_partial_sums, schema)
    for start, cells in (
        partial_sums.groupBy("start").applyInArrow(merge_partial_sums, schema).collect()
    ):
        result.reshape(-1)[start : start + _SLAB_CELLS] = np.frombuffer(cells)
    return result


def compute_idf(encoded_df: DataFrame, vocab_size: int) -> np.ndarray:
    """Return each term's smoothed IDF over all passages, with a trailing 0 for OOV terms."""

    def count_doc_freqs(term_ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        segments, first, _, _ = Passages.of(term_ids, offsets, vocab_size)
        passage_terms = np.sort(np.hstack([segments[first], segments[first + 1]]))
        doc_freqs = np.bincount(
            passage_terms[np.diff(passage_terms, prepend=-1) > 0],
            minlength=vocab_size + 1,
        )
        return np.append(doc_freqs[:vocab_size], len(first))

    doc_freqs = sum_over_texts(encoded_df, count_doc_freqs, (vocab_size + 1,))
    return np.append(np.log((1 + doc_freqs[-1]) / (1 + doc_freqs[:-1])) + 1, 0).astype(
        np.float32
    )


def fit_projection(
    encoded_df: DataFrame,
    query_passages: Passages,
    idf: np.ndarray,
    rank: int,
    num_passes: int,
) -> np.ndarray:
    """Fit the matrix that projects a passage's term counts into the latent space.

    Each pass multiplies a block of basis vectors by the passages' Gram matrix, and the Nyström
    method recovers the singular vectors from the last product alone (Halko, Martinsson and Tropp,
    "Finding Structure with Randomness", 2011). ``query_passages`` get the same weight as the whole
    corpus; otherwise a low rank would retain only the corpus's dominant directions.
    """
    product = np.random.default_rng(0).normal(size=(len(idf), min(rank, len(idf))))
    for _ in range(num_passes):
        basis = np.linalg.qr(product)[0]
        weighted_basis = (basis * idf[:, None]).astype(np.float32)

        def multiply_gram(
            term_ids: np.ndarray,
            offsets: np.ndarray,
            matrix: np.ndarray = weighted_basis,
        ):
            return Passages.of(term_ids, offsets, len(idf) - 1).gram_times(matrix, idf)

        parts = sum_over_texts(
            encoded_df, multiply_gram, basis.shape
        ), query_passages.gram_times(weighted_basis, idf)
        product = sum(part / max(np.vdot(basis, part), 1e-9) for part in parts)

    eigenvalues, eigenvectors = np.linalg.eigh(basis.T @ product)
    is_significant = eigenvalues > 1e-5 * eigenvalues[-1]
    factor = (
        product @ eigenvectors[:, is_significant] / np.sqrt(eigenvalues[is_significant])
    )
    singular_vectors, singular_values, _ = np.linalg.svd(factor, full_matrices=False)
    return (idf[:, None] * singular_vectors / singular_values).astype(np.float32)


def normalize_rows(matrix: np.ndarray) -> np.ndarray:
    """Scale each row to unit L2 norm, leaving all-zero rows unchanged."""
    return (
        matrix
        / np.maximum(np.sqrt(np.einsum("ij,ij->i", matrix, matrix)), 1e-20)[:, None]
    )
