"""Near-duplicate grouping for a bounded sample of texts, using MinHash sketches of shingles.

Based on Broder, "On the Resemblance and Containment of Documents" (1997). The groups are used to
weight examples, so an estimate is sufficient; use `jaccard_join` for exact similarity when
deduplicating.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from tallyshire.llm.arrays import (
    combine_hashes,
    from_binary_array,
    mix64,
    offsets_to_row_indices,
    to_binary_array,
)
from tallyshire.llm.sparse_product import find_component_roots
from tallyshire.llm.texts import iter_chunks, terms

SHINGLE_TERMS = 4
SKETCH_SIZE, BAND_SIZE = 64, 4
# Minimum fraction of matching sketch values (estimated Jaccard similarity) for near-duplicates.
MIN_SKETCH_SIMILARITY = 0.6

_MULTIPLIERS = mix64(np.arange(1, SKETCH_SIZE + 1, dtype=np.uint64)) | np.uint64(1)


def sketch_texts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop ``text`` and append its MinHash ``sketch`` as a binary column."""
    for chunk in iter_chunks(batches):
        hashes, offsets = terms(chunk["text"])
        shingles = hashes.copy()
        rows = offsets_to_row_indices(offsets)
        for shift in range(1, SHINGLE_TERMS):
            in_bounds = np.flatnonzero(rows[shift:] == rows[:-shift])
            shingles[in_bounds] = combine_hashes(
                shingles[in_bounds], hashes[in_bounds + shift]
            )
        non_empty = np.flatnonzero(np.diff(offsets))
        min_hashes = np.zeros((len(chunk), SKETCH_SIZE), np.uint64)
        for i, multiplier in enumerate(_MULTIPLIERS):
            min_hashes[non_empty, i] = np.minimum.reduceat(
                shingles * multiplier, offsets[non_empty]
            )
        sketches = to_binary_array(
            min_hashes.astype(np.uint32), np.arange(len(chunk) + 1) * SKETCH_SIZE
        )
        yield chunk.drop_columns("text").append_column("sketch", sketches)


def group_near_duplicates(sketches: pa.ChunkedArray, labels: np.ndarray) -> np.ndarray:
    """Return each sketch's lowest index in its connected component of same-label near-duplicates."""
    min_hashes = from_binary_array(sketches, np.uint32)[0].reshape(-1, SKETCH_SIZE)
    edges = []
    for band_start in range(0, SKETCH_SIZE, BAND_SIZE):
        bucket_keys = labels.astype(np.uint64)
        for column in min_hashes[:, band_start : band_start + BAND_SIZE].T:
            bucket_keys = combine_hashes(bucket_keys, column)
        _, first_indices, bucket = np.unique(
            bucket_keys, return_index=True, return_inverse=True
        )
        matches = np.flatnonzero(
            (min_hashes == min_hashes[first_indices[bucket]]).mean(axis=1)
            >= MIN_SKETCH_SIMILARITY
        )
        edges.append(np.stack([matches, first_indices[bucket[matches]]]))
    return find_component_roots(*np.hstack(edges), len(min_hashes))
