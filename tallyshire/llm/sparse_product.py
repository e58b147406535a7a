"""Block products of a sparse binary incidence matrix, and connected components of an edge list."""

import numpy as np

from tallyshire.llm.arrays import concat_ranges, offsets_to_row_indices, find_runs

# Columns that contribute to more than this fraction of the output cells use dense multiplication.
_DENSITY_THRESHOLD = 1 / 128
_DENSE_CELLS = 2**21
_SPARSE_PAIRS = 2**21

IncidenceMatrix = tuple[np.ndarray, np.ndarray]


def count_overlaps(left: IncidenceMatrix, right: IncidenceMatrix) -> np.ndarray:
    """Count the columns that each left row shares with each right row.

    Each matrix is in CSR form: column indices (distinct within a row) and row offsets. Counts are
    accumulated one panel of columns at a time, so memory use does not depend on column skew.
    """
    shape = len(left[1]) - 1, len(right[1]) - 1
    (left_columns, *left_index), (right_columns, *right_index) = _index_by_column(
        left
    ), _index_by_column(right)
    _, *shared_indices = np.intersect1d(
        left_columns, right_columns, assume_unique=True, return_indices=True
    )
    postings = [
        (rows, starts[columns], counts[columns])
        for (rows, starts, counts), columns in zip(
            (left_index, right_index), shared_indices
        )
    ]
    pair_counts = postings[0][2] * postings[1][2]
    overlaps = np.zeros(shape, np.int64)

    dense_columns = np.flatnonzero(pair_counts > _DENSITY_THRESHOLD * overlaps.size)
    for panel in np.array_split(
        dense_columns, len(dense_columns) * max(shape) // _DENSE_CELLS + 1
    ):
        dense_blocks = [np.zeros((n_rows, len(panel)), np.float32) for n_rows in shape]
        for matrix, (rows, starts, counts) in zip(dense_blocks, postings):
            column = np.arange(len(panel)).repeat(counts[panel])
            matrix[rows[concat_ranges(starts[panel], counts[panel])], column] = 1
        overlaps += (dense_blocks[0] @ dense_blocks[1].T).astype(np.int64)

    sparse_columns = np.flatnonzero(pair_counts <= _DENSITY_THRESHOLD * overlaps.size)
    (left_rows, left_starts, left_counts), (right_rows, right_starts, right_counts) = (
        postings
    )
    for start, length in zip(
        *find_runs(np.cumsum(pair_counts[sparse_columns]) // _SPARSE_PAIRS)
    ):
        panel = sparse_columns[start : start + length]
        column = panel.repeat(left_counts[panel])
        row = left_rows[concat_ranges(left_starts[panel], left_counts[panel])].repeat(
            right_counts[column]
        )
        flat_indices = (
            row * shape[1]
            + right_rows[concat_ranges(right_starts[column], right_counts[column])]
        )
        overlaps += np.bincount(flat_indices, minlength=overlaps.size).reshape(shape)
    return overlaps


def find_component_roots(src: np.ndarray, dst: np.ndarray, n_nodes: int) -> np.ndarray:
    """Return the smallest node id in each node's connected component, given undirected edges."""
    roots = np.arange(n_nodes)
    while len(src):
        np.minimum.at(roots, np.maximum(src, dst), np.minimum(src, dst))
        while (roots != (grandparents := roots[roots])).any():
            roots = grandparents
        unmerged = roots[src] != roots[dst]
        src = roots[src[unmerged]]
        dst = roots[dst[unmerged]]
    return roots


def _index_by_column(matrix: IncidenceMatrix) -> tuple[np.ndarray, ...]:
    """Return the distinct columns, the rows in column order, and each column's start and count."""
    columns, offsets = matrix
    order = np.argsort(columns, kind="stable")
    starts, counts = find_runs(columns[order])
    return (
        columns[order[starts]],
        offsets_to_row_indices(offsets)[order],
        starts,
        counts,
    )
