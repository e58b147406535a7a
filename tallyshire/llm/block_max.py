"""Exact top-k dot-product search over sparse, non-negative vectors with a block-max inverted index.

Based on Ding and Suel, "Faster Top-k Document Retrieval Using Block-Max Indexes" (2011). Rows are
partitioned into blocks, and the index stores each term's maximum weight per block. This gives an
upper bound on the scores in a block, so blocks are scored in descending order of that bound until
none can beat the k-th score. Only non-empty (term, block) cells are stored, so the index size is
linear in the number of postings.
"""

import numpy as np

from tallyshire.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
    find_runs,
)

BLOCK_ROWS = 64


class BlockMaxIndex:
    """Inverted index sorted by term and row, built from flat terms, weights and row offsets."""

    def __init__(
        self, terms: np.ndarray, weights: np.ndarray, offsets: np.ndarray, size: int
    ):
        rows = offsets_to_row_indices(offsets)
        self.blocks = (len(offsets) - 1) // BLOCK_ROWS + 1
        cells = terms.astype(np.int64) * self.blocks + rows // BLOCK_ROWS
        order = np.argsort(cells, kind="stable")
        self.slots = rows[order] % BLOCK_ROWS
        self.weights = weights[order]
        starts, counts = find_runs(cells[order])
        self.cells = cells[order[starts]]
        self.cell_bounds = lengths_to_offsets(counts)
        self.term_bounds = np.searchsorted(
            self.cells, np.arange(size + 1) * self.blocks
        )
        self.maxima = np.maximum.reduceat(self.weights, starts)

    def nearest(
        self, terms: np.ndarray, weights: np.ndarray, k: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return the top ``k`` rows with positive scores, and their scores. Ties favour lower rows."""
        counts = self.term_bounds[terms + 1] - self.term_bounds[terms]
        cell_indices = concat_ranges(self.term_bounds[terms], counts)
        # Sum in the same order as the scores, so rounding never pushes a score above its upper bound.
        products = weights.repeat(counts) * self.maxima[cell_indices]
        upper_bounds = np.bincount(self.cells[cell_indices] % self.blocks, products)
        pending = np.argsort(-upper_bounds, kind="stable")[
            : np.count_nonzero(upper_bounds)
        ]
        rows = np.empty(0, np.int64)
        scores = np.empty(0)
        batch_size = 8
        while len(pending):
            blocks = pending[:batch_size]
            pending = pending[batch_size:]
            batch_size = batch_size * 4
            block_scores = self._score(terms, weights, blocks)
            block_idx, slot_idx = np.nonzero(
                block_scores >= scores[-1] if len(rows) == k else block_scores
            )
            rows = np.append(rows, blocks[block_idx] * BLOCK_ROWS + slot_idx)
            scores = np.append(scores, block_scores[block_idx, slot_idx])
            top_k = np.lexsort((rows, -scores))[:k]
            rows, scores = rows[top_k], scores[top_k]
            if len(rows) == k:
                can_win_tie = (upper_bounds[pending] == scores[-1]) & (
                    pending * BLOCK_ROWS < rows[-1]
                )
                pending = pending[(upper_bounds[pending] > scores[-1]) | can_win_tie]
        return rows, scores

    def _score(
        self, terms: np.ndarray, weights: np.ndarray, blocks: np.ndarray
    ) -> np.ndarray:
        cells = (terms[:, None].astype(np.int64) * self.blocks + blocks).ravel()
        starts, ends = self.cell_bounds[np.searchsorted(self.cells, [cells, cells + 1])]
        counts = ends - starts
        postings = concat_ranges(starts, counts)
        term_idx, block_idx = np.divmod(
            np.arange(len(cells)).repeat(counts), len(blocks)
        )
        score_indices = block_idx * BLOCK_ROWS + self.slots[postings]
        products = weights[term_idx] * self.weights[postings]
        return np.bincount(score_indices, products, len(blocks) * BLOCK_ROWS).reshape(
            -1, BLOCK_ROWS
        )
