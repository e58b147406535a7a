"""Indexes for exact term matching between benchmark items and texts encoded as term ids.

Lookups yield ``(row, item, position)`` triples, where position is a term offset within the row.
"""

from collections.abc import Iterator

import numpy as np

from tallyshire.llm.arrays import (
    GOLDEN_GAMMA,
    lengths_to_offsets,
    mix64,
    is_run_start,
    concat_ranges,
    offsets_to_row_indices,
    find_runs,
)
from tallyshire.llm.texts import HashedWords

HIT_BATCH_SIZE = 2**19
_LOW_32_MASK = 0xFFFFFFFF
_PREFILTER_BITS = 21
# Weights are summed in single precision elsewhere, and rounding error must not drop a match.
_ROUNDING_TOLERANCE = 1e-4


class PhraseIndex:
    """An index of all n-grams of ``width`` terms, built from a list of term ids per item."""

    def __init__(self, items: list[list[int]], width: int) -> None:
        term_ids = np.array([term for item in items for term in item], np.int64)
        starts, offsets = HashedWords(
            term_ids, lengths_to_offsets(list(map(len, items)))
        ).window_starts(width)
        self.width = width
        ngram_hashes = self._names(term_ids)[starts]
        item_ids = offsets_to_row_indices(offsets)
        order = np.argsort(ngram_hashes, kind="stable")
        order = order[is_run_start(ngram_hashes[order], item_ids[order])]
        self.names = ngram_hashes[order]
        self.items = item_ids[order]
        self.offsets = order - offsets[self.items]
        self.sieve = np.zeros(2**_PREFILTER_BITS, bool)
        self.sieve[self.names >> 64 - _PREFILTER_BITS] = True

    def find(
        self, term_ids: np.ndarray, row_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the item's implied start position for each n-gram a text shares with an item."""
        ngram_hashes = self._names(term_ids)
        positions = np.flatnonzero(
            self.sieve.take((ngram_hashes >> 64 - _PREFILTER_BITS).view(np.int64))
        )
        rows = np.searchsorted(row_offsets, positions, "right") - 1
        low, high = (
            np.searchsorted(self.names, ngram_hashes[positions], side)
            for side in ("left", "right")
        )
        for hit in np.flatnonzero(
            (low < high) & (positions + self.width <= row_offsets[rows + 1])
        ):
            row = rows[hit]
            matches = slice(low[hit], high[hit])
            for item, offset in zip(self.items[matches], self.offsets[matches]):
                yield row, item, positions[hit] - row_offsets[row] - offset

    def _names(self, term_ids: np.ndarray) -> np.ndarray:
        term_hashes = mix64(term_ids.astype(np.uint64) + GOLDEN_GAMMA)
        ngram_hashes = np.zeros(max(len(term_ids) - self.width + 1, 0), np.uint64)
        for i in range(self.width):
            ngram_hashes *= GOLDEN_GAMMA
            ngram_hashes += term_hashes[i : i + len(ngram_hashes)]
        return ngram_hashes


class WeightIndex:
    """Finds windows of ``widths[i]`` terms that cover ``min_coverage[i]`` of item i's IDF weight.

    An item's most common terms, up to half of that fraction, are assumed present, so only its rarer
    terms are looked up. Each text is split into blocks of the item's width, so any window lies
    within two adjacent blocks. Repeated terms count only once per pair of blocks.
    """

    def __init__(
        self,
        items: list[list[int]],
        idf: np.ndarray,
        min_coverage: np.ndarray,
        widths: np.ndarray,
    ) -> None:
        unique_terms = [sorted(set(item), key=idf.__getitem__) for item in items]
        term_ids = np.concatenate(unique_terms)
        item_ids = offsets_to_row_indices(
            lengths_to_offsets(list(map(len, unique_terms)))
        )
        weights = idf[term_ids] / np.bincount(item_ids, idf[term_ids])[item_ids]
        rare_mask = np.cumsum(weights) - item_ids > min_coverage[item_ids] / 2
        self.needed = (
            min_coverage
            - np.bincount(item_ids, weights * ~rare_mask)
            - _ROUNDING_TOLERANCE
        )
        self.terms = term_ids[rare_mask]
        self.items = item_ids[rare_mask]
        self.weights = weights[rare_mask]
        self.widths, self.is_rare = (
            widths,
            np.bincount(self.terms, minlength=len(idf)) > 0,
        )

    def find(
        self, term_ids: np.ndarray, row_offsets: np.ndarray
    ) -> Iterator[tuple[int, int, int]]:
        """Yield the start position of every block in which a matching window may begin."""
        positions = np.flatnonzero(self.is_rare.take(term_ids))
        term_counts = np.bincount(term_ids[positions], minlength=len(self.is_rare))
        positions = (
            np.sort(term_ids[positions].astype(np.int64) << 32 | positions)
            & _LOW_32_MASK
        )
        row_starts = row_offsets[:-1].repeat(np.diff(row_offsets))[positions]
        starts = lengths_to_offsets(term_counts)[self.terms]
        counts = term_counts[self.terms]
        batch_ids = (
            lengths_to_offsets(np.bincount(self.items, counts))[self.items]
            // HIT_BATCH_SIZE
        )
        for batch_start, batch_size in zip(*find_runs(batch_ids)):
            entries = np.arange(batch_start, batch_start + batch_size)
            hits = concat_ranges(starts[entries], counts[entries])
            entries = entries.repeat(counts[entries])
            position = positions[hits]
            row_start = row_starts[hits]
            width = self.widths[self.items[entries]]
            block_start = position - (position - row_start) % width
            packed_keys = np.sort(
                np.maximum([block_start, block_start - width], row_start) << 32
                | entries,
                axis=None,
            )
            packed_keys = packed_keys[is_run_start(packed_keys)]
            block_start = packed_keys >> 32
            item = self.items[packed_keys & _LOW_32_MASK]
            group_starts = np.flatnonzero(is_run_start(block_start, item))
            matched_weights = np.add.reduceat(
                self.weights[packed_keys & _LOW_32_MASK], group_starts
            )
            group_starts = group_starts[
                matched_weights >= self.needed[item[group_starts]]
            ]
            rows = np.searchsorted(row_offsets, block_start[group_starts], "right") - 1
            yield from zip(
                rows, item[group_starts], block_start[group_starts] - row_offsets[rows]
            )
