"""Fingerprinting of symbol windows by recompression (Jeż, "Recompression: A Simple and Powerful
Technique for Word Equations", 2016).

Rounds alternate between run compression, which replaces each run of a symbol with a new symbol,
and pair compression, which partitions symbols into left and right and replaces each left-right
pair. A new symbol is a hash of what it replaces and one bit of that hash determines its side, so
every task derives the same grammar without sharing a dictionary. A window's context can affect
only the symbols at its two ends. Each round moves those into the window's fringe; the remaining
interior, its core, is the same wherever the window occurs. Core and fringe together identify the
window.
"""

from itertools import count
from typing import NamedTuple

import numpy as np

from tallyshire.llm.arrays import GOLDEN_GAMMA, combine_hashes, mix64, is_run_start

_GOLDEN_GAMMA_INVERSE = np.uint64(pow(int(GOLDEN_GAMMA), -1, 2**64))


class _CompressionRound(NamedTuple):
    """One round's output symbols, plus flags for each input symbol: whether it starts an output
    symbol, and whether it could merge with a preceding or a following symbol."""

    symbols: np.ndarray
    opens: np.ndarray
    joins_backward: np.ndarray | bool
    joins_forward: np.ndarray | bool


def fingerprint_windows(
    symbols: np.ndarray, starts: np.ndarray, width: int, with_fringe: bool = True
) -> tuple[np.ndarray, np.ndarray]:
    """Return the core and fringe hashes of the ``width``-symbol window at each start position.

    A window's core is taken from the last round in which it still covers at least half the window.
    """
    cores, fringes = np.zeros((2, len(starts)), np.uint64)
    powers = np.cumprod(np.full(len(symbols), GOLDEN_GAMMA))
    inverse_powers = np.cumprod(np.full(len(symbols) + 1, _GOLDEN_GAMMA_INVERSE))
    prefix_sums = np.zeros(len(symbols) + 1, np.uint64)

    def hash_range(low: np.ndarray, high: np.ndarray) -> np.ndarray:
        return (prefix_sums[high] - prefix_sums[low]) * inverse_powers[low]

    offsets = np.arange(len(symbols) + 1)
    active, low, high = np.arange(len(starts)), starts, starts + width
    for level in count():
        if not len(active):
            return mix64(cores), fringes
        np.cumsum(
            symbols * powers[: len(symbols)], out=prefix_sums[1 : len(symbols) + 1]
        )
        compressed = (
            _compress_pairs(symbols, level // 2)
            if level % 2
            else _compress_runs(symbols)
        )
        parents = np.cumsum(compressed.opens) - 1
        child_offsets = np.append(np.flatnonzero(compressed.opens), len(symbols))
        symbols = compressed.symbols
        offsets = offsets[child_offsets]

        next_low = (parents + compressed.joins_backward)[low]
        next_high = (parents + 1 - compressed.joins_forward)[high - 1]
        covers_half = offsets[next_high] - offsets[next_low] >= width / 2
        finished = np.flatnonzero(~covers_half)
        continuing = np.flatnonzero(covers_half)
        cores[active[finished]] = hash_range(low[finished], high[finished])
        active = active[continuing]
        next_low = next_low[continuing]
        next_high = next_high[continuing]
        if with_fringe:
            with_left = combine_hashes(
                fringes[active], hash_range(low[continuing], child_offsets[next_low])
            )
            fringes[active] = combine_hashes(
                with_left, hash_range(child_offsets[next_high], high[continuing])
            )
        low, high = next_low, next_high


def _compress_runs(symbols: np.ndarray) -> _CompressionRound:
    is_start = is_run_start(symbols)
    starts = np.flatnonzero(is_start)
    new_symbols = symbols[starts]
    lengths = np.diff(starts, append=len(symbols))
    long_runs = np.flatnonzero(lengths > 1)
    new_symbols[long_runs] = combine_hashes(
        new_symbols[long_runs], lengths[long_runs].view(np.uint64)
    )
    return _CompressionRound(new_symbols, is_start, True, True)


def _compress_pairs(symbols: np.ndarray, round_idx: int) -> _CompressionRound:
    is_left = symbols & np.uint64(1 << round_idx % 64) != 0
    is_pair_end = np.append(False, is_left[:-1] & ~is_left[1:])
    new_symbols = symbols.copy()
    right_idx = np.flatnonzero(is_pair_end)
    new_symbols[right_idx - 1] = combine_hashes(
        symbols[right_idx - 1], symbols[right_idx]
    )
    return _CompressionRound(
        new_symbols[np.flatnonzero(~is_pair_end)], ~is_pair_end, ~is_left, is_left
    )
