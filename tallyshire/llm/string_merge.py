"""Front coding and LCP-aware merging of sorted byte strings.

Based on Bingmann, Sanders and Schimek, "Communication-Efficient String Sorting" (2020). Throughout,
a string's ``lcp`` is the length of its longest common prefix with the preceding string.
"""

from collections.abc import Iterable, Iterator, Sequence

_EXHAUSTED = (-1, b"")


def common_prefix(first: bytes, second: bytes, known: int = 0) -> int:
    """Return the common prefix length, assuming the first ``known`` bytes already match."""
    end, step = min(len(first), len(second)), 24
    while known < end:
        stop = known + step if known + step < end else end
        if difference := int.from_bytes(first[known:stop]) ^ int.from_bytes(
            second[known:stop]
        ):
            return stop - (difference.bit_length() + 7) // 8
        known, step = stop, step * 16
    return end


def lcp_array(strings: Sequence[bytes]) -> list[int]:
    """Return the lcp of each string, with 0 for the first."""
    return list(map(common_prefix, [b"", *strings], strings))


def front_encode(strings: Iterable[bytes], lcps: Iterable[int]) -> bytes:
    """Concatenate sorted strings, omitting the prefix each shares with its predecessor."""
    return b"".join([string[lcp:] for string, lcp in zip(strings, lcps)])


def front_decode(
    suffixes: bytes, lcps: Iterable[int], lengths: Iterable[int]
) -> Iterator[tuple[int, bytes]]:
    """Decode a front-coded run into (lcp, string) pairs."""
    string, offset = b"", 0
    for lcp, length in zip(lcps, lengths):
        string = string[:lcp] + suffixes[offset : offset + length - lcp]
        offset += length - lcp
        yield lcp, string


def merge_runs(
    runs: Sequence[Iterator[tuple[int, bytes]]],
) -> Iterator[tuple[int, int, bytes]]:
    """Merge sorted runs of (lcp, string) into (run, lcp, string) with a loser tree.

    Each node stores the losing run and its lcp with the winner. The next contender's lcp is
    relative to that same winner, so the string with the larger lcp sorts first. Bytes are compared
    only when the lcps are equal, starting after the common prefix.
    """
    heads = [b""] * len(runs)
    losers: list[int | None] = [None] * len(runs)
    loser_lcps = [0] * len(runs)

    def advance_run(run: int) -> tuple[int, int]:
        lcp, heads[run] = next(runs[run], _EXHAUSTED)
        node = len(runs) + run
        while node := node >> 1:
            opponent = losers[node]
            if opponent is None:
                losers[node], loser_lcps[node] = run, lcp
                break
            if loser_lcps[node] > lcp:
                losers[node], loser_lcps[node], run, lcp = (
                    run,
                    lcp,
                    opponent,
                    loser_lcps[node],
                )
            elif loser_lcps[node] == lcp >= 0:
                loser_lcps[node] = end = common_prefix(heads[run], heads[opponent], lcp)
                if heads[opponent][end : end + 1] < heads[run][end : end + 1]:
                    losers[node], run = run, opponent
        return run, lcp

    winner, lcp = 0, -1
    for run in range(len(runs)):
        winner, lcp = advance_run(run)
    while lcp >= 0:
        yield winner, lcp, heads[winner]
        winner, lcp = advance_run(winner)
