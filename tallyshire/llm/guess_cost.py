"""Estimate the guesses needed to crack a password from its minimum-cost split into patterns.

Based on Wheeler, "zxcvbn: Low-Budget Password Strength Estimation" (2016). Costs are base-10
logarithms, so segment costs are additive and finding the best split is a shortest-path problem.
"""

import re
import string
from collections.abc import Iterator, Sequence
from itertools import chain, groupby
from math import inf, log10

# Common passwords, followed by placeholder words used in documentation; most likely first.
COMMON_WORDS = """
    password 123456 qwerty admin welcome letmein login abc123 iloveyou monkey dragon master
    sunshine princess football baseball shadow superman trustno1 hello freedom whatever secret
    summer winter spring autumn love pass root user guest test default changeme example sample
    dummy placeholder redacted hidden none null true false empty unknown undefined required
    optional invalid incorrect wrong correct expired missing reset stored encrypted hashed string
    value token key api access private your my the new old here goes insert enter replace change
    me this not set
""".split()
# US keyboard rows, unshifted and shifted. Each is offset half a key to the right of the one above.
KEYBOARD_ROWS = ("1234567890-=", "qwertyuiop[]", "asdfghjkl;'", "zxcvbnm,./")
SHIFTED_ROWS = ("!@#$%^&*()_+", "QWERTYUIOP{}", 'ASDFGHJKL:"', "ZXCVBNM<>?")
NEIGHBOUR_STEPS = ((0, 1), (0, -1), (1, 0), (-1, 0), (1, -1), (-1, 1))
# Characters that are commonly substituted for letters.
LEET_SUBSTITUTIONS = {
    "0": "o",
    "1": "i",
    "3": "e",
    "4": "a",
    "5": "s",
    "7": "t",
    "@": "a",
    "$": "s",
}

BRUTE_FORCE_COST = 1.0
# Each segment after the first adds the cost of choosing among the five pattern types.
SEGMENT_COST = log10(5)

_KEY_POSITIONS = {
    key: (row, column)
    for rows in (KEYBOARD_ROWS, SHIFTED_ROWS)
    for row, keys in enumerate(rows)
    for column, key in enumerate(keys)
}
_NORMALIZATION_TABLE = str.maketrans(
    dict(zip(string.ascii_uppercase, string.ascii_lowercase)) | LEET_SUBSTITUTIONS
)
_DAY = r"(?:[12]\d|3[01]|0[1-9])"
_MONTH = r"(?:1[0-2]|0[1-9])"
_YEAR = r"(?:(?:19|20)\d\d|\d\d)"
_DATE_ORDERS = ((_DAY, _MONTH, _YEAR), (_MONTH, _DAY, _YEAR), (_YEAR, _MONTH, _DAY))
_DATE_PATTERNS = [(re.compile(r"(?=((?:19|20)\d\d))"), log10(200))] + [
    (re.compile(rf"(?=({first}([-/._]?){second}\2{third}))"), log10(200 * 366))
    for first, second, third in _DATE_ORDERS
]
_REPEAT_PATTERNS = (
    re.compile(r"(.{1,32}?)\1+", re.DOTALL),
    re.compile(r"(.{1,32})\1+", re.DOTALL),
)

Match = tuple[int, int, str, float]


class GuessModel:
    """Estimates guess costs using a dictionary of words ranked from most to least likely."""

    def __init__(self, ranked_words: Sequence[str] = COMMON_WORDS) -> None:
        self.words: dict[str, tuple[int, str]] = {}
        for rank, word in enumerate(ranked_words, 1):
            self.words.setdefault(word.translate(_NORMALIZATION_TABLE), (rank, word))
        self.prefixes = {
            word[:end] for word in self.words for end in range(1, len(word) + 1)
        }

    def cheapest_split(self, value: str) -> tuple[float, list[tuple[str, str]]]:
        """Return the log10 guess count for ``value`` and its segments as (pattern, text) pairs.

        Runs in time linear in the length, because a brute-force span is extended one character
        at a time instead of being tried from every start position.
        """
        matches_by_end: dict[int, list[Match]] = {}
        for match in self.matches(value):
            matches_by_end.setdefault(match[1], []).append(match)

        best = [(-SEGMENT_COST, 0, "")]
        brute_cost, brute_start = inf, 0
        for end in range(1, len(value) + 1):
            new_span = (best[-1][0] + SEGMENT_COST, end - 1)
            brute_cost, brute_start = min((brute_cost, brute_start), new_span)
            brute_cost += BRUTE_FORCE_COST
            candidates = [(brute_cost, brute_start, "brute_force")]
            for start, _, pattern, cost in matches_by_end.get(end, ()):
                candidates.append(
                    (best[start][0] + SEGMENT_COST + cost, start, pattern)
                )
            best.append(min(candidates))

        segments, end = [], len(value)
        while end:
            _, start, pattern = best[end]
            segments.append((pattern, value[start:end]))
            end = start
        return max(best[-1][0], 0.0), segments[::-1]

    def matches(self, value: str) -> Iterator[Match]:
        """Return all pattern matches in ``value`` as (start, end, pattern, cost) tuples."""
        return chain(
            self._words(value),
            _match_dates(value),
            self._repeats(value),
            _match_keyboard_walks(value),
        )

    def _words(self, value: str) -> Iterator[Match]:
        normalized = value.translate(_NORMALIZATION_TABLE)
        for start in range(len(value)):
            end = start + 1
            while (
                end <= len(value)
                and (substring := normalized[start:end]) in self.prefixes
            ):
                if substring in self.words:
                    rank, word = self.words[substring]
                    original = value[start:end]
                    n_substitutions = sum(
                        expected != actual for expected, actual in zip(word, original)
                    )
                    variant_bits = (
                        min(n_substitutions, 1)
                        if original == word.upper()
                        else n_substitutions
                    )
                    yield start, end, "word", log10(rank + 1) + variant_bits * log10(2)
                end += 1

    def _repeats(self, value: str) -> Iterator[Match]:
        for pattern in _REPEAT_PATTERNS:
            for match in pattern.finditer(value):
                unit = match[1][: (match[1] * 2).index(match[1], 1)]
                cost = self.cheapest_split(unit)[0] + log10(len(match[0]) / len(unit))
                yield *match.span(), "repeat", cost


def _match_dates(value: str) -> Iterator[Match]:
    for pattern, cost in _DATE_PATTERNS:
        for match in pattern.finditer(value):
            yield *match.span(1), "date", cost


def _match_keyboard_walks(value: str) -> Iterator[Match]:
    """Match runs of three or more adjacent keys. The cost covers the first key, length and turns."""
    positions = [_KEY_POSITIONS.get(key) for key in value]
    steps = [
        a and b and (b[0] - a[0], b[1] - a[1]) for a, b in zip(positions, positions[1:])
    ]
    start = 0
    for is_adjacent, group in groupby(steps, NEIGHBOUR_STEPS.__contains__):
        walk = list(group)
        if is_adjacent and len(walk) >= 2:
            n_directions = sum(1 for _ in groupby(walk))
            cost = log10(len(_KEY_POSITIONS) * len(walk)) + n_directions * log10(
                len(NEIGHBOUR_STEPS)
            )
            yield start, start + len(walk) + 1, "keyboard_walk", cost
        start += len(walk)
