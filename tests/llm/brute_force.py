"""Brute-force reference implementations of the exact operators, over (doc_id, text) rows."""

import math
from collections import Counter
from fractions import Fraction
from itertools import combinations, groupby


def _mask_to_spans(mask: list[bool]) -> tuple[list[int], list[int]]:
    starts, ends, offset = [], [], 0
    for is_removed, run in groupby(mask):
        length = len(list(run))
        if is_removed:
            starts.append(offset)
            ends.append(offset + length)
        offset += length
    return starts, ends


def _sliding_windows(sequence, width: int) -> list:
    return [
        sequence[start : start + width] for start in range(len(sequence) - width + 1)
    ]


def _build_removal_mask(sequence, width: int, should_remove) -> list[bool]:
    mask = [False] * len(sequence)
    for start, window in enumerate(_sliding_windows(sequence, width)):
        if should_remove(window):
            mask[start : start + width] = [True] * width
    return mask


def find_repeated_bytes(rows: list[tuple], width: int) -> list[tuple]:
    """Remove byte windows that occur more than once in the corpus.

    Return (doc_id, starts, ends, n_bytes, kept) for each row.
    """
    texts = [(text or "").encode() for _, text in rows]
    window_counts = Counter(
        window for text in texts for window in _sliding_windows(text, width)
    )
    result = []
    for (doc_id, _), text in zip(rows, texts):
        mask = _build_removal_mask(
            text, width, lambda window: window_counts[window] > 1
        )
        deduped_bytes = bytes(
            byte for byte, is_removed in zip(text, mask) if not is_removed
        )
        result.append((doc_id, *_mask_to_spans(mask), len(text), deduped_bytes))
    return result


def find_repeated_words(rows: list[tuple], width: int) -> list[tuple]:
    """Remove word windows that also occur in a document with a smaller ID.

    Return (doc_id, starts, ends, n_words, n_removed, text) for each row.
    """
    tokenized_docs = [tuple((text or "").encode().split()) for _, text in rows]
    ranks = [math.inf if doc_id is None else doc_id for doc_id, _ in rows]
    min_ranks = {}
    for rank, words in zip(ranks, tokenized_docs):
        for window in _sliding_windows(words, width):
            min_ranks[window] = min(rank, min_ranks.get(window, rank))
    result = []
    for (doc_id, _), rank, words in zip(rows, ranks, tokenized_docs):
        mask = _build_removal_mask(
            words, width, lambda window, rank=rank: min_ranks[window] < rank
        )
        deduped_bytes = b" ".join(
            word for word, is_removed in zip(words, mask) if not is_removed
        )
        result.append(
            (
                doc_id,
                *_mask_to_spans(mask),
                len(words),
                sum(mask),
                deduped_bytes.decode(),
            )
        )
    return result


def find_jaccard_components(rows: list[tuple], n: int, threshold: str) -> list[tuple]:
    """Find connected components by comparing the Jaccard similarity of all document pairs.

    Return (doc_id, n_shingles, n_links, component_id) for each row.
    """
    tokenized_docs = [tuple((text or "").encode().lower().split()) for _, text in rows]
    shingles = [
        set(_sliding_windows(words, min(n, len(words)))) if words else set()
        for words in tokenized_docs
    ]
    min_similarity = Fraction(threshold)
    degrees = [0] * len(rows)
    components = [{i} for i in range(len(rows))]
    for a, b in combinations(range(len(rows)), 2):
        overlap = len(shingles[a] & shingles[b])
        if overlap and overlap >= min_similarity * (
            len(shingles[a]) + len(shingles[b]) - overlap
        ):
            degrees[a], degrees[b] = degrees[a] + 1, degrees[b] + 1
            if components[a] is not components[b]:
                for i in (merged := components[a] | components[b]):
                    components[i] = merged
    component_ids = [
        min({rows[i][0] for i in component} - {None}, default=None)
        for component in components
    ]
    return list(
        zip((doc_id for doc_id, _ in rows), map(len, shingles), degrees, component_ids)
    )
