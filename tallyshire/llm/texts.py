"""Convert Arrow batches of texts to arrays of word hashes, without a Python object per word."""

import string
from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from tallyshire.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    mix64,
    concat_ranges,
    find_runs,
)

# Small enough for the arrays derived from a chunk to stay in the CPU cache.
CHUNK_BYTES = 2**19
# Fixed overhead added to each row's text size, which also limits the number of rows in a chunk.
ROW_BYTES = 256

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 48
_PUNCTUATION_TO_SPACE = bytes.maketrans(
    string.punctuation.encode(), b" " * len(string.punctuation)
)
# The Latin-1, general and CJK punctuation blocks.
_UNICODE_PUNCTUATION = r"[\x{a0}-\x{bf}\x{2000}-\x{206f}\x{3000}-\x{303f}]"


class HashedWords(NamedTuple):
    """The 64-bit word hashes of several texts, and the offsets of each text's words."""

    hashes: np.ndarray
    bounds: np.ndarray

    def window_starts(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start of each ``width``-word window within a text, and per-text offsets."""
        counts = np.maximum(np.diff(self.bounds) - width + 1, 0)
        return concat_ranges(self.bounds[:-1], counts), lengths_to_offsets(counts)


def iter_chunks(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Slice batches into chunks of about ``chunk_bytes`` of ``text``, never splitting a row."""
    for batch in batches:
        row_sizes = (
            pc.binary_length(batch["text"]).to_numpy().astype(np.int64) + ROW_BYTES
        )
        for start, length in zip(
            *find_runs(lengths_to_offsets(row_sizes)[:-1] // chunk_bytes)
        ):
            yield batch.slice(start, length)


def to_utf8_bytes(texts: pa.Array) -> list[bytes]:
    """Return the UTF-8 bytes of each text."""
    return texts.cast(pa.large_binary()).to_pylist()


def words(texts: pa.Array) -> HashedWords:
    """Split texts on ASCII whitespace and hash the words without normalizing them."""
    return _split_words(to_utf8_bytes(texts))[0]


def terms(texts: pa.Array) -> HashedWords:
    """Split texts on whitespace and punctuation and hash the lowercased words."""
    return terms_with_prefixes(texts)[0]


def terms_with_prefixes(texts: pa.Array) -> tuple[HashedWords, np.ndarray]:
    """Return the result of `terms`, plus the first eight bytes of each term as an integer."""
    normalized = pc.replace_substring_regex(
        pc.utf8_lower(texts), _UNICODE_PUNCTUATION, " "
    )
    return _split_words(
        [text.translate(_PUNCTUATION_TO_SPACE) for text in to_utf8_bytes(normalized)]
    )


def expand_with_stems(
    hashes: np.ndarray, prefixes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return a key for each word and each of its stems, and the index of each key's source word.

    A stem is the first four to seven bytes of a longer word, which groups inflected forms in any
    language that inflects with suffixes.
    """
    keys = [hashes]
    word_indices = [np.arange(len(hashes))]
    for length in range(4, 8):
        word_indices.append(np.flatnonzero(prefixes > _LOW_BYTE_MASKS[length]))
        keys.append(prefixes[word_indices[-1]] & _LOW_BYTE_MASKS[length])
    return np.concatenate(keys), np.concatenate(word_indices)


def lookup_term_ids(hashes: np.ndarray, vocabulary: np.ndarray) -> np.ndarray:
    """Return each hash's vocabulary index, or ``len(vocabulary)`` if it is out of vocabulary."""
    return (
        pc.index_in(hashes, pa.array(vocabulary)).fill_null(len(vocabulary)).to_numpy()
    )


def _split_words(texts: list[bytes]) -> tuple[HashedWords, np.ndarray]:
    # Pad the end so that an eight-byte read from anywhere in the last word stays in bounds.
    joined = b" ".join([b"", *texts, b" " * 8])
    data = np.frombuffer(joined, np.uint8)
    is_word_byte = (data != 32) & (data - np.uint8(9) > 4)
    boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1])
    starts = boundaries[0::2] + 1
    lengths = boundaries[1::2] - boundaries[0::2]
    text_starts = lengths_to_offsets(
        np.array([len(text) + 1 for text in texts], np.int64)
    )
    hashes, prefixes = _hash_spans(joined, starts, lengths)
    return HashedWords(hashes, np.searchsorted(starts, text_starts)), prefixes


def _hash_spans(
    data: bytes, starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the hash and eight-byte prefix of each span.

    Hashing is vectorized, eight bytes at a time. Long spans are hashed individually with xxHash.
    """
    uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
    prefixes = uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
    hashes = mix64(prefixes) + lengths.view(np.uint64)
    pending = np.flatnonzero(lengths > 8)
    for offset in range(8, _LONG_WORD_BYTES, 8):
        remaining = lengths[pending] - offset
        next_bytes = (
            uint64_view[starts[pending] + offset]
            & _LOW_BYTE_MASKS[np.minimum(remaining, 8)]
        )
        hashes[pending] = combine_hashes(hashes[pending], next_bytes)
        pending = pending[remaining > 8]
    for i in pending:
        hashes[i] = xxhash.xxh3_64_intdigest(data[starts[i] : starts[i] + lengths[i]])
    return hashes, prefixes
