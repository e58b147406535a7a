"""Tokenize documents and split them into pieces that fit the maximum sequence length."""

import json
import os
import string
from collections.abc import Iterator
from functools import partial
from itertools import islice
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from tokenizers import Tokenizer

from tallyshire.llm.arrays import lengths_to_offsets, concat_ranges, to_binary_array
from tallyshire.llm.corpus import select_keyed_texts
from tallyshire.llm.texts import iter_chunks, to_utf8_bytes

DEFAULT_TOKENIZER = "byte_bpe_50k.json"
# Each worker caches the token ids of up to this many short words, which takes about 100 MB.
WORD_CACHE_SIZE = 690_000
_MAX_CACHED_WORD_BYTES = 32
_CHUNK_BYTES = 2**20

_PIECES_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"
_LETTER, _OTHER_ASCII, _SPACE, _WIDE = range(4)
_BYTE_KINDS = np.full(256, _WIDE, np.uint8)
_BYTE_KINDS[0x21:0x7F] = _OTHER_ASCII
_BYTE_KINDS[list(string.ascii_letters.encode())] = _LETTER
_BYTE_KINDS[list(string.whitespace.encode())] = _SPACE


def tokenize_to_pieces(
    docs: DataFrame, max_tokens: int, end_id: int, tokenizer_file: str | None = None
) -> DataFrame:
    """Tokenize each row, append ``end_id``, and split it into pieces of at most ``max_tokens``.

    Returns ``doc_id``, ``piece``, ``start``, ``length`` and ``ids`` as little-endian 32-bit
    integers. Only the first piece of a document can be shorter than ``max_tokens``. A null or empty
    text yields only ``end_id``, and rows with null or duplicate ids are encoded like any other.
    ``tokenizer_file`` is the path of a ``tokenizers`` JSON file on the driver, by default
    `DEFAULT_TOKENIZER` in ``$TOKENIZER_DIR``.
    """
    path = Path(tokenizer_file or Path(os.environ["TOKENIZER_DIR"], DEFAULT_TOKENIZER))
    # Workers retain broadcast values between tasks, so the word cache persists across tasks too.
    shared = docs.sparkSession.sparkContext.broadcast(
        (path.read_text(encoding="utf-8"), {})
    )
    texts = select_keyed_texts(docs).select("doc_id", "text")
    return texts.mapInArrow(
        partial(_tokenize_and_split, shared, max_tokens, end_id), _PIECES_SCHEMA
    )


class CachingWordEncoder:
    """Produces the same ids as the wrapped tokenizer, but encodes each distinct word only once.

    A byte-level tokenizer pre-tokenizes with a regex, and no token crosses those boundaries.
    Splitting a text where that regex is guaranteed to split therefore preserves the ids. Texts are
    encoded whole if they contain a special token or if the tokenizer is of any other kind.
    """

    def __init__(self, tokenizer_json: str, cache: dict[bytes, bytes]) -> None:
        self.tokenizer = Tokenizer.from_str(tokenizer_json)
        self.known = cache
        self.tokenizer.no_truncation()
        self.tokenizer.no_padding()
        pre_tokenizer = self.tokenizer.pre_tokenizer
        settings = json.loads(pre_tokenizer.__getstate__()) if pre_tokenizer else {}
        required_settings = {
            "type": "ByteLevel",
            "add_prefix_space": False,
            "use_regex": True,
        }
        self.can_cut = (
            self.tokenizer.normalizer is None
            and required_settings.items() <= settings.items()
        )
        added_tokens = self.tokenizer.get_added_tokens_decoder().values()
        self.special = [token.content.encode() for token in added_tokens]

    def encode(self, texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts, and the offsets of each text's ids."""
        data = b"".join(texts)
        text_offsets = lengths_to_offsets([len(text) for text in texts])
        split_points = self._cuts(texts, data, text_offsets)
        segments = to_binary_array(
            np.frombuffer(data, np.uint8), split_points
        ).dictionary_encode()
        packed = self._packed_ids(
            segments.dictionary.to_numpy(zero_copy_only=False).tolist()
        )
        token_counts = np.fromiter(map(len, packed), np.int64, len(packed)) // 4
        indices = segments.indices.to_numpy()
        ids = np.frombuffer(b"".join(packed), "<u4")[
            concat_ranges(
                lengths_to_offsets(token_counts)[indices], token_counts[indices]
            )
        ]
        return (
            ids,
            lengths_to_offsets(token_counts[indices])[
                np.searchsorted(split_points, text_offsets)
            ],
        )

    def _cuts(
        self, texts: list[bytes], data: bytes, text_offsets: np.ndarray
    ) -> np.ndarray:
        is_boundary = np.zeros(len(data) + 1, bool)
        if self.can_cut:
            byte_values = np.frombuffer(data, np.uint8)
            kinds = np.frombuffer(data.translate(_BYTE_KINDS.tobytes()), np.uint8)
            # Split where a letter is followed by a digit or punctuation, or any of these by whitespace.
            is_boundary[1:-1] = (kinds[:-1] < kinds[1:]) & (kinds[1:] != _WIDE)
            # Two-byte characters from U+00C0 up are never whitespace, so split if whitespace follows.
            is_boundary[2:-1] |= (
                (byte_values[:-2] >= 0xC3)
                & (byte_values[:-2] < 0xE0)
                & (kinds[2:] == _SPACE)
            )
            for row, text in enumerate(texts):
                if any(token in text for token in self.special):
                    is_boundary[text_offsets[row] : text_offsets[row + 1]] = False
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _packed_ids(self, segments: list[bytes]) -> list[bytes]:
        packed = list(map(self.known.get, segments))
        cache_misses = [i for i, ids in enumerate(packed) if ids is None]
        encoding = self.tokenizer.encode(
            [segments[i].decode() for i in cache_misses],
            is_pretokenized=True,
            add_special_tokens=False,
        )
        ids = np.array(encoding.ids, "<u4").tobytes()
        byte_offsets = (
            4 * np.searchsorted(encoding.word_ids, np.arange(len(cache_misses) + 1))
        ).tolist()
        for i, start, end in zip(cache_misses, byte_offsets, byte_offsets[1:]):
            packed[i] = ids[start:end]
        cacheable = (
            i for i in cache_misses if len(segments[i]) <= _MAX_CACHED_WORD_BYTES
        )
        for i in islice(cacheable, WORD_CACHE_SIZE - len(self.known)):
            self.known[segments[i]] = packed[i]
        return packed


def _tokenize_and_split(
    shared: Broadcast, max_tokens: int, end_id: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    encoder = CachingWordEncoder(*shared.value)
    for chunk in iter_chunks(batches, _CHUNK_BYTES):
        ids, offsets = encoder.encode(to_utf8_bytes(chunk["text"]))
        ids = np.insert(ids, offsets[1:], end_id)
        token_counts = np.diff(offsets) + 1
        piece_counts = -(-token_counts // max_tokens)
        row = np.repeat(np.arange(len(chunk)), piece_counts)
        piece = concat_ranges(np.zeros_like(piece_counts), piece_counts)
        end = token_counts[row] - (piece_counts[row] - 1 - piece) * max_tokens
        start = np.maximum(end - max_tokens, 0)
        yield pa.record_batch(
            {
                "doc_id": chunk["doc_id"].take(row),
                "piece": piece.astype(np.int32),
                "start": start,
                "length": end - start,
                "ids": to_binary_array(ids, lengths_to_offsets(end - start)),
            }
        )
