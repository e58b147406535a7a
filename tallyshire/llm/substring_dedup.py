"""Substring deduplication: remove word sequences that occur in an earlier document.

Windows are fingerprinted by recompression and matched in two exchanges. The first sends only a
short hash of each window's core to find candidate duplicates, with no false negatives. The second
sends a 128-bit fingerprint of each candidate's core and fringe, which verifies the match and
identifies the first document containing the window.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    from_list_array,
    is_run_start,
    concat_ranges,
    offsets_to_row_indices,
    find_runs,
)
from tallyshire.llm.corpus import (
    KEY_COLUMNS,
    select_keyed_texts,
    store,
    total_text_bytes,
    join_findings,
)
from tallyshire.llm.exchange import (
    BLOCK_BYTES,
    SPANS_SCHEMA,
    Arrays,
    Parcels,
    run_exchange,
    assign_owners,
    spans_by_document,
)
from tallyshire.llm.recompression import fingerprint_windows
from tallyshire.llm.texts import HashedWords, iter_chunks, to_utf8_bytes, words

_MAX_ID = np.iinfo(np.int64).max
_CHUNK_BYTES = 2**17


def remove_repeated_words(
    docs: DataFrame, window: int = 13, block_bytes: int = BLOCK_BYTES // 2
) -> DataFrame:
    """Remove every ``window``-word sequence that also occurs in a document with a smaller id.

    Returns per row ``doc_id``, ``n_words``, the ``starts`` and exclusive ``ends`` of the removed
    word spans, ``n_removed``, and the remaining words joined by spaces as ``text``. Rows with equal
    ids are not deduplicated against each other, and null ids sort last. Null and empty texts have
    no words.
    """
    if window < 1:
        raise ValueError("window must be at least 1")
    texts = select_keyed_texts(docs)
    candidate_exchange = _SharedCoreExchange(
        window, total_text_bytes(docs) // (2 * block_bytes) + 1
    )
    candidates = store(
        run_exchange(texts, candidate_exchange, block_bytes).dropDuplicates(KEY_COLUMNS)
    )

    window_count = F.expr(
        "aggregate(zip_with(starts, ends, (s, e) -> e - s), 0L, (a, b) -> a + b)"
    )
    total_windows = candidates.agg(F.sum(window_count)).first()[0] or 0
    verification_exchange = _DuplicateWindowExchange(
        window, 8 * total_windows // block_bytes + 1
    )
    verified = run_exchange(
        join_findings(texts, candidates, "inner"), verification_exchange, block_bytes
    )
    schema = """doc_id bigint, starts array<bigint>, ends array<bigint>,
        n_words bigint, n_removed bigint, text string"""
    return join_findings(texts, store(verified.dropDuplicates(KEY_COLUMNS))).mapInArrow(
        _remove_spans, schema
    )


@dataclass(frozen=True)
class _SharedCoreExchange:
    """Finds the spans of window start positions whose core also occurs elsewhere.

    Adjacent windows often share a core, so each such run is sent once, identified by its index
    (the ``stretch`` field).
    """

    window: int
    owners: int
    question_type = np.dtype([("core", "<u4"), ("stretch", "<u4")])
    reply_type = np.dtype("<u4")
    schema = SPANS_SCHEMA

    def ask(self, block: pa.RecordBatch) -> tuple[Arrays, Parcels]:
        parts = []
        for chunk in iter_chunks([block], _CHUNK_BYTES):
            hashed_words = words(chunk["text"])
            starts, offsets = hashed_words.window_starts(self.window)
            cores, _ = fingerprint_windows(
                hashed_words.hashes, starts, self.window, with_fringe=False
            )
            run_start_mask = is_run_start(cores, offsets_to_row_indices(offsets))
            parts.append((cores[run_start_mask], run_start_mask, np.diff(offsets)))
        cores, run_start_mask, window_counts = map(np.concatenate, zip(*parts))
        unique_indices, is_repeated = _find_repeats(cores)
        requests = np.rec.fromarrays(
            [cores[unique_indices], unique_indices], self.question_type
        )
        state = (
            lengths_to_offsets(window_counts),
            np.packbits(run_start_mask),
            np.packbits(is_repeated),
        )
        return state, Parcels.by_owner(
            assign_owners(cores[unique_indices], self.owners), requests
        )

    def answer(
        self, requests: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        _, is_repeated = _find_repeats(requests["core"].astype(np.uint64) << 32)
        return (
            requests["stretch"][is_repeated],
            lengths_to_offsets(is_repeated)[offsets],
        )

    def settle(self, keys: pa.Table, state: Arrays, replies: np.ndarray) -> pa.Table:
        offsets, run_start_mask, is_repeated = state
        run_offsets = np.append(
            np.flatnonzero(np.unpackbits(run_start_mask)), offsets[-1]
        )
        is_repeated = np.unpackbits(is_repeated)
        is_repeated[replies] = True
        repeated_runs = np.flatnonzero(is_repeated)
        return spans_by_document(
            keys, offsets, run_offsets[repeated_runs], run_offsets[repeated_runs + 1]
        )


@dataclass(frozen=True)
class _DuplicateWindowExchange:
    """Finds the word spans of candidate windows that also occur in a document with a smaller id."""

    window: int
    owners: int
    question_type = np.dtype([("whole", "<u8"), ("core", "<u8"), ("id", "<i8")])
    reply_type = np.dtype(bool)
    schema = SPANS_SCHEMA

    def ask(self, block: pa.RecordBatch) -> tuple[Arrays, Parcels]:
        parts = [
            self._name_suspects(chunk) for chunk in iter_chunks([block], _CHUNK_BYTES)
        ]
        cores, fringes, word_counts = map(np.concatenate, zip(*parts))
        offsets = lengths_to_offsets(word_counts)
        rows, starts, lengths = _get_candidate_spans(block, offsets)
        doc_ids = block["doc_id"].fill_null(_MAX_ID).to_numpy()[rows].repeat(lengths)

        # Partition by the full window hash to avoid skew when many windows share a core.
        window_hashes = combine_hashes(cores, fringes)
        groups, unique_indices, min_ids = _min_id_per_group(
            window_hashes, cores, doc_ids
        )
        state = offsets, starts, lengths, groups, np.packbits(doc_ids > min_ids[groups])
        requests = np.rec.fromarrays(
            [window_hashes[unique_indices], cores[unique_indices], min_ids],
            self.question_type,
        )
        return state, Parcels.by_owner(
            assign_owners(window_hashes[unique_indices], self.owners), requests
        )

    def answer(
        self, requests: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        groups, _, min_ids = _min_id_per_group(
            requests["whole"], requests["core"], requests["id"]
        )
        return requests["id"] > min_ids[groups], offsets

    def settle(self, keys: pa.Table, state: Arrays, replies: np.ndarray) -> pa.Table:
        offsets, starts, lengths, groups, local_duplicate_bits = state
        is_duplicate = replies[groups] | (
            np.unpackbits(local_duplicate_bits, count=len(groups)) > 0
        )
        duplicate_starts = concat_ranges(starts, lengths)[is_duplicate]
        return spans_by_document(
            keys, offsets, duplicate_starts, duplicate_starts + self.window
        )

    def _name_suspects(self, chunk: pa.RecordBatch) -> Arrays:
        """Return the core and fringe hashes of the candidate windows, and each row's word count.

        Fingerprints are independent of context, so only the words in those windows are parsed.
        """
        hashed_words = words(chunk["text"])
        _, starts, lengths = _get_candidate_spans(chunk, hashed_words.bounds)
        excerpt_lengths = lengths + self.window - 1
        excerpts = HashedWords(
            hashed_words.hashes[concat_ranges(starts, excerpt_lengths)],
            lengths_to_offsets(excerpt_lengths),
        )
        fingerprints = fingerprint_windows(
            excerpts.hashes, excerpts.window_starts(self.window)[0], self.window
        )
        return *fingerprints, np.diff(hashed_words.bounds)


def _get_candidate_spans(batch: pa.RecordBatch, word_offsets: np.ndarray) -> Arrays:
    """Return each span's row index, starting word position within the batch, and window count."""
    (starts, span_offsets), (ends, _) = from_list_array(
        batch["starts"]
    ), from_list_array(batch["ends"])
    rows = offsets_to_row_indices(span_offsets)
    return rows, word_offsets[rows] + starts, ends - starts


def _find_repeats(hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return an index for each distinct hash, ordered by high bits, and a mask of possible repeats.

    Sorting values is several times faster than argsort, so the indices are packed into the low
    bits. Hashes that differ only in those bits count as repeats, a harmless false positive.
    """
    index_bits = len(hashes).bit_length()
    packed = np.sort(
        hashes >> index_bits << index_bits | np.arange(len(hashes), dtype=np.uint64)
    )
    order = (packed & (1 << index_bits) - 1).view(np.int64)
    run_start_mask = is_run_start(packed >> index_bits)
    is_repeated = np.zeros(len(hashes), bool)
    is_repeated[order[~(run_start_mask & np.roll(run_start_mask, -1))]] = True
    return order[is_run_start(hashes[order])], is_repeated


def _min_id_per_group(
    window_hashes: np.ndarray, cores: np.ndarray, doc_ids: np.ndarray
) -> Arrays:
    """Group windows by fingerprint, in ``window_hashes`` order. Return each window's group, and
    each group's representative index and minimum document id."""
    order = np.lexsort((cores, window_hashes))
    starts, sizes = find_runs(window_hashes[order], cores[order])
    groups = np.empty(len(order), np.uint32)
    groups[order] = np.arange(len(starts)).repeat(sizes)
    return groups, order[starts], np.minimum.reduceat(doc_ids[order], starts)


def _remove_spans(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        starts = chunk["starts"].fill_null([])
        ends = chunk["ends"].fill_null([])
        n_words, n_removed, texts = [], [], []
        for text, *spans in zip(
            to_utf8_bytes(chunk["text"]), starts.to_pylist(), ends.to_pylist()
        ):
            all_words, kept_words = text.split(), []
            for start, end in zip([0, *spans[1]], [*spans[0], None]):
                kept_words += all_words[start:end]
            n_words.append(len(all_words))
            n_removed.append(len(all_words) - len(kept_words))
            texts.append(b" ".join(kept_words))
        yield pa.record_batch(
            [
                chunk["doc_id"],
                starts,
                ends,
                n_words,
                n_removed,
                pa.array(texts, pa.string()),
            ],
            ["doc_id", "starts", "ends", "n_words", "n_removed", "text"],
        )
