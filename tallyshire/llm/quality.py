"""Document quality scoring with a factorisation machine.

A document's features are its hashed words, text statistics and any metadata columns. The model
captures pairwise feature interactions, so it can learn, for example, that a high symbol ratio is
normal alongside some words and indicates low quality alongside others. Features are extracted on
the executors; training uses a bounded sample, and scoring is a single map with no shuffle.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.llm.arrays import (
    lengths_to_offsets,
    combine_hashes,
    from_list_array,
    offsets_to_row_indices,
    find_runs,
    sigmoid,
    to_list_array,
)
from tallyshire.llm.corpus import (
    select_labelled_examples,
    select_keyed_texts,
    sample_labels,
)
from tallyshire.llm.factorisation import (
    FactorisationMachine,
    SparseRows,
    fit_factorisation_machine,
)
from tallyshire.llm.texts import HashedWords, iter_chunks, to_utf8_bytes, words

# Byte classes whose frequencies are used as features: uppercase letters, digits, punctuation,
# exclamation and question marks, other symbols, newlines and non-ASCII characters.
BYTE_CLASSES = (
    range(ord("A"), ord("Z") + 1),
    b"0123456789",
    b".,;:'\"-()",
    b"!?",
    b"#$%&*+/<=>@[\\]^_`{|}~",
    b"\n",
    range(0xC0, 0x100),
)
NUM_STATISTICS = len(BYTE_CLASSES) + 6
# Each statistic is in [0, 1] and is encoded by linear interpolation between its two nearest knots.
KNOTS = 12
WORD_BUCKETS = 2**12
METADATA_BUCKETS = 2**9

# Feature vector layout: bias term, knots, metadata buckets, word buckets.
_METADATA_OFFSET = 1 + NUM_STATISTICS * KNOTS
_WORD_OFFSET = _METADATA_OFFSET + METADATA_BUCKETS
# Word features are numerous and sparse, so they get stronger regularisation.
_PENALTIES = np.repeat([1e-4, 1e-3], [_WORD_OFFSET, WORD_BUCKETS])
_CLASS_OF_BYTE = np.array(
    [[byte in byte_class for byte_class in BYTE_CLASSES] for byte in range(256)], float
)


@dataclass(frozen=True)
class QualityModel:
    """A fitted factorisation machine and the metadata columns it uses as features."""

    machine: FactorisationMachine
    metadata: tuple[str, ...]

    def score(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id`` and ``score``, the probability of label 1, for each row.

        The score depends only on the full text and the metadata. Null text is treated as empty,
        null metadata is its own category, and duplicate rows get identical scores.
        """
        input_df = _with_metadata(docs, self.metadata).drop("text_hash")
        return input_df.mapInArrow(
            partial(_score, self.machine), "doc_id bigint, score double"
        )


def fit_quality_model(
    docs: DataFrame,
    labels: DataFrame,
    metadata: Sequence[str] = (),
    max_examples: int = 12_000,
    rank: int = 8,
    num_steps: int = 300,
) -> QualityModel:
    """Fit a model on at most ``max_examples`` documents labelled in ``labels`` (doc_id, label).

    ``metadata`` lists columns of ``docs`` to use as categorical features. An example's size is
    bounded by the number of features, regardless of text length. With no labels, every score is 0.5.
    """
    input_df = _with_metadata(docs, metadata)
    examples = select_labelled_examples(
        input_df, sample_labels(input_df, labels, max_examples)
    )
    schema = "doc_id bigint, label int, columns array<smallint>, values array<float>"
    table = examples.mapInArrow(_featurize_batches, schema).toArrow().sort_by("doc_id")
    features = SparseRows(
        from_list_array(table["columns"])[0], *from_list_array(table["values"])
    )
    machine = fit_factorisation_machine(
        features, table["label"].to_numpy(), _PENALTIES, rank, num_steps
    )
    return QualityModel(machine, tuple(metadata))


def _with_metadata(docs: DataFrame, metadata: Sequence[str]) -> DataFrame:
    buckets = [
        F.pmod(F.xxhash64(F.lit(name), name), F.lit(METADATA_BUCKETS))
        for name in metadata
    ]
    return select_keyed_texts(
        docs, F.array(*buckets).cast("array<int>").alias("metadata")
    )


def _featurize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        columns, values, offsets = _extract_features(chunk)
        yield (
            chunk.select(["doc_id", "label"])
            .append_column("columns", to_list_array(columns.astype(np.int16), offsets))
            .append_column("values", to_list_array(values.astype(np.float32), offsets))
        )


def _score(
    machine: FactorisationMachine, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for chunk in iter_chunks(batches):
        margins, _ = machine.margins(_extract_features(chunk))
        yield pa.record_batch({"doc_id": chunk["doc_id"], "score": sigmoid(margins)})


def _extract_features(chunk: pa.RecordBatch) -> SparseRows:
    hashed_words = words(chunk["text"])
    row_idx = np.arange(len(chunk))
    position = _compute_text_statistics(
        to_utf8_bytes(chunk["text"]), hashed_words
    ).ravel() * (KNOTS - 1)
    knot = np.minimum(position.astype(np.int64), KNOTS - 2)
    knot_column = 1 + np.tile(np.arange(NUM_STATISTICS) * KNOTS, len(chunk)) + knot
    categories, category_offsets = from_list_array(chunk["metadata"])
    word_row, bucket, count = _count_hashes_per_row(
        offsets_to_row_indices(hashed_words.bounds),
        hashed_words.hashes & WORD_BUCKETS - 1,
    )

    entries = [
        (row_idx, np.zeros_like(row_idx), np.ones(len(chunk))),
        (row_idx.repeat(NUM_STATISTICS), knot_column, 1 - (position - knot)),
        (row_idx.repeat(NUM_STATISTICS), knot_column + 1, position - knot),
        (
            offsets_to_row_indices(category_offsets),
            _METADATA_OFFSET + categories,
            np.ones(len(categories)),
        ),
        (
            word_row,
            _WORD_OFFSET + bucket,
            np.sqrt(count / np.diff(hashed_words.bounds)[word_row]),
        ),
    ]
    rows, columns, values = map(np.concatenate, zip(*entries))
    order = np.argsort(rows, kind="stable")
    return SparseRows(
        columns[order], values[order], lengths_to_offsets(np.bincount(rows))
    )


def _compute_text_statistics(
    texts: list[bytes], hashed_words: HashedWords
) -> np.ndarray:
    """Return `NUM_STATISTICS` values in [0, 1] per text. Square roots spread out small ratios."""
    hashes = hashed_words.hashes
    row_idx = offsets_to_row_indices(hashed_words.bounds)
    byte_counts = np.array(
        [np.bincount(np.frombuffer(t, np.uint8), minlength=256) for t in texts]
    )
    num_bytes = np.maximum(byte_counts.sum(axis=1), 1)
    num_words = np.maximum(np.diff(hashed_words.bounds), 1)

    def rate_per_word(
        rows: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)) / num_words

    word_row, _, word_counts = _count_hashes_per_row(row_idx, hashes)
    starts, _ = hashed_words.window_starts(3)
    trigrams = combine_hashes(
        combine_hashes(hashes[starts], hashes[starts + 1]), hashes[starts + 2]
    )
    trigram_row, _, trigram_counts = _count_hashes_per_row(row_idx[starts], trigrams)
    statistics = [
        np.sqrt(byte_counts @ _CLASS_OF_BYTE / num_bytes[:, None]),
        np.log2(num_words) / 16,
        num_bytes / num_words / 16,
        rate_per_word(word_row),
        np.sqrt(rate_per_word(word_row, word_counts * (word_counts - 1.0)) / num_words),
        np.sqrt(rate_per_word(row_idx[starts], hashes[starts] == hashes[starts + 1])),
        np.sqrt(rate_per_word(trigram_row, trigram_counts - 1)),
    ]
    return np.column_stack(statistics).clip(0, 1)


def _count_hashes_per_row(
    rows: np.ndarray, hashes: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each row's distinct hashes, truncated to their low 40 bits, with their counts."""
    keys = np.sort(rows << 40 | hashes.view(np.int64) & 2**40 - 1)
    starts, counts = find_runs(keys)
    return keys[starts] >> 40, keys[starts] & 2**40 - 1, counts
