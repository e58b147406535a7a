"""A request/reply shuffle that gives blocks of documents access to corpus-wide aggregates.

With one row per word or suffix, Spark's per-row overhead would far exceed the few bytes of
payload. Instead, each block of documents pre-aggregates its keys to one entry each and sends them
as packed arrays to their owners (the hash partitions responsible for those keys). Each owner
replies to all blocks at once, and each block then computes its documents' results from the
replies. This limits skew: a key that occurs in a third of the corpus reaches its owner only once
per block. Both kinds of group are bounded in size, blocks by a byte limit and owners because
their number grows with the corpus.
"""

import pickle
from collections.abc import Iterator, Sequence
from typing import NamedTuple, Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyshire.llm.arrays import (
    from_binary_array,
    merge_spans,
    find_runs,
    to_binary_array,
    to_list_array,
)
from tallyshire.llm.corpus import KEY_COLUMNS, KEY_SCHEMA
from tallyshire.llm.texts import iter_chunks

BLOCK_BYTES = 2**23
# Each owner gets its own task up to this limit; beyond it, owners share tasks.
MAX_OWNER_TASKS = 200_000
SPANS_SCHEMA = f"{KEY_SCHEMA}, starts array<bigint>, ends array<bigint>"

Arrays = Sequence[np.ndarray]

# Owner IDs count up from 0 and block IDs count down from -1.
_MESSAGES_SCHEMA = "recipient bigint, sender bigint, entries binary"


class Parcels(NamedTuple):
    """A flat array of entries, with offsets (``bounds``) delimiting each recipient's slice."""

    recipients: np.ndarray
    entries: np.ndarray
    bounds: np.ndarray

    @classmethod
    def by_owner(cls, sorted_owners: np.ndarray, entries: np.ndarray) -> "Parcels":
        """Group the entries into one slice per distinct owner."""
        starts, _ = find_runs(sorted_owners)
        return cls(sorted_owners[starts], entries, np.append(starts, len(entries)))


class ExchangeProtocol(Protocol):
    """The three steps of an exchange. Each step must be deterministic."""

    owners: int
    question_type: np.dtype
    reply_type: np.dtype
    schema: str

    def ask(self, block: pa.RecordBatch) -> tuple[Arrays, Parcels]:
        """Return the block's local state for `settle` and its requests to the owners."""

    def answer(
        self, requests: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Map one owner's requests and per-block offsets to its replies and per-block offsets."""

    def settle(self, keys: pa.Table, state: Arrays, replies: np.ndarray) -> pa.Table:
        """Compute a block's result from its document keys, state and replies (in owner order)."""


def run_exchange(
    texts: DataFrame, protocol: ExchangeProtocol, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Run ``protocol`` over the output of `select_keyed_texts`, using two shuffles."""

    def build_requests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in iter_chunks(batches, min(block_bytes, BLOCK_BYTES)):
            block_id = -1 - block["serial"][0].as_py()
            state, requests = protocol.ask(block)
            # Copy the keys, because pickling a slice would serialize its whole parent batch.
            keys = pa.table(block.select(KEY_COLUMNS).take(np.arange(len(block))))
            payload = np.frombuffer(pickle.dumps((keys, state)), np.uint8)
            yield _build_messages(
                block_id,
                Parcels(np.array([block_id]), payload, np.array([0, len(payload)])),
            )
            yield _build_messages(block_id, requests)

    def handle_requests(messages: pa.Table) -> pa.Table:
        owner = messages["recipient"][0].as_py()
        messages = messages.sort_by("sender")
        if owner < 0:
            return messages.drop_columns("task")
        replies = protocol.answer(
            *from_binary_array(messages["entries"], protocol.question_type)
        )
        return pa.table(
            _build_messages(owner, Parcels(messages["sender"].to_numpy(), *replies))
        )

    def finalize_block(messages: pa.Table) -> pa.Table:
        entries = messages.sort_by("sender")["entries"]
        replies, _ = from_binary_array(entries[1:], protocol.reply_type)
        return protocol.settle(*pickle.loads(entries[0].as_py()), replies)

    # Sort so that a retried task builds the same blocks as the original attempt.
    sorted_df = texts.sortWithinPartitions(*KEY_COLUMNS).withColumn(
        "serial", F.monotonically_increasing_id()
    )
    n_tasks = min(protocol.owners, MAX_OWNER_TASKS)
    task_id = F.expr(
        f"int(pmod(if(recipient < 0, xxhash64(recipient), recipient), {n_tasks}))"
    )
    requests_df = sorted_df.mapInArrow(build_requests, _MESSAGES_SCHEMA).withColumn(
        "task", task_id
    )
    grouped_requests = requests_df.repartitionById(n_tasks, "task").groupBy(
        "task", "recipient"
    )
    replies_df = grouped_requests.applyInArrow(handle_requests, _MESSAGES_SCHEMA)
    return replies_df.groupBy("recipient").applyInArrow(finalize_block, protocol.schema)


def assign_owners(hashes: np.ndarray, n_owners: int) -> np.ndarray:
    """Assign each hash to an owner by its high bits, so sorted hashes give sorted owners."""
    return ((hashes >> 32) * np.uint64(n_owners) >> 32).view(np.int64)


def spans_by_document(
    keys: pa.Table, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Table:
    """Convert block-relative spans to merged per-document spans, omitting documents with none."""
    doc_idx = np.searchsorted(offsets, starts, "right") - 1
    # Insert a gap after each document so that spans of adjacent documents do not merge.
    starts, ends = merge_spans(starts + doc_idx, ends + doc_idx)
    padded_offsets = offsets + np.arange(len(offsets))
    doc_idx = np.searchsorted(padded_offsets, starts, "right") - 1
    list_offsets = np.append(find_runs(doc_idx)[0], len(doc_idx))
    return (
        keys.take(doc_idx[list_offsets[:-1]])
        .append_column(
            "starts", to_list_array(starts - padded_offsets[doc_idx], list_offsets)
        )
        .append_column(
            "ends", to_list_array(ends - padded_offsets[doc_idx], list_offsets)
        )
    )


def _build_messages(sender: int, parcels: Parcels) -> pa.RecordBatch:
    recipients, entries, offsets = parcels
    columns = (
        recipients,
        np.full(len(recipients), sender),
        to_binary_array(entries, offsets),
    )
    messages = pa.record_batch(list(columns), ["recipient", "sender", "entries"])
    return messages.filter(np.diff(offsets) > 0)
