"""Decode binary documents into rows of text cells, in parallel across files."""

from collections.abc import Callable, Iterable, Iterator, Mapping, Sequence
from functools import partial
from itertools import islice

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import from_arrow_schema

from tallyshire.functions.paths import has_extension
from tallyshire.runtime import materialise, register_pickle_by_value
from tallyshire.sources.output import Output
from tallyshire.sources.pdf import page_tables
from tallyshire.sources.xlsx import sheet_tables

register_pickle_by_value(__name__)

# Parses a file's bytes into its tables, in order, as (row index, cells) pairs. Raises on failure.
Extractor = Callable[[bytes], Iterable[Iterable[tuple[int, Sequence[str | None]]]]]

EXTRACTORS: Mapping[str, Extractor] = {"xlsx": sheet_tables, "pdf": page_tables}

_DECODED_SCHEMA = pa.schema(
    {
        "file_path": pa.string(),
        "table_idx": pa.int32(),
        "row_idx": pa.int64(),
        "cells": pa.list_(pa.string()),
        "reason": pa.string(),
    }
)


def first_table_only(extractor: Extractor) -> Extractor:
    """Wrap an extractor so that it decodes only the first table of each file."""
    return lambda body: islice(extractor(body), 1)


def decode_documents(
    files_df: DataFrame, extractors: Mapping[str, Extractor] = EXTRACTORS
) -> DataFrame:
    """Decode each ``body`` with the extractor for its file extension, skipping unsupported files.

    A readable file produces rows with ``table_idx``, ``row_idx`` and ``cells``. An unreadable file
    produces a single row with the error in ``reason``, and never partial results.
    """
    documents_df = files_df.where(has_extension(*extractors)).select(
        "file_path", "body"
    )
    return documents_df.mapInArrow(
        partial(_decode_batches, dict(extractors)), from_arrow_schema(_DECODED_SCHEMA)
    )


def read_cells(
    files_df: DataFrame,
    output: Output,
    extractors: Mapping[str, Extractor] = EXTRACTORS,
    quarantine_name: str = "documents",
) -> DataFrame:
    """Decode the files once, quarantine the unreadable ones and return the extracted cells."""
    decoded_df = materialise(decode_documents(files_df, extractors))
    output.quarantine(
        quarantine_name,
        decoded_df.where("reason IS NOT NULL").select("file_path", "reason"),
    )
    return decoded_df.where("reason IS NULL").drop("reason")


def _decode_batches(
    extractors: Mapping[str, Extractor], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for path, body in zip(batch["file_path"].to_pylist(), batch["body"]):
            yield _decode_file(path, body.as_py(), extractors[path.rpartition(".")[2]])


def _decode_file(path: str, body: bytes, extractor: Extractor) -> pa.RecordBatch:
    try:
        rows = [
            {
                "file_path": path,
                "table_idx": table_idx,
                "row_idx": row_idx,
                "cells": cells,
            }
            for table_idx, table in enumerate(extractor(body))
            for row_idx, cells in table
        ]
        return pa.RecordBatch.from_pylist(rows, _DECODED_SCHEMA)
    except (ImportError, MemoryError):
        # These indicate an executor problem, so fail the task rather than quarantine the file.
        raise
    except Exception as error:
        reason = f"{type(error).__name__}: {error}"
        return pa.RecordBatch.from_pylist(
            [{"file_path": path, "reason": reason}], _DECODED_SCHEMA
        )
