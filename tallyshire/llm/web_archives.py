"""Convert legacy ARC web archives to deduplicated WARC files, and read WARC files.

The ARC files are streamed twice. The first pass computes a payload digest per capture, which Spark
uses to find duplicates across all files. The second writes one WARC file per ARC file, replacing
duplicates with revisit records. Payloads are never shuffled, and a task holds one at a time.
Path columns include the URI scheme, as returned by `list_archive_files`.
"""

import gzip
import io
import re
import uuid
import zlib
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from functools import partial
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyshire.llm.archive_formats import (
    Record,
    read_arc_records,
    digest,
    read_warc_records,
)
from tallyshire.llm.corpus import store
from tallyshire.operators.lookup import prepare_lookup
from tallyshire.sources.filesystem import exists, qualified_path
from tallyshire.sources.task_files import resolve_filesystem

GZIP_LEVEL = 3
_BATCH_BYTES = 2**23

_TEXT = pa.string()
_COMMON_COLUMNS = dict.fromkeys(
    ["path", "record_id", "record_type", "url", "date", "payload_digest"], _TEXT
)
_CAPTURES_SCHEMA = pa.schema(
    _COMMON_COLUMNS | {"http_head": _TEXT, "payload_bytes": pa.int64()}
)
_RECORDS_SCHEMA = pa.schema(
    _COMMON_COLUMNS
    | {
        "refers_to": _TEXT,
        "http_head": _TEXT,
        "payload": pa.binary(),
        "intact": pa.bool_(),
    }
)
_COMMON_WARC_FIELDS = (
    "WARC-Record-ID",
    "WARC-Type",
    "WARC-Target-URI",
    "WARC-Date",
    "WARC-Payload-Digest",
)
_MANIFEST_SCHEMA = pa.schema(
    {"path": _TEXT, "source": _TEXT, "records": pa.int64(), "revisits": pa.int64()}
    | {"damage": pa.list_(_TEXT)}
)


def list_archive_files(spark: SparkSession, folder: str, extension: str) -> DataFrame:
    """Recursively list the ``path`` of each file with the given extension, gzipped or not."""
    options = {
        "pathGlobFilter": f"*.{{{extension},{extension}.gz}}",
        "recursiveFileLookup": True,
    }
    return spark.read.load(folder, "binaryFile", **options).select("path")


def convert_arc_files(
    files: DataFrame,
    warc_folder: str,
    min_revisit_bytes: int | None = 0,
    precedence: Column | None = None,
) -> DataFrame:
    """Convert each ARC ``path`` in ``files`` to a ``.warc.gz`` file in a new ``warc_folder``.

    Responses with identical payloads of at least ``min_revisit_bytes``, including empty ones, are
    deduplicated: one is kept and the rest become revisit records. None disables deduplication. The
    response kept has the lowest ``precedence``, an expression over ``url``, ``date`` and
    ``http_head`` that defaults to the date; ties are broken by record id. Null and duplicate paths
    are ignored. Returns a manifest with each output file's ``path``, ``source``, ``records``,
    ``revisits`` and ``damage`` (descriptions of the corrupt input that was skipped).
    """
    spark = files.sparkSession
    if exists(spark, warc_folder):
        raise FileExistsError(warc_folder)
    # Path rows are tiny, so set the partition count or Spark would coalesce them into one task.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    files = files.select("path").dropna().repartition(num_partitions, "path").distinct()

    captures = _map_files(files, _read_capture_rows, _CAPTURES_SCHEMA).where(
        (F.col("record_type") == "response")
        & (F.col("payload_bytes") >= min_revisit_bytes)
    )
    sort_key = (F.col("date") if precedence is None else precedence).alias("order")
    record_ref = F.struct(sort_key, "record_id", "url", "date").alias("pointer")
    captures = store(captures.select("path", "payload_digest", record_ref))
    originals = captures.groupBy("payload_digest").agg(
        F.when(F.count("*") > 1, F.min("pointer")).alias("original")
    )
    revisits = (
        captures.join(
            prepare_lookup(originals.where("original IS NOT NULL")), "payload_digest"
        )
        .where("pointer.record_id != original.record_id")
        .selectExpr("path", "pointer.record_id AS revisit", "original.*")
    )
    grouped_by_file = (
        files.unionByName(revisits, True)
        .repartition(num_partitions, "path")
        .groupBy("path")
    )
    output_folder = qualified_path(spark, warc_folder)
    manifest = grouped_by_file.applyInArrow(
        lambda rows: _convert_file(output_folder, rows),
        from_arrow_schema(_MANIFEST_SCHEMA),
    )
    return store(manifest)


def read_warc_files(files: DataFrame) -> DataFrame:
    """Read all records from each WARC ``path`` in ``files``, ignoring null and duplicate paths.

    Returns ``path``, ``record_id``, ``record_type``, ``url``, ``date``, ``payload_digest``,
    ``refers_to``, ``http_head``, ``payload``, and ``intact``: whether the block matches the
    record's declared SHA-1 digest, or null if it declares none.
    """
    num_partitions = int(files.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files = files.select("path").dropna().repartition(num_partitions, "path").distinct()
    return _map_files(files, _read_record_rows, _RECORDS_SCHEMA)


@contextmanager
def new_archive(uri: str) -> Iterator[BinaryIO]:
    """Open an output stream whose file is committed atomically, so task retries are safe."""
    fs, path = resolve_filesystem(uri)
    folder, _, name = path.rpartition("/")
    fs.create_dir(folder)
    temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
    with fs.open_output_stream(
        temp_path, compression=None, buffer_size=2**20
    ) as stream:
        yield stream
    fs.move(temp_path, path)


@contextmanager
def _open_archive(uri: str) -> Iterator[BinaryIO]:
    fs, path = resolve_filesystem(uri)
    with io.BufferedReader(
        fs.open_input_stream(path, compression=None), 2**20
    ) as stream:
        yield (
            gzip.GzipFile(fileobj=stream)
            if stream.peek(2)[:2] == b"\x1f\x8b"
            else stream
        )


def _read_arc_as_warc(uri: str) -> Iterator[Record | str]:
    with _open_archive(uri) as stream:
        try:
            yield from read_arc_records(stream, uri)
        except (EOFError, gzip.BadGzipFile, zlib.error) as error:
            yield f"broken compression: {error}"


def _read_capture_rows(uri: str) -> Iterator[tuple]:
    for record in _read_arc_as_warc(uri):
        if isinstance(record, Record):
            field_values = map(record.fields.get, _COMMON_WARC_FIELDS)
            yield uri, *field_values, record.http_head.decode("latin-1"), len(
                record.payload
            )


def _read_record_rows(uri: str) -> Iterator[tuple]:
    with _open_archive(uri) as stream:
        for fields, http_head, payload in read_warc_records(stream):
            field_values = (
                fields.get(name.lower())
                for name in (*_COMMON_WARC_FIELDS, "WARC-Refers-To")
            )
            expected_digest = fields.get("warc-block-digest", "")
            intact = (
                expected_digest == digest(http_head + payload)
                if expected_digest.startswith("sha1:")
                else None
            )
            yield uri, *field_values, http_head.decode("latin-1"), payload, intact


def _convert_file(output_folder: str, rows: pa.Table) -> pa.Table:
    source = rows["path"][0].as_py()
    original_refs = zip(
        *(rows[name].to_pylist() for name in ("record_id", "url", "date"))
    )
    originals_by_revisit_id = dict(zip(rows["revisit"].to_pylist(), original_refs))
    # The hash suffix avoids collisions between files with the same name in different folders.
    stem = re.sub(r"\.arc(\.gz)?$", "", source.rpartition("/")[2])
    path = f"{output_folder.rstrip('/')}/{stem}-{digest(source.encode())[5:17]}.warc.gz"
    manifest_row = {
        "path": path,
        "source": source,
        "records": 0,
        "revisits": 0,
        "damage": [],
    }
    with new_archive(path) as stream:
        for record in _read_arc_as_warc(source):
            if not isinstance(record, Record):
                manifest_row["damage"].append(record)
                continue
            if original := originals_by_revisit_id.get(record.fields["WARC-Record-ID"]):
                record = record.as_revisit(*original)
                manifest_row["revisits"] += 1
            # Write one gzip member per record so that an index can point to any record's offset.
            stream.write(gzip.compress(record.serialised(), GZIP_LEVEL, mtime=0))
            manifest_row["records"] += 1
    return pa.Table.from_pylist([manifest_row], _MANIFEST_SCHEMA)


def _map_files(
    files: DataFrame, rows_of_file: Callable, schema: pa.Schema
) -> DataFrame:
    return files.mapInArrow(
        partial(_read_file_batches, rows_of_file, schema), from_arrow_schema(schema)
    )


def _read_file_batches(
    rows_of_file: Callable, schema: pa.Schema, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    rows, buffered_bytes = [], 0
    for uri in (uri for batch in batches for uri in batch["path"].to_pylist()):
        for row in rows_of_file(uri):
            rows.append(row)
            buffered_bytes += sum(
                len(value) for value in row if isinstance(value, str | bytes)
            )
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.record_batch(list(zip(*rows)), schema=schema)
                rows, buffered_bytes = [], 0
    if rows:
        yield pa.record_batch(list(zip(*rows)), schema=schema)
