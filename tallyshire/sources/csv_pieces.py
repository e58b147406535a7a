"""Split CSV files at record boundaries, so that the chunks parse exactly as the whole file would.

A newline ends a record unless it is inside a quoted field, which depends on all preceding text.
Each block is therefore scanned for both starting states, inside and outside quotes. The small
per-block results are then resolved in order from the file's first block, whose state is known.
"""

import re
from codecs import BOM_UTF8
from collections.abc import Iterator
from typing import BinaryIO

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyshire.runtime import register_pickle_by_value
from tallyshire.sources.landing import Landing, read_block_lines

register_pickle_by_value(__name__)

# A quote is literal text unless it starts a field and has a matching closing quote.
# All quantifiers are possessive to avoid backtracking and recursion on long fields.
_QUOTED_TAIL_PATTERN = r'(?:[^"]++|"")*+"'
FIELD_PATTERN = rf'(?:"{_QUOTED_TAIL_PATTERN})?+(?:[^,\r\n]++|\r(?!\n))*+'
FIELDS_PATTERN = rf"{FIELD_PATTERN}(?:,{FIELD_PATTERN})*+"

_TO_CLOSING_QUOTE = re.compile(_QUOTED_TAIL_PATTERN.encode())
_TO_OPEN_QUOTE = re.compile(
    rf'(?:[^"]++|(?<=[^,\n])"|"{_QUOTED_TAIL_PATTERN})*+'.encode()
)
_TO_RECORD_END = re.compile(
    rf'(?:[^"\n]++|(?<=[^,\n])"|"{_QUOTED_TAIL_PATTERN})*+\n'.encode()
)
_BLOCK_SCAN_SCHEMA = (
    "first bigint, opens boolean, closes boolean, resumes bigint, reopens boolean"
)


def read_chunks(landing: Landing, file_filter: Column) -> DataFrame:
    """Read matching files as ``file_path`` and ``body`` chunks of about one block each.

    Every chunk starts with its file's header; ``repeats_header`` is true for all but the first.
    """
    fits_block = F.col("size") <= landing.block_bytes
    small_files_df = landing.files(file_filter & fits_block).withColumn(
        "repeats_header", F.lit(False)
    )
    if landing.largest <= landing.block_bytes:
        return small_files_df

    scans_df = landing.read(
        landing.blocks(file_filter & ~fits_block), _scan_block, _BLOCK_SCAN_SCHEMA
    )
    sorted_scans = F.sort_array(F.collect_list(F.struct(*scans_df.columns[1:]))).alias(
        "scans"
    )
    offsets_df = landing.read(
        scans_df.groupBy("file_path").agg(sorted_scans), _cuts, "start bigint"
    )
    next_offset = F.lead("start").over(Window.partitionBy("file_path").orderBy("start"))
    ranges_df = offsets_df.withColumn("end", next_offset)
    return small_files_df.union(
        landing.read(ranges_df, _read_chunk, "body binary, repeats_header boolean")
    )


def _ends_inside_quotes(data: bytes, start: int = 0) -> bool:
    return _TO_OPEN_QUOTE.match(data, start).end() < len(data)


def _scan_block(file: BinaryIO, start: int, end: int) -> Iterator[tuple]:
    """Yield a block's first line offset and its quote state for both possible starting states.

    Starting outside quotes: whether it ends inside a quoted field. Starting inside quotes: whether
    that field is closed, the offset of the next record, and whether it ends inside a quoted field.
    """
    offset, data = read_block_lines(file, start, end)
    if data:
        closing_quote = _TO_CLOSING_QUOTE.match(data)
        record_end = closing_quote and _TO_RECORD_END.match(data, closing_quote.end())
        opens_quote = _ends_inside_quotes(
            data if offset else data.removeprefix(BOM_UTF8)
        )
        reopens_quote = not closing_quote or _ends_inside_quotes(
            data, closing_quote.end()
        )
        yield offset, opens_quote, bool(
            closing_quote
        ), record_end and offset + record_end.end(), reopens_quote


def _cuts(_: BinaryIO, scans: list[dict]) -> Iterator[tuple[int]]:
    """Yield the offset of the first record boundary in each block that has one."""
    last_closing_idx = max(
        (idx for idx, scan in enumerate(scans) if scan["closes"]), default=-1
    )
    in_quotes = False
    for idx, scan in enumerate(scans):
        if in_quotes and idx <= last_closing_idx:
            split_offset = scan["resumes"]
            in_quotes = scan["reopens"]
        else:
            split_offset = scan["first"]
            in_quotes = scan["opens"]
        if split_offset is not None:
            yield (split_offset,)


def _read_chunk(
    file: BinaryIO, start: int, end: int | None
) -> Iterator[tuple[bytes, bool]]:
    header_start, header = _read_header(file)
    file.seek(start)
    body = file.read(-1 if end is None else end - start)
    # The parser strips one leading BOM, so prepend one to preserve any that is part of the data.
    prefix = BOM_UTF8 + header if start > header_start else BOM_UTF8 if start else b""
    yield prefix + body, start > header_start


def _read_header(file: BinaryIO) -> tuple[int, bytes]:
    """Return the offset and bytes of the first non-empty record, including any quoted newlines."""
    line = file.readline().removeprefix(BOM_UTF8)
    while line in (b"\n", b"\r\n"):
        line = file.readline()
    start = file.tell() - len(line)
    end = file.tell()
    in_quotes = _ends_inside_quotes(line)
    while in_quotes and (line := file.readline()):
        if closing_quote := _TO_CLOSING_QUOTE.match(line):
            end = file.tell()
            in_quotes = _ends_inside_quotes(line, closing_quote.end())
    file.seek(start)
    return start, file.read(end - start)
