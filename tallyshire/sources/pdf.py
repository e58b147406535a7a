"""Extract the ruled table from each page of a simple PDF. Runs on executors, one file at a time.

Supports the format the licensing offices publish: uncompressed objects, one rectangle per cell
and WinAnsi strings. For other PDFs, pass the jobs an extractor built on a full PDF library.
"""

import re
import zlib
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterator

from tallyshire.runtime import register_pickle_by_value

register_pickle_by_value(__name__)

_OBJECT_PATTERN = re.compile(rb"(\d+)\s+\d+\s+obj(.*?)(endobj|stream\r?\n)", re.DOTALL)
_CONTENT_OPERATOR_PATTERN = re.compile(
    rb"\((?P<text>(?:\\.|[^\\])*?)\)\s*Tj"
    rb"|(?P<box>(?:[-+.\d]+\s+){4})re\b"
    rb"|(?P<move>(?:[-+.\d]+\s+){2})T[dD]\b"
    rb"|\bBT\b",
    re.DOTALL,
)
_ESCAPE_PATTERN = re.compile(rb"\\(?:([0-7]{1,3})|(\r\n|.))", re.DOTALL)
# Maps PDF string escape sequences, without the backslash, to their decoded bytes.
_ESCAPE_MAP = {
    b"n": b"\n",
    b"r": b"\r",
    b"t": b"\t",
    b"b": b"\b",
    b"f": b"\f",
    b"\n": b"",
    b"\r": b"",
    b"\r\n": b"",
}


def page_tables(body: bytes) -> Iterator[list[tuple[int, list[str]]]]:
    """Yield one table per page as (zero-based row index, cells), top to bottom, left to right."""
    if not body.startswith(b"%PDF-") or not body.rstrip().endswith(b"%%EOF"):
        raise ValueError("not a complete PDF")
    return (list(_iter_table_rows(content)) for content in _iter_page_contents(body))


def _iter_table_rows(content: bytes) -> Iterator[tuple[int, list[str]]]:
    rows = defaultdict(list)
    text_runs = []
    x = 0.0
    y = 0.0
    # Negate y coordinates so that ascending order is top to bottom.
    for op in _CONTENT_OPERATOR_PATTERN.finditer(content):
        if op.lastgroup == "box":
            left, box_y, width, height = map(float, op["box"].split())
            top, bottom = sorted((-box_y, -round(box_y + height, 6)))
            rows[top].append((*sorted((left, left + width)), bottom))
        elif op.lastgroup == "text":
            text_runs.append(
                (
                    -y,
                    x,
                    _ESCAPE_PATTERN.sub(_unescape, op["text"]).decode(
                        "cp1252", "replace"
                    ),
                )
            )
        elif op.lastgroup == "move":
            dx, dy = map(float, op["move"].split())
            x, y = x + dx, y + dy
        else:
            x = y = 0.0

    text_runs.sort(key=lambda run: run[:2])
    y_coords = [run[0] for run in text_runs]

    def get_cell_text(top: float, left: float, right: float, bottom: float) -> str:
        row_runs = text_runs[
            bisect_right(y_coords, top) : bisect_right(y_coords, bottom)
        ]
        return "\n".join(text for _, text_x, text in row_runs if left <= text_x < right)

    for row_idx, top in enumerate(sorted(rows)):
        yield row_idx, [get_cell_text(top, *cell) for cell in sorted(rows[top])]


def _iter_page_contents(body: bytes) -> Iterator[bytes]:
    dictionaries, streams, offset = {}, {}, 0
    while obj_match := _OBJECT_PATTERN.search(body, offset):
        obj_id = int(obj_match[1])
        offset = obj_match.end()
        dictionaries[obj_id] = obj_match[2]
        if obj_match[3] != b"endobj":
            length_match = re.search(rb"/Length\s+(\d++)(?!\s+\d+\s+R)", obj_match[2])
            end = (
                offset + int(length_match[1])
                if length_match
                else body.index(b"endstream", offset)
            )
            streams[obj_id], offset = body[offset:end], end

    def decode_stream(stream_id: int) -> bytes:
        is_deflated = b"/FlateDecode" in dictionaries[stream_id]
        return (
            zlib.decompress(streams[stream_id]) if is_deflated else streams[stream_id]
        )

    (catalog_id,) = _get_object_refs(body[offset:], b"Root")
    (page_tree_id,) = _get_object_refs(dictionaries[catalog_id], b"Pages")
    stack = [page_tree_id]
    while stack:
        # Remove visited nodes so that a cycle in the page tree raises instead of looping forever.
        node = dictionaries.pop(stack.pop())
        if b"/Kids" in node:
            stack += reversed(_get_object_refs(node, b"Kids"))
        else:
            yield b"\n".join(map(decode_stream, _get_object_refs(node, b"Contents")))


def _get_object_refs(dictionary: bytes, key: bytes) -> list[int]:
    """Return the object numbers referenced by a PDF dictionary entry."""
    entry = re.search(rb"/" + key + rb"[\s\[]+((?:\d+\s+\d+\s+R\s*)+)", dictionary)
    return (
        [int(obj_id) for obj_id in re.findall(rb"(\d+)\s+\d+\s+R", entry[1])]
        if entry
        else []
    )


def _unescape(escape: re.Match) -> bytes:
    octal, char = escape.groups()
    return bytes([int(octal, 8) % 256]) if octal else _ESCAPE_MAP.get(char, char)
